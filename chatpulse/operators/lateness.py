"""Exact lateness limit for windowed counts in arrival order.

Stream time at a row is the largest event time among rows that arrived up to
and including it.  A row enters one of its windows only while
``window_end > stream_time - grace``.  Computed naively that is a running
maximum over the whole input in arrival order, which would put every row
through one ordered task.

Instead the test is turned around.  A row is kept out of window ``W`` exactly
when some row that arrived no later has event time ``>= end(W) + grace``.  So
with ``C(x)`` = the earliest arrival among rows with event time ``>= x``, a row
enters ``W`` iff its arrival position is before ``C(end(W) + grace)``.

``C`` only needs to be known at the window-closing instants, which are
multiples of ``w = gcd(hop, grace)``.  Rows are reduced to one row per
``w``-bucket of event time (the earliest arrival in it), and ``C`` is a suffix
minimum over those buckets: within each day of buckets by a window function
partitioned by day, and across days over the small table of days.  All of
these tables grow with the time span covered, not with the number of rows;
the only row-level step is one join of every row to its pane's thresholds,
which adaptive execution turns into a broadcast join when the measured
threshold table is small.
"""

from __future__ import annotations

from math import gcd

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatpulse.config import DAY_MS
from chatpulse.operators.windows import pane_of, window_indexes


def closing_thresholds(df: DataFrame, t: str, pos: str, size_ms: int, hop_ms: int, grace_ms: int) -> DataFrame:
    """Per pane of ``df``, the arrival position that closes each of its windows.

    Returns ``_pane`` and ``_th``: an array, indexed by ``j``, of structs
    ``(j, closing)`` where ``closing`` is the earliest arrival among the rows
    of ``df`` with event time at or past the closing instant of the window
    starting ``j`` hops before the pane (null: it never closes).
    """
    n = window_indexes(size_ms, hop_ms)
    w = gcd(hop_ms, grace_ms) if grace_ms else hop_ms
    per_day = max(1, DAY_MS // w)

    buckets = df.groupBy(F.expr(f"`{t}` div {w}").alias("k")).agg(F.min(pos).alias("m"))
    m_type = buckets.schema["m"].dataType
    # From one scan of the bucket table: the bucket row itself (q = 0) and its pane's n query rows
    # (q = 1), each asking for the suffix minimum at a closing instant, in units of w.
    buckets_per_pane = hop_ms // w
    pane = F.expr(f"k div {buckets_per_pane}")
    data_row = F.struct(F.col("k"), F.col("m"), F.lit(0).alias("q"), F.lit(None).cast("long").alias("_pane"), F.lit(None).cast("int").alias("j"))
    query_rows = F.transform(
        F.sequence(F.lit(0), F.lit(n - 1)),
        lambda j: F.struct(
            F.floor(((pane - j) * F.lit(hop_ms) + F.lit(size_ms + grace_ms)) / F.lit(w)).cast("long").alias("k"),
            F.lit(None).cast(m_type).alias("m"),
            F.lit(1).alias("q"),
            pane.alias("_pane"),
            j.alias("j"),
        ),
    )
    rows = buckets.select(F.explode(F.concat(F.array(data_row), query_rows)).alias("r")).select("r.*")
    if buckets_per_pane > 1:
        # Several buckets share a pane and would repeat its queries.
        rows = rows.dropDuplicates(["k", "q", "_pane", "j"])
    both = rows.withColumn("day", F.expr(f"k div {per_day}"))

    # Suffix minimum within the day; at equal k the bucket row precedes the query row.
    within = Window.partitionBy("day").orderBy(F.col("k").desc(), F.col("q").asc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    answered = both.withColumn("s_in", F.min("m").over(within)).where(F.col("q") == 1)

    # Earliest arrival in any later day: a window over the small table of days.
    days = both.groupBy("day").agg(F.min("m").alias("dm"))
    later_days = Window.orderBy("day").rowsBetween(1, Window.unboundedFollowing)
    after = days.select("day", F.min("dm").over(later_days).alias("after"))

    closing = answered.join(after, "day", "left").select("_pane", "j", F.least("s_in", "after").alias("closing"))
    return closing.groupBy("_pane").agg(F.sort_array(F.collect_list(F.struct("j", "closing"))).alias("_th"))


def with_entry_mask(
    df: DataFrame, t: str, pos: str, size_ms: int, hop_ms: int, grace_ms: int, into: str = "entered", thresholds: DataFrame | None = None
) -> DataFrame:
    """Add ``into``: bit ``j`` set when the row enters the window ``j`` hops before its pane.

    ``df`` is both the population whose event times move stream time and the
    rows being tested; ``pos`` is an orderable arrival position, unique per
    source record (rows of one record, such as the mentions of one message,
    may share it).  ``thresholds`` holds the :func:`closing_thresholds` of a
    population that ``df`` is only a part of.
    """
    th = thresholds if thresholds is not None else closing_thresholds(df, t, pos, size_ms, hop_ms, grace_ms)
    tested = df.withColumn("_pane", pane_of(t, hop_ms)).join(th, "_pane")
    mask = F.aggregate(
        F.col("_th"),
        F.lit(0),
        lambda acc, x: acc
        + F.when(x["closing"].isNull() | (F.col(pos) < x["closing"]), F.pow(F.lit(2), x["j"]).cast("int")).otherwise(F.lit(0)),
    )
    return tested.withColumn(into, mask).drop("_pane", "_th")
