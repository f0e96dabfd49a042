"""Time-bounded, self-refreshing repeat detection.

For a duration ``d`` (``left = d div 2``, ``right = d - left``), a row with a
non-null id is a *repeat* when an earlier-arrived row with the same id has
event time in ``[t - left, t + right]`` (both ends inclusive), whether that
earlier row was itself a repeat or not.  Rows with a null id are never
repeats.  The non-repeats are the starts of activity bursts: on time-ordered
input, the first message after a silence longer than ``d / 2``.

Because every earlier arrival counts, the rule is not recursive: a row is a
repeat exactly when the earliest arrival among same-id rows in its time range
arrived before it.  That earliest arrival depends only on the row's id and
time, so the rows are first reduced to the earliest arrival per (id, time), a
partial aggregate.  What is left has at most one row per id and millisecond,
however many messages an id sends, and is answered by running minima within
panes of time.  The panes are dealt over as many tasks as the rows need, so a
longer history takes more tasks, not larger ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TASK_ROWS = 1 << 17


def split_duration(duration_ms: int) -> tuple[int, int]:
    """``(left, right)`` reach of a repeat duration; below 1 ms is an error."""
    if duration_ms < 1:
        raise ValueError("repeat duration must be at least 1 ms")
    left = duration_ms // 2
    return left, duration_ms - left


def flag_repeats(df: DataFrame, id_col: Column, t: str, pos: str, duration_ms: int, into: str = "is_repeat") -> DataFrame:
    """Add boolean ``into`` to every row of ``df``.

    ``id_col`` is any column expression (null: never a repeat, remembers
    nothing); ``t`` is the event time in ms and ``pos`` an orderable arrival
    position, unique among the rows of an id.
    """
    return flag_repeats_for(df, id_col, t, pos, {into: duration_ms})


def flag_repeats_for(df: DataFrame, id_col: Column, t: str, pos: str, durations: dict[str, int]) -> DataFrame:
    """Add one repeat flag per entry of ``durations`` (column name -> duration), all from one reduction and one join.

    The reduced table has one row per (id, time), so where an id has very many
    rows at one time, adaptive execution splits that side of the join.
    """
    if df.isStreaming:
        raise ValueError("flag_repeats works on batch frames; use chatpulse.streaming.repeats.flag_batches for streams")
    rows = df.withColumns({"_id": id_col, "_t": F.col(t)})
    known = rows.where(F.col("_id").isNotNull())
    firsts = known.groupBy("_id", "_t").agg(F.min(pos).alias("_first"))
    tasks = -(-df.count() * len(durations) // TASK_ROWS)
    flagged = known.join(earliest_in_reach(firsts, durations, tasks), ["_id", "_t"])
    flags = [(F.col(f"_reach_{name}") < F.col(pos)).alias(name) for name in durations]
    without_id = rows.where(F.col("_id").isNull()).select(*df.columns, *(F.lit(False).alias(name) for name in durations))
    return flagged.select(*df.columns, *flags).unionByName(without_id)


def earliest_in_reach(firsts: DataFrame, durations: dict[str, int], tasks: int = 1) -> DataFrame:
    """For each (``_id``, ``_t``), the least ``_first`` of the id's rows within reach, as ``_reach_<name>`` per duration.

    With panes ``duration + 1`` ms wide, the reach ``[t - left, t + right]`` is
    either exactly one pane or a suffix of one pane plus a prefix of the next.
    Every row therefore asks twice, placed at the two ends of its reach among
    the rows of a pane: for a running minimum in descending and in ascending time.

    ``tasks`` is the least number of tasks to sort the panes in.  Adaptive execution
    would join small compressed partitions until there is one per core, and the
    sorts would then need memory in proportion to the input.
    """

    def entry(name: str, width: int, at: Column, kind: int) -> Column:
        return F.struct(F.lit(name).alias("name"), (at - F.pmod(at, F.lit(width))).alias("pane"), at.alias("at"), F.lit(kind).alias("kind"))

    entries = []
    for name, duration in durations.items():
        left, right = split_duration(duration)
        low, high = (entry(name, duration + 1, at, kind) for at, kind in ((F.col("_t") - left, 1), (F.col("_t") + right, 2)))
        entries += [entry(name, duration + 1, F.col("_t"), 0), low, F.when(low["pane"] != high["pane"], high)]
    placed = firsts.select("_id", "_t", "_first", F.explode(F.array_compact(F.array(*entries))).alias("_e")).select("_id", "_t", "_first", "_e.*")
    if tasks > firsts.sparkSession.sparkContext.defaultParallelism:
        placed = placed.repartition(tasks, "_id", "name", "pane")
    pane = Window.partitionBy("_id", "name", "pane")
    # Rows sort before questions at equal times: both ends of the reach are inclusive.
    suffix = pane.orderBy(F.col("at").desc(), "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prefix = pane.orderBy("at", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    arrived = F.when(F.col("kind") == 0, F.col("_first"))
    asked = placed.withColumns({"_after": F.min(arrived).over(suffix), "_before": F.min(arrived).over(prefix)})
    answer = F.when(F.col("kind") == 1, F.col("_after")).when(F.col("kind") == 2, F.col("_before"))
    return asked.groupBy("_id", "_t").agg(*(F.min(F.when(F.col("name") == name, answer)).alias(f"_reach_{name}") for name in durations))
