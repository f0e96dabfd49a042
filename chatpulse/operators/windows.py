"""Hopping and tumbling window counts over integer event time.

Windows are ``[s, s + size)`` in epoch milliseconds with ``s`` a non-negative
multiple of ``hop``; a time lies in every window that contains it, so with a
60 s size and 10 s hop each row counts in six windows (fewer near the epoch).

When the size is a multiple of the hop (all metrics here), counting goes
through panes: rows are first counted per ``hop``-wide pane (one row in, one
pane out, with map-side partial aggregation before the shuffle), and only the
small pane table is expanded into the ``size / hop`` windows that cover each
pane.  This avoids multiplying every input row by the number of windows it
lies in.  A per-row bitmask (``entered``) restricts a row to some of its
windows, which is how the lateness limit is applied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def window_indexes(size_ms: int, hop_ms: int) -> int:
    """Number of windows covering one pane; requires ``size`` to be a multiple of ``hop``."""
    if size_ms % hop_ms:
        raise ValueError("window size must be a multiple of the hop")
    return size_ms // hop_ms


def pane_of(t: str, hop_ms: int) -> Column:
    """Index of the ``hop``-wide pane holding time column ``t`` (exact integer division, ``t`` >= 0)."""
    return F.expr(f"`{t}` div {int(hop_ms)}")


def count_windows(
    df: DataFrame,
    keys: list[str],
    t: str,
    size_ms: int,
    hop_ms: int,
    entered: str | None = None,
    count_name: str = "count",
) -> DataFrame:
    """Count rows per (``keys``, window).

    ``entered``, when given, is an integer column whose bit ``j`` says that the
    row enters the window starting ``j`` hops before its own pane.  Returns
    ``keys`` + ``window_start_ms``, ``window_end_ms`` and the count, with one row
    per window that holds at least one entry.
    """
    return windows_of_panes(count_panes(df, keys, t, hop_ms, entered), keys, size_ms, hop_ms, count_name)


def count_panes(df: DataFrame, keys: list[str], t: str, hop_ms: int, entered: str | None = None) -> DataFrame:
    """Rows per (``keys``, ``_pane``), and per ``_mask`` of entered windows if given, as ``_n``."""
    group = [*keys, pane_of(t, hop_ms).alias("_pane")]
    if entered is not None:
        group.append(F.col(entered).alias("_mask"))
    return df.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))


def windows_of_panes(panes: DataFrame, keys: list[str], size_ms: int, hop_ms: int, count_name: str = "count") -> DataFrame:
    """Window counts from the pane counts of :func:`count_panes`."""
    n = window_indexes(size_ms, hop_ms)
    expanded = panes.withColumn("_j", F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
    start = (F.col("_pane") - F.col("_j")) * F.lit(hop_ms)
    keep = start >= 0
    if "_mask" in panes.columns:
        keep = keep & (F.col("_mask").bitwiseAND(F.pow(F.lit(2), F.col("_j")).cast("int")) != 0)
    return (
        expanded.where(keep)
        .groupBy(*keys, start.alias("window_start_ms"))
        .agg(F.sum("_n").cast("long").alias(count_name))
        .withColumn("window_end_ms", F.col("window_start_ms") + F.lit(size_ms))
        .select(*keys, "window_start_ms", "window_end_ms", count_name)
    )


def explode_windows(df: DataFrame, t: str, size_ms: int, hop_ms: int, entered: str | None = None) -> DataFrame:
    """One row per (row, window it enters), with ``window_start_ms``/``window_end_ms``.

    Used where each (row, window) pair is itself an output row, as in the
    changelog; plain counts should use :func:`count_windows`.
    """
    n = window_indexes(size_ms, hop_ms)
    pane = pane_of(t, hop_ms)
    out = df.withColumn("_j", F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
    start = (pane - F.col("_j")) * F.lit(hop_ms)
    keep = start >= 0
    if entered is not None:
        keep = keep & (F.col(entered).bitwiseAND(F.pow(F.lit(2), F.col("_j")).cast("int")) != 0)
    return (
        out.where(keep)
        .withColumn("window_start_ms", start)
        .withColumn("window_end_ms", start + F.lit(size_ms))
        .drop("_j")
    )
