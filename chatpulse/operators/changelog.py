"""Changelog emission: the running count a window holds after each entry.

A metric topic receives one update per entry: a window that ``n`` rows enter
is written with counts ``1, 2, ..., n`` in arrival order, and its last value
is the final count.  In batch that is a row number per window in arrival
order.

A window can be hot (the global message-rate key puts a whole minute of
traffic into one window), so the ranking is split in two levels: rows are
ranked within (window, coarse arrival slice) and offset by the number of
entries in earlier slices of the same window, which comes from a small
per-slice count table.  The coarse slice must be a non-decreasing function
of the arrival position, such as the broker second.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_count(df: DataFrame, keys: list[str], order: str, coarse: Column, into: str = "count") -> DataFrame:
    """Add ``into`` = 1-based position of each row within its ``keys`` group in ``order``."""
    sliced = df.withColumn("_slice", coarse)
    per_slice = sliced.groupBy(*keys, "_slice").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_slice.select(*keys, "_slice", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    ranked = sliced.join(offsets, [*keys, "_slice"])
    within = Window.partitionBy(*keys, "_slice").orderBy(F.col(order))
    return ranked.withColumn(into, (F.row_number().over(within) + F.col("_offset")).cast("long")).drop("_slice", "_offset")
