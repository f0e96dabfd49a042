"""Event time and output record formatting.

Event time stays an integer number of epoch milliseconds throughout, so
window arithmetic is exact integer arithmetic; ``event_time`` converts it to
a Spark timestamp only where a timestamp is wanted (watermarks, display).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def event_time(ms: Column) -> Column:
    """UTC instant ``ms`` milliseconds after the epoch."""
    return F.timestamp_millis(ms)


def with_event_time(df: DataFrame, ts_col: str = "timestamp", into: str = "t") -> DataFrame:
    """Keep rows with a non-negative payload timestamp and name it ``into``.

    A missing timestamp was already decoded as 0, which is a real time (the
    epoch); negative times are skipped.
    """
    return df.where(F.col(ts_col) >= 0).withColumn(into, F.col(ts_col))


def record_key(label: Column, start_ms: Column, end_ms: Column) -> Column:
    """Output record key ``<label>@<start ms>-><end ms>``."""
    return F.concat(label, F.lit("@"), start_ms.cast("string"), F.lit("->"), end_ms.cast("string"))


def to_output_records(df: DataFrame, label: str = "label", start: str = "window_start_ms", end: str = "window_end_ms", count: str = "count") -> DataFrame:
    """Add the string key/value pair written to a metric topic."""
    return df.withColumn("record_key", record_key(F.col(label), F.col(start), F.col(end))).withColumn(
        "record_value", F.col(count).cast("string")
    )


def console_line(record_key_col: Column, record_value_col: Column) -> Column:
    """One console line of the group-trends tap: ``key->value``."""
    return F.concat(record_key_col, F.lit("->"), record_value_col)
