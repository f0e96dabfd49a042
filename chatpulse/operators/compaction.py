"""Compacted views of metric changelogs.

Metric topics are changelogs: one key is written many times as its count
rises, and restarts may resend earlier records.  These operators read such a
log the way a compacted topic would be read: the latest value per key, with
null values deleting the key.  All of them are grouped aggregations
(``max`` of an ordering struct), so partial aggregation shrinks the data
before any shuffle and no per-key sort is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: list[str], payload: list[str]) -> DataFrame:
    """The last row per ``keys`` by ``order`` (lexicographic), keeping ``payload`` columns."""
    last = F.max(F.struct(*(F.col(c) for c in order), *(F.col(c) for c in payload))).alias("_last")
    return df.groupBy(*keys).agg(last).select(*keys, *(F.col(f"_last.{c}").alias(c) for c in payload))


def parse_record_key(key: Column) -> tuple[Column, Column, Column]:
    """Split ``<label>@<start>-><end>`` into label and window bounds.

    The label is the text before the last ``@`` (labels may contain ``@``);
    bounds are null unless the text after it is ``digits->digits``.
    """
    label = F.when(F.instr(key, "@") > 0, F.regexp_extract(key, r"(?s)^(.*)@[^@]*$", 1))
    tail = F.substring_index(key, "@", -1)
    bounds = r"^([0-9]+)->([0-9]+)$"
    matched = F.instr(key, "@") > 0
    start = F.when(matched & tail.rlike(bounds), F.regexp_extract(tail, bounds, 1).try_cast("bigint"))
    end = F.when(matched & tail.rlike(bounds), F.regexp_extract(tail, bounds, 2).try_cast("bigint"))
    return label, start, end


def parse_count(value: Column) -> Column:
    """A count written as decimal text, surrounding spaces allowed; else null."""
    trimmed = F.trim(value)
    return F.when(trimmed.rlike(r"^[+-]?[0-9]+$"), trimmed.try_cast("bigint"))


def compact_metrics(records: DataFrame) -> DataFrame:
    """Latest value per (topic, key) of metric topic records, parsed.

    Order is (timestamp, partition, offset); a key whose latest value is null
    is deleted.
    """
    latest = latest_per_key(records, ["topic", "key"], ["timestamp", "partition", "offset"], ["value"]).where(F.col("value").isNotNull())
    label, start, end = parse_record_key(F.col("key"))
    return latest.select(
        "topic",
        "key",
        label.alias("label"),
        start.alias("window_start_ms"),
        end.alias("window_end_ms"),
        "value",
        parse_count(F.col("value")).alias("count"),
    )


def resend_summary(records: DataFrame) -> DataFrame:
    """Per topic: records, resends (repeats of an earlier key and value) and distinct keys.

    The first record of each (topic, key, value) is original and every later
    one a resend, so resends = records - distinct (key, value) pairs; this
    needs no ordering at all.
    """
    pairs = records.groupBy("topic", "key", "value").agg(F.count(F.lit(1)).alias("n"))
    per_key = pairs.groupBy("topic", "key").agg(F.sum("n").alias("n"), F.sum(F.col("n") - 1).alias("dup"))
    return per_key.groupBy("topic").agg(
        F.sum("n").cast("long").alias("records"),
        F.sum("dup").cast("long").alias("resends"),
        F.count(F.lit(1)).cast("long").alias("keys"),
    )


def upsert(existing: DataFrame, fresh: DataFrame, keys: list[str], value: str = "value") -> DataFrame:
    """Merge ``fresh`` into ``existing`` by ``keys``: fresh values replace stored ones.

    Returns ``keys``, ``value`` and ``source`` ('new' or 'existing').  Applying
    the same fresh rows again gives the same table.
    """
    old = existing.select(*keys, F.col(value).alias("_old"))
    new = fresh.select(*keys, F.col(value).alias("_new"), F.lit(True).alias("_fresh"))
    merged = old.join(new, keys, "full_outer")
    return merged.select(
        *keys,
        F.when(F.col("_fresh"), F.col("_new")).otherwise(F.col("_old")).alias(value),
        F.when(F.col("_fresh"), F.lit("new")).otherwise(F.lit("existing")).alias("source"),
    )
