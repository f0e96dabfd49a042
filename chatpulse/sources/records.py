"""Raw topic records, message history and metric topic records.

A topic record has the columns of Spark's Kafka source: ``key`` and ``value``
(binary), ``partition``, ``offset`` and the broker ``timestamp``.  Offline, a
Parquet table with those columns stands in for the topic.

Arrival order across partitions is (broker timestamp, partition, offset);
within one partition it is the offset.  ``arrival`` packs that order into one
comparable struct so that ``min``/``<`` work on it directly.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_COLUMNS = ("key", "value", "partition", "offset", "timestamp")
RECORD_SCHEMA = "key binary, value binary, partition int, offset bigint, timestamp timestamp"
MESSAGE_LOG_SCHEMA = "seq bigint, sender string, content string, timestamp bigint, topics array<string>, topic string"
SMALL_TOPIC_BYTES = 1 << 30
METRIC_RECORD_SCHEMA = "topic string, partition int, offset bigint, key string, value string, timestamp timestamp"


def table_path(folder: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside ``folder``."""
    return os.path.join(folder, f"{name}.parquet")


def read_chat_records(spark: SparkSession, folder: str) -> DataFrame:
    """Raw chat topic records (batch), exactly as landed."""
    return spark.read.schema(RECORD_SCHEMA).parquet(table_path(folder, "chat_records"))


def read_message_log(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded message history, one row per received message, ordered by ``seq``."""
    return spark.read.schema(MESSAGE_LOG_SCHEMA).parquet(table_path(folder, "message_log"))


def read_metric_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records read back from the three metric output topics."""
    return spark.read.schema(METRIC_RECORD_SCHEMA).parquet(table_path(folder, "metric_records"))


def arrival(broker_ts: str = "timestamp", partition: str = "partition", offset: str = "offset") -> Column:
    """Arrival position of a topic record as an orderable struct."""
    return F.struct(F.col(broker_ts).alias("ts"), F.col(partition).alias("partition"), F.col(offset).alias("offset"))


def broker_ms(col: str = "timestamp") -> Column:
    """Broker time in epoch milliseconds, microseconds truncated."""
    return F.expr(f"unix_micros(`{col}`) div 1000")


def one_per_record(df: DataFrame) -> DataFrame:
    """Keep one row per (partition, offset).

    Producer retries re-deliver identical rows, so any copy may stand for the
    record.  Call this after projecting down to the columns a job needs: the
    shuffle then moves slim rows, and partial aggregation drops the copies
    that share a map task before the exchange.
    """
    return df.dropDuplicates(["partition", "offset"])


def spread_for_parsing(records: DataFrame) -> DataFrame:
    """Spread a small topic read over all cores before the payloads are parsed.

    A small table may be one row group, which one task would scan and parse.
    Up to ``SMALL_TOPIC_BYTES`` the records are hash-distributed by (partition,
    offset) first, and the later one-row-per-record step finds them placed by
    its key.  Payloads of a larger topic are parsed where they are read and
    never shuffled.
    """
    if records.isStreaming:
        return records
    try:
        cores = records.sparkSession.sparkContext.defaultParallelism
        size = int(records._jdf.queryExecution().optimizedPlan().stats().sizeInBytes().toString())
    except Exception:
        # Sessions without a local context (remote clients) cannot report sizes; leave the scan as it is.
        return records
    if size <= SMALL_TOPIC_BYTES:
        return records.repartition(cores, "partition", "offset")
    return records


def write_quarantine(judged: DataFrame, path: str) -> None:
    """Write the rejected records of ``judged`` (``partition, offset, value, reason``) to a new folder."""
    judged.where(F.col("reason").isNotNull()).select("partition", "offset", "value", "reason").write.parquet(path)
