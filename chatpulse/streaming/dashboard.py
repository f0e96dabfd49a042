"""A live dashboard joined from the three metric topics, kept current as their values change.

The topics are changelogs: values are replaced, re-sent or deleted at any time.  Each micro-batch
adds its records to a table of values, sliced by hour of window start, and then works out the
windows that it touches from the latest value of every key in their hours.  All progress is in
the checkpoint and in that table, so a restart goes on where the stream stopped, and a
micro-batch that runs again gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatpulse.config import ACTIVE_USERS, GROUP_TRENDS, MESSAGE_RATE
from chatpulse.operators.compaction import compact_metrics, latest_per_key, parse_record_key
from chatpulse.session import path_exists
from chatpulse.sources.records import METRIC_RECORD_SCHEMA
from chatpulse.streaming.runner import Layout
from chatpulse.streaming.sinks import BatchWriter
from chatpulse.streaming.sources import table_stream

COLUMNS = ["window_start_ms", "messages", "active_users", "mentions", "top_group"]
SLICE_MS = 3_600_000
HOPS = range(0, MESSAGE_RATE.size_ms, GROUP_TRENDS.size_ms)


def _covering(rows: DataFrame) -> DataFrame:
    """Group-trends rows once for each dashboard window that covers their own, as ``s``."""
    return rows.withColumn("s", F.explode(F.array(*(F.col("window_start_ms") - hop for hop in HOPS)))).where("s >= 0")


def dashboard(values: DataFrame) -> DataFrame:
    """One row per 60 s window with messages or active users, from current metric values (``topic, label``, bounds, ``count``).

    ``mentions`` and ``top_group`` come from the six 10 s windows inside it; of equal groups the first in UTF-8 order leads.
    """
    size = F.col("window_end_ms") - F.col("window_start_ms")
    counted = values.where(F.col("count").isNotNull())
    of = lambda spec: F.coalesce(F.sum(F.when(F.col("topic") == spec.topic, F.col("count"))), F.lit(0))
    whole = counted.where(F.col("topic").isin(MESSAGE_RATE.topic, ACTIVE_USERS.topic) & (size == MESSAGE_RATE.size_ms))
    whole = whole.groupBy(F.col("window_start_ms").alias("s")).agg(of(MESSAGE_RATE).alias("messages"), of(ACTIVE_USERS).alias("active_users"))
    groups = _covering(counted.where((F.col("topic") == GROUP_TRENDS.topic) & (size == GROUP_TRENDS.size_ms))).groupBy("s", "label").agg(F.sum("count").alias("n"))
    groups = groups.groupBy("s").agg(F.sum("n").alias("mentions"), F.min(F.struct(-F.col("n"), F.col("label").alias("label")))["label"].alias("top_group"))
    return whole.join(groups, "s", "left").select(F.col("s").alias("window_start_ms"), "messages", "active_users", F.coalesce("mentions", F.lit(0)).alias("mentions"), "top_group")


def dashboard_writer(values_path: str, windows_path: str) -> BatchWriter:
    """A ``foreachBatch`` writer that adds metric records to the values and the windows they touch to the dashboard."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        _, start, _ = parse_record_key(F.col("key"))
        fresh = batch.withColumn("window_start_ms", start).where(F.col("window_start_ms").isNotNull()).withColumn("slice", F.expr(f"window_start_ms div {SLICE_MS}"))
        fresh.drop("window_start_ms").write.mode("append").partitionBy("slice").parquet(values_path)
        if not path_exists(spark, values_path):
            return
        # A group's window lies in up to six dashboard windows, and each of those needs the groups of a minute.
        touched = _covering(fresh.select("window_start_ms")).select("s").distinct()
        slices = [row[0] for row in touched.select(F.explode(F.array(F.expr(f"s div {SLICE_MS}"), F.expr(f"(s + {HOPS[-1]}) div {SLICE_MS}")))).distinct().collect()]
        held = spark.read.schema(f"{METRIC_RECORD_SCHEMA}, slice long").parquet(values_path).where(F.col("slice").isin(slices))
        rows = touched.withColumnRenamed("s", "window_start_ms").join(dashboard(compact_metrics(held)), "window_start_ms", "left")
        rows.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(windows_path)

    return write


def start_dashboard(spark: SparkSession, records_path: str, layout: Layout, once: bool = False, max_files_per_trigger: int | None = None, interval: str = "10 seconds") -> StreamingQuery:
    """Keep the dashboard of a folder of metric topic records current in ``tables/dashboard``."""
    records = table_stream(spark, records_path, METRIC_RECORD_SCHEMA, max_files_per_trigger=max_files_per_trigger)
    write = dashboard_writer(layout.table("metric_values"), layout.table("dashboard"))
    writer = records.writeStream.foreachBatch(write).option("checkpointLocation", layout.checkpoint("dashboard"))
    return (writer.trigger(availableNow=True) if once else writer.trigger(processingTime=interval)).start()


def read_dashboard(spark: SparkSession, layout: Layout) -> DataFrame:
    """The dashboard as it stands: the latest row of every window that still has a value."""
    schema = "window_start_ms long, messages long, active_users long, mentions long, top_group string, batch_id long"
    rows = spark.read.schema(schema).parquet(layout.table("dashboard"))
    return latest_per_key(rows, ["window_start_ms"], ["batch_id"], COLUMNS[1:]).where(F.col("messages").isNotNull()).select(*COLUMNS)
