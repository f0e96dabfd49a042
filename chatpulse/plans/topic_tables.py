"""Decoding, quarantine and monitoring jobs over the chat topic and the metric topics.

- :func:`decode_messages` / :func:`decode_rejects` split the topic into typed
  messages and quarantined records (every record lands in exactly one);
  :func:`write_decoded` writes both in one pass.
- :func:`partition_message_rate` and :func:`decode_reject_rate` watch the
  topic itself in broker time: partition balance and payload health.
- :func:`metric_compaction`, :func:`metric_resends` and :func:`metric_upsert`
  read the metric output topics back as compacted tables.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatpulse.functions.fields import field_kinds
from chatpulse.functions.messages import rejection, with_decoded
from chatpulse.operators.compaction import compact_metrics, resend_summary, upsert
from chatpulse.operators.windows import count_windows
from chatpulse.session import list_names, materialize, path_exists
from chatpulse.sources.records import broker_ms, one_per_record, spread_for_parsing, write_quarantine

DECODED_COLUMNS = ["partition", "offset", "sender", "content", "timestamp", "topics", "topic"]


def decode_records(records: DataFrame) -> DataFrame:
    """Every distinct record with its payload decoded and a rejection ``reason`` (null if accepted).

    Copies are dropped after decoding, and only rejected records keep their
    raw value, so the one-row-per-record shuffle moves decoded rows, not
    payloads.
    """
    decoded = with_decoded(spread_for_parsing(records.select("partition", "offset", "value")))
    slim = decoded.select("partition", "offset", F.when(F.col("msg.reason").isNotNull(), F.col("value")).alias("value"), "msg")
    return one_per_record(slim)


def decode_messages(records: DataFrame, on_error: str = "quarantine") -> DataFrame:
    """Typed messages of the accepted records, one row per (partition, offset).

    ``on_error="fail"`` stops the job at the first rejected payload, as a
    strict consumer would; ``"quarantine"`` (the default) leaves rejected
    records to :func:`decode_rejects`.
    """
    decoded = decode_records(records)
    if on_error == "fail":
        decoded = decoded.withColumn(
            "msg", F.when(F.col("msg.reason").isNull(), F.col("msg")).otherwise(F.raise_error(F.concat(F.lit("rejected payload: "), F.col("msg.reason"))))
        )
    elif on_error != "quarantine":
        raise ValueError("on_error must be 'quarantine' or 'fail'")
    return decoded.where(F.col("msg.reason").isNull()).select("partition", "offset", *(F.col(f"msg.{c}").alias(c) for c in DECODED_COLUMNS[2:]))


def decode_rejects(records: DataFrame) -> DataFrame:
    """Records whose payload fails validation, with the value unchanged and a reason."""
    decoded = decode_records(records)
    return decoded.where(F.col("msg.reason").isNotNull()).select("partition", "offset", "value", F.col("msg.reason").alias("reason"))


def write_decoded(records: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Decode once and write both outcomes in one pass; return the messages and the quarantined records.

    ``path`` becomes a table with the folders ``outcome=accepted`` and ``outcome=rejected``.
    """
    message = [F.col(f"msg.{c}").alias(c) for c in DECODED_COLUMNS[2:]]
    outcome = F.when(F.col("reason").isNull(), "accepted").otherwise("rejected")
    judged = decode_records(records).select("partition", "offset", *message, "value", F.col("msg.reason").alias("reason"))
    judged.withColumn("outcome", outcome).write.partitionBy("outcome").parquet(path)
    written = records.sparkSession.read.schema(judged.withColumn("outcome", outcome).schema).parquet(path)
    accepted, rejected = (written.where(F.col("outcome") == o) for o in ("accepted", "rejected"))
    return accepted.select(*DECODED_COLUMNS), rejected.select("partition", "offset", "value", "reason")


def partition_message_rate(records: DataFrame, size_ms: int = 60_000, hop_ms: int = 10_000) -> DataFrame:
    """Records per topic partition per window of broker time, whatever the payload."""
    slim = one_per_record(records.select("partition", "offset", "timestamp")).select("partition", broker_ms("timestamp").alias("t"))
    counts = count_windows(slim, ["partition"], "t", size_ms, hop_ms)
    return counts.select("partition", "window_start_ms", "window_end_ms", "count")


def payload_fields(records: DataFrame) -> DataFrame:
    """Which top-level fields and JSON kinds payloads carry: ``field, kind, records, first_seen, last_seen``.

    Profiled are the values that begin with one well-formed JSON object, whatever its fields.  For the
    fields of the message format, kind ``missing`` counts the profiled records without them.
    """
    profiled = one_per_record(field_kinds(records.select("partition", "offset", "timestamp", "value")))
    return profiled.select("timestamp", F.inline("fields")).groupBy("field", "kind").agg(
        F.count("*").alias("records"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")
    )


def decode_reject_rate(records: DataFrame, size_ms: int = 10_000, quarantine: str | None = None) -> DataFrame:
    """Records and rejected records per tumbling window of broker time.

    ``quarantine`` names a new folder for the rejected records; the topic is still decoded once.
    """
    decoded = with_decoded(spread_for_parsing(records.select("partition", "offset", "timestamp", "value")))
    slim = one_per_record(decoded.select("partition", "offset", "timestamp", *rejection()))
    if quarantine:
        slim = materialize(slim, "judged-records")
        write_quarantine(slim, quarantine)
    judged = slim.select(
        F.expr(f"floor((unix_micros(timestamp) div 1000) / {size_ms})").cast("long").alias("w"),
        F.col("reason").isNotNull().alias("rejected"),
    )
    return judged.groupBy("w").agg(
        F.count(F.lit(1)).alias("records"), F.count(F.when(F.col("rejected"), F.lit(1))).alias("rejected")
    ).select(
        (F.col("w") * F.lit(size_ms)).alias("window_start_ms"),
        (F.col("w") * F.lit(size_ms) + F.lit(size_ms)).alias("window_end_ms"),
        "records",
        "rejected",
    )


# -- metric topics ---------------------------------------------------------------------------


def metric_compaction(metric_records: DataFrame) -> DataFrame:
    """Latest value per (topic, key) of the metric topics, parsed into label, window and count."""
    return compact_metrics(metric_records)


def metric_resends(metric_records: DataFrame) -> DataFrame:
    """At-least-once resends per metric topic."""
    return resend_summary(metric_records)


def metric_audit(metric_records: DataFrame, expected_metrics: DataFrame) -> DataFrame:
    """Keys on which the published metric topics and recomputed metrics disagree.

    Returns ``topic, key, status, published_value, expected_count``; ``status`` is ``missing`` (only expected),
    ``extra`` (only published) or ``wrong``.  A key whose latest published value is null counts as not published.
    """
    published = compact_metrics(metric_records).select("topic", "key", F.col("value").alias("published_value"), F.col("count").alias("_published"), F.lit(True).alias("_is_published"))
    expected = expected_metrics.select("topic", F.col("record_key").alias("key"), F.col("count").alias("expected_count"))
    status = (
        F.when(F.col("_is_published").isNull(), "missing")
        .when(F.col("expected_count").isNull(), "extra")
        .when(~F.col("_published").eqNullSafe(F.col("expected_count")), "wrong")
    )
    both = published.join(expected, ["topic", "key"], "full_outer").withColumn("status", status)
    return both.where(F.col("status").isNotNull()).select("topic", "key", "status", "published_value", "expected_count")


def metric_upsert(existing_records: DataFrame, fresh_metrics: DataFrame) -> DataFrame:
    """Merge freshly computed metrics into the compacted metric table.

    ``existing_records`` are metric topic records (compacted first);
    ``fresh_metrics`` has ``topic, record_key, record_value`` as produced by
    the metric jobs.
    """
    existing = compact_metrics(existing_records).select("topic", "key", "value")
    fresh = fresh_metrics.select("topic", F.col("record_key").alias("key"), F.col("record_value").alias("value"))
    return upsert(existing, fresh, ["topic", "key"])


_SNAPSHOT = re.compile(r"^snapshot=(\d+)$")


def latest_snapshot(table_path: str, spark) -> str | None:
    """Folder of the newest finished snapshot of a snapshotted table, or None.

    A snapshot whose write did not end has no success marker and is passed over.
    """
    done = [name for name in list_names(spark, table_path) if _SNAPSHOT.match(name) and path_exists(spark, f"{table_path}/{name}/_SUCCESS")]
    return f"{table_path.rstrip('/')}/{max(done, key=_snapshot_number)}" if done else None


def _snapshot_number(name: str) -> int:
    return int(name.rsplit("=", 1)[1])


def write_upsert(fresh_metrics: DataFrame, table_path: str, metric_records: DataFrame | None = None) -> str:
    """Upsert ``fresh_metrics`` into the compacted table at ``table_path``.

    A table without a finished snapshot starts from the compacted ``metric_records``, if given.

    The table is a folder of numbered snapshots; the merge reads the newest
    and writes the next, so readers always see a complete table and nothing
    is deleted.  Re-running with the same fresh rows writes an identical
    snapshot.  Returns the new snapshot folder.
    """
    spark = fresh_metrics.sparkSession
    current = latest_snapshot(table_path, spark)
    fresh = fresh_metrics.select("topic", F.col("record_key").alias("key"), F.col("record_value").alias("value"))
    if current:
        existing = spark.read.parquet(current).select("topic", "key", "value")
    elif metric_records is not None:
        existing = compact_metrics(metric_records).select("topic", "key", "value")
    else:
        existing = spark.createDataFrame([], "topic string, key string, value string")
    number = 1 + max((_snapshot_number(name) for name in list_names(spark, table_path) if _SNAPSHOT.match(name)), default=-1)
    target = f"{table_path.rstrip('/')}/snapshot={number}"
    upsert(existing, fresh, ["topic", "key"]).write.parquet(target)
    return target
