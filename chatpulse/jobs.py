"""Batch jobs, each a function of ``(spark, folder)`` returning a DataFrame.

``folder`` holds the input tables as Parquet: ``chat_records`` (raw topic
records), ``message_log`` (decoded message history) and ``metric_records``
(records read back from the metric topics).  Each job reads only the tables
it needs, whole; nothing is collected.  Jobs that write tables put them under
``output``, by default a new folder in the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.config import ACTIVE_USERS, GROUP_TRENDS, MESSAGE_RATE
from chatpulse.plans import audience, corrections, history, publishing, topic_metrics, topic_tables
from chatpulse.session import materialize, new_folder
from chatpulse.sources.records import read_chat_records, read_message_log, read_metric_records

# -- the three metrics from the raw topic -------------------------------------------------------


def message_rate(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Messages per 60 s window every 10 s, with the 24 h lateness limit, as output records.

    Writes its topic's records and the quarantined payloads under ``output``.
    """
    output = output or new_folder(spark, "message_rate")
    counts = topic_metrics.message_rate(read_chat_records(spark, folder), quarantine=f"{output}/quarantine")
    return topic_metrics.published(counts, f"{output}/{MESSAGE_RATE.topic}")


def group_trends(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Mentions per chat group per 10 s window, with the 24 h lateness limit, as output records.

    Writes its topic's records and the quarantined payloads under ``output`` and prints each update of a count.
    """
    output = output or new_folder(spark, "group_trends")
    messages = topic_metrics.decoded_messages(read_chat_records(spark, folder), ["topics"], quarantine=f"{output}/quarantine")
    written = topic_metrics.published(topic_metrics.group_trends_from(messages), f"{output}/{GROUP_TRENDS.topic}")
    topic_metrics.print_lines(topic_metrics.update_lines(topic_metrics.group_trends_updates_from(messages)))
    return written


def active_users(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Sender burst starts per 60 s window every 10 s, as output records.

    Writes its topic's records and the quarantined payloads under ``output``.
    """
    output = output or new_folder(spark, "active_users")
    counts = topic_metrics.active_users(read_chat_records(spark, folder), quarantine=f"{output}/quarantine")
    return topic_metrics.published(counts, f"{output}/{ACTIVE_USERS.topic}")


def all_metrics(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The three metrics over one read of the topic, tagged with their output topic.

    Writes each metric's records to its own ``topic=`` folder under ``output``, beside the quarantined payloads.
    """
    output = output or new_folder(spark, "all_metrics")
    counts = topic_metrics.all_metrics(read_chat_records(spark, folder), quarantine=f"{output}/quarantine")
    return topic_metrics.published(counts, f"{output}/metrics")


def publish_metrics(spark: SparkSession, folder: str, output: str | None = None, strict: bool = False) -> DataFrame:
    """The three metrics published in one run, with an account of every record per output topic.

    Writes the output records and the quarantine under ``output`` and prints each group-trends update.  A
    ``strict`` run ends with an error at the first record that it may not pass over.
    """
    return publishing.publish_metrics(read_chat_records(spark, folder), output or new_folder(spark, "publish_metrics"), strict)


def strict_run_stops(spark: SparkSession, folder: str) -> DataFrame:
    """Where a strict run of each metric stops in each partition of the topic."""
    return publishing.strict_run_stops(read_chat_records(spark, folder))


def replay_rejects(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Metric values that change once quarantined records with unknown fields become messages.

    Writes the messages, what is still in quarantine, and the corrected metrics under ``output``.
    """
    return corrections.replay_rejects(read_chat_records(spark, folder), output or new_folder(spark, "replay_rejects"))


def active_user_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Every accepted record marked as a burst start or a repeat of its sender."""
    return topic_metrics.active_user_flags(read_chat_records(spark, folder))


def active_users_by_record_key(spark: SparkSession, folder: str) -> DataFrame:
    """Active users with the raw record key as the repeat id."""
    return topic_metrics.active_users_by_record_key(read_chat_records(spark, folder))


def active_users_partition_local(spark: SparkSession, folder: str) -> DataFrame:
    """Active users with repeat memory local to each topic partition."""
    return topic_metrics.active_users_partition_local(read_chat_records(spark, folder))


def message_rate_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Every message-rate update, one per (record, window it enters)."""
    return topic_metrics.message_rate_changelog(read_chat_records(spark, folder))


def group_trends_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Every group-trends update, one per (mention, window it enters)."""
    return topic_metrics.group_trends_changelog(read_chat_records(spark, folder))


def active_users_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Every active-users update, one per (burst start, window it enters)."""
    return topic_metrics.active_users_changelog(read_chat_records(spark, folder))


def group_trends_console(spark: SparkSession, folder: str) -> DataFrame:
    """The console lines of the group-trends tap, printed by the executors and returned."""
    return topic_metrics.printed(topic_metrics.group_trends_console(read_chat_records(spark, folder)))


def event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted topic records with their event time."""
    return topic_metrics.event_times(read_chat_records(spark, folder))


def constant_key(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted topic records re-keyed to the constant label the global metrics count under."""
    return topic_metrics.labelled(read_chat_records(spark, folder))


def explode_groups(spark: SparkSession, folder: str) -> DataFrame:
    """One row per group mention of each accepted topic record."""
    return topic_metrics.group_rows(read_chat_records(spark, folder))


def drop_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Topic records left after dropping sender repeats."""
    return topic_metrics.burst_start_rows(read_chat_records(spark, folder))


def flag_repeats_by_expr(spark: SparkSession, folder: str) -> DataFrame:
    """Topic records flagged as repeats of a caller-defined id (the raw record key)."""
    return topic_metrics.key_repeat_flags(read_chat_records(spark, folder))


def hopping_count(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted topic records per 60 s window every 10 s, without the lateness limit."""
    return topic_metrics.hopping_counts(read_chat_records(spark, folder))


def tumbling_count(spark: SparkSession, folder: str) -> DataFrame:
    """Group mentions per 10 s window, without the lateness limit."""
    return topic_metrics.tumbling_counts(read_chat_records(spark, folder))


def format_records(spark: SparkSession, folder: str) -> DataFrame:
    """The message-rate output records as key/value strings."""
    return topic_metrics.output_records(read_chat_records(spark, folder))


# -- the topic itself ---------------------------------------------------------------------------


def decode_messages(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Typed messages of the records whose payload passes validation.

    Writes them and the quarantined payloads under ``output``, one ``outcome=`` folder each.
    """
    output = output or new_folder(spark, "decode_messages")
    return topic_tables.write_decoded(read_chat_records(spark, folder), f"{output}/decoded")[0]


def decode_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined records: payloads that fail validation, with a reason."""
    return topic_tables.decode_rejects(read_chat_records(spark, folder))


def partition_message_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Records per partition per 60 s window every 10 s of broker time."""
    return topic_tables.partition_message_rate(read_chat_records(spark, folder))


def decode_reject_rate(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Records and rejected records per 10 s window of broker time.

    Writes the rejected records under ``output``.
    """
    output = output or new_folder(spark, "decode_reject_rate")
    return topic_tables.decode_reject_rate(read_chat_records(spark, folder), quarantine=f"{output}/quarantine")


def payload_fields(spark: SparkSession, folder: str) -> DataFrame:
    """The fields and JSON kinds that raw payloads carry, and since when."""
    return topic_tables.payload_fields(read_chat_records(spark, folder))


# -- metric topics ------------------------------------------------------------------------------


def metric_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Latest value per key of the metric topics, parsed."""
    return topic_tables.metric_compaction(read_metric_records(spark, folder))


def metric_resends(spark: SparkSession, folder: str) -> DataFrame:
    """At-least-once resends per metric topic."""
    return topic_tables.metric_resends(read_metric_records(spark, folder))


def metric_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Missing, extra and wrong values of the metric topics against a recomputation from the raw topic."""
    expected = topic_metrics.all_metrics(read_chat_records(spark, folder))
    return topic_tables.metric_audit(read_metric_records(spark, folder), expected)


def metric_upsert(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Fresh metrics from the topic merged into the compacted metric topics.

    ``output`` is the table to merge into; a new one starts from the compacted topics.
    """
    output = output or new_folder(spark, "metric_upsert")
    fresh = topic_metrics.all_metrics(read_chat_records(spark, folder))
    snapshot = topic_tables.write_upsert(fresh, output, read_metric_records(spark, folder))
    return spark.read.parquet(snapshot)


# -- message history ----------------------------------------------------------------------------


def message_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """History messages with their event time."""
    return history.message_event_time(read_message_log(spark, folder))


def group_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """One row per chat group a history message names."""
    return history.group_mentions(read_message_log(spark, folder))


def encode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """History rows serialised back to chat payloads."""
    return history.encode_messages(read_message_log(spark, folder))


def flag_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """History messages flagged as repeats of their sender within 30 s either side."""
    return history.flag_sender_repeats(read_message_log(spark, folder))


def repeated_content_flags(spark: SparkSession, folder: str) -> DataFrame:
    """History messages flagged as resends of the same text by the same sender."""
    return history.repeated_content_flags(read_message_log(spark, folder))


def sender_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Per-sender messages, bursts and first/last times."""
    return history.sender_bursts(read_message_log(spark, folder))


def message_rate_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Message rate over all history without a lateness limit."""
    return history.message_rate_backfill(read_message_log(spark, folder))


def group_trends_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Group trends over all history without a lateness limit."""
    return history.group_trends_backfill(read_message_log(spark, folder))


def active_users_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Active users over all history without a lateness limit."""
    return history.active_users_backfill(read_message_log(spark, folder))


def group_trends_hopping(spark: SparkSession, folder: str) -> DataFrame:
    """Group mentions per 60 s window every 10 s."""
    return history.group_trends_hopping(read_message_log(spark, folder))


def sender_message_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Each sender's messages per 60 s window every 10 s."""
    return history.sender_message_rate(read_message_log(spark, folder))


def kind_message_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Messages of each kind per 10 s window."""
    return history.kind_message_rate(read_message_log(spark, folder))


def active_users_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Sender burst starts per UTC day."""
    return history.active_users_daily(read_message_log(spark, folder))


def active_users_by_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Active users for repeat durations of 15.001 s, 60 s and 300 s."""
    return history.active_users_by_duration(read_message_log(spark, folder))


def active_users_per_group(spark: SparkSession, folder: str) -> DataFrame:
    """Sender burst starts within each chat group."""
    return history.active_users_per_group(read_message_log(spark, folder))


def message_rate_late(spark: SparkSession, folder: str) -> DataFrame:
    """Message rate over history in arrival order with the exact lateness limit."""
    return history.message_rate_late(read_message_log(spark, folder))


def group_trends_late(spark: SparkSession, folder: str) -> DataFrame:
    """Group trends over history in arrival order with the exact lateness limit."""
    return history.group_trends_late(read_message_log(spark, folder))


def active_users_late(spark: SparkSession, folder: str) -> DataFrame:
    """Active users over history in arrival order with the exact lateness limit."""
    return history.active_users_late(read_message_log(spark, folder))


def late_record_audit(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """How many of its message-rate windows each history message entered.

    Writes those that missed a window under ``output``.
    """
    output = output or new_folder(spark, "late_record_audit")
    audit = materialize(history.late_record_audit(read_message_log(spark, folder)), "late-record-audit")
    history.late_records(audit).write.parquet(f"{output}/late-records")
    return audit


def group_trend_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """The five most-mentioned chat groups of each UTC hour, with their share of mentions."""
    return history.group_trend_leaders(read_message_log(spark, folder))


def group_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Each chat group's conversations: stretches of messages no more than 30 s apart."""
    return audience.group_conversations(read_message_log(spark, folder))


def group_surges(spark: SparkSession, folder: str) -> DataFrame:
    """Each chat group's mentions per hour against its average of the 24 hours before, ranked."""
    return audience.group_surges(read_message_log(spark, folder))


def sender_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many of the senders first seen on a day write again on each later day."""
    return audience.sender_retention(read_message_log(spark, folder))


def group_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """The ten words that mark each chat group's messages most."""
    return audience.group_keywords(read_message_log(spark, folder))
