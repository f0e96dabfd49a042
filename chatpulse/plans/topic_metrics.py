"""The three chat metrics computed from raw topic records.

Every job here starts from the chat topic's records (``key, value,
partition, offset, timestamp``) and follows the same steps as the continuous
metrics:

1. decode each payload (bad payloads are set aside, see
   :mod:`chatpulse.functions.messages`), keep one row per (partition, offset)
   and drop negative event times;
2. optionally drop repeats of a sender (active users);
3. apply the 24-hour lateness limit exactly, in arrival order
   (broker timestamp, partition, offset);
4. count per window and format ``<label>@<start>-><end>`` / count records.

The ``*_changelog`` variants emit one row per update instead of the final
count per window, as the metric topics receive them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatpulse.config import (
    ACTIVE_USERS,
    GROUP_TRENDS,
    MESSAGE_LABEL,
    MESSAGE_RATE,
    REPEAT_DURATION_MS,
    USER_LABEL,
    MetricSpec,
)
from chatpulse.functions.messages import rejection, with_decoded
from chatpulse.functions.records import console_line, event_time, to_output_records
from chatpulse.operators.changelog import running_count
from chatpulse.operators.lateness import with_entry_mask
from chatpulse.operators.repeats import flag_repeats
from chatpulse.operators.windows import count_windows, explode_windows
from chatpulse.session import materialize as _materialize
from chatpulse.sources.records import arrival, one_per_record, spread_for_parsing, write_quarantine

METRIC_COLUMNS = ["label", "window_start_ms", "window_end_ms", "count", "record_key", "record_value"]
CHANGELOG_COLUMNS = ["window_start_ms", "window_end_ms", "count", "partition", "offset", "record_key", "record_value"]


def decoded_messages(records: DataFrame, fields: list[str], materialize: bool = True, quarantine: str | None = None) -> DataFrame:
    """Accepted messages of the topic with the requested payload ``fields``.

    One row per (partition, offset) with a non-negative timestamp; adds
    ``t`` (event time, ms), ``pos`` (arrival position) and keeps the broker
    time as ``broker_ts``.  The field name ``key`` asks for the record key.
    De-duplication runs after decoding, on decoded rows, so raw payloads of
    accepted records never cross that shuffle.

    With ``materialize`` (the default for batch input) the decoded rows are
    written once as a Parquet table in the checkpoint folder: the metric plans
    read them in two branches (per-bucket thresholds and the rows themselves),
    each of which would otherwise decode the topic again.  ``quarantine`` names
    a new folder for the rejected records, taken from that same table.
    """
    stored = materialize and not records.isStreaming
    if stored and quarantine:
        judged = judged_messages(records, fields)
        write_quarantine(judged, quarantine)
        return timed_messages(judged)
    record_columns, decoded, message = _decoded(records, fields)
    accepted = decoded.where(F.col("msg.reason").isNull()).select(*record_columns, "broker_ts", *message)
    messages = one_per_record(accepted).where(F.col("timestamp") >= 0)
    return _placed(_materialize(messages, "decoded-messages") if stored else messages)


def _decoded(records: DataFrame, fields: list[str]) -> tuple[list[str], DataFrame, list[Column]]:
    record_columns = [*(["key"] if "key" in fields else []), "partition", "offset"]
    decoded = with_decoded(spread_for_parsing(records.select(*record_columns, F.col("timestamp").alias("broker_ts"), "value")))
    return record_columns, decoded, [F.col(f"msg.{f}").alias(f) for f in sorted({"timestamp", *fields} - {"key"})]


def _placed(messages: DataFrame) -> DataFrame:
    return messages.withColumn("t", F.col("timestamp")).withColumn("pos", arrival("broker_ts", "partition", "offset"))


def judged_messages(records: DataFrame, fields: list[str]) -> DataFrame:
    """Every record once with its decoded ``fields``, written as a table; rejected ones keep ``value`` and have a ``reason``."""
    record_columns, decoded, message = _decoded(records, fields)
    return _materialize(one_per_record(decoded.select(*record_columns, "broker_ts", *message, *rejection())), "judged-messages")


def timed_messages(judged: DataFrame) -> DataFrame:
    """The accepted messages of :func:`judged_messages` with a non-negative timestamp, as :func:`decoded_messages` returns them."""
    return _placed(judged.where(F.col("reason").isNull() & (F.col("timestamp") >= 0)).drop("value", "reason"))


def broker_second(col: str = "broker_ts") -> Column:
    """Broker time in whole seconds: a coarse, order-preserving slice of arrival."""
    return F.expr(f"unix_micros(`{col}`) div 1000000")


def _finish(counts: DataFrame, label: Column) -> DataFrame:
    return to_output_records(counts.withColumn("label", label)).select(*METRIC_COLUMNS)


# -- message rate ---------------------------------------------------------------------------


def message_rate_from(messages: DataFrame, spec: MetricSpec = MESSAGE_RATE) -> DataFrame:
    """Final message-rate counts from decoded messages (``t``, ``pos``)."""
    masked = with_entry_mask(messages.select("t", "pos"), "t", "pos", spec.size_ms, spec.hop_ms, spec.grace_ms)
    counts = count_windows(masked, [], "t", spec.size_ms, spec.hop_ms, entered="entered")
    return _finish(counts, F.lit(MESSAGE_LABEL))


def message_rate(records: DataFrame, spec: MetricSpec = MESSAGE_RATE, quarantine: str | None = None) -> DataFrame:
    """Messages per 60 s window every 10 s, with the 24 h lateness limit."""
    return message_rate_from(decoded_messages(records, [], quarantine=quarantine), spec)


def message_rate_updates(records: DataFrame, spec: MetricSpec = MESSAGE_RATE) -> DataFrame:
    """Every message-rate update with its arrival position ``pos``."""
    msgs = decoded_messages(records, []).select("partition", "offset", "broker_ts", "t", "pos")
    masked = reused(with_entry_mask(msgs, "t", "pos", spec.size_ms, spec.hop_ms, spec.grace_ms), "entered")
    entries = explode_windows(masked, "t", spec.size_ms, spec.hop_ms, entered="entered")
    ranked = running_count(entries, ["window_start_ms"], "pos", broker_second())
    return to_output_records(ranked.withColumn("label", F.lit(MESSAGE_LABEL)))


def message_rate_changelog(records: DataFrame, spec: MetricSpec = MESSAGE_RATE) -> DataFrame:
    """One row per (record, window it enters) with the window's running count."""
    return message_rate_updates(records, spec).select(*CHANGELOG_COLUMNS)


# -- group trends ---------------------------------------------------------------------------


def mentions_of(messages: DataFrame, into: str = "label") -> DataFrame:
    """One row per non-null element of ``topics`` (repeats included, text kept exactly), with its 1-based ``position``."""
    exploded = messages.select("*", F.posexplode("topics").alias("_p0", into)).where(F.col(into).isNotNull())
    return exploded.withColumn("position", (F.col("_p0") + 1).cast("int")).drop("topics", "_p0")


def group_trends_from(messages: DataFrame, spec: MetricSpec = GROUP_TRENDS) -> DataFrame:
    """Final group-trends counts from decoded messages with ``topics``."""
    mentions = mentions_of(messages.select("t", "pos", "topics"))
    masked = with_entry_mask(mentions, "t", "pos", spec.size_ms, spec.hop_ms, spec.grace_ms)
    counts = count_windows(masked, ["label"], "t", spec.size_ms, spec.hop_ms, entered="entered")
    return _finish(counts, F.col("label"))


def group_trends(records: DataFrame, spec: MetricSpec = GROUP_TRENDS, quarantine: str | None = None) -> DataFrame:
    """Mentions of each chat group per 10 s window, with the 24 h lateness limit."""
    return group_trends_from(decoded_messages(records, ["topics"], quarantine=quarantine), spec)


def group_trends_updates(records: DataFrame, spec: MetricSpec = GROUP_TRENDS) -> DataFrame:
    """Every group-trends update with its arrival position ``pos`` and mention ``position``."""
    return group_trends_updates_from(decoded_messages(records, ["topics"]), spec)


def group_trends_updates_from(messages: DataFrame, spec: MetricSpec = GROUP_TRENDS) -> DataFrame:
    """Every group-trends update from decoded messages with ``topics``."""
    return mention_updates(entered_mentions(messages, spec), spec)


def entered_mentions(messages: DataFrame, spec: MetricSpec = GROUP_TRENDS) -> DataFrame:
    """Every mention with the windows it enters as ``entered``, written once."""
    msgs = messages.select("partition", "offset", "broker_ts", "t", "pos", "topics")
    return reused(with_entry_mask(mentions_of(msgs), "t", "pos", spec.size_ms, spec.hop_ms, spec.grace_ms), "entered")


def mention_updates(mentions: DataFrame, spec: MetricSpec = GROUP_TRENDS) -> DataFrame:
    """Every group-trends update from the rows of :func:`entered_mentions`."""
    entries = explode_windows(mentions, "t", spec.size_ms, spec.hop_ms, entered="entered").withColumn("_order", F.struct("pos", "position"))
    ranked = running_count(entries, ["label", "window_start_ms"], "_order", broker_second())
    return to_output_records(ranked.drop("_order"))


def group_trends_changelog(records: DataFrame, spec: MetricSpec = GROUP_TRENDS) -> DataFrame:
    """One row per (mention, window it enters) with the group window's running count."""
    return group_trends_updates(records, spec).select("label", *CHANGELOG_COLUMNS)


def group_trends_console(records: DataFrame, spec: MetricSpec = GROUP_TRENDS) -> DataFrame:
    """The console tap of group trends: one ``key->value`` line per update."""
    return update_lines(group_trends_updates(records, spec))


def update_lines(updates: DataFrame) -> DataFrame:
    """One ``key->value`` console line per update."""
    return updates.select(console_line(F.col("record_key"), F.col("record_value")).alias("line"))


# -- active users ---------------------------------------------------------------------------


def active_user_flags(records: DataFrame, duration_ms: int = REPEAT_DURATION_MS) -> DataFrame:
    """Every accepted record marked as a burst start or a repeat of its sender."""
    msgs = decoded_messages(records, ["sender"]).select("partition", "offset", "broker_ts", "sender", "t", "pos")
    flagged = flag_repeats(msgs, F.col("sender"), "t", "pos", duration_ms)
    return flagged.select("partition", "offset", "sender", F.col("t").alias("event_time_ms"), "is_repeat")


def reused(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once when it feeds two branches of a batch plan (a stream is left as is)."""
    return df if df.isStreaming else _materialize(df, name)


def active_users_from(starts: DataFrame, spec: MetricSpec = ACTIVE_USERS) -> DataFrame:
    """Final active-user counts from burst starts (``t``, ``pos``).

    The starts come out of the repeat-flag window and feed both the lateness
    thresholds and the per-row test, so they are written once first.
    """
    starts = reused(starts.select("t", "pos"), "burst-starts")
    masked = with_entry_mask(starts, "t", "pos", spec.size_ms, spec.hop_ms, spec.grace_ms)
    counts = count_windows(masked, [], "t", spec.size_ms, spec.hop_ms, entered="entered")
    return _finish(counts, F.lit(USER_LABEL))


def burst_starts(messages: DataFrame, repeat_id: Column, duration_ms: int = REPEAT_DURATION_MS, order: str = "pos") -> DataFrame:
    """Messages that are not repeats of ``repeat_id`` (the caller-defined id)."""
    flagged = flag_repeats(messages, repeat_id, "t", order, duration_ms)
    return flagged.where(~F.col("is_repeat")).drop("is_repeat")


def active_users(
    records: DataFrame, spec: MetricSpec = ACTIVE_USERS, duration_ms: int = REPEAT_DURATION_MS, quarantine: str | None = None
) -> DataFrame:
    """Sender burst starts per 60 s window every 10 s, with the 24 h lateness limit."""
    msgs = decoded_messages(records, ["sender"], quarantine=quarantine).select("sender", "t", "pos")
    return active_users_from(burst_starts(msgs, F.col("sender"), duration_ms), spec)


def active_users_by_record_key(records: DataFrame, spec: MetricSpec = ACTIVE_USERS, duration_ms: int = REPEAT_DURATION_MS) -> DataFrame:
    """Active users with the raw record key (compared as bytes) as the repeat id."""
    msgs = decoded_messages(records, ["key"]).select("key", "t", "pos")
    return active_users_from(burst_starts(msgs, F.col("key"), duration_ms), spec)


def active_users_partition_local(records: DataFrame, spec: MetricSpec = ACTIVE_USERS, duration_ms: int = REPEAT_DURATION_MS) -> DataFrame:
    """Active users with repeat memory local to each topic partition.

    A sender spread over partitions counts once per partition; within a
    partition, arrival order is offset order.
    """
    msgs = decoded_messages(records, ["sender"]).select("partition", "offset", "sender", "t", "pos")
    local_id = F.when(F.col("sender").isNotNull(), F.struct(F.col("sender"), F.col("partition")))
    return active_users_from(burst_starts(msgs, local_id, duration_ms, order="offset"), spec)


def active_users_changelog(records: DataFrame, spec: MetricSpec = ACTIVE_USERS, duration_ms: int = REPEAT_DURATION_MS) -> DataFrame:
    """One row per (burst start, window it enters) with the window's running count."""
    return active_users_updates(records, spec, duration_ms).select(*CHANGELOG_COLUMNS)


def active_users_updates(records: DataFrame, spec: MetricSpec = ACTIVE_USERS, duration_ms: int = REPEAT_DURATION_MS) -> DataFrame:
    """Every active-users update with its arrival position ``pos``."""
    msgs = decoded_messages(records, ["sender"]).select("partition", "offset", "broker_ts", "sender", "t", "pos")
    starts = reused(burst_starts(msgs, F.col("sender"), duration_ms).select("partition", "offset", "broker_ts", "t", "pos"), "burst-starts")
    masked = reused(with_entry_mask(starts, "t", "pos", spec.size_ms, spec.hop_ms, spec.grace_ms), "entered")
    entries = explode_windows(masked, "t", spec.size_ms, spec.hop_ms, entered="entered")
    ranked = running_count(entries, ["window_start_ms"], "pos", broker_second())
    return to_output_records(ranked.withColumn("label", F.lit(USER_LABEL)))


# -- all three ------------------------------------------------------------------------------


def all_metrics_from(messages: DataFrame) -> DataFrame:
    """The three metrics over one decoded message table, tagged with their topic."""
    parts = [
        message_rate_from(messages).withColumn("topic", F.lit(MESSAGE_RATE.topic)),
        group_trends_from(messages).withColumn("topic", F.lit(GROUP_TRENDS.topic)),
        active_users_from(burst_starts(messages.select("sender", "t", "pos"), F.col("sender"))).withColumn("topic", F.lit(ACTIVE_USERS.topic)),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("topic", *METRIC_COLUMNS)


def all_metrics(records: DataFrame, materialize: bool = True, quarantine: str | None = None) -> DataFrame:
    """Message rate, group trends and active users over one read of the topic.

    The decoded, de-duplicated messages are checkpointed once (to the shared
    checkpoint folder) so the three metrics share one decode pass and one
    read of the raw topic; each metric then keeps its own stream time,
    lateness and repeat memory.
    """
    messages = decoded_messages(records, ["sender", "topics"], materialize, quarantine).select("t", "pos", "sender", "topics")
    return all_metrics_from(messages)


# -- single steps of the metrics, over the whole topic ----------------------------------------


def event_times(records: DataFrame) -> DataFrame:
    """Accepted records with their event time (negative payload times skipped)."""
    msgs = decoded_messages(records, [], materialize=False)
    return msgs.select("partition", "offset", F.col("t").alias("timestamp_ms"), event_time(F.col("t")).alias("event_time"))


def labelled(records: DataFrame, label: str = MESSAGE_LABEL) -> DataFrame:
    """Accepted records re-keyed to one constant label, as the global metrics count them."""
    msgs = decoded_messages(records, [], materialize=False)
    return msgs.select("partition", "offset", F.lit(label).alias("label"), F.col("t").alias("event_time_ms"))


def group_rows(records: DataFrame) -> DataFrame:
    """One row per non-null group mention of each accepted record (repeats kept, text exact)."""
    msgs = decoded_messages(records, ["topics"], materialize=False)
    exploded = msgs.select("partition", "offset", "t", F.posexplode("topics").alias("p0", "label")).where(F.col("label").isNotNull())
    return exploded.select("partition", "offset", (F.col("p0") + 1).cast("int").alias("position"), "label", F.col("t").alias("event_time_ms"))


def burst_start_rows(records: DataFrame, duration_ms: int = REPEAT_DURATION_MS) -> DataFrame:
    """The records left after dropping sender repeats: the rows active users count."""
    return active_user_flags(records, duration_ms).where(~F.col("is_repeat")).drop("is_repeat")


def key_repeat_flags(records: DataFrame, duration_ms: int = REPEAT_DURATION_MS) -> DataFrame:
    """Accepted records flagged as repeats of their raw record key (a caller-defined id)."""
    msgs = decoded_messages(records, ["key"]).select("partition", "offset", "key", "t", "pos")
    flagged = flag_repeats(msgs, F.col("key"), "t", "pos", duration_ms)
    return flagged.select("partition", "offset", "key", F.col("t").alias("event_time_ms"), "is_repeat")


def hopping_counts(records: DataFrame, spec: MetricSpec = MESSAGE_RATE) -> DataFrame:
    """Accepted records per hopping window, without the lateness limit."""
    msgs = decoded_messages(records, [], materialize=False).select("t")
    return count_windows(msgs, [], "t", spec.size_ms, spec.hop_ms)


def tumbling_counts(records: DataFrame, spec: MetricSpec = GROUP_TRENDS) -> DataFrame:
    """Group mentions per tumbling window, without the lateness limit."""
    mentions = mentions_of(decoded_messages(records, ["topics"], materialize=False).select("t", "topics"))
    return count_windows(mentions, ["label"], "t", spec.size_ms, spec.hop_ms)


def output_records(records: DataFrame, spec: MetricSpec = MESSAGE_RATE) -> DataFrame:
    """The key/value strings the message-rate job writes to its topic."""
    return message_rate(records, spec).select(F.col("record_key").alias("key"), F.col("record_value").alias("value"))


# -- writing and printing the output records ---------------------------------------------------


def _print_partition(rows) -> None:
    for row in rows:
        print(row[0], flush=True)


def print_lines(lines: DataFrame) -> DataFrame:
    """Print each row's first column to the executors' standard output; return ``lines`` unchanged.

    Every task prints its own partition, so nothing is gathered on the driver.
    """
    lines.foreachPartition(_print_partition)
    return lines


def published(metrics: DataFrame, target: str) -> DataFrame:
    """Write metric rows as output records under the new folder ``target``; return the rows, computed once."""
    metrics = _materialize(metrics, "metrics")
    write_output_records(metrics, target)
    return metrics


def printed(lines: DataFrame) -> DataFrame:
    """Compute console lines once, print them and return them."""
    return print_lines(_materialize(lines, "console-lines"))


def write_output_records(metrics: DataFrame, target: str, kafka_servers: str | None = None, options: dict | None = None) -> None:
    """Write metric rows as key/value records: to Kafka topic ``target`` or as Parquet under folder ``target``.

    Rows with a ``topic`` column go to their own topic (Kafka) or sub-folder
    ``topic=<name>`` (Parquet), in one pass over the rows.
    """
    records = metrics.select(
        *(["topic"] if "topic" in metrics.columns else []), F.col("record_key").alias("key"), F.col("record_value").alias("value")
    )
    if kafka_servers:
        writer = records.write.format("kafka").option("kafka.bootstrap.servers", kafka_servers)
        if "topic" not in records.columns:
            writer = writer.option("topic", target)
        for name, value in (options or {}).items():
            writer = writer.option(name, value)
        writer.save()
        return
    writer = records.write.mode("errorifexists")
    if "topic" in records.columns:
        writer = writer.partitionBy("topic")
    writer.parquet(target)
