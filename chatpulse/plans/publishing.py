"""Publishing the three metrics in one run, with an account of every record, and the strict form of that run.

A normal run sets rejected records aside and goes on.  A strict run reads every
partition up to its first fatal record, publishes what came before, and ends with
an error that names the place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatpulse.config import ACTIVE_USERS, GROUP_TRENDS, MESSAGE_LABEL, MESSAGE_RATE, USER_LABEL, MetricSpec
from chatpulse.functions.messages import StrictDecodingError
from chatpulse.functions.records import to_output_records
from chatpulse.operators.lateness import with_entry_mask
from chatpulse.operators.windows import count_panes, window_indexes, windows_of_panes
from chatpulse.plans import topic_metrics
from chatpulse.session import materialize
from chatpulse.sources.records import write_quarantine

TOPICS = (MESSAGE_RATE.topic, GROUP_TRENDS.topic, ACTIVE_USERS.topic)
TOTALS = ("records", "rejected", "skipped", "items", "entries", "late", "output_rows")


def _pane_counts(entered: DataFrame, keys: list[str], spec: MetricSpec) -> DataFrame:
    return materialize(count_panes(entered, keys, "t", spec.hop_ms, "entered"), "panes")


def _entered(rows: DataFrame, spec: MetricSpec) -> DataFrame:
    return with_entry_mask(rows.select("t", "pos"), "t", "pos", spec.size_ms, spec.hop_ms, spec.grace_ms)


def _memberships(panes: DataFrame, spec: MetricSpec) -> DataFrame:
    """What a metric counted: its items, the windows that they entered, and those that refused them as late."""
    # Windows that would start before the epoch do not exist.
    windows = F.least(F.lit(window_indexes(spec.size_ms, spec.hop_ms)), F.col("_pane") + 1)
    real = F.col("_mask").bitwiseAND(F.pow(F.lit(2), windows).cast("int") - 1)
    entries = F.sum(F.col("_n") * F.bit_count(real))
    return panes.agg(F.sum("_n").alias("items"), entries.alias("entries"), (F.sum(F.col("_n") * windows) - entries).alias("late")).withColumn("topic", F.lit(spec.topic))


def publish_metrics(records: DataFrame, output: str, strict: bool = False) -> DataFrame:
    """Run all three metrics over the topic, write their output records, and account for every record.

    Under the new folder ``output`` go ``metrics/topic=...`` (key/value records), ``quarantine`` (rejected
    payloads), and every group-trends update is printed as ``key->value``.  Returns one row per output
    topic: distinct ``records``, those ``rejected`` and ``skipped`` (negative time), the ``items`` that the
    metric counts, the windows they entered (``entries``) or were too ``late`` for, and ``output_rows``.

    With ``strict``, each metric takes every partition only up to its first fatal record (see
    :func:`strict_run_stops`), and the run ends with a :class:`StrictDecodingError` if there is one.
    """
    judged = topic_metrics.judged_messages(records, ["sender", "topics"])
    write_quarantine(judged, f"{output}/quarantine")
    messages = by_metric = topic_metrics.timed_messages(judged)
    mentioning = messages
    if strict:
        stops = materialize(fatal_offsets(judged), "stops")
        by_metric, mentioning = _before(messages, stops, "stop"), _before(messages, stops, "group_stop")

    mentions = topic_metrics.entered_mentions(mentioning)
    starts = topic_metrics.reused(topic_metrics.burst_starts(by_metric.select("sender", "t", "pos"), F.col("sender")), "burst-starts")
    panes = [
        (MESSAGE_RATE, F.lit(MESSAGE_LABEL), [], _pane_counts(_entered(by_metric, MESSAGE_RATE), [], MESSAGE_RATE)),
        (GROUP_TRENDS, F.col("label"), ["label"], _pane_counts(mentions, ["label"], GROUP_TRENDS)),
        (ACTIVE_USERS, F.lit(USER_LABEL), [], _pane_counts(_entered(starts, ACTIVE_USERS), [], ACTIVE_USERS)),
    ]
    written, account = None, _record_totals(judged)
    for spec, label, keys, counted in panes:
        windows = windows_of_panes(counted, keys, spec.size_ms, spec.hop_ms).withColumn("label", label)
        rows = to_output_records(windows).select(F.lit(spec.topic).alias("topic"), *topic_metrics.METRIC_COLUMNS)
        written = rows if written is None else written.unionByName(rows)
        account = account.unionByName(_memberships(counted, spec), allowMissingColumns=True)
    written = topic_metrics.published(written, f"{output}/metrics")
    topic_metrics.print_lines(topic_metrics.update_lines(topic_metrics.mention_updates(mentions)))
    if strict:
        raise_at_stops(stops)
    account = account.unionByName(written.groupBy("topic").agg(F.count("*").alias("output_rows")), allowMissingColumns=True)
    return account.groupBy("topic").agg(*(F.coalesce(F.sum(name), F.lit(0)).cast("long").alias(name) for name in TOTALS))


def _record_totals(judged: DataFrame) -> DataFrame:
    """Records, rejected and skipped ones, the same for every topic."""
    rejected = F.col("reason").isNotNull()
    totals = judged.agg(F.count("*").alias("records"), F.count_if(rejected).alias("rejected"), F.count_if(~rejected & (F.col("timestamp") < 0)).alias("skipped"))
    return totals.select("*", F.explode(F.array(*map(F.lit, TOPICS))).alias("topic")).withColumns({name: F.lit(0).cast("long") for name in TOTALS[3:]})


# -- strict runs ------------------------------------------------------------------------------


def fatal_offsets(judged: DataFrame) -> DataFrame:
    """Per partition: its ``records`` and the offsets of the first fatal one, ``stop`` and for group trends ``group_stop``.

    A rejected payload is fatal to every metric, and a message without a list of groups also to group trends.
    """
    rejected = F.col("reason").isNotNull()
    without_groups = ~rejected & (F.col("timestamp") >= 0) & F.col("topics").isNull()
    return judged.groupBy("partition").agg(
        F.count("*").alias("records"), F.min(F.when(rejected, F.col("offset"))).alias("stop"), F.min(F.when(rejected | without_groups, F.col("offset"))).alias("group_stop")
    )


def _before(messages: DataFrame, stops: DataFrame, stop: str) -> DataFrame:
    """The messages before their partition's stop."""
    return messages.join(stops.select("partition", F.col(stop).alias("_stop")), "partition").where(F.col("_stop").isNull() | (F.col("offset") < F.col("_stop"))).drop("_stop")


def strict_run_stops(records: DataFrame) -> DataFrame:
    """Where a strict run of each metric stops: ``topic, partition, records, processed, stop_offset``.

    ``processed`` records lie before the partition's first fatal one; ``stop_offset`` is null where none is fatal.
    """
    judged = topic_metrics.judged_messages(records, ["topics"])
    stops = materialize(fatal_offsets(judged), "stops")
    earlier = {name: F.count_if(F.col(name).isNull() | (F.col("offset") < F.col(name))).alias(f"before_{name}") for name in ("stop", "group_stop")}
    counted = judged.select("partition", "offset").join(stops, "partition").groupBy("partition", "records", "stop", "group_stop").agg(*earlier.values())
    row = lambda topic, stop: F.struct(F.lit(topic).alias("topic"), F.col(f"before_{stop}").alias("processed"), F.col(stop).alias("stop_offset"))
    rows = F.array(*(row(topic, "group_stop" if topic == GROUP_TRENDS.topic else "stop") for topic in TOPICS))
    return counted.select("partition", "records", F.inline(rows)).select("topic", "partition", "records", "processed", "stop_offset")


def raise_at_stops(stops: DataFrame) -> None:
    """End the run if a partition has a fatal record.  ``stops`` has one row per partition."""
    found = stops.where("group_stop is not null").orderBy("partition").collect()
    if found:
        places = ", ".join(f"partition {row['partition']} offset {row['group_stop'] if row['stop'] is None else min(row['stop'], row['group_stop'])}" for row in found)
        raise StrictDecodingError(f"stopped at a fatal record: {places}")
