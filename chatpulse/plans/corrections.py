"""Replaying quarantined records after the message format grew, and correcting what they change.

Records rejected only for unknown fields become messages.  Each one can change more
than its own windows: it can turn later messages of its sender into repeats, and it can
move stream time and so close windows earlier.  Only the panes of time that one of these
effects reaches are counted again; their difference corrects the published counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatpulse.config import ACTIVE_USERS, GROUP_TRENDS, MESSAGE_LABEL, MESSAGE_RATE, REPEAT_DURATION_MS, USER_LABEL, MetricSpec
from chatpulse.functions.messages import UNKNOWN_FIELD, with_decoded
from chatpulse.functions.records import record_key
from chatpulse.operators.lateness import closing_thresholds, with_entry_mask
from chatpulse.operators.repeats import flag_repeats
from chatpulse.operators.windows import count_windows, pane_of
from chatpulse.plans import topic_metrics
from chatpulse.plans.topic_tables import DECODED_COLUMNS, write_upsert
from chatpulse.session import materialize

MESSAGE = ["sender", "content", "timestamp", "topics", "topic"]


def recovered_messages(judged: DataFrame) -> DataFrame:
    """Rejected records of ``judged`` that are messages once unknown fields are left out."""
    candidates = judged.where(F.col("reason") == UNKNOWN_FIELD).select("partition", "offset", "broker_ts", "value")
    decoded = with_decoded(candidates, extra_fields=True).select("partition", "offset", "broker_ts", *(F.col(f"msg.{name}").alias(name) for name in (*MESSAGE, "reason")))
    return materialize(decoded.where(F.col("reason").isNull()), "recovered-messages")


def window_changes(before: DataFrame, after: DataFrame, changed: DataFrame, keys: list[str], spec: MetricSpec) -> DataFrame:
    """By how much windows change between two sets of counted rows: ``keys``, window bounds and ``change``.

    ``changed`` holds the rows that only one of the sets has.  Counted again are just their panes
    and those whose windows now close at another arrival.
    """
    shape = (spec.size_ms, spec.hop_ms, spec.grace_ms)
    old, new = (materialize(closing_thresholds(rows, "t", "pos", *shape), "thresholds") for rows in (before, after))
    moved = old.join(new.withColumnRenamed("_th", "_new"), "_pane", "full_outer").where(~F.col("_th").eqNullSafe(F.col("_new"))).select("_pane")
    panes = materialize(moved.unionByName(changed.select(pane_of("t", spec.hop_ms).alias("_pane"))).distinct(), "changed-panes")

    def counted(rows: DataFrame, thresholds: DataFrame, sign: int) -> DataFrame:
        reached = rows.select(*keys, "t", "pos").withColumn("_pane", pane_of("t", spec.hop_ms)).join(panes, "_pane", "left_semi").drop("_pane")
        windows = count_windows(with_entry_mask(reached, "t", "pos", *shape, thresholds=thresholds), keys, "t", spec.size_ms, spec.hop_ms, entered="entered")
        return windows.withColumn("count", sign * F.col("count"))

    both = counted(before, old, -1).unionByName(counted(after, new, 1))
    return both.groupBy(*keys, "window_start_ms", "window_end_ms").agg(F.sum("count").alias("change")).where("change <> 0")


def burst_start_changes(flagged: DataFrame, recovered: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Starts of activity bursts that recovered messages end and begin.

    ``flagged`` are the messages so far with ``is_repeat``.  Only rows of a recovered message's sender
    and time can decide about it or be turned into repeats by it, so only those are flagged again.
    """
    near = F.explode(F.array(*(F.expr(f"t div {REPEAT_DURATION_MS} + {k}") for k in (-1, 0, 1)))).alias("_near")
    neighbours = flagged.withColumn("_near", F.expr(f"t div {REPEAT_DURATION_MS}")).join(recovered.select("sender", near).distinct(), ["sender", "_near"], "left_semi")
    columns = ["sender", "t", "pos", "is_repeat", "added"]
    rows = neighbours.withColumn("added", F.lit(False)).select(columns).unionByName(recovered.withColumns({"added": F.lit(True), "is_repeat": F.lit(False)}).select(columns))
    again = materialize(flag_repeats(rows, F.col("sender"), "t", "pos", REPEAT_DURATION_MS, into="repeats_now"), "flagged-again")
    return again.where("not added and not is_repeat and repeats_now").select("t", "pos"), again.where("added and not repeats_now").select("t", "pos")


def replay_rejects(records: DataFrame, output: str) -> DataFrame:
    """Turn quarantined records with unknown fields into messages and correct the metrics: ``topic, record_key, old_count, new_count``.

    Counts are those without and with the recovered messages, each at its own place in arrival order;
    null where a window is absent.  Unchanged windows give no row.

    Written under the new folder ``output``: ``messages``, to which the recovered ones are added; ``quarantine``
    with what is still rejected; and ``metrics``, a snapshotted table whose second snapshot holds the
    corrected values (null for a window that is gone).
    """
    judged = topic_metrics.judged_messages(records, ["sender", "content", "topics", "topic"])
    recovered = recovered_messages(judged)
    judged.where(F.col("reason").isNull()).select(*DECODED_COLUMNS).write.parquet(f"{output}/messages")
    recovered.select(*DECODED_COLUMNS).write.mode("append").parquet(f"{output}/messages")
    still = judged.where(F.col("reason").isNotNull()).join(recovered.select("partition", "offset"), ["partition", "offset"], "left_anti")
    still.select("partition", "offset", "value", "reason").write.parquet(f"{output}/quarantine")

    messages, added = topic_metrics.timed_messages(judged), topic_metrics.timed_messages(recovered)
    flagged = materialize(flag_repeats(messages.select("sender", "t", "pos"), F.col("sender"), "t", "pos", REPEAT_DURATION_MS), "flagged-messages")
    starts = flagged.where("not is_repeat").select("t", "pos")
    published = [
        topic_metrics.message_rate_from(messages).withColumn("topic", F.lit(MESSAGE_RATE.topic)),
        topic_metrics.group_trends_from(messages).withColumn("topic", F.lit(GROUP_TRENDS.topic)),
        topic_metrics.active_users_from(starts).withColumn("topic", F.lit(ACTIVE_USERS.topic)),
    ]
    old = materialize(published[0].unionByName(published[1]).unionByName(published[2]), "metrics")

    mentions, more = (topic_metrics.mentions_of(rows.select("t", "pos", "topics")).drop("position") for rows in (messages, added))
    ended, begun = burst_start_changes(flagged, added.select("sender", "t", "pos"))
    later_starts = starts.join(ended.select("pos"), "pos", "left_anti").unionByName(begun)
    messages, added = messages.select("t", "pos"), added.select("t", "pos")
    changes = [
        (MESSAGE_RATE, F.lit(MESSAGE_LABEL), window_changes(messages, messages.unionByName(added), added, [], MESSAGE_RATE)),
        (GROUP_TRENDS, F.col("label"), window_changes(mentions, mentions.unionByName(more), more, ["label"], GROUP_TRENDS)),
        (ACTIVE_USERS, F.lit(USER_LABEL), window_changes(starts, later_starts, ended.unionByName(begun), [], ACTIVE_USERS)),
    ]
    keyed = [rows.select(F.lit(spec.topic).alias("topic"), record_key(label, F.col("window_start_ms"), F.col("window_end_ms")).alias("record_key"), "change") for spec, label, rows in changes]
    joined = keyed[0].unionByName(keyed[1]).unionByName(keyed[2]).join(old.select("topic", "record_key", F.col("count").alias("old_count")), ["topic", "record_key"], "left")
    count = F.coalesce("old_count", F.lit(0)) + F.col("change")
    corrected = materialize(joined.select("topic", "record_key", "old_count", F.when(count != 0, count).cast("long").alias("new_count")), "corrections")

    write_upsert(old, f"{output}/metrics")
    write_upsert(corrected.withColumn("record_value", F.col("new_count").cast("string")), f"{output}/metrics")
    return corrected
