"""Jobs over decoded message history (``message_log``).

History rows are already decoded; ``seq`` is the arrival order.  Rows with a
negative timestamp are skipped everywhere (0 is a real time, the epoch).
These jobs back-fill and audit the metrics: the same windows as the live
metrics, with or without the 24-hour lateness limit, plus per-sender,
per-kind, per-group and per-day roll-ups and repeat flags.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatpulse.config import ACTIVE_USERS, DAY_MS, GROUP_TRENDS, MESSAGE_RATE, REPEAT_DURATION_MS, MetricSpec
from chatpulse.functions.messages import encode_message
from chatpulse.functions.records import event_time
from chatpulse.operators.lateness import with_entry_mask
from chatpulse.operators.repeats import flag_repeats, flag_repeats_for
from chatpulse.operators.windows import count_windows, pane_of
from chatpulse.session import materialize

WINDOW_COLUMNS = ["window_start_ms", "window_end_ms", "count"]


def timed(log: DataFrame) -> DataFrame:
    """History rows with ``timestamp >= 0``, event time as ``t``."""
    return log.where(F.col("timestamp") >= 0).withColumn("t", F.col("timestamp"))


# -- per-row views --------------------------------------------------------------------------


def message_event_time(log: DataFrame) -> DataFrame:
    """Each message with its event time as a UTC timestamp (negative times skipped)."""
    return timed(log).select("seq", F.col("timestamp").alias("timestamp_ms"), event_time(F.col("timestamp")).alias("event_time"))


def group_mentions(log: DataFrame) -> DataFrame:
    """One row per non-null chat group named by a message, with its 1-based position."""
    exploded = log.select("seq", F.posexplode("topics").alias("pos0", "chat_group"))
    return exploded.where(F.col("chat_group").isNotNull()).select(
        "seq", (F.col("pos0") + 1).cast("int").alias("position"), "chat_group"
    )


def encode_messages(log: DataFrame) -> DataFrame:
    """Each history row serialised back to a chat payload (all five fields, nulls kept)."""
    return log.select("seq", encode_message(F.col("sender"), F.col("content"), F.col("timestamp"), F.col("topics"), F.col("topic")).alias("json"))


def flag_sender_repeats(log: DataFrame, duration_ms: int = REPEAT_DURATION_MS) -> DataFrame:
    """Each message flagged when its sender has an earlier arrival within the reach."""
    flagged = flag_repeats(timed(log).select("seq", "sender", "timestamp", "t"), F.col("sender"), "t", "seq", duration_ms)
    return flagged.select("seq", "sender", "timestamp", "is_repeat")


def repeated_content_flags(log: DataFrame, duration_ms: int = REPEAT_DURATION_MS) -> DataFrame:
    """Resent or copy-pasted messages: same sender and same text within the reach."""
    rows = timed(log).select("seq", "sender", "content", "timestamp", "t")
    same_text = F.when(F.col("sender").isNotNull() & F.col("content").isNotNull(), F.struct("sender", "content"))
    return flag_repeats(rows, same_text, "t", "seq", duration_ms).select("seq", "sender", "timestamp", "is_repeat")


def sender_bursts(log: DataFrame, duration_ms: int = REPEAT_DURATION_MS) -> DataFrame:
    """Per sender: messages, activity bursts, first and last message time."""
    flagged = flag_repeats(timed(log).select("seq", "sender", "t").where(F.col("sender").isNotNull()), F.col("sender"), "t", "seq", duration_ms)
    return flagged.groupBy("sender").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(~F.col("is_repeat"), F.lit(1))).alias("bursts"),
        F.min("t").alias("first_ms"),
        F.max("t").alias("last_ms"),
    )


# -- back-fills without a lateness limit ----------------------------------------------------


def message_rate_backfill(log: DataFrame, spec: MetricSpec = MESSAGE_RATE) -> DataFrame:
    """Messages per window over all history."""
    return count_windows(timed(log).select("t"), [], "t", spec.size_ms, spec.hop_ms)


def group_trends_backfill(log: DataFrame, spec: MetricSpec = GROUP_TRENDS) -> DataFrame:
    """Chat-group mentions per window over all history."""
    mentions = timed(log).select("t", F.explode("topics").alias("chat_group")).where(F.col("chat_group").isNotNull())
    return count_windows(mentions, ["chat_group"], "t", spec.size_ms, spec.hop_ms)


def group_trends_hopping(log: DataFrame) -> DataFrame:
    """Chat-group mentions per 60 s window every 10 s: a smoothed trend."""
    return group_trends_backfill(log, MetricSpec(GROUP_TRENDS.topic, 60_000, 10_000, 0))


def sender_message_rate(log: DataFrame, spec: MetricSpec = MESSAGE_RATE) -> DataFrame:
    """Each sender's messages per window, to expose hot senders."""
    rows = timed(log).select("sender", "t").where(F.col("sender").isNotNull())
    return count_windows(rows, ["sender"], "t", spec.size_ms, spec.hop_ms)


def kind_message_rate(log: DataFrame, size_ms: int = 10_000) -> DataFrame:
    """Messages of each kind (the ``topic`` field) per tumbling window."""
    rows = timed(log).select(F.col("topic").alias("kind"), "t").where(F.col("kind").isNotNull())
    return count_windows(rows, ["kind"], "t", size_ms, size_ms)


def _starts(log: DataFrame, duration_ms: int) -> DataFrame:
    flagged = flag_repeats(timed(log).select("seq", "sender", "t"), F.col("sender"), "t", "seq", duration_ms)
    return flagged.where(~F.col("is_repeat"))


def active_users_backfill(log: DataFrame, spec: MetricSpec = ACTIVE_USERS, duration_ms: int = REPEAT_DURATION_MS) -> DataFrame:
    """Sender burst starts per window over all history (not a distinct count)."""
    return count_windows(_starts(log, duration_ms).select("t"), [], "t", spec.size_ms, spec.hop_ms)


def active_users_daily(log: DataFrame, duration_ms: int = REPEAT_DURATION_MS) -> DataFrame:
    """Sender burst starts per UTC day."""
    return count_windows(_starts(log, duration_ms).select("t"), [], "t", DAY_MS, DAY_MS)


ACTIVE_USER_DURATIONS = (15_001, 60_000, 300_000)


def active_users_by_duration(log: DataFrame, durations: tuple[int, ...] = ACTIVE_USER_DURATIONS, spec: MetricSpec = ACTIVE_USERS) -> DataFrame:
    """Active users for several repeat durations, from one shuffle of the history."""
    names = {f"_r{d}": d for d in durations}
    flagged = flag_repeats_for(timed(log).select("seq", "sender", "t"), F.col("sender"), "t", "seq", names)
    starts = flagged.select(
        "t",
        F.explode(F.filter(F.array(*(F.when(~F.col(n), F.lit(d)) for n, d in names.items())), lambda x: x.isNotNull())).alias("duration_ms"),
    )
    counts = count_windows(starts.withColumn("duration_ms", F.col("duration_ms").cast("long")), ["duration_ms"], "t", spec.size_ms, spec.hop_ms)
    return counts.select("duration_ms", *WINDOW_COLUMNS)


def active_users_per_group(log: DataFrame, spec: MetricSpec = ACTIVE_USERS, duration_ms: int = REPEAT_DURATION_MS) -> DataFrame:
    """Burst starts within each chat group: the repeat id is (sender, group).

    Mentions are ordered by ``seq`` then array position, so a message naming
    a group twice counts at most once there.
    """
    mentions = timed(log).select("seq", "sender", "t", F.posexplode("topics").alias("p", "chat_group")).where(F.col("chat_group").isNotNull())
    mentions = mentions.withColumn("order", F.struct("seq", "p"))
    rid = F.when(F.col("sender").isNotNull(), F.struct("sender", "chat_group"))
    starts = flag_repeats(mentions, rid, "t", "order", duration_ms).where(~F.col("is_repeat"))
    return count_windows(starts.select("chat_group", "t"), ["chat_group"], "t", spec.size_ms, spec.hop_ms)


# -- with the lateness limit, in arrival order ----------------------------------------------


def message_rate_late(log: DataFrame, spec: MetricSpec = MESSAGE_RATE) -> DataFrame:
    """Messages per window in ``seq`` order under the exact 24 h lateness limit."""
    rows = timed(log).select("seq", "t")
    masked = with_entry_mask(rows, "t", "seq", spec.size_ms, spec.hop_ms, spec.grace_ms)
    return count_windows(masked, [], "t", spec.size_ms, spec.hop_ms, entered="entered")


def group_trends_late(log: DataFrame, spec: MetricSpec = GROUP_TRENDS) -> DataFrame:
    """Group mentions per window in ``seq`` order under the lateness limit (mentions move stream time)."""
    mentions = timed(log).select("seq", "t", F.explode("topics").alias("chat_group")).where(F.col("chat_group").isNotNull())
    masked = with_entry_mask(mentions, "t", "seq", spec.size_ms, spec.hop_ms, spec.grace_ms)
    return count_windows(masked, ["chat_group"], "t", spec.size_ms, spec.hop_ms, entered="entered")


def active_users_late(log: DataFrame, spec: MetricSpec = ACTIVE_USERS, duration_ms: int = REPEAT_DURATION_MS) -> DataFrame:
    """Burst starts per window under the lateness limit applied after de-duplication."""
    # The starts come out of the repeat-flag window and feed two branches of the lateness test.
    starts = materialize(_starts(log, duration_ms).select("seq", "t"), "burst-starts")
    masked = with_entry_mask(starts, "t", "seq", spec.size_ms, spec.hop_ms, spec.grace_ms)
    return count_windows(masked, [], "t", spec.size_ms, spec.hop_ms, entered="entered")


def late_record_audit(log: DataFrame, spec: MetricSpec = MESSAGE_RATE) -> DataFrame:
    """For each message, how many of its message-rate windows it entered."""
    n = spec.size_ms // spec.hop_ms
    rows = timed(log).select("seq", "timestamp", "t")
    masked = with_entry_mask(rows, "t", "seq", spec.size_ms, spec.hop_ms, spec.grace_ms)
    pane = pane_of("t", spec.hop_ms)
    windows = F.least(F.lit(n).cast("long"), pane + 1).cast("int")
    bits = F.sequence(F.lit(0), windows - 1)
    entered = F.size(F.filter(bits, lambda j: F.col("entered").bitwiseAND(F.pow(F.lit(2), j).cast("int")) != 0)).cast("int")
    return masked.select("seq", "timestamp", windows.alias("windows"), entered.alias("entered"))


def late_records(audit: DataFrame) -> DataFrame:
    """Rows of :func:`late_record_audit` that missed at least one window."""
    return audit.where(F.col("entered") < F.col("windows"))


def write_late_records(log: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the late arrivals (messages that missed a window) as a table for review."""
    late_records(late_record_audit(log)).write.mode(mode).parquet(path)


def group_trend_leaders(log: DataFrame, top: int = 5, window_ms: int = 3_600_000) -> DataFrame:
    """The ``top`` chat groups of each UTC hour by mentions, with their share of the hour's mentions.

    Counting is a pane aggregation; ranking runs per hour over that hour's
    group counts (one row per group), so no task holds more than the groups
    of one hour.  Ties rank by group text.
    """
    mentions = timed(log).select("t", F.explode("topics").alias("chat_group")).where(F.col("chat_group").isNotNull())
    counts = count_windows(mentions, ["chat_group"], "t", window_ms, window_ms)
    by_hour = Window.partitionBy("window_start_ms")
    ranked = counts.withColumn("rank", F.row_number().over(by_hour.orderBy(F.col("count").desc(), F.col("chat_group").asc())))
    shared = ranked.withColumn("share", F.col("count") / F.sum("count").over(by_hour))
    return shared.where(F.col("rank") <= top).select(
        "window_start_ms", "window_end_ms", F.col("rank").cast("int").alias("rank"), "chat_group", "count", "share"
    )
