"""What message history says about groups and senders: conversations, surges and retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatpulse.config import DAY_MS
from chatpulse.plans.history import timed

HOUR_MS = 3_600_000
SILENCE_MS = 30_000
PANE_MS = 600_000


def group_conversations(log: DataFrame, silence_ms: int = SILENCE_MS, pane_ms: int = PANE_MS) -> DataFrame:
    """Each chat group's history cut wherever nobody wrote for longer than ``silence_ms``.

    Returns ``chat_group, start_ms, end_ms, messages, senders, opener``.  The opener is the sender of the
    earliest message, of equals the one with the smallest ``seq``.

    A busy group is never sorted as a whole.  Its distinct times are cut within panes of ``pane_ms``, and
    one row per pane tells whether the pane's first stretch continues the one before it.
    A pane holds at most ``pane_ms / silence_ms`` cuts, so messages find their conversation in a short list.
    """
    rows = timed(log).select("seq", "sender", "t", F.explode(F.array_distinct("topics")).alias("chat_group")).where(F.col("chat_group").isNotNull())
    rows = rows.withColumn("pane", F.expr(f"t div {pane_ms}"))
    pane = Window.partitionBy("chat_group", "pane").orderBy("t")
    before = F.lag("t").over(pane)
    times = rows.select("chat_group", "pane", "t").distinct().withColumn("cut", before.isNull() | (F.col("t") - before > silence_ms))
    panes = times.groupBy("chat_group", "pane").agg(F.sort_array(F.collect_list(F.when(F.col("cut"), F.col("t")))).alias("cuts"), F.max("t").alias("last"))

    # The conversation that runs on at a pane's end began at the pane's last cut, unless that is its first
    # one and continues an earlier pane; then the nearest earlier pane that has a beginning tells.
    order = Window.partitionBy("chat_group").orderBy("pane")
    first = F.col("cuts")[0]
    panes = panes.withColumn("continues", F.coalesce(first - F.lag("last").over(order) <= silence_ms, F.lit(False)))
    began = F.when(~F.col("continues") | (F.size("cuts") > 1), F.element_at("cuts", -1))
    panes = panes.withColumn("began", began).withColumn("earlier", F.last("began", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1)))
    panes = panes.select("chat_group", "pane", "cuts", F.when(F.col("continues"), F.col("earlier")).otherwise(first).alias("first_start"))

    cut = F.array_max(F.filter("cuts", lambda at: at <= F.col("t")))
    placed = rows.join(panes, ["chat_group", "pane"]).withColumn("start_ms", F.when(cut == F.col("cuts")[0], F.col("first_start")).otherwise(cut))
    per_sender = placed.groupBy("chat_group", "start_ms", "sender").agg(F.count("*").alias("n"), F.max("t").alias("end"), F.min(F.struct("t", "seq", "sender")).alias("first"))
    return per_sender.groupBy("chat_group", "start_ms").agg(
        F.max("end").alias("end_ms"), F.sum("n").alias("messages"), F.count("sender").alias("senders"), F.min("first")["sender"].alias("opener")
    )


def group_surges(log: DataFrame) -> DataFrame:
    """Every group's mentions per hour against its hourly average over the 24 hours before, ranked within the hour.

    Returns ``chat_group, hour_start_ms, mentions, prior_mentions, rise, rank``.  Ranks compare whole numbers,
    ``24 * mentions - prior_mentions``, counted per distinct number, so no hour's groups are sorted in one task.
    """
    hour = F.expr(f"t div {HOUR_MS}").alias("hour")
    mentions = timed(log).select(hour, F.explode("topics").alias("chat_group")).where(F.col("chat_group").isNotNull()).groupBy("chat_group", "hour").agg(F.count("*").alias("mentions"))
    day_before = Window.partitionBy("chat_group").orderBy("hour").rangeBetween(-24, -1)
    scored = mentions.withColumn("prior_mentions", F.coalesce(F.sum("mentions").over(day_before), F.lit(0))).withColumn("score", 24 * F.col("mentions") - F.col("prior_mentions"))
    higher = Window.partitionBy("hour").orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = scored.groupBy("hour", "score").agg(F.count("*").alias("groups")).select("hour", "score", (1 + F.coalesce(F.sum("groups").over(higher), F.lit(0))).alias("rank"))
    return scored.join(ranks, ["hour", "score"]).select(
        "chat_group", (F.col("hour") * HOUR_MS).alias("hour_start_ms"), "mentions", "prior_mentions", (F.col("mentions") - F.col("prior_mentions") / 24).alias("rise"), "rank"
    )


def sender_retention(log: DataFrame) -> DataFrame:
    """Of the senders first seen on a day, how many wrote on that and each later day.

    Returns ``cohort_start_ms, day_start_ms, senders, cohort_size, retention``.  Messages without a sender or a
    time are left out.  The rows are first reduced to one per sender and day.
    """
    day = F.expr(f"timestamp - timestamp % {DAY_MS}").alias("day_start_ms")
    days = log.where(F.col("sender").isNotNull() & (F.col("timestamp") > 0)).select("sender", day).distinct()
    cohorts = days.withColumn("cohort_start_ms", F.min("day_start_ms").over(Window.partitionBy("sender")))
    active = cohorts.groupBy("cohort_start_ms", "day_start_ms").agg(F.count("*").alias("senders"))
    # Everybody wrote on the first day of their cohort.
    size = F.max(F.when(F.col("day_start_ms") == F.col("cohort_start_ms"), F.col("senders"))).over(Window.partitionBy("cohort_start_ms"))
    return active.withColumn("cohort_size", size).withColumn("retention", F.col("senders") / F.col("cohort_size"))


def group_keywords(log: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` words that mark each chat group's messages most, compared with all other groups.

    Returns ``chat_group, place, word, messages, score``: the group's messages with the word, times the logarithm
    of all groups over those that use it.  Words are split at white space and ignore the case of A-Z.
    Ranking prunes every task's words to the best of each group before they are shuffled.
    """
    lowered = F.translate("content", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = F.array_distinct(F.split(lowered, "[ \\t\\n\\r]+")).alias("words")
    mentions = timed(log).select(words, F.explode(F.array_distinct("topics")).alias("chat_group")).where(F.col("chat_group").isNotNull())
    groups = mentions.select("chat_group").distinct().count()
    counts = mentions.select("chat_group", F.explode("words").alias("word")).where("word <> ''").groupBy("chat_group", "word").agg(F.count("*").alias("messages"))
    spread = counts.groupBy("word").agg(F.count("*").alias("spread"))
    scored = counts.join(spread, "word").withColumn("score", F.col("messages") * F.log(F.lit(groups) / F.col("spread"))).where("score > 0")
    place = F.row_number().over(Window.partitionBy("chat_group").orderBy(F.desc("score"), "word"))
    return scored.withColumn("place", place).where(F.col("place") <= top).select("chat_group", "place", "word", "messages", "score")
