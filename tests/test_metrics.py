"""The three metrics end to end on hand-sized topics, and the lateness limit."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chatpulse.operators import repeats
from chatpulse.operators.lateness import with_entry_mask
from chatpulse.operators.windows import count_windows
from chatpulse.plans import topic_metrics
from chatpulse.sources.records import read_chat_records
from conftest import B, payload, records_frame

# A small made-up conversation: (sender, event time - B, groups), in arrival order.
CONVERSATION = [
    ("a", 0, ["x", "y"]),
    ("b", 5000, ["x", "x"]),
    ("a", 10000, ["y"]),
    (None, 15000, []),
    ("a", 40000, ["x", None]),
    ("a", 70001, ["y"]),
]


def conversation_records(spark):
    rows = [(0, seq, B + 100_000 + seq, payload(sender=s, timestamp=B + dt, topics=g)) for seq, (s, dt, g) in enumerate(CONVERSATION)]
    return records_frame(spark, rows)


def by_start(df):
    return {(r["window_start_ms"] - B) // 1000: r["count"] for r in df.collect()}


def test_message_rate(spark):
    got = by_start(topic_metrics.message_rate(conversation_records(spark)))
    assert got == {-50: 2, -40: 4, -30: 4, -20: 4, -10: 5, 0: 5, 10: 3, 20: 2, 30: 2, 40: 2, 50: 1, 60: 1, 70: 1}


def test_active_users(spark):
    got = by_start(topic_metrics.active_users(conversation_records(spark)))
    assert got == {-50: 2, -40: 3, -30: 3, -20: 3, -10: 3, 0: 3, 10: 1, 20: 1, 30: 1, 40: 1, 50: 1, 60: 1, 70: 1}


def test_group_trends(spark):
    rows = topic_metrics.group_trends(conversation_records(spark)).collect()
    got = {(r["label"], (r["window_start_ms"] - B) // 1000, r["count"]) for r in rows}
    assert got == {("x", 0, 3), ("x", 40, 1), ("y", 0, 1), ("y", 10, 1), ("y", 70, 1)}
    (one,) = [r for r in rows if r["label"] == "x" and r["window_start_ms"] == B + 40000]
    assert one["record_key"] == f"x@{B + 40000}->{B + 50000}" and one["record_value"] == "1"


def test_output_record_format(spark):
    rows = topic_metrics.message_rate(conversation_records(spark)).where(F.col("window_start_ms") == B).collect()
    assert rows[0]["record_key"] == f"message@{B}->{B + 60000}" and rows[0]["record_value"] == "5"


def test_all_metrics_keeps_topics_apart(spark):
    rows = topic_metrics.all_metrics(conversation_records(spark)).collect()
    assert Counter(r["topic"] for r in rows) == Counter({"messages-per-60s": 13, "active-users-10s": 13, "groups-messages-per-10s": 5})


def test_epoch_and_negative_times(spark):
    rows = [(0, 0, 1000, b'{"sender":"a","timestamp":0}'), (0, 1, 1001, b'{"sender":"b"}'), (0, 2, 1002, b'{"sender":"c","timestamp":-1}')]
    got = topic_metrics.message_rate(records_frame(spark, rows)).collect()
    assert [(r["window_start_ms"], r["count"]) for r in got] == [(0, 2)]


def test_partly_and_fully_late(spark):
    rows = [
        (0, 0, 1_000, payload(timestamp=B + 86_400_000)),
        (0, 1, 2_000, payload(timestamp=B + 25_000)),
        (0, 2, 3_000, payload(timestamp=B + 5_000)),
    ]
    got = by_start(topic_metrics.message_rate(records_frame(spark, rows)))
    assert got.get(10) == 1 and got.get(20) == 1
    assert all(start >= 86_400 - 60 for start in got if start not in (10, 20))


def naive_late_counts(rows, size, hop, grace):
    """Sequential model: walk rows in arrival order with a running stream time."""
    stream = None
    counts = Counter()
    for _, t in sorted(rows):
        stream = t if stream is None else max(stream, t)
        start = (t // hop) * hop
        while start > t - size and start >= 0:
            if start + size > stream - grace:
                counts[start] += 1
            start -= hop
    return dict(counts)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(min_value=0, max_value=400_000), min_size=1, max_size=30), st.sampled_from([(60_000, 10_000, 120_000), (10_000, 10_000, 30_000), (60_000, 10_000, 0)]))
def test_lateness_matches_running_stream_time(spark, times, geometry):
    size, hop, grace = geometry
    rows = list(enumerate(times))
    df = spark.createDataFrame(rows, "pos bigint, t bigint")
    masked = with_entry_mask(df, "t", "pos", size, hop, grace)
    got = {r["window_start_ms"]: r["count"] for r in count_windows(masked, [], "t", size, hop, entered="entered").collect()}
    assert got == naive_late_counts(rows, size, hop, grace)


def test_lateness_across_days(spark):
    # Closing rows several days later than the rows they close.
    day = 86_400_000
    rows = [(0, 5 * day), (1, 2 * day + 5_000), (2, 4 * day + 90_000), (3, 3 * day + 1), (4, 4 * day + 59_999)]
    df = spark.createDataFrame(rows, "pos bigint, t bigint")
    masked = with_entry_mask(df, "t", "pos", 60_000, 10_000, day - 60_000)
    got = {r["window_start_ms"]: r["count"] for r in count_windows(masked, [], "t", 60_000, 10_000, entered="entered").collect()}
    assert got == naive_late_counts(rows, 60_000, 10_000, day - 60_000)


@pytest.mark.parametrize("metric", ["message_rate", "group_trends", "active_users"])
def test_changelog_runs_each_key_up_in_steps_of_one(spark, data_dir, metric):
    records = read_chat_records(spark, os.path.join(data_dir, "sf0.001"))
    seen: dict = {}
    for row in getattr(topic_metrics, f"{metric}_changelog")(records).collect():
        seen.setdefault(row["record_key"], []).append(int(row["record_value"]))
    finals = {r["record_key"]: int(r["record_value"]) for r in getattr(topic_metrics, metric)(records).collect()}
    assert {key: max(values) for key, values in seen.items()} == finals
    assert all(sorted(values) == list(range(1, len(values) + 1)) for values in seen.values())


def test_active_users_by_record_key_take_more_tasks_for_more_records(spark, monkeypatch):
    monkeypatch.setattr(repeats, "TASK_ROWS", 4)
    asked, in_reach = [], repeats.earliest_in_reach
    monkeypatch.setattr(repeats, "earliest_in_reach", lambda firsts, durations, tasks: asked.append(tasks) or in_reach(firsts, durations, tasks))
    # Invented messages: 10 keys write every 20 s, so only the first of each starts a burst.
    rows = [(0, k, B + k, payload(timestamp=B + 20_000 * (k // 10)), b"key %d" % (k % 10)) for k in range(80)]
    counts = topic_metrics.active_users_by_record_key(records_frame(spark, rows)).collect()
    assert {r["count"] for r in counts} == {10} and asked == [20]
