"""What jobs write and print beside the rows they return."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest
from conftest import B, history_frame, payload, records_frame

from chatpulse import jobs
from chatpulse.config import ACTIVE_USERS, GROUP_TRENDS, MESSAGE_RATE


@pytest.fixture(scope="module")
def chat(spark, tmp_path_factory):
    """Made-up input: two messages of one sender, one delivered twice, and a payload that is cut off."""
    folder = tmp_path_factory.mktemp("chat")
    rows = [
        (0, 1, B, payload("ann", B, ["general", "general"])),
        (0, 2, B + 1, payload("ann", B + 1000, ["general"])),
        (0, 2, B + 1, payload("ann", B + 1000, ["general"])),
        (1, 1, B + 2, b'{"sender": "ann", "con'),
    ]
    records_frame(spark, rows).write.parquet(f"{folder}/chat_records.parquet")
    old = [("messages-per-60s", 0, 1, f"message@{B}->{B + 60000}", "9"), ("messages-per-60s", 0, 2, "message@0->60000", "4"), ("messages-per-60s", 0, 3, "message@0->60000", "5")]
    metric_records = spark.createDataFrame(old, "topic string, partition int, offset bigint, key string, value string")
    metric_records.selectExpr("*", "timestamp_millis(offset) as timestamp").write.parquet(f"{folder}/metric_records.parquet")
    late = [(1, "ann", B), (2, "ben", B + 3 * 86_400_000), (3, "ann", B + 1)]
    history_frame(spark, late).write.parquet(f"{folder}/message_log.parquet")
    return str(folder)


def rejected(spark, path):
    return [(r["partition"], r["offset"], bytes(r["value"])) for r in spark.read.parquet(path).collect()]


BAD = [(1, 1, b'{"sender": "ann", "con')]


@pytest.mark.parametrize(
    ("job", "topic", "key", "value"),
    [
        (jobs.message_rate, MESSAGE_RATE.topic, f"message@{B}->{B + 60000}", "2"),
        (jobs.group_trends, GROUP_TRENDS.topic, f"general@{B}->{B + 10000}", "3"),
        (jobs.active_users, ACTIVE_USERS.topic, f"user@{B}->{B + 60000}", "1"),
    ],
)
def test_metric_jobs_write_their_topic_and_the_quarantine(spark, chat, tmp_path, job, topic, key, value):
    rows = job(spark, chat, str(tmp_path))
    written = {r["key"]: r["value"] for r in spark.read.parquet(str(tmp_path / topic)).collect()}
    assert written[key] == value
    assert written == {r["record_key"]: r["record_value"] for r in rows.collect()}
    assert rejected(spark, str(tmp_path / "quarantine")) == BAD


def test_all_metrics_get_a_folder_each(spark, chat, tmp_path):
    jobs.all_metrics(spark, chat, str(tmp_path))
    folders = {p.name for p in (tmp_path / "metrics").iterdir() if p.is_dir()}
    assert folders == {f"topic={m.topic}" for m in (MESSAGE_RATE, GROUP_TRENDS, ACTIVE_USERS)}


def test_decoding_jobs_write_messages_and_quarantine(spark, chat, tmp_path):
    messages = jobs.decode_messages(spark, chat, str(tmp_path / "a")).collect()
    assert sorted((r["partition"], r["offset"], r["timestamp"]) for r in messages) == [(0, 1, B), (0, 2, B + 1000)]
    assert rejected(spark, str(tmp_path / "a" / "decoded" / "outcome=rejected")) == BAD
    rates = jobs.decode_reject_rate(spark, chat, str(tmp_path / "b")).collect()
    assert [tuple(r) for r in rates] == [(B, B + 10000, 3, 1)]
    assert rejected(spark, str(tmp_path / "b" / "quarantine")) == BAD


def test_upserts_start_from_the_compacted_topics_and_repeat_without_change(spark, chat, tmp_path):
    first = sorted(map(tuple, jobs.metric_upsert(spark, chat, str(tmp_path / "table")).collect()))
    again = sorted(map(tuple, jobs.metric_upsert(spark, chat, str(tmp_path / "table")).collect()))
    assert first == again
    assert ("messages-per-60s", "message@0->60000", "5", "existing") in first
    assert ("messages-per-60s", f"message@{B}->{B + 60000}", "2", "new") in first


def test_late_messages_are_written(spark, chat, tmp_path):
    audit = jobs.late_record_audit(spark, chat, str(tmp_path))
    assert sorted((r["seq"], r["windows"], r["entered"]) for r in audit.collect()) == [(1, 6, 6), (2, 6, 6), (3, 6, 0)]
    assert [r["seq"] for r in spark.read.parquet(str(tmp_path / "late-records")).collect()] == [3]


def test_console_lines_are_printed_and_returned(spark, chat):
    lines = {f"general@{B}->{B + 10000}->{n}" for n in (1, 2, 3)}
    assert {r["line"] for r in jobs.group_trends_console(spark, chat).collect()} == lines
    command = [sys.executable, "-m", "chatpulse", "run", "group_trends_console", "--input", chat, "--show", "0", "--master", "local[2]"]
    root = os.path.dirname(os.path.dirname(jobs.__file__))
    run = subprocess.run(command, cwd=root, capture_output=True, text=True, check=True)
    assert all(line in run.stdout + run.stderr for line in lines)
