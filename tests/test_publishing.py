"""Publishing with an account, strict runs, replayed rejects and the audit of published metrics."""

from __future__ import annotations

import json
import os
import subprocess
import sys
from datetime import datetime, timezone

import pytest
from conftest import B, payload, records_frame
from pyspark.sql import functions as F

from chatpulse import jobs
from chatpulse.functions.fields import object_fields
from chatpulse.functions.messages import StrictDecodingError
from chatpulse.plans import corrections, publishing, topic_metrics, topic_tables
from chatpulse.sources.records import read_chat_records

M, G, U = publishing.TOPICS
DAY = 86_400_000


def topic(spark, values):
    """One partition per list of payloads, delivered in turn."""
    return records_frame(spark, [(p, 10 + o, B + 10 * o + p, value) for p, part in enumerate(values) for o, value in enumerate(part)])


@pytest.fixture(scope="module")
def records(spark):
    """Made-up topic: a truncated payload, a message without groups, a skipped, a late and a repeated one."""
    first = [payload("ann", B, ["x", "x"]), payload("ann", B + 1, []), payload("ben", -4, ["x"]), b'{"sender": "ann", ', payload("ann", B + 2, ["x"])]
    second = [payload("cid", B + 2 * DAY, ["y"]), payload("dan", B, ["y"]), payload("eve", B + 2 * DAY, None), payload("fay", 5, ["y"])]
    return topic(spark, [first, second, [payload("gus", B + 2 * DAY, ["z"])]])


def test_every_record_is_accounted_for(spark, records, tmp_path):
    rows = {r["topic"]: tuple(r)[1:] for r in publishing.publish_metrics(records, str(tmp_path)).collect()}
    # Arrivals in turn: ann B, cid +2 days, gus +2 days, then ann, dan, ann and fay are too late for all their windows.
    # The last one's time lies in the first window only, since none starts before the epoch.
    assert rows == {M: (10, 1, 1, 8, 24, 19, 12), G: (10, 1, 1, 7, 4, 3, 3), U: (10, 1, 1, 6, 24, 7, 12)}
    expected = {(r["topic"], r["record_key"], r["record_value"]) for r in topic_metrics.all_metrics(records).collect()}
    assert {tuple(r) for r in spark.read.parquet(str(tmp_path / "metrics")).select("topic", "key", "value").collect()} == expected


def test_laws_of_the_account_hold_on_recorded_traffic(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    counts = {r["topic"]: (r["entries"], r["rows"]) for r in jobs.all_metrics(spark, folder).groupBy("topic").agg(F.sum("count").alias("entries"), F.count("*").alias("rows")).collect()}
    for row in jobs.publish_metrics(spark, folder).collect():
        assert (row["entries"], row["output_rows"]) == counts[row["topic"]]
        assert row["topic"] != M or row["items"] == row["records"] - row["rejected"] - row["skipped"]


def test_a_topic_without_messages_still_has_its_account(spark, tmp_path):
    rows = publishing.publish_metrics(topic(spark, [[b"null"]]), str(tmp_path / "a")).collect()
    assert {tuple(r) for r in rows} == {(name, 1, 1, 0, 0, 0, 0, 0) for name in publishing.TOPICS}
    assert publishing.publish_metrics(topic(spark, []), str(tmp_path / "b")).count() == 3


def test_strict_runs_stop_at_the_first_fatal_record(spark, records, tmp_path):
    stops = {(r["topic"], r["partition"]): tuple(r)[2:] for r in publishing.strict_run_stops(records).collect()}
    assert stops == {(t, 0): (5, 3, 13) for t in (M, G, U)} | {(t, 1): (4, 4, None) for t in (M, U)} | {(G, 1): (4, 2, 12)} | {(t, 2): (1, 1, None) for t in (M, G, U)}
    with pytest.raises(StrictDecodingError, match="partition 0 offset 13, partition 1 offset 12"):
        publishing.publish_metrics(records, str(tmp_path), strict=True)
    written = {r["key"]: r["value"] for r in spark.read.parquet(str(tmp_path / "metrics")).where(F.col("topic") == G).collect()}
    assert written == {f"x@{B}->{B + 10000}": "2", f"y@{B + 2 * DAY}->{B + 2 * DAY + 10000}": "1", f"z@{B + 2 * DAY}->{B + 2 * DAY + 10000}": "1"}


def without_client(value):
    """A payload without the unknown field that some producers add."""
    try:
        body = json.loads(bytes(value))
    except (TypeError, ValueError):
        return value
    return json.dumps({name: held for name, held in body.items() if name != "client"}).encode() if isinstance(body, dict) else value


def check_replay(spark, records, output):
    """Corrections equal the difference between two full runs, the second over payloads without the unknown field."""
    found = {tuple(r) for r in corrections.replay_rejects(records, output).collect()}
    clean = spark.createDataFrame([(*row[:1], without_client(row[1]) if row[1] else row[1], *row[2:]) for row in records.collect()], records.schema)
    old, new = ({(r["topic"], r["record_key"]): r["count"] for r in topic_metrics.all_metrics(frame).collect()} for frame in (records, clean))
    assert found == {(*key, old.get(key), new.get(key)) for key in old.keys() | new.keys() if old.get(key) != new.get(key)}
    assert {tuple(r) for r in spark.read.parquet(f"{output}/quarantine").select("partition", "offset").collect()} == {tuple(r) for r in topic_tables.decode_rejects(clean).select("partition", "offset").collect()}
    assert spark.read.parquet(f"{output}/messages").count() == topic_tables.decode_messages(clean).count()
    table = {(r["topic"], r["key"]): int(r["value"]) for r in spark.read.parquet(f"{output}/metrics/snapshot=1").where("value is not null").collect()}
    assert table == new
    return found


def test_recovered_messages_correct_repeats_and_stream_time(spark, tmp_path):
    # Made-up payloads: one that turns a later message into a repeat, and one whose time closes old windows early.
    rows = [payload("ann", B, ["x"], client="app"), payload("ann", B + 20_000, ["x"]), payload("ben", B + 3 * DAY, ["y"], client={"a": [1]}), payload("cid", B + 30_000, ["x"])]
    rows += [payload("dan", "soon", ["x"], client="app"), b'{"client": 1', payload("ann", B + 3 * DAY, None)]
    found = check_replay(spark, topic(spark, [rows]), str(tmp_path))
    assert (M, f"message@{B}->{B + 60000}", 2, 2) not in found and any(row[3] is None for row in found)


def test_corrections_equal_a_full_recomputation(spark, data_dir, tmp_path):
    assert check_replay(spark, read_chat_records(spark, os.path.join(data_dir, "sf0.001")), str(tmp_path))


def test_nothing_to_recover_gives_no_rows(spark, tmp_path):
    assert corrections.replay_rejects(topic(spark, [[payload("ann", B, ["x"]), b"null"]]), str(tmp_path)).count() == 0


def test_audit_lists_missing_extra_and_wrong_values(spark):
    published = [("t", "same", " 4"), ("t", "wrong", "4"), ("t", "text", "four"), ("t", "extra", "1"), ("u", "same", "4"), ("t", "deleted", None), ("t", "Same", "4")]
    published = spark.createDataFrame([(t, 0, k, key, value) for k, (t, key, value) in enumerate(published)], "topic string, partition int, offset bigint, key string, value string")
    expected = spark.createDataFrame([("t", "same", 4), ("t", "wrong", 5), ("t", "text", 4), ("t", "deleted", 1), ("t", "new", 2)], "topic string, record_key string, count bigint")
    found = {tuple(r) for r in topic_tables.metric_audit(published.selectExpr("*", "timestamp_millis(offset) as timestamp"), expected).collect()}
    assert found == {
        ("t", "wrong", "wrong", "4", 5), ("t", "text", "wrong", "four", 4), ("t", "extra", "extra", "1", None), ("u", "same", "extra", "4", None),
        ("t", "deleted", "missing", None, 1), ("t", "new", "missing", None, 2), ("t", "Same", "extra", "4", None),
    }


def test_field_kinds_follow_the_json_standard():
    missing = [(name, "missing") for name in ("sender", "content", "timestamp", "topics", "topic")]
    assert object_fields(b' \n{"a": 1, "\\u0061": null} {"b"') == [("a", "null"), *missing]
    assert dict(object_fields(b'{"s":"1","n":-1.5e3,"b":true,"o":{"x":1,"x":2},"l":[]}'))["o"] == "object"
    assert [kind for _, kind in object_fields(b'{"s":"1","n":' + b"9" * 6000 + b',"b":true,"z":null,"l":[]}')[:5]] == ["string", "number", "boolean", "null", "array"]
    for value in (None, b"", b"null", b"[{}]", b"{'a': 1}", b'{"a": NaN}', b'{"a": 01}', b'{"a": 1', b'{"a": "\t"}', b'{"a": "\xff"}', b'{"a": 1,}', b"\xef\xbb\xbf{}"):
        assert object_fields(value) is None, value


def test_payload_fields_count_each_record_once(spark):
    rows = [(0, 1, B, b'{"sender": 1, "x": "a"} rest'), (0, 1, B, b'{"sender": 1, "x": "a"} rest'), (0, 2, B + 1500, b'{"sender": "a", "sender": 2}'), (0, 3, B + 9, b"[]")]
    found = {(r["field"], r["kind"]): (r["records"], r["first_seen"], r["last_seen"]) for r in topic_tables.payload_fields(records_frame(spark, rows)).collect()}
    # Collected times are in the machine's own zone.
    first, last = (datetime.fromtimestamp(ms / 1000, timezone.utc).astimezone().replace(tzinfo=None) for ms in (B, B + 1500))
    assert found == {("sender", "number"): (2, first, last), ("x", "string"): (1, first, first)} | {(name, "missing"): (2, first, last) for name in ("content", "timestamp", "topics", "topic")}
