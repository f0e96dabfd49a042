"""Changelogs, metric-topic compaction, resends and upserts."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Window
from pyspark.sql import functions as F

from chatpulse.operators.changelog import running_count
from chatpulse.operators.compaction import compact_metrics, resend_summary, upsert
from chatpulse.plans import topic_tables


def test_running_count_matches_row_number(spark):
    rows = [(k, p, p // 7) for k in range(3) for p in range(50)]
    df = spark.createDataFrame(rows, "k int, p int, slice int")
    got = running_count(df, ["k"], "p", F.col("slice"))
    expected = df.withColumn("count", F.row_number().over(Window.partitionBy("k").orderBy("p")).cast("long"))
    assert got.select("k", "p", "count").exceptAll(expected.select("k", "p", "count")).count() == 0
    assert got.count() == 150


def metric_frame(spark, rows):
    out = [(topic, part, off, key, value, datetime.fromtimestamp(ts, tz=timezone.utc)) for topic, part, off, key, value, ts in rows]
    return spark.createDataFrame(out, "topic string, partition int, offset bigint, key string, value string, timestamp timestamp")


def test_compaction_takes_latest_and_parses_keys(spark):
    rows = [
        ("g", 0, 1, "team@night@1000->2000", "1", 10),
        ("g", 0, 2, "team@night@1000->2000", " 2", 11),
        ("g", 1, 1, "ops 🚨@1000->2000", "1", 10),
        ("g", 1, 2, "ops 🚨@1000->2000", None, 12),
        ("m", 0, 1, "message@1000->bad", "x", 10),
        ("m", 0, 2, "noat", "3", 10),
    ]
    got = {r["key"]: r for r in compact_metrics(metric_frame(spark, rows)).collect()}
    assert set(got) == {"team@night@1000->2000", "message@1000->bad", "noat"}
    team = got["team@night@1000->2000"]
    assert (team["label"], team["window_start_ms"], team["window_end_ms"], team["value"], team["count"]) == ("team@night", 1000, 2000, " 2", 2)
    bad = got["message@1000->bad"]
    assert bad["label"] == "message" and bad["window_start_ms"] is None and bad["count"] is None
    assert got["noat"]["label"] is None


def test_resends_count_repeats_of_key_and_value(spark):
    rows = [
        ("m", 0, 1, "k1", "1", 1),
        ("m", 0, 2, "k1", "2", 2),
        ("m", 0, 3, "k1", "1", 3),
        ("m", 0, 4, "k2", None, 4),
        ("m", 0, 5, "k2", None, 5),
        ("g", 0, 1, "k1", "1", 1),
    ]
    got = {r["topic"]: (r["records"], r["resends"], r["keys"]) for r in resend_summary(metric_frame(spark, rows)).collect()}
    assert got == {"m": (5, 2, 2), "g": (1, 0, 1)}


def test_upsert_is_idempotent(spark):
    existing = spark.createDataFrame([("t", "a", "1"), ("t", "b", "2")], "topic string, key string, value string")
    fresh = spark.createDataFrame([("t", "b", "5"), ("t", "c", "1")], "topic string, key string, value string")
    once = upsert(existing, fresh, ["topic", "key"])
    twice = upsert(once.select("topic", "key", "value"), fresh, ["topic", "key"])
    assert sorted(map(tuple, once.collect())) == [("t", "a", "1", "existing"), ("t", "b", "5", "new"), ("t", "c", "1", "new")]
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_write_upsert_snapshots(spark, tmp_path):
    fresh = spark.createDataFrame([("t", "b@1->2", "5")], "topic string, record_key string, record_value string")
    table = str(tmp_path / "compacted")
    first = topic_tables.write_upsert(fresh, table)
    second = topic_tables.write_upsert(fresh, table)
    assert first.endswith("snapshot=0") and second.endswith("snapshot=1")
    a = spark.read.parquet(first).collect()
    b = spark.read.parquet(second).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_upsert_passes_over_an_unfinished_snapshot(spark, tmp_path):
    fresh = spark.createDataFrame([("t", "b@1->2", "5")], "topic string, record_key string, record_value string")
    more = spark.createDataFrame([("t", "c@1->2", "7")], "topic string, record_key string, record_value string")
    table = tmp_path / "compacted"
    topic_tables.write_upsert(fresh, str(table))
    (table / "snapshot=1" / "_temporary").mkdir(parents=True)
    merged = topic_tables.write_upsert(more, str(table))
    assert merged.endswith("snapshot=2")
    assert sorted(r["key"] for r in spark.read.parquet(merged).collect()) == ["b@1->2", "c@1->2"]


def test_write_output_records_one_folder_per_topic(spark, tmp_path):
    from chatpulse.plans import topic_metrics

    rows = spark.createDataFrame(
        [("messages-per-60s", "message", 0, 60000, 2, "message@0->60000", "2"), ("active-users-10s", "user", 0, 60000, 1, "user@0->60000", "1")],
        "topic string, label string, window_start_ms bigint, window_end_ms bigint, count bigint, record_key string, record_value string",
    )
    target = str(tmp_path / "out")
    topic_metrics.write_output_records(rows, target)
    written = spark.read.parquet(target)
    assert sorted(map(tuple, written.select("topic", "key", "value").collect())) == [
        ("active-users-10s", "user@0->60000", "1"),
        ("messages-per-60s", "message@0->60000", "2"),
    ]
    assert topic_metrics.print_lines(rows.select("record_key")).count() == 2


def test_write_late_records_and_decoded_tables(spark, data_dir, tmp_path):
    import os

    from chatpulse.plans import history
    from chatpulse.sources.records import read_chat_records, read_message_log

    folder = os.path.join(data_dir, "sf0.001")
    log = read_message_log(spark, folder)
    history.write_late_records(log, str(tmp_path / "late"))
    late = spark.read.parquet(str(tmp_path / "late"))
    assert late.count() == history.late_record_audit(log).where("entered < windows").count()

    records = read_chat_records(spark, folder)
    messages, quarantined = topic_tables.write_decoded(records, str(tmp_path / "decoded"))
    assert messages.exceptAll(topic_tables.decode_messages(records)).count() == 0
    assert messages.count() == topic_tables.decode_messages(records).count()
    assert quarantined.count() == topic_tables.decode_rejects(records).count()
    assert spark.read.parquet(str(tmp_path / "decoded" / "outcome=rejected")).count() == quarantined.count()
