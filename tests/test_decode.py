"""Payload validation and decoding, and the encode/decode round trip."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from chatpulse.functions.messages import with_decoded
from chatpulse.plans import history, topic_tables
from chatpulse.sources.records import read_chat_records, read_message_log
from conftest import records_frame


def decode_texts(spark, texts):
    rows = [(0, i, 0, t if isinstance(t, (bytes, type(None))) else t.encode()) for i, t in enumerate(texts)]
    out = with_decoded(records_frame(spark, rows)).orderBy("offset").collect()
    return [r["msg"] for r in out]


def test_accepted_payloads_default_timestamp_to_zero(spark):
    msgs = decode_texts(spark, ['{"sender":"a"}', '{"timestamp":null}', '{"sender":"a"} x', ' {"sender":"b","topics":[]}'])
    assert [m["reason"] for m in msgs] == [None] * 4
    assert [m["timestamp"] for m in msgs] == [0, 0, 0, 0]
    assert msgs[0]["sender"] == "a" and msgs[3]["topics"] == []


def test_coerced_values(spark):
    msgs = decode_texts(
        spark,
        ['{"timestamp":"123"}', '{"timestamp":12.7}', '{"sender":7,"timestamp":1}', '{"topics":["g",null,3]}', '{"timestamp":-12.7}', '{"timestamp":"12.9"}'],
    )
    assert [m["reason"] for m in msgs] == [None] * 6
    assert msgs[0]["timestamp"] == 123
    assert msgs[1]["timestamp"] == 12
    assert msgs[2]["sender"] == "7"
    assert msgs[3]["topics"] == ["g", None, "3"]
    assert msgs[4]["timestamp"] == -12
    assert msgs[5]["timestamp"] == 12


def test_strings_keep_every_character(spark):
    # Made-up message text with quotes, tabs, escapes and non-ASCII characters.
    msgs = decode_texts(spark, ['{"sender":" Ops ","content":"a\\tb \\"q\\" \\\\ caf\\u00e9 \\ud83d\\udea8","topics":["ops 🚨","team@night"]}'])
    assert msgs[0]["reason"] is None
    assert msgs[0]["sender"] == " Ops "
    assert msgs[0]["content"] == 'a\tb "q" \\ café 🚨'
    assert msgs[0]["topics"] == ["ops 🚨", "team@night"]


@pytest.mark.parametrize(
    "text",
    [
        "{bad",
        "null",
        None,
        b"",
        '[{"sender":"a"}]',
        "{'sender':'a'}",
        '{"topics":"g"}',
        '{"sender":"a","timestamp":5,"x":1}',
        '{"sender":{"a":1}}',
        '{"content":["x"]}',
        '{"timestamp":"abc"}',
        '{"timestamp":true}',
        '{"topics":[["g"]]}',
        '{"sender":"a",}',
        '{"timestamp":NaN}',
        "   ",
        b"\xff\xfe{}",
    ],
)
def test_rejected_payloads(spark, text):
    (msg,) = decode_texts(spark, [text])
    assert msg["reason"] is not None


def test_every_record_in_exactly_one_output(spark, data_dir):
    records = read_chat_records(spark, os.path.join(data_dir, "sf0.001"))
    rejects = topic_tables.decode_rejects(records)
    accepted = topic_tables.decode_messages(records).select("partition", "offset")
    rejected = rejects.select("partition", "offset")
    distinct = records.select("partition", "offset").distinct()
    assert accepted.count() + rejected.count() == distinct.count()
    assert accepted.intersect(rejected).count() == 0
    assert rejects.where(F.col("reason").isNull()).count() == 0


def test_fail_mode_raises_on_bad_payload(spark):
    frame = records_frame(spark, [(0, 0, 0, b'{"sender":"a"}'), (0, 1, 0, b"{bad")])
    with pytest.raises(Exception):
        topic_tables.decode_messages(frame, on_error="fail").collect()


def test_encode_then_decode_is_identity(spark, data_dir):
    log = read_message_log(spark, os.path.join(data_dir, "sf0.001"))
    encoded = history.encode_messages(log)
    as_records = encoded.select(F.lit(None).cast("binary").alias("key"), F.col("json").cast("binary").alias("value"), F.lit(0).alias("partition"), F.col("seq").alias("offset"), F.current_timestamp().alias("timestamp"))
    decoded = with_decoded(as_records).select(F.col("offset").alias("seq"), "msg.*")
    assert decoded.where(F.col("reason").isNotNull()).count() == 0
    cols = ["seq", "sender", "content", "timestamp", "topics", "topic"]
    assert decoded.select(*cols).exceptAll(log.select(*cols)).count() == 0
    assert log.select(*cols).exceptAll(decoded.select(*cols)).count() == 0


def test_encode_writes_nulls(spark):
    from conftest import history_frame

    log = history_frame(spark, [(1, None, 5, None, None, None)])
    (row,) = history.encode_messages(log).collect()
    assert '"sender":null' in row["json"] and '"topics":null' in row["json"] and '"timestamp":5' in row["json"]
