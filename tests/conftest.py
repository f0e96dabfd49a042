from __future__ import annotations

import json
import os
import sys
from datetime import datetime, timedelta, timezone

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from pyspark.sql import SparkSession  # noqa: E402

# 2024-01-01T00:00:00Z in epoch ms: the base time of the hand-written cases.
B = 1_704_067_200_000


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("chatpulse-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def payload(sender="a", timestamp=None, topics=None, content="hi", topic=None, **extra) -> bytes:
    """A JSON chat payload (made-up message text for the tests)."""
    body = {"sender": sender, "content": content, "timestamp": timestamp, "topics": topics, "topic": topic}
    body.update(extra)
    return json.dumps(body).encode()


def records_frame(spark, rows):
    """A topic-record frame from ``(partition, offset, broker_ms, value_bytes[, key_bytes])`` tuples."""
    out = []
    for row in rows:
        partition, offset, broker, value = row[:4]
        key = row[4] if len(row) > 4 else None
        ts = datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(milliseconds=broker)
        out.append((key, value, partition, offset, ts))
    return spark.createDataFrame(out, "key binary, value binary, partition int, offset bigint, timestamp timestamp")


def history_frame(spark, rows):
    """A message-history frame from ``(seq, sender, timestamp[, topics[, content[, topic]]])`` tuples."""
    full = []
    for row in rows:
        seq, sender, ts = row[:3]
        topics = row[3] if len(row) > 3 else []
        content = row[4] if len(row) > 4 else "hi"
        topic = row[5] if len(row) > 5 else None
        full.append((seq, sender, content, ts, topics, topic))
    return spark.createDataFrame(full, "seq bigint, sender string, content string, timestamp bigint, topics array<string>, topic string")
