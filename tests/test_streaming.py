"""Continuous jobs: micro-batches, restarts from checkpoints, and agreement with batch."""

from __future__ import annotations

import os
import time

import pytest

from chatpulse.plans import topic_metrics
from chatpulse.streaming.repeats import flag_batches
from conftest import B, history_frame, payload, records_frame


def add_file(spark, folder, index, rows):
    """Add one file of topic records; file ``index`` gets a later modification time (arrival order)."""
    target = os.path.join(folder, f"part-{index:04d}")
    records_frame(spark, rows).coalesce(1).write.parquet(target)
    name = os.path.join(folder, f"chat_records-{index:04d}.parquet")
    for entry in os.listdir(target):
        if entry.endswith(".parquet"):
            os.replace(os.path.join(target, entry), name)
    stamp = time.time() - 10_000 + index
    os.utime(name, (stamp, stamp))


def batch_result(spark, rows, name):
    return {r["record_key"]: r["count"] for r in getattr(topic_metrics, name)(records_frame(spark, rows)).collect()}


# A made-up conversation in arrival order: (partition, offset, broker ms, payload).
BURST = [
    (0, 0, B + 1_000, payload(sender="a", timestamp=B, topics=["x"])),
    (1, 0, B + 2_000, payload(sender="b", timestamp=B + 5_000, topics=["x", "x"])),
    (0, 1, B + 11_000, payload(sender="a", timestamp=B + 10_000, topics=["y"])),
    (0, 2, B + 41_000, payload(sender="a", timestamp=B + 40_000, topics=["y"])),
    (1, 1, B + 50_000, b"{bad"),
    (0, 3, B + 71_000, payload(sender="a", timestamp=B + 70_001, topics=["y"])),
]


def test_a_replayed_batch_is_flagged_once(spark, tmp_path):
    table, memory = str(tmp_path / "flags"), str(tmp_path / "memory")
    write = flag_batches(table, memory, "sender", "timestamp", ["seq"], 30_000)
    batches = [history_frame(spark, rows).select("seq", "sender", "timestamp") for rows in ([(0, "a", B)], [(1, "a", B + 1), (2, "b", B)], [(3, "b", B + 2)])]
    for batch_id in (0, 1, 1, 2):
        write(batches[batch_id], batch_id)
    assert sorted((r["seq"], r["is_repeat"]) for r in spark.read.parquet(table).collect()) == [(0, False), (1, True), (2, False), (3, True)]
    assert sorted(os.listdir(memory)) == ["2", "3"]
