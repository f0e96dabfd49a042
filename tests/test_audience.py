"""Conversations, surges and retention against plain Python versions."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from conftest import B, history_frame

from chatpulse.plans import audience
from chatpulse.sources.records import read_message_log


def plain_conversations(rows, silence=30_000):
    groups = defaultdict(list)
    for row in rows:
        if row["timestamp"] >= 0:
            for group in {g for g in row["topics"] or [] if g is not None}:
                groups[group].append((row["timestamp"], row["seq"], row["sender"]))
    out = Counter()
    for group, posts in groups.items():
        posts.sort(key=lambda post: post[:2])
        talks = [[posts[0]]]
        for post in posts[1:]:
            if post[0] - talks[-1][-1][0] > silence:
                talks.append([])
            talks[-1].append(post)
        for talk in talks:
            out[group, talk[0][0], talk[-1][0], len(talk), len({sender for _, _, sender in talk} - {None}), talk[0][2]] += 1
    return out


def plain_surges(rows):
    mentions = Counter((g, row["timestamp"] // 3_600_000) for row in rows if row["timestamp"] >= 0 for g in row["topics"] or [] if g is not None)
    prior = {(g, h): sum(mentions[g, h - k] for k in range(1, 25)) for g, h in list(mentions)}
    rise = {key: Fraction(24 * mentions[key] - prior[key], 24) for key in prior}
    hours = defaultdict(list)
    for (_, hour), value in rise.items():
        hours[hour].append(value)
    return Counter((g, h * 3_600_000, mentions[g, h], prior[g, h], round(float(rise[g, h]), 9), 1 + sum(other > rise[g, h] for other in hours[h])) for g, h in prior)


def plain_retention(rows):
    days = defaultdict(set)
    for row in rows:
        if row["sender"] is not None and row["timestamp"] > 0:
            days[row["sender"]].add(row["timestamp"] // 86_400_000 * 86_400_000)
    size = Counter(min(seen) for seen in days.values())
    active = Counter((min(seen), day) for seen in days.values() for day in seen)
    return Counter((first, day, n, size[first], n / size[first]) for (first, day), n in active.items())


CASES = [(audience.group_conversations, plain_conversations), (audience.group_surges, plain_surges), (audience.sender_retention, plain_retention)]


def rounded(rows):
    return Counter(tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in rows)


@pytest.mark.parametrize(("job", "plain"), CASES)
def test_jobs_equal_their_definition(spark, data_dir, job, plain):
    log = read_message_log(spark, os.path.join(data_dir, "sf0.001"))
    draw = random.Random(2)
    made_up = [
        (k, draw.choice(["a", "A", "b", None]), draw.choice([-5, 0, B + draw.randrange(0, 200_000_000, 14_999), B + 600_000 * k - k % 3]), draw.choice([None, [], ["x"], ["x", "x", None], ["X", "x "]]))
        for k in range(400)
    ]
    for frame in (log, history_frame(spark, made_up), history_frame(spark, [])):
        assert rounded(job(frame).collect()) == rounded(plain(frame.collect()))


def test_a_conversation_runs_on_over_many_panes(spark):
    rows = [(k, "ab"[k % 2], B + 30_000 * k, ["x"]) for k in range(100)] + [(100, "c", B + 30_000 * 99 + 30_001, ["x"])]
    found = audience.group_conversations(history_frame(spark, rows), pane_ms=50_000).orderBy("start_ms").collect()
    assert [tuple(r) for r in found] == [("x", B, B + 2_970_000, 100, 2, "a"), ("x", B + 3_000_001, B + 3_000_001, 1, 1, "c")]


def test_keywords_are_words_that_other_groups_lack(spark):
    # made-up messages
    rows = [(0, "a", B, ["x", "x", None], "Ship it\tship"), (1, "a", B, ["x", "y"], "it SHIP"), (2, "b", B, ["y"], "it\n tea"), (3, "b", -1, ["z"], "late"), (4, "b", 0, ["z"], None)]
    found = audience.group_keywords(history_frame(spark, rows)).orderBy("chat_group", "place").collect()
    assert [tuple(r)[:4] for r in found] == [("x", 1, "it", 2), ("x", 2, "ship", 2), ("y", 1, "tea", 1), ("y", 2, "it", 2), ("y", 3, "ship", 1)]
