"""Time-bounded, self-refreshing repeat detection against its sequential definition."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chatpulse.operators import repeats
from chatpulse.operators.repeats import flag_repeats, flag_repeats_for, split_duration
from conftest import B


def sequential_repeats(rows, duration):
    """Sequential model: walk arrivals in order, remembering every time per id."""
    left, right = duration // 2, duration - duration // 2
    seen: dict = {}
    out = {}
    for pos, ident, t in sorted(rows):
        if ident is None:
            out[pos] = False
            continue
        times = seen.setdefault(ident, [])
        out[pos] = any(t - left <= s <= t + right for s in times)
        times.append(t)
    return out


def run_flags(spark, rows, duration=60_000):
    df = spark.createDataFrame(rows, "pos bigint, id string, t bigint")
    flagged = flag_repeats(df, F.col("id"), "t", "pos", duration)
    return {r["pos"]: r["is_repeat"] for r in flagged.collect()}


@pytest.mark.parametrize(
    "times, survivors",
    [
        ([0, 30000], [0]),  # inclusive edge
        ([0, 30001], [0, 30001]),  # just outside
        ([0, 0], [0]),  # equal times: the first arrival survives
        ([0, 20000, 40000, 60000, 80000, 100000, 120000], [0]),  # a refresh chain
        ([0, 31000], [0, 31000]),  # twice in one window
        ([20000, 0], [20000]),  # arrival order wins
        ([0, 50000, 25000], [0, 50000]),  # a late bridge retracts nothing
    ],
)
def test_edge_cases(spark, times, survivors):
    rows = [(i, "a", B + t) for i, t in enumerate(times)]
    flags = run_flags(spark, rows)
    assert [times[i] for i in range(len(times)) if not flags[i]] == survivors


def test_null_ids_never_repeat(spark):
    flags = run_flags(spark, [(0, None, B), (1, None, B), (2, "a", B), (3, "a", B)])
    assert flags == {0: False, 1: False, 2: False, 3: True}


def test_duration_below_one_is_an_error():
    with pytest.raises(ValueError):
        split_duration(0)
    assert split_duration(15001) == (7500, 7501)


def test_pane_edges_see_their_neighbours(spark):
    width = 60_000
    rows = [(0, "a", width - 10), (1, "a", width + 5), (2, "a", 2 * width + 29_000), (3, "b", 3 * width - 1), (4, "b", 3 * width + 29_999)]
    assert run_flags(spark, rows) == sequential_repeats(rows, 60_000)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(
        st.tuples(st.sampled_from(["a", "b", "A", "a ", None]), st.integers(min_value=0, max_value=400_000)),
        min_size=1,
        max_size=40,
    ),
    st.sampled_from([1, 2, 15_001, 60_000]),
)
def test_matches_sequential_model(spark, events, duration):
    rows = [(i, ident, t) for i, (ident, t) in enumerate(events)]
    assert run_flags(spark, rows, duration) == sequential_repeats(rows, duration)


def test_times_on_multiples_of_the_pane(spark):
    # Times on and around multiples of the pane width (duration + 1).
    width = 60_001
    times = [width - 1, width, 2 * width - 30_001, 2 * width + 29_999, 3 * width, 3 * width - 30_000, 0, 30_000, 30_001]
    rows = [(i, "a", t) for i, t in enumerate(times)]
    assert run_flags(spark, rows) == sequential_repeats(rows, 60_000)


def test_several_durations_in_one_pass(spark):
    rows = [(i, "a", t) for i, t in enumerate([0, 8000, 16000, 40000, 200_000, 330_000])]
    df = spark.createDataFrame(rows, "pos bigint, id string, t bigint")
    flagged = flag_repeats_for(df, F.col("id"), "t", "pos", {"r15": 15_001, "r60": 60_000, "r300": 300_000}).collect()
    for name, d in {"r15": 15_001, "r60": 60_000, "r300": 300_000}.items():
        assert {r["pos"]: r[name] for r in flagged} == sequential_repeats(rows, d)


def test_positions_shared_by_partitions_keep_every_row(spark):
    # Three partitions number their records alike; the repeat memory is the partition's own.
    rows = [(p, k, "a", B + 40_000 * k) for p in range(3) for k in range(4)] + [(p, 4, "a", B + 1) for p in range(3)]
    df = spark.createDataFrame(rows, "partition int, offset bigint, id string, t bigint")
    flagged = flag_repeats(df, F.struct("id", "partition"), "t", "offset", 60_000).collect()
    assert sorted((r["partition"], r["offset"], r["is_repeat"]) for r in flagged) == [(p, k, k == 4) for p in range(3) for k in range(5)]


def test_many_messages_of_one_sender_at_one_time(spark):
    # Messages without a timestamp all have time 0.
    df = spark.range(60_000).selectExpr("id as pos", "'bot' as id", "0L as t")
    flagged = flag_repeats(df, F.col("id"), "t", "pos", 60_000)
    assert [r["pos"] for r in flagged.where("not is_repeat").collect()] == [0]
    assert flagged.count() == 60_000


def test_longer_histories_take_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(repeats, "TASK_ROWS", 50)
    rows = [(k, f"sender {k % 40}", 7_000 * (k * 37 % 2000)) for k in range(2000)]
    flagged = flag_repeats(spark.createDataFrame(rows, "pos bigint, id string, t bigint"), F.col("id"), "t", "pos", 60_000)
    assert {r["pos"]: r["is_repeat"] for r in flagged.collect()} == sequential_repeats(rows, 60_000)
    assert ", 40), REPARTITION_BY_NUM" in flagged._jdf.queryExecution().executedPlan().toString()
