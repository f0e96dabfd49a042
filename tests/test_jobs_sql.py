"""Every job with a DuckDB statement agrees with it, row for row, on the small tables."""

from __future__ import annotations

import os

import pytest

from chatpulse import jobs
from chatpulse.plans.statements import available, statement
from compare import diff, duck_connection, duck_rows, spark_rows

NAMES = available()


ODD = ["message_rate", "group_trends", "active_users", "decode_messages", "decode_rejects", "flag_repeats", "metric_compaction", "metric_resends"]


@pytest.mark.parametrize("name", ODD)
def test_job_matches_statement_on_odd_rows(spark, data_dir, name):
    folder = os.path.join(data_dir, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no table copy with odd rows next to the test data")
    df = getattr(jobs, name)(spark, folder)
    columns = df.columns
    ours = spark_rows(df, columns)
    theirs = duck_rows(duck_connection(folder), statement(name), columns)
    assert ours == theirs, diff(ours, theirs)
