"""The command line."""

from __future__ import annotations

import os

from chatpulse.__main__ import job_names, main


def test_lists_every_job(capsys):
    assert main(["list"]) == 0
    printed = capsys.readouterr().out
    assert all(name in printed for name in job_names())
    assert "message_rate" in job_names() and "metric_upsert" in job_names()


def test_runs_a_job_to_parquet(spark, data_dir, tmp_path):
    target = str(tmp_path / "rate")
    assert main(["run", "message_rate_backfill", "--input", os.path.join(data_dir, "sf0.001"), "--output", target]) == 0
    assert spark.read.parquet(target).count() > 0
