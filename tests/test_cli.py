"""The command line lists the jobs and runs one over a folder of tables."""

from __future__ import annotations

from cuenca.__main__ import available_jobs, main


def test_lists_every_job(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    jobs = available_jobs()
    assert len(jobs) >= 75 and "top_airlines" in out and "stream_channel_revenue" in out


def test_runs_a_job_into_a_new_folder(spark, small_dir, tmp_path):
    out = str(tmp_path / "result")
    assert main(["run", "top_airlines", small_dir, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 10
