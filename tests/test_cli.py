"""The command-line entry point finds the batch jobs and runs one."""

from __future__ import annotations

from tickvault import __main__ as cli


def test_lists_jobs():
    names = cli.jobs()
    for job in ("gold_30s_metrics", "vwap_trend", "top_of_book", "ingest_book_responses", "compact_landing"):
        assert job in names


def test_runs_a_job_to_parquet(spark, sf_dir, tmp_path):
    out = str(tmp_path / "report")
    assert cli.main(["run", "top_of_book", "--data", sf_dir, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_passes_a_reporting_instant(spark, sf_dir, tmp_path):
    default, early = str(tmp_path / "default"), str(tmp_path / "early")
    assert cli.main(["run", "vwap_trend", "--data", sf_dir, "--out", default]) == 0
    assert cli.main(["run", "vwap_trend", "--data", sf_dir, "--out", early, "--as-of", "2026-03-04 00:00:00"]) == 0
    first = spark.read.parquet(early).agg({"window_start": "min"}).first()[0]
    assert first is None or first.isoformat() >= "2026-03-03T00:00:00"
    assert spark.read.parquet(early).count() >= spark.read.parquet(default).count()
    assert cli.main(["run", "top_of_book", "--data", sf_dir, "--as-of", "now"]) == 2
