"""The command-line runner lists every job with a summary and runs one."""

from __future__ import annotations

from pitchlake.__main__ import main


def test_runs_a_job_to_parquet(spark, sf0001, tmp_path):
    out = str(tmp_path / "zone_totals")
    assert main(["zone_totals", sf0001, "--output", out]) == 0
    assert spark.read.parquet(out).count() == 3
