"""Tables stored as a folder of files, strict lines, exact halves and per-rule alert state."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F

from pitchlake.functions.kpis import guarded_pct
from pitchlake.operators.timeseries import metric_series


@pytest.fixture(scope="module")
def folder(spark, sf0001, tmp_path_factory):
    """The same rows, with the two streamed tables as folders of three files."""
    out = tmp_path_factory.mktemp("tables")
    for name in ("match_events", "event_messages"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{out}/{name}.parquet")
    shutil.copy(f"{sf0001}/players.parquet", out)
    return str(out)


def test_exact_halves_round_to_even(spark):
    row = spark.range(1).select(guarded_pct(F.lit(23), F.lit(4000)), guarded_pct(F.lit(1), F.lit(3)), guarded_pct(F.lit(0), F.lit(0))).first()
    assert tuple(row) == (0.58, 33.33, 0.0)


def test_time_range_reaches_the_reader(spark, sf0001, capsys):
    samples = spark.read.parquet(f"{sf0001}/metric_samples.parquet")
    metric_series(samples, ["up"], "2026-05-16T18:30:00", "2026-05-16T19:00:00").explain()
    assert "GreaterThanOrEqual(ts" in capsys.readouterr().out
