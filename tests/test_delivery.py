"""Ingest delay, ingest health and the metric rollup against direct counts."""

from __future__ import annotations

import math

import pytest

from pitchlake.operators import rollup
from pitchlake.operators.order_stats import values_at_ranks
from pitchlake.plans import monitoring
from tests.builders import samples_df
from tests.conftest import duck_for
from tests.helpers import assert_same_rows


def test_ranks_of_any_values(spark):
    values = {"a": [-(1 << 62), -5, -5, 0, 3, 1 << 40, (1 << 40) + 1, (1 << 63) - 1], "b": [7], "c": [-1, -2] * 500 + [4]}
    counts = spark.createDataFrame([(k, v, 1) for k, vs in values.items() for v in vs], "k string, v long, n long")
    wanted = [(k, str(r), r) for k, vs in values.items() for r in {1, (len(vs) + 1) // 2, len(vs)}]
    found = values_at_ranks(counts, spark.createDataFrame(wanted, "k string, name string, rank long"), "k", "v").collect()
    assert {(r.k, int(r.name)): r.v for r in found} == {(k, r): sorted(values[k])[r - 1] for k, _, r in wanted}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rollup_equals_sql(spark, data_root, folder):
    assert_same_rows(monitoring.run_metric_history_rollup(spark, f"{data_root}/{folder}"), duck_for(f"{data_root}/{folder}"), rollup.METRIC_HISTORY_ROLLUP_SQL)


def test_growth_spans_gaps_and_restarts(spark):
    name = f"{rollup.COUNTER_PREFIX}Query"
    rows = [(name, "j", "i", s, v) for s, v in [(10, 10.0), (20, 25.0), (300, 40.0), (310, 5.0), (86_400, 4.0), (86_410, None), (86_410 + 300, 9.0), (20, 25.0)]]
    found = rollup.metric_history_rollup(samples_df(spark, rows + [("up", "j", "i", 0, 1.0)])).orderBy("metric", "bucket_start").collect()
    assert [(r.samples, r.growth) for r in found] == [(2, 15.0), (2, 20.0), (1, 4.0), (1, 5.0), (1, None)]
