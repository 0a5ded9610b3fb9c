"""Approximate KPI quantiles stay within 1% rank error of the exact distribution."""

from __future__ import annotations

import math

from pitchlake.plans import marts as jobs
from pitchlake.operators.reports import KPI_SPECS


def test_rank_error_within_one_percent(spark, sf001):
    metrics = jobs.metrics_mart(spark, sf001).collect()
    got = jobs.run_approx_kpi_quantiles(spark, sf001).collect()
    assert {r.kpi for r in got} == {k for k, _ in KPI_SPECS}
    for pct, attempts in KPI_SPECS:
        values = sorted(getattr(m, pct) for m in metrics if getattr(m, attempts) > 0)
        n = len(values)
        for row in (r for r in got if r.kpi == pct):
            assert row.n == n
            lo, hi = math.ceil((row.q - 0.01) * n), math.ceil((row.q + 0.01) * n)
            first = values.index(row.value) + 1
            last = n - values[::-1].index(row.value)
            assert first <= hi and last >= lo, (pct, row.q, row.value)
