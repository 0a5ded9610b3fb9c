"""Plan shape: one scan of the log, pruned columns, no Python evaluation, bounded broadcasts."""

from __future__ import annotations

from pitchlake.plans import marts as jobs
from pitchlake.plans import monitoring


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_mart_scans_events_once_without_python(spark, sf001):
    plan = _plan(jobs.run_player_match_metrics(spark, sf001))
    assert plan.count("match_events.parquet") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan
    scan = jobs.run_player_match_metrics(spark, sf001)._jdf.queryExecution().sparkPlan().toString()
    assert "ReadSchema: struct<match_id:bigint,player_id:bigint,event_type:string,gain_line:tinyint,outcome:string>" in scan


def test_zone_mart_has_no_python(spark, sf001):
    plan = _plan(jobs.run_player_zone_activity(spark, sf001))
    assert plan.count("match_events.parquet") == 1
    assert "EvalPython" not in plan


def test_top_k_is_not_a_full_sort(spark, sf001):
    df = jobs.run_top_gain_line_players(spark, sf001)
    assert "TakeOrderedAndProject" in df._jdf.queryExecution().sparkPlan().toString()


def test_series_do_not_cross_join(spark, sf001):
    plan = _plan(monitoring.run_monitoring_alerts(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "EvalPython" not in plan
