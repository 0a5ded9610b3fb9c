"""Alert rules evaluated over metric samples.

Every ``interval`` seconds each rule gives, per series, a value and a
condition. A true evaluation is ``pending`` from the first true evaluation
of its unbroken run and ``firing`` once it has held for ``hold`` seconds; a
false evaluation is ``inactive``, and a false or missing evaluation ends the
run. Output is state only: nothing is sent anywhere.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchlake.operators.timeseries import (
    counter_increase, counter_increase_sql, metric_series, metric_series_sql,
)
from pitchlake.schemas import ALERT_COLUMNS

EVALUATION_INTERVAL = 30
LOOKBACK = 300


@dataclass(frozen=True)
class AlertRule:
    """One rule: how a series is valued at an evaluation and when it is true."""

    name: str
    severity: str
    summary: str
    metric: str
    kind: str              # "gauge": latest sample; "increase": counter growth over `window`
    op: str                # ">" or "=="
    threshold: float
    hold: int              # seconds a condition must hold before firing
    job: str | None = None
    window: int = LOOKBACK


# The three monitoring rules: target down, memory high, failed queries.
TARGET_DOWN = AlertRule("ClickHouseDown", "critical", "Database target is down (up == 0 for 1 minute)",
                        "up", "gauge", "==", 0.0, 60, job="clickhouse")
HIGH_MEMORY = AlertRule("ClickHouseHighMemory", "warning",
                        "Database memory tracking above 1.5e9 bytes for 5 minutes",
                        "ClickHouseMetrics_MemoryTracking", "gauge", ">", 1.5e9, 300)
FAILED_QUERIES = AlertRule("ClickHouseFailedQueries", "warning",
                           "Failed queries in the last 5 minutes",
                           "ClickHouseProfileEvents_FailedQuery", "increase", ">", 0.0, 0)
DEFAULT_RULES = (TARGET_DOWN, HIGH_MEMORY, FAILED_QUERIES)


def condition(rule: AlertRule, value):
    if rule.op == ">":
        return value > F.lit(rule.threshold)
    if rule.op == "==":
        return value == F.lit(rule.threshold)
    raise ValueError(f"unsupported operator {rule.op}")


def rule_values(samples: DataFrame, rule: AlertRule, start, end,
                interval: int = EVALUATION_INTERVAL) -> DataFrame:
    """(job, instance, ts, value) of one rule at every evaluation that has a value."""
    if rule.kind == "gauge":
        series = metric_series(samples, [rule.metric], start, end, step=interval,
                               lookback=LOOKBACK, job=rule.job)
    elif rule.kind == "increase":
        series = counter_increase(samples, [rule.metric], start, end, window=rule.window,
                                  step=interval)
        if rule.job is not None:
            series = series.where(F.col("job") == F.lit(rule.job))
    else:
        raise ValueError(f"unsupported rule kind {rule.kind}")
    return series.select(
        F.lit(rule.name).alias("alert"), F.lit(rule.severity).alias("severity"),
        F.lit(rule.summary).alias("summary"), "job", "instance", "ts", "value",
        condition(rule, F.col("value")).alias("cond"), F.lit(rule.hold).alias("hold"))


def alert_states(evaluated: DataFrame, interval: int = EVALUATION_INTERVAL) -> DataFrame:
    """States from evaluations ``(alert, severity, summary, job, instance, ts, value, cond, hold)``.

    Evaluations lie on a fixed grid of ``interval`` seconds, so one series has
    at most one row per grid step of the evaluated range however many samples
    arrive: the per-series windows below are bounded by the range, not by the
    data. Consecutive true evaluations share ``t / interval - rank``; the
    run's start is the least ``t`` of that island.
    """
    series = ["alert", "job", "instance"]
    true_rows = evaluated.where(F.col("cond")).withColumn("_t", F.unix_seconds("ts"))
    by_time = Window.partitionBy(*series).orderBy("_t")
    islands = true_rows.withColumn(
        "_island", F.floor(F.col("_t") / F.lit(interval)) - F.row_number().over(by_time))
    runs = islands.withColumn(
        "_since", F.min("_t").over(Window.partitionBy(*series, "_island")))
    held = F.col("_t") - F.col("_since") >= F.col("hold")
    active = runs.select(
        "alert", "severity", "summary", "job", "instance", "ts", "value",
        F.when(held, F.lit("firing")).otherwise(F.lit("pending")).alias("state"),
        F.timestamp_seconds("_since").alias("active_since"))
    inactive = evaluated.where(~F.col("cond")).select(
        "alert", "severity", "summary", "job", "instance", "ts", "value",
        F.lit("inactive").alias("state"), F.lit(None).cast("timestamp").alias("active_since"))
    return active.unionByName(inactive).select(*ALERT_COLUMNS)


def alert_episodes(states: DataFrame) -> DataFrame:
    """One row per unbroken run of true evaluations of an alert on a series.

    ``active_since`` starts the run and ``last_active`` is its last true
    evaluation; ``fired`` tells whether the run reached ``firing`` and
    ``firing_since`` when; ``peak_value`` is the largest evaluated value.
    """
    active = states.where(F.col("state") != F.lit("inactive"))
    firing = F.col("state") == F.lit("firing")
    return active.groupBy("alert", "severity", "job", "instance", "active_since").agg(
        F.max("ts").alias("last_active"),
        F.count(F.lit(1)).cast("bigint").alias("evaluations"),
        F.max(firing).alias("fired"),
        F.min(F.when(firing, F.col("ts"))).alias("firing_since"),
        F.max("value").alias("peak_value"))


def evaluate_rules(samples: DataFrame, rules, start, end,
                   interval: int = EVALUATION_INTERVAL) -> DataFrame:
    """All rules' alert states over a sample table, as the monitor would evaluate them."""
    evaluated = None
    for rule in rules:
        part = rule_values(samples, rule, start, end, interval)
        evaluated = part if evaluated is None else evaluated.unionByName(part)
    return alert_states(evaluated, interval)


# ---------------------------------------------------------------------------
# DuckDB SQL stating what the rules return, used as test oracles.

def rule_values_sql(rule: AlertRule, start: str, end: str, interval: int = EVALUATION_INTERVAL) -> str:
    if rule.kind == "gauge":
        inner = metric_series_sql([rule.metric], start, end, step=interval, lookback=LOOKBACK,
                                  job=rule.job)
    else:
        inner = counter_increase_sql([rule.metric], start, end, window=rule.window, step=interval)
    op = "=" if rule.op == "==" else rule.op
    return f"""
SELECT '{rule.name}' AS alert, '{rule.severity}' AS severity, '{rule.summary}' AS summary,
  job, instance, ts, value, value {op} {rule.threshold} AS cond, {rule.hold} AS hold FROM ({inner}) r
"""


def alert_states_sql(rules, start: str, end: str, interval: int = EVALUATION_INTERVAL) -> str:
    values = " UNION ALL ".join(rule_values_sql(r, start, end, interval) for r in rules)
    return f"""
WITH v AS ({values}),
t AS (SELECT *, epoch(ts) - {interval} * row_number() OVER (PARTITION BY alert, job, instance ORDER BY ts) AS grp
      FROM v WHERE cond),
a AS (SELECT *, min(ts) OVER (PARTITION BY alert, job, instance, grp) AS active_since FROM t)
SELECT alert, severity, summary, job, instance, ts, value,
  CASE WHEN epoch(ts) - epoch(active_since) >= hold THEN 'firing' ELSE 'pending' END AS state, active_since
FROM a
UNION ALL
SELECT alert, severity, summary, job, instance, ts, value, 'inactive', CAST(NULL AS TIMESTAMPTZ) FROM v WHERE NOT cond
"""


def alert_episodes_sql(rules, start: str, end: str, interval: int = EVALUATION_INTERVAL) -> str:
    return f"""
SELECT alert, severity, job, instance, active_since, max(ts) AS last_active,
  CAST(count(*) AS BIGINT) AS evaluations, bool_or(state = 'firing') AS fired,
  min(CASE WHEN state = 'firing' THEN ts END) AS firing_since, max(value) AS peak_value
FROM ({alert_states_sql(rules, start, end, interval)}) s
WHERE state <> 'inactive'
GROUP BY alert, severity, job, instance, active_since
"""
