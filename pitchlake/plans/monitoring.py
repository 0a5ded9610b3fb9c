"""Monitoring jobs over the metric sample table: dashboard panels and alerts.

The dashboard shows the last hour of a three-hour sample window; both ranges
are parameters with the defaults below.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchlake.operators import alerts, rollup, timeseries
from pitchlake.session import ensure_utc
from pitchlake.sources.tables import read_samples

# Metric names exported by the database nodes.
MEMORY = "ClickHouseMetrics_MemoryTracking"
LOAD_GAUGES = ["ClickHouseMetrics_Query", "ClickHouseMetrics_HTTPConnection",
               "ClickHouseMetrics_BackgroundMessageBrokerSchedulePoolTask"]
GAUGES = [MEMORY] + LOAD_GAUGES
QUERY_COUNTERS = ["ClickHouseProfileEvents_Query", "ClickHouseProfileEvents_SelectQuery",
                  "ClickHouseProfileEvents_InsertQuery"]
IO_COUNTERS = ["ClickHouseProfileEvents_ReadBufferFromFileDescriptorReadBytes",
               "ClickHouseProfileEvents_WriteBufferFromFileDescriptorWriteBytes"]
FAILURE_COUNTERS = ["ClickHouseProfileEvents_FailedQuery", "ClickHouseProfileEvents_FailedInsertQuery"]
SCRAPE_JOBS = ["clickhouse", "prometheus"]

# Sample window of the monitored run (UTC) and the dashboard's last hour.
WINDOW_START = "2026-05-16 18:00:00"
WINDOW_END = "2026-05-16 21:00:00"
LAST_HOUR_START = "2026-05-16 20:00:00"
SCRAPE_STEP = 15


def _samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_samples(spark, tables_dir)


def run_metric_series(spark, tables_dir, names=None, job=None, start=LAST_HOUR_START,
                      end=WINDOW_END, step=SCRAPE_STEP):
    """Value of each gauge series at every 15 s step of the last hour."""
    return timeseries.metric_series(_samples(spark, tables_dir), names or GAUGES, start, end,
                                    step=step, job=job)


def run_metric_last_value(spark, tables_dir, names=None, start=None, end=None):
    """Last non-null value of each series within a time range."""
    return timeseries.metric_last_value(_samples(spark, tables_dir), names, start, end)


def run_target_availability(spark, tables_dir, jobs=None):
    """Latest 'up' sample per scraped target, as UP or DOWN."""
    return timeseries.target_availability(_samples(spark, tables_dir), jobs or SCRAPE_JOBS)


def run_counter_increase(spark, tables_dir, names=None, window=300, start=WINDOW_START,
                         end=WINDOW_END, step=SCRAPE_STEP):
    """Five-minute growth of the failure counters at every step."""
    return timeseries.counter_increase(_samples(spark, tables_dir), names or FAILURE_COUNTERS,
                                       start, end, window=window, step=step)


def run_counter_rate(spark, tables_dir, names=None, window=60, start=WINDOW_START,
                     end=WINDOW_END, step=SCRAPE_STEP):
    """Per-second growth of the query and I/O counters at every step."""
    return timeseries.counter_rate(_samples(spark, tables_dir),
                                   names or (QUERY_COUNTERS + IO_COUNTERS), start, end,
                                   window=window, step=step)


def run_memory_now(spark, tables_dir):
    """Current tracked memory of each database node."""
    return timeseries.metric_last_value(_samples(spark, tables_dir), [MEMORY],
                                        by=("job", "instance"))


def run_memory_usage_series(spark, tables_dir, start=LAST_HOUR_START, end=WINDOW_END):
    """Tracked memory of each node every 15 s over the last hour."""
    series = timeseries.metric_series(_samples(spark, tables_dir), [MEMORY], start, end)
    return series.select("job", "instance", "ts", "value")


def run_load_gauges_panel(spark, tables_dir, start=LAST_HOUR_START, end=WINDOW_END):
    """Running queries, HTTP connections and broker tasks over the last hour."""
    return timeseries.metric_series(_samples(spark, tables_dir), LOAD_GAUGES, start, end)


def run_query_rate_panel(spark, tables_dir, start=LAST_HOUR_START, end=WINDOW_END):
    """Queries, selects and inserts per second over the last hour."""
    return timeseries.counter_rate(_samples(spark, tables_dir), QUERY_COUNTERS, start, end, window=60)


def run_disk_io_panel(spark, tables_dir, start=LAST_HOUR_START, end=WINDOW_END):
    """Bytes read and written per second over the last hour."""
    return timeseries.counter_rate(_samples(spark, tables_dir), IO_COUNTERS, start, end, window=60)


def run_failed_queries_panel(spark, tables_dir, start=LAST_HOUR_START, end=WINDOW_END):
    """Failed queries and inserts over the trailing five minutes, last hour."""
    return timeseries.counter_increase(_samples(spark, tables_dir), FAILURE_COUNTERS, start, end,
                                       window=300)


def run_alert_target_down(spark, tables_dir, start=WINDOW_START, end=WINDOW_END):
    """Alert states: 'up' equal to 0 held for one minute (critical)."""
    return alerts.evaluate_rules(_samples(spark, tables_dir), [alerts.TARGET_DOWN], start, end)


def run_alert_high_memory(spark, tables_dir, start=WINDOW_START, end=WINDOW_END):
    """Alert states: tracked memory above 1.5e9 bytes for five minutes (warning)."""
    return alerts.evaluate_rules(_samples(spark, tables_dir), [alerts.HIGH_MEMORY], start, end)


def run_alert_failed_queries(spark, tables_dir, start=WINDOW_START, end=WINDOW_END):
    """Alert states: any failed query in the trailing five minutes (warning)."""
    return alerts.evaluate_rules(_samples(spark, tables_dir), [alerts.FAILED_QUERIES], start, end)


def run_monitoring_alerts(spark, tables_dir, start=WINDOW_START, end=WINDOW_END):
    """All three alert rules evaluated every 30 s."""
    return alerts.evaluate_rules(_samples(spark, tables_dir), alerts.DEFAULT_RULES, start, end)


def run_alert_episodes(spark, tables_dir, start=WINDOW_START, end=WINDOW_END):
    """Runs of true evaluations of the three rules, for incident review."""
    return alerts.alert_episodes(
        alerts.evaluate_rules(_samples(spark, tables_dir), alerts.DEFAULT_RULES, start, end))


def run_metric_history_rollup(spark, tables_dir):
    """Monitoring samples condensed to one row for every series and five minutes."""
    return rollup.metric_history_rollup(_samples(spark, tables_dir))


# ---------------------------------------------------------------------------
# DuckDB SQL stating what the monitoring jobs return, used as test oracles.

METRIC_SERIES_SQL = timeseries.metric_series_sql(GAUGES, LAST_HOUR_START, WINDOW_END)
MEMORY_USAGE_SERIES_SQL = timeseries.metric_series_sql([MEMORY], LAST_HOUR_START, WINDOW_END,
                                                       columns="job, instance")
LOAD_GAUGES_PANEL_SQL = timeseries.metric_series_sql(LOAD_GAUGES, LAST_HOUR_START, WINDOW_END)
METRIC_LAST_VALUE_SQL = timeseries.last_value_sql("TRUE")
MEMORY_NOW_SQL = timeseries.last_value_sql(f"metric = '{MEMORY}'", by="job, instance")
TARGET_AVAILABILITY_SQL = f"""
SELECT job, instance, ts, value, CASE WHEN value = 1 THEN 'UP' WHEN value = 0 THEN 'DOWN' END AS status
FROM ({timeseries.last_value_sql("metric = 'up' AND job IN ('clickhouse', 'prometheus')", by="job, instance")}) l
"""
COUNTER_INCREASE_SQL = timeseries.counter_increase_sql(FAILURE_COUNTERS, WINDOW_START, WINDOW_END, 300)
COUNTER_RATE_SQL = timeseries.counter_increase_sql(QUERY_COUNTERS + IO_COUNTERS, WINDOW_START,
                                                   WINDOW_END, 60, per_second=True)
QUERY_RATE_PANEL_SQL = timeseries.counter_increase_sql(QUERY_COUNTERS, LAST_HOUR_START, WINDOW_END,
                                                       60, per_second=True)
DISK_IO_PANEL_SQL = timeseries.counter_increase_sql(IO_COUNTERS, LAST_HOUR_START, WINDOW_END, 60,
                                                    per_second=True)
FAILED_QUERIES_PANEL_SQL = timeseries.counter_increase_sql(FAILURE_COUNTERS, LAST_HOUR_START,
                                                           WINDOW_END, 300)
ALERT_TARGET_DOWN_SQL = alerts.alert_states_sql([alerts.TARGET_DOWN], WINDOW_START, WINDOW_END)
ALERT_HIGH_MEMORY_SQL = alerts.alert_states_sql([alerts.HIGH_MEMORY], WINDOW_START, WINDOW_END)
ALERT_FAILED_QUERIES_SQL = alerts.alert_states_sql([alerts.FAILED_QUERIES], WINDOW_START, WINDOW_END)
MONITORING_ALERTS_SQL = alerts.alert_states_sql(alerts.DEFAULT_RULES, WINDOW_START, WINDOW_END)
ALERT_EPISODES_SQL = alerts.alert_episodes_sql(alerts.DEFAULT_RULES, WINDOW_START, WINDOW_END)
