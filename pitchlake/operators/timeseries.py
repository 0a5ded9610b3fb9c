"""Metric time series: value at each step, last value, counter increase and rate.

Samples are rows ``(metric, job, instance, ts, value)``; a series is one
``(metric, job, instance)``. Null values are ignored and repeated rows count
once. Steps are multiples of ``step`` seconds since the epoch; the caller
passes the range, the clock is never read.

No step grid is cross-joined with the samples. A sample's neighbours are
found with windows over (series, time bucket): each bucket also receives
copies ("carriers") of the rows of the adjacent buckets, so one window
partition never holds more than three buckets of one series however long
the series is. Each sample then expands only to the steps it can affect.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SERIES = ["metric", "job", "instance"]
_US = 1_000_000


def select_series(samples: DataFrame, names=None, job=None, jobs=None) -> DataFrame:
    """Samples of the chosen metric names and jobs, with null values dropped."""
    out = samples.where(F.col("value").isNotNull())
    if names:
        out = out.where(F.col("metric").isin(list(names)))
    if job is not None:
        out = out.where(F.col("job") == F.lit(job))
    if jobs:
        out = out.where(F.col("job").isin(list(jobs)))
    return out


def in_range(samples: DataFrame, first_s: int, last_s: int) -> DataFrame:
    """Samples within a range of epoch seconds; the condition reaches the Parquet reader."""
    return samples.where(F.col("ts").between(F.lit(dt.datetime.fromtimestamp(first_s, dt.timezone.utc)),
                                             F.lit(dt.datetime.fromtimestamp(last_s, dt.timezone.utc))))


def with_neighbours(samples: DataFrame, horizon_seconds: int) -> DataFrame:
    """Deduplicated samples with ``ts_us`` and the previous and next sample of the series.

    ``prev_ts_us``/``prev_value`` and ``next_ts_us`` are exact whenever that
    neighbour lies within ``horizon_seconds``; a farther neighbour may be NULL.
    """
    h = int(horizon_seconds) * _US
    base = (samples.select(*SERIES, "ts", "value")
            .withColumn("ts_us", F.unix_micros("ts"))
            .withColumn("_bucket", F.floor(F.col("ts_us") / F.lit(h))))
    spread = base.withColumn("_shift", F.explode(F.array(F.lit(0), F.lit(1), F.lit(-1))))
    spread = spread.withColumn("_bucket", F.col("_bucket") + F.col("_shift"))
    w = Window.partitionBy(*SERIES, "_bucket").orderBy("ts_us", "_shift")
    # Within one (series, bucket) partition equal ts means a repeated row: keep one.
    # The second window has the same partitioning and order, so no new shuffle.
    unique = (spread.withColumn("_repeat", F.lag("ts_us").over(w) == F.col("ts_us"))
              .where(~F.coalesce(F.col("_repeat"), F.lit(False))))
    looked = (unique
              .withColumn("prev_ts_us", F.lag("ts_us").over(w))
              .withColumn("prev_value", F.lag("value").over(w))
              .withColumn("next_ts_us", F.lead("ts_us").over(w))
              .where(F.col("_shift") == F.lit(0)))
    return looked.select(*SERIES, "ts", "ts_us", "value", "prev_ts_us", "prev_value", "next_ts_us")


def _steps_between(lo_us: Column, hi_us: Column, start_s: int, end_s: int, step_s: int) -> Column:
    """Epoch-second step times t with lo_us <= t <= hi_us, within [start, end]."""
    step_us = F.lit(step_s * _US)
    first = F.greatest(F.ceil(lo_us / step_us) * F.lit(step_s), F.lit(_ceil_to(start_s, step_s)))
    last = F.least(F.floor(hi_us / step_us) * F.lit(step_s), F.lit((end_s // step_s) * step_s))
    return F.when(first <= last, F.sequence(first, last, F.lit(step_s)))


def _ceil_to(x: int, step: int) -> int:
    return -((-x) // step) * step


def epoch_seconds(ts) -> int:
    """Seconds since the epoch of a datetime (naive means UTC), ISO text or number."""
    if isinstance(ts, (int, float)):
        return int(ts)
    if isinstance(ts, str):
        ts = dt.datetime.fromisoformat(ts)
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return int(ts.timestamp())


def metric_series(samples: DataFrame, names, start, end, step: int = 15,
                  lookback: int = 300, job=None) -> DataFrame:
    """Value of each series at every step: its latest sample in [t - lookback, t]."""
    start_s, end_s = epoch_seconds(start), epoch_seconds(end)
    wanted = in_range(select_series(samples, names, job), start_s - lookback, end_s)
    s = with_neighbours(wanted, lookback)
    valid_to = F.least(F.col("ts_us") + F.lit(lookback * _US),
                       F.coalesce(F.col("next_ts_us") - F.lit(1), F.lit(2 ** 62)))
    steps = _steps_between(F.col("ts_us"), valid_to, start_s, end_s, step)
    return (s.select(*SERIES, "value", F.explode(steps).alias("t"))
            .select(*SERIES, F.timestamp_seconds("t").alias("ts"), "value"))


def metric_last_value(samples: DataFrame, names=None, start=None, end=None,
                      by=tuple(SERIES)) -> DataFrame:
    """Latest non-null sample of each series within [start, end]."""
    s = select_series(samples, names)
    if start is not None:
        s = s.where(F.col("ts") >= F.timestamp_seconds(F.lit(epoch_seconds(start))))
    if end is not None:
        s = s.where(F.col("ts") <= F.timestamp_seconds(F.lit(epoch_seconds(end))))
    return s.groupBy(*by).agg(F.max("ts").alias("ts"), F.max_by("value", "ts").alias("value"))


def target_availability(samples: DataFrame, jobs=("clickhouse", "prometheus")) -> DataFrame:
    """Latest ``up`` sample per (job, instance) of the chosen jobs, as UP or DOWN."""
    s = select_series(samples, ["up"], jobs=list(jobs))
    last = s.groupBy("job", "instance").agg(F.max("ts").alias("ts"),
                                            F.max_by("value", "ts").alias("value"))
    status = (F.when(F.col("value") == F.lit(1.0), F.lit("UP"))
              .when(F.col("value") == F.lit(0.0), F.lit("DOWN")))
    return last.select("job", "instance", "ts", "value", status.alias("status"))


def counter_increase(samples: DataFrame, names, start, end, window: int = 300,
                     step: int = 15, extrapolate: bool = True) -> DataFrame:
    """Growth of each counter over [t - window, t] at every step, allowing for resets.

    For the n >= 2 samples in the range, ``delta`` sums consecutive
    differences (after a drop, the new value itself). With extrapolation the
    delta is stretched towards the range ends as in the usual monitoring
    convention: each end gap of at least 1.1 mean gaps counts as half a mean
    gap, and the start is capped where the counter would have been zero.
    """
    start_s, end_s = epoch_seconds(start), epoch_seconds(end)
    s = with_neighbours(in_range(select_series(samples, names), start_s - window, end_s), window)
    diff = F.when(F.col("value") >= F.col("prev_value"), F.col("value") - F.col("prev_value")
                  ).otherwise(F.col("value"))
    steps = _steps_between(F.col("ts_us"), F.col("ts_us") + F.lit(window * _US),
                           start_s, end_s, step)
    spread = s.select(*SERIES, "ts_us", "value", "prev_ts_us", diff.alias("diff"),
                      F.explode(steps).alias("t"))
    # A sample's difference counts only when its predecessor is inside the same range.
    inside = F.col("prev_ts_us") >= (F.col("t") - F.lit(window)) * F.lit(_US)
    agg = spread.groupBy(*SERIES, "t").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("ts_us").alias("first_us"), F.max("ts_us").alias("last_us"),
        F.min_by("value", "ts_us").alias("first_value"),
        F.sum(F.when(inside, F.col("diff")).otherwise(F.lit(0.0))).alias("delta"))
    agg = agg.where(F.col("n") >= F.lit(2))
    value = _extrapolated(agg, window) if extrapolate else F.col("delta")
    return agg.select(*SERIES, F.timestamp_seconds("t").alias("ts"), value.cast("double").alias("value"))


def _extrapolated(agg: DataFrame, window: int) -> Column:
    span = (F.col("last_us") - F.col("first_us")).cast("double") / F.lit(float(_US))
    gap = span / (F.col("n") - F.lit(1)).cast("double")
    range_start_us = (F.col("t") - F.lit(window)) * F.lit(_US)
    head = (F.col("first_us") - range_start_us).cast("double") / F.lit(float(_US))
    tail = (F.col("t") * F.lit(_US) - F.col("last_us")).cast("double") / F.lit(float(_US))
    threshold = gap * F.lit(1.1)
    head = F.when(head >= threshold, gap / F.lit(2.0)).otherwise(head)
    tail = F.when(tail >= threshold, gap / F.lit(2.0)).otherwise(tail)
    delta, first = F.col("delta"), F.col("first_value")
    head = F.when((delta > F.lit(0.0)) & (first >= F.lit(0.0)),
                  F.least(head, span * first / delta)).otherwise(head)
    return delta * (span + head + tail) / span


def counter_rate(samples: DataFrame, names, start, end, window: int = 60,
                 step: int = 15) -> DataFrame:
    """Per-second growth: the extrapolated increase divided by the window length."""
    inc = counter_increase(samples, names, start, end, window, step)
    return inc.withColumn("value", F.col("value") / F.lit(float(window)))


# ---------------------------------------------------------------------------
# DuckDB SQL stating what the series operators return, used as test oracles.

def _names_sql(names) -> str:
    return ", ".join("'" + n + "'" for n in names)


def metric_series_sql(names, start: str, end: str, step: int = 15, lookback: int = 300,
                      job: str | None = None, columns: str = "metric, job, instance") -> str:
    job_filter = f" AND job = '{job}'" if job else ""
    return f"""
WITH s AS (SELECT DISTINCT metric, job, instance, ts, value FROM metric_samples
           WHERE value IS NOT NULL AND metric IN ({_names_sql(names)}){job_filter}),
steps AS (SELECT to_timestamp(x) AS t FROM range(
    CAST(ceil(epoch(TIMESTAMPTZ '{start}+00') / {step}) * {step} AS BIGINT),
    CAST(epoch(TIMESTAMPTZ '{end}+00') AS BIGINT) + 1, {step}) r(x))
SELECT {columns}, t AS ts, arg_max(value, s.ts) AS value
FROM s JOIN steps ON s.ts <= t AND s.ts >= t - INTERVAL {lookback} SECOND
GROUP BY metric, job, instance, t
"""


def counter_increase_sql(names, start: str, end: str, window: int = 300, step: int = 15,
                         per_second: bool = False) -> str:
    divide = f" / {float(window)}" if per_second else ""
    return f"""
WITH s AS (SELECT DISTINCT metric, job, instance, ts, value FROM metric_samples
           WHERE value IS NOT NULL AND metric IN ({_names_sql(names)})),
d AS (SELECT *, lag(ts) OVER w AS prev_ts,
        CASE WHEN value >= lag(value) OVER w THEN value - lag(value) OVER w ELSE value END AS diff
      FROM s WINDOW w AS (PARTITION BY metric, job, instance ORDER BY ts)),
steps AS (SELECT to_timestamp(x) AS t FROM range(
    CAST(ceil(epoch(TIMESTAMPTZ '{start}+00') / {step}) * {step} AS BIGINT),
    CAST(epoch(TIMESTAMPTZ '{end}+00') AS BIGINT) + 1, {step}) r(x)),
g AS (SELECT metric, job, instance, t, count(*) AS n, epoch_us(min(d.ts)) AS first_us,
        epoch_us(max(d.ts)) AS last_us, arg_min(value, d.ts) AS first_value,
        sum(CASE WHEN prev_ts >= t - INTERVAL {window} SECOND THEN diff ELSE 0 END) AS delta
      FROM d JOIN steps ON d.ts <= t AND d.ts >= t - INTERVAL {window} SECOND
      GROUP BY metric, job, instance, t HAVING count(*) >= 2),
x AS (SELECT *, CAST(last_us - first_us AS DOUBLE) / 1000000.0 AS span,
        CAST(last_us - first_us AS DOUBLE) / 1000000.0 / CAST(n - 1 AS DOUBLE) AS gap,
        CAST(first_us - (epoch_us(t) - {window} * 1000000) AS DOUBLE) / 1000000.0 AS head0,
        CAST(epoch_us(t) - last_us AS DOUBLE) / 1000000.0 AS tail0 FROM g),
y AS (SELECT *, CASE WHEN head0 >= gap * 1.1 THEN gap / 2.0 ELSE head0 END AS head1,
        CASE WHEN tail0 >= gap * 1.1 THEN gap / 2.0 ELSE tail0 END AS tail FROM x),
z AS (SELECT *, CASE WHEN delta > 0 AND first_value >= 0 THEN least(head1, span * first_value / delta)
        ELSE head1 END AS head FROM y)
SELECT metric, job, instance, t AS ts, CAST(delta * (span + head + tail) / span{divide} AS DOUBLE) AS value FROM z
"""


def last_value_sql(where: str, by: str = "metric, job, instance") -> str:
    return f"""
SELECT {by}, max(ts) AS ts, arg_max(value, ts) AS value
FROM metric_samples WHERE value IS NOT NULL AND {where} GROUP BY {by}
"""
