"""Condensed monitoring history: one row for every series and five minutes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SERIES = ["metric", "job", "instance"]
BUCKET_SECONDS = 300
#: Metrics whose names begin like this are counters, the others gauges.
COUNTER_PREFIX = "ClickHouseProfileEvents_"


def _growth(value, before):
    """What a counter has grown by since the sample before; after a restart it has counted from 0."""
    return F.when(before.isNull(), F.lit(0.0)).when(value < before, value).otherwise(value - before)


def metric_history_rollup(samples: DataFrame, seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Number, range, mean and last value of the samples of each series and bucket, and growth of counters.

    Growth within a bucket comes from its own samples. The step from the sample before it, however long ago,
    is added from the last values of the buckets: only these small rows are ordered along a whole series.
    """
    start = F.timestamp_seconds(F.floor(F.unix_seconds("ts") / F.lit(seconds)) * F.lit(seconds))
    own = samples.where(F.col("value").isNotNull()).dropDuplicates([*SERIES, "ts"]).withColumn("bucket_start", start)
    inside = Window.partitionBy(*SERIES, "bucket_start").orderBy("ts")
    steps = own.withColumn("growth", _growth(F.col("value"), F.lag("value").over(inside)))
    buckets = steps.groupBy(*SERIES, "bucket_start").agg(
        F.count(F.lit(1)).alias("samples"), F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"), F.min_by("value", "ts").alias("first_value"), F.max_by("value", "ts").alias("last_value"),
        F.sum("growth").alias("growth"))
    carried = _growth(F.col("first_value"), F.lag("last_value").over(Window.partitionBy(*SERIES).orderBy("bucket_start")))
    growth = F.when(F.col("metric").startswith(COUNTER_PREFIX), F.col("growth") + carried)
    return buckets.select(*SERIES, "bucket_start", "samples", "min_value", "max_value", "mean_value", "last_value", growth.alias("growth"))


METRIC_HISTORY_ROLLUP_SQL = f"""
WITH s AS (SELECT DISTINCT metric, job, instance, ts, value FROM metric_samples WHERE value IS NOT NULL),
g AS (SELECT *, lag(value) OVER (PARTITION BY metric, job, instance ORDER BY ts) AS before,
        to_timestamp(CAST(floor(epoch(ts) / {BUCKET_SECONDS}) * {BUCKET_SECONDS} AS BIGINT)) AS bucket_start FROM s)
SELECT metric, job, instance, bucket_start, count(*) AS samples, min(value) AS min_value, max(value) AS max_value,
  avg(value) AS mean_value, arg_max(value, ts) AS last_value,
  CASE WHEN starts_with(metric, '{COUNTER_PREFIX}')
       THEN sum(CASE WHEN before IS NULL THEN 0 WHEN value < before THEN value ELSE value - before END) END AS growth
FROM g GROUP BY metric, job, instance, bucket_start
"""
