"""Exact order statistics of groups of any size.

A rank is found digit by digit. Each pass counts how many values of a group share the leading bits found so
far and have each next 16 bits, and keeps the digit in which the wanted rank falls. A group is never sorted:
a pass orders at most 65,536 counts for each wanted rank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DIGIT_BITS = 16


def values_at_ranks(counts: DataFrame, ranks: DataFrame, key: str, value: str) -> DataFrame:
    """``key``, ``name`` and the ``value`` that stands at ``rank`` (from 1) of the key's ascending values.

    ``counts``: key, value (64-bit integer, no nulls) and how many times ``n`` it occurs; a value may have
    several rows. ``ranks``: key, name, rank. It reads ``counts`` four times, so store what is costly.
    """
    found = ranks.select(key, "name", "rank", F.lit(None).cast("bigint").alias("lead"))
    for shift in range(64 - DIGIT_BITS, -1, -DIGIT_BITS):
        digit = F.shiftright(value, shift)
        inside = F.lit(True) if shift + DIGIT_BITS == 64 else F.shiftright(value, shift + DIGIT_BITS) == F.col("lead")
        sized = counts.join(found, key).where(inside).groupBy(key, "name", "rank", digit.alias("digit")).agg(F.sum("n").alias("n"))
        up_to = F.sum("n").over(Window.partitionBy(key, "name", "rank").orderBy("digit"))
        found = (sized.withColumn("up_to", up_to).where((F.col("up_to") >= F.col("rank")) & (F.col("up_to") - F.col("n") < F.col("rank")))
                 .select(key, "name", (F.col("rank") - F.col("up_to") + F.col("n")).alias("rank"), F.col("digit").alias("lead")))
    return found.select(key, "name", F.col("lead").alias(value))
