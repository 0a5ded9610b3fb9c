"""Running computations along an order, without one task per group.

A window partitioned by a group key alone sends a whole group to one task; a
single hot match would then be processed by one core. Here rows are dealt out
by hash on (group, bucket), where a bucket is a stretch of the order, and
scanned within their bucket. One summary row per bucket then carries the
previous value and the running aggregate from bucket to bucket, and joins the
rows where they already lie.

Which rows form a bucket depends on their values alone, so the result is the
same however the plan is executed. Where the order uses all columns, the rows
and their summaries read one shuffle of the input.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RN = "_scan_rn"
_PREV = "_scan_prev"
_INC = "_scan_inc"
_RUN = "_scan_run"
_BASE = "_scan_base"
_KEY = "_scan_key"


def _agg(how: str, col: Column) -> Column:
    return F.sum(col) if how == "sum" else F.max(col)


def _combine(how: str, *cols: Column) -> Column:
    if how == "sum":
        return reduce(lambda a, b: a + b, (F.coalesce(c, F.lit(0)) for c in cols))
    return F.greatest(*cols)


def ordered_scan(df: DataFrame, keys: Sequence[str], order: Sequence, buckets: Sequence[Column], value: str,
                 increment: Callable[[Column, Column], Column], how: str, out: str) -> DataFrame:
    """Add ``out``: the running ``how`` ("sum" or "max") of ``increment`` per key.

    ``increment(current, previous)`` sees the row's ``value`` and the value of
    the previous row of the same key in ``order`` (NULL on the key's first
    row). ``order`` must be total within a key for a deterministic result.
    ``buckets`` are never null and, compared from first to last, never fall along ``order``.
    """
    if how not in ("sum", "max"):
        raise ValueError("how must be 'sum' or 'max'")
    keys, places = list(keys), [f"_scan_bucket_{k}" for k in range(len(buckets))]
    # As one struct the keys are never null, so the join below compares just what the rows were dealt by. They
    # travel in this form only: the rows and their summaries then ask for the same columns and share a shuffle.
    w = Window.partitionBy(_KEY, *places).orderBy(*order)
    others = [c for c in df.columns if c not in keys]
    local = (df.select(F.struct(*keys).alias(_KEY), *others, *[b.alias(p) for b, p in zip(buckets, places)])
             .withColumn(_RN, F.row_number().over(w))
             .withColumn(_PREV, F.lag(value).over(w))
             .withColumn(_INC, F.when(F.col(_RN) > 1, increment(F.col(value), F.col(_PREV))))
             .withColumn(_RUN, _agg(how, F.col(_INC)).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))))

    summary = local.groupBy(_KEY, *places).agg(
        F.min_by(value, _RN).alias("_first"), F.max_by(value, _RN).alias("_last"), _agg(how, F.col(_INC)).alias("_total"))
    along = Window.partitionBy(_KEY).orderBy(*places)
    carried = (summary.withColumn("_entry", increment(F.col("_first"), F.lag("_last").over(along)))
               .withColumn("_all", _combine(how, F.col("_entry"), F.col("_total")))
               .withColumn("_before", _agg(how, F.col("_all")).over(along.rowsBetween(Window.unboundedPreceding, -1)))
               .select(*[F.col(c).alias(f"_of_{c}") for c in [_KEY, *places]],
                       _combine(how, F.col("_before"), F.col("_entry")).alias(_BASE)))
    same = reduce(lambda a, b: a & b, (F.col(c) == F.col(f"_of_{c}") for c in [_KEY, *places]))
    columns = [F.col(_KEY)[c].alias(c) if c in keys else F.col(c) for c in df.columns]
    return local.join(carried, same, "left").select(*columns, _combine(how, F.col(_BASE), F.col(_RUN)).alias(out))
