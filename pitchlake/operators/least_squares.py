"""Weighted ridge regression over a sparse matrix that is a table.

Conjugate gradients on the normal equations. The matrix and the unknowns stay distributed; each step is two
joins with aggregations, and only three sums come to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.session import checkpoint_root


def least_squares(entries: DataFrame, targets: DataFrame, penalties: DataFrame,
                  tolerance: float = 1e-10, steps: int = 1000) -> DataFrame:
    """``unknown`` and ``value`` that make least the weighted squared errors plus penalties.

    ``entries``: equation, unknown, factor (unique pairs, no nulls). ``targets``: equation, target, weight.
    ``penalties``: unknown, penalty; the penalty counts times the square of the value, and may be 0 where the
    equations alone settle the unknown. Stops once the gradient, scaled by each unknown's own curvature, has
    shrunk to ``tolerance`` of what it was.
    """
    checkpoint_root(entries.sparkSession)
    entries = entries.join(targets, "equation").withColumn("weighted", F.col("factor") * F.col("weight")).checkpoint()
    state = (entries.groupBy("unknown").agg(F.sum(F.col("weighted") * F.col("factor")).alias("curve"),
                                            F.sum(F.col("weighted") * F.col("target")).alias("r"))
             .join(penalties, "unknown").withColumn("scale", F.lit(1.0) / (F.col("curve") + F.col("penalty")))
             .select("unknown", "penalty", "scale", F.lit(0.0).alias("x"), "r", (F.col("r") * F.col("scale")).alias("p")))
    first = None
    for _ in range(steps):
        along = entries.join(state.select("unknown", "p"), "unknown").groupBy("equation").agg(F.sum(F.col("factor") * F.col("p")).alias("q"))
        pulled = entries.join(along, "equation").groupBy("unknown").agg(F.sum(F.col("weighted") * F.col("q")).alias("q"))
        state = state.join(pulled, "unknown").select(
            "unknown", "penalty", "scale", "x", "r", "p", (F.col("q") + F.col("penalty") * F.col("p")).alias("a")).checkpoint()
        rr, ra, aa, pa = state.agg(*[F.sum(F.col(one) * F.col(other) * scale) for one, other, scale in (
            ("r", "r", F.col("scale")), ("r", "a", F.col("scale")), ("a", "a", F.col("scale")), ("p", "a", F.lit(1.0)))]).first()
        first = rr if first is None else first
        if not rr or not pa:
            break
        step = rr / pa
        left = max(rr - 2 * step * ra + step * step * aa, 0.0)
        r = F.col("r") - F.lit(step) * F.col("a")
        state = state.select("unknown", "penalty", "scale", (F.col("x") + F.lit(step) * F.col("p")).alias("x"), r.alias("r"),
                             (r * F.col("scale") + F.lit(left / rr) * F.col("p")).alias("p"))
        if left <= tolerance * tolerance * first:
            break
    return state.select("unknown", F.col("x").alias("value"))
