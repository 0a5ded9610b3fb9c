"""Player KPI counts and percentages.

All counts compare exact lower-case text. A carry is an attempt only with
gain_line -1, 0 or 1 and a win only with 1, whatever its outcome; every
offload and tackle is an attempt and a success only with outcome 'success'.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitchlake.functions._cols import as_col

COUNT_COLUMNS = ["carry_attempts", "gain_line_wins", "offload_attempts",
                 "offload_successes", "tackle_attempts", "tackle_successes"]

# (percentage column, successes column, attempts column)
PCT_COLUMNS = [
    ("gain_line_success_pct", "gain_line_wins", "carry_attempts"),
    ("offload_success_pct", "offload_successes", "offload_attempts"),
    ("tackle_completion_pct", "tackle_successes", "tackle_attempts"),
]


def guarded_pct(successes, attempts) -> Column:
    """100 * successes / attempts to two decimals, halves to even; 0.0 without attempts."""
    s, n = as_col(successes), as_col(attempts)
    # In whole hundredths: floating point would move some exact halves.
    scaled, divisor = s.cast("bigint") * F.lit(10_000), F.when(n > 0, n.cast("bigint"))
    rest = scaled % divisor
    whole = ((scaled - rest) / divisor).cast("bigint")
    up = (rest * F.lit(2) > divisor) | ((rest * F.lit(2) == divisor) & (whole % F.lit(2) == F.lit(1)))
    return F.coalesce((whole + up.cast("bigint")) / F.lit(100.0), F.lit(0.0))


def kpi_conditions(event_type="event_type", gain_line="gain_line",
                   outcome="outcome") -> dict[str, Column]:
    """Per-event conditions, one per count column."""
    et, gl, oc = as_col(event_type), as_col(gain_line), as_col(outcome)
    carry = et == F.lit("carry")
    offload = et == F.lit("offload")
    tackle = et == F.lit("tackle")
    success = oc == F.lit("success")
    return {
        "carry_attempts": carry & gl.isin(-1, 0, 1),
        "gain_line_wins": carry & (gl == F.lit(1)),
        "offload_attempts": offload,
        "offload_successes": offload & success,
        "tackle_attempts": tackle,
        "tackle_successes": tackle & success,
    }


def kpi_count_columns(event_type="event_type", gain_line="gain_line",
                      outcome="outcome") -> list[Column]:
    """The six conditional counts as aggregate expressions for one pass."""
    conds = kpi_conditions(event_type, gain_line, outcome)
    return [F.count_if(conds[name]).alias(name) for name in COUNT_COLUMNS]


def kpi_pct_columns() -> list[Column]:
    """The three percentage columns computed from the count columns."""
    return [guarded_pct(s, n).alias(p) for p, s, n in PCT_COLUMNS]
