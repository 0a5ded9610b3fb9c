"""Field zones along the pitch.

x runs 0-100 along the pitch with 0 at team 1's goal line. Team 1 attacks
towards 100 and team 2 towards 0; every other team id has no direction and
is always in midfield. The boundaries are not mirror images: team 1 is
``opp_22`` from x = 67 inclusive, team 2 is ``own_22`` only above 67.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitchlake.functions._cols import as_col

OWN_22 = "own_22"
MIDFIELD = "midfield"
OPP_22 = "opp_22"
ZONES = (OWN_22, MIDFIELD, OPP_22)

# Zone boundaries along the pitch, in percent of its length.
LOW_BOUNDARY = 33.0
HIGH_BOUNDARY = 67.0


def field_zone(team_id, x, low: float = LOW_BOUNDARY, high: float = HIGH_BOUNDARY,
               home_team: int = 1, away_team: int = 2) -> Column:
    """Zone relative to the acting team's direction of play.

    ``x`` is compared as a 32-bit float, so 32.9999999 counts as 33.
    """
    team = as_col(team_id)
    xf = as_col(x).cast("float")
    lo, hi = F.lit(low).cast("float"), F.lit(high).cast("float")
    home = (F.when(xf < lo, OWN_22).when(xf < hi, MIDFIELD).otherwise(OPP_22))
    away = (F.when(xf > hi, OWN_22).when(xf < lo, OPP_22).otherwise(MIDFIELD))
    return (F.when(team == F.lit(home_team), home)
            .when(team == F.lit(away_team), away)
            .otherwise(F.lit(MIDFIELD)))


def absolute_zone(x, low: float = LOW_BOUNDARY, high: float = HIGH_BOUNDARY) -> Column:
    """Zone along the pitch ignoring team direction; equals team 1's zone."""
    xf = as_col(x).cast("float")
    lo, hi = F.lit(low).cast("float"), F.lit(high).cast("float")
    return F.when(xf < lo, OWN_22).when(xf < hi, MIDFIELD).otherwise(OPP_22)
