"""Display names of teams."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitchlake.functions._cols import as_col

# Display labels of the two clubs of the demo fixture, and the prefix used
# for every other club ("Команда <id>", i.e. "Team <id>").
DEFAULT_TEAM_LABELS = {1: "Стрела", 2: "Ак Барс"}
DEFAULT_TEAM_PREFIX = "Команда "


def team_label(team_id, labels: dict[int, str] | None = None,
               prefix: str = DEFAULT_TEAM_PREFIX) -> Column:
    """Name for a team id: a fixed label when known, else prefix + id."""
    labels = DEFAULT_TEAM_LABELS if labels is None else labels
    team = as_col(team_id)
    fallback = F.concat(F.lit(prefix), team.cast("string"))
    expr = None
    for tid, name in labels.items():
        expr = (F.when(team == F.lit(tid), F.lit(name)) if expr is None
                else expr.when(team == F.lit(tid), F.lit(name)))
    return fallback if expr is None else expr.otherwise(fallback)
