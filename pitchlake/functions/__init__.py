"""Column expressions shared by batch and streaming jobs."""

from pitchlake.functions.kpis import (
    guarded_pct, kpi_count_columns, kpi_pct_columns,
)
from pitchlake.functions.labels import team_label
from pitchlake.functions.zones import absolute_zone, field_zone

__all__ = [
    "absolute_zone", "field_zone", "guarded_pct", "kpi_count_columns",
    "kpi_pct_columns", "team_label",
]
