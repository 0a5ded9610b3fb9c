"""The tables and both marts by name in the catalog, for everyone who queries them in SQL.

Tables are external: they name the files where these lie. Views are stored with their definition, so any
session that uses the same catalog can read them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchlake.functions.kpis import PCT_COLUMNS
from pitchlake.functions.labels import DEFAULT_TEAM_LABELS, DEFAULT_TEAM_PREFIX
from pitchlake.functions.zones import HIGH_BOUNDARY, LOW_BOUNDARY, MIDFIELD, OPP_22, OWN_22
from pitchlake.schemas import TABLE_SCHEMAS
from pitchlake.sources.tables import table_path

TABLES = ["match_events", "players", "matches"]
PLAYER_MATCH_METRICS_VIEW = "v_player_match_metrics"
PLAYER_ZONE_ACTIVITY_VIEW = "v_player_zone_activity"

# What each count of the metrics view counts; the marts' column expressions follow the same rules.
_COUNTED = {
    "carry_attempts": "event_type = 'carry' AND gain_line BETWEEN -1 AND 1",
    "gain_line_wins": "event_type = 'carry' AND gain_line = 1",
    "offload_attempts": "event_type = 'offload'",
    "offload_successes": "event_type = 'offload' AND outcome = 'success'",
    "tackle_attempts": "event_type = 'tackle'",
    "tackle_successes": "event_type = 'tackle' AND outcome = 'success'",
}


def _team_name() -> str:
    known = " ".join(f"WHEN {team} THEN '{name}'" for team, name in DEFAULT_TEAM_LABELS.items())
    return f"CASE team_id {known} ELSE concat('{DEFAULT_TEAM_PREFIX}', team_id) END AS team_name"


def _metrics_view(events: str, players: str) -> str:
    counts = ", ".join(f"count_if({test}) AS {name}" for name, test in _COUNTED.items())
    shown = ", ".join(f"{n}, {s}, CAST(coalesce(bround(CAST(100 * {s} AS DECIMAL(20, 0)) / nullif({n}, 0), 2), 0) AS DOUBLE) AS {pct}"
                      for pct, s, n in PCT_COLUMNS)
    return f"""
    WITH per_player AS (SELECT match_id, player_id, {counts} FROM {events} GROUP BY match_id, player_id),
    rostered AS (SELECT match_id, player_id, player_name, team_id, position, position_group, {", ".join(f"sum({c}) AS {c}" for c in _COUNTED)}
                 FROM per_player JOIN {players} USING (player_id) GROUP BY match_id, player_id, player_name, team_id, position, position_group)
    SELECT match_id, player_id, player_name, team_id, {_team_name()}, position, position_group, {shown} FROM rostered"""


def _zones_view(events: str, players: str) -> str:
    towards = [(1, f"x_coord < {LOW_BOUNDARY}", f"x_coord >= {HIGH_BOUNDARY}"), (2, f"x_coord > {HIGH_BOUNDARY}", f"x_coord < {LOW_BOUNDARY}")]
    zones = " ".join(f"WHEN team_id = {team} AND {own} THEN '{OWN_22}' WHEN team_id = {team} AND {opposite} THEN '{OPP_22}'" for team, own, opposite in towards)
    return f"""
    WITH per_player AS (SELECT match_id, player_id, CASE {zones} ELSE '{MIDFIELD}' END AS field_zone, event_type, count(*) AS events
                        FROM {events} GROUP BY ALL),
    rostered AS (SELECT match_id, player_id, player_name, team_id, field_zone, event_type, sum(events) AS events_count
                 FROM per_player JOIN {players} USING (player_id) GROUP BY ALL)
    SELECT match_id, player_id, player_name, team_id, {_team_name()}, field_zone, event_type, events_count FROM rostered"""


def create_missing_tables(spark: SparkSession, tables_dir: str, database: str) -> list[str]:
    """Register the event log, roster and matches of a folder; names that exist already stay as they are.

    Returns the names that were missing.
    """
    missing = [name for name in TABLES if not spark.catalog.tableExists(f"`{database}`.`{name}`")]
    for name in missing:
        spark.catalog.createTable(f"`{database}`.`{name}`", path=table_path(tables_dir, name), source="parquet", schema=TABLE_SCHEMAS[name])
    return missing


def define_mart_views(spark: SparkSession, database: str) -> None:
    """Define both marts, anew on every run, over the tables of ``database``, and find files added to these since.

    A temporary view of the same name would hide the stored one, so the session gives it up.
    """
    events, players = (f"`{database}`.`{name}`" for name in ("match_events", "players"))
    for name in TABLES:
        spark.catalog.refreshTable(f"`{database}`.`{name}`")
    for view, text in ((PLAYER_MATCH_METRICS_VIEW, _metrics_view(events, players)), (PLAYER_ZONE_ACTIVITY_VIEW, _zones_view(events, players))):
        spark.catalog.dropTempView(view)
        spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{view}` AS {text}")


def register_marts(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """Make the tables of a folder and both marts available in SQL; one row per name with its kind.

    Without ``database`` this is the session's current one, so that plain names work. No data is copied.
    Run it again to see files that were added to the tables.
    """
    database = database or spark.catalog.currentDatabase()
    create_missing_tables(spark, tables_dir, database)
    define_mart_views(spark, database)
    wanted = {*TABLES, PLAYER_MATCH_METRICS_VIEW, PLAYER_ZONE_ACTIVITY_VIEW}
    found = [(t.name, "view" if t.tableType == "VIEW" else "table") for t in spark.catalog.listTables(database)
             if t.name in wanted and not t.isTemporary]
    return spark.createDataFrame(found, "name string, kind string")
