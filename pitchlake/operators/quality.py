"""Data-quality checks of the event log against its own rules and dimensions.

Each check aggregates the log first (by player, match or event key) and only
then meets a dimension, so joins and shuffles carry aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.functions.labels import team_label
from pitchlake.functions.zones import field_zone
from pitchlake.operators.marts import TEAM_NAME_SQL, ZONE_SQL
from pitchlake.schemas import EVENT_COLUMNS

# Event types the producer sends, and the outcomes an action can have.
KNOWN_EVENT_TYPES = ["carry", "pass", "ruck", "offload", "tackle", "kick", "lineout", "scrum"]
KNOWN_OUTCOMES = ["success", "fail", "turnover"]

# Pitch extent: x in percent of its length, y in metres across.
PITCH_LENGTH = 100.0
PITCH_WIDTH = 68.0

QUALITY_CHECKS = [
    "rows", "exact_repeats", "unknown_event_type", "invalid_gain_line", "gain_line_on_other",
    "unknown_outcome", "off_pitch", "defaulted_time", "unknown_player", "unknown_match",
    "team_not_in_match", "stale_zone",
]



def unknown_player_events(events: DataFrame, players: DataFrame) -> DataFrame:
    """Per player id missing from the roster: events, matches and time span."""
    per_match = events.groupBy("player_id", "match_id").agg(
        F.count(F.lit(1)).alias("events"), F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"))
    unknown = per_match.join(players.select("player_id").distinct(), "player_id", "left_anti")
    return unknown.groupBy("player_id").agg(
        F.sum("events").cast("bigint").alias("events"),
        F.count(F.lit(1)).cast("bigint").alias("matches"),
        F.min("first_event_time").alias("first_event_time"),
        F.max("last_event_time").alias("last_event_time"))


def events_without_match(events: DataFrame, matches: DataFrame) -> DataFrame:
    """Per match id with events but no match row: events and time span."""
    per_match = events.groupBy("match_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("events"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"))
    return per_match.join(matches.select("match_id").distinct(), "match_id", "left_anti")


def repeated_deliveries(events: DataFrame) -> DataFrame:
    """Event keys stored more than once: number of copies and of distinct contents."""
    # Rows dealt out by key serve both aggregations with one shuffle.
    dealt = events.select(*EVENT_COLUMNS).repartition("match_id", "event_id")
    distinct_rows = dealt.groupBy(*EVENT_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_key = distinct_rows.groupBy("match_id", "event_id").agg(
        F.sum("n").cast("bigint").alias("copies"), F.count(F.lit(1)).cast("bigint").alias("variants"))
    return per_key.where(F.col("copies") > 1)


def stored_zone_mismatch(events: DataFrame) -> DataFrame:
    """Counts of (stored zone, recomputed zone) pairs that disagree."""
    computed = events.select(F.col("field_zone").alias("stored_zone"),
                             field_zone("team_id", "x_coord").alias("computed_zone"))
    return (computed.where(F.col("stored_zone") != F.col("computed_zone"))
            .groupBy("stored_zone", "computed_zone")
            .agg(F.count(F.lit(1)).cast("bigint").alias("events")))


def event_log_quality(events: DataFrame, players: DataFrame, matches: DataFrame) -> DataFrame:
    """All twelve named checks of the log, one row each, zero counts included."""
    et, gl, oc = F.col("event_type"), F.col("gain_line"), F.col("outcome")
    x, y = F.col("x_coord"), F.col("y_coord")
    row_checks = {
        "unknown_event_type": ~et.isin(KNOWN_EVENT_TYPES),
        "invalid_gain_line": (et == F.lit("carry")) & ~gl.isin(-1, 0, 1),
        "gain_line_on_other": (et != F.lit("carry")) & (gl != F.lit(0)),
        "unknown_outcome": ~oc.isin(KNOWN_OUTCOMES),
        "off_pitch": ((x < F.lit(0.0)) | (x > F.lit(PITCH_LENGTH))
                      | (y < F.lit(0.0)) | (y > F.lit(PITCH_WIDTH))),
        "defaulted_time": F.col("event_time") == F.timestamp_seconds(F.lit(0)),
        "stale_zone": F.col("field_zone") != field_zone("team_id", "x_coord"),
    }
    # Distinct rows with their multiplicity: repeats are counted once here.
    distinct_rows = events.groupBy(*EVENT_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    n = F.col("n")
    per_key = distinct_rows.groupBy("match_id", "team_id", "player_id").agg(
        F.sum(n).alias("rows"), F.sum(n - F.lit(1)).alias("exact_repeats"),
        *[F.sum(F.when(cond, n).otherwise(F.lit(0))).alias(name)
          for name, cond in row_checks.items()])

    known_players = players.select("player_id").distinct().withColumn("_known_player", F.lit(True))
    known_matches = matches.select("match_id").distinct().withColumn("_known_match", F.lit(True))
    match_teams = (matches.select("match_id", F.col("home_team_id").alias("team_id"))
                   .unionByName(matches.select("match_id", F.col("away_team_id").alias("team_id")))
                   .distinct().withColumn("_team_in_match", F.lit(True)))
    flagged = (per_key.join(known_players, "player_id", "left")
               .join(known_matches, "match_id", "left")
               .join(match_teams, ["match_id", "team_id"], "left"))
    rows = F.col("rows")
    totals = flagged.agg(
        F.sum(rows).alias("rows"), F.sum("exact_repeats").alias("exact_repeats"),
        *[F.sum(name).alias(name) for name in row_checks],
        F.sum(F.when(F.col("_known_player").isNull(), rows).otherwise(F.lit(0))).alias("unknown_player"),
        F.sum(F.when(F.col("_known_match").isNull(), rows).otherwise(F.lit(0))).alias("unknown_match"),
        F.sum(F.when(F.col("_known_match") & F.col("_team_in_match").isNull(), rows)
              .otherwise(F.lit(0))).alias("team_not_in_match"))
    stack_args = ", ".join(f"'{c}', CAST(coalesce({c}, 0) AS BIGINT)" for c in QUALITY_CHECKS)
    return totals.selectExpr(f"stack({len(QUALITY_CHECKS)}, {stack_args}) AS (check_name, value)")


def team_labels(players: DataFrame, events: DataFrame, matches: DataFrame,
                labels: dict[int, str] | None = None) -> DataFrame:
    """Display name of every team id in the roster, the events or the matches.

    ``labels`` maps team ids to fixed names (default: the two demo clubs);
    every other id is shown as the prefix followed by the id.
    """
    ids = (events.select("team_id")
           .unionByName(players.select("team_id"))
           .unionByName(matches.select(F.col("home_team_id").alias("team_id")))
           .unionByName(matches.select(F.col("away_team_id").alias("team_id")))
           .distinct())
    return ids.select("team_id", team_label("team_id", labels).alias("team_name"))


# ---------------------------------------------------------------------------
# DuckDB SQL stating what the checks return, used as test oracles.

UNKNOWN_PLAYER_EVENTS_SQL = """
SELECT player_id, CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT match_id) AS BIGINT) AS matches,
  min(event_time) AS first_event_time, max(event_time) AS last_event_time
FROM match_events e WHERE NOT EXISTS (SELECT 1 FROM players p WHERE p.player_id = e.player_id)
GROUP BY player_id
"""

EVENTS_WITHOUT_MATCH_SQL = """
SELECT match_id, CAST(count(*) AS BIGINT) AS events, min(event_time) AS first_event_time,
  max(event_time) AS last_event_time
FROM match_events e WHERE NOT EXISTS (SELECT 1 FROM matches m WHERE m.match_id = e.match_id)
GROUP BY match_id
"""

REPEATED_DELIVERIES_SQL = f"""
SELECT match_id, event_id, CAST(sum(n) AS BIGINT) AS copies, CAST(count(*) AS BIGINT) AS variants
FROM (SELECT {', '.join(EVENT_COLUMNS)}, count(*) AS n FROM match_events GROUP BY ALL) d
GROUP BY match_id, event_id HAVING sum(n) > 1
"""

STORED_ZONE_MISMATCH_SQL = f"""
SELECT stored_zone, computed_zone, CAST(count(*) AS BIGINT) AS events
FROM (SELECT e.field_zone AS stored_zone, {ZONE_SQL} AS computed_zone FROM match_events e) z
WHERE stored_zone <> computed_zone GROUP BY ALL
"""

EVENT_LOG_QUALITY_SQL = f"""
WITH e AS (SELECT * FROM match_events),
mt AS (SELECT match_id, home_team_id AS team_id FROM matches UNION SELECT match_id, away_team_id FROM matches),
c AS (
  SELECT
    count(*) AS "rows",
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM match_events)) AS exact_repeats,
    count_if(event_type NOT IN ('carry','pass','ruck','offload','tackle','kick','lineout','scrum')) AS unknown_event_type,
    count_if(event_type = 'carry' AND gain_line NOT IN (-1, 0, 1)) AS invalid_gain_line,
    count_if(event_type <> 'carry' AND gain_line <> 0) AS gain_line_on_other,
    count_if(outcome NOT IN ('success', 'fail', 'turnover')) AS unknown_outcome,
    count_if(x_coord < 0 OR x_coord > 100 OR y_coord < 0 OR y_coord > 68) AS off_pitch,
    count_if(event_time = TIMESTAMPTZ '1970-01-01 00:00:00+00') AS defaulted_time,
    count_if(NOT EXISTS (SELECT 1 FROM players p WHERE p.player_id = e.player_id)) AS unknown_player,
    count_if(NOT EXISTS (SELECT 1 FROM matches m WHERE m.match_id = e.match_id)) AS unknown_match,
    count_if(EXISTS (SELECT 1 FROM matches m WHERE m.match_id = e.match_id)
             AND NOT EXISTS (SELECT 1 FROM mt WHERE mt.match_id = e.match_id AND mt.team_id = e.team_id)) AS team_not_in_match,
    count_if(field_zone <> {ZONE_SQL}) AS stale_zone
  FROM e)
SELECT check_name, CAST(value AS BIGINT) AS value FROM c
UNPIVOT (value FOR check_name IN ({', '.join(f'"{q}"' for q in QUALITY_CHECKS)}))
"""

TEAM_LABELS_SQL = f"""
SELECT team_id, {TEAM_NAME_SQL.format(t='team_id')} AS team_name FROM (
  SELECT team_id FROM players UNION SELECT team_id FROM match_events
  UNION SELECT home_team_id FROM matches UNION SELECT away_team_id FROM matches) t
"""
