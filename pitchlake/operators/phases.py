"""Possession phases recovered from the event log.

Within a match the phase starts at 1 and rises by one on each event whose
acting team differs from the previous event's. The order is total (every
column takes part), so exact repeats are adjacent and never start a phase.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.functions.zones import field_zone
from pitchlake.operators.marts import ZONE_SQL
from pitchlake.operators.ordered import ordered_scan
from pitchlake.schemas import EVENT_COLUMNS

PHASE_ORDER = ["event_time", "event_id", "team_id", "player_id", "phase_number", "event_type",
               "outcome", "x_coord", "y_coord", "gain_line", "minute", "half", "is_set_piece",
               "field_zone"]


def _team_change(current, previous):
    return F.when(previous.isNotNull() & (current != previous), F.lit(1)).otherwise(F.lit(0))


def _stretches(seconds: int, ids: int) -> list:
    """Buckets of the phase order: stretches of time, and of event ids where rows only have the default time."""
    epoch, before_all = F.timestamp_seconds(F.lit(0)), F.lit(-(1 << 62))
    time, untimed = F.col("event_time"), F.col("event_time") == epoch
    stretch = F.floor(F.unix_seconds(time) / F.lit(seconds)) + (time > epoch).cast("int")
    return [F.when(time.isNull(), before_all).when(untimed, F.lit(0)).otherwise(stretch),
            F.when(untimed, F.coalesce(F.floor(F.col("event_id") / F.lit(ids)), before_all)).otherwise(F.lit(0))]


def possession_phases(events: DataFrame, seconds: int = 600, ids: int = 1000) -> DataFrame:
    """Every event with ``derived_phase``, counted per match from 1.

    A match is scanned in stretches of ``seconds`` of event time; events that carry the default time
    are scanned in stretches of ``ids`` event ids.
    """
    scanned = ordered_scan(events.select(*EVENT_COLUMNS), ["match_id"], PHASE_ORDER, _stretches(seconds, ids),
                           "team_id", _team_change, "sum", "_changes")
    return scanned.select(*EVENT_COLUMNS,
                          (F.col("_changes") + F.lit(1)).cast("bigint").alias("derived_phase"))


def possession_phase_summary(events: DataFrame) -> DataFrame:
    """One row per match and derived phase: team, size, time span and carries."""
    phases = possession_phases(events)
    carry = F.col("event_type") == F.lit("carry")
    return phases.groupBy("match_id", "derived_phase").agg(
        F.min("team_id").alias("team_id"),
        F.count(F.lit(1)).cast("bigint").alias("events"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
        F.count_if(carry).cast("bigint").alias("carries"),
        F.count_if(carry & (F.col("gain_line") == F.lit(1))).cast("bigint").alias("gain_line_wins"))


def phase_territory(events: DataFrame, home_team: int = 1, away_team: int = 2) -> DataFrame:
    """Where each possession phase started and ended, and the ground it gained.

    Start and end are the phase's first and last events in phase order.
    ``metres_gained`` is measured in the acting team's direction of play
    (team 1 attacks towards x = 100, team 2 towards 0); other teams have no
    direction and get NULL. Zones are team-relative, from each event's team.
    """
    phases = possession_phases(events)
    order_key = F.struct(*[F.col(c) for c in PHASE_ORDER])
    agg = phases.groupBy("match_id", "derived_phase").agg(
        F.min("team_id").alias("team_id"),
        F.count(F.lit(1)).cast("bigint").alias("events"),
        F.min_by("x_coord", order_key).alias("start_x"),
        F.max_by("x_coord", order_key).alias("end_x"))
    start, end = F.col("start_x").cast("double"), F.col("end_x").cast("double")
    gained = (F.when(F.col("team_id") == F.lit(home_team), end - start)
              .when(F.col("team_id") == F.lit(away_team), start - end))
    return agg.select(
        "match_id", "derived_phase", "team_id", "events", "start_x", "end_x",
        field_zone("team_id", "start_x").alias("start_zone"),
        field_zone("team_id", "end_x").alias("end_zone"),
        gained.cast("double").alias("metres_gained"))


_ORDER_SQL = ", ".join(PHASE_ORDER)

POSSESSION_PHASES_SQL = f"""
SELECT {', '.join(EVENT_COLUMNS)}, CAST(1 + sum(chg) OVER (PARTITION BY match_id ORDER BY {_ORDER_SQL}
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS derived_phase
FROM (SELECT *, CASE WHEN lag(team_id) OVER (PARTITION BY match_id ORDER BY {_ORDER_SQL}) <> team_id
                     THEN 1 ELSE 0 END AS chg FROM match_events) t
"""

POSSESSION_PHASE_SUMMARY_SQL = f"""
SELECT match_id, derived_phase, min(team_id) AS team_id, CAST(count(*) AS BIGINT) AS events,
  min(event_time) AS first_event_time, max(event_time) AS last_event_time,
  CAST(count_if(event_type = 'carry') AS BIGINT) AS carries,
  CAST(count_if(event_type = 'carry' AND gain_line = 1) AS BIGINT) AS gain_line_wins
FROM ({POSSESSION_PHASES_SQL}) p GROUP BY match_id, derived_phase
"""


PHASE_TERRITORY_SQL = f"""
WITH p AS ({POSSESSION_PHASES_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY match_id, derived_phase ORDER BY {_ORDER_SQL}) AS rn_first,
             row_number() OVER (PARTITION BY match_id, derived_phase ORDER BY {', '.join(c + ' DESC' for c in PHASE_ORDER)}) AS rn_last
      FROM p),
g AS (SELECT match_id, derived_phase, min(team_id) AS team_id, CAST(count(*) AS BIGINT) AS events,
        max(CASE WHEN rn_first = 1 THEN x_coord END) AS start_x, max(CASE WHEN rn_last = 1 THEN x_coord END) AS end_x
      FROM r GROUP BY match_id, derived_phase)
SELECT match_id, derived_phase, team_id, events, start_x, end_x,
  {ZONE_SQL.replace('e.x_coord', 'start_x').replace('e.team_id', 'team_id')} AS start_zone,
  {ZONE_SQL.replace('e.x_coord', 'end_x').replace('e.team_id', 'team_id')} AS end_zone,
  CAST(CASE WHEN team_id = 1 THEN CAST(end_x AS DOUBLE) - CAST(start_x AS DOUBLE)
            WHEN team_id = 2 THEN CAST(start_x AS DOUBLE) - CAST(end_x AS DOUBLE) END AS DOUBLE) AS metres_gained
FROM g
"""
