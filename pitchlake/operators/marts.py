"""The two player marts and the KPI views built like them.

Every mart pre-aggregates the event log by (match, player) before the roster
join: the join then sees tens of rows per match instead of thousands, the
map-side partial aggregate absorbs hot matches and players, and a repeated
roster row still multiplies the counts because the joined rows are summed
again by the full group key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.functions.kpis import (
    COUNT_COLUMNS, PCT_COLUMNS, guarded_pct, kpi_count_columns, kpi_pct_columns,
)
from pitchlake.functions.labels import team_label
from pitchlake.functions.zones import absolute_zone, field_zone

MART_KEY = ["match_id", "player_id", "player_name", "team_id", "position", "position_group"]

PLAYER_MATCH_METRICS_COLUMNS = [
    "match_id", "player_id", "player_name", "team_id", "team_name", "position",
    "position_group", "carry_attempts", "gain_line_wins", "gain_line_success_pct",
    "offload_attempts", "offload_successes", "offload_success_pct", "tackle_attempts",
    "tackle_successes", "tackle_completion_pct",
]

PLAYER_ZONE_ACTIVITY_COLUMNS = [
    "match_id", "player_id", "player_name", "team_id", "team_name", "field_zone",
    "event_type", "events_count",
]


def _roster(players: DataFrame) -> DataFrame:
    return players.select("player_id", "player_name", "team_id", "position", "position_group")


def _sum_counts(columns=COUNT_COLUMNS):
    return [F.sum(c).cast("bigint").alias(c) for c in columns]


def match_player_counts(events: DataFrame) -> DataFrame:
    """The six KPI counts per (match_id, player_id), before any roster join."""
    return events.groupBy("match_id", "player_id").agg(*kpi_count_columns())


def player_action_counts(events: DataFrame, players: DataFrame) -> DataFrame:
    """Six conditional action counts per match and rostered player, in one pass."""
    counts = match_player_counts(events)
    joined = counts.join(_roster(players), "player_id", "inner")
    return (joined.groupBy(*MART_KEY).agg(*_sum_counts())
            .select(*MART_KEY, *COUNT_COLUMNS))


def player_match_metrics(events: DataFrame, players: DataFrame) -> DataFrame:
    """Flagship mart: identity, team label, six counts and three percentages."""
    counts = player_action_counts(events, players)
    return _with_metrics(counts)


def _with_metrics(counts: DataFrame) -> DataFrame:
    return counts.select(
        *MART_KEY[:4], team_label("team_id").alias("team_name"), "position",
        "position_group", *COUNT_COLUMNS, *kpi_pct_columns(),
    ).select(*PLAYER_MATCH_METRICS_COLUMNS)


def player_match_metrics_from_joined(joined: DataFrame) -> DataFrame:
    """The flagship mart from already joined event-roster rows (one aggregation).

    Used where only a single aggregation is allowed, as in streaming; the
    roster's club must be in ``team_id``.
    """
    counts = joined.groupBy(*MART_KEY).agg(*kpi_count_columns())
    return _with_metrics(counts)


def _pct_view(events: DataFrame, players: DataFrame, pct: str) -> DataFrame:
    _, succ, att = next(p for p in PCT_COLUMNS if p[0] == pct)
    counts = player_action_counts(events, players)
    return counts.select(*MART_KEY, att, succ, guarded_pct(succ, att).alias(pct))


def gain_line_success(events: DataFrame, players: DataFrame) -> DataFrame:
    """Gain-line success percentage per match and rostered player."""
    return _pct_view(events, players, "gain_line_success_pct")


def offload_success(events: DataFrame, players: DataFrame) -> DataFrame:
    """Offload success percentage per match and rostered player."""
    return _pct_view(events, players, "offload_success_pct")


def tackle_completion(events: DataFrame, players: DataFrame) -> DataFrame:
    """Tackle completion percentage per match and rostered player."""
    return _pct_view(events, players, "tackle_completion_pct")


def recompute_field_zones(events: DataFrame) -> DataFrame:
    """Every event with its stored zone replaced by the team-relative rule."""
    return events.withColumn("field_zone", field_zone("team_id", "x_coord"))


def absolute_zones(events: DataFrame) -> DataFrame:
    """Zone of each event along the pitch regardless of team direction."""
    return events.select("match_id", "event_id", "team_id", "x_coord",
                         absolute_zone("x_coord").alias("absolute_zone"))


def player_zone_activity(events: DataFrame, players: DataFrame) -> DataFrame:
    """Events per match, rostered player, recomputed zone and stored event type.

    The zone comes from the event's own team and replaces the stored column
    before grouping; ``team_id`` and ``team_name`` are the roster's club.
    """
    per_event = (events.withColumn("field_zone", field_zone("team_id", "x_coord"))
                 .groupBy("match_id", "player_id", "field_zone", "event_type")
                 .agg(F.count(F.lit(1)).alias("events_count")))
    roster = players.select("player_id", "player_name", "team_id")
    key = ["match_id", "player_id", "player_name", "team_id", "field_zone", "event_type"]
    joined = per_event.join(roster, "player_id", "inner")
    return (joined.groupBy(*key).agg(F.sum("events_count").cast("bigint").alias("events_count"))
            .select("match_id", "player_id", "player_name", "team_id",
                    team_label("team_id").alias("team_name"), "field_zone",
                    "event_type", "events_count"))


def player_zone_activity_from_joined(joined: DataFrame) -> DataFrame:
    """The zone mart from joined event-roster rows in one aggregation (streaming)."""
    key = ["match_id", "player_id", "player_name", "team_id", "field_zone", "event_type"]
    return (joined.withColumn("field_zone", field_zone("event_team_id", "x_coord"))
            .groupBy(*key).agg(F.count(F.lit(1)).alias("events_count"))
            .select("match_id", "player_id", "player_name", "team_id",
                    team_label("team_id").alias("team_name"), "field_zone",
                    "event_type", "events_count"))


def team_match_kpis(events: DataFrame) -> DataFrame:
    """KPIs per match and acting team over every event, unknown players included."""
    agg = events.groupBy("match_id", "team_id").agg(
        F.count(F.lit(1)).alias("events"), *kpi_count_columns())
    pcts = {p: c for (p, _, _), c in zip(PCT_COLUMNS, kpi_pct_columns())}
    return agg.select(
        "match_id", "team_id", team_label("team_id").alias("team_name"), "events",
        "carry_attempts", "gain_line_wins", pcts["gain_line_success_pct"],
        "offload_attempts", "offload_successes", pcts["offload_success_pct"],
        "tackle_attempts", "tackle_successes", pcts["tackle_completion_pct"])


def _pooled(counts: DataFrame, key: list[str]) -> DataFrame:
    pooled = counts.groupBy(*key).agg(
        F.count_distinct("match_id").alias("matches_played"), *_sum_counts())
    pcts = {p: c for (p, _, _), c in zip(PCT_COLUMNS, kpi_pct_columns())}
    return pooled.select(
        *key, "matches_played", "carry_attempts", "gain_line_wins",
        pcts["gain_line_success_pct"], "offload_attempts", "offload_successes",
        pcts["offload_success_pct"], "tackle_attempts", "tackle_successes",
        pcts["tackle_completion_pct"])


def player_pooled_kpis(events: DataFrame, players: DataFrame) -> DataFrame:
    """Career KPIs per rostered player, pooled over all of the player's events."""
    counts = match_player_counts(events).join(_roster(players), "player_id", "inner")
    return _pooled(counts, ["player_id", "player_name", "team_id", "position", "position_group"])


def season_player_metrics(events: DataFrame, players: DataFrame,
                          matches: DataFrame) -> DataFrame:
    """Pooled KPIs per season, competition and rostered player."""
    counts = match_player_counts(events)
    with_match = counts.join(matches.select("match_id", "season", "competition"),
                             "match_id", "inner")
    with_player = with_match.join(players.select("player_id", "player_name", "team_id"),
                                  "player_id", "inner")
    return _pooled(with_player, ["season", "competition", "player_id", "player_name", "team_id"])


# ---------------------------------------------------------------------------
# DuckDB SQL stating what the marts return, used as test oracles.

TEAM_NAME_SQL = ("CASE WHEN {t} = 1 THEN 'Стрела' WHEN {t} = 2 THEN 'Ак Барс' "
                 "ELSE 'Команда ' || CAST({t} AS VARCHAR) END")


def _pct_sql(s: str, n: str) -> str:
    return (f"CASE WHEN {n} > 0 THEN round_even(100.0::DOUBLE * {s} / {n} * 100, 0) / 100 "
            f"ELSE 0.0::DOUBLE END")


ZONE_SQL = """CASE WHEN e.team_id = 1 THEN (CASE WHEN e.x_coord::FLOAT < 33::FLOAT THEN 'own_22'
                 WHEN e.x_coord::FLOAT < 67::FLOAT THEN 'midfield' ELSE 'opp_22' END)
     WHEN e.team_id = 2 THEN (CASE WHEN e.x_coord::FLOAT > 67::FLOAT THEN 'own_22'
                 WHEN e.x_coord::FLOAT < 33::FLOAT THEN 'opp_22' ELSE 'midfield' END)
     ELSE 'midfield' END"""

_COUNTS_SQL = """
  CAST(count_if(e.event_type = 'carry' AND e.gain_line IN (-1, 0, 1)) AS BIGINT) AS carry_attempts,
  CAST(count_if(e.event_type = 'carry' AND e.gain_line = 1) AS BIGINT) AS gain_line_wins,
  CAST(count_if(e.event_type = 'offload') AS BIGINT) AS offload_attempts,
  CAST(count_if(e.event_type = 'offload' AND e.outcome = 'success') AS BIGINT) AS offload_successes,
  CAST(count_if(e.event_type = 'tackle') AS BIGINT) AS tackle_attempts,
  CAST(count_if(e.event_type = 'tackle' AND e.outcome = 'success') AS BIGINT) AS tackle_successes"""

PLAYER_ACTION_COUNTS_SQL = f"""
SELECT e.match_id, e.player_id, p.player_name, p.team_id, p.position, p.position_group,{_COUNTS_SQL}
FROM match_events e JOIN players p ON e.player_id = p.player_id
GROUP BY e.match_id, e.player_id, p.player_name, p.team_id, p.position, p.position_group
"""

PLAYER_MATCH_METRICS_SQL = f"""
SELECT match_id, player_id, player_name, team_id, {TEAM_NAME_SQL.format(t='team_id')} AS team_name,
  position, position_group,
  carry_attempts, gain_line_wins, {_pct_sql('gain_line_wins', 'carry_attempts')} AS gain_line_success_pct,
  offload_attempts, offload_successes, {_pct_sql('offload_successes', 'offload_attempts')} AS offload_success_pct,
  tackle_attempts, tackle_successes, {_pct_sql('tackle_successes', 'tackle_attempts')} AS tackle_completion_pct
FROM ({PLAYER_ACTION_COUNTS_SQL}) c
"""

GAIN_LINE_SUCCESS_SQL = f"""
SELECT match_id, player_id, player_name, team_id, position, position_group, carry_attempts,
  gain_line_wins, {_pct_sql('gain_line_wins', 'carry_attempts')} AS gain_line_success_pct
FROM ({PLAYER_ACTION_COUNTS_SQL}) c
"""

OFFLOAD_SUCCESS_SQL = f"""
SELECT match_id, player_id, player_name, team_id, position, position_group, offload_attempts,
  offload_successes, {_pct_sql('offload_successes', 'offload_attempts')} AS offload_success_pct
FROM ({PLAYER_ACTION_COUNTS_SQL}) c
"""

TACKLE_COMPLETION_SQL = f"""
SELECT match_id, player_id, player_name, team_id, position, position_group, tackle_attempts,
  tackle_successes, {_pct_sql('tackle_successes', 'tackle_attempts')} AS tackle_completion_pct
FROM ({PLAYER_ACTION_COUNTS_SQL}) c
"""

PLAYER_ZONE_ACTIVITY_SQL = f"""
SELECT e.match_id, e.player_id, p.player_name, p.team_id, {TEAM_NAME_SQL.format(t='p.team_id')} AS team_name,
  {ZONE_SQL} AS field_zone, e.event_type, CAST(count(*) AS BIGINT) AS events_count
FROM match_events e JOIN players p ON e.player_id = p.player_id
GROUP BY ALL
"""

RECOMPUTE_FIELD_ZONES_SQL = f"""
SELECT e.match_id, e.event_id, e.phase_number, e.team_id, e.player_id, e.event_type, e.x_coord,
  e.y_coord, {ZONE_SQL} AS field_zone, e.gain_line, e.outcome, e.minute, e.half, e.is_set_piece,
  e.event_time
FROM match_events e
"""

ABSOLUTE_ZONES_SQL = """
SELECT match_id, event_id, team_id, x_coord,
  CASE WHEN x_coord::FLOAT < 33::FLOAT THEN 'own_22' WHEN x_coord::FLOAT < 67::FLOAT THEN 'midfield'
       ELSE 'opp_22' END AS absolute_zone
FROM match_events
"""

TEAM_MATCH_KPIS_SQL = f"""
SELECT match_id, team_id, {TEAM_NAME_SQL.format(t='team_id')} AS team_name, events,
  carry_attempts, gain_line_wins, {_pct_sql('gain_line_wins', 'carry_attempts')} AS gain_line_success_pct,
  offload_attempts, offload_successes, {_pct_sql('offload_successes', 'offload_attempts')} AS offload_success_pct,
  tackle_attempts, tackle_successes, {_pct_sql('tackle_successes', 'tackle_attempts')} AS tackle_completion_pct
FROM (SELECT e.match_id, e.team_id, CAST(count(*) AS BIGINT) AS events,{_COUNTS_SQL}
      FROM match_events e GROUP BY e.match_id, e.team_id) c
"""


def _pooled_sql(inner: str, key: str) -> str:
    return f"""
SELECT {key}, matches_played,
  carry_attempts, gain_line_wins, {_pct_sql('gain_line_wins', 'carry_attempts')} AS gain_line_success_pct,
  offload_attempts, offload_successes, {_pct_sql('offload_successes', 'offload_attempts')} AS offload_success_pct,
  tackle_attempts, tackle_successes, {_pct_sql('tackle_successes', 'tackle_attempts')} AS tackle_completion_pct
FROM ({inner}) c
"""


PLAYER_POOLED_KPIS_SQL = _pooled_sql(f"""
SELECT e.player_id, p.player_name, p.team_id, p.position, p.position_group,
  CAST(count(DISTINCT e.match_id) AS BIGINT) AS matches_played,{_COUNTS_SQL}
FROM match_events e JOIN players p ON e.player_id = p.player_id
GROUP BY e.player_id, p.player_name, p.team_id, p.position, p.position_group
""", "player_id, player_name, team_id, position, position_group")

SEASON_PLAYER_METRICS_SQL = _pooled_sql(f"""
SELECT m.season, m.competition, e.player_id, p.player_name, p.team_id,
  CAST(count(DISTINCT e.match_id) AS BIGINT) AS matches_played,{_COUNTS_SQL}
FROM match_events e JOIN matches m ON e.match_id = m.match_id
JOIN players p ON e.player_id = p.player_id
GROUP BY m.season, m.competition, e.player_id, p.player_name, p.team_id
""", "season, competition, player_id, player_name, team_id")
