"""Joins of the event log to its dimensions.

Both joins are inner and unchecked: events of unknown players or matches
vanish, and a repeated dimension row repeats its events. No join hint is
given: Catalyst broadcasts the dimension when its measured size is below
``spark.sql.autoBroadcastJoinThreshold`` and falls back to a shuffle join
(with adaptive skew splitting) when it is not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.schemas import EVENT_COLUMNS


def events_with_players(events: DataFrame, players: DataFrame) -> DataFrame:
    """Each event paired with every roster row of its player id.

    Keeps the event's own team as ``team_id`` and the roster's club as
    ``player_team_id``.
    """
    roster = players.select(
        "player_id", "player_name", F.col("team_id").alias("player_team_id"),
        "position", "position_group")
    joined = events.join(roster, "player_id", "inner")
    return joined.select(*EVENT_COLUMNS, "player_name", "player_team_id",
                         "position", "position_group")


def events_with_matches(events: DataFrame, matches: DataFrame) -> DataFrame:
    """Each event paired with every match row of its match id."""
    match_attrs = matches.select("match_id", "competition", "season", "match_date")
    joined = events.join(match_attrs, "match_id", "inner")
    return joined.select(*EVENT_COLUMNS, "competition", "season", "match_date")


_EVENT_COLS_SQL = ", ".join(f"e.{c}" for c in EVENT_COLUMNS)

EVENTS_WITH_PLAYERS_SQL = f"""
SELECT {_EVENT_COLS_SQL}, p.player_name, p.team_id AS player_team_id, p.position, p.position_group
FROM match_events e JOIN players p ON e.player_id = p.player_id
"""

EVENTS_WITH_MATCHES_SQL = f"""
SELECT {_EVENT_COLS_SQL}, m.competition, m.season, m.match_date
FROM match_events e JOIN matches m ON e.match_id = m.match_id
"""
