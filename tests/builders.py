"""Small hand-built tables for tests. All names, ids and values are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pitchlake.schemas import MATCH_EVENTS, METRIC_SAMPLES, PLAYERS

T0 = dt.datetime(2024, 1, 1, 12, 0, 0, tzinfo=dt.timezone.utc)


def event(match_id=1, event_id=1, team_id=1, player_id=101, event_type="pass", x=50.0, y=30.0,
          gain_line=0, outcome="success", seconds=0, zone="midfield", phase=1):
    return (match_id, event_id, phase, team_id, player_id, event_type, float(x), float(y), zone,
            gain_line, outcome, 1, 1, 0, T0 + dt.timedelta(seconds=seconds))


def events_df(spark, rows):
    return spark.createDataFrame(rows, MATCH_EVENTS)


def players_df(spark, rows):
    return spark.createDataFrame(rows, PLAYERS)


def player(player_id=101, name="Ivan Petrov", team_id=1, position="wing", group="backs"):
    return (player_id, name, team_id, position, group)


S0 = dt.datetime(2026, 5, 16, 18, 0, 0, tzinfo=dt.timezone.utc)


def samples_df(spark, rows):
    """rows: (metric, job, instance, seconds after S0, value)."""
    return spark.createDataFrame(
        [(m, j, i, S0 + dt.timedelta(seconds=s), v) for m, j, i, s, v in rows], METRIC_SAMPLES)
