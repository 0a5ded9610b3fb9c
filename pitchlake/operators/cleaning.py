"""Trustworthy inputs for ratings: one run of each match, one roster row of each player."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.schemas import EVENT_COLUMNS
from pitchlake.session import ship_package

#: Seconds between consecutive events of one producer run.
EVENT_SPACING = 2

BACKS = ["scrum_half", "fly_half", "centre", "wing", "fullback"]
FORWARDS = ["number_8", "flanker", "lock", "hooker", "loosehead_prop", "tighthead_prop"]


def clean_event_log(events: DataFrame) -> DataFrame:
    """The event log with one run of each match and one of each set of equal rows.

    A producer run stamps its events at a fixed spacing, so the time at which its event 0 would lie
    tells runs apart. Of each match the run with most different event ids stays, the latest of several.
    Rows whose time is wrong or missing form small runs of their own and so fall away.

    Runs are compared by their counts, one row per run and event; the log itself is shuffled once, by
    whole rows, so a match that was sent very often is spread over all tasks.
    """
    events = events.select(*EVENT_COLUMNS)
    start = F.unix_micros("event_time") - F.col("event_id") * F.lit(EVENT_SPACING * 1_000_000)
    sizes = (events.select("match_id", start.alias("start"), "event_id").distinct()
             .groupBy("match_id", "start").agg(F.count("event_id").alias("ids")))
    kept = (sizes.groupBy("match_id").agg(F.max(F.struct("ids", "start")).alias("best"))
            .select(F.col("match_id").alias("_match"), F.col("best.start").alias("_start")))
    rows = events.withColumn("_run", start)
    return (rows.join(kept, F.col("match_id").eqNullSafe(F.col("_match")) & F.col("_run").eqNullSafe(F.col("_start")), "left_semi")
            .select(*EVENT_COLUMNS).dropDuplicates())


CLEAN_EVENT_LOG_SQL = f"""
WITH e AS (SELECT *, epoch_us(event_time) - {EVENT_SPACING}000000 * event_id AS start FROM match_events),
r AS (SELECT match_id, start, count(DISTINCT event_id) AS ids FROM e GROUP BY ALL),
k AS (SELECT match_id, start FROM r QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY ids DESC, start DESC) = 1)
SELECT DISTINCT {', '.join(EVENT_COLUMNS)} FROM e SEMI JOIN k USING (match_id, start)
"""


def _composed(names: pd.Series) -> pd.Series:
    return names.map(lambda name: name if name is None else " ".join(unicodedata.normalize("NFC", name).split()))


def clean_roster(players: DataFrame, events: DataFrame) -> DataFrame:
    """One row for each player of the roster.

    Where a player's rows differ, the event log votes: the row whose club the player acted for most often
    stays. Names are composed and single-spaced so that they compare reliably; positions are written in
    one style and decide the position group.
    """
    ship_package(players.sparkSession)
    votes = events.groupBy("player_id", "team_id").agg(F.count(F.lit(1)).alias("events"))
    listed = players.groupBy("player_id", "team_id", "player_name", "position", "position_group").agg(F.count(F.lit(1)).alias("rows"))
    voted = listed.join(votes, ["player_id", "team_id"], "left").withColumn("events", F.coalesce("events", F.lit(0)))
    first = F.min(F.struct(-F.col("events"), "team_id", "player_name", "position", "position_group", "events"))
    chosen = voted.groupBy("player_id").agg(first.alias("row"), F.sum("rows").alias("listed_rows"),
                                            F.count_distinct("team_id").alias("listed_teams"))
    position = F.lower(F.regexp_replace("row.position", r"^\s+|\s+$", ""))
    position = F.regexp_replace(position, r"[-\s]", "_")
    group = F.when(position.isin(BACKS), "backs").when(position.isin(FORWARDS), "forwards").otherwise(F.col("row.position_group"))
    compose = F.pandas_udf(_composed, "string")
    return chosen.select("player_id", compose("row.player_name").alias("player_name"), "row.team_id", position.alias("position"),
                         group.alias("position_group"), F.col("row.events").alias("team_events"), "listed_rows", "listed_teams")


def _names(values) -> str:
    return ", ".join(f"'{v}'" for v in values)


CLEAN_ROSTER_SQL = rf"""
WITH v AS (SELECT player_id, team_id, count(*) AS events FROM match_events GROUP BY ALL),
r AS (SELECT p.*, coalesce(v.events, 0) AS team_events, count(*) OVER w AS listed_rows FROM players p LEFT JOIN v USING (player_id, team_id)
      WINDOW w AS (PARTITION BY player_id)),
t AS (SELECT player_id, count(DISTINCT team_id) AS listed_teams FROM players GROUP BY player_id),
k AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY player_id
      ORDER BY team_events DESC, team_id, player_name, position, position_group) = 1),
s AS (SELECT *, regexp_replace(lower(trim(position)), '[- ]', '_', 'g') AS pos FROM k)
SELECT player_id, trim(regexp_replace(nfc_normalize(player_name), '\s+', ' ', 'g')) AS player_name, team_id, pos AS position,
  CASE WHEN pos IN ({_names(BACKS)}) THEN 'backs' WHEN pos IN ({_names(FORWARDS)}) THEN 'forwards' ELSE position_group END AS position_group,
  team_events, listed_rows, listed_teams
FROM s JOIN t USING (player_id)
"""
