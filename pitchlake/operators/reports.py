"""Reports over the two marts: leaderboards, dashboard charts, heatmaps, filters.

Top-k reports end in ``orderBy(...).limit(k)``, which Spark plans as a
``TakeOrderedAndProject``: each task keeps only its k best rows, so nothing
is fully sorted. Chart means are exact: they sum integer hundredths of the
rounded percentages and divide once, so they do not depend on partition order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchlake.functions.labels import DEFAULT_TEAM_LABELS
from pitchlake.functions.zones import ZONES
from pitchlake.operators.marts import MART_KEY, PLAYER_MATCH_METRICS_SQL, PLAYER_ZONE_ACTIVITY_SQL

DEFAULT_FILTER_TEAMS = [DEFAULT_TEAM_LABELS[1], DEFAULT_TEAM_LABELS[2]]



def _kpi_order():
    return [F.col("gain_line_success_pct").desc()] + [F.col(c).asc() for c in MART_KEY]


def active_players(metrics: DataFrame) -> DataFrame:
    """Player-match rows with any carry, offload or tackle attempt."""
    return metrics.where((F.col("carry_attempts") > 0) | (F.col("offload_attempts") > 0)
                         | (F.col("tackle_attempts") > 0))


def team_filter(mart: DataFrame, teams=None) -> DataFrame:
    """Rows whose team_name is one of the chosen names; no choice keeps all rows."""
    if not teams:
        return mart
    return mart.where(F.col("team_name").isin(list(teams)))


def top_gain_line_players(metrics: DataFrame, k: int = 10) -> DataFrame:
    """The k active player-match rows with the best gain-line success."""
    return (active_players(metrics).orderBy(*_kpi_order()).limit(k)
            .select("player_name", "carry_attempts", "gain_line_success_pct",
                    "offload_attempts", "offload_success_pct", "tackle_attempts",
                    "tackle_completion_pct"))


def _exact_mean(pct_col: str):
    hundredths = F.sum(F.rint(F.col(pct_col) * F.lit(100.0)).cast("bigint"))
    return hundredths.cast("double") / (F.count(F.lit(1)).cast("double") * F.lit(100.0))


def gain_line_chart(metrics: DataFrame, teams=None, k: int = 20) -> DataFrame:
    """Top player names by mean per-match gain-line success (namesakes merge)."""
    means = (team_filter(metrics, teams).groupBy("player_name")
             .agg(_exact_mean("gain_line_success_pct").alias("avg_gain_line_pct")))
    return means.orderBy(F.col("avg_gain_line_pct").desc(), F.col("player_name").asc()).limit(k)


def offload_tackle_chart(metrics: DataFrame, teams=None, k: int = 15) -> DataFrame:
    """Top player names by mean offload success, with mean tackle completion."""
    means = (team_filter(metrics, teams).groupBy("player_name")
             .agg(_exact_mean("offload_success_pct").alias("avg_offload_pct"),
                  _exact_mean("tackle_completion_pct").alias("avg_tackle_pct")))
    return means.orderBy(F.col("avg_offload_pct").desc(), F.col("player_name").asc()).limit(k)


def player_metrics_table(metrics: DataFrame, teams=None, k: int = 50) -> DataFrame:
    """k unaggregated player-match rows with team, position and the three percentages."""
    return (team_filter(metrics, teams).orderBy(*_kpi_order()).limit(k)
            .select("team_name", "player_name", "position", "carry_attempts",
                    "gain_line_success_pct", "offload_success_pct", "tackle_completion_pct"))


def event_count(events: DataFrame) -> DataFrame:
    """Labelled row count of the log; one row even when the log is empty."""
    return events.agg(F.count(F.lit(1)).alias("value")).select(
        F.lit("match_events rows").alias("check_name"), F.col("value").cast("bigint"))


def zone_totals(zones: DataFrame) -> DataFrame:
    """Total events per field zone of the zone mart, sorted by zone."""
    return (zones.groupBy("field_zone").agg(F.sum("events_count").cast("bigint").alias("total_events"))
            .orderBy("field_zone"))


def team_zone_totals(zones: DataFrame) -> DataFrame:
    """Events per roster team name and zone, sorted by both."""
    return (zones.groupBy("team_name", "field_zone")
            .agg(F.sum("events_count").cast("bigint").alias("events"))
            .orderBy("team_name", "field_zone"))


def zone_heatmap(zones: DataFrame, teams=None, k: int = 10000) -> DataFrame:
    """Events per player name and zone; the k largest cells."""
    cells = (team_filter(zones, teams).groupBy("player_name", "field_zone")
             .agg(F.sum("events_count").cast("bigint").alias("events")))
    return cells.orderBy(F.col("events").desc(), F.col("player_name").asc(),
                         F.col("field_zone").asc()).limit(k)


def heatmap_normalized(cells: DataFrame) -> DataFrame:
    """Scale heatmap cells to 0-1 across the displayed matrix.

    ``cells`` is a top-k result (at most k rows, already in one partition),
    so the whole-frame window holds a bounded number of rows.
    """
    whole = Window.partitionBy()
    lo, hi = F.min("events").over(whole), F.max("events").over(whole)
    intensity = F.when(hi > lo, (F.col("events") - lo).cast("double") / (hi - lo).cast("double")
                       ).otherwise(F.lit(0.0))
    return cells.select("player_name", "field_zone", "events", intensity.alias("intensity"))


def zone_heatmap_matrix(zones: DataFrame, teams=None) -> DataFrame:
    """One row per player name with its event count in each of the three zones."""
    sums = [F.sum(F.when(F.col("field_zone") == F.lit(z), F.col("events_count"))
                  .otherwise(F.lit(0))).cast("bigint").alias(z) for z in ZONES]
    return team_filter(zones, teams).groupBy("player_name").agg(*sums)


def player_zone_share(zones: DataFrame) -> DataFrame:
    """Share of each rostered player's events per recomputed zone, per match.

    One row per match, roster identity and zone that occurs; ``share`` is the
    zone's events over all of that player's events in the match, so the
    shares of one player and match add up to 1.
    """
    key = ["match_id", "player_id", "player_name", "team_id", "team_name"]
    cells = zones.groupBy(*key, "field_zone").agg(F.sum("events_count").cast("bigint").alias("events"))
    totals = cells.groupBy(*key).agg(F.sum("events").cast("bigint").alias("player_events"))
    return (cells.join(totals, key, "inner")
            .select(*key, "field_zone", "events", "player_events",
                    (F.col("events").cast("double") / F.col("player_events").cast("double")).alias("share")))


def team_options(metrics: DataFrame) -> DataFrame:
    """Distinct team names of the player metrics mart, for the team filter."""
    return metrics.select("team_name").distinct()


KPI_SPECS = [
    ("gain_line_success_pct", "carry_attempts"),
    ("offload_success_pct", "offload_attempts"),
    ("tackle_completion_pct", "tackle_attempts"),
]
DEFAULT_QUANTILES = [0.1, 0.25, 0.5, 0.75, 0.9]


def approx_kpi_quantiles(metrics: DataFrame, quantiles=None, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of the three per-match KPIs over rows with attempts.

    ``percentile_approx`` is a mergeable sketch: each task summarises its rows
    and only the sketches are shuffled. The rank error is about n / accuracy.
    """
    qs = list(quantiles or DEFAULT_QUANTILES)
    # One pass over the mart: each row becomes up to three (kpi, value) rows.
    cells = F.array(*[F.struct(F.lit(pct).alias("kpi"), F.col(pct).alias("value"),
                               (F.col(attempts) > 0).alias("has_attempts"))
                      for pct, attempts in KPI_SPECS])
    stacked = (metrics.select(F.explode(cells).alias("c"))
               .where(F.col("c.has_attempts")).select("c.kpi", "c.value"))
    summary = stacked.groupBy("kpi").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", F.array(*[F.lit(q) for q in qs]), accuracy).alias("values"))
    q_array = F.array(*[F.lit(float(q)) for q in qs])
    return (summary.select("kpi", "n", F.arrays_zip(q_array.alias("q"), F.col("values").alias("value")).alias("z"))
            .select("kpi", F.explode("z").alias("z"), "n")
            .select("kpi", F.col("z.q").cast("double").alias("q"), F.col("n").cast("bigint"),
                    F.col("z.value").cast("double").alias("value")))


# ---------------------------------------------------------------------------
# DuckDB SQL stating what the reports return, used as test oracles.

_MART_ORDER_SQL = ("gain_line_success_pct DESC, match_id, player_id, player_name, team_id, "
                   "position, position_group")

ACTIVE_PLAYERS_SQL = f"""
SELECT * FROM ({PLAYER_MATCH_METRICS_SQL}) m
WHERE carry_attempts > 0 OR offload_attempts > 0 OR tackle_attempts > 0
"""

TEAM_FILTERED_METRICS_SQL = f"""
SELECT * FROM ({PLAYER_MATCH_METRICS_SQL}) m WHERE team_name IN ('Стрела', 'Ак Барс')
"""

TOP_GAIN_LINE_PLAYERS_SQL = f"""
SELECT player_name, carry_attempts, gain_line_success_pct, offload_attempts, offload_success_pct,
  tackle_attempts, tackle_completion_pct
FROM ({ACTIVE_PLAYERS_SQL}) a ORDER BY {_MART_ORDER_SQL} LIMIT 10
"""

_MEAN_SQL = ("CAST(sum(CAST(round_even({c} * 100, 0) AS BIGINT)) AS DOUBLE) "
             "/ (CAST(count(*) AS DOUBLE) * 100.0)")

GAIN_LINE_CHART_SQL = f"""
SELECT player_name, {_MEAN_SQL.format(c='gain_line_success_pct')} AS avg_gain_line_pct
FROM ({PLAYER_MATCH_METRICS_SQL}) m GROUP BY player_name
ORDER BY avg_gain_line_pct DESC, player_name LIMIT 20
"""

OFFLOAD_TACKLE_CHART_SQL = f"""
SELECT player_name, {_MEAN_SQL.format(c='offload_success_pct')} AS avg_offload_pct,
  {_MEAN_SQL.format(c='tackle_completion_pct')} AS avg_tackle_pct
FROM ({PLAYER_MATCH_METRICS_SQL}) m GROUP BY player_name
ORDER BY avg_offload_pct DESC, player_name LIMIT 15
"""

PLAYER_METRICS_TABLE_SQL = f"""
SELECT team_name, player_name, position, carry_attempts, gain_line_success_pct,
  offload_success_pct, tackle_completion_pct
FROM ({PLAYER_MATCH_METRICS_SQL}) m ORDER BY {_MART_ORDER_SQL} LIMIT 50
"""

EVENT_COUNT_SQL = """
SELECT 'match_events rows' AS check_name, CAST(count(*) AS BIGINT) AS value FROM match_events
"""

ZONE_TOTALS_SQL = f"""
SELECT field_zone, CAST(sum(events_count) AS BIGINT) AS total_events
FROM ({PLAYER_ZONE_ACTIVITY_SQL}) z GROUP BY field_zone ORDER BY field_zone
"""

TEAM_ZONE_TOTALS_SQL = f"""
SELECT team_name, field_zone, CAST(sum(events_count) AS BIGINT) AS events
FROM ({PLAYER_ZONE_ACTIVITY_SQL}) z GROUP BY team_name, field_zone ORDER BY team_name, field_zone
"""

ZONE_HEATMAP_SQL = f"""
SELECT player_name, field_zone, CAST(sum(events_count) AS BIGINT) AS events
FROM ({PLAYER_ZONE_ACTIVITY_SQL}) z GROUP BY player_name, field_zone
ORDER BY events DESC, player_name, field_zone LIMIT 10000
"""

ZONE_HEATMAP_NORMALIZED_SQL = f"""
SELECT player_name, field_zone, events,
  CASE WHEN max(events) OVER () > min(events) OVER ()
       THEN CAST(events - min(events) OVER () AS DOUBLE) / CAST(max(events) OVER () - min(events) OVER () AS DOUBLE)
       ELSE 0.0::DOUBLE END AS intensity
FROM ({ZONE_HEATMAP_SQL}) h
"""

ZONE_HEATMAP_MATRIX_SQL = f"""
SELECT player_name,
  CAST(sum(CASE WHEN field_zone = 'own_22' THEN events_count ELSE 0 END) AS BIGINT) AS own_22,
  CAST(sum(CASE WHEN field_zone = 'midfield' THEN events_count ELSE 0 END) AS BIGINT) AS midfield,
  CAST(sum(CASE WHEN field_zone = 'opp_22' THEN events_count ELSE 0 END) AS BIGINT) AS opp_22
FROM ({PLAYER_ZONE_ACTIVITY_SQL}) z GROUP BY player_name
"""

TEAM_OPTIONS_SQL = f"""
SELECT DISTINCT team_name FROM ({PLAYER_MATCH_METRICS_SQL}) m
"""

PLAYER_ZONE_SHARE_SQL = f"""
WITH c AS (SELECT match_id, player_id, player_name, team_id, team_name, field_zone,
                  CAST(sum(events_count) AS BIGINT) AS events
           FROM ({PLAYER_ZONE_ACTIVITY_SQL}) z GROUP BY ALL)
SELECT match_id, player_id, player_name, team_id, team_name, field_zone, events,
  CAST(sum(events) OVER (PARTITION BY match_id, player_id, player_name, team_id, team_name) AS BIGINT) AS player_events,
  CAST(events AS DOUBLE) / CAST(sum(events) OVER (PARTITION BY match_id, player_id, player_name, team_id, team_name) AS DOUBLE) AS share
FROM c
"""
