"""Ratings over many matches: ranks within a position, form curves, and what the KPIs say about results."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchlake.functions.kpis import COUNT_COLUMNS, PCT_COLUMNS, guarded_pct, kpi_count_columns
from pitchlake.operators.cleaning import CLEAN_EVENT_LOG_SQL, CLEAN_ROSTER_SQL, clean_event_log, clean_roster
from pitchlake.operators.marts import match_player_counts

#: Attempts that a rating needs at least.
MIN_ATTEMPTS = 8
#: Matches, the current one included, that make up a player's form.
FORM_MATCHES = 5


def _per_kpi(counts: DataFrame, *columns: str) -> DataFrame:
    """One row per KPI: ``kpi``, ``attempts`` and ``successes`` beside ``columns``."""
    kpis = [F.struct(F.lit(pct).alias("kpi"), F.col(n).alias("attempts"), F.col(s).alias("successes")) for pct, s, n in PCT_COLUMNS]
    return counts.select(*columns, F.inline(F.array(*kpis)))


def season_player_ratings(events: DataFrame, players: DataFrame, matches: DataFrame,
                          min_attempts: int = MIN_ATTEMPTS) -> DataFrame:
    """Each player's KPIs of a season, ranked among players of the same position.

    Works on the clean log and roster. Ranks come from how many players have each percentage: there are
    at most 10,001 of those, so no position is ever sorted player by player.
    """
    seasons = matches.groupBy("match_id").agg(F.max("season").alias("season"))
    totals = (match_player_counts(clean_event_log(events)).join(seasons, "match_id")
              .groupBy("season", "player_id").agg(*[F.sum(c).alias(c) for c in COUNT_COLUMNS]))
    roster = clean_roster(players, events).select("player_id", "player_name", "team_id", "position")
    rated = (_per_kpi(totals, "season", "player_id").where(F.col("attempts") >= min_attempts)
             .withColumn("pct", guarded_pct("successes", "attempts")).join(roster, "player_id"))
    group = ["season", "kpi", "position"]
    better = Window.partitionBy(*group).orderBy(F.desc("pct")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (rated.groupBy(*group, "pct").agg(F.count(F.lit(1)).alias("players"))
             .select(*group, "pct", F.sum("players").over(Window.partitionBy(*group)).alias("peers"),
                     (F.coalesce(F.sum("players").over(better), F.lit(0)) + F.lit(1)).alias("position_rank")))
    return rated.join(ranks, [*group, "pct"]).select(
        "season", "kpi", "player_id", "player_name", "team_id", "position", "attempts", "successes", "pct", "peers", "position_rank")


_ATTEMPT_SQL = {
    "gain_line_success_pct": ("event_type = 'carry' AND gain_line IN (-1, 0, 1)", "gain_line = 1"),
    "offload_success_pct": ("event_type = 'offload'", "outcome = 'success'"),
    "tackle_completion_pct": ("event_type = 'tackle'", "outcome = 'success'"),
}


def _pct_sql(successes: str, attempts: str) -> str:
    return f"CASE WHEN {attempts} > 0 THEN round_even(CAST(100 * {successes} AS DECIMAL(18,6)) / {attempts}, 2) ELSE 0.0 END"


SEASON_PLAYER_RATINGS_SQL = f"""
WITH log AS ({CLEAN_EVENT_LOG_SQL}), roster AS ({CLEAN_ROSTER_SQL}),
s AS (SELECT match_id, max(season) AS season FROM matches GROUP BY match_id),
k AS ({" UNION ALL ".join(f"SELECT *, '{kpi}' AS kpi, CAST({win} AS INT) AS won FROM log WHERE {tried}" for kpi, (tried, win) in _ATTEMPT_SQL.items())}),
t AS (SELECT season, kpi, player_id, count(*) AS attempts, CAST(sum(won) AS BIGINT) AS successes
      FROM k JOIN s USING (match_id) GROUP BY ALL HAVING count(*) >= {MIN_ATTEMPTS}),
p AS (SELECT season, kpi, player_id, player_name, team_id, position, attempts, successes, {_pct_sql('successes', 'attempts')} AS pct
      FROM t JOIN roster USING (player_id))
SELECT *, count(*) OVER (PARTITION BY season, kpi, position) AS peers,
  rank() OVER (PARTITION BY season, kpi, position ORDER BY pct DESC) AS position_rank FROM p
"""


def player_form(events: DataFrame, matches: DataFrame, form_matches: int = FORM_MATCHES) -> DataFrame:
    """Pooled KPIs of every player over their last matches and their whole career, at each match.

    Events are counted per player and match first; the frames then run over a player's matches only.
    """
    dates = matches.groupBy("match_id").agg(F.min("match_date").alias("match_date"))
    counts = match_player_counts(events).join(dates, "match_id")
    career = Window.partitionBy("player_id").orderBy("match_date", "match_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    form = Window.partitionBy("player_id").orderBy("match_date", "match_id").rowsBetween(1 - form_matches, Window.currentRow)
    names = [pct.split("_success")[0].split("_completion")[0] for pct, _, _ in PCT_COLUMNS]
    pooled = [guarded_pct(F.sum(s).over(w), F.sum(n).over(w)).alias(f"{kind}_{name}_pct")
              for kind, w in (("form", form), ("career", career)) for name, (_, s, n) in zip(names, PCT_COLUMNS)]
    return counts.select("player_id", "match_id", "match_date", F.count(F.lit(1)).over(form).cast("int").alias("form_matches"), *pooled)


def _form_sql() -> str:
    columns = []
    for kind in ("form", "career"):
        for name, kpi in (("gain_line", "gain_line_success_pct"), ("offload", "offload_success_pct"), ("tackle", "tackle_completion_pct")):
            columns.append(f"{_pct_sql(f'sum(won_{kpi}) OVER {kind}', f'sum(tried_{kpi}) OVER {kind}')} AS {kind}_{name}_pct")
    counts = ", ".join(f"count_if({tried}) AS tried_{kpi}, count_if({tried} AND {win}) AS won_{kpi}" for kpi, (tried, win) in _ATTEMPT_SQL.items())
    return f"""
WITH d AS (SELECT match_id, min(match_date) AS match_date FROM matches GROUP BY match_id),
c AS (SELECT player_id, match_id, match_date, {counts} FROM match_events JOIN d USING (match_id) GROUP BY ALL)
SELECT player_id, match_id, match_date, CAST(count(*) OVER form AS INT) AS form_matches, {', '.join(columns)}
FROM c WINDOW form AS (PARTITION BY player_id ORDER BY match_date, match_id ROWS BETWEEN {FORM_MATCHES - 1} PRECEDING AND CURRENT ROW),
  career AS (PARTITION BY player_id ORDER BY match_date, match_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


PLAYER_FORM_SQL = _form_sql()


def agreed_matches(matches: DataFrame, *columns: str) -> DataFrame:
    """``match_id`` and ``columns`` of the matches whose rows all agree in them, one row each."""
    rows = matches.groupBy("match_id").agg(F.min(F.struct(*columns)).alias("row"), F.max(F.struct(*columns)).alias("other"))
    return rows.where(F.col("row") == F.col("other")).select("match_id", *[f"row.{c}" for c in columns])


def kpi_result_link(events: DataFrame, matches: DataFrame) -> DataFrame:
    """How a lead in each team KPI goes with the score: matches won by the better side, and the correlation."""
    known = agreed_matches(matches, "home_team_id", "away_team_id", "home_score", "away_score")
    counts = _per_kpi(events.groupBy("match_id", "team_id").agg(*kpi_count_columns()), "match_id", "team_id")
    rates = counts.where("attempts > 0").select("match_id", "team_id", "kpi", (F.col("successes") / F.col("attempts")).alias("rate"))
    home = rates.withColumnsRenamed({"team_id": "home_team_id", "rate": "home_rate"})
    away = rates.withColumnsRenamed({"team_id": "away_team_id", "rate": "away_rate"})
    sides = known.join(home, ["match_id", "home_team_id"]).join(away, ["match_id", "away_team_id", "kpi"])
    lead = F.col("home_rate") - F.col("away_rate")
    compared = sides.select("kpi", lead.alias("lead"), (F.col("home_score").cast("int") - F.col("away_score")).cast("double").alias("margin"))
    decided = (F.col("lead") != 0) & (F.col("margin") != 0)
    varies = (F.min("lead") < F.max("lead")) & (F.min("margin") < F.max("margin"))
    found = compared.groupBy("kpi").agg(
        F.count(F.lit(1)).alias("matches"), F.count_if(decided).alias("decided"),
        F.count_if(decided & (F.signum("lead") == F.signum("margin"))).alias("better_side_won"),
        F.when(varies, F.corr("lead", "margin")).alias("correlation"))
    kpis = events.sparkSession.createDataFrame([(pct,) for pct, _, _ in PCT_COLUMNS], "kpi string")
    return kpis.join(found, "kpi", "left").select("kpi", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("matches", "decided", "better_side_won")], "correlation")


KPI_RESULT_LINK_SQL = f"""
WITH m AS (SELECT match_id, min(home_team_id) AS home, min(away_team_id) AS away, min(home_score)::INT - min(away_score) AS margin FROM matches
  GROUP BY match_id HAVING count(DISTINCT (home_team_id, away_team_id, home_score, away_score)) = 1),
k AS ({" UNION ALL ".join(f"SELECT match_id, team_id, '{kpi}' AS kpi, count_if({win}) / count(*) AS rate FROM match_events WHERE {tried} GROUP BY ALL"
                          for kpi, (tried, win) in _ATTEMPT_SQL.items())}),
l AS (SELECT h.kpi, h.rate - a.rate AS lead, margin FROM m JOIN k h ON h.match_id = m.match_id AND h.team_id = home
      JOIN k a ON a.match_id = m.match_id AND a.team_id = away AND a.kpi = h.kpi)
SELECT kpi, count(lead) AS matches, count_if(lead <> 0 AND margin <> 0) AS decided,
  count_if(lead <> 0 AND margin <> 0 AND sign(lead) = sign(margin)) AS better_side_won,
  CASE WHEN count(DISTINCT lead) > 1 AND count(DISTINCT margin) > 1 THEN corr(lead, margin) END AS correlation
FROM (VALUES {', '.join(f"('{kpi}')" for kpi in _ATTEMPT_SQL)}) names(kpi) LEFT JOIN l USING (kpi) GROUP BY kpi
"""
