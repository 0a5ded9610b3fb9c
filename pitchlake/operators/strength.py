"""Fair comparisons: teams that met different opponents, players who had different team-mates.

Both are ridge regressions over tables of counts; see ``least_squares``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.functions.kpis import kpi_conditions
from pitchlake.operators.least_squares import least_squares
from pitchlake.operators.ratings import agreed_matches

#: How strongly team values are drawn to the average: as if each team had as many average carries more.
TEAM_PENALTY = 200.0
#: The same for players, in squared parts of a match.
PLAYER_PENALTY = 100.0
#: Players on a side; a player's part in a match is this times their share of the side's events.
SIDE = 15
#: The unknown that stands for playing at home, beside those of players.
HOME = "home"


def opponent_adjusted_gain_line(events: DataFrame, matches: DataFrame, penalty: float = TEAM_PENALTY) -> DataFrame:
    """Gain-line success of every team in attack and defence, allowing for the strength of its opponents.

    A team's success against an opponent is taken as the average plus its own attack value minus the
    opponent's defence value. Carries are counted per match and team before anything is joined, and then
    pooled per pair of teams.
    """
    known = agreed_matches(matches, "home_team_id", "away_team_id").where("home_team_id <> away_team_id")
    sides = known.select("match_id", F.inline(F.array(*[F.struct(F.col(a).alias("team_id"), F.col(b).alias("opponent")) for a, b in (
        ("home_team_id", "away_team_id"), ("away_team_id", "home_team_id"))])))
    tried = kpi_conditions()
    counts = events.where(tried["carry_attempts"]).groupBy("match_id", "team_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(tried["gain_line_wins"]).alias("w"))
    pairs = counts.join(sides, ["match_id", "team_id"]).groupBy("team_id", "opponent").agg(F.sum("n").alias("n"), F.sum("w").alias("w"))
    pairs = pairs.withColumn("equation", F.struct("team_id", "opponent")).checkpoint()
    mean = pairs.agg(F.sum("w") / F.sum("n")).first()[0]
    mean = F.lit(None).cast("double") if mean is None else F.lit(mean)
    part = lambda side, team: F.struct(F.lit(side).alias("side"), F.col(team).alias("team"))
    entries = pairs.select("equation", F.inline(F.array(
        F.struct(part("attack", "team_id").alias("unknown"), F.lit(1.0).alias("factor")),
        F.struct(part("defence", "opponent").alias("unknown"), F.lit(-1.0).alias("factor")))))
    targets = pairs.select("equation", (F.col("w") / F.col("n") - mean).alias("target"), F.col("n").cast("double").alias("weight"))
    penalties = entries.select("unknown").distinct().withColumn("penalty", F.lit(penalty))
    found = least_squares(entries, targets, penalties)
    value = lambda side: F.coalesce(F.sum(F.when(F.col("unknown.side") == side, F.col("value"))), F.lit(0.0))
    values = found.groupBy(F.col("unknown.team").alias("team_id")).agg(value("attack").alias("a"), value("defence").alias("d"))
    raw = pairs.groupBy("team_id").agg(F.sum("n").alias("n"), F.sum("w").alias("w"))
    return values.join(raw, "team_id", "left").select(
        "team_id", F.coalesce("n", F.lit(0)).alias("carries"), (F.lit(100.0) * F.col("w") / F.col("n")).alias("raw_pct"),
        (F.lit(100.0) * (mean + F.col("a"))).alias("attack_pct"), (F.lit(100.0) * (mean - F.col("d"))).alias("defence_pct"))


def player_impact(events: DataFrame, matches: DataFrame, penalty: float = PLAYER_PENALTY) -> DataFrame:
    """What each player adds to the score margin of the matches that they take part in.

    A player's part in a match is their share of their side's events; parts of the home side count for the
    home team's lead and parts of the away side against it. One home advantage for all matches is taken out.
    """
    known = agreed_matches(matches, "home_team_id", "away_team_id", "home_score", "away_score").where("home_team_id <> away_team_id")
    counts = events.groupBy("match_id", "team_id", "player_id").agg(F.count(F.lit(1)).alias("n"))
    home = F.when(F.col("team_id") == F.col("home_team_id"), 1).when(F.col("team_id") == F.col("away_team_id"), -1)
    sides = counts.join(known, "match_id").withColumn("sign", home).where("sign is not null")
    totals = sides.groupBy("match_id").agg(*[F.sum(F.when(F.col("sign") == s, F.col("n"))).alias(c) for s, c in ((1, "home"), (-1, "away"))])
    totals = totals.where("home > 0 and away > 0")
    share = F.lit(float(SIDE)) * F.col("sign") * F.col("n") / F.when(F.col("sign") == 1, F.col("home")).otherwise(F.col("away"))
    parts = (sides.join(totals, "match_id").groupBy("match_id", "player_id").agg(F.sum(share).alias("factor")).checkpoint())
    played = parts.select("match_id").distinct()
    entries = parts.select(F.col("match_id").alias("equation"), F.col("player_id").cast("string").alias("unknown"), "factor").unionAll(
        played.select("match_id", F.lit(HOME), F.lit(1.0)))
    margin = (F.col("home_score").cast("int") - F.col("away_score")).cast("double")
    targets = known.select(F.col("match_id").alias("equation"), margin.alias("target"), F.lit(1.0).alias("weight"))
    penalties = entries.select("unknown").distinct().withColumn("penalty", F.when(F.col("unknown") == HOME, 0.0).otherwise(penalty))
    found = least_squares(entries, targets, penalties).where(F.col("unknown") != HOME)
    return (parts.groupBy("player_id").agg(F.count(F.lit(1)).alias("matches"))
            .join(found.select(F.col("unknown").cast("bigint").alias("player_id"), F.col("value").alias("impact")), "player_id"))
