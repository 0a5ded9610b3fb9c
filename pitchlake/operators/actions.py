"""What actions lead to: sequences that teams repeat, and the worth of every player's actions.

Both read possession phases of the cleaned log. A phase lies within one run of one match, so windows over
phases stay small however often a match was sent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pitchlake.operators.cleaning import CLEAN_EVENT_LOG_SQL, clean_event_log
from pitchlake.operators.phases import PHASE_ORDER, POSSESSION_PHASES_SQL, possession_phases
from pitchlake.session import checkpoint_root

ACTIONS = ["carry", "pass", "ruck", "offload", "tackle", "kick", "lineout", "scrum"]
LENGTHS = range(2, 6)  # events of a pattern
MIN_USES = 10


def _in_phase() -> WindowSpec:
    return Window.partitionBy("match_id", "derived_phase").orderBy(*PHASE_ORDER)


def _wins_gain_line() -> Column:
    return F.coalesce((F.col("event_type") == "carry") & (F.col("gain_line") == 1), F.lit(False))


def attack_patterns(events: DataFrame, min_uses: int = MIN_USES) -> DataFrame:
    """Sequences of 2 to 5 actions that a team used ``min_uses`` times or more within its phases.

    ``lift`` compares the sequence's share of the team's sequences of that length with its share of all
    teams' sequences. Sequences with any other event type don't count. An empty log gives no rows.
    """
    action = F.struct("event_type", _wins_gain_line().alias("won"), F.coalesce(F.col("outcome") == "turnover", F.lit(False)).alias("lost"))
    ahead = F.collect_list(action).over(_in_phase().rowsBetween(0, LENGTHS[-1] - 1))
    runs = possession_phases(clean_event_log(events)).select("team_id", ahead.alias("ahead"))
    uses = runs.select("team_id", "ahead", F.explode(F.array(*map(F.lit, LENGTHS))).alias("length")).where("length <= size(ahead)")
    uses = uses.select("team_id", "length", F.slice("ahead", F.lit(1), F.col("length")).alias("run"))
    uses = uses.where(F.forall("run", lambda x: F.coalesce(x["event_type"].isin(ACTIONS), F.lit(False))))
    counted = uses.groupBy("team_id", F.array_join("run.event_type", ">").alias("pattern"), "length").agg(
        F.count(F.lit(1)).alias("uses"),
        F.count_if(F.exists("run", lambda x: x["won"])).alias("gain_line_wins"),
        F.count_if(F.element_at("run", -1)["lost"]).alias("turnovers"))
    # All totals come from these counts, which are stored so that the log is read and shuffled only once.
    checkpoint_root(events.sparkSession)
    counted = counted.checkpoint()
    # Sums are added up before rows move, so a team or length with very many patterns doesn't meet in one task.
    found = counted.where(F.col("uses") >= min_uses)
    for total, keys in (("of_team", ["team_id", "length"]), ("of_pattern", ["pattern"]), ("of_length", ["length"])):
        found = found.join(counted.groupBy(*keys).agg(F.sum("uses").alias(total)), keys)
    return found.select(
        "team_id", "pattern", "length", "uses", "gain_line_wins", "turnovers",
        (F.col("uses") / F.col("of_team") / (F.col("of_pattern") / F.col("of_length"))).alias("lift"))


def player_action_value(events: DataFrame) -> DataFrame:
    """How far each player's actions raise the gain-line wins to expect from the possession.

    An action is worth its own win, plus the wins to expect after it, minus those to expect before it. What
    to expect is the mean over all actions of the same type and outcome after which the phase went on, or
    over all phases at their start; nothing at the end of one. All values add up to 0.
    """
    win = _wins_gain_line().cast("int")
    kind = F.array("event_type", "outcome")
    to_come = F.sum(win).over(_in_phase().rowsBetween(Window.currentRow, Window.unboundedFollowing))
    actions = possession_phases(clean_event_log(events)).select(
        "player_id", win.alias("win"), to_come.alias("to_come"),
        F.coalesce(F.lag(kind).over(_in_phase()), F.array().cast("array<string>")).alias("before"),
        F.when(F.lead(F.lit(1)).over(_in_phase()).isNotNull(), kind).alias("after"))
    outlook = actions.groupBy("before").agg(F.avg("to_come").alias("wins"))
    # One row for each player and kind of step, so that only these meet the few outlooks.
    steps = actions.groupBy("player_id", "before", "after").agg(F.count(F.lit(1)).alias("n"), F.sum("win").alias("won"))
    start = outlook.select(F.col("before").alias("_before"), F.col("wins").alias("wins_before"))
    end = outlook.select(F.col("before").alias("_after"), F.col("wins").alias("wins_after"))
    valued = steps.join(start, F.col("before") == F.col("_before")).join(end, F.col("after") == F.col("_after"), "left")
    value = F.sum(F.col("won") + F.col("n") * (F.coalesce("wins_after", F.lit(0.0)) - F.col("wins_before")))
    return valued.groupBy("player_id").agg(F.sum("n").alias("events"), value.alias("value")).select(
        "player_id", "events", "value", (100 * F.col("value") / F.col("events")).alias("value_per_100"))


_PLACED_SQL = f"""
clean AS ({CLEAN_EVENT_LOG_SQL}),
phased AS ({POSSESSION_PHASES_SQL.replace('match_events', 'clean')}),
placed AS (SELECT *, row_number() OVER (PARTITION BY match_id, derived_phase ORDER BY {', '.join(PHASE_ORDER)}) AS place,
  count(*) OVER (PARTITION BY match_id, derived_phase) AS size, CAST(event_type = 'carry' AND gain_line = 1 AS INT) AS win FROM phased)
"""

ATTACK_PATTERNS_SQL = f"""
WITH {_PLACED_SQL},
uses AS (SELECT a.team_id, string_agg(b.event_type, '>' ORDER BY b.place) AS pattern, CAST(n AS INT) AS length,
    max(b.win) AS won, arg_max(b.outcome, b.place) AS result
  FROM placed a JOIN range({LENGTHS[0]}, {LENGTHS[-1] + 1}) r(n) ON a.place + n - 1 <= a.size
  JOIN placed b ON b.match_id = a.match_id AND b.derived_phase = a.derived_phase AND b.place BETWEEN a.place AND a.place + n - 1
  GROUP BY a.match_id, a.derived_phase, a.place, a.team_id, n
  HAVING bool_and(b.event_type IN ({', '.join(f"'{a}'" for a in ACTIONS)}))),
teams AS (SELECT team_id, length, count(*) AS n FROM uses GROUP BY ALL),
patterns AS (SELECT pattern, count(*) AS n FROM uses GROUP BY ALL),
lengths AS (SELECT length, count(*) AS n FROM uses GROUP BY ALL)
SELECT team_id, pattern, length, count(*) AS uses, count_if(won = 1) AS gain_line_wins, count_if(result = 'turnover') AS turnovers,
  count(*) / any_value(t.n) / (any_value(p.n) / any_value(l.n)) AS lift
FROM uses JOIN teams t USING (team_id, length) JOIN patterns p USING (pattern) JOIN lengths l USING (length)
GROUP BY team_id, pattern, length HAVING count(*) >= {MIN_USES}
"""

PLAYER_ACTION_VALUE_SQL = f"""
WITH {_PLACED_SQL},
rest AS (SELECT a.match_id, a.derived_phase, a.place, coalesce(sum(b.win), 0) AS wins FROM placed a LEFT JOIN placed b
  ON b.match_id = a.match_id AND b.derived_phase = a.derived_phase AND b.place > a.place GROUP BY ALL),
kinds AS (SELECT event_type, outcome, avg(wins) AS wins FROM placed JOIN rest USING (match_id, derived_phase, place)
  WHERE place < size GROUP BY ALL),
after_each AS (SELECT p.*, CASE WHEN place = size THEN 0 ELSE k.wins END AS outlook FROM placed p LEFT JOIN kinds k USING (event_type, outcome)),
valued AS (SELECT e.player_id, e.win + e.outlook - coalesce(b.outlook, (SELECT sum(win) / count_if(place = 1) FROM placed)) AS value
  FROM after_each e LEFT JOIN after_each b ON b.match_id = e.match_id AND b.derived_phase = e.derived_phase AND b.place = e.place - 1)
SELECT player_id, count(*) AS events, sum(value) AS value, 100 * sum(value) / count(*) AS value_per_100 FROM valued GROUP BY player_id
"""
