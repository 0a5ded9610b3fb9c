"""Attack patterns and action values against DuckDB, and by hand on small logs."""

from __future__ import annotations

import os

import pytest

from pitchlake.operators import actions
from pitchlake.plans import ratings as jobs
from tests.builders import event, events_df
from tests.conftest import duck_for
from tests.helpers import assert_same_rows

CASES = [(jobs.run_attack_patterns, actions.ATTACK_PATTERNS_SQL), (jobs.run_player_action_value, actions.PLAYER_ACTION_VALUE_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=["attack_patterns", "player_action_value"])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equals_sql(spark, data_root, folder, job, sql):
    tables_dir = f"{data_root}/{folder}"
    if not os.path.exists(f"{tables_dir}/match_events.parquet"):
        pytest.skip(f"no tables in {tables_dir}")
    assert_same_rows(job(spark, tables_dir), duck_for(tables_dir), sql)


def log(spark, *phases):
    """One match; each phase is a team and its events' type, gain line, outcome and player."""
    rows = [(team, *what) for team, events in phases for what in events]
    return events_df(spark, [event(event_id=k, seconds=2 * k, team_id=team, event_type=kind, gain_line=gain, outcome=outcome, player_id=player)
                             for k, (team, kind, gain, outcome, player) in enumerate(rows, 1)])


def test_patterns_stay_within_a_phase_and_known_actions(spark):
    events = log(spark, (5, [("ruck", 0, "success", 1), ("carry", 1, "success", 1), ("pass", 0, "turnover", 2)]),
                 (6, [("ruck", 0, "success", 3), ("carry", -1, "success", 3), ("Carry", 1, "success", 3), ("kick", 0, "success", 3)]))
    found = {(r.team_id, r.pattern): (r.length, r.uses, r.gain_line_wins, r.turnovers, r.lift) for r in actions.attack_patterns(events, 1).collect()}
    assert found == {(5, "ruck>carry"): (2, 1, 1, 0, 0.75), (5, "carry>pass"): (2, 1, 1, 1, 1.5), (5, "ruck>carry>pass"): (3, 1, 1, 1, 1.0),
                     (6, "ruck>carry"): (2, 1, 0, 0, 1.5)}
    assert actions.attack_patterns(events).count() == 0 and actions.attack_patterns(events.limit(0), 1).count() == 0


def test_values_by_hand_and_in_all(spark):
    # A pass is followed by one win in the first phase and by none in the second; phases have half a win at their start.
    events = log(spark, (5, [("pass", 0, "success", 1), ("carry", 1, "success", 2)]), (6, [("pass", 0, "success", 3), ("carry", 0, "success", 3)]))
    found = {r.player_id: (r.events, r.value, r.value_per_100) for r in actions.player_action_value(events).collect()}
    assert found == {1: (1, 0.0, 0.0), 2: (1, 0.5, 50.0), 3: (2, -0.5, -25.0)}
    assert actions.player_action_value(events.limit(0)).count() == 0
