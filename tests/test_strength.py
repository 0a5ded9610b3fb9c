"""Regressions and neighbour search against direct solutions in numpy."""

from __future__ import annotations

import numpy as np
import pytest

from pitchlake.operators import similar, strength
from pitchlake.operators.cleaning import clean_roster
from pitchlake.operators.least_squares import least_squares
from pitchlake.plans import ratings as jobs
from pitchlake.sources.tables import read_events, read_matches, read_players
from tests.conftest import duck_for


def solved(rows, targets, weights, penalties):
    matrix = np.array(rows, float)
    return np.linalg.solve(matrix.T * weights @ matrix + np.diag(penalties), matrix.T * weights @ np.array(targets, float))


def test_solver_equals_direct_solution(spark):
    rng = np.random.default_rng(4)
    matrix = np.where(rng.random((40, 9)) < 0.4, rng.normal(size=(40, 9)), 0) + np.eye(40, 9)
    targets, weights, penalties = rng.normal(size=40), rng.random(40) * 50, np.array([0.0, *range(8)])
    entries = [(i, j, float(x)) for (i, j), x in np.ndenumerate(matrix) if x]
    found = least_squares(spark.createDataFrame(entries, "equation int, unknown int, factor double"),
                          spark.createDataFrame([(k, float(t), float(w)) for k, (t, w) in enumerate(zip(targets, weights))], "equation int, target double, weight double"),
                          spark.createDataFrame([(k, float(p)) for k, p in enumerate(penalties)], "unknown int, penalty double"))
    assert [r.value for r in found.orderBy("unknown").collect()] == pytest.approx(solved(matrix, targets, weights, penalties), abs=1e-8)


AGREED = """SELECT match_id, min(home_team_id) h, min(away_team_id) a, min(home_score)::INT - min(away_score) AS margin FROM matches
  GROUP BY match_id HAVING count(DISTINCT (home_team_id, away_team_id{more})) = 1 AND min(home_team_id) <> min(away_team_id)"""


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_gain_line_equals_direct_solution(spark, data_root, folder):
    con = duck_for(f"{data_root}/{folder}")
    pairs = con.sql(f"""WITH m AS ({AGREED.format(more='')}), s AS (SELECT match_id, h t, a o FROM m UNION ALL SELECT match_id, a, h FROM m)
      SELECT t, o, count(*) n, count_if(gain_line = 1) w FROM match_events e JOIN s ON s.match_id = e.match_id AND team_id = t
      WHERE event_type = 'carry' AND gain_line IN (-1, 0, 1) GROUP BY ALL""").fetchall()
    teams = sorted({t for t, *_ in pairs} | {o for _, o, *_ in pairs})
    place, size = {t: k for k, t in enumerate(teams)}, len(teams)
    mean = sum(p[3] for p in pairs) / sum(p[2] for p in pairs)
    rows = np.zeros((len(pairs), 2 * size))
    for k, (t, o, _, _) in enumerate(pairs):
        rows[k, place[t]], rows[k, size + place[o]] = 1, -1
    x = solved(rows, [w / n - mean for *_, n, w in pairs], np.array([p[2] for p in pairs]), np.full(2 * size, 200.0))
    found = {r.team_id: r for r in jobs.run_opponent_adjusted_gain_line(spark, f"{data_root}/{folder}").collect()}
    assert sorted(found) == teams
    for t in teams:
        n, w = (sum(p[c] for p in pairs if p[0] == t) for c in (2, 3))
        assert found[t].carries == n and found[t].raw_pct == (pytest.approx(100 * w / n) if n else None)
        assert found[t].attack_pct == pytest.approx(100 * (mean + x[place[t]]), abs=1e-7)
        assert found[t].defence_pct == pytest.approx(100 * (mean - x[size + place[t]]), abs=1e-7)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_impact_equals_direct_solution(spark, data_root, folder):
    con = duck_for(f"{data_root}/{folder}")
    parts = con.sql(f"""WITH m AS ({AGREED.format(more=', home_score, away_score')}),
      s AS (SELECT match_id, player_id, margin, CASE team_id WHEN h THEN 1 ELSE -1 END side, count(*) n FROM match_events JOIN m USING (match_id)
            WHERE team_id IN (h, a) GROUP BY ALL),
      p AS (SELECT *, 15.0::DOUBLE * side * n / sum(n) OVER (PARTITION BY match_id, side) part FROM s)
      SELECT match_id, player_id, margin, sum(part) FROM p WHERE match_id IN (SELECT match_id FROM s GROUP BY 1 HAVING count(DISTINCT side) = 2) GROUP BY ALL""").fetchall()
    players, games = sorted({p[1] for p in parts}), {m: k for k, m in enumerate(sorted({p[0] for p in parts}))}
    rows, margins = np.zeros((len(games), len(players) + 1)), np.zeros(len(games))
    place = {p: k for k, p in enumerate(players)}
    rows[:, -1] = 1
    for m, p, margin, part in parts:
        rows[games[m], place[p]], margins[games[m]] = part, margin
    x = solved(rows, margins, np.ones(len(games)), np.array([100.0] * len(players) + [0]))
    found = {r.player_id: r for r in jobs.run_player_impact(spark, f"{data_root}/{folder}").collect()}
    assert sorted(found) == players
    assert all(found[p].impact == pytest.approx(x[place[p]], abs=1e-6) and found[p].matches == sum(q[1] == p for q in parts) for p in players)


@pytest.mark.parametrize("pivots, block", [(64, 1000), (5, 7)])
def test_neighbours_equal_full_comparison(spark, sf001, pivots, block):
    events, players = read_events(spark, sf001), read_players(spark, sf001)
    profiles = {r.player_id: np.array(r.profile) for r in similar.player_profiles(events, 20).collect()}
    position = {r.player_id: r.position for r in clean_roster(players, events).collect() if r.player_id in profiles}
    found = {}
    for r in similar.similar_players(events, players, 20, pivots, block).collect():
        found.setdefault(r.player_id, {})[r.rank] = r
    for p, its in position.items():
        true = sorted((min(float(profiles[p] @ profiles[q]), 1.0) for q, other in position.items() if other == its and q != p), reverse=True)[:5]
        rows = found.get(p, {})
        assert sorted(rows) == list(range(1, len(true) + 1)) and len({r.similar_player_id for r in rows.values()}) == len(true)
        for k, t in enumerate(true, 1):
            r = rows[k]
            assert position[r.similar_player_id] == its and r.similar_player_id != p
            assert r.similarity >= 0.999 * t - 1e-12 and r.similarity == pytest.approx(float(profiles[p] @ profiles[r.similar_player_id]))
