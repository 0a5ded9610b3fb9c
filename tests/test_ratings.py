"""Cleaning and ratings against DuckDB, and their laws on small tables."""

from __future__ import annotations

import os

import pytest

from pitchlake.operators import cleaning, ratings
from pitchlake.plans import ratings as jobs
from tests.builders import event, events_df, player, players_df
from tests.conftest import duck_for
from tests.helpers import assert_same_rows, bag

CASES = [
    (jobs.run_clean_event_log, cleaning.CLEAN_EVENT_LOG_SQL),
    (jobs.run_clean_roster, cleaning.CLEAN_ROSTER_SQL),
    (jobs.run_season_player_ratings, ratings.SEASON_PLAYER_RATINGS_SQL),
    (jobs.run_player_form, ratings.PLAYER_FORM_SQL),
    (jobs.run_kpi_result_link, ratings.KPI_RESULT_LINK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__.removeprefix("run_") for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equals_sql(spark, data_root, folder, job, sql):
    tables_dir = f"{data_root}/{folder}"
    if not os.path.exists(f"{tables_dir}/match_events.parquet"):
        pytest.skip(f"no tables in {tables_dir}")
    assert_same_rows(job(spark, tables_dir), duck_for(tables_dir), sql)


def test_cleaning_keeps_the_fullest_latest_run(spark):
    runs = [event(event_id=k, seconds=2 * k) for k in (1, 2, 3, 3)]            # three ids, one row sent twice
    runs += [event(event_id=k, seconds=5000 + 2 * k) for k in (1, 2, 3)]       # as many ids, later
    runs += [event(event_id=3, seconds=5006, outcome="fail")]                  # same id, other content
    runs += [event(event_id=9, seconds=0), event(match_id=2, event_id=5, seconds=1)]
    clean = cleaning.clean_event_log(events_df(spark, runs))
    assert bag(clean.collect()) == bag(runs[4:8] + runs[-1:])
    assert bag(cleaning.clean_event_log(clean).collect()) == bag(clean.collect())


def test_log_votes_for_the_roster_row(spark):
    # Made-up names; the first is written in decomposed letters.
    roster = [player(1, " José   Diaz ", 5, "Fly-half ", "x"), player(1, "Jose", 6), player(1, "Jose", 6), player(2, "Ann", 9, "coach", "staff")]
    log = [event(player_id=1, team_id=5), event(player_id=1, team_id=5), event(player_id=1, team_id=6), event(player_id=1, team_id=7)]
    rows = cleaning.clean_roster(players_df(spark, roster), events_df(spark, log)).orderBy("player_id").collect()
    assert [tuple(r) for r in rows] == [(1, "José Diaz", 5, "fly_half", "backs", 2, 3, 2), (2, "Ann", 9, "coach", "staff", 0, 1, 1)]


def test_ties_share_a_rank(spark, sf0001):
    events = [event(match_id=m, event_id=k, player_id=p, event_type="tackle", outcome="success" if k % d else "fail", seconds=2 * k)
              for m, (p, d) in enumerate([(1, 2), (2, 2), (3, 5), (4, 100)]) for k in range(10)]
    matches = spark.createDataFrame([(m, 2024) for m in range(4)] + [(0, 2023)], "match_id long, season int")
    found = ratings.season_player_ratings(events_df(spark, events), players_df(spark, [player(p) for p in (1, 2, 3, 4, 4)]), matches)
    assert {r.player_id: (r.season, r.pct, r.peers, r.position_rank) for r in found.collect()} == {
        1: (2024, 50.0, 4, 3), 2: (2024, 50.0, 4, 3), 3: (2024, 80.0, 4, 2), 4: (2024, 90.0, 4, 1)}
