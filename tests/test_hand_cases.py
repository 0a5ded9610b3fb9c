"""Hand-worked cases of the zone, KPI, report, phase, series and alert rules."""

from __future__ import annotations

import datetime as dt

import pytest

from pitchlake.functions.zones import absolute_zone, field_zone
from pitchlake.operators import alerts, marts, phases, reports, timeseries
from tests.builders import S0, event, events_df, player, players_df, samples_df


def test_zone_truth_table(spark):
    xs = [32.9, 33.0, 66.9, 67.0, 67.1]
    rows = [(t, x) for t in (1, 2, 3, 0) for x in xs]
    df = spark.createDataFrame(rows, "team_id int, x float")
    got = {(r.team_id, round(r.x, 1)): (r.z, r.a) for r in df.select(
        "team_id", "x", field_zone("team_id", "x").alias("z"), absolute_zone("x").alias("a")).collect()}
    assert [got[(1, x)][0] for x in xs] == ["own_22", "midfield", "midfield", "opp_22", "opp_22"]
    assert [got[(2, x)][0] for x in xs] == ["opp_22", "midfield", "midfield", "midfield", "own_22"]
    assert all(got[(t, x)][0] == "midfield" for t in (3, 0) for x in xs)
    assert all(got[(1, x)][0] == got[(1, x)][1] for x in xs)


def test_zone_compares_as_float(spark):
    df = spark.createDataFrame([(1, 32.9999999)], "team_id int, x double")
    assert df.select(field_zone("team_id", "x")).first()[0] == "midfield"


def _metrics(spark, evs, roster=None):
    roster = roster or [player()]
    return marts.player_match_metrics(events_df(spark, evs), players_df(spark, roster))


def test_kpi_worked_examples(spark):
    carries = ([event(event_id=i, event_type="carry", gain_line=1) for i in range(6)]
               + [event(event_id=10 + i, event_type="carry", gain_line=0) for i in range(2)]
               + [event(event_id=20 + i, event_type="carry", gain_line=-1) for i in range(2)])
    tackles = ([event(event_id=100 + i, event_type="tackle", outcome="success") for i in range(42)]
               + [event(event_id=200 + i, event_type="tackle", outcome="fail") for i in range(8)])
    offloads = ([event(event_id=300 + i, event_type="offload", outcome="success") for i in range(9)]
                + [event(event_id=400 + i, event_type="offload", outcome="turnover") for i in range(3)])
    row = _metrics(spark, carries + tackles + offloads).first()
    assert (row.carry_attempts, row.gain_line_wins, row.gain_line_success_pct) == (10, 6, 60.0)
    assert (row.tackle_attempts, row.tackle_successes, row.tackle_completion_pct) == (50, 42, 84.0)
    assert (row.offload_attempts, row.offload_successes, row.offload_success_pct) == (12, 9, 75.0)
    assert row.team_name == "Стрела"


def test_kpi_edge_rules(spark):
    evs = [event(event_id=1, event_type="carry", gain_line=1, outcome="fail"),
           event(event_id=2, event_type="carry", gain_line=2),
           event(event_id=3, event_type="pass", player_id=102),
           event(event_id=4, event_type="offload", outcome="success"),
           event(event_id=5, event_type="offload", outcome=""),
           event(event_id=6, event_type="Carry", gain_line=1)]
    rows = {r.player_id: r for r in _metrics(spark, evs, [player(), player(102, "Only Passes", 7)]).collect()}
    assert (rows[101].carry_attempts, rows[101].gain_line_success_pct) == (1, 100.0)
    assert (rows[101].offload_attempts, rows[101].offload_success_pct) == (2, 50.0)
    passer = rows[102]
    assert passer.team_name == "Команда 7"
    assert (passer.carry_attempts, passer.offload_attempts, passer.tackle_attempts) == (0, 0, 0)
    assert passer.gain_line_success_pct == 0.0
    assert reports.active_players(_metrics(spark, evs, [player(), player(102, "Only Passes", 7)])).count() == 1


@pytest.mark.parametrize("succ,att,pct", [(1, 3, 33.33), (2, 3, 66.67), (1, 32, 3.12), (3, 32, 9.38)])
def test_rounding_half_even(spark, succ, att, pct):
    evs = ([event(event_id=i, event_type="tackle", outcome="success") for i in range(succ)]
           + [event(event_id=100 + i, event_type="tackle", outcome="fail") for i in range(att - succ)])
    assert _metrics(spark, evs).first().tackle_completion_pct == pct


def test_unknown_player_vanishes_and_repeated_roster_doubles(spark):
    evs = [event(event_id=1, event_type="tackle"), event(event_id=2, player_id=999, event_type="tackle")]
    rows = _metrics(spark, evs, [player(), player()]).collect()
    assert len(rows) == 1 and rows[0].tackle_attempts == 2


def test_zone_mart_uses_event_team_and_roster_label(spark):
    evs = [event(team_id=2, x=10.0, zone="midfield")]
    z = marts.player_zone_activity(events_df(spark, evs), players_df(spark, [player(team_id=1)])).first()
    assert (z.team_id, z.team_name, z.field_zone, z.events_count) == (1, "Стрела", "opp_22", 1)


def test_chart_mean_is_mean_of_rounded_percentages(spark):
    evs = ([event(match_id=1, event_id=1, event_type="carry", gain_line=1)]
           + [event(match_id=2, event_id=i, event_type="carry", gain_line=1 if i == 0 else 0) for i in range(4)]
           + [event(match_id=3, event_id=1, event_type="pass")])
    chart = reports.gain_line_chart(_metrics(spark, evs)).first()
    assert chart.avg_gain_line_pct == pytest.approx(41.666667, abs=1e-6)


def test_namesakes_merge_in_charts(spark):
    evs = [event(player_id=101, event_type="tackle"), event(player_id=102, event_type="tackle")]
    m = _metrics(spark, evs, [player(101, "Same Name"), player(102, "Same Name")])
    assert m.count() == 2
    assert reports.offload_tackle_chart(m).count() == 1


def test_top_k_ties_break_by_key(spark):
    evs = [event(match_id=1, player_id=100 + i, event_type="carry", gain_line=1) for i in range(11)]
    roster = [player(100 + i, f"P{i:02d}") for i in range(11)]
    top = reports.top_gain_line_players(_metrics(spark, evs, roster)).collect()
    assert [r.player_name for r in top] == [f"P{i:02d}" for i in range(10)]


@pytest.mark.parametrize("cells,expected", [([2, 4, 10], [0.0, 0.25, 1.0]), ([5, 5], [0.0, 0.0])])
def test_heatmap_normalisation(spark, cells, expected):
    df = spark.createDataFrame([(f"p{i}", "midfield", c) for i, c in enumerate(cells)],
                               "player_name string, field_zone string, events bigint")
    got = sorted(r.intensity for r in reports.heatmap_normalized(df).collect())
    assert got == expected


def test_team_filter(spark):
    evs = [event(player_id=101), event(player_id=102)]
    m = _metrics(spark, evs, [player(101, team_id=1), player(102, team_id=100)])
    assert reports.team_filter(m, ["Стрела"]).count() == 1
    assert reports.team_filter(m, []).count() == 2
    assert reports.team_filter(m, ["стрела"]).count() == 0


def test_team_labels_are_parameters(spark):
    from pitchlake.operators.quality import team_labels
    evs = events_df(spark, [event(team_id=0), event(team_id=2)])
    roster = players_df(spark, [player(team_id=1)])
    matches = spark.createDataFrame([], "match_id bigint, home_team_id int, away_team_id int")
    default = {r.team_id: r.team_name for r in team_labels(roster, evs, matches).collect()}
    assert default == {0: "Команда 0", 1: "Стрела", 2: "Ак Барс"}
    custom = {r.team_id: r.team_name for r in team_labels(roster, evs, matches, {2: "Away"}).collect()}
    assert custom == {0: "Команда 0", 1: "Команда 1", 2: "Away"}


def test_empty_log(spark):
    empty = events_df(spark, [])
    assert reports.event_count(empty).collect()[0].value == 0
    assert marts.player_match_metrics(empty, players_df(spark, [player()])).count() == 0


def test_phases_rise_on_team_change(spark):
    teams = [1, 1, 2, 2, 2, 1]
    evs = [event(event_id=i + 1, team_id=t, seconds=2 * i) for i, t in enumerate(teams)]
    evs.append(evs[2])  # an exact repeat stays in its phase
    got = sorted((r.event_id, r.derived_phase) for r in phases.possession_phases(events_df(spark, evs)).collect())
    assert [p for _, p in got] == [1, 1, 2, 2, 2, 2, 3]


def test_phase_territory_follows_direction_of_play(spark):
    evs = [event(event_id=1, team_id=1, x=20.0, seconds=0), event(event_id=2, team_id=1, x=50.0, seconds=2),
           event(event_id=3, team_id=2, x=60.0, seconds=4), event(event_id=4, team_id=2, x=40.0, seconds=6),
           event(event_id=5, team_id=3, x=40.0, seconds=8)]
    rows = {r.derived_phase: r for r in phases.phase_territory(events_df(spark, evs)).collect()}
    assert (rows[1].metres_gained, rows[1].start_zone, rows[1].end_zone) == (30.0, "own_22", "midfield")
    assert (rows[2].metres_gained, rows[2].events) == (20.0, 2)
    assert rows[3].metres_gained is None and rows[3].start_zone == "midfield"


def test_zone_shares_add_up_to_one(spark):
    evs = [event(event_id=1, x=10.0), event(event_id=2, x=10.0), event(event_id=3, x=80.0)]
    zones = marts.player_zone_activity(events_df(spark, evs), players_df(spark, [player()]))
    shares = {r.field_zone: r.share for r in reports.player_zone_share(zones).collect()}
    assert shares == {"own_22": 2 / 3, "opp_22": 1 / 3}


# -- metric series and alerts (evaluations every 30 s from S0) ---------------

def _secs(ts):
    return (ts.replace(tzinfo=None) - S0.replace(tzinfo=None)).total_seconds()


def _eval_times(rows):
    return [_secs(r.ts) for r in rows]


def test_gauge_value_lasts_five_minutes(spark):
    s = samples_df(spark, [("g", "db", "a", 0, 1.0)])
    out = timeseries.metric_series(s, ["g"], S0, S0 + dt.timedelta(seconds=600), step=30).orderBy("ts").collect()
    assert _eval_times(out) == [30.0 * i for i in range(11)]


@pytest.mark.parametrize("times,values,expected", [
    ([5, 20, 35, 50], [100, 115, 130, 145], 60.0),
    ([5, 20, 35, 50], [100, 115, 5, 20], 46.666667),
    ([5, 20, 35, 50], [1, 16, 31, 46], 56.0),
    ([35, 50], [100, 115], 32.5),
    ([0, 60], [100, 160], 60.0),
])
def test_counter_increase_cases(spark, times, values, expected):
    s = samples_df(spark, [("c", "db", "a", t, float(v)) for t, v in zip(times, values)])
    t = S0 + dt.timedelta(seconds=60)
    inc = timeseries.counter_increase(s, ["c"], t, t, window=60, step=15).collect()
    rate = timeseries.counter_rate(s, ["c"], t, t, window=60, step=15).collect()
    assert inc[0].value == pytest.approx(expected, abs=1e-6)
    assert rate[0].value == pytest.approx(expected / 60, abs=1e-6)


def test_counter_needs_two_samples(spark):
    s = samples_df(spark, [("c", "db", "a", 50, 100.0)])
    t = S0 + dt.timedelta(seconds=60)
    assert timeseries.counter_increase(s, ["c"], t, t, window=60).count() == 0


def test_counter_repeats_count_once(spark):
    rows = [("c", "db", "a", t, float(v)) for t, v in zip([5, 20, 35, 50], [100, 115, 130, 145])]
    s = samples_df(spark, rows + rows[1:3])
    t = S0 + dt.timedelta(seconds=60)
    assert timeseries.counter_increase(s, ["c"], t, t, window=60).first().value == pytest.approx(60.0)


def _states(spark, rule, rows, seconds):
    s = samples_df(spark, rows)
    out = alerts.evaluate_rules(s, [rule], S0, S0 + dt.timedelta(seconds=seconds)).orderBy("ts").collect()
    return [r.state for r in out], out


def test_target_down_hold(spark):
    ups = [1, 0, 0, 0, 1, 0]
    rows = [("up", "clickhouse", "n1", 30 * i, float(v)) for i, v in enumerate(ups)]
    states, out = _states(spark, alerts.TARGET_DOWN, rows, 150)
    assert states == ["inactive", "pending", "pending", "firing", "inactive", "pending"]
    assert _secs(out[3].active_since) == 30.0


def test_memory_threshold_is_strict_and_held(spark):
    metric = "ClickHouseMetrics_MemoryTracking"
    at = [(metric, "clickhouse", "n1", 30 * i, 1.5e9) for i in range(12)]
    states, _ = _states(spark, alerts.HIGH_MEMORY, at, 330)
    assert set(states) == {"inactive"}
    high = [(metric, "clickhouse", "n1", 30 * i, 1.6e9) for i in range(12)]
    states, out = _states(spark, alerts.HIGH_MEMORY, high, 330)
    assert states[:10] == ["pending"] * 10 and states[10:] == ["firing"] * 2


def test_missing_evaluation_resets_run(spark):
    metric = "ClickHouseMetrics_MemoryTracking"
    rows = [(metric, "clickhouse", "n1", 0, 1.6e9), (metric, "clickhouse", "n1", 600, 1.6e9)]
    states, out = _states(spark, alerts.HIGH_MEMORY, rows, 660)
    after_gap = [r for r in out if _secs(r.ts) >= 600]
    assert after_gap and all(_secs(r.active_since) == 600.0 for r in after_gap)


def test_failed_queries_fire_at_once(spark):
    metric = "ClickHouseProfileEvents_FailedQuery"
    rows = [(metric, "clickhouse", "n1", 0, 0.0), (metric, "clickhouse", "n1", 15, 1.0)]
    states, out = _states(spark, alerts.FAILED_QUERIES, rows, 60)
    assert states[0] == "firing" and _secs(out[0].ts) == 30.0
