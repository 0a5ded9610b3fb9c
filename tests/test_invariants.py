"""Laws that must hold on the real tables, whatever the data."""

from __future__ import annotations

from pyspark.sql import functions as F

from pitchlake.operators import joins, marts, phases, quality, reports
from pitchlake.sources.tables import read_events, read_players


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_successes_never_exceed_attempts(spark, sf001):
    m = marts.player_match_metrics(read_events(spark, sf001), read_players(spark, sf001))
    bad = m.where((F.col("gain_line_wins") > F.col("carry_attempts"))
                  | (F.col("offload_successes") > F.col("offload_attempts"))
                  | (F.col("tackle_successes") > F.col("tackle_attempts")))
    assert bad.count() == 0
    assert m.where((F.col("gain_line_success_pct") < 0) | (F.col("gain_line_success_pct") > 100)).count() == 0


def test_zone_totals_sum_to_joined_rows(spark, sf001):
    events, players = read_events(spark, sf001), read_players(spark, sf001)
    zones = marts.player_zone_activity(events, players)
    total = reports.zone_totals(zones).agg(F.sum("total_events")).first()[0]
    assert total == joins.events_with_players(events, players).count()


def test_unknown_and_rostered_events_add_up(spark, sf001):
    events, players = read_events(spark, sf001), read_players(spark, sf001)
    unknown = quality.unknown_player_events(events, players).agg(F.sum("events")).first()[0] or 0
    known = events.join(players.select("player_id").distinct(), "player_id", "left_semi").count()
    assert unknown + known == events.count()


def test_results_survive_repartitioning(spark, sf001):
    events, players = read_events(spark, sf001), read_players(spark, sf001)
    shuffled = events.repartition(37, "event_id")
    assert _same(marts.player_match_metrics(events, players), marts.player_match_metrics(shuffled, players))
    assert _same(phases.possession_phases(events, seconds=60), phases.possession_phases(shuffled, seconds=7200, ids=5))
