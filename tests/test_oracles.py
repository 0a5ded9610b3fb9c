"""Every query with an SQL statement of its result, compared with DuckDB.

Runs at sf0.01 and on the small odd-row tables (nulls, repeats, hot keys).
"""

from __future__ import annotations

import os

import pytest

from pitchlake.operators import joins, marts, phases, quality, reports
from pitchlake.plans import marts as jobs
from pitchlake.plans import monitoring as mon
from tests.conftest import duck_for
from tests.helpers import assert_same_rows

CASES = [
    (jobs.run_player_match_metrics, marts.PLAYER_MATCH_METRICS_SQL),
    (jobs.run_player_zone_activity, marts.PLAYER_ZONE_ACTIVITY_SQL),
    (jobs.run_events_with_players, joins.EVENTS_WITH_PLAYERS_SQL),
    (jobs.run_events_with_matches, joins.EVENTS_WITH_MATCHES_SQL),
    (jobs.run_player_action_counts, marts.PLAYER_ACTION_COUNTS_SQL),
    (jobs.run_gain_line_success, marts.GAIN_LINE_SUCCESS_SQL),
    (jobs.run_offload_success, marts.OFFLOAD_SUCCESS_SQL),
    (jobs.run_tackle_completion, marts.TACKLE_COMPLETION_SQL),
    (jobs.run_recompute_field_zones, marts.RECOMPUTE_FIELD_ZONES_SQL),
    (jobs.run_absolute_zones, marts.ABSOLUTE_ZONES_SQL),
    (jobs.run_team_labels, quality.TEAM_LABELS_SQL),
    (jobs.run_team_match_kpis, marts.TEAM_MATCH_KPIS_SQL),
    (jobs.run_player_pooled_kpis, marts.PLAYER_POOLED_KPIS_SQL),
    (jobs.run_season_player_metrics, marts.SEASON_PLAYER_METRICS_SQL),
    (jobs.run_top_gain_line_players, reports.TOP_GAIN_LINE_PLAYERS_SQL),
    (jobs.run_active_players, reports.ACTIVE_PLAYERS_SQL),
    (jobs.run_team_filtered_metrics, reports.TEAM_FILTERED_METRICS_SQL),
    (jobs.run_gain_line_chart, reports.GAIN_LINE_CHART_SQL),
    (jobs.run_offload_tackle_chart, reports.OFFLOAD_TACKLE_CHART_SQL),
    (jobs.run_player_metrics_table, reports.PLAYER_METRICS_TABLE_SQL),
    (jobs.run_team_options, reports.TEAM_OPTIONS_SQL),
    (jobs.run_verify_event_count, reports.EVENT_COUNT_SQL),
    (jobs.run_zone_totals, reports.ZONE_TOTALS_SQL),
    (jobs.run_team_zone_totals, reports.TEAM_ZONE_TOTALS_SQL),
    (jobs.run_zone_heatmap, reports.ZONE_HEATMAP_SQL),
    (jobs.run_zone_heatmap_normalized, reports.ZONE_HEATMAP_NORMALIZED_SQL),
    (jobs.run_zone_heatmap_matrix, reports.ZONE_HEATMAP_MATRIX_SQL),
    (jobs.run_unknown_player_events, quality.UNKNOWN_PLAYER_EVENTS_SQL),
    (jobs.run_events_without_match, quality.EVENTS_WITHOUT_MATCH_SQL),
    (jobs.run_repeated_deliveries, quality.REPEATED_DELIVERIES_SQL),
    (jobs.run_event_log_quality, quality.EVENT_LOG_QUALITY_SQL),
    (jobs.run_stored_zone_mismatch, quality.STORED_ZONE_MISMATCH_SQL),
    (jobs.run_possession_phases, phases.POSSESSION_PHASES_SQL),
    (jobs.run_possession_phase_summary, phases.POSSESSION_PHASE_SUMMARY_SQL),
    (jobs.run_phase_territory, phases.PHASE_TERRITORY_SQL),
    (jobs.run_player_zone_share, reports.PLAYER_ZONE_SHARE_SQL),
    (mon.run_metric_series, mon.METRIC_SERIES_SQL),
    (mon.run_metric_last_value, mon.METRIC_LAST_VALUE_SQL),
    (mon.run_target_availability, mon.TARGET_AVAILABILITY_SQL),
    (mon.run_counter_increase, mon.COUNTER_INCREASE_SQL),
    (mon.run_counter_rate, mon.COUNTER_RATE_SQL),
    (mon.run_memory_now, mon.MEMORY_NOW_SQL),
    (mon.run_memory_usage_series, mon.MEMORY_USAGE_SERIES_SQL),
    (mon.run_load_gauges_panel, mon.LOAD_GAUGES_PANEL_SQL),
    (mon.run_query_rate_panel, mon.QUERY_RATE_PANEL_SQL),
    (mon.run_disk_io_panel, mon.DISK_IO_PANEL_SQL),
    (mon.run_failed_queries_panel, mon.FAILED_QUERIES_PANEL_SQL),
    (mon.run_alert_target_down, mon.ALERT_TARGET_DOWN_SQL),
    (mon.run_alert_high_memory, mon.ALERT_HIGH_MEMORY_SQL),
    (mon.run_alert_failed_queries, mon.ALERT_FAILED_QUERIES_SQL),
    (mon.run_monitoring_alerts, mon.MONITORING_ALERTS_SQL),
    (mon.run_alert_episodes, mon.ALERT_EPISODES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__.removeprefix("run_") for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_oracle(spark, data_root, folder, job, sql):
    tables_dir = f"{data_root}/{folder}"
    if not os.path.exists(f"{tables_dir}/match_events.parquet"):
        pytest.skip(f"no tables in {tables_dir}")
    assert_same_rows(job(spark, tables_dir), duck_for(tables_dir), sql)
