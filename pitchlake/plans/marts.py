"""Jobs over the event log and its dimensions: marts, reports and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchlake.operators import joins, marts, quality, reports
from pitchlake.operators.phases import phase_territory, possession_phase_summary, possession_phases
from pitchlake.session import ensure_utc
from pitchlake.sources.catalog import PLAYER_MATCH_METRICS_VIEW, PLAYER_ZONE_ACTIVITY_VIEW
from pitchlake.sources.tables import (
    read_events, read_matches, read_players, scan_match_events,
)



def _inputs(spark: SparkSession, tables_dir: str):
    ensure_utc(spark)
    return read_events(spark, tables_dir), read_players(spark, tables_dir)


def metrics_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    events, players = _inputs(spark, tables_dir)
    return marts.player_match_metrics(events, players)


def zones_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    events, players = _inputs(spark, tables_dir)
    return marts.player_zone_activity(events, players)


def run_player_match_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the flagship mart and publish it as the view ``v_player_match_metrics``."""
    metrics_mart(spark, tables_dir).createOrReplaceTempView(PLAYER_MATCH_METRICS_VIEW)
    return spark.table(PLAYER_MATCH_METRICS_VIEW)


def run_player_zone_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the heatmap mart and publish it as the view ``v_player_zone_activity``."""
    zones_mart(spark, tables_dir).createOrReplaceTempView(PLAYER_ZONE_ACTIVITY_VIEW)
    return spark.table(PLAYER_ZONE_ACTIVITY_VIEW)


def run_events_with_players(spark, tables_dir):
    """Each event paired with every roster row of its player id."""
    events, players = _inputs(spark, tables_dir)
    return joins.events_with_players(events, players)


def run_events_with_matches(spark, tables_dir):
    """Each event paired with every match row of its match id."""
    ensure_utc(spark)
    return joins.events_with_matches(read_events(spark, tables_dir), read_matches(spark, tables_dir))


def run_player_action_counts(spark, tables_dir):
    """Six KPI action counts per match and rostered player."""
    return marts.player_action_counts(*_inputs(spark, tables_dir))


def run_gain_line_success(spark, tables_dir):
    """Gain-line success percentage per match and rostered player."""
    return marts.gain_line_success(*_inputs(spark, tables_dir))


def run_offload_success(spark, tables_dir):
    """Offload success percentage per match and rostered player."""
    return marts.offload_success(*_inputs(spark, tables_dir))


def run_tackle_completion(spark, tables_dir):
    """Tackle completion percentage per match and rostered player."""
    return marts.tackle_completion(*_inputs(spark, tables_dir))


def run_recompute_field_zones(spark, tables_dir):
    """Every stored event re-tagged with the team-relative zone rule."""
    ensure_utc(spark)
    return marts.recompute_field_zones(read_events(spark, tables_dir))


def run_absolute_zones(spark, tables_dir):
    """Zone of each event along the pitch regardless of team direction."""
    ensure_utc(spark)
    return marts.absolute_zones(read_events(spark, tables_dir))


def run_team_labels(spark, tables_dir, labels=None):
    """Display name of every team id in the roster, events or matches."""
    ensure_utc(spark)
    return quality.team_labels(read_players(spark, tables_dir), read_events(spark, tables_dir),
                               read_matches(spark, tables_dir), labels)


def run_team_match_kpis(spark, tables_dir):
    """KPIs per match and acting team over all events, unknown players included."""
    ensure_utc(spark)
    return marts.team_match_kpis(read_events(spark, tables_dir))


def run_player_pooled_kpis(spark, tables_dir):
    """Career KPIs per rostered player, pooled over all matches."""
    return marts.player_pooled_kpis(*_inputs(spark, tables_dir))


def run_season_player_metrics(spark, tables_dir):
    """Pooled KPIs per season, competition and rostered player."""
    events, players = _inputs(spark, tables_dir)
    return marts.season_player_metrics(events, players, read_matches(spark, tables_dir))


def run_top_gain_line_players(spark, tables_dir):
    """The ten active player-match rows with the best gain-line success."""
    return reports.top_gain_line_players(metrics_mart(spark, tables_dir))


def run_active_players(spark, tables_dir):
    """Player-match rows with any carry, offload or tackle attempt."""
    return reports.active_players(metrics_mart(spark, tables_dir))


def run_team_filtered_metrics(spark, tables_dir, teams=None):
    """The player metrics mart restricted to chosen team names.

    Without ``teams`` the two demo clubs are chosen; an empty list keeps every row.
    """
    chosen = reports.DEFAULT_FILTER_TEAMS if teams is None else teams
    return reports.team_filter(metrics_mart(spark, tables_dir), chosen)


def run_gain_line_chart(spark, tables_dir, teams=None):
    """Top 20 player names by mean per-match gain-line success."""
    return reports.gain_line_chart(metrics_mart(spark, tables_dir), teams)


def run_offload_tackle_chart(spark, tables_dir, teams=None):
    """Top 15 player names by mean offload success, with mean tackle completion."""
    return reports.offload_tackle_chart(metrics_mart(spark, tables_dir), teams)


def run_player_metrics_table(spark, tables_dir, teams=None):
    """50 player-match rows with team, position and the three percentages."""
    return reports.player_metrics_table(metrics_mart(spark, tables_dir), teams)


def run_team_options(spark, tables_dir):
    """Distinct team names of the player metrics mart, for the team filter."""
    return reports.team_options(metrics_mart(spark, tables_dir))


def run_approx_kpi_quantiles(spark, tables_dir):
    """Approximate quantiles of the three per-match KPIs."""
    return reports.approx_kpi_quantiles(metrics_mart(spark, tables_dir))


def run_verify_event_count(spark, tables_dir):
    """Labelled row count of the whole event log."""
    ensure_utc(spark)
    return reports.event_count(read_events(spark, tables_dir))


def run_zone_totals(spark, tables_dir):
    """Total events per recomputed zone across the zone mart."""
    return reports.zone_totals(zones_mart(spark, tables_dir))


def run_team_zone_totals(spark, tables_dir):
    """Events per roster team and recomputed zone."""
    return reports.team_zone_totals(zones_mart(spark, tables_dir))


def run_zone_heatmap(spark, tables_dir, teams=None):
    """Events per player name and zone, the 10,000 largest cells."""
    return reports.zone_heatmap(zones_mart(spark, tables_dir), teams)


def run_zone_heatmap_normalized(spark, tables_dir, teams=None):
    """Heatmap cells scaled to 0-1 across the displayed matrix."""
    return reports.heatmap_normalized(reports.zone_heatmap(zones_mart(spark, tables_dir), teams))


def run_zone_heatmap_matrix(spark, tables_dir, teams=None):
    """One row per player name with event counts in each of the three zones."""
    return reports.zone_heatmap_matrix(zones_mart(spark, tables_dir), teams)


def run_unknown_player_events(spark, tables_dir):
    """Events dropped by the marts because their player is not on the roster."""
    return quality.unknown_player_events(*_inputs(spark, tables_dir))


def run_events_without_match(spark, tables_dir):
    """Match ids with events but no match row."""
    ensure_utc(spark)
    return quality.events_without_match(read_events(spark, tables_dir), read_matches(spark, tables_dir))


def run_repeated_deliveries(spark, tables_dir):
    """Event keys stored more than once, with copies and distinct contents."""
    ensure_utc(spark)
    return quality.repeated_deliveries(read_events(spark, tables_dir))


def run_event_log_quality(spark, tables_dir):
    """Counts of out-of-domain and orphan values, one row per named check."""
    events, players = _inputs(spark, tables_dir)
    return quality.event_log_quality(events, players, read_matches(spark, tables_dir))


def run_stored_zone_mismatch(spark, tables_dir):
    """How stored field zones differ from the zone rule."""
    ensure_utc(spark)
    return quality.stored_zone_mismatch(read_events(spark, tables_dir))


def run_possession_phases(spark, tables_dir):
    """Every event with its possession phase derived from team changes."""
    ensure_utc(spark)
    return possession_phases(read_events(spark, tables_dir))


def run_possession_phase_summary(spark, tables_dir):
    """One row per match and possession phase with size, span and carries."""
    ensure_utc(spark)
    return possession_phase_summary(read_events(spark, tables_dir))


def run_phase_territory(spark, tables_dir):
    """Start, end, zones and metres gained of each possession phase."""
    ensure_utc(spark)
    return phase_territory(read_events(spark, tables_dir))


def run_player_zone_share(spark, tables_dir):
    """Share of each player's events per recomputed zone, per match."""
    return reports.player_zone_share(zones_mart(spark, tables_dir))


def run_scan_match_events(spark, tables_dir, match_ids=(7,)):
    """Events of the chosen matches (default match 7) read straight from the table."""
    ensure_utc(spark)
    return scan_match_events(read_events(spark, tables_dir), list(match_ids))
