"""Jobs that clean the log and the roster and rate players and teams over many matches."""

from __future__ import annotations

from pitchlake.operators import actions, cleaning, ratings, similar, strength
from pitchlake.session import ensure_utc
from pitchlake.sources.tables import read_events, read_matches, read_players


def run_clean_event_log(spark, tables_dir):
    """The event log with one run of each match and no repeated rows."""
    ensure_utc(spark)
    return cleaning.clean_event_log(read_events(spark, tables_dir))


def run_clean_roster(spark, tables_dir):
    """One roster row for each player, with comparable names and positions."""
    ensure_utc(spark)
    return cleaning.clean_roster(read_players(spark, tables_dir), read_events(spark, tables_dir))


def run_season_player_ratings(spark, tables_dir, min_attempts=ratings.MIN_ATTEMPTS):
    """KPIs of every player and season, ranked within the player's position."""
    ensure_utc(spark)
    return ratings.season_player_ratings(read_events(spark, tables_dir), read_players(spark, tables_dir),
                                         read_matches(spark, tables_dir), min_attempts)


def run_player_form(spark, tables_dir):
    """KPIs of every player over the last five matches and the career, at each match."""
    ensure_utc(spark)
    return ratings.player_form(read_events(spark, tables_dir), read_matches(spark, tables_dir))


def run_kpi_result_link(spark, tables_dir):
    """How each team KPI goes with match scores."""
    ensure_utc(spark)
    return ratings.kpi_result_link(read_events(spark, tables_dir), read_matches(spark, tables_dir))


def run_opponent_adjusted_gain_line(spark, tables_dir):
    """Gain-line success of every team in attack and defence, adjusted for its opponents."""
    ensure_utc(spark)
    return strength.opponent_adjusted_gain_line(read_events(spark, tables_dir), read_matches(spark, tables_dir))


def run_player_impact(spark, tables_dir, penalty=strength.PLAYER_PENALTY):
    """What every player adds to the score margin, allowing for team-mates and opponents."""
    ensure_utc(spark)
    return strength.player_impact(read_events(spark, tables_dir), read_matches(spark, tables_dir), penalty)


def run_similar_players(spark, tables_dir, min_events=similar.MIN_EVENTS):
    """The five players of the same position whose actions and zones resemble each player's most."""
    ensure_utc(spark)
    return similar.similar_players(read_events(spark, tables_dir), read_players(spark, tables_dir), min_events)


def run_attack_patterns(spark, tables_dir, min_uses=actions.MIN_USES):
    """Sequences of actions that each team uses, how they end, and how much more often than other teams."""
    ensure_utc(spark)
    return actions.attack_patterns(read_events(spark, tables_dir), min_uses)


def run_player_action_value(spark, tables_dir):
    """How far every player's actions raise the gain-line wins to expect."""
    ensure_utc(spark)
    return actions.player_action_value(read_events(spark, tables_dir))
