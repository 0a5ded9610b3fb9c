"""Event store and streaming invariants: idempotent appends, reset, pruning, stream equals batch."""

from __future__ import annotations

from pyspark.sql import functions as F

from pitchlake.operators.marts import player_match_metrics, player_zone_activity
from pitchlake.session import new_database_name
from pitchlake.sources.catalog import register_marts
from pitchlake.sources.tables import read_events, read_matches, read_players
from pitchlake.schemas import EVENT_COLUMNS
from tests.helpers import bag


def _same_bag(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_names_answer_from_another_session(spark, sf001):
    database = new_database_name("t_names")
    spark.sql(f"CREATE DATABASE {database}")
    first = register_marts(spark, sf001, database)
    assert _same_bag(first, register_marts(spark, "/no/such/folder", database))  # what is there stays
    assert {r.name: r.kind for r in first.collect()} == {
        "match_events": "table", "players": "table", "matches": "table", "v_player_match_metrics": "view", "v_player_zone_activity": "view"}
    other = spark.newSession()
    other.sql(f"USE {database}")
    events, players = read_events(spark, sf001), read_players(spark, sf001)
    expected = {"match_events": events, "players": players, "matches": read_matches(spark, sf001),
                "v_player_match_metrics": player_match_metrics(events, players), "v_player_zone_activity": player_zone_activity(events, players)}
    for name, rows in expected.items():
        found = other.sql(f"SELECT {', '.join(rows.columns)} FROM {name}").collect()
        assert bag(found) == bag(rows.collect())
    assert other.table("v_player_match_metrics").columns == expected["v_player_match_metrics"].columns


def test_bucketed_log_prunes_buckets_and_keeps_rows(spark, sf0001):
    from pitchlake.session import new_database_name, new_workspace
    from pitchlake.sources.store import EventStore
    ws = new_workspace(spark, "t_buckets")
    store = EventStore(spark, new_database_name("t_buckets"), f"{ws}/warehouse", match_buckets=4)
    store.create()
    events = read_events(spark, sf0001)
    store.append_events(events, "one")
    store.append_events(events, "one")
    assert _same_bag(store.read_events(), events.select(*EVENT_COLUMNS))
    scan = store.read_events([7])
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(match_bucket" in plan
    assert _same_bag(scan, events.where(F.col("match_id") == 7).select(*EVENT_COLUMNS))
