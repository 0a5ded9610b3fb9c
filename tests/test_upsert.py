"""The per-match KPI merge rewrites only the touched matches and equals a full rebuild."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from pitchlake.operators.marts import player_match_metrics
from pitchlake.operators.upsert import merge_player_metrics, read_player_metrics, write_player_metrics
from pitchlake.session import new_workspace
from pitchlake.sources.tables import read_events, read_players


def _files(path):
    local = path.removeprefix("file:")
    out = {}
    for d, _, names in os.walk(local):
        for n in names:
            if n.endswith(".parquet"):
                full = os.path.join(d, n)
                out[os.path.relpath(full, local)] = os.stat(full).st_mtime_ns
    return out


def test_merge_touches_only_new_matches(spark, sf0001):
    events = read_events(spark, sf0001)
    players = read_players(spark, sf0001)
    hot = events.agg(F.max("match_id")).first()[0]
    initial = events.where(~((F.col("match_id") == hot) & (F.col("event_id") % 2 == 0)))
    new_batch = events.where((F.col("match_id") == hot) & (F.col("event_id") % 2 == 0))
    path = f"{new_workspace(spark, 't_upsert')}/mart"
    write_player_metrics(initial, players, path)
    before = _files(path)
    for _ in range(2):
        merge_player_metrics(events, new_batch, players, path)
    after = _files(path)
    untouched = {k: v for k, v in before.items() if f"match_id={hot}/" not in k}
    assert untouched and all(after.get(k) == v for k, v in untouched.items())
    full = player_match_metrics(events, players)
    merged = read_player_metrics(spark, path)
    assert merged.exceptAll(full).count() == 0 and full.exceptAll(merged).count() == 0


def test_touched_match_without_rows_disappears(spark, sf0001):
    events = read_events(spark, sf0001)
    players = read_players(spark, sf0001)
    path = f"{new_workspace(spark, 't_upsert')}/mart"
    write_player_metrics(events, players, path)
    match = read_player_metrics(spark, path).agg(F.max("match_id")).first()[0]
    others = read_player_metrics(spark, path).where(F.col("match_id") != match).count()
    merge_player_metrics(events, events.where(F.col("match_id") == match), players.limit(0), path)
    merged = read_player_metrics(spark, path)
    assert merged.where(F.col("match_id") == match).count() == 0 and merged.count() == others


def test_folders_do_not_grow_with_matches(spark, sf0001):
    events, players = read_events(spark, sf0001), read_players(spark, sf0001)
    path = f"{new_workspace(spark, 't_upsert')}/mart"
    write_player_metrics(events, players, path)
    merge_player_metrics(events, events, players, path)
    assert events.select("match_id").distinct().count() > 2
    assert len({os.path.dirname(name) for name in _files(path)}) == 2  # one for each write
