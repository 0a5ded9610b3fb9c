"""Merging the event log's files: same rows, few files, and no harm from runs that break off."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pitchlake.schemas import EVENT_COLUMNS
from pitchlake.session import new_database_name, new_workspace
from pitchlake.sources.compaction import compact_event_log, files_of_matches
from pitchlake.sources.store import EventStore
from pitchlake.sources.tables import read_events
from tests.helpers import bag


@pytest.fixture(scope="module")
def events(spark, sf0001):
    return read_events(spark, sf0001).select(*EVENT_COLUMNS).cache()


def filled(spark, events, job, buckets=None):
    store = EventStore(spark, new_database_name(job), f"{new_workspace(spark, job)}/warehouse", buckets)
    store.create()
    for k in range(3):
        store.append_events(events.where(F.col("minute") % 3 == k), f"part-{k}")
    return store


@pytest.mark.parametrize("buckets", [None, 4])
def test_same_rows_in_few_files(spark, events, buckets):
    store = filled(spark, events, "t_merge", buckets)
    rows = bag(events.collect())
    found = {r.match_id: r for r in compact_event_log(store, 500).collect()}
    assert sum(r.events for r in found.values()) == events.count() and max(r.files_before for r in found.values()) >= 3
    if not buckets:
        assert all(r.files_after <= -(-r.events // 500) for r in found.values())
    assert bag(store.read_events().collect()) == rows
    again = compact_event_log(store, 500).collect()
    assert {r.match_id: r.files_after for r in again} == {m: r.files_after for m, r in found.items()} == {r.match_id: r.files_before for r in again}
    store.append_events(events, "later")
    assert store.read_events().count() == 2 * events.count()


class Broken(RuntimeError):
    """The run ends here."""


@pytest.mark.parametrize("step", ["note_merge", "finish_merge", "DROP", "TRUNCATE"])
def test_broken_runs_lose_and_double_nothing(spark, events, monkeypatch, step):
    store = filled(spark, events, "t_broken")

    class Session:
        """The session, until it is asked for the statement at which the run breaks off."""
        def __getattr__(self, name):
            return getattr(spark, name)

        def sql(self, text):
            if step in text.split():
                raise Broken
            return spark.sql(text)

    def broken(*_):
        raise Broken

    with monkeypatch.context() as patch:
        patch.setattr(store, "spark", Session())
        if step == "note_merge":
            patch.setattr(store, step, broken)
        elif step == "finish_merge":
            note = store.note_merge
            patch.setattr(store, "note_merge", lambda replaced: (note(replaced), broken()))
        with pytest.raises(Broken):
            compact_event_log(store)
    assert bag(EventStore(spark, store.database).read_events().collect()) == bag(events.collect())
    compact_event_log(store).collect()
    assert bag(store.read_events().collect()) == bag(events.collect())
    assert files_of_matches(store).agg(F.max("files")).first()[0] == 1
