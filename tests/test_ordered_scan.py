"""The ordered scan against a brute-force scan, with a hot key split over many buckets."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from pitchlake.operators.ordered import ordered_scan
from pitchlake.operators.phases import possession_phases
from pitchlake.sources.tables import read_events


def _change(cur, prev):
    return F.when(prev.isNotNull() & (cur != prev), F.lit(1)).otherwise(F.lit(0))


def _start(cur, prev):
    return F.when(prev.isNull() | (cur - prev != F.lit(1)), cur)


def test_scan_matches_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for k in range(6):
        n = 3000 if k == 0 else rng.randint(0, 40)   # key 0 holds most rows
        for i in range(n):
            rows.append((k, i, rng.choice([1, 1, 2]), i if rng.random() < 0.8 else i + 1000))
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "k int, o int, team int, t int")
    sums = ordered_scan(df, ["k"], ["o"], [F.floor(F.col("o") / 200)], "team", _change, "sum", "phase")
    maxes = ordered_scan(df, ["k"], ["o"], [F.floor(F.col("o") / 200)], "t", _start, "max", "since")
    got_sum = {(r.k, r.o): r.phase for r in sums.collect()}
    got_max = {(r.k, r.o): r.since for r in maxes.collect()}
    expected_sum, expected_max = {}, {}
    for k in sorted({r[0] for r in rows}):
        seq = sorted((r for r in rows if r[0] == k), key=lambda r: r[1])
        total, best, prev_team, prev_t = 0, None, None, None
        for _, o, team, t in seq:
            total += 1 if prev_team is not None and team != prev_team else 0
            start = t if prev_t is None or t - prev_t != 1 else None
            best = start if best is None or (start is not None and start > best) else best
            expected_sum[(k, o)], expected_max[(k, o)] = total, best
            prev_team, prev_t = team, t
    assert got_sum == expected_sum
    assert got_max == expected_max


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_further_columns_and_exchange_reuse_change_nothing(spark, reuse):
    rng = random.Random(3)
    rows = [(0, i, rng.choice([1, 2]), "note") for i in range(20000)]
    df = spark.createDataFrame(rows, "k int, o int, team int, extra string").repartition(8)
    expected, total, prev = {}, 0, None
    for _, o, team, _ in rows:
        total += 1 if prev is not None and team != prev else 0
        prev = team
        expected[o] = total
    before = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        scanned = ordered_scan(df, ["k"], ["o"], [F.floor(F.col("o") / 500)], "team", _change, "sum", "ph")
        assert scanned.columns == ["k", "o", "team", "extra", "ph"]
        got = {r.o: r.ph for r in scanned.collect()}
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)
    assert got == expected


def test_phases_read_the_log_in_one_shuffle(spark, sf0001):
    phases = possession_phases(read_events(spark, sf0001))
    phases.collect()
    plan = phases._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("FileScan parquet") == 1 and "ReusedExchange" in plan


def test_rows_stay_in_place_for_the_join_with_their_summaries(spark, sf0001):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with a log whose summaries are large
    try:
        plan = possession_phases(read_events(spark, sf0001))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # The rows, once more for their summaries (the same shuffle), the summaries by match, and these to their rows.
    assert plan.count("Exchange hashpartitioning") == 4
