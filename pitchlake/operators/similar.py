"""Players who play alike: nearest neighbours among action profiles.

A profile is a direction in the space of (event type, field zone) shares. Players of one position are dealt
to the nearest of a few pivots, and the players of a pivot into blocks. A player's own block gives first
neighbours, and with them a bound that other pivots' players must beat: two groups of directions can't be
nearer than the angle between their centres less their widths. Groups that can't beat it are skipped, the
others are multiplied block by block as matrices. Only each player's best matches leave a block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchlake.functions.zones import ZONES, field_zone
from pitchlake.operators.cleaning import clean_roster
from pitchlake.session import checkpoint_root, ship_package

ACTIONS = ["carry", "pass", "ruck", "offload", "tackle", "kick", "lineout", "scrum"]
CELLS = len(ACTIONS) * len(ZONES)
#: Events that a player's profile needs at least.
MIN_EVENTS = 50
NEIGHBOURS = 5
#: A named player is at least this near, as a part of the nearness of the true one.
EXACTNESS = 0.999
#: Directions that players of all positions are grouped by, and players of a block.
PIVOTS, BLOCK = 64, 1000


def player_profiles(events: DataFrame, min_events: int = MIN_EVENTS) -> DataFrame:
    """``player_id`` and ``profile``: shares of a player's events by type and zone, scaled to length 1."""
    zone = field_zone("team_id", "x_coord")
    cells = [F.count_if((F.col("event_type") == action) & (zone == z)).cast("double") for action in ACTIONS for z in ZONES]
    counts = events.where(F.col("event_type").isin(ACTIONS)).groupBy("player_id").agg(F.array(*cells).alias("cells"), F.count(F.lit(1)).alias("n"))
    length = F.sqrt(F.aggregate("cells", F.lit(0.0), lambda total, x: total + x * x))
    return counts.where(F.col("n") >= min_events).select("player_id", F.transform("cells", lambda x: x / length).alias("profile"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, CELLS)


def _grouped(players: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Players with ``pivot``, the direction nearest to their own."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            nearest = (_matrix(rows.column("profile")) @ pivots.T).argmax(axis=1) if rows.num_rows else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(nearest, pa.int32())], [*rows.schema.names, "pivot"])

    return players.mapInArrow(place, "player_id long, position string, profile array<double>, pivot int")


def _best_in_blocks(pairs: DataFrame) -> DataFrame:
    """The best matches of each player of block ``one`` among the players of block ``other``."""
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for k in range(rows.num_rows):
                ids, sides = [], []
                for side in ("one", "other"):
                    members = rows.column(side)[k].values
                    ids.append(members.field("player_id").to_numpy())
                    sides.append(_matrix(members.field("profile")))
                near = sides[0] @ sides[1].T
                near[ids[0][:, None] == ids[1][None, :]] = -1
                best = np.argsort(-near, axis=1, kind="stable")[:, :NEIGHBOURS]
                found = np.take_along_axis(near, best, 1).ravel()
                rest = found >= 0
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(ids[0], best.shape[1])[rest]), pa.array(ids[1][best.ravel()][rest]),
                                                  pa.array(np.minimum(found[rest], 1.0))], ["player_id", "similar_player_id", "similarity"])

    return pairs.select("one", "other").mapInArrow(multiply, "player_id long, similar_player_id long, similarity double")


def _ranked(matches: DataFrame) -> DataFrame:
    order = Window.partitionBy("player_id").orderBy(F.desc("similarity"), "similar_player_id")
    return matches.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= NEIGHBOURS)


def similar_players(events: DataFrame, players: DataFrame, min_events: int = MIN_EVENTS,
                    pivots: int = PIVOTS, block: int = BLOCK) -> DataFrame:
    """The players of the same position whose profiles are nearest to each player's, with their cosine."""
    spark = events.sparkSession
    checkpoint_root(spark)
    ship_package(spark)
    roster = clean_roster(players, events).select("player_id", "position")
    candidates = player_profiles(events, min_events).join(roster, "player_id").select("player_id", "position", "profile").checkpoint()
    chosen = candidates.orderBy(F.xxhash64("player_id"), "player_id").limit(pivots).collect()
    directions = np.array([r.profile for r in chosen]).reshape(-1, CELLS)
    placed = _grouped(candidates, directions)
    group = ["position", "pivot"]
    sizes = placed.groupBy(*group).agg(F.count(F.lit(1)).alias("size"))
    chunk = F.pmod(F.xxhash64("player_id"), F.ceil(F.col("size") / F.lit(block)))
    member = F.struct("player_id", "profile")
    blocks = (placed.join(sizes, group).groupBy(*group, chunk.alias("chunk")).agg(F.collect_list(member).alias("members")).checkpoint())

    own = _best_in_blocks(blocks.select(F.col("members").alias("one"), F.col("members").alias("other"))).checkpoint()
    # What a player of the group already has as the last of their neighbours; nothing, if there are too few.
    last = own.groupBy("player_id").agg(F.when(F.count(F.lit(1)) >= NEIGHBOURS, F.min("similarity")).otherwise(F.lit(-1.0)).alias("last"))
    beaten = placed.join(last, "player_id", "left").groupBy(*group).agg(F.min(F.coalesce("last", F.lit(-1.0))).alias("beaten"))

    angle = F.acos(F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.aggregate(
        F.zip_with("profile", "centre", lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x))))
    centres = spark.createDataFrame([(k, [float(x) for x in d]) for k, d in enumerate(directions)], "pivot int, centre array<double>")
    widths = placed.join(F.broadcast(centres), "pivot").groupBy(*group, "centre").agg(F.max(angle).alias("width")).join(beaten, group)
    other = widths.select("position", *[F.col(c).alias(f"{c}_b") for c in ("pivot", "centre", "width")])
    between = F.acos(F.least(F.lit(1.0), F.aggregate(F.zip_with("centre", "centre_b", lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)))
    nearest = F.cos(F.greatest(F.lit(0.0), between - F.col("width") - F.col("width_b") - F.lit(1e-9)))
    worth = widths.join(other, "position").where(nearest * F.lit(EXACTNESS) > F.col("beaten")).select(*group, "pivot_b")
    others = blocks.select("position", F.col("pivot").alias("pivot_b"), F.col("chunk").alias("chunk_b"), F.col("members").alias("other"))
    pairs = (blocks.withColumnRenamed("members", "one").join(worth, group).join(others, ["position", "pivot_b"])
             .where((F.col("pivot") != F.col("pivot_b")) | (F.col("chunk") != F.col("chunk_b"))))
    return _ranked(own.unionAll(_best_in_blocks(pairs))).select("player_id", F.col("rank").cast("int").alias("rank"), "similar_player_id", "similarity")
