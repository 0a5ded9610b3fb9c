"""A stored player KPI table kept current by merging new events match by match.

Merging a batch recomputes the mart for exactly the matches the batch touches,
from all stored events of those matches, and adds the result as a new version
of these matches. Readers see each match in its latest version. No file is
rewritten, and merging the same batch again adds a version with the same rows.
A version is one folder however many matches it holds; ``write_player_metrics``
starts anew with a single one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.operators.marts import PLAYER_MATCH_METRICS_COLUMNS, player_match_metrics


VERSION = "_version"


def _write_version(rows: DataFrame, version: int, path: str, mode: str) -> None:
    rows.withColumn(VERSION, F.lit(version)).write.mode(mode).partitionBy(VERSION).parquet(path)


def write_player_metrics(events: DataFrame, players: DataFrame, path: str) -> None:
    """Build the whole stored KPI table from ``events``."""
    _write_version(player_match_metrics(events, players), 0, path, "overwrite")


def merge_player_metrics(all_events: DataFrame, new_events: DataFrame, players: DataFrame,
                         path: str) -> None:
    """Replace the stored rows of every match in ``new_events``.

    ``all_events`` is the event log after the new batch was appended; only
    the touched matches are read from it (a semi-join on their ids). Every touched
    match also gets one marker row without a player. It outdates the match's older
    rows, even if there are no new ones, and is skipped when the table is read.
    """
    touched = new_events.select("match_id").distinct()
    affected = all_events.join(touched, "match_id", "left_semi")
    mart = player_match_metrics(affected, players)
    mart = mart.unionByName(touched.where("match_id is not null"), allowMissingColumns=True)
    latest = all_events.sparkSession.read.parquet(path).agg(F.max(VERSION)).first()[0]
    _write_version(mart, (latest or 0) + 1, path, "append")


def read_player_metrics(spark: SparkSession, path: str) -> DataFrame:
    stored = spark.read.parquet(path)
    merged = stored.where("player_id is null").groupBy("match_id").agg(F.max(VERSION).alias("_latest"))
    current = stored.where("player_id is not null").join(merged, "match_id", "left")
    return current.where(F.col(VERSION) >= F.coalesce("_latest", F.lit(0))).select(*PLAYER_MATCH_METRICS_COLUMNS)
