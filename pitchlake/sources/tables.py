"""Reading the stored tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.schemas import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def stream_path(tables_dir: str, name: str) -> str:
    """One table as a streaming source, be it a file or a folder of files.

    Streams take a single file only by a pattern, hence the brackets around the last letter.
    """
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of a folder of ``<name>.parquet`` tables with its schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "match_events")


def read_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "players")


def read_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "matches")


def read_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "event_messages")


def read_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "metric_samples")


def scan_match_events(events: DataFrame, match_ids) -> DataFrame:
    """Events of the chosen matches only.

    On a log partitioned by ``match_id`` the ``isin`` filter becomes a
    partition filter and no other match's files are opened; on a plain file
    it is pushed into the Parquet reader.
    """
    ids = [int(m) for m in (match_ids or [])]
    if not ids:
        return events.where(F.lit(False))
    return events.where(F.col("match_id").isin(ids))
