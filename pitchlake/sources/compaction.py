"""Merging the many small files that streams leave in the event log.

Each append has a partition of its own, so a match, or a bucket of them, gathers one small file per micro-batch.
A merge writes the rows of such partitions once more, in few files, beside the log, where no reader sees them. It then notes which
partitions these files replace, takes the new partitions into the catalog and drops the old ones. A run that
breaks off before the note has changed nothing; one that breaks off after it is carried on by whoever opens the
log next (``EventStore.read_events`` and ``append_events`` do so first). Every row is thus there exactly once.
Who reads the table by name alone may for a moment see a match twice while a merge is under way.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchlake.session import checkpoint_root

ROWS_PER_FILE = 1_000_000
#: How streams name their appends: the stream, then the number of the micro-batch.
_STREAM_BATCH = r"^(stream-.*)-(\d+)$"


def files_of_matches(store) -> DataFrame:
    """``match_id``, its number of ``events`` and of the ``files`` that hold them."""
    rows = store.spark.table(store.events_table).groupBy("match_id", F.col("_metadata.file_path").alias("file")).agg(F.count(F.lit(1)).alias("events"))
    return rows.groupBy("match_id").agg(F.sum("events").alias("events"), F.count(F.lit(1)).alias("files"))


def _settled_partitions(store) -> DataFrame:
    """Partitions that may be merged: all but the last of each stream, which a restart would write again."""
    shown = store.spark.sql(f"SHOW PARTITIONS {store.events_table}")
    first, batch = (F.regexp_extract("partition", rf"^{store.event_partitions[0]}=(.*)/ingest_batch=(.*)$", k) for k in (1, 2))
    parts = shown.select(first.cast("bigint").alias("part"), batch.alias("ingest_batch"))
    number = F.when(F.col("ingest_batch").rlike(_STREAM_BATCH), F.regexp_extract("ingest_batch", _STREAM_BATCH, 2).cast("bigint"))
    last = F.max(number).over(Window.partitionBy(F.regexp_extract("ingest_batch", _STREAM_BATCH, 1)))
    return parts.withColumn("number", number).withColumn("last", last).where("number is null or number < last").select("part", "ingest_batch")


def compact_event_log(store, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Merge the files of every match that has more than its rows need; the rows stay the same.

    Returns ``match_id``, ``events``, ``files_before`` and ``files_after``. A match's rows are dealt to as many
    files as it needs, so one with very many rows is written by several tasks. Matches of one bucket share files.
    """
    spark = store.spark
    checkpoint_root(spark)
    store.finish_merge()
    spark.catalog.refreshTable(store.events_table)
    before = files_of_matches(store).checkpoint()
    part = store.event_partitions[0]
    partitions = _settled_partitions(store).checkpoint()
    rows = spark.table(store.events_table)
    needed = F.ceil(F.col("n") / F.lit(rows_per_file))
    pieces = (rows.join(F.broadcast(partitions), (F.col(part) == F.col("part")) & (rows["ingest_batch"] == partitions["ingest_batch"]), "left_semi")
              .groupBy(F.col(part).alias("crowded"), F.col("match_id").alias("match"), F.col("_metadata.file_path").alias("file"))
              .agg(F.count(F.lit(1)).alias("n")).checkpoint())
    matches = pieces.groupBy("crowded", "match").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("files"))
    scattered = matches.groupBy("crowded").agg(F.max(F.col("files") > needed).alias("scattered"))
    files = pieces.groupBy("crowded").agg(F.sum("n").alias("n"), F.count_distinct("file").alias("files"))
    crowded = files.join(scattered, "crowded").where(F.col("scattered") | (F.col("files") > needed)).select("crowded", needed.alias("needed")).checkpoint()
    large = matches.where(F.col("n") > rows_per_file).select("match", needed.alias("match_files"))
    if not crowded.isEmpty():
        token = f"merged-{uuid.uuid4().hex[:12]}"
        replaced = partitions.join(crowded, F.col("part") == F.col("crowded"), "left_semi").checkpoint()
        write_merged(store, rows, replaced, crowded, large, token)
        store.note_merge(replaced.withColumn("merged_batch", F.lit(token)))
        store.finish_merge()
    after = files_of_matches(store).select("match_id", F.col("files").alias("files_after"))
    return before.withColumnRenamed("files", "files_before").join(after, "match_id").select("match_id", "events", "files_before", "files_after")


def write_merged(store, rows: DataFrame, replaced: DataFrame, crowded: DataFrame, large: DataFrame, token: str) -> None:
    """Write the rows of the replaced partitions where the partitions ``token`` will be.

    A match lies in one file, or, if it is one of the ``large``, in ``match_files`` that follow each other.
    """
    part = store.event_partitions[0]
    chosen = rows.join(F.broadcast(replaced), (F.col(part) == F.col("part")) & (rows["ingest_batch"] == replaced["ingest_batch"]), "left_semi")
    within = F.pmod(F.xxhash64("event_id", "event_time"), F.coalesce("match_files", F.lit(1)))
    dealt = (chosen.join(F.broadcast(crowded), F.col(part) == F.col("crowded")).join(F.broadcast(large), F.col("match_id") == F.col("match"), "left")
             .withColumn("file", F.pmod(F.pmod(F.xxhash64("match_id"), F.col("needed")) + within, F.col("needed"))).withColumn("ingest_batch", F.lit(token)))
    (dealt.repartition(part, "file").sortWithinPartitions(part, "match_id", "event_time", "event_id").select(*rows.columns)
     .write.mode("append").partitionBy(*store.event_partitions).parquet(store.events_location()))
