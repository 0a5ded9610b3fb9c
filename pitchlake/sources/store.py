"""The event store: catalog tables for the event log, its quarantine and the dimensions.

All tables are managed tables of one catalog database, so they can be
queried by name in SQL and emptied with ``TRUNCATE TABLE``.

The log is partitioned by ``match_id`` (one match can be read alone) and by
``ingest_batch``, a token naming the write that produced the files. For very
many matches, ``match_buckets=N`` partitions by ``pmod(match_id, N)`` instead:
the directory count stays bounded, files are still sorted by match, and a scan
of chosen matches reads only their buckets and skips other matches' row
groups by Parquet min/max statistics. Jobs that write the whole log use
``MATCH_BUCKETS`` of them, as a folder for every match and append costs more
than the rows do. Appends
use dynamic partition overwrite: a retried micro-batch or a rerun of the
same backfill token replaces exactly the files it wrote before, so retries
never double rows. Within a write, rows are range-partitioned on
(partition, match, event time, event id), which also splits a very large match
over several tasks, and each file is sorted by those columns.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.schemas import EVENT_COLUMNS, MATCHES, PLAYERS, QUARANTINE

#: Partitions that one catalog statement names.
STATEMENT_PARTITIONS = 100
#: Buckets of a log that holds very many matches.
MATCH_BUCKETS = 64
EVENT_SORT = ["match_id", "event_time", "event_id"]
_EVENT_DATA_DDL = """event_id BIGINT, phase_number INT, team_id INT, player_id BIGINT,
  event_type STRING, x_coord FLOAT, y_coord FLOAT, field_zone STRING, gain_line TINYINT,
  outcome STRING, minute SMALLINT, half SMALLINT, is_set_piece SMALLINT, event_time TIMESTAMP"""
_QUARANTINE_DDL = "msg_offset BIGINT, line_no INT, raw_text STRING, reason STRING, ingest_batch STRING"
_PLAYERS_DDL = "player_id BIGINT, player_name STRING, team_id INT, position STRING, position_group STRING"
_MATCHES_DDL = """match_id BIGINT, home_team_id INT, away_team_id INT, competition STRING,
  season INT, venue STRING, match_date DATE, home_score SMALLINT, away_score SMALLINT"""


@contextmanager
def dynamic_partition_overwrite(spark: SparkSession):
    """Overwrite only the partitions a write produces, for the duration of the block."""
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        yield
    finally:
        spark.conf.set(key, before)


class EventStore:
    """Tables ``match_events``, ``event_quarantine``, ``players`` and ``matches`` of one database."""

    def __init__(self, spark: SparkSession, database: str, location: str | None = None,
                 match_buckets: int | None = None):
        self.spark = spark
        self.database = database
        self.location = location
        self.match_buckets = match_buckets

    def _bucket(self, match_id) -> F.Column:
        return F.pmod(match_id, F.lit(self.match_buckets))

    @property
    def event_partitions(self) -> list[str]:
        return ["match_bucket" if self.match_buckets else "match_id", "ingest_batch"]

    def table(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    @property
    def events_table(self) -> str:
        return self.table("match_events")

    @property
    def quarantine_table(self) -> str:
        return self.table("event_quarantine")

    @property
    def merges_table(self) -> str:
        """Partitions of the log that merged ones are about to replace; empty but for unfinished merges."""
        return self.table("event_merges")

    @property
    def players_table(self) -> str:
        return self.table("players")

    @property
    def matches_table(self) -> str:
        return self.table("matches")

    def create(self) -> list[str]:
        """Create the database and whichever tables are missing; never replace data.

        Returns the names of the tables that were created.
        """
        where = f" LOCATION '{self.location}'" if self.location else ""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`{where}")
        created = []
        if self.match_buckets:
            event_ddl = (f"{_EVENT_DATA_DDL}, match_id BIGINT, match_bucket INT, ingest_batch STRING")
        else:
            event_ddl = f"{_EVENT_DATA_DDL}, match_id BIGINT, ingest_batch STRING"
        specs = [
            ("match_events", event_ddl, f"PARTITIONED BY ({', '.join(self.event_partitions)})"),
            ("event_merges", "part BIGINT, ingest_batch STRING, merged_batch STRING", ""),
            ("event_quarantine", _QUARANTINE_DDL, "PARTITIONED BY (ingest_batch)"),
            ("players", _PLAYERS_DDL, ""),
            ("matches", _MATCHES_DDL, ""),
        ]
        for name, ddl, extra in specs:
            if not self.spark.catalog.tableExists(f"{self.database}.{name}"):
                created.append(name)
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.table(name)} ({ddl}) USING parquet {extra}")
        return created

    # -- event log ---------------------------------------------------------

    def append_events(self, events: DataFrame, batch_token: str) -> None:
        """Append stored events (15 columns) under ``batch_token``; rerunnable."""
        self.finish_merge()
        data = [c for c in EVENT_COLUMNS if c != "match_id"]
        rows = events.select(*EVENT_COLUMNS).withColumn("ingest_batch", F.lit(batch_token))
        if self.match_buckets:
            rows = rows.withColumn("match_bucket", self._bucket(F.col("match_id")).cast("int"))
            cols = data + ["match_id", "match_bucket", "ingest_batch"]
        else:
            cols = data + ["match_id", "ingest_batch"]
        rows = (rows.repartitionByRange(*dict.fromkeys([self.event_partitions[0], *EVENT_SORT]))
                # Partition columns first: the file writer then needs no sort of its own.
                .sortWithinPartitions(*self.event_partitions, *EVENT_SORT)
                .select(*cols))
        with dynamic_partition_overwrite(events.sparkSession):
            rows.write.insertInto(self.events_table, overwrite=True)

    def append_quarantine(self, rejected: DataFrame, batch_token: str) -> None:
        """Keep undecodable lines with their raw text under ``batch_token``; rerunnable."""
        rows = rejected.select(*QUARANTINE.fieldNames()).withColumn("ingest_batch", F.lit(batch_token))
        with dynamic_partition_overwrite(rejected.sparkSession):
            rows.write.insertInto(self.quarantine_table, overwrite=True)

    def read_events(self, match_ids=None, without_batch: str | None = None) -> DataFrame:
        """The stored log in its 15 columns; with ``match_ids`` only those partitions are read.

        ``without_batch`` leaves out what was appended under that token.
        """
        self.finish_merge()
        self.spark.catalog.refreshTable(self.events_table)
        events = self.spark.table(self.events_table)
        if without_batch is not None:
            events = events.where(F.col("ingest_batch") != without_batch)
        if match_ids is not None:
            ids = [int(m) for m in match_ids]
            if not ids:
                events = events.where(F.lit(False))
            elif self.match_buckets:
                buckets = sorted({i % self.match_buckets for i in ids})
                events = events.where(F.col("match_bucket").isin(buckets) & F.col("match_id").isin(ids))
            else:
                events = events.where(F.col("match_id").isin(ids))
        return events.select(*EVENT_COLUMNS)

    def read_quarantine(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.quarantine_table)
        return self.spark.table(self.quarantine_table).select(*QUARANTINE.fieldNames())

    def reset_events(self) -> None:
        """Empty the log. Dimensions, quarantine and stream progress stay as they are."""
        self.spark.sql(f"TRUNCATE TABLE {self.events_table}")
        self.spark.catalog.refreshTable(self.events_table)

    def events_location(self) -> str:
        """The folder that holds the log's partitions."""
        described = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.events_table}")
        return described.where("col_name = 'Location'").first()["data_type"]

    def note_merge(self, replaced: DataFrame) -> None:
        """Note, in one file, that partitions ``part``, ``ingest_batch`` give way to ``merged_batch``."""
        replaced.select("part", "ingest_batch", "merged_batch").coalesce(1).write.insertInto(self.merges_table)

    def finish_merge(self) -> None:
        """Take noted merged partitions into the log and drop those that they replace; can be repeated."""
        self.spark.catalog.refreshTable(self.merges_table)
        noted = self.spark.table(self.merges_table).collect()  # names of partitions, which the catalog lists anyway
        if not noted:
            return
        name = lambda part, batch: f"PARTITION ({self.event_partitions[0]} = {part}, ingest_batch = '{batch}')"
        merged = sorted({name(r.part, r.merged_batch) for r in noted})
        old = sorted({name(r.part, r.ingest_batch) for r in noted})
        for k in range(0, len(merged), STATEMENT_PARTITIONS):
            self.spark.sql(f"ALTER TABLE {self.events_table} ADD IF NOT EXISTS {' '.join(merged[k:k + STATEMENT_PARTITIONS])}")
        for k in range(0, len(old), STATEMENT_PARTITIONS):
            self.spark.sql(f"ALTER TABLE {self.events_table} DROP IF EXISTS {', '.join(old[k:k + STATEMENT_PARTITIONS])}")
        self.spark.sql(f"TRUNCATE TABLE {self.merges_table}")
        self.spark.catalog.refreshTable(self.merges_table)
        self.spark.catalog.refreshTable(self.events_table)

    # -- dimensions --------------------------------------------------------

    def reload_players(self, rows: DataFrame) -> None:
        """Replace the whole roster with ``rows``; running it twice gives the same table."""
        self._reload(rows, PLAYERS, self.players_table)

    def reload_matches(self, rows: DataFrame) -> None:
        """Replace the whole match table with ``rows``; idempotent."""
        self._reload(rows, MATCHES, self.matches_table)

    def _reload(self, rows: DataFrame, schema, table: str) -> None:
        typed = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        typed.write.insertInto(table, overwrite=True)
        self.spark.catalog.refreshTable(table)

    def read_players(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.players_table)
        return self.spark.table(self.players_table)

    def read_matches(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.matches_table)
        return self.spark.table(self.matches_table)
