"""pitchlake: rugby match-event analytics and metric monitoring on Apache Spark.

Subpackages:

* ``functions`` - Column expressions (field zones, team labels, guarded
  percentages, wire-format decoding and encoding).
* ``sources`` - table schemas, readers, the partitioned event store, raw
  message decoding and JSON publishing.
* ``operators`` - DataFrame-to-DataFrame jobs: joins, marts, reports, data
  quality checks, possession phases, metric series and alert rules.
* ``streaming`` - Structured Streaming versions of ingest, marts and alerts.
* ``plans`` - ready-to-run jobs that take a SparkSession and a folder of
  Parquet tables and return the resulting DataFrame.
"""

__version__ = "0.1.0"
