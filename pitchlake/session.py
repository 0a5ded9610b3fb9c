"""Session setup and the shared working folder for written tables."""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job in this library assumes: UTC wall clock for timestamp
# text, ANSI arithmetic, and adaptive execution for skew and partition sizing.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "pitchlake",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the library's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_utc(spark)
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Timestamps in the wire format and the stores are UTC wall-clock text; objects in it may repeat a key."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster this must be set to shared storage. When it is unset (a
    local run or a test) a fresh local folder is created and registered as
    the session's checkpoint directory.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return (sc.getCheckpointDir() or configured).rstrip("/")
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="pitchlake-")
    sc.setCheckpointDir(local)
    return (sc.getCheckpointDir() or local).rstrip("/")


def new_workspace(spark: SparkSession, job: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/pitchlake/{job}-{uuid.uuid4().hex[:12]}"


def new_database_name(job: str) -> str:
    """A unique catalog database name for one run of one job."""
    return f"pl_{job}_{uuid.uuid4().hex[:10]}"


#: Rows, and about how many bytes, that a Python worker gets at once at most. Rows hold whole documents, and the executor and the
#: worker each keep a batch.
BATCH_ROWS, BATCH_BYTES = 1_000, 4 << 20


def limit_batches(spark: SparkSession) -> None:
    """Send Python workers small batches; a lower limit of rows that the session has stays."""
    rows = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(rows)) <= BATCH_ROWS:
        spark.conf.set(rows, str(BATCH_ROWS))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


_SHIPPED_KEY = "spark.pitchlake.package.shipped"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (as ``--py-files`` would), and limit what they get at once.

    Needed by operators that run Python functions on executors. Zips the
    package's modules once per SparkContext and adds the zip with
    ``addPyFile``; Spark copies it to every executor.
    """
    import os
    import zipfile

    limit_batches(spark)
    sc = spark.sparkContext
    if sc.getConf().get(_SHIPPED_KEY, "") == "true" or getattr(sc, "_pitchlake_shipped", False):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(package_dir)
    fd, path = tempfile.mkstemp(prefix="pitchlake-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as archive:
        for dirpath, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(dirpath, name)
                    archive.write(full, os.path.relpath(full, parent))
    sc.addPyFile(path)
    sc._pitchlake_shipped = True


@contextmanager
def state_partitions(spark: SparkSession, partitions: int | None = None):
    """Shuffle (and state store) partitions for stateful streaming queries started in the block.

    A stateful query fixes its partition count in the checkpoint when it first
    starts; the default is one partition per core of the cluster.
    """
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(partitions or spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(key, before)
