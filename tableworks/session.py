"""Session-level helpers: table loading, shared work folders and catalog schemas.

Jobs never invent machine-local scratch space on a cluster.  Anything that has to
be written (checkpoints, sink folders, catalog tables) goes below the folder the
cluster names in ``spark.checkpoint.dir``.  Only a local session without that
setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_SCHEMA = "bronze"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def table_glob(data_dir: str, name: str) -> str:
    """A path pattern that matches exactly the stored table ``name``.

    File stream sources need a folder or a glob; the one-character class keeps
    the pattern from matching any other file in the folder.
    """
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written outputs.

    Uses the session's checkpoint folder (``spark.checkpoint.dir``).  A local
    session without one gets a new temporary folder; a cluster session without
    one is an error, because a machine-local folder would not survive the loss
    of that machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not re.match(r"local(\[|$)", sc.master):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an object store path) before running tableworks jobs"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tableworks-"))
    return sc.getCheckpointDir().rstrip("/")


def work_path(spark: SparkSession, *parts: str, unique: bool = True) -> str:
    """A path below the shared folder; ``unique`` appends a fresh id per call."""
    pieces = [shared_dir(spark), "tableworks", *parts]
    if unique:
        pieces.append(uuid.uuid4().hex)
    return "/".join(pieces)


def durable_path(spark: SparkSession, *parts: str) -> str:
    """A path that later sessions find again, for stored tables and stream checkpoints.

    It lies directly below the folder set as ``spark.checkpoint.dir``, whereas
    ``work_path`` lies below the subfolder that Spark makes for one application.
    """
    base = spark.sparkContext.getConf().get("spark.checkpoint.dir") or shared_dir(spark)
    return "/".join([base.rstrip("/"), "tableworks-state", *parts])


def ensure_schema(spark: SparkSession, schema: str = DEFAULT_SCHEMA) -> str:
    """Create a catalog schema if missing, placed in the shared folder.

    The location lies under the session's checkpoint folder, so a new session
    with an empty in-memory catalog never trips over folders left by an
    earlier one.
    """
    if not spark.catalog.databaseExists(schema):
        location = f"{shared_dir(spark)}/catalog/{schema}.db"
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}` LOCATION '{location}'")
    return schema


def ship_by_value(module_name: str) -> None:
    """Pickle a module's functions and classes by value when they are sent to
    Python workers, so executor code does not need this package installed on
    the workers (tasks carry the few functions they run)."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def read_stored(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table after refreshing its cached file listing.

    Streaming micro-batches run on a cloned session with its own relation
    cache, so a table rewritten there must be refreshed before another
    session reads it.
    """
    spark.catalog.refreshTable(name)
    return spark.read.table(name)


def scoped_name(base: str, data_dir: str) -> str:
    """A table name tied to one input folder: reruns over the same data merge
    into the same table, and different data sets never share one."""
    import hashlib
    import os

    digest = hashlib.sha1(os.path.abspath(data_dir).encode("utf-8")).hexdigest()[:10]
    return f"{base}_{digest}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute a small intermediate result once and reuse it: a reliable
    checkpoint in the shared folder, which also cuts the lineage so a lost
    executor never forces the expensive upstream scan to run again."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def cluster_settings(executors: int, cores_per_executor: int) -> dict[str, str]:
    """Spark settings suited to these jobs on a large cluster.

    Adaptive execution re-plans joins on measured sizes, coalesces small
    shuffle partitions and splits skewed ones; the initial shuffle width is
    sized to the cluster and AQE shrinks it when the data is small.  Times are
    UTC, as all timestamps in the tables are.
    """
    slots = executors * cores_per_executor
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(max(200, slots * 3)),
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "10000",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
