"""Session settings and shared work folders.

Jobs that cut lineage or persist intermediate tables need a folder every
executor can reach.  On a cluster that is the folder named by
``spark.checkpoint.dir``; it is read from the session and only set here when
the session has none (for example in a local test run).
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

#: Settings the jobs are designed for.  AQE re-plans joins at run time and
#: splits skewed shuffle partitions (a shared platform domain can hold a large
#: share of all rows); the time zone pins dates and hourly windows to UTC.
#: Several stages are CPU-bound (similarity scoring, gram explosion), so AQE
#: may coalesce small shuffles only down to 256 KB partitions: small inputs
#: keep their parallelism while large ones still get the 64 MB advisory size.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256KB",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Apply :data:`RECOMMENDED_CONF` to a running session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, setting one if unset.

    The configured ``spark.checkpoint.dir`` wins.  Without one, a local
    session uses a folder under the SQL warehouse directory; on a cluster that
    folder may not be shared, so the setting is required there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
        configured = warehouse.rstrip("/") + "/_entitymerge_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def new_work_dir(spark: SparkSession, name: str) -> str:
    """Return a fresh, unique folder path for one run's intermediate output.

    The folder sits next to the session's checkpoint folder so that all
    executors can read and write it.  It is not created here; writers create
    it.
    """
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/entitymerge-work/{name}-{uuid.uuid4().hex[:12]}"


def table_path(data_dir: str, table: str) -> str:
    """Path of one Parquet table inside a data folder."""
    return os.path.join(data_dir, f"{table}.parquet")
