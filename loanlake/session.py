"""Session settings, working folders and size-checked broadcasts."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest estimated size of a join side that is shipped whole to every executor.
BROADCAST_MAX_BYTES = 64 * 1024 * 1024
# Largest row count of a counted side that is shipped whole to every executor.
BROADCAST_MAX_ROWS = 200_000

# Settings the jobs rely on: UTC wall clock, adaptive execution with skew splitting, listing in few tasks.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split a hot key even where the next step groups by the same key and needs a shuffle for it.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A kept intermediate result of few rows gets few partitions; by default it keeps all 200, each a file when written.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Many files or folders are listed by a few dozen tasks; by default each of them gets its own.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session to UTC and enable adaptive execution with skew-join splitting."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster this must be set to shared storage.  When it is unset (a local
    run), a private scratch folder is created and registered as the checkpoint
    directory so that ``DataFrame.checkpoint`` and written work tables have a home.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    context = spark.sparkContext
    if not root:
        root = context.getCheckpointDir()
    if not root:
        root = tempfile.mkdtemp(prefix="loanlake-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, below the checkpoint root."""
    path = f"{checkpoint_root(spark)}/loanlake-work/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a tables folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of a plan: file sizes propagated upward, an upper bound
    for the projections, filters and aggregates used here; no job is run."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Hint a broadcast only when the side's estimated size is within the bound.

    Larger sides are returned unchanged and the planner picks a sort-merge
    join, which adaptive execution can still split on skew or turn into a
    broadcast once real sizes are known.
    """
    try:
        size = estimated_bytes(df)
    except Exception:
        return df
    return F.broadcast(df) if size <= max_bytes else df


def broadcast_if_few(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast after counting the side, for small tables whose size the planner
    cannot estimate (an aggregate over large files is estimated at the files' size)."""
    return F.broadcast(df) if df.count() <= max_rows else df
