"""Spark session settings, and shared storage so intermediate results survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Shuffle files are never reread once a table is written, so their disk space is freed immediately.
_MATERIALIZE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


# The library accepts any SparkSession; its CLI commands create theirs with ``SETTINGS``.


@contextmanager
def unless_set(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_file_listing_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings to list files with one task per core, not the default one per directory."""
    parallelism = str(spark.sparkContext.defaultParallelism)
    return {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}


def run_concurrently[T](*actions: Callable[[], T]) -> list[T]:
    """Run independent actions concurrently, so that straggler tasks do not leave cores idle.

    Returns their results in order. If one fails, the others finish before its error is raised.
    """
    inherit_job_group = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [pool.submit(inherit_job_group(action)) for action in actions]
    return [future.result() for future in futures]


# Intermediate results are written to the cluster's shared directory to survive executor loss.


def resolve_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, and use it for checkpoints if none is set.

    It must be configured except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir
    if not shared_dir:
        if not is_single_machine(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="parcelworks-")
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared directory."""
    return f"{resolve_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory so it can be reused without recomputation."""
    resolve_shared_folder(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, row_group_bytes: int | None = None) -> DataFrame:
    """Like ``materialize``, but write a Parquet table so the planner knows its actual size.

    Jobs write out an aggregate before joining it back to its source rows. A direct join would reuse
    the aggregate's partitioning, which prevents AQE from splitting skewed partitions. Once written,
    it is broadcast if small enough, and otherwise shuffled with skew join optimization.
    """
    path = new_scratch_path(df.sparkSession, "table")
    options = {"parquet.block.size": row_group_bytes} if row_group_bytes else {}
    with unless_set(df.sparkSession, _MATERIALIZE_SETTINGS):
        df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
