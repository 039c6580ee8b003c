"""Materialization and caching of intermediate results, resilient to executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from saleclock.errors import SharedStorageError

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    If none is configured, only a local session falls back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise SharedStorageError(
            f"Set {SHARED_FOLDER_SETTING} to a folder all executors can reach"
        )
    sc.setCheckpointDir(_get_process_temp_folder().name)
    return sc.getCheckpointDir()


@cache
def _get_process_temp_folder() -> tempfile.TemporaryDirectory:
    """Return a temporary folder that lasts for the lifetime of this process."""
    return tempfile.TemporaryDirectory(prefix="saleclock-", ignore_cleanup_errors=True)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under a per-application folder, which can be cleaned up as a unit."""
    app_id = spark.sparkContext.applicationId
    return (
        f"{get_shared_folder(spark).rstrip('/')}/saleclock-{app_id}/{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame, *partition_by: str) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back to truncate its lineage.

    Unlike a checkpoint, Parquet is compressed, supports column pruning, and gives the planner
    accurate size statistics. Filters on a `partition_by` column benefit from partition pruning.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark)
    df.write.parquet(path, partitionBy=list(partition_by) or None)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def caching() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that eagerly persists DataFrames, and unpersist them on exit.

    This leaves no files behind, so it suits steps that repeat indefinitely, such as micro-batches.
    The planner gets accurate size statistics, and lost partitions are recomputed from lineage.
    """
    with ExitStack() as stack:

        def persist(df: DataFrame) -> DataFrame:
            stack.callback(df.persist().unpersist)
            df.count()
            return df

        yield persist
