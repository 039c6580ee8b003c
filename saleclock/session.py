"""Spark session setup and default configuration.

No job depends on these settings: results are the same in any session, regardless of time zone.
"""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_STEPS = 6
# Measured as compressed input: about three million log rows, which a task can sort in memory.
BYTES_PER_SHUFFLE_PARTITION = 32 * 1024 * 1024
# Capped because Spark tracks every partition of every map task. Above 2 TB, tasks spill instead.
MAX_SHUFFLE_PARTITIONS = 65_536

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_SHUFFLE_SIZING_SETTING = "spark.saleclock.sizeShufflesByInput"

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split a skewed join partition even if the next operator then needs its own shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike INT96, this encoding has row-group statistics, so time filters skip data.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The jobs share many stages; cache their generated code and let identical stages reuse it.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression dominates planning time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("saleclock").config(
        map={**DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def enable_shuffle_sizing(spark: SparkSession) -> None:
    """Let `scale_shuffle_partitions` manage the partition count, unless it is already set."""
    if spark.conf.get(_SHUFFLE_PARTITIONS_SETTING, None) is None:
        spark.conf.set(_SHUFFLE_SIZING_SETTING, "true")
        spark.conf.set(
            _SHUFFLE_PARTITIONS_SETTING, spark.sparkContext.defaultParallelism
        )


def scale_shuffle_partitions(
    spark: SparkSession, get_input_bytes: Callable[[], int]
) -> None:
    """Increase the shuffle partition count to fit an input table, if shuffle sizing is enabled."""
    if spark.conf.get(_SHUFFLE_SIZING_SETTING, None):
        target = min(
            get_input_bytes() // BYTES_PER_SHUFFLE_PARTITION, MAX_SHUFFLE_PARTITIONS
        )
        spark.conf.set(
            _SHUFFLE_PARTITIONS_SETTING,
            max(target, int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING))),
        )


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently, so that small stages do not leave executors idle.

    Returns their results in order. If a step fails, the others finish before its error is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
