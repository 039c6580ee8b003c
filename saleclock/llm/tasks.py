"""Run NumPy and Arrow code inside Spark tasks, on chunks of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from itertools import groupby
from operator import itemgetter
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import saleclock
from saleclock.llm import files
from saleclock.llm.arrays import find_equal_runs, slice_by_size
from saleclock.operators.reshape import get_shuffle_partitions
from saleclock.scratch import materialize, new_scratch_path
from saleclock.sources.filesystem import qualify_path

Batches = Iterable[pa.RecordBatch]
Columns = Mapping[str, object]

# Intermediate arrays use tens of bytes of memory per byte of a chunk.
CHUNK_BYTES = 2 * 1024 * 1024
# Just under two chunks, since Spark ends a batch only after the row that reaches the limit.
SMALL_BATCH_BYTES = 4_000_000

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_contexts_with_package: WeakSet = WeakSet()
_ship_package_lock = Lock()


def map_batches(
    rows: DataFrame, function: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply `mapInArrow` with a function that yields mappings of column names to values."""
    with _ship_package_lock:
        _ship_package(rows.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Batches:
        for columns in function(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return rows.mapInArrow(process_partition, spark_schema)


def map_groups(
    rows: DataFrame,
    key: str,
    function: Callable[[pa.Table], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `function` to each group of rows sharing a key. The caller must bound the group size.

    Keys are consecutive integers, so assigning them to partitions round-robin balances the load.
    """

    def apply_to_groups(batches: Batches) -> Iterator[Columns]:
        for _, group in group_sorted_batches(batches, key):
            yield from function(pa.Table.from_batches(list(group)))

    partitioned = rows.repartitionById(
        get_shuffle_partitions(rows.sparkSession), col(key).cast("int")
    )
    return map_batches(partitioned.sortWithinPartitions(key), apply_to_groups, schema)


def group_sorted_batches(
    batches: Batches, *keys: str
) -> Iterator[tuple[tuple, Batches]]:
    """Lazily yield `(key, batches)` groups from batches that are sorted by integer keys."""

    def iter_key_slices() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            columns = [batch[key].to_numpy() for key in keys]
            for start, length in zip(*find_equal_runs(*columns)):
                yield tuple(int(column[start]) for column in columns), batch.slice(
                    start, length
                )

    for key, group in groupby(iter_key_slices(), itemgetter(0)):
        yield key, map(itemgetter(1), group)


def split_batches_by_bytes(
    batches: Batches, column: str, max_bytes: int = CHUNK_BYTES
) -> Batches:
    """Split batches so each holds at most `max_bytes` of `column`, or a single oversized value."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for chunk in slice_by_size(sizes, max_bytes):
            yield batch[chunk]


def materialize_and_clean_shuffle(rows: DataFrame) -> DataFrame:
    """Materialize the rows in the shared scratch directory and clean up upstream shuffle files."""
    with _temporary_conf(rows.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return materialize(rows)


def small_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit the Arrow batches sent to Python to a few megabytes for jobs run in this context.

    The JVM and Python hold several copies of each batch, all in off-heap memory.
    """
    return _temporary_conf(spark, _BATCH_BYTES_CONF, str(SMALL_BATCH_BYTES))


@contextmanager
def _temporary_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def _ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per SparkContext, so it need not be installed."""
    context = spark.sparkContext
    if context in _contexts_with_package:
        return
    package_dir = Path(saleclock.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    archive_path = (
        f"{qualify_path(spark, new_scratch_path(spark))}/saleclock-modules.zip"
    )
    with files.create(archive_path) as file:
        file.write(buffer.getvalue())
    context.addPyFile(archive_path)
    _contexts_with_package.add(context)
