"""I/O for folders of raw files: one JSON document per game, or text files of pasted listings."""

import math
import uuid
import zlib
from collections.abc import Iterator

from pyarrow import RecordBatch, fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    lit,
    raise_error,
    regexp_replace,
    replace,
    split,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from saleclock.functions.documents import DOCUMENT_SUFFIX
from saleclock.operators.reshape import create_label_df
from saleclock.sources import filesystem

# Rejects path traversal and names that Spark's file listing treats as hidden.
_SAFE_NAME_PATTERN = r"^[^._/\\:][^/\\:]*\z"
_DOCUMENT_OPTIONS = {"wholetext": True, "pathGlobFilter": f"*{DOCUMENT_SUFFIX}"}
_FILE_PATH_COLUMN = "_metadata.file_path"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# Spark estimates the cost of opening a file at 4 MB, so a split holds only about 30 documents.
SPLITS_PER_TASK = 64
_PATHS_PER_ROW = 1000


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per JSON file, including empty files, with document columns and `byte_count`."""
    files = spark.read.options(**_DOCUMENT_OPTIONS).format("text").load(folder)
    return _as_documents(files).unionByName(find_empty_documents(spark, folder))


def stream_documents(reader: DataStreamReader, folder: str) -> DataFrame:
    """Stream non-empty JSON files from a folder, recursively. Files must be written atomically."""
    reader = reader.options(**_DOCUMENT_OPTIONS, recursiveFileLookup=True)
    # Unlike the text reader, binaryFile does not copy the Hadoop configuration for every file.
    files = reader.format("binaryFile").schema(_BINARY_FILE_SCHEMA).load(folder)
    return _as_documents(files.withColumn("value", col("content").cast("string")))


def coalesce_small_files(df: DataFrame) -> DataFrame:
    """Coalesce a document scan so that each task reads many splits while all cores stay busy."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    tasks_per_core = math.ceil(
        df.rdd.getNumPartitions() / (num_cores * SPLITS_PER_TASK)
    )
    return df.coalesce(num_cores * max(tasks_per_core, 1))


def find_empty_documents(
    spark: SparkSession, folder: str, recursive: bool = False
) -> DataFrame:
    """Find zero-byte JSON files, which Spark lists but never scans. Their `fetched_at` is null."""
    reader = spark.read.options(**_DOCUMENT_OPTIONS, recursiveFileLookup=recursive)
    files = reader.format("binaryFile").load(folder)
    paths = filesystem.list_input_files(files)
    # The planner traverses every row of a literal table, so pack many paths into each row.
    offsets = range(0, len(paths), _PATHS_PER_ROW)
    chunks = create_label_df(
        spark, "lot", ("\n".join(paths[i : i + _PATHS_PER_ROW]) for i in offsets)
    )
    listed_paths = chunks.select(explode(split("lot", "\n")).alias("path"))
    scanned_paths = coalesce_small_files(
        files.select(_strip_scheme_and_host(_FILE_PATH_COLUMN))
    )
    empty_files = listed_paths.select(_strip_scheme_and_host("path")).subtract(
        scanned_paths
    )
    return empty_files.select(
        _percent_decode(substring_index("path", "/", -1)).alias("file_name"),
        lit(None).cast("timestamp").alias("fetched_at"),
        lit("").alias("body"),
        lit(0).cast("long").alias("byte_count"),
    )


def read_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Read UTF-8 listing files as one row per line, with `file_name` and `raw_text`."""
    return spark.read.text(folder).select(_file_name(), col("value").alias("raw_text"))


def write_documents(documents: DataFrame, folder: str) -> None:
    """Write documents with `land_documents`, failing if the folder already exists."""
    if filesystem.exists(documents.sparkSession, folder):
        raise FileExistsError(folder)
    land_documents(documents, folder)


def land_documents(documents: DataFrame, folder: str, num_buckets: int = 0) -> None:
    """Write each `body` to a file named `file_name`, from the executors.

    Each file is renamed into place once complete, and task retries are idempotent. With
    `num_buckets`, files are hashed by name into that many subfolders for parallel listing.
    """
    spark = documents.sparkSession
    filesystem.touch(spark, f"{folder}/_STARTED")
    location = filesystem.qualify_path(spark, folder).removeprefix("file:")

    def write_files(batches: Iterator[RecordBatch]) -> Iterator[RecordBatch]:
        arrow_fs, root = fs.FileSystem.from_uri(location)
        temp_name = f".{uuid.uuid4().hex}"
        bucket_dirs = [f"{root}/{bucket:03d}" for bucket in range(num_buckets)]
        for target_dir in bucket_dirs:
            arrow_fs.create_dir(target_dir)
        for batch in batches:
            for name, body in zip(
                batch["file_name"].to_pylist(), batch["body"].to_pylist()
            ):
                target_dir = (
                    bucket_dirs[zlib.crc32(name.encode()) % num_buckets]
                    if num_buckets
                    else root
                )
                with arrow_fs.open_output_stream(
                    f"{target_dir}/{temp_name}", compression=None
                ) as file:
                    file.write(body)
                arrow_fs.move(f"{target_dir}/{temp_name}", f"{target_dir}/{name}")
            yield batch.select(["file_name"])

    name = col("file_name")
    invalid_name_error = raise_error(concat(lit("Not a plain file name: "), name))
    files = documents.select(
        when(name.rlike(_SAFE_NAME_PATTERN), name)
        .otherwise(invalid_name_error)
        .alias("file_name"),
        col("body").cast("binary"),
    )
    files.mapInArrow(write_files, "file_name string").write.format("noop").mode(
        "append"
    ).save()
    filesystem.touch(spark, f"{folder}/_SUCCESS")


def _as_documents(files: DataFrame) -> DataFrame:
    return files.select(
        _file_name(),
        col("_metadata.file_modification_time").alias("fetched_at"),
        col("value").alias("body"),
        col("_metadata.file_size").alias("byte_count"),
    ).where("byte_count > 0")


def _file_name() -> Column:
    return _percent_decode(col("_metadata.file_name")).alias("file_name")


def _strip_scheme_and_host(path_col: str) -> Column:
    """Strip the URI scheme and host, which Spark formats inconsistently."""
    return regexp_replace(path_col, r"^[^/]*:(//[^/]*)?", "").alias("path")


def _percent_decode(name: Column) -> Column:
    """Decode a percent-encoded file name, preserving plus signs, which Spark does not encode."""
    return url_decode(replace(name, lit("+"), lit("%2B")))
