"""A file-based warehouse of named tables that jobs read and write."""

import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from saleclock.errors import MissingTablesError
from saleclock.operators.reshape import create_literal_df
from saleclock.scratch import new_scratch_path
from saleclock.session import scale_shuffle_partitions
from saleclock.sources import filesystem
from saleclock.sources.commits import Commit, CommitFolder
from saleclock.sources.folders import read_documents, read_listings, stream_documents
from saleclock.sources.schemas import CSV_TABLES, DERIVED_COLUMNS, PARQUET_TABLES
from saleclock.sources.staging import read_csv, write_csv

_PARQUET_SUFFIX = ".parquet"
_FILES_SUFFIX = ".files"
_FILE_READERS = {
    "listing_pastes": read_listings,
    "info_documents": read_documents,
    "history_documents": read_documents,
}


@dataclass(frozen=True)
class StagedWrite:
    """An uncommitted write that can be validated before it becomes visible to readers."""

    rows: DataFrame
    table: CommitFolder
    commit: Commit

    def publish(self) -> DataFrame:
        self.table.finish(self.commit)
        return self.rows


class Warehouse:
    """Tables under a root folder, with an optional `source` folder as a read-only fallback.

    Within each folder, a table resolves to the first of these that exists:

    * `<name>`, a folder of versions written by jobs, of which the latest is read;
    * `<name>.parquet`, an externally produced Parquet file or folder;
    * `<name>.files`, for listings and documents: a folder of raw text or JSON files.
    """

    def __init__(self, spark: SparkSession, root: str, source: str | None = None):
        self.spark = spark
        self._folders = [str(folder).rstrip("/") for folder in (root, source) if folder]
        self.root = self._folders[0]

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def commits(self, name: str) -> CommitFolder:
        return CommitFolder(self.spark, self.path(name))

    def has(self, name: str) -> bool:
        return bool(self._find(name))

    def has_written(self, name: str) -> bool:
        """Return whether the table has a committed version under the root."""
        return bool(self.commits(name).current())

    def locate(self, *names: str) -> dict[str, list[str]]:
        """Return each table's current data paths, or raise one error listing all missing tables."""
        locations = {name: self._find(name) for name in names}
        if missing := [name for name, paths in locations.items() if not paths]:
            raise MissingTablesError(self._folders[-1], missing)
        return locations

    def read(self, name: str) -> DataFrame:
        return self.read_all(name)[0]

    def read_all(self, *names: str) -> list[DataFrame]:
        """Read the named tables, applying their declared schemas where available."""
        return [self._load(name, paths) for name, paths in self.locate(*names).items()]

    def read_or_empty(self, name: str) -> DataFrame:
        """Read a table, or return an empty DataFrame with its declared schema if it is missing."""
        if self.has(name):
            return self.read(name)
        return create_literal_df(self.spark, [], PARQUET_TABLES[name])

    def read_delivered(self, name: str) -> DataFrame:
        """Like `read_or_empty`, but read only external data, ignoring versions written by jobs."""
        if paths := self._find(name, stored=False):
            return self._load(name, paths)
        return create_literal_df(self.spark, [], PARQUET_TABLES[name])

    def stream(self, name: str, batch_bytes: int) -> DataFrame:
        """Stream the existing and newly arriving files of a table in the source folder.

        For a versioned table, only existing commits are read; a restart picks up later ones.
        """
        paths = self._source().locate(name)[name]
        scale_shuffle_partitions(
            self.spark, lambda: min(self._measure(paths), batch_bytes)
        )
        # By default, Spark skips late files that are more than a week older than the newest file.
        reader = self.spark.readStream.options(
            maxFileAge="36500d", maxBytesPerTrigger=batch_bytes
        )
        if folder := self.loose_files(name):
            return stream_documents(reader, folder)
        # A glob lets the path match a single file as well as one or more folders.
        basenames = ",".join(posixpath.basename(path) for path in paths)
        return reader.schema(PARQUET_TABLES[name]).parquet(
            f"{posixpath.dirname(paths[0])}/{{{basenames}}}"
        )

    def loose_files(self, name: str) -> str | None:
        """Return a source table's folder if it consists of raw text or JSON files, else None."""
        return next(
            (
                path
                for path in self._source()._find(name)
                if path.endswith(_FILES_SUFFIX)
            ),
            None,
        )

    def draft(self, name: str, rows: DataFrame) -> StagedWrite:
        """Stage a new version of the table without committing it."""
        return self._write(name, rows, full=True)

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Atomically replace the table's contents and return the stored rows."""
        return self.draft(name, rows).publish()

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Atomically append to a table under the root and return the newly stored rows."""
        return self._write(name, rows, full=False).publish()

    def _source(self) -> "Warehouse":
        return Warehouse(self.spark, self._folders[-1])

    def _write(self, name: str, rows: DataFrame, *, full: bool) -> StagedWrite:
        table = self.commits(name)
        commit = table.begin(table.next_number(), full=full)
        if name in CSV_TABLES:
            write_csv(rows, commit.folder)
        else:
            rows.write.parquet(commit.folder)
        return StagedWrite(
            self._load(name, [commit.folder], rows.schema), table, commit
        )

    def _find(self, name: str, stored: bool = True) -> list[str]:
        suffixes = (
            (_PARQUET_SUFFIX, _FILES_SUFFIX)
            if name in _FILE_READERS
            else (_PARQUET_SUFFIX,)
        )
        for folder in self._folders:
            if stored and (
                commits := CommitFolder(self.spark, f"{folder}/{name}").current()
            ):
                return [commit.folder for commit in commits]
            for suffix in suffixes:
                if filesystem.exists(self.spark, path := f"{folder}/{name}{suffix}"):
                    return [path]
        return []

    def _load(
        self, name: str, paths: list[str], write_schema: StructType | None = None
    ) -> DataFrame:
        scale_shuffle_partitions(self.spark, lambda: self._measure(paths))
        if paths[0].endswith(_FILES_SUFFIX):
            return _FILE_READERS[name](self.spark, paths[0])
        if name in CSV_TABLES:
            return read_csv(self.spark, paths, CSV_TABLES[name])
        schema = write_schema or PARQUET_TABLES.get(name)
        if name in DERIVED_COLUMNS and not (
            write_schema or paths[0].endswith(_PARQUET_SUFFIX)
        ):
            schema = f"{schema}, {DERIVED_COLUMNS[name]}"
        return (self.spark.read.schema(schema) if schema else self.spark.read).parquet(
            *paths
        )

    def _measure(self, paths: list[str]) -> int:
        return sum(filesystem.get_total_bytes(self.spark, path) for path in paths)


def open_warehouse(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> Warehouse:
    """Open a warehouse that writes to `out_dir`, or to a new scratch folder by default.

    Tables in `out_dir` take precedence over `data_dir`, so jobs can be chained by sharing it.
    """
    return Warehouse(spark, out_dir or new_scratch_path(spark), source=data_dir)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return Warehouse(spark, data_dir).read(name)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return Warehouse(spark, data_dir).read_all(*names)
