"""Executor-side file I/O for formats that Spark has no writer for.

Works with any filesystem that Arrow supports: a shared mount, HDFS, S3, GCS or Azure.
"""

import os
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem


@contextmanager
def create(location: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it to `location` on success.

    A failed task leaves at most a hidden temporary file, and its retry rewrites the same output.
    """
    fs, path = _resolve_filesystem(location)
    parent_dir, file_name = posixpath.split(path)
    temp_path = f"{parent_dir}/.{file_name}.{uuid.uuid4().hex}"
    fs.create_dir(parent_dir)
    with fs.open_output_stream(temp_path, compression=None) as file:
        yield file
    fs.move(temp_path, path)


def open_file(location: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, path = _resolve_filesystem(location)
    return fs.open_input_file(path)


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style URI to an Arrow filesystem and path."""
    if location.startswith("file:"):
        return LocalFileSystem(), os.path.normpath(location.removeprefix("file:"))
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", location))
