"""Build, write and read WARC records (ISO 28500) as DataFrames.

A record is stored in three columns that concatenate to its exact bytes: the WARC `header`, the
`http_head` (empty if the block is not an HTTP message), and the `payload`. Both headers include
their terminating blank line.
"""

import gzip
import io
import re
import zlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain
from typing import BinaryIO

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
)

from saleclock.llm import files
from saleclock.llm.columns import text_or_empty
from saleclock.llm.tasks import (
    CHUNK_BYTES,
    Batches,
    Columns,
    map_batches,
    split_batches_by_bytes,
)
from saleclock.sources.filesystem import qualify_path

RECORD_PARTS = ("header", "http_head", "payload")
RECORD_END = b"\r\n\r\n"

_PAGE_HEADER = (
    "WARC/1.1\r\n"
    "WARC-Type: response\r\n"
    "WARC-Record-ID: <urn:page:%s>\r\n"
    "WARC-Date: %s\r\n"
    "WARC-Target-URI: %s\r\n"
    "Content-Type: application/http; msgtype=response\r\n"
    "Content-Length: %s\r\n"
    "\r\n"
)
_PAGE_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_CONTENT_LENGTH = re.compile(rb"\nContent-Length:[ \t]*(\d+)", re.IGNORECASE)
_HTTP_CONTENT_TYPE = re.compile(
    rb"\nContent-Type:[ \t]*application/http", re.IGNORECASE
)
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")


def build_page_records(
    pages: DataFrame, fetched_at: str = "1970-01-01T00:00:00Z"
) -> DataFrame:
    """Build a response record from each row's `page_id`, `url` and `html`, with the id as `key`.

    Null html becomes an empty payload, a null url becomes `about:blank`, and line breaks in a url
    are percent-encoded. Rows with a null or duplicate id each produce a record. Other columns are
    ignored.
    """
    payload = text_or_empty("html").cast("binary")
    url = coalesce(col("url").cast("string"), lit("about:blank"))
    escaped_url = replace(replace(url, lit("\r"), lit("%0D")), lit("\n"), lit("%0A"))
    content_length = length(payload) + len(_PAGE_HTTP_HEAD)
    header = format_string(
        _PAGE_HEADER, "page_id", lit(fetched_at), escaped_url, content_length
    )
    return pages.select(
        col("page_id").cast("long").alias("key"),
        header.cast("binary").alias("header"),
        lit(_PAGE_HTTP_HEAD).alias("http_head"),
        payload.alias("payload"),
    )


def extract_page_id(record_id_col: str) -> Column:
    """Extract the page id from a record id created by `build_page_records`, or return null."""
    return regexp_extract(record_id_col, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")


def header_field(header: Column, name: str) -> Column:
    """Return the value of the named header field, or null if it is missing."""
    value = regexp_extract(header.cast("string"), rf"(?i)\n{name}:[ \t]*([^\r\n]*)", 1)
    return nullif(value, lit(""))


def with_header_fields(header: Column, fields: dict[str, Column]) -> Column:
    """Add or replace the given header fields. A null value removes the field."""
    names_pattern = "|".join(fields)
    base_header = regexp_replace(
        header.cast("string"), rf"(?i)\r?\n({names_pattern}):[^\r\n]*|[\r\n]+\z", ""
    )
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    return concat_ws("\r\n", base_header, *lines, lit("\r\n")).cast("binary")


def write_warc(records: DataFrame, output_dir: str, compression_level: int = 1) -> None:
    """Write each partition as `part-<number>.warc.gz`, with one gzip member per record.

    A Parquet manifest, `_files`, lists the written files and is committed to `output_dir` last.
    The manifest must not already exist.
    """
    root = qualify_path(records.sparkSession, output_dir)

    def write_partition(batches: Batches) -> Iterator[Columns]:
        chunks = split_batches_by_bytes(batches, "record")
        if (first_chunk := next(chunks, None)) is None:
            return
        filename = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
        record_count = 0
        with files.create(f"{root}/{filename}") as file:
            for chunk in chain([first_chunk], chunks):
                contents = chunk["record"].to_pylist()
                file.write(
                    b"".join(
                        zlib.compress(record, compression_level, 31)
                        for record in contents
                    )
                )
                record_count += len(chunk)
        yield {"name": [filename], "records": [record_count]}

    serialized = records.select(concat(*RECORD_PARTS, lit(RECORD_END)).alias("record"))
    map_batches(serialized, write_partition, "name string, records long").write.parquet(
        f"{output_dir}/_files"
    )


def read_warc(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read records from `.warc` and `.warc.gz` files, or from directories containing them.

    Spark lists the files and assigns them to partitions by size. Tasks stream them, so a file may
    be larger than memory. A corrupt or truncated record fails the read.
    """

    def read_files(batches: Batches) -> Iterator[Columns]:
        for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            with io.BufferedReader(files.open_file(path), CHUNK_BYTES) as file:
                stream = gzip.GzipFile(fileobj=file) if path.endswith(".gz") else file
                yield from _batch_records(parse_records(stream, path))

    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    schema = ", ".join(f"{part} binary" for part in RECORD_PARTS)
    return map_batches(reader.load(paths).select("path"), read_files, schema)


def parse_records(
    stream: BinaryIO, source_name: str
) -> Iterator[tuple[bytes, bytes, bytes]]:
    """Split a stream into records by Content-Length, regardless of what their blocks contain."""
    while line := stream.readline():
        lines = [line]
        while lines[-1].strip(b"\r\n"):
            lines.append(stream.readline())
        header = b"".join(lines)
        if not (
            header.startswith(b"WARC/")
            and (length_match := _CONTENT_LENGTH.search(header))
        ):
            raise ValueError(
                f"{source_name} holds something other than a record: {header[:80]!r}"
            )
        block = stream.read(int(length_match[1]))
        if stream.read(len(RECORD_END)) != RECORD_END:
            raise ValueError(
                f"{source_name} holds a record that does not end where it says"
            )
        blank_line = _HTTP_CONTENT_TYPE.search(header) and _BLANK_LINE.search(block)
        head_length = blank_line.end() if blank_line else 0
        yield header, block[:head_length], block[head_length:]


def _batch_records(records: Iterable[tuple[bytes, ...]]) -> Iterator[Columns]:
    buffer, buffered_bytes = [], 0
    for record in records:
        buffer.append(record)
        buffered_bytes += sum(map(len, record))
        if buffered_bytes >= CHUNK_BYTES:
            yield dict(zip(RECORD_PARTS, zip(*buffer)))
            buffer, buffered_bytes = [], 0
    if buffer:
        yield dict(zip(RECORD_PARTS, zip(*buffer)))
