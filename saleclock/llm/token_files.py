"""Read and write a corpus as one stream of token ids in Simple-8b files, ordered by document id.

A dataset directory contains `data/part-<number>.s8b` files and a Parquet table `index` with one row
per file segment. The index is committed last, so its presence marks the dataset as complete. A
segment holds whole documents and consists of little-endian 64-bit integers:

    header         the bytes `S8BTOK01`, then the counts of documents, blocks, escapes and words
    block offsets  the word offset of each block of 1,024 ids, plus the end offset of the last
    escapes        the values too wide to pack into a word
    words          the packed ids
    documents      per document: its id, a null flag (1 if the id is null, else 0), its token count
"""

import struct
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, least, lit

from saleclock.llm import files, simple8b
from saleclock.llm.arrays import to_binary_array, lengths_to_offsets
from saleclock.llm.columns import select_id_and_text
from saleclock.llm.tasks import Batches, Columns, map_batches, split_batches_by_bytes
from saleclock.llm.tokens import (
    TOKEN_ID_DTYPE,
    TOKEN_CHUNK_BYTES,
    append_end_id,
    load_encoder,
    broadcast_tokenizer,
)
from saleclock.operators.reshape import get_shuffle_partitions
from saleclock.operators.windows import RunningSum, with_window_values
from saleclock.sources.filesystem import qualify_path

MAGIC = b"S8BTOK01"
_HEADER = struct.Struct("<8s4Q")
_INDEX_SCHEMA = "part int, position long, documents long, tokens long"


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int
) -> None:
    """Tokenize each text in full, append `end_id`, and write the token ids to a new directory.

    Null or empty text produces only the end id. Null document ids sort first, and rows with
    duplicate ids are all written, ordered by text. Other columns are ignored. Empty input produces
    an empty index and no data files. Each task writes one `doc_id` range, a few MB at a time.
    """
    spark = docs.sparkSession
    definition = broadcast_tokenizer(spark, tokenizer_path)
    root = qualify_path(spark, path)

    def write_partition(batches: Batches) -> Iterator[Columns]:
        chunks = split_batches_by_bytes(batches, "text", TOKEN_CHUNK_BYTES)
        if (first_chunk := next(chunks, None)) is None:
            return
        encoder = load_encoder(definition.value)
        partition_id = TaskContext.get().partitionId()
        with files.create(_data_file_path(root, partition_id)) as file:
            for chunk in chain([first_chunk], chunks):
                ids, offsets = append_end_id(*encoder.encode(chunk["text"]), end_id)
                counts = {"documents": [len(chunk)], "tokens": [len(ids)]}
                yield {"part": [partition_id], "position": [file.tell()], **counts}
                file.write(_serialize_segment(chunk["doc_id"], ids, offsets))

    sorted_docs = (
        select_id_and_text(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    map_batches(sorted_docs, write_partition, _INDEX_SCHEMA).write.parquet(
        f"{path}/index"
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document with `doc_id`, its stream offset `start`, `n_tokens` and `ids`.

    `ids` is a single binary value of little-endian unsigned 32-bit integers.
    """
    root = qualify_path(spark, path)

    def read_partition(batches: Batches) -> Iterator[Columns]:
        for entry, segment in _open_segments(root, batches):
            doc_ids, lengths = segment.documents()
            offsets = lengths_to_offsets(lengths)
            yield {
                "doc_id": doc_ids,
                "start": entry["start"] + offsets[:-1],
                "n_tokens": lengths,
                "ids": to_binary_array(segment.ids(0, entry["tokens"]), offsets),
            }

    schema = "doc_id long, start long, n_tokens long, ids binary"
    return map_batches(
        _repartition_segments(_read_segment_index(spark, path)), read_partition, schema
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read the range `[start, stop)` of the token stream as rows of `start` and `ids`.

    Only the blocks that overlap the range are fetched and decoded.
    """
    root = qualify_path(spark, path)

    def read_partition(batches: Batches) -> Iterator[Columns]:
        for entry, segment in _open_segments(root, batches):
            local_start = max(start - entry["start"], 0)
            ids = segment.ids(local_start, min(stop - entry["start"], entry["tokens"]))
            yield {"start": [entry["start"] + local_start], "ids": [ids.tobytes()]}

    overlaps = greatest("start", lit(start)) < least("stop", lit(stop))
    overlapping_segments = _repartition_segments(
        _read_segment_index(spark, path).where(overlaps)
    )
    return map_batches(overlapping_segments, read_partition, "start long, ids binary")


class SegmentReader:
    """Random-access reader for the segment at a given byte offset of an open file."""

    def __init__(self, file: pa.NativeFile, position: int):
        self._file = file
        self._body = position + _HEADER.size
        magic, num_docs, num_blocks, num_escapes, num_words = _HEADER.unpack(
            file.read_at(_HEADER.size, position)
        )
        if magic != MAGIC:
            raise ValueError(f"No token segment starts at byte {position}")
        section_offsets = lengths_to_offsets(
            [num_blocks + 1, num_escapes, num_words, 3 * num_docs]
        ).tolist()
        _, self._escapes, self._words, self._documents, self._end = section_offsets

    def documents(self) -> tuple[pa.Array, np.ndarray]:
        """Return the document ids and their token counts."""
        table = self._numbers(self._documents, self._end).view("<i8").reshape(-1, 3)
        return pa.array(table[:, 0], mask=table[:, 1] == 1), table[:, 2]

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Decode the segment's token ids in the range `[start, stop)`."""
        first_block, offset_in_block = divmod(start, simple8b.BLOCK)
        block_offsets = self._numbers(
            first_block, -(-stop // simple8b.BLOCK) + 1
        ).tolist()
        words = self._numbers(
            self._words + block_offsets[0], self._words + block_offsets[-1]
        )
        ids = simple8b.decode(
            words, self._numbers(self._escapes, self._words), TOKEN_ID_DTYPE
        )
        return ids[offset_in_block : offset_in_block + stop - start]

    def _numbers(self, start: int, stop: int) -> np.ndarray:
        buffer = self._file.read_at(8 * (stop - start), self._body + 8 * start)
        return np.frombuffer(buffer, "<u8", stop - start)


def _serialize_segment(
    doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
) -> bytes:
    words, block_offsets, escapes = simple8b.encode(token_ids)
    null_mask = doc_ids.is_null().to_numpy(zero_copy_only=False)
    documents = np.column_stack(
        [doc_ids.fill_null(0).to_numpy(), null_mask, np.diff(offsets)]
    )
    header = _HEADER.pack(
        MAGIC, len(documents), len(block_offsets) - 1, len(escapes), len(words)
    )
    sections = (block_offsets, escapes, words, documents)
    return b"".join(
        [header, *(section.astype("<u8").tobytes() for section in sections)]
    )


def _read_segment_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the index and add each segment's `start` and `stop` offsets in the token stream."""
    index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/index")
    with_stop = with_window_values(
        index, {"stop": RunningSum("tokens")}, [], ["position"], "part"
    )
    return with_stop.withColumn("start", col("stop") - col("tokens"))


def _repartition_segments(segments: DataFrame) -> DataFrame:
    """Set an explicit partition count, since each small index row represents megabytes of data."""
    return segments.repartition(
        get_shuffle_partitions(segments.sparkSession), "part", "position"
    )


def _open_segments(root: str, batches: Batches) -> Iterator[tuple[dict, SegmentReader]]:
    for batch in batches:
        for entry in batch.to_pylist():
            with files.open_file(_data_file_path(root, entry["part"])) as file:
                yield entry, SegmentReader(file, entry["position"])


def _data_file_path(root: str, partition_id: int) -> str:
    return f"{root}/data/part-{partition_id:06d}.s8b"
