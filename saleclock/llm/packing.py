"""Pack documents into training sequences using bounded-space best fit (Csirik and Johnson, 2001).

Only documents longer than a sequence are split. The corpus is hash-partitioned into streams of a
few thousand documents, so every stream has the same length distribution regardless of input layout.
Each stream is packed in a single pass with a bounded number of open sequences.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    expr,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from saleclock.llm.arrays import to_binary_array, lengths_to_offsets
from saleclock.llm.columns import select_id_and_text
from saleclock.llm.tasks import (
    Batches,
    Columns,
    group_sorted_batches,
    map_batches,
    split_batches_by_bytes,
)
from saleclock.llm.tokens import (
    TOKEN_CHUNK_BYTES,
    Encoder,
    append_end_id,
    load_encoder,
    broadcast_tokenizer,
)
from saleclock.operators.reshape import get_shuffle_partitions

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, sequence_id long, offset long, ids binary"


class BestFitPacker:
    """Online best-fit bin packer that closes the fullest bin when more than `open_bins` are open.

    Bit f of a bitmask is set if any open bin has exactly f free slots. The best fit is therefore
    the lowest set bit at or above an item's length, and the fullest bin is the lowest set bit.
    """

    def __init__(self, capacity: int, open_bins: int):
        self.bins = 0
        self._capacity = capacity
        self._may_open = open_bins
        self._free_bits = 0
        self._bins_by_free: dict[int, list[int]] = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """Assign an item to a bin and return the bin id and the item's offset within it."""
        if fit_mask := self._free_bits >> length:
            free = length + _lowest_set_bit(fit_mask)
            bin_id = self._take(free)
        else:
            free, bin_id = self._capacity, self.bins
            self.bins += 1
        if free > length:
            self._keep_open(bin_id, free - length)
        return bin_id, self._capacity - free

    def _keep_open(self, bin_id: int, free: int) -> None:
        self._bins_by_free[free].append(bin_id)
        self._free_bits |= 1 << free
        self._may_open -= 1
        if self._may_open < 0:
            self._take(_lowest_set_bit(self._free_bits))

    def _take(self, free: int) -> int:
        bin_ids = self._bins_by_free[free]
        if len(bin_ids) == 1:
            self._free_bits ^= 1 << free
        self._may_open += 1
        return bin_ids.pop()


class _Piece(NamedTuple):
    doc_id: int | None
    start: int
    ids: np.ndarray


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    capacity: int = 2048,
    open_bins: int = 2048,
    lookahead: int = 8192,
    stream_documents: int = 4096,
) -> DataFrame:
    """Tokenize each text in full, append `end_id`, and pack the resulting pieces into sequences.

    Returns one row per piece: `doc_id`, `piece`, `start` within the document, `length`,
    `sequence_id`, `offset` within the sequence, and `ids` as little-endian uint32 values. Up to
    `lookahead` pieces are buffered and packed longest first, so short pieces fill the gaps.

    A null or empty text produces one piece containing only the end id. Duplicate rows and rows with
    a null id are each packed in full. Other columns are ignored, and empty input gives empty output.
    Ties are broken by id and text, so the result is independent of input order and partitioning.
    """
    spark = docs.sparkSession
    texts_df = select_id_and_text(docs)
    tokenizer_broadcast = broadcast_tokenizer(spark, tokenizer)
    n_streams = max(1, -(-texts_df.count() // stream_documents))

    def pack_streams(batches: Batches) -> Iterator[Columns]:
        for (stream_id,), group in group_sorted_batches(batches, "stream"):
            packer = BestFitPacker(capacity, open_bins)
            pieces = _tokenize_and_split(
                group, load_encoder(tokenizer_broadcast.value), end_id, capacity
            )
            while buffer := sorted(
                islice(pieces, lookahead), key=lambda piece: -len(piece.ids)
            ):
                for start in range(0, len(buffer), 512):
                    yield _pack_pieces(
                        buffer[start : start + 512], packer, stream_id << 32, capacity
                    )

    stream_col = pmod(xxhash64("doc_id", "text"), lit(n_streams)).cast("int")
    partitioned_df = (
        texts_df.withColumn("stream", stream_col)
        .repartitionById(min(n_streams, 4 * get_shuffle_partitions(spark)), "stream")
        .sortWithinPartitions("stream", "doc_id", "text")
    )
    return map_batches(partitioned_df, pack_streams, _PIECE_SCHEMA)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its `length`, token `ids`, and `documents` by offset."""
    return pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
        sort_array(collect_list(struct("offset", "doc_id", "piece"))).alias(
            "documents"
        ),
    )


def _tokenize_and_split(
    batches: Batches, encoder: Encoder, end_id: int, capacity: int
) -> Iterator[_Piece]:
    for chunk in split_batches_by_bytes(batches, "text", TOKEN_CHUNK_BYTES):
        token_ids, offsets = append_end_id(*encoder.encode(chunk["text"]), end_id)
        for doc_id, doc_tokens in zip(
            chunk["doc_id"].to_pylist(), np.split(token_ids, offsets[1:-1])
        ):
            for start in range(0, len(doc_tokens), capacity):
                yield _Piece(doc_id, start, doc_tokens[start : start + capacity])


def _pack_pieces(
    pieces: Iterable[_Piece],
    packer: BestFitPacker,
    base_sequence_id: int,
    capacity: int,
) -> Columns:
    doc_ids, starts, token_ids = zip(*pieces)
    lengths = [len(piece_tokens) for piece_tokens in token_ids]
    bin_ids, offsets = np.array([packer.place(length) for length in lengths]).T
    return {
        "doc_id": doc_ids,
        "piece": np.array(starts) // capacity,
        "start": starts,
        "length": lengths,
        "sequence_id": base_sequence_id + bin_ids,
        "offset": offsets,
        "ids": to_binary_array(np.concatenate(token_ids), lengths_to_offsets(lengths)),
    }


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1
