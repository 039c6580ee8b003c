"""Vectorized word tokenization and hashing for a text column."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from saleclock.llm.arrays import GOLDEN_GAMMA, byte_view, mix64, concat_ranges

WHITESPACE = b" \t\n\v\f\r"

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """Word hashes and byte offsets into the concatenated texts.

    The words of text i are the slice `first[i]:first[i + 1]`.
    """

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def find_words(texts: pa.Array, separators: bytes = WHITESPACE) -> Words:
    """Split texts on separator bytes and compute a 64-bit hash per word, ignoring ASCII case."""
    data, offsets = byte_view(texts)
    in_word = np.concatenate([[False], ~bytes_isin(data, separators), [False]])
    prev_in_word = in_word[:-1]
    next_in_word = in_word[1:]
    is_start = next_in_word & ~prev_in_word
    is_end = prev_in_word & ~next_in_word
    is_start[offsets], is_end[offsets] = next_in_word[offsets], prev_in_word[offsets]
    starts = np.flatnonzero(is_start)
    ends = np.flatnonzero(is_end)
    hashes = _hash_spans(data.tobytes().lower(), starts, ends - starts)
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets))


def ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every full sliding window of `ngram_size` consecutive words."""
    num_ngrams = max(0, len(hashes) - ngram_size + 1)
    combined = hashes[:num_ngrams].copy()
    for offset in range(1, ngram_size):
        combined *= GOLDEN_GAMMA
        combined += hashes[offset : offset + num_ngrams]
    return mix64(combined)


def bytes_isin(data: np.ndarray, byte_set: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in `data` that occur in `byte_set`."""
    lookup_table = bytes(value in byte_set for value in range(256))
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)


def sliding_uint64(data: bytes) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=1)


def _hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    windows = sliding_uint64(data)
    hashes = mix64(
        windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64)
    long_spans = np.flatnonzero(lengths > 8)
    tail_chunk_counts = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, tail_chunk_counts)
    offsets = 8 * concat_ranges(1, tail_chunk_counts)
    tail_chunks = (
        windows[starts[span_ids] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
    )
    np.add.at(hashes, span_ids, mix64(mix64(tail_chunks) + offsets.view(np.uint64)))
    return mix64(hashes)
