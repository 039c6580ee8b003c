"""Simple-8b encoding (Anh and Moffat, 2010): pack as many integers as fit into each 64-bit word.

A word's top four bits select the layout of its 60-bit payload. One selector is an escape: its
payload is an index into a list of values that need more than 60 bits. No word spans two blocks of
`BLOCK` values, so any range can be decoded from the offsets of its blocks.
"""

from typing import NamedTuple

import numpy as np

from saleclock.llm.arrays import lengths_to_offsets

BLOCK = 1024
PAYLOAD_BITS = 60
ESCAPE = 0

# Number of values per word and their bit width, indexed by selector.
VALUES_PER_WORD = np.array([1, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60, 120])
BITS_PER_VALUE = (60, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 0)


class EncodedBlocks(NamedTuple):
    """Encoded values, with block b stored in words[block_offsets[b] : block_offsets[b + 1]]."""

    words: np.ndarray
    block_offsets: np.ndarray
    escapes: np.ndarray


def encode(values: np.ndarray) -> EncodedBlocks:
    """Pack unsigned integers of up to 64 bits, filling each word greedily."""
    best_selectors = _best_selectors(values)
    starts = _word_starts(best_selectors)
    selectors = best_selectors[starts]
    words = selectors.astype(np.uint64) << PAYLOAD_BITS
    is_escape = selectors == ESCAPE
    words[is_escape] |= np.arange(is_escape.sum(), dtype=np.uint64)
    for selector in range(ESCAPE + 1, selectors.max(initial=0) + 1):
        word_idx = np.flatnonzero(selectors == selector)
        value_starts = starts[word_idx]
        packed = words[word_idx]
        for slot in range(VALUES_PER_WORD[selector]):
            packed |= (
                values[value_starts + slot].astype(np.uint64)
                << slot * BITS_PER_VALUE[selector]
            )
        words[word_idx] = packed
    block_offsets = np.searchsorted(starts, np.arange(0, len(values) + BLOCK, BLOCK))
    return EncodedBlocks(
        words, block_offsets, values[starts[is_escape]].astype(np.uint64)
    )


def decode(
    words: np.ndarray, escapes: np.ndarray, dtype: np.dtype = np.uint64
) -> np.ndarray:
    """Decode any range of words, vectorizing over words with the same selector."""
    selectors = (words >> PAYLOAD_BITS).astype(np.uint8)
    offsets = lengths_to_offsets(VALUES_PER_WORD[selectors])
    values = np.empty(offsets[-1], dtype)
    for selector in range(selectors.max(initial=0) + 1):
        word_idx = np.flatnonzero(selectors == selector)
        value_starts = offsets[word_idx]
        packed = words[word_idx]
        bits = BITS_PER_VALUE[selector]
        for slot in range(VALUES_PER_WORD[selector]):
            fields = (packed >> slot * bits) & ((1 << bits) - 1)
            values[value_starts + slot] = (
                escapes[fields] if selector == ESCAPE else fields
            )
    return values


def _best_selectors(values: np.ndarray) -> np.ndarray:
    """Return the selector that packs the most values into a word starting at each position."""
    size = len(values)
    remaining_in_block = np.tile(
        np.arange(BLOCK, 0, -1, dtype=np.int16), size // BLOCK + 1
    )[:size]
    selectors = np.zeros(size, np.uint8)
    window_max = values
    window_size = 1
    for count, bits in zip(VALUES_PER_WORD[1:].tolist(), BITS_PER_VALUE[1:]):
        while window_size < count:
            window_max = np.maximum(window_max[:-1], values[window_size:])
            window_size += 1
        fits = (window_max < 1 << bits) & (
            remaining_in_block[: len(window_max)] >= count
        )
        if not fits.any():
            break
        # If a selector fits, so do all lower ones, so the number that fit is the highest selector.
        selectors[: len(fits)] += fits
    return selectors


def _word_starts(selectors: np.ndarray) -> np.ndarray:
    """Return the index of each word's first value, scanning all blocks in lockstep."""
    is_word_start = np.zeros(len(selectors), bool)
    positions = np.arange(0, len(selectors), BLOCK)
    while len(positions):
        is_word_start[positions] = True
        positions = positions + VALUES_PER_WORD[selectors[positions]]
        positions = positions[(positions % BLOCK > 0) & (positions < len(selectors))]
    return np.flatnonzero(is_word_start)
