"""Tokenize text inside Spark tasks using a tokenizer file from the `tokenizers` library.

The library spends most of its time re-encoding words it has already seen. When a tokenizer provably
encodes each word independently, workers cache token ids per word and call it only on cache misses.
The ids are identical to those from encoding whole texts, the fallback for all other tokenizers.
"""

import json
import os
import string
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from saleclock.llm.arrays import (
    to_binary_array,
    byte_view,
    lengths_to_offsets,
    concat_ranges,
)
from saleclock.llm.words import WHITESPACE, bytes_isin

TOKEN_ID_DTYPE = np.dtype("<u4")
# Larger chunks deduplicate more words, but use tens of bytes of memory per input byte.
TOKEN_CHUNK_BYTES = 3 * 1024 * 1024
# Each cached word takes about 50 bytes.
MAX_CACHED_WORDS = 1_500_000

# Pipeline steps of tokenizers that lowercase text and split it into letters, digits and symbols.
_WORD_WISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_WISE_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_PUNCTUATION = b".,;:!?"
_WORDS_PER_CALL = 64

Encoded = tuple[np.ndarray, np.ndarray]


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer file (a few megabytes), which only needs to exist on the driver.

    Relative paths are resolved against the TOKENIZER_DIR environment variable.
    """
    tokenizer_file = Path(os.environ.get("TOKENIZER_DIR", ""), path)
    return spark.sparkContext.broadcast(tokenizer_file.read_text(encoding="utf-8"))


@lru_cache(maxsize=1)
def load_encoder(definition: str) -> "Encoder":
    """Build an encoder from a tokenizer's JSON definition and cache it across tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encoder_cls = WordWiseEncoder if _is_word_wise(json.loads(definition)) else Encoder
    return encoder_cls(Tokenizer.from_str(definition))


def append_end_id(ids: np.ndarray, offsets: np.ndarray, end_id: int) -> Encoded:
    """Append `end_id` to each text's token ids and adjust the offsets."""
    return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


class Encoder:
    """Encodes whole texts, without special tokens, padding or truncation."""

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_padding()
        tokenizer.no_truncation()
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> Encoded:
        """Return the concatenated token ids and per-text offsets. Nulls are treated as empty."""
        return self._ask(texts.cast(pa.binary()).fill_null(b"").to_pylist())

    def _ask(self, texts: list[bytes]) -> Encoded:
        id_lists = []
        for start in range(0, len(texts), 256):
            batch = [
                text.decode(errors="replace") for text in texts[start : start + 256]
            ]
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            id_lists += [encoding.ids for encoding in encodings]
        offsets = lengths_to_offsets(
            np.fromiter(map(len, id_lists), np.int64, len(id_lists))
        )
        return (
            np.fromiter(chain.from_iterable(id_lists), TOKEN_ID_DTYPE, offsets[-1]),
            offsets,
        )


class WordWiseEncoder(Encoder):
    """Caches token ids per word. When full, evicts the newer half, which holds the rarer words."""

    def __init__(self, tokenizer: Tokenizer, capacity: int = MAX_CACHED_WORDS):
        super().__init__(tokenizer)
        self._capacity = capacity
        self._words = pa.array([], pa.binary())
        self._ids = np.zeros(0, TOKEN_ID_DTYPE)
        self._offsets = np.zeros(1, np.int64)
        vocabulary = tokenizer.get_vocab()
        suffix = tokenizer.model.end_of_word_suffix
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [id_ for token, id_ in vocabulary.items() if token.endswith(suffix)]
        ] = True

    def encode(self, texts: pa.Array) -> Encoded:
        words, text_offsets = _split_into_words(texts)
        untrimmed = words.dictionary_encode()
        trimmed = pc.ascii_trim_whitespace(
            untrimmed.dictionary.view(pa.string())
        ).dictionary_encode()
        cache_indices = self._find(trimmed.dictionary.view(pa.binary()))[
            trimmed.indices.to_numpy()
        ]
        starts = self._offsets[cache_indices]
        word_indices = untrimmed.indices.to_numpy().astype(np.intp)
        lengths = (self._offsets[cache_indices + 1] - starts)[word_indices]
        return (
            self._ids[concat_ranges(starts[word_indices], lengths)],
            lengths_to_offsets(lengths)[text_offsets],
        )

    def _find(self, words: pa.Array) -> np.ndarray:
        """Return the cache indices of distinct `words`, encoding and caching any misses."""
        if len(self._words) > self._capacity:
            num_retained = self._capacity // 2
            self._words, self._offsets = (
                self._words[:num_retained],
                self._offsets[: num_retained + 1],
            )
            self._ids = self._ids[: self._offsets[-1]]
        cache_indices = np.full(len(words), -1)
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )

        misses = np.flatnonzero(cache_indices < 0)
        alpha_matches = pc.match_substring_regex(
            words.take(misses).view(pa.string()), r"^\pL+$"
        )
        is_alpha = alpha_matches.to_numpy(zero_copy_only=False)
        for indices, encode_fn in (
            (misses[is_alpha], self._ask_together),
            (misses[~is_alpha], self._ask),
        ):
            new_words = words.take(indices)
            ids, offsets = encode_fn(new_words.to_pylist())
            cache_indices[indices] = len(self._words) + np.arange(len(indices))
            self._words = pa.concat_arrays([self._words, new_words])
            self._offsets = np.concatenate(
                [self._offsets, len(self._ids) + offsets[1:]]
            )
            self._ids = np.concatenate([self._ids, ids])
        return cache_indices

    def _ask_together(self, words: list[bytes]) -> Encoded:
        """Encode alphabetic words in space-joined batches, then split at end-of-word tokens."""
        starts = range(0, len(words), _WORDS_PER_CALL)
        ids, _ = self._ask(
            [b" ".join(words[start : start + _WORDS_PER_CALL]) for start in starts]
        )
        ends = np.flatnonzero(self._ends_word[ids]) + 1
        return (
            (ids, np.append(0, ends)) if len(ends) == len(words) else self._ask(words)
        )


def _split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return words that can be encoded independently, and the index of each text's first word.

    Texts are split after whitespace and between a letter and punctuation. A word's leading capital
    is lowercased, unless it may be followed by a combining accent that would compose differently.
    """
    data, offsets = byte_view(texts)
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[1:] = bytes_isin(data, WHITESPACE)
    punct_positions = np.flatnonzero(bytes_isin(data, _PUNCTUATION))
    is_word_start[punct_positions] |= bytes_isin(
        data[punct_positions - 1], string.ascii_letters.encode()
    )
    is_word_start[offsets] = True
    word_offsets = np.flatnonzero(is_word_start)

    data = np.append(data, np.uint8(0))
    upper_positions = word_offsets[
        bytes_isin(data[word_offsets], string.ascii_uppercase.encode())
    ]
    data[upper_positions[data[upper_positions + 1] < 0x80]] += ord("a") - ord("A")
    return to_binary_array(data, word_offsets), np.searchsorted(word_offsets, offsets)


def _is_word_wise(definition: dict) -> bool:
    def is_split_safe(token: dict) -> bool:
        content = token["content"].encode()
        matches_verbatim = not (
            token["normalized"] or token["single_word"] or content[:1].isalpha()
        )
        return matches_verbatim and set(content).isdisjoint(WHITESPACE + _PUNCTUATION)

    model = definition["model"]
    return (
        (definition["normalizer"] or {}).get("normalizers") == _WORD_WISE_NORMALIZERS
        and (definition["pre_tokenizer"] or {}).get("pretokenizers")
        == _WORD_WISE_SPLITTERS
        and bool(model.get("end_of_word_suffix"))
        and not model.get("dropout")
        and all(map(is_split_safe, definition["added_tokens"]))
    )
