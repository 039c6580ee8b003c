import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from saleclock.llm import jobs, simple8b
from saleclock.llm.token_files import (
    read_token_files,
    read_token_range,
    write_token_files,
)
from saleclock.llm.tokens import WordWiseEncoder, load_encoder
from tests.compare import records, sorted_tuples
from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns

# Fragments that form boundaries where splitting or lowercasing could change the token IDs.
FRAGMENTS = [
    *"aJSsΣİß中가.,!?'<|>1- \n\t\x00\x1c\x85  ̸̌́ᅡᆨ🙂",
    *["'ll", "'S", "</w>", "<|endoftext|>", "<|ENDOFTEXT|>", "The", "क़", ";"],
]


def unpack(content: bytes) -> list[int]:
    return np.frombuffer(content, "<u4").tolist()


def encode_texts(encoder, texts: list) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]


@pytest.fixture(scope="module")
def forgetful_encoder():
    return WordWiseEncoder(plain.tokenizer(), capacity=20)


@settings(max_examples=400)
@given(
    st.lists(st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_word_cache_preserves_token_ids(forgetful_encoder, texts):
    assert encode_texts(forgetful_encoder, texts) == [
        plain.token_ids(text) for text in texts
    ]


@pytest.mark.parametrize("name", [jobs.TOKENIZER, "byte_bpe_50k.json"])
def test_uses_word_wise_encoder_only_for_compatible_tokenizers(name):
    encoder = load_encoder(plain.tokenizer(name).to_str())
    assert isinstance(encoder, WordWiseEncoder) == (name == jobs.TOKENIZER)
    assert encode_texts(encoder, EDGE_CASE_TEXTS) == [
        plain.token_ids(text, name) for text in EDGE_CASE_TEXTS
    ]


def test_simple8b_encoding_matches_hand_computed_words():
    values = np.array([1, 2, 3, 30_000, 2**60, *[0] * 120, 7], np.uint64)
    words, offsets, escapes = simple8b.encode(values)
    first_word = 4 << 60 | 30_000 << 45 | 3 << 30 | 2 << 15 | 1
    assert words.tolist() == [first_word, 0, 15 << 60, 1 << 60 | 7]
    assert (offsets.tolist(), escapes.tolist()) == ([0, 4], [2**60])


@settings(max_examples=100)
@given(st.lists(st.tuples(st.integers(0, 64), st.integers(1, 700)), max_size=12))
def test_simple8b_blocks_decode_independently(runs):
    rng = np.random.default_rng(0)
    parts = [rng.integers(0, 2**bits, count, np.uint64) for bits, count in runs]
    values = np.concatenate([np.zeros(0, np.uint64), *parts])
    words, offsets, escapes = simple8b.encode(values)
    assert simple8b.decode(words, escapes).tolist() == values.tolist()
    for block, start in enumerate(range(0, len(values), simple8b.BLOCK)):
        decoded = simple8b.decode(words[offsets[block] : offsets[block + 1]], escapes)
        assert decoded.tolist() == values[start : start + simple8b.BLOCK].tolist()


def test_writes_edge_case_rows_as_single_ordered_stream(spark, tmp_path):
    rows = [
        (None, "no id"),
        (-7, "same"),
        (-7, "same"),
        (-7, "then this"),
        *enumerate(EDGE_CASE_TEXTS),
    ]
    token_dir = str(tmp_path / "token files")
    docs = with_conflicting_columns(documents(spark, rows[::-1]))
    write_token_files(docs, token_dir, jobs.TOKENIZER, 1)
    stored_rows = sorted(
        records(read_token_files(spark, token_dir)), key=lambda row: row["start"]
    )
    stream = []
    for row, (doc_id, text) in zip(stored_rows, rows, strict=True):
        ids = [*plain.token_ids(text), 1]
        assert (row["doc_id"], row["start"], unpack(row["ids"])) == (
            doc_id,
            len(stream),
            ids,
        )
        stream += ids
    assert sum(
        file.stat().st_size for file in Path(token_dir).glob("data/*.s8b")
    ) < 3 * len(stream)
    for start, stop in [
        (2, 9),
        (5000, 7049),
        (len(stream) - 1, len(stream) + 5),
        (4, 4),
    ]:
        parts = sorted_tuples(read_token_range(spark, token_dir, start, stop))
        assert [token_id for _, ids in parts for token_id in unpack(ids)] == stream[
            start:stop
        ]


def test_empty_input_writes_empty_stream_and_rejects_overwrite(spark, out_dir):
    write_token_files(documents(spark, []), out_dir, jobs.TOKENIZER, 1)
    assert read_token_files(spark, out_dir).count() == 0
    with pytest.raises(Exception, match="already exists"):
        write_token_files(documents(spark, [(1, "late")]), out_dir, jobs.TOKENIZER, 1)


def test_sample_corpus_round_trips_through_token_files(spark, sample_dir, sample_texts):
    expected, start = [], 0
    for doc_id, text in sorted(sample_texts.items()):
        ids = np.array([*plain.token_ids(text), 1], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted_tuples(jobs.token_stream(spark, sample_dir)) == expected
