import hashlib
import random
from collections import Counter
from unittest.mock import Mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from saleclock.llm import jobs, suffix_dedup
from saleclock.llm.suffix_dedup import remove_repeats, strip_repeated_passages
from saleclock.llm.suffix_sort import multikey_quicksort
from tests.compare import rows_by_key, records, sorted_tuples
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    mutate_text,
    generate_prose,
    with_conflicting_columns,
)


def remove_spans(text: str | None, spans: list[tuple[int, int]]) -> bytes:
    content = bytearray((text or "").encode())
    for start, stop in reversed(spans):
        del content[start:stop]
    return bytes(content)


def assert_matches_brute_force(
    spark, rows: list[tuple], window: int, **options
) -> None:
    docs = with_conflicting_columns(documents(spark, rows))
    actual = records(remove_repeats(docs, window, **options))
    spans = plain.find_repeated_spans([text for _, text in rows], window)
    assert Counter(
        (
            row["doc_id"],
            row["kept"],
            *((span["start"], span["stop"]) for span in row["spans"]),
        )
        for row in actual
    ) == Counter(
        (doc_id, remove_spans(text, doc_spans), *doc_spans)
        for (doc_id, text), doc_spans in zip(rows, spans)
    )


@settings(max_examples=100)
@given(st.lists(st.tuples(*[st.integers(0, 2)] * 3), max_size=60))
def test_multikey_quicksort_matches_builtin_sort(rows):
    order = multikey_quicksort(np.array(rows, np.uint64).reshape(-1, 3))
    assert sorted(order) == list(range(len(rows)))
    assert [rows[index] for index in order] == sorted(rows)


def test_window_is_exact_minimum_match_length(spark):
    passage = generate_prose(1, 200).replace("é", "e")
    rows = [(1, f"<{passage[:200]}>"), (2, passage[:200]), (3, f"({passage[300:499]})")]
    deduplicated_df = remove_repeats(
        documents(spark, [*rows, (4, f"[{passage[300:499]}]")])
    )
    assert [
        len(remaining)
        for _, remaining in sorted_tuples(deduplicated_df, "doc_id", "kept")
    ] == [2, 0, 201, 201]


def test_matches_do_not_cross_document_boundaries(spark):
    passage = generate_prose(2, 100).replace("é", "e")[:300]
    docs = documents(
        spark, [(1, passage[:150]), (2, passage[150:]), (3, passage)]
    ).coalesce(1)
    assert remove_repeats(docs).where("size(spans) > 0").count() == 0


@pytest.mark.parametrize(
    ("window", "letters"), [(8, "abc\0"), (15, "ab"), (70, "a" * 14 + "b")]
)
def test_random_small_alphabet_texts_match_brute_force(spark, window, letters):
    rng = random.Random(window)
    rows = [(n, "".join(rng.choices(letters, k=rng.randrange(400)))) for n in range(60)]
    assert_matches_brute_force(spark, rows, window, bucket_windows=100)


@pytest.mark.parametrize("crowd_buckets", [4, 1000])
def test_splits_high_frequency_passage_across_buckets(
    spark, monkeypatch, crowd_buckets
):
    monkeypatch.setattr(suffix_dedup, "CROWD_BUCKETS", crowd_buckets)
    monkeypatch.setattr(suffix_dedup, "MAX_BUCKETS", 40)
    long_text = generate_prose(3, 70)
    short_text = generate_prose(4, 22)
    texts = [
        f"{generate_prose(n, 9)}{mutate_text(long_text, n, n % 2)}{n}{short_text}{generate_prose(-n, 9)}"
        for n in range(5, 300)
    ]
    assert_matches_brute_force(spark, list(enumerate(texts)), 200, bucket_windows=2000)


def test_handles_edge_case_rows(spark):
    duplicate_text = generate_prose(5, 50)
    null_id_text = generate_prose(6, 50)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, duplicate_text),
        (20, duplicate_text),
        (20, generate_prose(7, 50)),
    ]
    rows += [
        (None, null_id_text),
        (None, generate_prose(8, 50) + null_id_text),
        (0, generate_prose(9, 50)),
    ]
    assert_matches_brute_force(spark, rows, 200)
    assert remove_repeats(documents(spark, [])).count() == 0


def test_duplicate_rows_do_not_inflate_splitter_sample(spark, monkeypatch):
    splitters_spy = Mock(wraps=suffix_dedup.Splitters)
    monkeypatch.setattr(suffix_dedup, "Splitters", splitters_spy)
    assert_matches_brute_force(
        spark,
        [(None, generate_prose(11, 80))] * 300 + [(1, generate_prose(12, 80))],
        200,
    )
    sample, _, num_buckets, *_ = splitters_spy.call_args.args
    assert len(sample) <= 2 * suffix_dedup.SAMPLES_PER_BUCKET * num_buckets


def test_finds_repeat_across_scan_chunk_boundary(spark):
    text = random.Random(0).randbytes(600_000).hex()
    boundary_text = text[(1 << 20) - 150 : (1 << 20) + 150]
    actual = rows_by_key(
        remove_repeats(documents(spark, [(1, text), (2, boundary_text)])), "doc_id"
    )
    assert actual[1]["spans"] == [{"start": (1 << 20) - 150, "stop": (1 << 20) + 150}]


def test_stripping_preserves_valid_utf8_and_other_columns(spark):
    passage = generate_prose(10, 60)
    # The two accented letters share their first UTF-8 byte, so the match ends mid-character.
    rows = [
        (1, f"a{passage}é1"),
        (2, f"b{passage}è2"),
        (3, f"\n{passage} "),
        (4, None),
        (5, ""),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    stripped_df = strip_repeated_passages(docs)
    assert stripped_df.columns == docs.columns
    assert sorted_tuples(stripped_df, "doc_id", "text") == [
        (1, "a1"),
        (2, "b2"),
        (4, None),
        (5, ""),
    ]


def test_sample_corpus_matches_brute_force(spark, sample_dir, sample_texts):
    spans = plain.find_repeated_spans(list(sample_texts.values()), 200)
    expected = []
    for (doc_id, text), doc_spans in zip(sample_texts.items(), spans):
        size = len(text.encode())
        remaining = remove_spans(text, doc_spans)
        digest = hashlib.sha256(remaining).hexdigest()
        expected.append((doc_id, size, size - len(remaining), len(doc_spans), digest))
    assert sorted_tuples(jobs.repeated_passages(spark, sample_dir)) == sorted(expected)
