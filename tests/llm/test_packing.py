import zlib
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from saleclock.llm import jobs
from saleclock.llm.packing import BestFitPacker, assemble_sequences, pack_documents
from tests.compare import rows_by_key, records, sorted_tuples
from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns


def reference_pieces(rows, capacity: int) -> Counter:
    pieces = Counter()
    for doc_id, text in rows:
        ids = np.array([*plain.token_ids(text), 0], "<u4")
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            pieces[
                doc_id, piece_index, start, zlib.crc32(ids[start : start + capacity])
            ] += 1
    return pieces


def sequence_lengths(pieces: list[dict], capacity: int) -> Counter:
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == lengths[piece["sequence_id"]]
        lengths[piece["sequence_id"]] += piece["length"]
    assert max(lengths.values()) <= capacity
    return lengths


def test_packer_picks_best_fit_and_closes_fullest_bin():
    packer = BestFitPacker(capacity=10, open_bins=2)
    # Placing 7 opens a third bin and closes the one holding 8, otherwise the best fit for 2.
    placements = [packer.place(length) for length in (5, 8, 7, 2, 5, 10, 1)]
    assert placements == [(0, 0), (1, 0), (2, 0), (2, 7), (0, 5), (3, 0), (2, 9)]


@settings(max_examples=200)
@given(st.lists(st.integers(1, 12)), st.integers(1, 4))
def test_bitset_packer_matches_list_based_reference(lengths, open_bins):
    packer, free_spaces = BestFitPacker(12, open_bins), []
    for length in lengths:
        best_fit = min([space for space in free_spaces if space >= length], default=12)
        if best_fit < 12:
            free_spaces.remove(best_fit)
        free_spaces = sorted(
            space for space in [*free_spaces, best_fit - length] if space
        )[-open_bins:]
        assert packer.place(length)[1] == 12 - best_fit


def test_packs_and_assembles_edge_case_rows_without_loss(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (3, "one"),
        (20, "a " * 63),
        (21, "a " * 64),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    options = {"capacity": 64, "open_bins": 2, "lookahead": 3, "stream_documents": 4}
    packed_df = pack_documents(docs, jobs.TOKENIZER, 0, **options)
    pieces = sorted(records(packed_df), key=lambda piece: piece["offset"])
    actual = Counter(
        (p["doc_id"], p["piece"], p["start"], zlib.crc32(p["ids"])) for p in pieces
    )
    assert actual == reference_pieces(rows, 64)

    sequences = rows_by_key(assemble_sequences(packed_df), "sequence_id")
    assert {key: row["length"] for key, row in sequences.items()} == sequence_lengths(
        pieces, 64
    )
    for piece in pieces:
        assert sequences[piece["sequence_id"]]["ids"].startswith(
            piece["ids"], 4 * piece["offset"]
        )
    repartitioned_df = pack_documents(docs.repartition(5), jobs.TOKENIZER, 0, **options)
    assert sorted_tuples(repartitioned_df) == sorted_tuples(packed_df)
    assert pack_documents(docs.limit(0), jobs.TOKENIZER, 0).count() == 0


def test_packs_sample_corpus_with_high_utilization(spark, sample_dir, sample_texts):
    pieces = records(jobs.packed_sequences(spark, sample_dir))
    actual = Counter(
        (p["doc_id"], p["piece"], p["start"], p["ids_crc32"]) for p in pieces
    )
    assert actual == reference_pieces(sample_texts.items(), 2048)
    lengths = sequence_lengths(pieces, 2048)
    assert lengths.total() / (2048 * len(lengths)) > 0.98
