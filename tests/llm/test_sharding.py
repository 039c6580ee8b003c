import zlib
from collections import Counter

import pytest

from saleclock.llm import jobs
from saleclock.llm.sharding import (
    assign_shards,
    rendezvous_shard,
    find_shard_moves,
    write_shards,
)
from tests.compare import rows_by_key, records, sorted_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns


def assert_contiguous_slots(rows: list[dict]) -> None:
    sizes = Counter(row["shard"] for row in rows)
    expected = [
        (shard, slot) for shard in sorted(sizes) for slot in range(sizes[shard])
    ]
    assert sorted((row["shard"], row["slot"]) for row in rows) == expected


def test_shard_sizes_are_proportional_to_weights(spark):
    rows = records(assign_shards(spark.range(20_000), "id", [1, 0, 3, 6]))
    assert_contiguous_slots(rows)
    sizes = Counter(row["shard"] for row in rows)
    assert sizes == pytest.approx({0: 2000, 2: 6000, 3: 12_000}, rel=0.06)


def test_resharding_only_moves_keys_to_or_from_changed_shard(spark):
    keys = spark.range(10_000)
    scale_out_moves = records(find_shard_moves(keys, "id", [1] * 4, [1] * 5))
    assert {row["to_shard"] for row in scale_out_moves} == {4} and len(
        scale_out_moves
    ) == pytest.approx(2000, rel=0.08)
    scale_in_moves = records(find_shard_moves(keys, "id", [1] * 4, [1, 0, 1, 1]))
    assert {row["from_shard"] for row in scale_in_moves} == {1}


def test_edge_case_rows_get_unique_slots_and_round_trip(spark, out_dir):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "a"),
        (None, "b"),
        (3, "one"),
        (3, "other"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    assigned_df = assign_shards(docs, "doc_id", [1, 1, 1], ties=["text"])
    assert assigned_df.columns == [*docs.columns, "slot"]
    assert_contiguous_slots(records(assigned_df))
    repartitioned_df = assign_shards(
        docs.repartition(5), "doc_id", [1, 1, 1], ties=["text"]
    )
    write_shards(repartitioned_df, out_dir)
    columns = ("doc_id", "text", "shard", "slot")
    assert sorted_tuples(spark.read.parquet(out_dir), *columns) == sorted_tuples(
        assigned_df, *columns
    )
    assert assign_shards(docs.limit(0), "doc_id", [1]).isEmpty()


@pytest.mark.parametrize("weights", [[], [0, 0], [1, -1]])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError):
        rendezvous_shard("id", weights)


def test_report_predicts_assignments_after_adding_shard(
    spark, sample_dir, sample_texts
):
    before = rows_by_key(jobs.document_shards(spark, sample_dir), "doc_id")
    after = rows_by_key(jobs.document_shards(spark, sample_dir, shards=17), "doc_id")
    assert_contiguous_slots(list(before.values()))
    for doc_id, text in sample_texts.items():
        row, content = before[doc_id], text.encode()
        assert (row["size"], row["text_crc32"]) == (
            len(content) + 1,
            zlib.crc32(content),
        )
        assert row["grown_shard"] == after[doc_id]["shard"] in (row["shard"], 16)
