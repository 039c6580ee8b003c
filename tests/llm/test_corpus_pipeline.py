from collections import Counter

import pytest

import corpus_pipeline
from saleclock.scratch import materialize
from tests.compare import records
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    mutate_text,
    generate_prose,
    with_conflicting_columns,
)

EXTRA_COLUMNS_DDL = ", lang string, source string, n_chars long"


def test_each_stage_processes_previous_stage_output(spark):
    original = generate_prose(1, 200)
    passage = generate_prose(2, 60)
    texts = [
        (1, original),
        (1, original),
        (2, mutate_text(original, 0, 2)),
        (3, f"{generate_prose(3, 150)}x {passage}"),
        (4, f"{generate_prose(4, 150)}y {passage}"),
        (5, "buy now " * 50),
        (6, None),
        (7, ""),
        (None, generate_prose(5, 40)),
    ]
    rows = [(doc_id, text, None, None, None) for doc_id, text in texts]
    rows.append((8, EDGE_CASE_TEXTS[-1], "en", "books", 0))
    docs = with_conflicting_columns(documents(spark, rows, EXTRA_COLUMNS_DDL))
    outputs = {}
    input_columns = docs.columns
    for stage_name, stage in corpus_pipeline.STAGES:
        assert docs.columns == input_columns
        docs = materialize(stage(spark, docs, "unused"))
        outputs[stage_name] = records(docs)

    def count_ids(stage_name: str) -> Counter:
        return Counter(row["doc_id"] for row in outputs[stage_name])

    assert count_ids("quality_rules") == Counter([1, 1, 2, 3, 4, 8, None])
    assert (
        count_ids("near_duplicates")
        == count_ids("repeated_passages")
        == Counter([1, 3, 4, 8, None])
    )
    text_by_id = {row["doc_id"]: row["text"] for row in outputs["repeated_passages"]}
    assert (text_by_id[1], text_by_id[3], text_by_id[8]) == (
        original,
        f"{generate_prose(3, 150)}x",
        EDGE_CASE_TEXTS[-1],
    )
    assert all(
        row["n_chars"] == len(row["text"]) for row in outputs["repeated_passages"]
    )
    assert [count_ids("source_mix")[doc_id] for doc_id in (1, 3, 4, None)] == [2] * 4
    expected_tokens = sum(
        len(plain.token_ids(row["text"])) + 1 for row in outputs["source_mix"]
    )
    assert sum(row["length"] for row in outputs["packing"]) == expected_tokens


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_each_stage_handles_all_null_row(spark, stage):
    row_count = stage(
        spark, documents(spark, [(None,) * 5], EXTRA_COLUMNS_DDL), "unused"
    ).count()
    drops_empty_text = stage in (
        corpus_pipeline.apply_quality_rules,
        corpus_pipeline.mix_sources,
    )
    assert row_count == (0 if drops_empty_text else 1)


def test_pipeline_handles_empty_input(spark, tmp_path):
    documents(spark, [], EXTRA_COLUMNS_DDL).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).count() == 0
