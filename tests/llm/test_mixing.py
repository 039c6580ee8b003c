from collections import Counter

import pytest

from saleclock.llm import jobs
from saleclock.llm.mixing import assign_round_robin_weights, plan_mix, repeat_documents
from saleclock.operators.reshape import create_literal_df
from tests.compare import physical_plan, records, sorted_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns

SIZE_SCHEMA = "doc_id long, source string, size long"


def test_targets_match_hand_computed_values(spark):
    rows = [(1, "B", 10), (2, "a", 50), (3, "é", 100), (4, None, 240), (5, "🙂", 0)]
    sizes = create_literal_df(spark, rows, SIZE_SCHEMA)
    weights = assign_round_robin_weights(sizes, (5, 2, 1))
    assert dict(sorted_tuples(weights)) == {"B": 5, "a": 2, "é": 1, "🙂": 5, None: 2}
    # Of 600 words, B is capped at 20, a at 100 and the empty source at 0; the rest is split 1:2.
    targets = dict(
        sorted_tuples(plan_mix(sizes, weights, scale=1.5), "source", "target")
    )
    assert targets == pytest.approx({"B": 20, "a": 100, "é": 160, "🙂": 0, None: 320})


def test_deep_sampling_tree_preserves_totals_and_expected_copies(spark):
    rows = [(n, "hot" if n % 3 else f"s{n % 9}", 1 + 99 * (n % 2)) for n in range(6000)]
    sizes = create_literal_df(spark, rows, SIZE_SCHEMA)
    weights = sizes.selectExpr("source", "size AS weight")
    plan = records(plan_mix(sizes, weights, scale=1.3, fan_in=8))
    for source in {row["source"] for row in plan}:
        source_rows = [row for row in plan if row["source"] == source]
        assert (
            abs(sum(row["taken"] for row in source_rows) - source_rows[0]["target"])
            < 100
        )
    assert {row["copies"] for row in plan} == {1, 2}
    upsampled_by_size = Counter(row["size"] for row in plan if row["copies"] == 2)
    assert upsampled_by_size == pytest.approx({1: 900, 100: 900}, abs=90)


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    sizes = create_literal_df(spark, [(n, "s", 5) for n in range(200)], SIZE_SCHEMA)
    weights = create_literal_df(spark, [("s", 1.0)], "source string, weight double")
    baseline = sorted_tuples(plan_mix(sizes, weights, 0.5), "doc_id", "copies")
    assert sum(copies for _, copies in baseline) == 100
    assert (
        sorted_tuples(plan_mix(sizes.repartition(7), weights, 0.5), "doc_id", "copies")
        == baseline
    )
    assert (
        sorted_tuples(plan_mix(sizes, weights, 0.5, seed=1), "doc_id", "copies")
        != baseline
    )


def test_excludes_null_weight_source_even_when_under_budget(spark):
    sizes = create_literal_df(spark, [(1, "in", 10), (2, "out", 90)], SIZE_SCHEMA)
    weights = create_literal_df(
        spark, [("in", 1.0), ("out", None)], "source string, weight double"
    )
    assert sorted_tuples(plan_mix(sizes, weights), "doc_id", "taken") == [
        (1, 20),
        (2, 0),
    ]


def test_repeats_edge_case_rows_as_planned(spark):
    rows = [(n, text, "long") for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(None, "no id", None), (50, "twice over", None), (50, "twice over", None)]
    docs = with_conflicting_columns(documents(spark, rows, ", source string"))
    mixed_df = repeat_documents(docs, jobs.plan_training_mix(docs))
    assert mixed_df.columns == docs.columns
    copies = Counter(doc_id for (doc_id,) in sorted_tuples(mixed_df, "doc_id"))
    assert (copies[None], copies[50], copies[0], copies[1]) == (2, 4, 0, 0)
    assert repeat_documents(
        docs.limit(0), jobs.plan_training_mix(docs.limit(0))
    ).isEmpty()


def test_mix_upsamples_sample_corpus_by_50_percent(spark, sample_dir):
    mix_df = jobs.source_mix(spark, sample_dir)
    assert not any(node in physical_plan(mix_df) for node in ("Python", "Arrow"))
    plan = records(mix_df)
    targets = {row["source"]: row["target"] for row in plan}
    assert sum(targets.values()) == pytest.approx(
        1.5 * sum(row["size"] for row in plan)
    )
    for source, target in targets.items():
        source_rows = [row for row in plan if row["source"] == source]
        assert abs(sum(row["taken"] for row in source_rows) - target) < max(
            row["size"] for row in source_rows
        )
        assert all(row["taken"] <= 2 * row["size"] for row in source_rows)
