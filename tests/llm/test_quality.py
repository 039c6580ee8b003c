import pyarrow.parquet as pq

from saleclock.llm import jobs
from saleclock.llm.quality import QualityRule, assess_quality, filter_by_quality
from tests.compare import rows_by_key, physical_plan, sorted_tuples
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)


def test_counts_match_python_reference(spark, sample_texts):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d e a b c d e f",
        "x\n\n \nx\nx \n \nx",
        *sample_texts.values(),
    ]
    actual = rows_by_key(
        assess_quality(documents(spark, list(enumerate(texts)))), "doc_id"
    )
    for doc_id, text in enumerate(texts):
        expected = plain.quality_counts(text)
        assert {name: actual[doc_id][name] for name in expected} == expected


def test_each_rule_flags_only_its_own_violation(spark):
    clean_words = generate_prose(1, 80).split()
    lines = [" ".join(clean_words[start : start + 10]) for start in range(0, 80, 10)]
    # Synthetic texts that each violate exactly one rule.
    violations = {
        "too_short": " ".join(clean_words[:9]),
        "repeated_phrases": " ".join(clean_words + clean_words[:15]),
        "word_length": " ".join(
            word if word == "the" else word * 4 for word in clean_words
        ),
        "symbols": " ".join(clean_words) + "#" * 9,
        "few_stop_words": " ".join(word for word in clean_words if word != "the"),
        "letterless_words": " ".join(
            f"{word} {1000 + n}" for n, word in enumerate(clean_words)
        ),
        "doubled_words": " ".join(f"{word} {word}" for word in clean_words),
        "repeated_lines": " ".join(clean_words) + "\nagain" * 5,
        "bullet_lines": "\n".join(f"- {line}" for line in lines),
        "ellipsis_lines": "...\n".join(lines),
    }
    actual = rows_by_key(
        assess_quality(documents(spark, list(enumerate(violations.values())))), "doc_id"
    )
    assert [actual[n]["broken_rules"] for n in range(len(violations))] == [
        [name] for name in violations
    ]


def test_rule_thresholds_are_inclusive(spark):
    clean_words = generate_prose(2, 45).split()
    texts = [
        clean_words[:10],
        clean_words + clean_words[:5],
        clean_words[:-1] + clean_words[:5],
        [*clean_words[:9], "x#"],
    ]
    assessed_df = assess_quality(
        documents(spark, list(enumerate(map(" ".join, texts))))
    )
    assert sorted_tuples(assessed_df, "doc_id", "kept") == [
        (0, True),
        (1, True),
        (2, False),
        (3, True),
    ]


def test_filter_accepts_custom_rules(spark):
    docs = documents(spark, [(1, "a b"), (2, "a b c"), (3, None)])
    filtered_df = filter_by_quality(
        docs, [QualityRule("too_long", "n_words", at_most=2)]
    )
    assert sorted_tuples(filtered_df, "doc_id") == [(1,), (3,)]
    assert filter_by_quality(docs, []).count() == 3


def test_handles_edge_case_rows_and_preserves_schema(spark):
    valid_text = generate_prose(3, 50)
    docs = with_conflicting_columns(
        documents(
            spark, [(1, valid_text), (1, valid_text), (None, valid_text), (2, None)]
        )
    )
    filtered_df = filter_by_quality(docs)
    assert filtered_df.schema == docs.schema
    assert sorted_tuples(filtered_df, "doc_id") == [(None,), (1,), (1,)]
    assert assess_quality(docs).count() == 4
    assert assess_quality(docs.limit(0)).isEmpty()


def test_verdicts_match_labels(spark, sample_dir):
    verdicts_df = jobs.quality_verdicts(spark, sample_dir)
    assert not any(
        node in physical_plan(verdicts_df) for node in ("Exchange", "Python", "Arrow")
    )
    verdicts_by_id = rows_by_key(verdicts_df, "doc_id")
    for row in verdicts_by_id.values():
        failed = (
            row["n_words"] < 10 or 100 * row["n_repeat_words"] > 20 * row["n_words"]
        )
        assert row["base_failed"] == failed and not (failed and row["kept"])
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    labeled_rows = [(verdicts_by_id[row["doc_id"]], row["quality"]) for row in labels]
    matches = [
        row["kept"] == bool(label)
        for row, label in labeled_rows
        if not row["base_failed"]
    ]
    assert sum(matches) / len(matches) >= 0.99
