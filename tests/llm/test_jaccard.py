import random
from collections import Counter, defaultdict
from itertools import chain
from unittest.mock import patch

import pyarrow as pa
import pytest

from saleclock.llm import forests, jaccard, jobs, signature_groups, tasks
from saleclock.llm.jaccard import (
    count_links,
    drop_near_duplicates,
    near_duplicate_groups,
)
from saleclock.llm.partenum import FINEST_BAND, PartEnum
from saleclock.llm.signature_groups import find_candidate_groups
from tests.compare import assert_same_rows, sorted_tuples
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    run_reference_query,
    documents,
    mutate_text,
    generate_prose,
    with_conflicting_columns,
)


def assert_matches_brute_force(spark, texts: list, scheme: PartEnum, **options) -> None:
    shingle_sets = {
        n: plain.shingles(text, scheme.width) for n, text in enumerate(texts)
    }
    edges = plain.find_edges(
        shingle_sets, lambda a, b: plain.similar(a, b, scheme.percent)
    )
    component_ids = plain.connected_components(shingle_sets, edges)
    actual = near_duplicate_groups(
        documents(spark, list(enumerate(texts))), scheme, **options
    )
    assert sorted_tuples(actual) == [
        (n, len(shingles), component_ids[n]) for n, shingles in shingle_sets.items()
    ]


@pytest.mark.parametrize(
    "scheme",
    [
        PartEnum(width=1),
        PartEnum(50, 1),
        PartEnum(90, 1, 4, 2),
        PartEnum(width=1, surplus=0.5),
    ],
)
def test_sets_at_threshold_share_required_signatures(scheme):
    rng, num_fallbacks = random.Random(0), 0
    for trial in range(400):
        union = [f"w{trial}x{n}" for n in range(rng.randint(1, 150))]
        diff_size = len(union) * (100 - scheme.percent) // 100
        offset = rng.choice([0, diff_size, rng.randint(0, diff_size)])
        pair = [
            " ".join(union[offset:]),
            " ".join(union[: len(union) - diff_size + offset]),
        ]
        signatures = scheme.signatures(scheme.sets(pa.array(pair)))
        bands = defaultdict(list)
        for entry, (band, min_matches) in enumerate(
            zip(signatures.bands, signatures.needs)
        ):
            bands[band].append(
                (set(signatures.values[signatures.entries == entry]), min_matches)
            )
        shared_bands = [entries for entries in bands.values() if len(entries) == 2]
        assert any(
            len(a & b) >= max(min_a, min_b) for (a, min_a), (b, min_b) in shared_bands
        )
        num_fallbacks += FINEST_BAND in bands
    assert (num_fallbacks > 300) == (scheme.surplus < 1) or scheme.percent == 50


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    words = generate_prose(1, 40).split()
    texts = {5: words[:20], 7: words[:16], 9: words[:13], 2: words[:10]}
    actual = near_duplicate_groups(
        documents(spark, [(n, " ".join(t)) for n, t in texts.items()])
    )
    assert sorted_tuples(actual) == [(2, 6, 2), (5, 16, 5), (7, 12, 5), (9, 9, 5)]


@pytest.mark.parametrize("block_documents", [512, 20])
def test_large_cluster_near_threshold_matches_brute_force(
    spark, monkeypatch, block_documents
):
    if block_documents == 20:
        monkeypatch.setattr(jaccard, "MAX_BROADCAST_IDS", 0)
        monkeypatch.setattr(forests, "LINKS_PER_TASK", 1000)
    base = generate_prose(2, 110)
    texts = [mutate_text(base, n, 1 + n % 5) for n in range(700)] + [
        generate_prose(3, 30)
    ] * 50
    assert_matches_brute_force(
        spark, texts, PartEnum(), block_documents=block_documents
    )


def test_short_texts_with_small_vocabulary_match_brute_force(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choices("abcDd", k=rng.randrange(9))) for _ in range(300)]
    assert_matches_brute_force(
        spark, [*texts, *EDGE_CASE_TEXTS], PartEnum(percent=60, width=2)
    )


def test_shared_boilerplate_produces_few_candidates(spark):
    footer = generate_prose(5, 20)
    docs = documents(
        spark, [(n, f"{generate_prose(n, 150)} {footer}") for n in range(10, 700)]
    )
    assert find_candidate_groups(docs, PartEnum()).count() < 7


def test_packet_stores_document_entry_once_for_all_signatures(spark):
    docs = documents(spark, [(n, generate_prose(n, 600)) for n in range(40)])
    with patch.object(
        signature_groups, "map_groups", wraps=tasks.map_groups
    ) as map_groups_spy:
        find_candidate_groups(docs, PartEnum())
    packets = map_groups_spy.call_args.args[0]
    code_bytes, entry_bytes = packets.selectExpr(
        "sum(length(codes))", "sum(length(entries))"
    ).first()
    assert entry_bytes < code_bytes / 4


@pytest.mark.parametrize(
    "operator", [near_duplicate_groups, drop_near_duplicates, count_links]
)
def test_arrow_batch_size_is_bounded(spark, monkeypatch, operator):
    def map_batches_with_size_check(rows, function, schema):
        def check_size(batch):
            if batch.nbytes > 5_000_000:
                raise MemoryError(f"A batch of {batch.nbytes} bytes")
            return batch

        coalesced_df = rows.coalesce(1)
        return tasks.map_batches(
            coalesced_df, lambda batches: function(map(check_size, batches)), schema
        )

    for module in (jaccard, signature_groups):
        monkeypatch.setattr(module, "map_batches", map_batches_with_size_check)
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_value = spark.conf.get(conf_key)
    docs = spark.range(200).selectExpr(
        "id AS doc_id", "repeat(md5(string(id)), 1500) AS text"
    )
    assert len(operator(docs).collect()) == 200
    assert spark.conf.get(conf_key) == original_value


def test_deduplicates_edge_case_rows(spark):
    text = generate_prose(6, 90)
    long_text = EDGE_CASE_TEXTS[-1]
    rows = [
        (1, text),
        (1, text),
        (2, text.replace("the", "THE")),
        (3, None),
        (4, None),
        (5, ""),
    ]
    rows += [
        (None, text),
        (None, "other"),
        (6, long_text),
        (7, mutate_text(long_text, 0, 99)),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert [doc_id for (doc_id,) in sorted_tuples(deduplicated_df, "doc_id")] == [
        None,
        None,
        1,
        3,
        4,
        5,
        6,
    ]
    roots = [
        root
        for _, root in sorted_tuples(
            near_duplicate_groups(docs), "doc_id", "component_id"
        )
    ]
    assert roots == [None, None, 1, 1, 1, 3, 4, 5, 6, 6]
    assert near_duplicate_groups(docs.limit(0)).count() == 0


@pytest.mark.parametrize(
    ("scheme", "block_documents"), [(PartEnum(), 20), (PartEnum(60, 2), 512)]
)
def test_link_counts_match_brute_force(spark, scheme, block_documents):
    rng = random.Random(7)
    base = generate_prose(7, 110)
    texts = (
        [mutate_text(base, n % 200, 1 + n % 5) for n in range(260)]
        + [base] * 40
        + EDGE_CASE_TEXTS * 2
    )
    texts += [" ".join(rng.choices("abcDd", k=rng.randrange(9))) for _ in range(150)]
    shingle_sets = {
        n: plain.shingles(text, scheme.width) for n, text in enumerate(texts)
    }
    edges = plain.find_edges(
        shingle_sets, lambda a, b: plain.similar(a, b, scheme.percent)
    )
    degrees = Counter(chain.from_iterable(edges))
    actual = count_links(
        documents(spark, list(enumerate(texts))), scheme, block_documents
    )
    assert sorted_tuples(actual) == [(n, degrees[n]) for n in shingle_sets]


def test_counts_links_per_row_for_edge_cases(spark):
    words = generate_prose(8, 20).split()
    text = " ".join(words)
    at_threshold = " ".join(words[:16])
    rows = [
        (1, text),
        (1, text),
        (1, "other"),
        (None, at_threshold),
        (2, None),
        (3, None),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    assert sorted_tuples(count_links(docs)) == [
        (None, 2),
        (1, 0),
        (1, 2),
        (1, 2),
        (2, 0),
        (3, 0),
    ]
    assert count_links(docs.limit(0)).count() == 0


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    expected = run_reference_query("near_duplicates", sample_dir, "documents")
    assert_same_rows(jobs.near_duplicates(spark, sample_dir), expected)
