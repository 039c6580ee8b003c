import math
from collections import Counter
from itertools import chain

import numpy as np
import pytest

from saleclock.llm import jobs
from saleclock.llm.pivots import BlockLayout
from saleclock.llm.vector_dedup import find_near_duplicate_vectors
from saleclock.operators.reshape import create_literal_df
from tests.compare import assert_same_rows, sorted_tuples
from tests.llm import plain
from tests.llm.corpus import run_reference_query, with_conflicting_columns

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


@pytest.mark.parametrize(
    ("dimensions", "min_cosine"), [(3, 0.995), (6, 0.9), (40, 0.9)]
)
def test_matches_brute_force_with_many_cells_and_dense_cluster(
    spark, dimensions, min_cosine
):
    rng = np.random.default_rng(dimensions)
    noise_scales = np.repeat([0, 0.02, 0.3], 80)[:, None]
    dense_cluster = rng.normal(size=dimensions) + noise_scales * rng.normal(
        size=(240, dimensions)
    )
    vectors = rng.permutation(
        np.vstack([rng.normal(size=(500, dimensions)), dense_cluster])
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    edges = np.argwhere(
        np.triu(unit_vectors @ unit_vectors.T >= min_cosine, 1)
    ).tolist()
    components = plain.connected_components(range(740), edges)
    degrees = Counter(chain.from_iterable(edges))

    embeddings = create_literal_df(
        spark, list(enumerate(vectors.tolist())), EMBEDDING_SCHEMA
    )
    actual = find_near_duplicate_vectors(embeddings, min_cosine, block_vectors=30)
    assert sorted_tuples(actual) == [
        (n, degrees[n], root, root == n) for n, root in components.items()
    ]


def test_replicates_only_vectors_near_cell_boundary():
    layout = BlockLayout(
        np.eye(2), 0.1, blocks=np.array([1, 0, 1, 0]), radii=np.ones(4)
    )
    angles = np.radians([0, 30, 43, 47, 90])
    points = np.column_stack([np.cos(angles), np.sin(angles)])
    row_indices, target_cells = layout.visits(points, homes=np.array([0, 0, 0, 1, 1]))
    assert (row_indices.tolist(), target_cells.tolist()) == ([2], [1])


def test_handles_edge_case_vectors_and_cosine_at_threshold(spark):
    invalid_vectors = [
        None,
        [],
        [0.0] * 4,
        [0.0] * 4,
        [1.0, None, 0, 0],
        [1.0, math.nan, 0, 0],
    ]
    rows = [*enumerate([*invalid_vectors, [math.inf, 0, 0, 0]]), (None, [1.0, 0, 0, 0])]
    rows += [
        (10, [1e300, 0, 0, 0]),
        (11, [9.0, 3, 3, 1]),
        (11, [9.0, 3, 3, 1]),
        (11, None),
    ]
    rows += [(12, [9.0, -3, -3, -1.000001]), (13, [1.0, 0]), (14, [1e-300, 0])]
    embeddings = with_conflicting_columns(
        create_literal_df(spark, rows, EMBEDDING_SCHEMA)
    )
    assert sorted_tuples(find_near_duplicate_vectors(embeddings)) == [
        (None, 0, None, True),
        *[(n, 0, n, True) for n in range(7)],
        (10, 1, 10, True),
        (11, 1, 10, False),
        (12, 0, 12, True),
        (13, 1, 13, True),
        (14, 1, 13, False),
    ]
    assert find_near_duplicate_vectors(embeddings.limit(0)).count() == 0


def test_sample_embeddings_match_reference_query(spark, sample_dir):
    expected = run_reference_query("embedding_duplicates", sample_dir, "embeddings")
    assert_same_rows(jobs.embedding_duplicates(spark, sample_dir), expected)
