"""Connected components with per-partition graph contraction.

Each task contracts its edges into star graphs (Lattanzi et al., "Filtering", 2011), keeping only
its partition's nodes in memory. This shortens the paths that later shuffle stages must traverse.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from saleclock.llm.arrays import merge_components
from saleclock.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    materialize_and_clean_shuffle,
)
from saleclock.operators.components import connected_components

LINKS_PER_TASK = 1_000_000


def find_component_roots(links: DataFrame, expected_link_count: int) -> DataFrame:
    """Map each non-root `node` in a two-column edge list to its component's `root`.

    Edges are repartitioned round-robin, with the partition count based on `expected_link_count`.
    """
    num_partitions = max(1, -(-expected_link_count // LINKS_PER_TASK))
    star_edges_df = materialize_and_clean_shuffle(
        map_batches(
            links.repartition(num_partitions), _contract_edges, "node long, root long"
        )
    )
    return star_edges_df if num_partitions == 1 else connected_components(star_edges_df)


def _contract_edges(batches: Batches) -> Iterator[Columns]:
    star_edges, buffer = np.zeros((2, 0), np.int64), []
    for batch in batches:
        buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
        if sum(links.shape[1] for links in buffer) >= LINKS_PER_TASK:
            star_edges, buffer = _to_star_edges(np.hstack([star_edges, *buffer])), []
    yield dict(zip(("node", "root"), _to_star_edges(np.hstack([star_edges, *buffer]))))


def _to_star_edges(links: np.ndarray) -> np.ndarray:
    nodes, endpoint_indices = np.unique_inverse(links)
    roots = nodes[merge_components(np.arange(len(nodes)), *endpoint_indices)]
    return np.stack([nodes, roots])[:, nodes != roots]
