"""Near-duplicate detection for embeddings, using an exact metric range join.

Pivots partition the unit sphere into Voronoi cells. Each vector is assigned to the cell of its
nearest pivot and replicated to the cells that the triangle inequality cannot prune. Cells are split
into blocks of bounded size. Each block holds its own vectors in memory (the build side) and streams
the replicated vectors (the probe side, flagged by `visitor`). A block emits link counts and a
spanning forest rather than all pairs. Vectors in a cell's core are close enough to link without
comparison, so a large group of duplicates does not cause quadratic work.

Pruning is only effective on clustered data. Uniformly distributed high-dimensional vectors are
replicated to about half of all blocks, making the cost quadratic, as it is for any exact method.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    exists,
    forall,
    isnull,
    lit,
    pmod,
    when,
    xxhash64,
)

from saleclock.llm.arrays import merge_components, lengths_to_run_ids
from saleclock.llm.pivots import (
    DISTANCE_TOLERANCE,
    BlockLayout,
    group_by_dimension,
    choose_pivots,
    normalize_and_resize,
    pairwise_distances,
    normalize_rows,
)
from saleclock.llm.tasks import (
    Batches,
    Columns,
    group_sorted_batches,
    map_batches,
    materialize_and_clean_shuffle,
)
from saleclock.operators.components import connected_components
from saleclock.operators.reshape import get_shuffle_partitions

BLOCK_VECTORS = 4096
# These limit the size of the pivot training sample and of the broadcast cell metadata.
MAX_PIVOTS, SAMPLES_PER_PIVOT = 2048, 32

# Maximum number of cosines or vector components that a task processes at a time.
_MAX_WORKING_ELEMENTS = 1 << 20
# Cosines this close to the threshold are recomputed from the raw vectors to avoid the rounding
# error of normalization.
_COSINE_TOLERANCE = 1e-9


def find_near_duplicate_vectors(
    embeddings: DataFrame, min_cosine: float = 0.9, block_vectors: int = BLOCK_VECTORS
) -> DataFrame:
    """Link vectors whose double-precision cosine similarity is at least `min_cosine`.

    Returns each `vec_id` with its `n_links`, its `component_id` (the minimum id in its connected
    component), and `kept`, which is true for that minimum id. An `embedding` that is null, empty or
    zero, or contains a null or non-finite value, has no links. Vectors of different lengths are
    never linked. Rows are deduplicated by id, keeping the minimum valid vector. Rows with a null id
    collapse into one row with no links. Other columns are ignored; empty input gives empty output.
    """
    is_float32 = (
        dict(embeddings.select("embedding").dtypes)["embedding"] == "array<float>"
    )
    vector = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    is_valid = forall(vector, lambda x: F.abs(x) < math.inf) & exists(
        vector, lambda x: x != 0
    )
    vectors = materialize_and_clean_shuffle(
        embeddings.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
            F.min(when(is_valid, vector)).alias("vector")
        )
    )
    matches = _range_join(vectors.dropna(), min_cosine, block_vectors)
    link_counts = matches.groupBy("vec_id").agg(F.sum("links").alias("links"))
    roots = connected_components(matches.select("vec_id", "partner")).toDF(
        "vec_id", "root"
    )
    return (
        vectors.join(link_counts, "vec_id", "left")
        .join(roots, "vec_id", "left")
        .select(
            "vec_id",
            coalesce("links", lit(0)).alias("n_links"),
            coalesce("root", "vec_id").alias("component_id"),
            isnull("root").alias("kept"),
        )
    )


def _range_join(vectors: DataFrame, min_cosine: float, block_vectors: int) -> DataFrame:
    """Return partial `links` counts per vector, each with a `partner` in the same component."""
    spark = vectors.sparkSession
    schema = "vec_id long, links long, partner long"
    if not (num_vectors := vectors.count()):
        return spark.createDataFrame([], schema)
    reach = math.sqrt(2 - 2 * min_cosine)
    num_cells = min(math.ceil(1.25 * num_vectors / block_vectors), MAX_PIVOTS)
    sample_size = SAMPLES_PER_PIVOT * num_cells
    candidates = vectors.where(
        pmod(xxhash64("vec_id"), lit(num_vectors)) < 4 * sample_size
    )
    sample = (
        candidates.orderBy(xxhash64("vec_id")).limit(sample_size).toArrow()["vector"]
    )
    pivots = choose_pivots(sample.combine_chunks(), num_cells, reach)

    vector_schema = f"vec_id long, vector {dict(vectors.dtypes)['vector']}"
    assign_zones = partial(
        _assign_zones, pivots=spark.sparkContext.broadcast(pivots), reach=reach
    )
    assigned = materialize_and_clean_shuffle(
        map_batches(
            vectors, assign_zones, f"{vector_schema}, zone long, distance double"
        )
    )
    zones = materialize_and_clean_shuffle(
        assigned.groupBy("zone").agg(
            count("*").alias("size"),
            F.max("distance").alias("radius"),
            F.min("vec_id").alias("partner"),
        )
    )
    layout = _build_block_layout(pivots, reach, zones.toArrow(), block_vectors)

    broadcast_layout = spark.sparkContext.broadcast(layout)
    replicate = partial(_replicate_to_blocks, layout=broadcast_layout)
    join_blocks = partial(_join_blocks, layout=broadcast_layout, min_cosine=min_cosine)
    blocks = (
        map_batches(assigned, replicate, f"{vector_schema}, block int, visitor int")
        .repartitionById(
            min(int(layout.blocks.sum()), 4 * get_shuffle_partitions(spark)), "block"
        )
        .sortWithinPartitions("block", "visitor")
    )
    block_matches = map_batches(blocks, join_blocks, schema)
    core_vectors = assigned.join(broadcast(zones.where("zone % 2 = 1")), "zone")
    return materialize_and_clean_shuffle(
        block_matches.union(core_vectors.selectExpr("vec_id", "size - 1", "partner"))
    )


def _assign_zones(
    batches: Batches, pivots: Broadcast, reach: float
) -> Iterator[Columns]:
    num_cells, dimensions = pivots.value.shape
    for chunk in _split_batches_by_elements(batches, num_cells + dimensions):
        distances = pairwise_distances(
            normalize_and_resize(chunk["vector"], dimensions), pivots.value
        )
        min_distance = distances.min(axis=1)
        dimensions_match = chunk["vector"].value_lengths().to_numpy() == dimensions
        zone = 2 * distances.argmin(axis=1) + (
            dimensions_match & (min_distance < reach / 2 - DISTANCE_TOLERANCE)
        )
        yield {**_select_vector_columns(chunk), "zone": zone, "distance": min_distance}


def _build_block_layout(
    pivots: np.ndarray, reach: float, zones: pa.Table, block_vectors: int
) -> BlockLayout:
    block_counts = np.zeros(2 * len(pivots), np.int64)
    radii = np.zeros(2 * len(pivots))
    block_counts[zones["zone"].to_numpy()] = -(
        -zones["size"].to_numpy() // block_vectors
    )
    radii[zones["zone"].to_numpy()] = zones["radius"].to_numpy()
    return BlockLayout(pivots, reach, block_counts, radii)


def _replicate_to_blocks(batches: Batches, layout: Broadcast) -> Iterator[Columns]:
    block_layout: BlockLayout = layout.value
    dimensions = block_layout.pivots.shape[1]
    for chunk in _split_batches_by_elements(
        batches, int(block_layout.blocks.sum()) * dimensions
    ):
        home_blocks = block_layout.home_blocks(
            chunk["zone"].to_numpy(), chunk["vec_id"].to_numpy()
        )
        rows, probe_blocks = block_layout.visits(
            normalize_and_resize(chunk["vector"], dimensions), home_blocks
        )
        yield {
            **_select_vector_columns(chunk),
            "block": home_blocks,
            "visitor": np.zeros_like(home_blocks),
        }
        yield {
            **_select_vector_columns(chunk.take(rows)),
            "block": probe_blocks,
            "visitor": np.ones_like(probe_blocks),
        }


def _join_blocks(
    batches: Batches, layout: Broadcast, min_cosine: float
) -> Iterator[Columns]:
    is_core = lengths_to_run_ids(layout.value.blocks) % 2 == 1
    for (block_id,), block_batches in group_sorted_batches(batches, "block"):
        sides = group_sorted_batches(block_batches, "visitor")
        build_batch = pa.concat_batches(list(next(sides)[1])).sort_by("vec_id")
        build_by_dimension = {
            matrix.shape[1]: _BlockVectors(
                build_batch["vec_id"].to_numpy()[rows], matrix, min_cosine
            )
            for rows, matrix in group_by_dimension(build_batch["vector"])
        }
        for chunk in _split_batches_by_elements(
            (batch for _, side in sides for batch in side), len(build_batch)
        ):
            for rows, matrix in group_by_dimension(chunk["vector"]):
                if build_vectors := build_by_dimension.get(matrix.shape[1]):
                    yield build_vectors.receive(
                        chunk["vec_id"].to_numpy()[rows], matrix
                    )
        for build_vectors in build_by_dimension.values():
            if not is_core[block_id]:
                build_vectors.link_with_each_other()
            yield build_vectors.report()


class _BlockVectors:
    """A block's build-side vectors of one length, with their link counts and component labels."""

    def __init__(self, ids: np.ndarray, matrix: np.ndarray, min_cosine: float):
        self._ids = ids
        self._matrix = matrix
        self._units = normalize_rows(matrix)
        self._min_cosine = min_cosine
        self._links = np.zeros(len(ids), np.int64)
        self._labels = np.arange(len(ids))

    def link_with_each_other(self) -> None:
        num_vectors = len(self._ids)
        chunk_size = max(1, _MAX_WORKING_ELEMENTS // num_vectors)
        for start in range(0, num_vectors, chunk_size):
            rows, cols = self._neighbours(
                self._matrix[start : start + chunk_size], start + chunk_size
            )
            lower_triangle = start + rows > cols
            rows = start + rows[lower_triangle]
            cols = cols[lower_triangle]
            self._links += np.bincount(np.append(rows, cols), minlength=num_vectors)
            self._labels = merge_components(self._labels, rows, cols)

    def receive(self, ids: np.ndarray, matrix: np.ndarray) -> Columns:
        """Count each probe vector's links and merge the build-side components that it matches."""
        probe_rows, build_rows = self._neighbours(matrix, len(self._ids))
        matched_rows, first_indices, inverse_indices, counts = np.unique_all(probe_rows)
        self._links += np.bincount(build_rows, minlength=len(self._ids))
        self._labels = merge_components(
            self._labels, build_rows, build_rows[first_indices][inverse_indices]
        )
        partners = self._ids[self._labels[build_rows[first_indices]]]
        return {"vec_id": ids[matched_rows], "links": counts, "partner": partners}

    def report(self) -> Columns:
        has_links = self._links > 0
        partners = self._ids[self._labels[has_links]]
        return {
            "vec_id": self._ids[has_links],
            "links": self._links[has_links],
            "partner": partners,
        }

    def _neighbours(
        self, matrix: np.ndarray, limit: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return matching row index pairs for `matrix` and the first `limit` build-side vectors."""
        cosines = normalize_rows(matrix) @ self._units[:limit].T
        candidates = np.flatnonzero(cosines >= self._min_cosine - _COSINE_TOLERANCE)
        probe_rows, build_rows = np.divmod(candidates, cosines.shape[1])
        is_match = cosines.ravel()[candidates] >= self._min_cosine + _COSINE_TOLERANCE
        borderline = np.flatnonzero(~is_match)
        for indices in np.array_split(borderline, 1 + borderline.size // 4096):
            a = matrix[probe_rows[indices]]
            b = self._matrix[build_rows[indices]]
            exact_cosines = (a * b).sum(axis=1) / np.sqrt(
                (a * a).sum(axis=1) * (b * b).sum(axis=1)
            )
            is_match[indices] = exact_cosines >= self._min_cosine
        return probe_rows[is_match], build_rows[is_match]


def _select_vector_columns(batch: pa.RecordBatch) -> Columns:
    return {"vec_id": batch["vec_id"], "vector": batch["vector"]}


def _split_batches_by_elements(batches: Batches, elements_per_row: int) -> Batches:
    chunk_size = max(1, _MAX_WORKING_ELEMENTS // elements_per_row)
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            yield batch.slice(start, chunk_size)
