"""Exact Jaccard self-join on word shingles, reduced to connected components or link counts.

Two documents are linked if their similarity meets the threshold. PartEnum signatures bucket similar
documents into candidate groups. Each group is verified in tiles of bounded size, and each tile
emits only a spanning forest of its links rather than every pair.

A large group is first verified block by block, which is enough to connect a cluster of duplicates.
Only the members left outside its largest component are then compared against all blocks.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_contains,
    asc_nulls_last,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from saleclock.llm.arrays import merge_components, lengths_to_offsets
from saleclock.llm.columns import WORD_PATTERN, select_id_and_text
from saleclock.llm.forests import find_component_roots
from saleclock.llm.partenum import PartEnum, ShingleSets, count_pairwise_overlaps
from saleclock.llm.signature_groups import find_candidate_groups
from saleclock.llm.tasks import (
    Batches,
    Columns,
    group_sorted_batches,
    map_batches,
    split_batches_by_bytes,
    materialize_and_clean_shuffle,
    small_batches,
)

BLOCK_DOCUMENTS = 512
# Broadcast up to this many candidate ids to keep non-candidate texts out of the shuffle.
MAX_BROADCAST_IDS = 2_000_000
# Documents with more shingles than this count proportionally more towards the block size.
_SHINGLES_PER_DOCUMENT = 1024
_TILE_KEY = ("leader", "low", "high")
_LINKS_PER_BATCH = 10_000


def near_duplicate_groups(
    docs: DataFrame,
    scheme: PartEnum = PartEnum(),
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id` (its component's lowest id).

    Texts are compared in full, and the threshold is inclusive. A text that is null or has no words
    has no shingles and no links. Rows that share an id are treated as one document with the links
    of all their texts. A row with a null id has no links and a null component. Other columns are
    ignored, and empty input produces empty output.
    """

    def count_shingles(batches: Batches) -> Iterator[Columns]:
        for batch in split_batches_by_bytes(batches, "text"):
            yield {
                "doc_id": batch["doc_id"],
                "n_shingles": scheme.sets(batch["text"]).sizes,
            }

    texts = select_id_and_text(docs)
    with small_batches(docs.sparkSession):
        sizes = materialize_and_clean_shuffle(
            map_batches(texts, count_shingles, "doc_id long, n_shingles long")
        )
        with_roots = sizes.join(
            _find_duplicate_documents(texts, scheme, block_documents), "doc_id", "left"
        )
    return with_roots.select(
        "doc_id", "n_shingles", coalesce("root", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    scheme: PartEnum = PartEnum(),
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Keep the lowest-id row in each of the `near_duplicate_groups`, with its columns unchanged.

    Ties on id are broken by the lowest text. Rows with a null id are deduplicated by exact text
    match.
    """
    with small_batches(docs.sparkSession):
        duplicates = _find_duplicate_documents(
            select_id_and_text(docs), scheme, block_documents
        )
    rows = docs.select("doc_id", struct("*").alias("row")).join(
        duplicates, "doc_id", "left_anti"
    )
    dedup_window = Window.partitionBy("doc_id", when(isnull("doc_id"), col("row.text")))
    row_number = F.row_number().over(dedup_window.orderBy(asc_nulls_last("row.text")))
    return rows.withColumn("place", row_number).where("place = 1").select("row.*")


def count_links(
    docs: DataFrame,
    scheme: PartEnum = PartEnum(),
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return each row's `doc_id` and `n_links`, the number of other rows directly linked to it.

    Identical texts are deduplicated before comparison. All distinct texts in a near-duplicate
    cluster must still be compared pairwise, tile by tile, so unlike `near_duplicate_groups` this
    is quadratic in the cluster size.

    Every row is counted, even if its id is null or duplicated, and the threshold is inclusive.
    Texts are compared in full; a text that is null or has no words has no links. Other columns are
    ignored, and empty input produces empty output.
    """
    rows = select_id_and_text(docs).withColumn("digest", unhex(sha2("text", 256)))
    distinct_texts = materialize_and_clean_shuffle(
        rows.where(col("text").rlike(WORD_PATTERN))
        .groupBy("digest")
        .agg(any_value("text").alias("text"), F.count("*").alias("copies"))
        .withColumn("doc_id", monotonically_increasing_id())
    )
    with small_batches(docs.sparkSession):
        link_counts = _count_links_per_text(distinct_texts, scheme, block_documents)
    return rows.join(link_counts, "digest", "left").selectExpr(
        "doc_id", "nvl(n_links, 0) AS n_links"
    )


def _count_links_per_text(
    texts: DataFrame, scheme: PartEnum, block_documents: int
) -> DataFrame:
    """Return `digest` and `n_links` for distinct texts, each representing `copies` input rows."""
    candidates = find_candidate_groups(texts.select("doc_id", "text"), scheme)
    tiles = _build_all_tiles(
        materialize_and_clean_shuffle(_with_group_layout(candidates, block_documents))
    )
    tile_texts = tiles.join(texts.drop("digest"), "doc_id")
    sorted_tiles = tile_texts.repartition(*_TILE_KEY).sortWithinPartitions(*_TILE_KEY)
    tile_counts = map_batches(
        sorted_tiles,
        partial(_count_tile_links, scheme=scheme),
        "doc_id long, links long",
    )
    with_copies = tile_counts.union(texts.selectExpr("doc_id", "copies - 1"))
    totals = with_copies.groupBy("doc_id").agg(F.sum("links").alias("n_links"))
    return materialize_and_clean_shuffle(
        totals.join(texts, "doc_id").select("digest", "n_links")
    )


def _find_duplicate_documents(
    texts: DataFrame, scheme: PartEnum, block_documents: int
) -> DataFrame:
    """Return every `doc_id` connected to a lower id, with its component's lowest id as `root`."""
    texts = texts.where(col("doc_id").isNotNull())
    members = materialize_and_clean_shuffle(
        _with_group_layout(find_candidate_groups(texts, scheme), block_documents)
    )
    n_members, n_multi_block = members.agg(
        F.count("*"), count_if(col("blocks") > 1)
    ).first()

    def find_links(tiles: DataFrame, candidates: DataFrame, count: int) -> DataFrame:
        candidate_texts = texts
        if count <= MAX_BROADCAST_IDS:
            candidate_texts = texts.join(
                broadcast(candidates.select("doc_id")), "doc_id", "left_semi"
            )
        tile_texts = tiles.select("doc_id", *_TILE_KEY).join(candidate_texts, "doc_id")
        sorted_tiles = tile_texts.repartition(*_TILE_KEY).sortWithinPartitions(
            *_TILE_KEY
        )
        return map_batches(
            sorted_tiles,
            partial(_verify_candidates, scheme=scheme),
            "node long, root long",
        )

    roots = find_component_roots(
        find_links(_build_block_tiles(members), members, n_members), n_members
    )
    if n_multi_block:
        large_groups = members.where("blocks > 1")
        tiles = _build_cross_tiles(large_groups, roots.toDF("doc_id", "root"))
        roots = find_component_roots(
            roots.union(find_links(tiles, large_groups, n_multi_block)),
            n_members + n_multi_block,
        )
    return roots.toDF("doc_id", "root")


def _with_group_layout(candidates: DataFrame, block_documents: int) -> DataFrame:
    """Return members of groups that need verification, with their `load` and the group's `blocks`.

    A group is skipped if it has a single member, or if its members all have the same lowest leader
    and that is not the group's own. Up to three representatives per group (`scouts`) are
    replicated to every block to connect the components found in different blocks.
    """
    load = greatest(col("size") / _SHINGLES_PER_DOCUMENT, lit(1)) / block_documents
    lowest_leader = F.min("leader").over(Window.partitionBy("doc_id"))
    members = candidates.withColumns({"load": load, "lowest": lowest_leader})
    representatives = array(
        *[min_by("doc_id", xxhash64("doc_id", lit(salt))) for salt in range(3)]
    )
    # Computing the join key as an aggregate makes both sides shuffle, so the join can be split.
    groups = members.groupBy(col("leader").alias("group")).agg(
        F.max("leader").alias("leader"),
        expr(
            "count(*) > 1 AND (min(lowest) < max(lowest) OR every(lowest = leader)) AS needed"
        ),
        ceil(F.sum("load")).alias("blocks"),
        representatives.alias("scouts"),
    )
    is_representative = array_contains("scouts", col("doc_id")).alias("is_scout")
    with_layout = members.join(groups.where("needed"), "leader")
    return with_layout.select("leader", "doc_id", "load", "blocks", is_representative)


def _hash_to_block(count: str) -> Column:
    return pmod(xxhash64("leader", "doc_id"), col(count))


def _build_block_tiles(members: DataFrame) -> DataFrame:
    """Build one tile for each block of each group."""
    all_blocks = sequence(lit(0), col("blocks") - 1)
    blocks = when(col("is_scout"), all_blocks).otherwise(
        array(_hash_to_block("blocks"))
    )
    return members.withColumn("low", explode(blocks)).withColumn("high", col("low"))


def _build_cross_tiles(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Build tiles that compare members outside a group's largest component with the whole group.

    These outliers are assigned to the first blocks and the largest component to the rest. Each
    tile pairs an outlier block with a later block.
    """
    with_roots = members.join(roots, "doc_id", "left").withColumn(
        "root", coalesce("root", "doc_id")
    )
    component_loads = with_roots.groupBy("leader", "root").agg(
        F.sum("load").alias("load")
    )
    disconnected_groups = (
        component_loads.groupBy(col("leader").alias("group"))
        .agg(
            F.max("leader").alias("leader"),
            F.count("*").alias("components"),
            max_by("root", struct("load", "root")).alias("main"),
            ceil(F.max("load")).alias("main_blocks"),
            ceil(F.sum("load") - F.max("load")).alias("stray_blocks"),
        )
        .where("components > 1")
    )
    is_outlier = col("root") != col("main")
    n_outlier_blocks = col("stray_blocks")
    own_block = when(is_outlier, _hash_to_block("stray_blocks")).otherwise(
        n_outlier_blocks + _hash_to_block("main_blocks")
    )
    n_paired_blocks = n_outlier_blocks + when(is_outlier, col("main_blocks")).otherwise(
        0
    )
    return (
        with_roots.join(disconnected_groups, "leader")
        .withColumn("own", own_block)
        .withColumn("other", explode(sequence(lit(0), n_paired_blocks - 1)))
        .where("own <> other")
        .withColumns({"low": least("own", "other"), "high": greatest("own", "other")})
    )


def _build_all_tiles(members: DataFrame) -> DataFrame:
    """Build a tile for every block and pair of blocks, including each member's `earlier` leaders.

    The `earlier` list is bounded because a document has no more leaders than signatures.
    """
    leader_window = Window.partitionBy("doc_id").orderBy("leader")
    earlier_leaders = collect_list("leader").over(
        leader_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        members.withColumns(
            {"earlier": earlier_leaders, "own": _hash_to_block("blocks")}
        )
        .withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumns({"low": least("own", "other"), "high": greatest("own", "other")})
        .select("doc_id", "own", "earlier", *_TILE_KEY)
    )


def _verify_candidates(batches: Batches, scheme: PartEnum) -> Iterator[Columns]:
    """Map each non-root document to the lowest id in its connected component within the tile."""
    nodes, roots = [], []
    for _, tile in _shingled_tiles(batches, scheme):
        tile = tile.take(np.argsort(tile["doc_id"].to_numpy()))
        doc_ids = tile["doc_id"].to_numpy()
        is_similar = scheme.similar(_to_shingle_sets(tile["set"]))
        root_ids = doc_ids[
            merge_components(np.arange(len(tile)), *np.nonzero(np.triu(is_similar, 1)))
        ]
        nodes += doc_ids[root_ids != doc_ids].tolist()
        roots += root_ids[root_ids != doc_ids].tolist()
        if len(nodes) >= _LINKS_PER_BATCH:
            yield {"node": nodes, "root": roots}
            nodes, roots = [], []
    yield {"node": nodes, "root": roots}


def _count_tile_links(batches: Batches, scheme: PartEnum) -> Iterator[Columns]:
    """Count the rows linked to each text. A pair is counted only under its lowest common leader."""
    doc_ids, link_counts = [], []
    for (_, low, high), tile in _shingled_tiles(batches, scheme):
        sides = np.arange(len(tile)) if low == high else tile["own"].to_numpy()
        is_new_pair = (sides[:, None] != sides) & (
            count_pairwise_overlaps(_to_shingle_sets(tile["earlier"])) == 0
        )
        is_linked = is_new_pair & scheme.similar(_to_shingle_sets(tile["set"]))
        doc_ids += tile["doc_id"].to_pylist()
        link_counts += (is_linked @ tile["copies"].to_numpy()).tolist()
        if len(link_counts) >= _LINKS_PER_BATCH:
            yield {"doc_id": doc_ids, "links": link_counts}
            doc_ids, link_counts = [], []
    yield {"doc_id": doc_ids, "links": link_counts}


def _shingled_tiles(
    batches: Batches, scheme: PartEnum
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Yield the key and rows of each tile, with each text replaced by its shingle `set`."""

    def with_shingle_sets(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingles, sizes = scheme.sets(batch["text"])
        sets = pa.LargeListArray.from_arrays(lengths_to_offsets(sizes), shingles)
        return batch.drop_columns("text").append_column("set", sets).filter(sizes > 0)

    for key, tile_batches in group_sorted_batches(
        map(with_shingle_sets, split_batches_by_bytes(batches, "text")), *_TILE_KEY
    ):
        yield key, pa.concat_batches(list(tile_batches))


def _to_shingle_sets(list_array: pa.Array) -> ShingleSets:
    return ShingleSets(
        list_array.flatten().to_numpy(), list_array.value_lengths().to_numpy()
    )
