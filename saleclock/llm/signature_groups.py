"""Build candidate groups from PartEnum signatures so that every similar pair shares a group.

Signatures are ranked by document frequency for prefix filtering. A document that must share n
signatures with any match drops its n - 1 most frequent; both documents of a similar pair still keep
their rarest shared signature. Boilerplate therefore only groups documents made up largely of it.

There are about as many signatures as words, and most occur once. They are therefore counted as
packed arrays in fixed-size shards, and only duplicates are expanded into rows. Very common
signatures are detected up front by sampling and are not sharded by value. The sample affects only
the ranking, and any ranking produces the same matches.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, pmod, xxhash64

from saleclock.llm.arrays import (
    to_binary_array,
    byte_view,
    lookup_sorted,
    mix64,
    lengths_to_offsets,
    find_equal_runs,
    concat_ranges,
)
from saleclock.llm.partenum import FINEST_BAND, PartEnum, Signatures
from saleclock.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    map_groups,
    split_batches_by_bytes,
    materialize_and_clean_shuffle,
)
from saleclock.operators.reshape import get_shuffle_partitions

# A shard uses tens of bytes of memory per signature. Larger shards fit more signatures per packet.
SHARD_SIGNATURES = 2_000_000
# Document sampling rate (1 in N), and the minimum sample count for a signature to be common.
SAMPLE_ONE_IN, COMMON_FROM = 64, 6
# Caps the broadcast at 24 MB. Any signature past the cap has under a millionth of all occurrences.
MAX_COMMON = 1 << 20

_BANDS = 32
# `codes` is the number of consecutive codes in the packet that belong to the entry.
_ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("need", "<i4"), ("codes", "<i4")])
_PACKET_SCHEMA = "shard long, band int, codes binary, entries binary"
_SIGNATURE_COUNT_SCHEMA = (
    "doc_id long, band int, need int, frequency long, leader long, signatures long"
)


class _CommonSignatures(NamedTuple):
    """Sorted signatures, each with its estimated frequency and a representative document."""

    values: np.ndarray
    frequencies: np.ndarray
    leaders: np.ndarray


def find_candidate_groups(texts: DataFrame, scheme: PartEnum) -> DataFrame:
    """Return (`doc_id`, `leader`, `size`) rows such that any two similar documents share a leader.

    A leader is a signature's representative document. Using it as the group key collapses the many
    signatures shared by near-duplicates into one or a few groups. `size` approximates the
    document's shingle count.
    """
    spark = texts.sparkSession
    common, band_counts = _sample_signatures(texts, scheme)
    shard_size = np.clip(
        band_counts.sum() // get_shuffle_partitions(spark), 1 << 12, SHARD_SIGNATURES
    )
    # Pad the estimates: the sample may miss a band with few documents, however long they are.
    shards = 1 + (band_counts + (SAMPLE_ONE_IN << np.arange(_BANDS)) // 2) // shard_size
    common_broadcast = spark.sparkContext.broadcast(common)
    pack_batches = partial(
        _pack_signatures, scheme=scheme, common=common_broadcast, shards=shards
    )
    packets_df = map_batches(texts, pack_batches, _PACKET_SCHEMA)
    count_shard = partial(
        _count_shard_signatures,
        common=common_broadcast,
        first_common_shard=int(shards.sum()),
    )
    signature_counts_df = map_groups(
        packets_df, "shard", count_shard, _SIGNATURE_COUNT_SCHEMA
    )

    frequency_window = Window.partitionBy("doc_id", "band", "need").orderBy(
        desc("frequency"), desc("leader")
    )
    return (
        signature_counts_df.repartition("doc_id")
        .withColumn("passed", F.sum("signatures").over(frequency_window))
        .where("passed >= need")
        .groupBy("doc_id", "leader")
        .agg(expr("max(greatest(need, shiftleft(1L, band + 1))) AS size"))
    )


def _sample_signatures(
    texts: DataFrame, scheme: PartEnum
) -> tuple[_CommonSignatures, np.ndarray]:
    """Return the common signatures and estimated signature counts per band, from `FINEST_BAND` up."""

    def explode_signatures(batches: Batches) -> Iterator[Columns]:
        for doc_ids, signatures in _generate_signatures(batches, scheme):
            entry_columns = {
                "doc_id": doc_ids[signatures.entries],
                "band": signatures.bands[signatures.entries],
            }
            yield {"value": signatures.values.view(np.int64), **entry_columns}

    sample_df = texts.where(pmod(xxhash64("doc_id"), lit(SAMPLE_ONE_IN)) == 0)
    signatures_df = materialize_and_clean_shuffle(
        map_batches(sample_df, explode_signatures, "value long, doc_id long, band int")
    )
    top_signatures = (
        signatures_df.groupBy("value")
        .agg(count("*").alias("uses"), F.min("doc_id").alias("leader"))
        .where(col("uses") >= COMMON_FROM)
        .orderBy(desc("uses"), "value")
        .limit(MAX_COMMON)
        .toArrow()
    )
    values, frequencies, leaders = (
        column.to_numpy() for column in top_signatures.columns
    )
    order = np.argsort(values.view(np.uint64))
    common = _CommonSignatures(
        values.view(np.uint64)[order],
        SAMPLE_ONE_IN * frequencies[order],
        leaders[order],
    )
    band_counts = dict(signatures_df.groupBy("band").count().collect())
    return common, SAMPLE_ONE_IN * np.array(
        [band_counts.get(FINEST_BAND + i, 0) for i in range(_BANDS)]
    )


def _generate_signatures(
    batches: Batches, scheme: PartEnum
) -> Iterator[tuple[np.ndarray, Signatures]]:
    """Yield the per-entry document ids and the signatures for each chunk of texts."""
    for chunk in split_batches_by_bytes(batches, "text"):
        signatures = scheme.signatures(scheme.sets(chunk["text"]))
        yield chunk["doc_id"].to_numpy()[signatures.rows], signatures


def _pack_signatures(
    batches: Batches, scheme: PartEnum, common: Broadcast, shards: np.ndarray
) -> Iterator[Columns]:
    """Pack each chunk into one row per shard, with 32-bit signature `codes` and their `entries`.

    Each band has its own `shards`, which co-locates a document's signatures. A signature's high bits
    select the shard and its low bits are its code; a hash collision only adds a candidate. Common
    signatures use a second, equally large set of shards, partitioned by document id, and are encoded
    by their index in `common`.
    """
    shard_offsets = lengths_to_offsets(shards)
    for doc_ids, signatures in _generate_signatures(batches, scheme):
        codes = signatures.values.astype("<u4")
        shard_hashes = signatures.values >> 33
        common_hits, common_idx = lookup_sorted(common.value.values, signatures.values)
        codes[common_hits], shard_hashes[common_hits] = (
            common_idx,
            mix64(doc_ids[signatures.entries[common_hits]]) >> 33,
        )
        band_idx = (signatures.bands - FINEST_BAND)[signatures.entries]
        shard_ids = shard_offsets[band_idx] + (
            shard_hashes.view(np.int64) * shards[band_idx] >> 31
        )
        shard_ids[common_hits] += shard_offsets[-1]

        entry_order = np.argsort(signatures.entries, kind="stable")
        shard_ids, shard_order = _sorted_with_order(shard_ids[entry_order])
        order = entry_order[shard_order]
        entry_starts, lengths = find_equal_runs(shard_ids, signatures.entries[order])
        entry_idx = signatures.entries[order[entry_starts]]
        entries = np.rec.fromarrays(
            [doc_ids[entry_idx], signatures.needs[entry_idx], lengths],
            dtype=_ENTRY_DTYPE,
        )
        shard_starts, _ = find_equal_runs(shard_ids[entry_starts])
        yield {
            "shard": shard_ids[entry_starts[shard_starts]],
            "band": signatures.bands[entry_idx[shard_starts]],
            "codes": to_binary_array(
                codes[order], np.append(entry_starts[shard_starts], len(order))
            ),
            "entries": to_binary_array(entries, np.append(shard_starts, len(entries))),
        }


def _count_shard_signatures(
    shard: pa.Table, common: Broadcast, first_common_shard: int
) -> Iterator[Columns]:
    """Count each entry's non-unique signatures, grouped by frequency and leader."""
    codes = _unpack(shard["codes"], "<u4")
    entries = _unpack(shard["entries"], _ENTRY_DTYPE)
    entry_idx = np.repeat(np.arange(len(entries), dtype=np.int32), entries["codes"])
    if shard["shard"][0].as_py() >= first_common_shard:
        frequencies = common.value.frequencies[codes]
        leaders = common.value.leaders[codes]
    else:
        duplicate_idx, counts = _find_duplicate_codes(codes)
        entry_idx = entry_idx[duplicate_idx]
        min_doc_ids = np.minimum.reduceat(
            entries["doc_id"][entry_idx], np.cumsum(counts) - counts
        )
        frequencies = np.repeat(counts, counts)
        leaders = np.repeat(min_doc_ids, counts)

    signature_counts = _count_distinct_rows(
        entry=entry_idx, frequency=frequencies, leader=leaders
    )
    matched_entries = entries[signature_counts.pop("entry")]
    band = np.full(len(matched_entries), shard["band"][0].as_py())
    yield {
        "doc_id": matched_entries["doc_id"],
        "band": band,
        "need": matched_entries["need"],
        **signature_counts,
    }


def _unpack(packets: pa.ChunkedArray, dtype: np.dtype | str) -> np.ndarray:
    return byte_view(packets)[0].view(dtype)


def _find_duplicate_codes(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of duplicate codes, grouped by code, and the count of each such code."""
    codes, order = _sorted_with_order(codes)
    equals_prev = np.concatenate([[False], codes[1:] == codes[:-1], [False]])
    is_duplicate = equals_prev[:-1] | equals_prev[1:]
    _, counts = find_equal_runs(codes[is_duplicate])
    return order[is_duplicate], counts


def _count_distinct_rows(**columns: np.ndarray) -> dict[str, np.ndarray]:
    """Group by all columns and return the distinct rows, with their counts in `signatures`."""
    grouped = pa.table(columns).group_by(list(columns), use_threads=False)
    aggregated = grouped.aggregate([([], "count_all")]).columns
    return {
        name: column.to_numpy()
        for name, column in zip([*columns, "signatures"], aggregated)
    }


def _sorted_with_order(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort 32-bit keys packed with their original indices, which is much faster than `argsort`."""
    pairs = np.empty((len(keys), 2), "<u4")
    pairs[:, 0], pairs[:, 1] = np.arange(len(keys), dtype="<u4"), keys
    pairs.reshape(-1).view("<u8").sort()
    return pairs[:, 1], pairs[:, 0]
