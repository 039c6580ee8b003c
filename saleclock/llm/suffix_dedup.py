"""Exact substring deduplication (Lee et al., 2022) using a distributed sample sort of suffixes.

1. Filter out windows whose leading token occurs only once in the corpus, as they cannot repeat.
2. Sample splitters from the remaining windows and range-partition those windows into buckets.
3. Sort each bucket with multikey quicksort so that equal windows are adjacent. Windows on a bucket
   boundary are compared with that boundary's splitter.

The result is exact: hashes only prune candidates, and every repeat is verified by comparing bytes.
Frequent passages do not skew bucket sizes, since the splitters follow the distribution of windows.
See `suffix_runs` for terminology.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    get,
    inline,
    isnull,
    lit,
    pmod,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from saleclock.llm.arrays import to_binary_array, byte_view, lengths_to_offsets
from saleclock.llm.columns import text_or_empty
from saleclock.llm.suffix_runs import MAX_WINDOW, MIN_WINDOW, Runs, Splitters, find_runs
from saleclock.llm.suffix_sort import find_repeated_windows
from saleclock.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    map_groups,
    materialize_and_clean_shuffle,
)
from saleclock.operators.reshape import get_shuffle_partitions

# About 10 MB of runs per bucket.
BUCKET_WINDOWS = 3_000_000
SAMPLES_PER_BUCKET = 16
# Caps the sample and broadcast sizes. For larger corpora, buckets are sub-partitioned by token.
MAX_BUCKETS = 1 << 16
# A token is a hot key if its windows would fill this many buckets.
CROWD_BUCKETS = 4

_TEXT_KEY = ["doc", "variant"]
_WINDOW_RUN_SCHEMA = "doc long, variant long, first int, count int"


def remove_repeats(
    docs: DataFrame, window: int = 200, bucket_windows: int = BUCKET_WINDOWS
) -> DataFrame:
    """Remove every substring of `window` bytes that occurs more than once in the corpus.

    Returns each row's `doc_id`, its UTF-8 length `n_bytes`, the removed `spans` (`start`, `stop`)
    and the `kept` bytes. All occurrences are removed, including overlapping ones. Null text is
    treated as empty, and text shorter than the window is unchanged. Every row counts as a document
    even if its id is null or duplicated, so duplicate rows are repeats of each other. Other columns
    are ignored. Empty input produces empty output.
    """
    with_spans = _with_repeated_spans(
        docs.select("doc_id", "text"), window, bucket_windows
    )
    text = text_or_empty("row.text").cast("binary")
    return with_spans.select(
        "row.doc_id",
        F.length(text).cast("long").alias("n_bytes"),
        "spans",
        _remove_spans(text, b"".join).alias("kept"),
    )


def strip_repeated_passages(
    docs: DataFrame, window: int = 200, bucket_windows: int = BUCKET_WINDOWS
) -> DataFrame:
    """Return the input rows with the spans found by `remove_repeats` removed from `text`.

    Characters partly covered by a span are removed entirely, and rows reduced to whitespace are
    dropped. Rows without repeats (including null text) and all other columns are unchanged.
    """
    with_spans = _with_repeated_spans(docs, window, bucket_windows)
    has_repeats = F.size("spans") > 0
    remaining = _remove_spans(
        when(has_repeats, col("row.text").cast("binary")), _join_whole_characters
    )
    stripped = with_spans.withColumn("rest", remaining.cast("string"))
    text = when(has_repeats, col("rest")).otherwise(col("row.text"))
    keep_row = ~has_repeats | col("rest").rlike(r"\S")
    # Drop rows with a generator, since a filter would evaluate the span removal UDF twice.
    return stripped.select(
        inline(when(keep_row, array(col("row").withField("text", text))))
    )


def _with_repeated_spans(
    docs: DataFrame, window: int, bucket_windows: int
) -> DataFrame:
    """Return each input row as a `row` struct alongside its repeated `spans`."""
    if not MIN_WINDOW <= window <= MAX_WINDOW:
        raise ValueError(f"The window must be from {MIN_WINDOW} to {MAX_WINDOW} bytes")
    # The variant distinguishes different texts that share an id or have a null id.
    key_columns = [
        coalesce(col("doc_id").cast("long"), lit(0)).alias("doc"),
        xxhash64(text_or_empty(), isnull("doc_id")).alias("variant"),
    ]
    texts = docs.select(*key_columns, text_or_empty().cast("binary").alias("text"))
    repeats = _find_repeats(
        texts.where(F.length("text") >= window), window, bucket_windows
    )
    joined = docs.select(*key_columns, struct("*").alias("row")).join(
        repeats, _TEXT_KEY, "left"
    )
    return joined.select("row", coalesce("spans", array()).alias("spans"))


def _find_repeats(texts: DataFrame, window: int, bucket_windows: int) -> DataFrame:
    spark = texts.sparkSession
    candidates = materialize_and_clean_shuffle(
        _merge_spans(_windows_with_common_token(texts, window), length=1)
    )
    total = candidates.select(inline("spans")).agg(expr("sum(stop - start)")).first()[0]
    if not total:
        return candidates

    num_cells = max(-(-total // bucket_windows), get_shuffle_partitions(spark))
    num_buckets = min(num_cells, MAX_BUCKETS)
    sample = _sample_windows(
        texts, candidates, window, total, SAMPLES_PER_BUCKET * num_buckets
    )
    hot_key_fraction = CROWD_BUCKETS * bucket_windows / total
    splitters = Splitters(
        sample, window, num_buckets, -(-num_cells // num_buckets), hot_key_fraction
    )
    assign_cells = partial(
        _partition_runs,
        window=window,
        splitters=spark.sparkContext.broadcast(splitters),
    )
    schema = f"cell long, {_WINDOW_RUN_SCHEMA}, anchor int, content binary"
    assigned = map_batches(texts.join(candidates, _TEXT_KEY), assign_cells, schema)
    repeated = map_groups(
        assigned,
        "cell",
        partial(_find_bucket_repeats, window=window),
        _WINDOW_RUN_SCHEMA,
    )
    return materialize_and_clean_shuffle(_merge_spans(repeated, length=window))


def _windows_with_common_token(texts: DataFrame, window: int) -> DataFrame:
    """Return the runs whose leading token occurs more than once.

    To avoid hot keys, a task emits a frequently recurring token as a shuffle key only once. The
    token's other runs are already known to be common, so they are keyed by position instead.
    """

    def emit_token_keys(batches: Batches) -> Iterator[Columns]:
        frequent_tokens = np.zeros(0, np.uint64)
        for runs in (runs for batch in batches for runs in find_runs(batch, window)):
            hashes = runs.token_hashes()
            tokens, first_indices, inverse, counts = np.unique_all(hashes)
            already_emitted = np.isin(tokens, frequent_tokens, assume_unique=True)
            is_common = already_emitted | (counts > 1)
            frequent_tokens = tokens[is_common]
            emit_mask = np.zeros(len(runs), bool)
            emit_mask[first_indices[~already_emitted]] = True
            starts = np.flatnonzero(runs.gaps() | emit_mask | np.roll(emit_mask, 1))
            keys = np.where(emit_mask, hashes, runs.identities()).view(np.int64)[starts]
            yield {
                "key": keys,
                "common": is_common[inverse[starts]],
                **runs.joined(starts).places(),
            }

    full_span = struct(
        lit(0).alias("start"), (F.length("text") - window + 1).alias("stop")
    )
    # Sort for determinism, so a retried task emits the same runs under the same keys.
    sorted_texts = texts.sortWithinPartitions(*_TEXT_KEY).withColumn(
        "spans", array(full_span)
    )
    keyed_runs = map_batches(
        sorted_texts, emit_token_keys, f"key long, common boolean, {_WINDOW_RUN_SCHEMA}"
    )
    key_count = F.count("*").over(Window.partitionBy("key"))
    return keyed_runs.withColumn("uses", key_count).where("common OR uses > 1")


def _merge_spans(runs: DataFrame, length: int) -> DataFrame:
    """Merge the `length`-byte intervals at each window start into maximal `spans` per text."""
    window_spec = Window.partitionBy(*_TEXT_KEY).orderBy("first")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_span_start = coalesce(col("first") > col("reached"), lit(True))
    span_starts = sort_array(
        collect_list(when(is_span_start, struct("first", "reached")))
    )

    def build_span(span_start: Column, index: Column) -> Column:
        stop = coalesce(get("openings", index + 1)["reached"], "end")
        return struct(span_start["first"].alias("start"), stop.alias("stop"))

    return (
        runs.withColumn("stop", col("first") + col("count") + (length - 1))
        .withColumn("reached", prev_max_stop)
        .groupBy(*_TEXT_KEY)
        .agg(span_starts.alias("openings"), F.max("stop").alias("end"))
        .select(*_TEXT_KEY, transform("openings", build_span).alias("spans"))
    )


def _sample_windows(
    texts: DataFrame, candidates: DataFrame, window: int, total: int, size: int
) -> pa.Table:
    """Sample about `size` of the `total` candidate windows, capped at `2 * size`."""
    stride = -(-total // size)
    offset = pmod(xxhash64(*_TEXT_KEY, "start"), lit(stride))
    sampled = (
        candidates.select(*_TEXT_KEY, inline("spans"))
        .withColumn("start", col("start") + offset)
        .where("start < stop")
        .select(
            *_TEXT_KEY, expr(f"explode(sequence(start, stop - 1, {stride}L)) AS first")
        )
        .orderBy(xxhash64(*_TEXT_KEY, "first"))
        .limit(2 * size)
    )
    content = substring("text", col("first").cast("int") + 1, lit(window))
    # Deduplicate: duplicate rows share a join key, so each would add a copy of a sampled window.
    return (
        texts.join(broadcast(sampled), _TEXT_KEY)
        .withColumn("text", content)
        .distinct()
        .toArrow()
    )


def _partition_runs(
    batches: Batches, window: int, splitters: Broadcast
) -> Iterator[Columns]:
    """Assign runs to cells. Known repeats are shuffled without their content."""

    def to_columns(runs: Runs, cell_ids: np.ndarray | None) -> Columns:
        if cell_ids is None:
            runs = runs.joined(np.flatnonzero(runs.gaps()))
            cell_ids = runs.identities() % splitters.value.cells
            content = to_binary_array(runs.data[:0], np.zeros(len(runs) + 1, np.int64))
        else:
            content = runs.contents()
        return {
            "cell": cell_ids,
            "anchor": runs.anchor,
            "content": content,
            **runs.places(),
        }

    for runs in (runs for batch in batches for runs in find_runs(batch, window)):
        content_ids = runs.contents().dictionary_encode().indices.to_numpy()
        _, first_indices, inverse, counts = np.unique_all(content_ids)
        yield to_columns(runs[counts[inverse] > 1], None)
        for assigned_runs, cell_ids in splitters.value.assign(runs[first_indices]):
            yield to_columns(assigned_runs, cell_ids)


def _find_bucket_repeats(bucket: pa.Table, window: int) -> Iterator[Columns]:
    data, offsets = byte_view(bucket["content"])
    names = ("doc", "variant", "first", "count", "anchor")
    columns = {name: bucket[name].to_numpy() for name in names}
    has_content = np.diff(offsets) > 0
    yield {name: column[~has_content] for name, column in columns.items()}
    if not has_content.any():
        return

    doc, variant, first, count, anchor = (columns[name][has_content] for name in names)
    is_repeated = find_repeated_windows(
        data, offsets[:-1][has_content], count, anchor, window
    )
    run_offsets = lengths_to_offsets(count)
    is_boundary = np.append(True, is_repeated[1:] != is_repeated[:-1])
    is_boundary[run_offsets[:-1]] = True
    starts = np.flatnonzero(is_boundary)
    lengths = np.diff(starts, append=len(is_repeated))[is_repeated[starts]]
    starts = starts[is_repeated[starts]]
    run_ids = np.searchsorted(run_offsets, starts, "right") - 1
    positions = first[run_ids] + starts - run_offsets[run_ids]
    yield {
        "doc": doc[run_ids],
        "variant": variant[run_ids],
        "first": positions,
        "count": lengths,
    }


def _remove_spans(text: Column, join_pieces: Callable[[list[bytes]], bytes]) -> Column:
    """Remove the `spans` from `text` and concatenate the remainder with `join_pieces`."""

    def strip_spans(content: bytes, spans: list[dict]) -> bytes:
        starts = [span["start"] for span in spans]
        stops = [span["stop"] for span in spans]
        return join_pieces([content[a:b] for a, b in zip([0, *stops], [*starts, None])])

    @arrow_udf("binary")
    def strip_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        pairs = zip((text.as_py() for text in texts), spans.to_pylist())
        stripped = (
            strip_spans(content, row_spans) if row_spans else content
            for content, row_spans in pairs
        )
        return pa.array(stripped, pa.binary(), size=len(texts))

    return strip_spans_udf(text, "spans")


def _join_whole_characters(pieces: list[bytes]) -> bytes:
    return "".join(piece.decode(errors="ignore") for piece in pieces).encode()
