"""Group text windows into runs and range-partition them into buckets using sampled splitters.

A window is a suffix truncated to the minimum repeat length. Its anchor (a minimizer) is the
position within it whose next eight bytes have the lowest hash, and its leading token is the text at
the anchor. Both depend only on the window's content, so they are the same for equal windows.
Adjacent windows usually share an anchor, so a whole run can be shuffled as one short string.

Windows are ordered by leading token, then by their distance from the anchor, then by content.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from saleclock.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    gather_byte_windows,
    byte_view,
    mix64,
    lengths_to_offsets,
    lengths_to_run_ids,
    find_equal_runs,
    slice_by_size,
    concat_ranges,
)
from saleclock.llm.words import sliding_uint64

MIN_WINDOW, MAX_WINDOW = 8, 4096
# Cell count multiplier for hot keys. Windows shuffled individually take far more space than runs.
HOT_KEY_SPLITS = 64

# Batch sizes for scanning windows, copying runs, and expanding runs into individual windows.
_SCAN_WINDOWS = 1 << 20
_COPY_RUNS = 1 << 14
_SPELLED_WINDOWS = 1 << 15
# Keeps positions within a chunk to 16 bits, even at the maximum window size.
_CHUNK_STRIDE = (1 << 16) - MAX_WINDOW


@dataclass(frozen=True)
class Runs:
    """Runs of `count` consecutive windows that share an anchor.

    A run starts at byte `first` of the text identified by `doc` and `variant`, which corresponds to
    byte `at` of `data`. `anchor` is the anchor's byte offset from the start of the run.
    """

    data: np.ndarray
    window: int
    doc: np.ndarray
    variant: np.ndarray
    first: np.ndarray
    count: np.ndarray
    at: np.ndarray
    anchor: np.ndarray

    def __len__(self) -> int:
        return len(self.at)

    def __getitem__(self, index: np.ndarray | slice) -> "Runs":
        names = ("doc", "variant", "first", "count", "at", "anchor")
        return replace(self, **{name: getattr(self, name)[index] for name in names})

    def places(self) -> dict[str, np.ndarray]:
        """Return the columns that locate each run's windows in the corpus."""
        return {
            "doc": self.doc,
            "variant": self.variant,
            "first": self.first,
            "count": self.count,
        }

    def identities(self) -> np.ndarray:
        """Hash each run's text key and start position."""
        return mix64(
            mix64(mix64(self.doc) + mix64(self.variant + (1 << 40))) + mix64(self.first)
        )

    def tokens(self) -> np.ndarray:
        return gather_byte_windows(
            self.data, self.at + self.anchor, token_length(self.window)
        )

    def token_hashes(self) -> np.ndarray:
        return _hash_rows(self.tokens())

    def window_hashes(self) -> np.ndarray:
        """Hash the content of each run's first window."""
        content = gather_byte_windows(self.data, self.at, self.window)
        return _hash_rows(np.pad(content, ((0, 0), (0, -self.window % 8))))

    def sort_keys(self) -> np.ndarray:
        """Return a byte-string sort key for each run's first window."""
        distance = self.anchor.astype(">u2").view(np.uint8).reshape(-1, 2)
        content = gather_byte_windows(self.data, self.at, self.window)
        return _rows_as_byte_strings(np.hstack([self.tokens(), distance, content]))

    def contents(self) -> pa.Array:
        lengths = self.count + self.window - 1
        max_length = lengths.max(initial=1)
        mask = np.arange(max_length) < lengths[:, None]
        return to_binary_array(
            gather_byte_windows(self.data, self.at, max_length)[mask],
            lengths_to_offsets(lengths),
        )

    def windows(self) -> "Runs":
        """Expand the runs into one run per window."""
        expanded = self[lengths_to_run_ids(self.count)]
        shift = concat_ranges(0, self.count)
        shifted = {
            "first": expanded.first + shift,
            "at": expanded.at + shift,
            "anchor": expanded.anchor - shift,
        }
        return replace(expanded, count=np.ones_like(shift), **shifted)

    def joined(self, starts: np.ndarray) -> "Runs":
        """Merge consecutive runs, beginning a new merged run at each index in `starts`."""
        return replace(self[starts], count=np.add.reduceat(self.count, starts))

    def gaps(self) -> np.ndarray:
        """Return a mask of the runs that are not contiguous with the previous run."""
        return self.at != np.append(-1, self.at + self.count)[:-1]


class Splitters:
    """Sampled boundaries that range-partition windows into buckets of roughly equal size.

    Each bucket is hash-partitioned by token into `cells_per_bucket` cells, and a task sorts one
    cell at a time. A token with more than `hot_key_fraction` of all windows is a hot key, and its
    windows are hash-partitioned by content into additional cells.
    """

    def __init__(
        self,
        sample: pa.Table,
        window: int,
        num_buckets: int,
        cells_per_bucket: int,
        hot_key_fraction: float,
    ):
        """Build splitters from a sample of `doc`, `variant`, `first` and `text` (window bytes)."""
        data, offsets = byte_view(sample["text"])
        starts = offsets[:-1]
        doc, variant, first = (
            _column_as_int64(sample, name) for name in ("doc", "variant", "first")
        )
        anchor = anchor_distances(data, window)[starts].astype(np.int64)
        sampled = Runs(
            data, window, doc, variant, first, np.ones_like(starts), starts, anchor
        )
        splitters = sampled[
            np.argsort(sampled.sort_keys())[:: max(1, len(sampled) // num_buckets)]
        ]
        splitter_bytes = gather_byte_windows(data, splitters.at, window).ravel()
        self._windows = replace(
            splitters, data=splitter_bytes, at=window * np.arange(len(splitters))
        )
        self._tokens = _rows_as_byte_strings(splitters.tokens())
        self._keys = splitters.sort_keys()
        self._cuts = cells_per_bucket
        self._crowded_from = max(1, hot_key_fraction * len(splitters))
        self.cells = (len(splitters) + 1) * cells_per_bucket

    def assign(self, runs: Runs) -> Iterator[tuple[Runs, np.ndarray | None]]:
        """Yield runs with their cell ids, or with None if they are confirmed repeats.

        Most runs are assigned whole, by token. If a splitter falls among a token's windows, as
        happens for any very common token, those windows are assigned individually.
        """
        tokens = _rows_as_byte_strings(runs.tokens())
        bucket_ids = np.searchsorted(self._tokens, tokens, "left")
        splitter_counts = np.searchsorted(self._tokens, tokens, "right") - bucket_ids
        in_one_bucket = splitter_counts == 0
        is_hot = splitter_counts >= self._crowded_from
        yield runs[in_one_bucket], _compute_cell_ids(
            bucket_ids[in_one_bucket], runs[in_one_bucket].token_hashes(), self._cuts
        )
        for runs_to_split, is_hot_key in (
            (runs[~in_one_bucket & ~is_hot], False),
            (runs[is_hot], True),
        ):
            for chunk in slice_by_size(runs_to_split.count, _SPELLED_WINDOWS):
                yield from self._assign_windows(runs_to_split[chunk], is_hot_key)

    def _assign_windows(
        self, runs: Runs, is_hot_key: bool
    ) -> Iterator[tuple[Runs, np.ndarray | None]]:
        """Assign individual windows to cells, comparing each with its bucket's splitter.

        Equal windows can straddle a boundary only if they equal its splitter. A match marks both
        the window and the splitter as repeats, so the window needs no bucket.
        """
        windows = runs.windows()
        keys = windows.sort_keys()
        bucket_ids = np.searchsorted(self._keys, keys)
        splitter_ids = np.minimum(bucket_ids, len(self._keys) - 1)
        position_differs = (
            self._windows[splitter_ids].identities() != windows.identities()
        )
        matched = (self._keys[splitter_ids] == keys) & position_differs
        yield windows[matched], None
        yield self._windows[np.unique(splitter_ids[matched])], None
        if is_hot_key:
            remaining = windows[~matched]
            cells_per_bucket = self._cuts * HOT_KEY_SPLITS
            yield remaining, self.cells + _compute_cell_ids(
                bucket_ids[~matched], remaining.window_hashes(), cells_per_bucket
            )
        else:
            starts, _ = find_equal_runs(
                lengths_to_run_ids(runs.count), bucket_ids, matched
            )
            unmatched = ~matched[starts]
            remaining = windows.joined(starts)[unmatched]
            yield remaining, _compute_cell_ids(
                bucket_ids[starts][unmatched], remaining.token_hashes(), self._cuts
            )


def token_length(window: int) -> int:
    """Return about a quarter of the window size. Longer tokens are rarer but shorten the runs."""
    return max(8, window // 32 * 8)


def anchor_distances(data: np.ndarray, window: int) -> np.ndarray:
    """Return the distance to the anchor for the window starting at each byte."""
    num_candidates = window - token_length(window) + 1
    ngrams = sliding_uint64(data.tobytes() + bytes(window))
    distances = np.empty(len(data), np.uint16)
    positions = np.arange(1 << 16, dtype=np.uint32)
    for start in range(0, len(data), _CHUNK_STRIDE):
        size = min(_CHUNK_STRIDE, len(data) - start)
        hashes = ngrams[start : start + size + num_candidates - 1] * GOLDEN_GAMMA
        rolling_min = (hashes >> 32).astype(np.uint32) & 0xFFFF0000 | positions[
            : len(hashes)
        ]
        width = 1
        while width < num_candidates:
            step = min(width, num_candidates - width)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        distances[start : start + size] = (rolling_min & 0xFFFF) - positions[:size]
    return distances


def find_runs(batch: pa.RecordBatch, window: int) -> Iterator[Runs]:
    """Yield runs of the windows that start in each `text`'s `spans`, in bounded-size batches."""
    data, offsets = byte_view(batch["text"])
    spans = batch["spans"].flatten()
    span_start = spans.field("start").to_numpy()
    span_stop = spans.field("stop").to_numpy()
    segments_per_span = -((span_start - span_stop) // _SCAN_WINDOWS)
    span_ids = lengths_to_run_ids(segments_per_span)
    first = span_start[span_ids] + _SCAN_WINDOWS * concat_ranges(0, segments_per_span)
    lengths = np.minimum(span_stop[span_ids] - first, _SCAN_WINDOWS) + window - 1
    row_ids = lengths_to_run_ids(batch["spans"].value_lengths().to_numpy())[span_ids]
    source_offsets = offsets[row_ids] + first
    doc = _column_as_int64(batch, "doc")[row_ids]
    variant = _column_as_int64(batch, "variant")[row_ids]

    for chunk in slice_by_size(lengths, _SCAN_WINDOWS):
        text = np.concatenate(
            [
                data[pos : pos + n]
                for pos, n in zip(source_offsets[chunk], lengths[chunk])
            ]
        )
        bounds = lengths_to_offsets(lengths[chunk])
        segment_ids, starts, count, anchor = _split_at_anchors(text, bounds, window)
        doc_offsets = first[chunk][segment_ids] + starts - bounds[segment_ids]
        runs = Runs(
            text,
            window,
            doc[chunk][segment_ids],
            variant[chunk][segment_ids],
            doc_offsets,
            count,
            starts,
            anchor,
        )
        for batch_start in range(0, len(runs), _COPY_RUNS):
            yield runs[batch_start : batch_start + _COPY_RUNS]


def _split_at_anchors(
    text: np.ndarray, bounds: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Return each run's segment id, start, count and anchor, excluding cross-segment windows."""
    distances = anchor_distances(text, window)
    stops = bounds[1:] - window + 1
    is_run_start = np.append(True, distances[1:] + 1 != distances[:-1])
    is_run_start[bounds[:-1]] = is_run_start[stops] = True
    starts = np.flatnonzero(is_run_start)
    count = np.diff(starts, append=len(text))
    segment_ids = np.searchsorted(bounds, starts, "right") - 1
    valid = starts < stops[segment_ids]
    return (
        segment_ids[valid],
        starts[valid],
        count[valid],
        distances[starts[valid]].astype(np.int64),
    )


def _column_as_int64(table: pa.RecordBatch | pa.Table, name: str) -> np.ndarray:
    return table[name].to_numpy().astype(np.int64)


def _compute_cell_ids(
    bucket_ids: np.ndarray, hashes: np.ndarray, cells_per_bucket: int
) -> np.ndarray:
    return bucket_ids * cells_per_bucket + (hashes % cells_per_bucket).astype(np.int64)


def _hash_rows(matrix: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(matrix), np.uint64)
    for column in matrix.view("<u8").T:
        hashes = mix64(hashes + column)
    return hashes


def _rows_as_byte_strings(matrix: np.ndarray) -> np.ndarray:
    return matrix.view(f"S{matrix.shape[1]}").ravel()
