"""Sort the suffixes of one bucket and use their order to find repeated windows."""

import numpy as np

from saleclock.llm.arrays import (
    gather_byte_windows,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
)


def multikey_quicksort(keys: np.ndarray) -> np.ndarray:
    """Argsort a matrix's rows using Bentley and Sedgewick's three-way radix quicksort (1997).

    Each range is partitioned around a pivot in one column, and only rows equal to the pivot advance
    to the next column. Instead of recursing, each pass partitions all unsorted ranges at once.
    """
    order = np.arange(len(keys))
    rng = np.random.default_rng(0)
    starts = np.array([0])
    sizes = np.array([len(keys)])
    depths = np.array([0])
    while (unsorted := (sizes > 1) & (depths < keys.shape[1])).any():
        starts = starts[unsorted]
        sizes = sizes[unsorted]
        depths = depths[unsorted]
        positions = concat_ranges(starts, sizes)
        range_ids = lengths_to_run_ids(sizes)
        rows = order[positions]
        values = keys[rows, depths[range_ids]]
        pivots = keys[order[starts + rng.integers(sizes)], depths][range_ids]
        subranges = []
        for mask, depth_step in (
            (values < pivots, 0),
            (values == pivots, 1),
            (values > pivots, 0),
        ):
            counts = np.bincount(range_ids[mask], minlength=len(sizes))
            order[concat_ranges(starts, counts)] = rows[mask]
            subranges.append((starts, counts, depths + depth_step))
            starts = starts + counts
        starts, sizes, depths = map(np.concatenate, zip(*subranges))
    return order


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, ...]:
    """Return the suffix array and longest common prefix (LCP) array for the suffixes at `starts`.

    Both are exact for the first `depth` bytes. The sort treats every eight bytes as one character.
    """
    prefixes = gather_byte_windows(data, starts, depth // 8 * 8 + 8)
    order = multikey_quicksort(prefixes.view(">u8").astype(np.uint64))
    prefixes = prefixes[order]
    mismatches = prefixes[1:] != prefixes[:-1]
    mismatches[:, depth] = True
    return order, np.append(0, mismatches.argmax(axis=1)).astype(np.int32)


def find_repeated_windows(
    data: np.ndarray,
    starts: np.ndarray,
    counts: np.ndarray,
    anchors: np.ndarray,
    window: int,
) -> np.ndarray:
    """Return a mask of the windows that equal another window, concatenated in run order.

    Run i has `counts[i]` windows starting at byte `starts[i]`, all containing the anchor at offset
    `anchors[i]`. Two windows that start d bytes before their anchors are equal if the text at the
    anchors matches for `window - d` bytes forwards and d bytes backwards, so one sort in each
    direction covers all values of d.
    """
    anchor_positions = starts + anchors
    max_anchor = int(anchors.max())
    order, forward_lcp = sort_suffixes(data, anchor_positions, window)
    backward_order, backward_lcp = sort_suffixes(
        data[::-1].copy(), len(data) - anchor_positions, max_anchor
    )
    backward_rank = np.argsort(backward_order)[order]
    max_distances = anchors[order]
    min_distances = (anchors - counts + 1)[order]
    window_at_anchor = (lengths_to_offsets(counts)[:-1] + anchors)[order]

    is_repeated = np.zeros(counts.sum(), bool)
    for distance in range(max_anchor + 1):
        active_runs = np.flatnonzero(
            (min_distances <= distance) & (distance <= max_distances)
        )
        forward_groups = np.cumsum(forward_lcp < window - distance)[active_runs]
        backward_groups = np.cumsum(backward_lcp < distance)[backward_rank[active_runs]]
        group_ids = forward_groups * (len(anchor_positions) + 1) + backward_groups
        group_order = np.argsort(group_ids, kind="stable")
        duplicates = np.flatnonzero(np.diff(group_ids[group_order]) == 0)
        for indices in (duplicates, duplicates + 1):
            is_repeated[
                window_at_anchor[active_runs[group_order[indices]]] - distance
            ] = True
    return is_repeated
