"""Vectorized NumPy multikey quicksort (Bentley and Sedgewick, 1997) for fixed-width byte keys."""

import numpy as np

from survey_lake.llm.texts import positions_within_groups


def multikey_quicksort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a byte matrix. The matrix width must be a multiple of eight.

    Each range of rows is partitioned three ways on one 8-byte digit. Only the partition equal to the pivot advances
    to the next digit, so a common prefix is never compared twice. All unsorted ranges are partitioned in one step.
    """
    digits = keys.view(">u8").astype(np.uint64)
    order = np.arange(len(keys))
    rng = np.random.default_rng(0)
    starts = np.array([0])
    sizes = np.array([len(keys)])
    depths = np.array([0])
    while (unsorted := (sizes > 1) & (depths < digits.shape[1])).any():
        starts = starts[unsorted]
        sizes = sizes[unsorted]
        depths = depths[unsorted]
        range_ids = np.repeat(np.arange(len(sizes)), sizes)
        rows = order[starts[range_ids] + positions_within_groups(sizes)]
        values = digits[rows, depths[range_ids]]
        pivots = digits[order[starts + rng.integers(sizes)], depths][range_ids]
        partitions = []
        for mask, depth_increment in (
            (values < pivots, 0),
            (values == pivots, 1),
            (values > pivots, 0),
        ):
            sizes = np.bincount(range_ids[mask], minlength=len(starts))
            order[np.repeat(starts, sizes) + positions_within_groups(sizes)] = rows[
                mask
            ]
            partitions.append((starts, sizes, depths + depth_increment))
            starts = starts + sizes
        starts, sizes, depths = map(np.concatenate, zip(*partitions))
    return order


def ranks_and_common_prefixes(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's sort rank and the longest common prefix (LCP) array.

    The LCP array is indexed by rank and holds the number of leading bytes each row shares with its predecessor.
    """
    order = multikey_quicksort(keys)
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.arange(len(keys))
    sorted_keys = keys[order]
    mismatches = sorted_keys[1:] != sorted_keys[:-1]
    lcp = np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), keys.shape[1])
    return ranks, np.concatenate([[0], lcp]).astype(np.int32)
