"""Multikey quicksort (Bentley and Sedgewick, "Fast algorithms for sorting and searching strings").

Rows are partitioned three ways around a pivot symbol, and only the equal partition advances to the
next symbol, so a common prefix is never compared twice. This implementation uses eight-byte symbols
and splits all partitions at the same recursion level in one vectorized pass.
"""

import numpy as np

SYMBOL_BYTES = 8


def sorted_ranks(strings: np.ndarray) -> np.ndarray:
    """Return the rank of each row of a byte matrix: the number of rows strictly less than it."""
    symbols = _pack_symbols(strings)
    ranks = np.zeros(len(symbols), np.int64)
    # Each partition pivots on its last row, so permute the rows to randomize the pivots.
    rows = np.random.default_rng(0).permutation(len(symbols))
    row_symbols = symbols[rows, 0]
    partition_ids = np.zeros(len(rows), np.int64)
    starts = np.zeros(1, np.int64)
    depths = np.zeros(1, np.int64)
    while len(rows):
        pivots = np.empty(len(starts), np.uint64)
        pivots[partition_ids] = row_symbols
        row_pivots = pivots[partition_ids]
        is_equal = row_symbols == row_pivots
        child_ids = 3 * partition_ids + (
            2 * (row_symbols > row_pivots).view(np.int8) + is_equal
        )

        sizes = np.bincount(child_ids, minlength=3 * len(starts)).reshape(-1, 3)
        equal_starts = starts + sizes[:, 0]
        starts = np.column_stack(
            [starts, equal_starts, equal_starts + sizes[:, 1]]
        ).ravel()
        depths = np.column_stack([depths, depths + 1, depths]).ravel()
        is_unsorted = (sizes.ravel() > 1) & (depths < symbols.shape[1])

        is_active = is_unsorted[child_ids]
        advancing = np.flatnonzero(is_equal & is_active)
        row_symbols[advancing] = symbols[rows[advancing], depths[child_ids[advancing]]]
        if len(finished := np.flatnonzero(~is_active)):
            ranks[rows[finished]] = starts[child_ids[finished]]
            rows = rows[is_active]
            row_symbols = row_symbols[is_active]
            child_ids = child_ids[is_active]
        partition_ids = (np.cumsum(is_unsorted) - 1)[child_ids]
        starts = starts[is_unsorted]
        depths = depths[is_unsorted]
    return ranks


def _pack_symbols(strings: np.ndarray) -> np.ndarray:
    n_rows, width = strings.shape
    padded = np.zeros((n_rows, width + -width % SYMBOL_BYTES), np.uint8)
    padded[:, :width] = strings
    return padded.view(">u8").astype(np.uint64)
