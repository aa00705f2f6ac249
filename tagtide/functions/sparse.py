"""Sparse matrix helpers for tasks with high per-row fan-out, chunked to bound memory use."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np

_CHUNK_ENTRIES = 1 << 16


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    return np.flatnonzero(np.diff(values, prepend=values[:1] - 1))


def iter_span_chunks(
    rows: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each chunk as a slice of the spans and the indices that those spans cover.

    ``rows`` must be sorted ascending. A row's spans are never split across chunks.
    """
    offsets = np.cumsum(sizes) - sizes
    row_ptr = run_starts(rows)
    for lo, hi in pairwise(
        [*row_ptr[run_starts(offsets[row_ptr] // _CHUNK_ENTRIES)], len(rows)]
    ):
        chunk = slice(lo, hi)
        base_indices = np.repeat(
            starts[chunk] - offsets[chunk] + offsets[lo], sizes[chunk]
        )
        if len(base_indices):
            yield chunk, base_indices + np.arange(len(base_indices))


def sum_sparse_weights(
    rows: np.ndarray,
    segment_ids: np.ndarray,
    entry_segment_ids: np.ndarray,
    columns: np.ndarray,
    weights: Sequence[np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray, list[np.ndarray]]]:
    """Sum each weight array by (row, column), yielding the populated cells in ascending order.

    ``rows[i]`` references the entries of segment ``segment_ids[i]``. Entries are described by
    ``entry_segment_ids``, ``columns`` and ``weights``. Both ``rows`` and ``entry_segment_ids``
    must be sorted ascending. A row is never split across chunks.
    """
    lengths = np.bincount(entry_segment_ids, minlength=segment_ids.max(initial=0) + 1)
    starts = (np.cumsum(lengths) - lengths)[segment_ids]
    sizes = lengths[segment_ids]
    n_cols = int(columns.max(initial=0)) + 1
    for chunk, entry_idx in iter_span_chunks(rows, starts, sizes):
        first_row = rows[chunk.start]
        bins = (
            np.repeat((rows[chunk] - first_row) * n_cols, sizes[chunk])
            + columns[entry_idx]
        )
        # For dense chunks, counting with bincount is cheaper than sorting.
        if bins[-1] + n_cols <= 16 * len(bins):
            cells = populated_bins = np.flatnonzero(np.bincount(bins) > 0)
        else:
            (cells, bins), populated_bins = np.unique(bins, return_inverse=True), slice(
                None
            )
        sums = [
            np.bincount(bins, weight[entry_idx])[populated_bins] for weight in weights
        ]
        cell_rows = cells // n_cols
        yield cell_rows + first_row, cells - cell_rows * n_cols, sums


def argmax_per_row(rows: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Return the index of each row's first maximum score. ``rows`` must be sorted ascending."""
    starts = run_starts(rows)
    row_max = np.repeat(
        np.maximum.reduceat(scores, starts), np.diff(starts, append=len(rows))
    )
    max_indices = np.flatnonzero(scores == row_max)
    return max_indices[run_starts(rows[max_indices])]
