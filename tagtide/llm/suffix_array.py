"""Build a shard's suffix array (SA-IS) and permuted longest common prefix (PLCP) array.

Induced sorting (Nong, Zhang and Chan, 2009) normally scans one suffix at a time. This version
processes everything up to the next pending slot in one vectorised step. The suffixes in such a
batch are independent, so the order and the linear complexity match those of the sequential scan.
"""

import numpy as np

from tagtide.llm.arrays import (
    sliding_uint64,
    sizes_to_offsets,
    concat_ranges,
    run_offsets,
    segment_sums,
)

_EMPTY = 0
_PENDING = -1
_MAX_STEP = 1 << 15


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of a byte array, in lexicographic suffix order."""
    text = np.zeros(len(data) + 1, dtype=np.uint16)
    text[:-1] = data
    text[:-1] += 1
    return _sort_suffixes(text)[1:] if len(data) else np.zeros(0, np.int32)


def build_plcp_array(data: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return each suffix's common prefix length with its sorted predecessor, by text position.

    If both suffixes are preceded by the same byte, the value is that of the previous position minus
    one. Only the remaining, irreducible positions are compared (Kärkkäinen, Manzini and Puglisi,
    2009), eight bytes at a time.
    """
    size = len(data)
    predecessors = np.full(size, size, dtype=np.int32)
    predecessors[suffixes[1:]] = suffixes[:-1]
    is_reducible = (np.diff(predecessors, prepend=-2) == 1) & (
        np.roll(data, 1) == data[predecessors - 1]
    )
    irreducible = np.flatnonzero(~is_reducible)
    prev_suffixes = predecessors[irreducible]
    max_lcp = size - np.maximum(irreducible, prev_suffixes)
    words = sliding_uint64(data)

    lcp = np.zeros(len(irreducible), dtype=np.int64)
    active, depth = np.arange(len(irreducible)), 0
    while len(active):
        diff_bits = (
            words[irreducible[active] + depth] ^ words[prev_suffixes[active] + depth]
        )
        lcp[active] += np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
        depth += 8
        active = active[(diff_bits == 0) & (max_lcp[active] > depth)]
    match_ends = np.zeros(size, dtype=np.int64)
    match_ends[irreducible] = irreducible + np.minimum(lcp, max_lcp)
    return np.maximum.accumulate(match_ends) - np.arange(size)


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Run SA-IS on ``text``, which must have at least two symbols and end in a unique 0 sentinel."""
    # A suffix is S-type (smaller than the next) if a larger symbol follows its leading run.
    run_bounds = run_offsets(text)
    run_symbols = text[run_bounds[:-1]]
    is_s_type = np.repeat(
        np.append(run_symbols[:-1] < run_symbols[1:], True), np.diff(run_bounds)
    )
    is_lms = is_s_type & ~np.roll(is_s_type, 1)
    lms_positions = np.flatnonzero(is_lms)

    partially_sorted = _induced_sort(
        text, is_s_type, lms_positions[np.argsort(text[lms_positions], kind="stable")]
    )
    order = (np.cumsum(is_lms, dtype=np.int32) - 1)[
        partially_sorted[is_lms[partially_sorted]]
    ]
    is_group_start = _differ_from_previous(text, lms_positions, order)
    if not is_group_start.all():
        _break_ties(order, is_group_start)
    return _induced_sort(text, is_s_type, lms_positions[order])


def _break_ties(order: np.ndarray, is_group_start: np.ndarray) -> None:
    """Reorder equal LMS substrings by suffix, in place, by recursing on the string of their ranks.

    A unique rank decides every comparison that reaches it, so the recursion needs only the first of
    each run of unique ranks.
    """
    ranks = np.empty_like(order)
    is_tied = np.empty_like(is_group_start)
    ranks[order] = np.cumsum(is_group_start) - 1
    is_tied[order] = ~(is_group_start & np.append(is_group_start[1:], True))
    is_needed = is_tied | np.roll(is_tied, 1)
    is_needed[-1] = True
    is_used = np.bincount(ranks[is_needed]) > 0
    dense_ranks = (np.cumsum(is_used) - 1).astype(np.min_scalar_type(is_used.sum()))
    sorted_indices = np.flatnonzero(is_needed)[
        _sort_suffixes(dense_ranks[ranks[is_needed]])
    ]
    order[is_tied[order]] = sorted_indices[is_tied[sorted_indices]]


def _differ_from_previous(
    text: np.ndarray, lms_positions: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Flag each sorted leftmost S-type (LMS) substring that differs from its predecessor."""
    starts = lms_positions[order]
    lengths = (np.diff(lms_positions, append=lms_positions[-1]) + 1)[order]
    candidates = np.flatnonzero(lengths[1:] == lengths[:-1])
    positions = concat_ranges(starts[candidates], lengths[candidates])
    is_mismatch = (
        text[positions]
        != text[
            positions
            + np.repeat(
                starts[candidates + 1] - starts[candidates], lengths[candidates]
            )
        ]
    )
    is_group_start = np.ones(len(order), dtype=bool)
    is_group_start[candidates + 1] = (
        segment_sums(is_mismatch, sizes_to_offsets(lengths[candidates]), np.int32) > 0
    )
    return is_group_start


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Induce the order of all L-type, then all S-type suffixes from the sorted LMS suffixes."""
    size = len(text)
    counts = np.bincount(
        2 * text.astype(np.int64) + is_s_type, minlength=2 * int(text.max()) + 2
    )
    bucket_offsets = sizes_to_offsets(counts)[::2]
    is_s_slot = np.repeat(np.arange(len(counts)) % 2 == 1, counts)

    suffixes = np.where(is_s_slot, np.int32(_EMPTY), np.int32(_PENDING))
    lms_counts = np.bincount(text[sorted_lms], minlength=len(bucket_offsets) - 1)
    suffixes[concat_ranges(bucket_offsets[1:] - lms_counts, lms_counts)] = sorted_lms
    _induce_pass(suffixes, text, ~is_s_type, bucket_offsets[:-1].copy())
    suffixes[1:][is_s_slot[1:]] = _PENDING
    reversed_suffixes = suffixes[::-1].copy()
    _induce_pass(reversed_suffixes, text, is_s_type, size - bucket_offsets[1:])
    return reversed_suffixes[::-1]


def _induce_pass(
    suffixes: np.ndarray,
    text: np.ndarray,
    type_mask: np.ndarray,
    bucket_heads: np.ndarray,
) -> None:
    """Scan ``suffixes`` and put each predecessor in ``type_mask`` in its bucket's next free slot."""
    # The symbol preceding each suffix, or 0 if the suffix induces nothing.
    preceding_symbols = np.roll(text * type_mask, 1)
    indices = np.arange(_MAX_STEP)
    cursor, batch_size = 0, _MAX_STEP
    while cursor < len(suffixes):
        batch = suffixes[cursor : cursor + batch_size]
        min_index = batch.argmin()
        if batch[min_index] == _PENDING:
            batch = batch[:min_index]
        cursor = cursor + len(batch)
        batch_size = min(4 * len(batch) + 1024, _MAX_STEP)

        symbols = preceding_symbols.take(batch)
        selected = symbols.nonzero()[0]
        if len(selected):
            selected = selected[symbols[selected].argsort(kind="stable")]
            buckets = symbols[selected].astype(np.intp)
            slots = bucket_heads[buckets] + indices[: len(selected)]
            slots[1:] -= np.maximum.accumulate(
                indices[1 : len(selected)] * (buckets[1:] != buckets[:-1])
            )
            suffixes[slots] = batch[selected] - 1
            np.add.at(bucket_heads, buckets, 1)
