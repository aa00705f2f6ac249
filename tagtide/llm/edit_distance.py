"""Exact edit distance threshold checks, for a single pair of texts or a batch of pairs."""

from os.path import commonprefix

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tagtide.llm.arrays import sliding_uint64, sizes_to_offsets
from tagtide.llm.edit_keys import code_points

_ANCHOR_LENGTH = 8
# Number of positions in the other text to search for an anchor after a mismatch.
_SEARCH_RADIUS = 48

# Pairs are batched into arrays of this many 64-bit words so that they fit in the CPU cache.
_CACHED_WORDS = 4096
# The scalar path is faster below _MIN_PAIRS pairs, or for bands wider than _MAX_WORDS words.
_MIN_PAIRS = 32
_MAX_WORDS = 8
# Resolved pairs are dropped from the batch every _STRIDE characters. Once at most _STRAGGLERS
# remain, they fall back to the scalar path.
_STRIDE = 32
_STRAGGLERS = 4
_LOW_BIT_MASKS = np.array([(1 << n_bits) - 1 for n_bits in range(65)], np.uint64)


def within_edits(a: str, b: str, max_edits: int) -> bool:
    """Return whether the Levenshtein distance is at most ``max_edits``.

    Uses Myers' bit-parallel algorithm.
    """
    if abs(len(a) - len(b)) > max_edits:
        return False
    for _ in range(2):
        prefix_len = len(commonprefix([a, b]))
        a, b = a[prefix_len:][::-1], b[prefix_len:][::-1]
    if _greedy_edit_upper_bound(a, b, max_edits) <= max_edits:
        return True

    # An alignment with few edits stays near the diagonal, so only compute rows `top` to `bottom`.
    len_diff = len(a) - len(b)
    upper_band = (max_edits - len_diff) // 2
    lower_band = (max_edits + len_diff) // 2
    match_masks: dict[str, int] = {}
    # Bit i of vp (vn) is set if the current DP column has a +1 (-1) vertical delta at row top + i.
    top = bottom = top_distance = vp = vn = 0
    for start in range(0, len(b), _STRIDE):
        stop = min(start + _STRIDE, len(b))
        shift = max(start - upper_band, 0) - top
        top_distance += _sum_vertical_deltas(vp, vn, shift) + stop - start
        top = top + shift
        vp = vp >> shift
        vn = vn >> shift
        match_masks = {
            key: shifted
            for key, mask in match_masks.items()
            if (shifted := mask >> shift)
        }
        for pos, char in enumerate(a[bottom : stop + lower_band], bottom - top):
            match_masks[char] = match_masks.get(char, 0) | 1 << pos
        prev_band_mask = (1 << bottom - top) - 1
        bottom = min(stop + lower_band, len(a))
        band_mask = (1 << bottom - top) - 1
        vp |= band_mask ^ prev_band_mask
        for char in b[start:stop]:
            match_or_vn = match_masks.get(char, 0) | vn
            diag_zero = (((match_or_vn & vp) + vp) ^ vp) | match_or_vn
            hp = (vn | band_mask ^ (diag_zero | vp)) << 1 | 1
            vp = ((diag_zero & vp) << 1 | band_mask ^ (diag_zero | hp)) & band_mask
            vn = hp & diag_zero & band_mask
        # Distances never decrease along a diagonal, so the final cell's diagonal is a lower bound.
        if (
            stop + len_diff >= 0
            and top_distance + _sum_vertical_deltas(vp, vn, stop + len_diff - top)
            > max_edits
        ):
            return False
    return True


def _sum_vertical_deltas(vp: int, vn: int, n_rows: int) -> int:
    row_mask = (1 << n_rows) - 1
    return (vp & row_mask).bit_count() - (vn & row_mask).bit_count()


def _greedy_edit_upper_bound(a: str, b: str, max_edits: int) -> int:
    """Return an edit distance upper bound by greedily matching anchors of ``a`` nearby in ``b``.

    A double-length anchor rarely matches by chance, so it is searched for as far ahead as
    ``max_edits`` allows.
    """
    edits = cursor_a = cursor_b = pos_a = 0
    while (
        pos_a + _ANCHOR_LENGTH <= len(a)
        and edits + pos_a - cursor_a <= max_edits + _ANCHOR_LENGTH
    ):
        pos_b = b.find(
            a[pos_a : pos_a + _ANCHOR_LENGTH],
            cursor_b,
            cursor_b + pos_a - cursor_a + 4 * _ANCHOR_LENGTH,
        )
        if pos_b < 0:
            search_end = cursor_b + max_edits - edits + 3 * _ANCHOR_LENGTH
            pos_b = b.find(a[pos_a : pos_a + 2 * _ANCHOR_LENGTH], cursor_b, search_end)
        if pos_b < 0:
            pos_a += _ANCHOR_LENGTH
            continue
        gap_a, gap_b = pos_a - cursor_a, pos_b - cursor_b
        while gap_a and gap_b and a[cursor_a + gap_a - 1] == b[cursor_b + gap_b - 1]:
            gap_a, gap_b = gap_a - 1, gap_b - 1
        edits += max(gap_a, gap_b)
        for step in (4 * _ANCHOR_LENGTH, _ANCHOR_LENGTH, 1):
            while pos_a + step <= len(a) and b.startswith(
                a[pos_a : pos_a + step], pos_b
            ):
                pos_a, pos_b = pos_a + step, pos_b + step
        cursor_a, cursor_b = pos_a, pos_b
    return edits + max(len(a) - cursor_a, len(b) - cursor_b)


def pairs_within_edits(
    texts: list[str], left_idx: np.ndarray, right_idx: np.ndarray, max_edits: np.ndarray
) -> np.ndarray:
    """Evaluate ``within_edits`` for each pair of texts given by ``left_idx`` and ``right_idx``."""
    lengths = np.array([len(text) for text in texts], np.int64)
    pairs = np.where(
        lengths[left_idx] >= lengths[right_idx],
        [left_idx, right_idx],
        [right_idx, left_idx],
    )
    candidates = np.flatnonzero(lengths[pairs[0]] - lengths[pairs[1]] <= max_edits)
    within_limit = np.zeros(len(max_edits), bool)
    if len(candidates) >= _MIN_PAIRS:
        encoded = [text.encode() for text in texts]
        offsets = sizes_to_offsets([len(text) for text in encoded])
        anchors = sliding_uint64(
            np.frombuffer(b"".join([*encoded, bytes(_SEARCH_RADIUS)]), np.uint8)
        )
        for batch in np.array_split(
            candidates, max(len(candidates) // _CACHED_WORDS, 1)
        ):
            starts = offsets[pairs[:, batch]]
            ends = offsets[pairs[:, batch] + 1]
            within_limit[batch] = _check_greedy_bound(
                anchors, starts, ends, max_edits[batch]
            )
        candidates = candidates[~within_limit[candidates]]
        comparisons = zip(
            *pairs[:, candidates].tolist(), max_edits[candidates].tolist()
        )
        within_limit[candidates] = [
            _greedy_edit_upper_bound(texts[a], texts[b], n) <= n
            for a, b, n in comparisons
        ]
        candidates = candidates[~within_limit[candidates]]
    # Fill each batch with narrower-band pairs, since a step costs about the same for a small batch.
    pending = candidates[np.argsort(-max_edits[candidates], kind="stable")]
    n_wide = np.count_nonzero(max_edits[pending] >= 64 * _MAX_WORDS)
    fallback_chunks = [pending[:n_wide]]
    pending = pending[n_wide:]
    while len(pending) >= _MIN_PAIRS:
        batch, pending = np.split(
            pending, [_CACHED_WORDS // (max_edits[pending[0]] // 64 + 1)]
        )
        within_limit[batch], unresolved = _check_banded_distance(
            texts, lengths, pairs[:, batch], max_edits[batch]
        )
        fallback_chunks.append(batch[unresolved])
    fallback_idx = np.concatenate([*fallback_chunks, pending])
    comparisons = zip(
        *pairs[:, fallback_idx].tolist(), max_edits[fallback_idx].tolist()
    )
    within_limit[fallback_idx] = [
        within_edits(texts[a], texts[b], limit) for a, b, limit in comparisons
    ]
    return within_limit


def _check_greedy_bound(
    anchors: np.ndarray, starts: np.ndarray, ends: np.ndarray, max_edits: np.ndarray
) -> np.ndarray:
    """Return a mask of UTF-8 span pairs proven within ``max_edits``. False is inconclusive.

    Both cursors advance while the bytes match, then realign on a nearby shared anchor after a
    mismatch. The byte length of a gap's longer side is an upper bound on its character edits.
    """
    windows = sliding_window_view(anchors, _SEARCH_RADIUS)
    within_limit, active = np.zeros(len(max_edits), bool), np.arange(len(max_edits))
    cursors, budget, lookahead = (
        starts.copy(),
        max_edits.copy(),
        np.zeros_like(max_edits),
    )
    while len(active) >= _MIN_PAIRS:
        aligned = np.flatnonzero(lookahead == 0)
        a, b = windows[:, ::_ANCHOR_LENGTH][cursors[:, aligned]]
        is_mismatch = np.ascontiguousarray(a ^ b).view(np.uint8) != 0
        is_mismatch[:, -1] = True
        matches = is_mismatch.argmax(axis=1)
        cursors[:, aligned] += np.minimum(
            matches, (ends - cursors).min(axis=0)[aligned]
        )
        lookahead[aligned] = matches < _SEARCH_RADIUS - 1

        unaligned = np.flatnonzero(lookahead)
        lookahead[unaligned] += _ANCHOR_LENGTH // 2
        pos_a = np.minimum(
            cursors[0, unaligned] + lookahead[unaligned], ends[0, unaligned]
        )
        pos_b = np.clip(
            cursors[1, unaligned] + lookahead[unaligned] - _SEARCH_RADIUS // 2,
            cursors[1, unaligned],
            ends[1, unaligned],
        )
        pos_b += (windows[pos_b] == anchors[pos_a][:, None]).argmax(axis=1)
        positions = np.array([pos_a, np.minimum(pos_b, ends[1, unaligned])])
        has_anchor = np.equal(*anchors[positions])
        realigned, positions = unaligned[has_anchor], positions[:, has_anchor]
        gaps = positions - cursors[:, realigned]
        matches = np.equal(
            *(
                anchors[pos - _ANCHOR_LENGTH].byteswap().view(np.uint8)
                for pos in positions
            )
        )
        suffix_len = matches.reshape(-1, _ANCHOR_LENGTH).argmin(axis=1) * (
            positions.min(axis=0) >= _ANCHOR_LENGTH
        )
        budget[realigned] -= gaps.max(axis=0) - np.minimum(suffix_len, gaps.min(axis=0))
        cursors[:, realigned], lookahead[realigned] = positions, 0

        remaining = (ends - cursors).max(axis=0)
        within_limit[active[budget >= remaining]] = True
        can_continue = (cursors < ends).all(axis=0) & (
            lookahead <= np.minimum(budget, _SEARCH_RADIUS)
        )
        unresolved = np.flatnonzero(can_continue & (budget < remaining))
        active, cursors, ends, budget, lookahead = (
            values.take(unresolved, axis=-1)
            for values in (active, cursors, ends, budget, lookahead)
        )
    return within_limit


def _check_banded_distance(
    texts: list[str], lengths: np.ndarray, pairs: np.ndarray, max_edits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Check (longer, shorter) text pairs by tracking the DP diagonal that ends in the final cell.

    An alignment with ``max_edits`` edits stays in a band of ``max_edits + 1`` diagonals, so only
    that band is computed
    (Hyyrö, "A bit-vector algorithm for computing Levenshtein and Damerau edit distances", 2003).
    Returns a mask of the pairs within their limits and the indices of the few unresolved pairs.
    """
    band_width = (int(max_edits.max()) // 64 + 1) * 64
    unique_rows, inverse = np.unique(pairs.ravel(), return_inverse=True)
    padding = " " * (band_width + _STRIDE)
    chars = code_points(
        "".join([padding, *(texts[row] for row in unique_rows.tolist()), padding])
    )
    windows = sliding_window_view(
        chars.astype(np.min_scalar_type(chars.max())), len(padding)
    )
    pos_longer, pos_shorter = (
        len(padding) + sizes_to_offsets(lengths[unique_rows])[inverse.reshape(2, -1)]
    )

    remaining = lengths[pairs[1]]
    budget = max_edits - (lengths[pairs[0]] - remaining)
    upper_band = budget // 2
    pos_longer -= upper_band
    word_starts = np.arange(0, band_width, 64)[:, None]
    vn, exclusive_mask, inclusive_mask = (
        _LOW_BIT_MASKS[np.clip(n_bits - word_starts, 0, 64)]
        for n_bits in (
            upper_band,
            upper_band + max_edits - budget,
            upper_band + max_edits - budget + 1,
        )
    )
    vp, diag_mask = ~vn, exclusive_mask ^ inclusive_mask

    within_limit, active = np.zeros(len(max_edits), bool), np.arange(len(max_edits))
    while len(active) > _STRAGGLERS:
        column_masks = _build_match_masks(
            windows[pos_longer], windows[pos_shorter, :_STRIDE]
        )
        for column_mask in column_masks:
            vp, vn = _advance_column(column_mask, vp, vn)
        is_edit = (~column_masks & diag_mask).any(axis=1) & (
            np.arange(_STRIDE)[:, None] < remaining
        )
        budget, remaining = budget - is_edit.sum(axis=0), np.maximum(
            remaining - _STRIDE, 0
        )
        within_limit[active[budget >= remaining]] = True
        unresolved = np.flatnonzero((budget >= 0) & (budget < remaining))
        active, budget, remaining, vp, vn, diag_mask = (
            values.take(unresolved, axis=-1)
            for values in (active, budget, remaining, vp, vn, diag_mask)
        )
        pos_longer = pos_longer[unresolved] + _STRIDE
        pos_shorter = pos_shorter[unresolved] + _STRIDE
    return within_limit, active


def _build_match_masks(longer: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Build match bitmasks indexed by (column, word, pair).

    For each pair, bit i is set if ``longer[column + i]`` equals ``shorter[column]``.
    """
    bands = sliding_window_view(longer[:, :-1], longer.shape[1] - _STRIDE, axis=1)
    words = np.packbits(bands == shorter[:, :, None], bitorder="little").view("<u8")
    return words.reshape(*shorter.shape, -1).transpose(1, 2, 0).copy()


def _advance_column(
    diag_zero: np.ndarray, vp: np.ndarray, vn: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positive and negative vertical delta vectors of the next DP column.

    ``diag_zero`` holds the match mask on entry and is updated in place to mark the zero diagonal
    deltas.
    """
    diag_zero |= vn
    total = (diag_zero & vp) + vp
    if len(total) > 1:
        carries = total[:-1] < vp[:-1]
        is_all_ones = total[1:-1] == _LOW_BIT_MASKS[64]
        for carry_in, carry_out, propagates in zip(carries, carries[1:], is_all_ones):
            carry_out |= carry_in & propagates
        total[1:] += carries
    diag_zero |= total ^ vp
    hp = vn | ~(diag_zero | vp)
    shifted = diag_zero >> 1
    if len(diag_zero) > 1:
        shifted[:-1] |= diag_zero[1:] << 63
    return (diag_zero & vp) | ~(shifted | hp), shifted & hp
