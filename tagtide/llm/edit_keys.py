"""Blocking keys for texts within a small edit distance, even if no whole words are left intact."""

from collections.abc import Callable, Iterator, Sequence
from itertools import combinations, pairwise, repeat

import numpy as np

from tagtide.llm.arrays import (
    GOLDEN_RATIO_64,
    empty_aligned,
    mix64,
    sizes_to_offsets,
    run_offsets,
    chunk_slices,
)

NUM_HASH_TABLES = 24

# Sampling makes many passes over the characters, so batches are sized to fit in the CPU cache.
_CACHED_CHARS = 3 << 16
# SIMD width in hashes. Texts are padded to a multiple of this.
_LANES = 16
_GOLDEN_RATIO_32 = np.uint32(GOLDEN_RATIO_64 >> 32)


def sample_keys(
    texts: list[str], ngram_size: int, n_samples: int, seeds: Sequence[int]
) -> np.ndarray:
    """Return an LSH key per table and text, hashing ``n_samples`` character n-grams in text order.

    Each n-gram is sampled by MinHash with a separate hash function. Two texts therefore collide in
    a table with probability about ``J ** n_samples``, where J is the Jaccard similarity of their
    n-grams, and far less often if the n-grams appear in a different order
    (Marçais et al., "Locality-sensitive hashing for the edit distance", 2019).
    Each seed produces ``NUM_HASH_TABLES`` tables, independent of those from other seeds.
    """
    n_hashes = max(NUM_HASH_TABLES, 3 * n_samples)
    seed_offsets = np.array(seeds, np.uint64)[:, None] + 1 << 32
    random_values = mix64(
        seed_offsets + np.arange((NUM_HASH_TABLES + 1) * n_hashes, dtype=np.uint64)
    )
    multipliers = random_values[:, :n_hashes].astype(np.uint32) | 1
    hash_idx = (
        random_values[:, n_hashes:]
        .reshape(-1, n_hashes)
        .argsort(axis=1)[:, :n_samples]
        .T
    )
    hash_idx += np.repeat(n_hashes * np.arange(len(seeds)), NUM_HASH_TABLES)

    lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + ngram_size - 1
    order = np.argsort(lengths)
    texts = [texts[row] for row in order.tolist()]
    minhashes = _compute_minhashes(
        texts, lengths[order], ngram_size, multipliers.ravel()
    )
    keys = np.repeat(
        random_values[:, :NUM_HASH_TABLES].reshape(-1, 1), len(texts), axis=1
    )
    inverse_order = np.argsort(order)
    for table_keys, rows in zip(keys, hash_idx.T):
        samples = [minhashes[row] for row in rows]
        for i, j in combinations(range(n_samples), 2):
            pair = samples[i], samples[j]
            samples[i], samples[j] = np.minimum(*pair), np.maximum(*pair)
        for sample in samples:
            table_keys += sample & 0xFFFFFF
            table_keys *= GOLDEN_RATIO_64
        table_keys[:] = table_keys.take(inverse_order)
    return keys.view(np.int64)


def _compute_minhashes(
    texts: list[str], lengths: np.ndarray, ngram_size: int, multipliers: np.ndarray
) -> np.ndarray:
    """Return the 24-bit n-gram MinHash for each multiplier and text.

    The high byte of each value holds the n-gram's relative position in the text.
    """
    # Odd multipliers are invertible mod 2**32, so one in-place multiply yields each next hash.
    step_multipliers = [
        np.array(current * pow(prev, -1, 2**32) % 2**32, np.uint32).view(np.int32)
        for prev, current in pairwise([1, *multipliers.tolist()])
    ]
    minhashes = np.empty((len(multipliers), len(texts)), np.uint32)
    for batch in _batch_by_length(lengths):
        hashes = _hash_ngrams(texts[batch], lengths[batch], ngram_size)
        products = np.left_shift(
            hashes, 8, out=empty_aligned(hashes.shape, np.uint32)
        ).view(np.int32)
        # Signed comparisons are faster. Odd multipliers preserve the sign bit flip.
        products ^= -(1 << 31)
        positions = np.empty((len(multipliers), len(hashes)), np.intp)
        for step_multiplier, min_positions in zip(step_multipliers, positions):
            products *= step_multiplier
            products.argmin(1, min_positions)
        relative_pos = positions.astype(np.uint32) * (
            0xFFFFFFFF // lengths[batch]
        ).astype(np.uint32)
        positions += hashes.shape[1] * np.arange(len(hashes))
        minhashes[:, batch] = (
            relative_pos & 0xFF000000
            | hashes.take(positions) * multipliers[:, None] & 0xFFFFFF
        )
    return minhashes


def _batch_by_length(lengths: np.ndarray) -> Iterator[slice]:
    """Yield cache-sized row slices that need little padding. ``lengths`` must be ascending."""
    buckets = np.ceil(6 * np.log2(np.maximum(-(-lengths // _LANES), 1)))
    for start, stop in pairwise(run_offsets(buckets).tolist()):
        for chunk in chunk_slices(sizes_to_offsets(lengths[start:stop]), _CACHED_CHARS):
            yield slice(start + chunk.start, start + chunk.stop)


def _hash_ngrams(texts: list[str], lengths: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a row of n-gram hashes per space-padded text. Unused slots repeat the first hash."""
    padding = " " * (ngram_size - 1)
    width = -(-int(lengths[-1]) // _LANES) * _LANES
    chars = code_points("".join([padding, *map(str.ljust, texts, repeat(width))]))
    # Hashes of adjacent spans combine into the hash of both, so each step doubles the span length.
    hashes, span_len = chars * _GOLDEN_RATIO_32, 1
    for bit in f"{ngram_size:b}"[1:]:
        right_hashes = hashes[span_len:]
        hashes = hashes[:-span_len] * pow(int(_GOLDEN_RATIO_32), span_len, 2**32)
        hashes += right_hashes
        span_len *= 2
        if bit == "1":
            hashes = hashes[:-1]
            hashes += chars[span_len:]
            hashes *= _GOLDEN_RATIO_32
            span_len += 1
    hashes ^= hashes >> 15
    hashes = hashes.reshape(len(texts), width)
    is_padding = np.arange(lengths[0], width) >= lengths[:, None]
    np.copyto(hashes[:, lengths[0] :], hashes[:, :1].copy(), where=is_padding)
    return hashes


def deletion_keys(
    texts: list[str], max_edits_fn: Callable[[int], int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of each variant with up to ``max_edits_fn(length)`` deletions.

    If the edit limit is a fixed fraction of the length, two texts within the longer one's limit are
    guaranteed to share a key. The number of keys grows combinatorially with the limit, so this is
    only suitable for short texts.
    """
    lengths = np.array([len(text) for text in texts], np.int64)
    all_rows = [np.zeros(0, np.int64)]
    all_keys = [np.zeros(0, np.uint64)]
    for length in np.unique(lengths).tolist():
        rows = np.flatnonzero(lengths == length)
        chars = code_points("".join(texts[row] for row in rows)).reshape(
            len(rows), length
        )
        keep_masks = np.vstack(
            [
                _build_keep_masks(length, n_deletions)
                for n_deletions in range(max_edits_fn(length) + 1)
            ]
        )
        position_multipliers = (
            mix64(np.arange(length, dtype=np.uint64) + GOLDEN_RATIO_64) | 1
        )
        multipliers = position_multipliers[keep_masks.cumsum(axis=1) - 1] * keep_masks
        keys = np.sort(mix64(chars * GOLDEN_RATIO_64) @ multipliers.T, axis=1)
        is_distinct = np.ones(keys.shape, bool)
        is_distinct[:, 1:] = keys[:, 1:] != keys[:, :-1]
        all_rows.append(np.repeat(rows, is_distinct.sum(axis=1)))
        all_keys.append(keys[is_distinct])
    return np.concatenate(all_rows), np.concatenate(all_keys).view(np.int64)


def _build_keep_masks(length: int, n_deletions: int) -> np.ndarray:
    """Return a mask of retained characters for each combination of ``n_deletions`` deletions."""
    deleted_idx = np.array(list(combinations(range(length), n_deletions)), np.intp)
    keep_masks = np.ones((len(deleted_idx), length), bool)
    keep_masks[np.arange(len(deleted_idx))[:, None], deleted_idx] = False
    return keep_masks


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)
