"""Cached tokenization that encodes each distinct text chunk instead of every occurrence.

Byte-level BPE pre-tokenizes text with a regex and encodes each match independently. Two positions
are always match boundaries, regardless of context: whitespace after a non-whitespace character, and
punctuation after a letter. The chunks between them are mostly single words and repeat often.
"""

import os
import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from tagtide.llm.arrays import (
    GOLDEN_RATIO_64,
    from_lists,
    sizes_to_offsets,
    concat_ranges,
    to_lists,
)
from tagtide.llm.batches import TextBatch, make_byte_mask

# Pre-tokenization regex used by the byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A chunk ends between two bytes whose entries in _BEFORE_CUT and _AFTER_CUT share a bit.
_VISIBLE = make_byte_mask(
    string.ascii_letters + string.digits + string.punctuation, beyond_ascii=True
)
_BEFORE_CUT = (_VISIBLE + 2 * make_byte_mask(string.ascii_letters)).astype(np.uint8)
_AFTER_CUT = (
    make_byte_mask(string.whitespace) + 2 * make_byte_mask(string.punctuation)
).astype(np.uint8)

# The cache key is the chunk's bytes and its length, packed into two 64-bit words.
_KEY_BYTES = 15
_MOST_IDS = 8
_SLOT_BITS = 21

_SLICE_BYTES = 2 << 20
_ENCODED_BYTES = 256 << 10


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def pack_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Serialize each sequence of token ids as little-endian uint32 values."""
    return TextBatch(ids.astype("<u4").view(np.uint8), 4 * offsets).to_arrow(
        pa.binary()
    )


class ChunkCache:
    """Fixed-size, direct-mapped cache of token ids for short chunks. Collisions evict old entries."""

    def __init__(self, encode_fn: Callable[[TextBatch], pa.ListArray], n_ids: int):
        """``encode_fn`` tokenizes cache misses and must return ids below ``n_ids``."""
        self._encode = encode_fn
        self._id_type = np.min_scalar_type(n_ids)
        # Each row holds a key followed by token ids, stored as id + 1 so that 0 means empty.
        self._rows = np.zeros((1 << _SLOT_BITS, 2 + self._id_type.itemsize), np.uint64)

    def encode(self, texts: TextBatch) -> Iterator[tuple[slice, pa.ListArray]]:
        """Tokenize texts in batches, yielding each batch's row slice and token ids."""
        for rows, batch in texts.parts(_SLICE_BYTES):
            is_boundary = find_chunk_boundaries(batch)
            is_boundary[batch.offsets] = True
            boundaries = np.flatnonzero(is_boundary)
            ids, offsets = self._look_up(TextBatch(batch.data, boundaries))
            yield rows, to_lists(
                ids, offsets[np.searchsorted(boundaries, batch.offsets)]
            )

    def _look_up(self, chunks: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        head, tail, slots = _keys(chunks)
        entries = self._rows.take(slots, axis=0)
        misses = np.flatnonzero((entries[:, 0] != head) | (entries[:, 1] != tail))
        entries[:, 0] = entries[:, 1] = entries[misses] = 0
        cached_ids = entries.view(self._id_type)
        is_id = cached_ids != 0
        sizes = np.bitwise_count(is_id[:, -_MOST_IDS:].view(np.uint64)[:, 0]).astype(
            np.int64
        )

        new_ids, new_offsets = self._learn(chunks.to_arrow().take(misses))
        sizes[misses] = np.diff(new_offsets)
        offsets = sizes_to_offsets(sizes)
        is_cached = np.ones(offsets[-1], dtype=bool)
        new_positions = concat_ranges(offsets[misses], sizes[misses])
        is_cached[new_positions] = False
        ids = np.empty(offsets[-1], np.int32)
        ids[new_positions], ids[is_cached] = new_ids, cached_ids.take(
            np.flatnonzero(is_id)
        ) - np.int32(1)
        return ids, offsets

    def _learn(self, chunks: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and offsets for the chunks, caching those within the size limits."""
        dict_encoded = chunks.dictionary_encode()
        distinct_chunks = TextBatch.of(dict_encoded.dictionary)
        id_lists = [
            self._encode(batch) for _, batch in distinct_chunks.parts(_ENCODED_BYTES)
        ]
        id_lists = pa.chunked_array(id_lists, pa.list_(pa.int32())).combine_chunks()
        ids, offsets = from_lists(id_lists)

        head, tail, slots = _keys(distinct_chunks)
        sizes = np.diff(offsets)
        cacheable = np.flatnonzero(
            (np.diff(distinct_chunks.offsets) <= _KEY_BYTES) & (sizes <= _MOST_IDS)
        )
        cached_ids = np.zeros((len(cacheable), _MOST_IDS), self._id_type)
        cached_ids[np.arange(_MOST_IDS) < sizes[cacheable, None]] = (
            ids[concat_ranges(offsets[cacheable], sizes[cacheable])] + 1
        )
        self._rows[slots[cacheable]] = np.column_stack(
            [head[cacheable], tail[cacheable], cached_ids.view(np.uint64)]
        )
        return from_lists(id_lists.take(dict_encoded.indices))


def find_chunk_boundaries(texts: TextBatch) -> np.ndarray:
    """Return a mask of the byte offsets where a chunk ends, treating the batch as a single text."""
    is_boundary = np.zeros(len(texts.data) + 1, dtype=bool)
    is_boundary[1:-1] = texts.classes(_BEFORE_CUT)[:-1] & texts.classes(_AFTER_CUT)[1:]
    # Non-ASCII whitespace in UTF-8 is two bytes starting with C2, or three starting with E1 to E3.
    is_boundary[2:] &= texts.data[:-1] != 0xC2
    is_boundary[3:] &= texts.data[:-2] - np.uint8(0xE1) > 2
    return is_boundary


def _keys(chunks: TextBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each chunk's two key halves and cache slot. Oversized chunks are never cached."""
    sizes = np.minimum(np.diff(chunks.offsets), _KEY_BYTES + 1)
    padded = np.concatenate([chunks.data, np.zeros(16, np.uint8)])
    windows = np.ndarray(len(chunks.data), "V16", padded, strides=(1,))
    keys = windows[chunks.offsets[:-1]].view(np.uint8).reshape(-1, 16)
    keys &= (255 * np.tri(17, 16, -1, np.uint8)).take(sizes, axis=0)
    keys[:, _KEY_BYTES] = sizes
    head, tail = keys.view(np.uint64).T
    hashes = head * GOLDEN_RATIO_64
    hashes = ((hashes ^ (hashes >> np.uint64(32))) + tail) * GOLDEN_RATIO_64
    return head, tail, (hashes >> np.uint64(64 - _SLOT_BITS)).view(np.int64)
