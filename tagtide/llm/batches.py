"""Text batches stored as one contiguous byte array, for vectorized processing in tasks."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from tagtide.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    sliding_uint64,
    sizes_to_offsets,
    concat_ranges,
    hash_sequences,
    chunk_slices,
    true_runs,
)

# The intermediate arrays for a slice of this size use a few dozen megabytes.
SLICE_BYTES = 1 << 20

_LOW_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], dtype=np.uint64)


def make_byte_mask(chars: str, beyond_ascii: bool = False) -> np.ndarray:
    """Build a boolean lookup table that marks the bytes of the given ASCII characters."""
    table = np.zeros(256, dtype=bool)
    table[list(chars.encode())] = True
    table[128:] = beyond_ascii
    return table


def make_translation_table(old: bytes, new: bytes) -> np.ndarray:
    """Build a lookup table that maps ``old`` bytes to ``new`` and leaves the rest unchanged."""
    return np.frombuffer(bytes.maketrans(old, new), np.uint8)


# A word is a run of ASCII letters, digits and non-ASCII characters; A-Z are case-folded to a-z.
IS_WORD_BYTE = make_byte_mask(string.ascii_letters + string.digits, beyond_ascii=True)


class ByteSpans(NamedTuple):
    """Byte ranges within a batch; the spans of text ``i`` are ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


class TextBatch:
    """UTF-8 texts stored contiguously; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data = data
        self.offsets = offsets

    @classmethod
    def of(cls, values: pa.Array | list[str]) -> TextBatch:
        """Create a view of an Arrow string or binary array, which must not contain nulls."""
        if isinstance(values, list):
            values = pa.array(values, pa.string())
        if len(values) == 0:
            return cls(np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64))
        is_large_type = values.type in (pa.large_string(), pa.large_binary())
        _, offsets, data = values.buffers()
        offsets = np.frombuffer(
            offsets,
            np.int64 if is_large_type else np.int32,
            values.offset + len(values) + 1,
        )
        offsets = offsets[values.offset :].astype(np.int64)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, rows: slice) -> TextBatch:
        offsets = self.offsets[rows.start : rows.stop + 1]
        return TextBatch(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def parts(
        self, slice_bytes: int = SLICE_BYTES
    ) -> Iterator[tuple[slice, TextBatch]]:
        """Yield (row slice, sub-batch) pairs of about ``slice_bytes``, never splitting a text."""
        return ((rows, self[rows]) for rows in chunk_slices(self.offsets, slice_bytes))

    def to_arrow(self, data_type: pa.DataType = pa.string()) -> pa.Array:
        offsets = pa.array(self.offsets, pa.int32()).buffers()[1]
        return pa.Array.from_buffers(
            data_type, len(self), [None, offsets, pa.py_buffer(self.data)]
        )

    def classes(self, table: np.ndarray) -> np.ndarray:
        """Map each byte through a lookup table of 256 one-byte values."""
        return np.frombuffer(
            self.data.tobytes().translate(table.tobytes()), table.dtype
        )

    def lower_ascii(self) -> TextBatch:
        return TextBatch(
            np.frombuffer(self.data.tobytes().lower(), np.uint8), self.offsets
        )

    def runs(self, byte_mask: np.ndarray = IS_WORD_BYTE) -> ByteSpans:
        """Find maximal runs of bytes matching a ``make_byte_mask`` table (words by default)."""
        starts, ends = true_runs(self.classes(byte_mask), self.offsets)
        return ByteSpans(starts, ends, np.searchsorted(starts, self.offsets))

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> pa.BinaryArray:
        """Extract the bytes of each span. Spans must be ascending and non-overlapping."""
        bounds = np.append(np.column_stack([starts, ends]).ravel(), len(self.data))
        return (
            TextBatch(self.data, bounds)
            .to_arrow(pa.binary())
            .take(2 * np.arange(len(starts)))
        )

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each span."""
        blocks = sliding_uint64(self.data)
        sizes = ends - starts
        head_blocks = blocks[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
        hashes = mix64(head_blocks) + sizes.astype(np.uint64) * GOLDEN_RATIO_64
        long_spans = np.flatnonzero(sizes > 8)
        n_tail_blocks = (sizes[long_spans] - 1) // 8
        positions = np.repeat(starts[long_spans], n_tail_blocks) + 8 * concat_ranges(
            1, n_tail_blocks
        )
        tail_blocks = (
            blocks[positions]
            & _LOW_BYTE_MASKS[
                np.minimum(np.repeat(ends[long_spans], n_tail_blocks) - positions, 8)
            ]
        )
        hashes[long_spans] += hash_sequences(
            tail_blocks, sizes_to_offsets(n_tail_blocks)
        )
        return mix64(hashes)

    def word_hashes(self) -> tuple[np.ndarray, ByteSpans]:
        words = self.runs()
        return self.lower_ascii().hashes(words.starts, words.ends), words


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, TextBatch]]:
    """Yield (other columns, texts) for batch slices with about ``slice_bytes`` of ``text`` each."""
    for batch in batches:
        passthrough = batch.drop_columns("text")
        for rows, texts in TextBatch.of(batch["text"]).parts(slice_bytes):
            yield passthrough[rows], texts


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 16 * SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches while their combined size fits in ``max_bytes``."""
    pending, n_bytes = [], 0
    for batch in batches:
        if pending and n_bytes + batch.nbytes > max_bytes:
            yield pa.concat_batches(pending)
            pending, n_bytes = [], 0
        pending.append(batch)
        n_bytes += batch.nbytes
    if pending:
        yield pa.concat_batches(pending)


def map_texts(
    df: DataFrame,
    func: Callable[[TextBatch], dict[str, pa.Array | np.ndarray]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Replace the ``text`` column with the ``schema`` columns that ``func`` computes from it."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for passthrough, texts in iter_text_slices(batches, slice_bytes):
            yield pa.record_batch(
                dict(zip(passthrough.column_names, passthrough.columns)) | func(texts)
            )

    passthrough_fields = [
        f"{name} {dtype}" for name, dtype in df.dtypes if name != "text"
    ]
    return df.mapInArrow(map_partition, ", ".join([*passthrough_fields, schema]))


def make_text_udf(
    func: Callable[[TextBatch], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """Wrap ``func`` as an Arrow UDF over a text column, which must not contain nulls."""

    def map_batch(values: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts) for _, texts in TextBatch.of(values).parts(slice_bytes)]
        )

    return arrow_udf(map_batch, return_type)
