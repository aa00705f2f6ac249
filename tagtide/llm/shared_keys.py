"""Find rows that share a hashed key, where each row has many keys and nearly all are unique.

Each occurrence is packed into one integer: 49 bits of the key, followed by the row's offset within
a page of consecutive rows. A plain sort then groups the keys, and the page id is stored once per
array. The upper 32 bits of the sorted values are delta-encoded, so most occurrences take 6 bytes in
the shuffle. Equal keys always match. Distinct keys collide in one of 2 ** 49 pairs.

Hot keys cannot skew a task. Each chunk sends only a few of a hot key's occurrences to the key's
range partition (``address``), which is enough to mark it as shared for the other rows there. The
chunk's full set of hot-key occurrences goes to a pseudo-random partition.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, shiftright

from tagtide.llm.arrays import (
    GOLDEN_RATIO_64,
    distinct,
    mix64,
    sizes_to_offsets,
    run_offsets,
    segment_sums,
    to_lists,
)
from tagtide.llm.batches import TextBatch, coalesce_batches
from tagtide.llm.repeats import BUCKET_RECORDS, CHUNK_RECORDS, group_round_robin
from tagtide.operators.lookup import get_broadcast_budget
from tagtide.storage.scratch import Workspace

# Maps a batch to row indices and 64-bit keys, as two arrays with broadcast-compatible shapes.
KeyExtractor = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]

_OFFSET_BITS = 15
_OFFSET_MASK = (1 << _OFFSET_BITS) - 1
_SLICE_ROWS = 1024
_HOT_KEY_THRESHOLD = 16
_PREFILTER_MASK = (1 << 20) - 1
# Bucket entries are shuffled and decoded in blocks of 2 ** this many consecutive rows (``sheet``).
_ROW_BLOCK_BITS = 12
# An entry holds one of a row's bucket ids, or a pivot if ``_PIVOT_FLAG`` is set in ``place``.
_ENTRY_DTYPE = np.dtype([("place", "<u2"), ("name", "<i8")])
_PIVOT_FLAG = 1 << _ROW_BLOCK_BITS
# Target task size. Starting a Python task costs as much as sorting millions of keys.
_RECORDS_PER_TASK = 4 * BUCKET_RECORDS


def assign_shared_buckets(
    df: DataFrame, extract_keys: KeyExtractor, estimated_records: int
) -> DataFrame:
    """Return ``serial`` and ``bucket`` pairs such that rows with a common key share a bucket.

    ``df`` must be materialized, with a ``serial`` column from ``monotonically_increasing_id``.
    ``estimated_records`` is the approximate total number of key occurrences. Keys shared by the
    same small set of rows collapse into one bucket.
    """
    bucket_lists = collect_bucket_lists(
        build_packed_buckets(df, extract_keys, estimated_records)
    )
    return bucket_lists.selectExpr("serial", "explode(buckets) AS bucket")


def build_packed_buckets(
    df: DataFrame,
    extract_keys: KeyExtractor,
    estimated_records: int,
    slice_rows: int = _SLICE_ROWS,
    n_scanned: int = 0,
    with_pivots: bool = False,
) -> DataFrame:
    """Return the assignments of ``assign_shared_buckets`` as packed blobs, before deduplication.

    ``extract_keys`` receives at most ``slice_rows`` rows per call. ``n_scanned`` is the size of the
    source table that ``df`` is filtered from.

    If ``with_pivots`` is set, each row also gets the pivot (smallest serial) of each of its
    buckets, and the pivot row is removed from the bucket. When a hot key is split across
    partitions, each split has its own pivot, which stays in the bucket.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(parallelism, math.ceil(estimated_records / BUCKET_RECORDS))
    n_tasks = max(parallelism, math.ceil(estimated_records / _RECORDS_PER_TASK))
    df = df.coalesce(max(n_tasks, n_scanned // CHUNK_RECORDS))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for page, records in _iter_chunks(
            _extract_records(batches, extract_keys, slice_rows)
        ):
            yield from _pack(page, records, n_partitions)

    blobs = df.mapInArrow(
        pack_partition, "address int, page long, top long, steps binary, lows binary"
    )
    groups = group_round_robin(blobs, "address", n_tasks)
    return groups.applyInArrow(
        lambda group: _resolve_buckets(group, with_pivots), "sheet long, blob binary"
    )


def collect_bucket_lists(packed_buckets: DataFrame) -> DataFrame:
    """Return the distinct ``buckets`` and ``pivots`` of each ``serial``.

    The input can be any union of ``build_packed_buckets`` results.
    """
    schema = "serial long, buckets array<long>, pivots array<long>"
    return packed_buckets.groupBy("sheet").applyInArrow(_decode_bucket_lists, schema)


def filter_by_serials(
    df: DataFrame, serials: DataFrame, workspace: Workspace
) -> DataFrame:
    """Semi-join the materialized ``df`` with ``serials`` on ``serial``, preserving row locality.

    The filter is a bitmap with one bit per row. If it fits the broadcast budget, ``df`` is not
    shuffled. Otherwise the selected rows are shuffled once and materialized.
    """
    page = shiftright("serial", _OFFSET_BITS).alias("page")
    words = serials.groupBy(
        page, expr(f"(serial & {_OFFSET_MASK}) DIV 64 AS word")
    ).agg(expr("bit_or(shiftleft(1L, int(serial % 64))) AS bits"))
    pages = words.groupBy("page").agg(
        expr("sort_array(collect_list((word, bits))) AS words")
    )
    padding_expr = "array_repeat(0L, int(w.word - nvl(get(words, i - 1).word + 1, 0)))"
    bitmap_expr = f"flatten(transform(words, (w, i) -> concat({padding_expr}, array(w.bits)))) AS marks"
    bitmaps, metrics = workspace.store_measured(
        pages.selectExpr("page", bitmap_expr), n="count(1)"
    )
    can_broadcast = (metrics["n"] << _OFFSET_BITS) // 8 <= get_broadcast_budget(
        df.sparkSession
    )
    filtered = (
        df.select("*", page)
        .join(bitmaps.hint("broadcast" if can_broadcast else "merge"), "page")
        .filter(
            f"getbit(get(marks, int((serial & {_OFFSET_MASK}) DIV 64)), int(serial % 64)) = 1"
        )
        .select(df.columns)
    )
    return filtered if can_broadcast else workspace.store(filtered)


def _extract_records(
    batches: Iterable[pa.RecordBatch], extract_keys: KeyExtractor, slice_rows: int
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in coalesce_batches(batches):
        serials = batch["serial"].to_numpy()
        pages = serials >> _OFFSET_BITS
        row_offsets = (serials & _OFFSET_MASK).view(np.uint64)
        for page_start, page_stop in pairwise(run_offsets(pages).tolist()):
            for start in range(page_start, page_stop, slice_rows):
                row_indices, keys = extract_keys(
                    batch[start : min(start + slice_rows, page_stop)]
                )
                records = keys.view(np.uint64) * GOLDEN_RATIO_64
                records &= ~np.uint64(_OFFSET_MASK)
                records |= row_offsets[start + row_indices]
                yield pages[page_start], records.ravel()


def _iter_chunks(
    parts: Iterable[tuple[int, np.ndarray]],
) -> Iterator[tuple[int, np.ndarray]]:
    """Concatenate consecutive parts of the same page into chunks of bounded size."""
    current_page, buffer, n_buffered = 0, [], 0
    for page, records in parts:
        if n_buffered and (page != current_page or n_buffered >= BUCKET_RECORDS):
            yield current_page, np.concatenate(buffer)
            buffer, n_buffered = [], 0
        buffer.append(records)
        current_page = page
        n_buffered = n_buffered + len(records)
    if n_buffered:
        yield current_page, np.concatenate(buffer)


def _pack(
    page: int, records: np.ndarray, n_partitions: int
) -> Iterator[pa.RecordBatch]:
    """Pack one blob per key range, plus one blob of all hot keys for a pseudo-random partition."""
    records.sort()
    high_bits = records.view("<u4")[1::2]
    candidates = np.flatnonzero(
        high_bits[_HOT_KEY_THRESHOLD:] == high_bits[:-_HOT_KEY_THRESHOLD]
    )
    overflow_indices = (
        _HOT_KEY_THRESHOLD
        + candidates[
            records[candidates] ^ records[candidates + _HOT_KEY_THRESHOLD]
            <= _OFFSET_MASK
        ]
    )
    if len(overflow_indices):
        hot_keys = distinct(records[overflow_indices] >> _OFFSET_BITS)
        head_indices = np.searchsorted(records, hot_keys << _OFFSET_BITS)[
            :, None
        ] + np.arange(_HOT_KEY_THRESHOLD)
        hot_records = records[np.append(head_indices, overflow_indices)]
        yield _encode_blobs(
            page, hot_records, [int(mix64(hot_records).sum()) % n_partitions], [0]
        )
        records = np.delete(records, overflow_indices)

    lower_bounds = np.arange(n_partitions, dtype=np.uint64) * (
        2 ** (64 - _OFFSET_BITS) // n_partitions
    )
    starts = np.searchsorted(records, lower_bounds << _OFFSET_BITS)
    partition_ids = np.flatnonzero(np.diff(starts, append=len(records)))
    if len(partition_ids):
        yield _encode_blobs(page, records, partition_ids, starts[partition_ids])


def _encode_blobs(
    page: int, records: np.ndarray, partition_ids: Sequence, starts: Sequence
) -> pa.RecordBatch:
    """Encode each partition's records as one row.

    The upper 32 bits are delta-encoded as a base value (``top``) and deltas (``steps``). The lower
    32 bits are stored unchanged (``lows``).
    """
    low_bits = records.astype("<u4")
    high_bits = records.view("<u4")[1::2]
    deltas = np.empty_like(low_bits)
    np.subtract(high_bits[1:], high_bits[:-1], out=deltas[1:])
    deltas[starts] = 0
    deltas = deltas.astype(np.min_scalar_type(deltas.max()))
    offsets = np.append(starts, len(records))
    return pa.record_batch(
        {
            "address": np.array(partition_ids, np.int32),
            "page": np.full(len(starts), page),
        }
        | {"top": high_bits[starts].astype(np.int64)}
        | {
            "steps": _to_binary_array(deltas, offsets),
            "lows": _to_binary_array(low_bits, offsets),
        }
    )


def _to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    return TextBatch(values.view(np.uint8), values.itemsize * offsets).to_arrow(
        pa.binary()
    )


def _resolve_buckets(blobs: pa.Table, with_pivots: bool) -> pa.Table:
    """Assign bucket ids to a partition's shared keys and pack the entries by row block.

    A key that is not hot has all its rows in this partition, so its bucket id is a hash of their
    serials. A hot key is used as its own bucket id.
    """
    keys, serials = _prefilter_records(blobs)
    hot_keys = keys[_HOT_KEY_THRESHOLD - 1 :][
        keys[_HOT_KEY_THRESHOLD - 1 :] == keys[: 1 - _HOT_KEY_THRESHOLD]
    ]
    key_order = np.argsort(keys)
    counts = np.diff(run_offsets(keys[key_order]))
    key_order = key_order[np.repeat(counts > 1, counts)]
    counts = counts[counts > 1]
    key_offsets = sizes_to_offsets(counts)
    keys = keys[key_order[key_offsets[:-1]]]
    serials = serials[key_order]

    is_complete = ~np.isin(keys, distinct(hot_keys))
    row_set_hashes = segment_sums(
        mix64(serials.view(np.uint64) + GOLDEN_RATIO_64), key_offsets, np.uint64
    ).view(np.int64)
    ids = np.repeat(np.where(is_complete, row_set_hashes, keys), counts)
    n_pivots = 0
    if with_pivots:
        pivots = np.repeat(np.minimum.reduceat(serials, key_offsets[:-1]), counts)
        n_pivots = len(serials)
        in_bucket = np.repeat(counts > 2, counts) & ~(
            np.repeat(is_complete, counts) & (serials == pivots)
        )
        serials = np.append(serials, serials[in_bucket])
        ids = np.append(pivots, ids[in_bucket])

    order = np.argsort(serials)
    serials = serials[order]
    entries = np.empty(len(order), _ENTRY_DTYPE)
    entries["place"] = serials & _PIVOT_FLAG - 1 | (order < n_pivots) * _PIVOT_FLAG
    entries["name"] = ids[order]
    block_ids = serials >> _ROW_BLOCK_BITS
    offsets = run_offsets(block_ids)
    return pa.table(
        {"sheet": block_ids[offsets[:-1]], "blob": _to_binary_array(entries, offsets)}
    )


def _prefilter_records(blobs: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys and serials of records that may share a key, based on a 32-bit fingerprint.

    Only these few candidates need the slower ``argsort``.
    """
    packed = TextBatch.of(blobs["lows"].combine_chunks())
    low_bits = packed.data.view("<u4")
    offsets = packed.offsets // 4
    delta_buffers = zip(
        (blob.as_buffer() for blob in blobs["steps"]), np.diff(offsets).tolist()
    )
    high_bits = np.concatenate(
        [np.frombuffer(buf, f"<u{len(buf) // n}") for buf, n in delta_buffers],
        dtype=np.uint32,
    )
    first_values = blobs["top"].to_numpy().astype(np.uint32)
    last_values = first_values + np.add.reduceat(
        high_bits, offsets[:-1], dtype=np.uint32
    )
    high_bits[offsets[:-1]] = first_values - np.append(np.uint32(0), last_values[:-1])
    np.cumsum(high_bits, dtype=np.uint32, out=high_bits)

    fingerprints = low_bits & ~np.uint32(_OFFSET_MASK)
    fingerprints ^= high_bits
    sorted_fingerprints = np.sort(fingerprints)
    has_duplicate = np.zeros(_PREFILTER_MASK + 1, bool)
    has_duplicate[
        sorted_fingerprints[1:][sorted_fingerprints[1:] == sorted_fingerprints[:-1]]
        & _PREFILTER_MASK
    ] = True
    candidates = np.flatnonzero(
        has_duplicate.take(
            np.bitwise_and(fingerprints, _PREFILTER_MASK, out=fingerprints)
        )
    )
    records = high_bits[candidates].astype(np.int64) << 32 | low_bits[candidates]
    pages = np.repeat(
        blobs["page"].to_numpy(), np.diff(np.searchsorted(candidates, offsets))
    )
    return records >> _OFFSET_BITS, pages << _OFFSET_BITS | records & _OFFSET_MASK


def _decode_bucket_lists(blobs: pa.Table) -> pa.Table:
    entries = TextBatch.of(blobs["blob"].combine_chunks()).data.view(_ENTRY_DTYPE)
    ids = pa.array(entries["name"].copy()).dictionary_encode()
    unique_entries = distinct(
        entries["place"].astype(np.int64) << 32 | ids.indices.to_numpy()
    )
    flagged_offsets = unique_entries >> 32
    ids = ids.dictionary.to_numpy()[unique_entries & 0xFFFFFFFF]
    serials = (
        blobs["sheet"][0].as_py() << _ROW_BLOCK_BITS | flagged_offsets & _PIVOT_FLAG - 1
    )
    unique_serials = distinct(serials)
    is_pivot = flagged_offsets >= _PIVOT_FLAG
    columns = {"serial": unique_serials}
    for column, mask in {
        "buckets": ~is_pivot,
        "pivots": is_pivot & (ids != serials),
    }.items():
        ends = np.searchsorted(serials[mask], unique_serials, "right")
        columns[column] = to_lists(ids[mask], np.append(0, ends))
    return pa.table(columns)
