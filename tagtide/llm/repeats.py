"""Find the occurrences of hashed keys that appear more than once in a corpus.

There are about as many keys as words, and nearly all are unique. Shuffling one row per key would
cost far more than generating the keys, so tasks pack them by bucket into compressed arrays, and
each bucket is counted as a whole. The number of buckets scales with the corpus. When there are so
many that the arrays would get small, records are routed through several shuffle stages, one per
base-``FAN_OUT`` digit of the bucket id.

Hot keys cannot skew a bucket. When a key repeats within a task's chunk, only its partial count goes
to its bucket. Its occurrences are spread evenly across buckets and later joined to the total count,
where Spark can split skewed partitions.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData

from tagtide.llm import corpus
from tagtide.llm.arrays import mix64, run_offsets
from tagtide.llm.batches import TextBatch, iter_text_slices
from tagtide.operators.ranking import get_shuffle_partitions
from tagtide.storage.scratch import Workspace

Records = dict[str, np.ndarray]

CHUNK_RECORDS = 1 << 20
BUCKET_RECORDS = 1 << 21
FAN_OUT = 4096

_DEALT_TOGETHER = 256
_BLOBS = "address int, blob binary"


def find_repeated_keys(
    docs: DataFrame,
    extract_keys: Callable[[TextBatch], tuple[np.ndarray, Records]],
    fields: Sequence[tuple[str, type]],
    estimated_records: int,
    workspace: Workspace,
    with_counts: bool = True,
) -> DataFrame:
    """Return one row per occurrence of each key that appears more than once.

    The columns are ``key``, ``doc``, ``version``, the given ``fields`` and ``n``, the key's total
    count. If ``with_counts`` is false, ``n`` is omitted, which saves a join.

    ``extract_keys`` takes a batch of texts and returns each occurrence's row index, 64-bit ``key``
    and ``fields``, which must be 32-bit or 64-bit numbers. ``estimated_records`` is the approximate
    total number of occurrences.
    """
    column_dtypes = {
        "key": np.int64,
        "doc": np.int64,
        "version": np.int64,
        **dict(fields),
        "n": np.int32,
    }
    blob_dtypes = column_dtypes | {"bucket": np.int32}
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    n_buckets = max(parallelism, math.ceil(estimated_records / BUCKET_RECORDS))
    # Number of buckets per shuffle key (``address``) at each stage.
    strides = [1]
    while strides[0] * FAN_OUT < n_buckets:
        strides.insert(0, strides[0] * FAN_OUT)

    def iter_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[Records]:
        for doc_keys, texts in iter_text_slices(batches):
            row_indices, records = extract_keys(texts)
            yield records | {
                name: doc_keys[name].to_numpy()[row_indices]
                for name in corpus.KEY_COLUMNS
            }

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(iter_occurrences(batches), blob_dtypes):
            yield _pack(_assign_buckets(chunk, n_buckets), strides[0])

    def repack_partition(
        stride: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        unpacked = (
            _unpack(blob, blob_dtypes) for batch in batches for blob in batch["blob"]
        )
        return (_pack(chunk, stride) for chunk in _iter_chunks(unpacked, blob_dtypes))

    def count_bucket(bucket: pa.Table) -> pa.Table:
        return _count(
            _drain(
                [_unpack(blob, blob_dtypes) for blob in bucket["blob"]], column_dtypes
            )
        )

    # Sort within partitions so that a retried task produces the same chunks.
    sorted_docs = (
        corpus.with_doc_key(docs)
        .select(*corpus.KEY_COLUMNS, "text")
        .sortWithinPartitions(corpus.KEY_COLUMNS)
    )
    blobs = sorted_docs.mapInArrow(pack_partition, _BLOBS)
    for stride in strides[1:]:
        rebalanced = blobs.hint("rebalance", "address").sortWithinPartitions("address")
        blobs = rebalanced.mapInArrow(partial(repack_partition, stride), _BLOBS)
    schema = ", ".join(f"{name} long" for name in column_dtypes)
    counts = workspace.store(
        group_round_robin(blobs, "address", n_buckets).applyInArrow(
            count_bucket, schema
        )
    )
    if not with_counts:
        return counts.filter("n >= 0").drop("n")
    totals = counts.filter("n < 0").selectExpr("key", "-n AS n")
    return counts.filter("n > 0").unionByName(
        counts.filter("n = 0").drop("n").join(totals, "key")
    )


def group_round_robin(df: DataFrame, number: str, n_tasks: int) -> GroupedData:
    """Group by the integer column ``number``, assigning groups to partitions round-robin.

    For groups of similar size, this balances tasks better than hash partitioning.
    """
    return df.repartitionById(
        min(n_tasks, 4 * get_shuffle_partitions(df)), number
    ).groupBy(number)


def _iter_chunks(
    parts: Iterable[Records], dtypes: dict[str, type]
) -> Iterator[Records]:
    buffer, n_buffered = [], 0
    for part in parts:
        buffer.append(part)
        n_buffered += len(part["key"])
        if n_buffered >= CHUNK_RECORDS:
            yield _drain(buffer, dtypes)
            n_buffered = 0
    if n_buffered:
        yield _drain(buffer, dtypes)


def _drain(parts: list[Records], dtypes: dict[str, type]) -> Records:
    """Concatenate ``parts`` into one array per column, emptying the list in place."""
    merged = {
        name: np.concatenate(
            [part.pop(name) for part in parts], dtype=dtype, casting="unsafe"
        )
        for name, dtype in dtypes.items()
        if name in parts[0]
    }
    parts.clear()
    return merged


def _assign_buckets(records: Records, n_buckets: int) -> Records:
    """Append a partial-count record per repeated key, and add the ``bucket`` and ``n`` columns.

    ``n`` is 1 for a key that is unique in the chunk, 0 for an occurrence already included in a
    partial count, and the count itself for a partial-count record.
    """
    keys = records["key"]
    key_order = np.argsort(keys)
    key_offsets = run_offsets(keys[key_order])
    key_counts = np.diff(key_offsets)
    partial_count_indices = key_order[key_offsets[:-1][key_counts > 1]]
    repeated_indices = np.sort(key_order[np.repeat(key_counts > 1, key_counts)])

    counts = np.concatenate(
        [np.ones(len(keys), np.int32), key_counts[key_counts > 1].astype(np.int32)]
    )
    counts[repeated_indices] = 0
    for name, column in records.items():
        records[name] = np.concatenate([column, column[partial_count_indices]])
    routing_keys = records["key"].copy()
    routing_keys[repeated_indices] = (
        keys.sum() + np.arange(len(repeated_indices)) // _DEALT_TOGETHER
    )
    bucket_ids = mix64(routing_keys.view(np.uint64)) % np.uint64(n_buckets)
    return records | {"n": counts, "bucket": bucket_ids.astype(np.int32)}


def _pack(records: Records, stride: int) -> pa.RecordBatch:
    """Serialize the records into one compressed blob per ``address``.

    The stable sort keeps each document's records contiguous, so its id compresses well.
    """
    addresses = records["bucket"] // stride
    order = np.argsort(
        addresses.astype(np.min_scalar_type(addresses.max())), kind="stable"
    )
    starts = run_offsets(addresses[order])[:-1]
    compress = zstandard.ZstdCompressor(level=1).compress
    blobs = [
        compress(b"".join(column[row_indices] for column in records.values()))
        for row_indices in np.split(order, starts[1:])
    ]
    return pa.record_batch({"address": addresses[order[starts]], "blob": blobs})


def _unpack(blob: pa.BinaryScalar, dtypes: dict[str, type]) -> Records:
    payload = zstandard.decompress(blob.as_buffer())
    n_records = len(payload) // sum(
        np.dtype(dtype).itemsize for dtype in dtypes.values()
    )
    records, offset = {}, 0
    for name, dtype in dtypes.items():
        records[name] = np.frombuffer(payload, dtype, n_records, offset).copy()
        offset += records[name].nbytes
    return records


def _count(records: Records) -> pa.Table:
    """Sum a bucket's counts by key and drop unique keys.

    The sign of the output column ``n`` identifies the record type:

    - Positive: an occurrence that was unique in its chunk, with the key's total count (above 1).
    - Zero: an occurrence that was included in a partial count.
    - Negative: the negated total count, emitted once for each key that has partial counts.
    """
    keys, counts = records["key"], records["n"]
    key_order = np.argsort(keys)
    key_offsets = run_offsets(keys[key_order])
    totals = np.empty(len(keys), dtype=np.int64)
    totals[key_order] = np.repeat(
        np.add.reduceat(counts[key_order], key_offsets[:-1], dtype=np.int64),
        np.diff(key_offsets),
    )
    partial_count_indices = key_order[counts[key_order] > 1]
    partial_count_indices = partial_count_indices[
        run_offsets(keys[partial_count_indices])[:-1]
    ]
    totals[partial_count_indices] *= -1
    totals[counts == 0] = 0
    output_indices = np.flatnonzero((totals <= 0) | ((counts == 1) & (totals > 1)))
    return pa.table(
        {
            name: column[output_indices].astype(np.int64)
            for name, column in (records | {"n": totals}).items()
        }
    )
