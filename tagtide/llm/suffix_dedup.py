"""Exact substring deduplication using suffix arrays over content-partitioned shards.

A *window* is ``width`` consecutive bytes of one document. It is a duplicate if the same bytes start
earlier, either in a document with a smaller id or at a lower offset in the same document. Every
byte of every duplicate window is removed.

Each window has an *anchor*, its minimizer (the substring with the smallest hash), so equal windows
have equal anchors. Consecutive windows with the same anchor form a *fragment*.

1. A window whose anchor occurs once in the corpus is unique. The others are candidates.
2. Candidate fragments are partitioned by anchor, so all occurrences of a window are in one shard.
   Fragments are deduplicated first, and those with a hot anchor are split into single windows.
3. Each shard's suffix array and PLCP array group equal windows and identify their first occurrence.
4. Candidates that are not a first occurrence are duplicates.

Hashes are used only for routing, never to decide that two windows are equal.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    lit,
    pmod,
    sort_array,
    struct,
)

from tagtide.llm import corpus
from tagtide.llm.arrays import (
    GOLDEN_RATIO_64,
    from_lists,
    sliding_uint64,
    sizes_to_offsets,
    concat_ranges,
    run_offsets,
    segment_sums,
    to_lists,
    true_runs,
)
from tagtide.llm.batches import TextBatch, iter_text_slices
from tagtide.llm.repeats import Records, group_round_robin, find_repeated_keys
from tagtide.llm.suffix_array import build_plcp_array, build_suffix_array
from tagtide.operators.once import with_materialized_column
from tagtide.storage.scratch import Workspace, materialize_to_parquet

WIDTH = 100
SHARD_BYTES = 2 << 20
# An anchor with more distinct fragments than this is treated as a hot key.
CROWD = 2048

_SHARDS_PER_TASK = 4
_ANCHOR_BYTES = 32
_HASHED_TOGETHER = 1 << 15
_LOW_HALF = np.uint64(2**32 - 1)


def remove_repeats(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """Remove duplicate substrings of at least ``width`` bytes.

    Returns ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes for each row.
    Spans are maximal, given as ``start`` and ``stop`` byte offsets into the UTF-8 text. They may
    split a character, so ``kept`` is binary. Null or empty text yields no bytes, and text shorter
    than ``width`` is unchanged. Rows with the same id and text count as one document and are not
    deduplicated against each other. Other columns are ignored.
    """
    if width < 8:
        raise ValueError("width must be at least 8 bytes")

    def deduplicate_partition(batches):
        for rows, texts in iter_text_slices(batches):
            yield pa.record_batch(
                {"doc_id": rows["doc_id"]} | _remove_spans(texts, rows["marks"], width)
            )

    return (
        corpus.with_doc_key(docs)
        .join(_find_repeat_boundaries(docs, width), corpus.KEY_COLUMNS, "left")
        .select("doc_id", "text", "marks")
        .mapInArrow(
            deduplicate_partition,
            "doc_id long, n_bytes long, spans array<struct<start: long, stop: long>>, kept binary",
        )
    )


def _find_repeat_boundaries(docs: DataFrame, width: int) -> DataFrame:
    """Return ``marks`` per document: alternating start and stop offsets of duplicate window runs."""
    spark = docs.sparkSession
    with Workspace(spark) as workspace:
        with Workspace(spark) as count_workspace:
            repeated_anchors = find_repeated_keys(
                docs,
                lambda texts: extract_anchored_fragments(texts, width),
                [("start", np.int32), ("n_windows", np.int32)],
                3 * corpus.total(docs) // width,
                count_workspace,
            )
            run = struct("key", "start", "n_windows")
            candidates = workspace.store(
                repeated_anchors.groupBy(corpus.KEY_COLUMNS).agg(
                    collect_set(run).alias("runs")
                )
            )
        first_occurrences = _find_first_occurrences(
            _build_distinct_fragments(docs, candidates, width, workspace), width
        )
        signed_runs = (
            candidates.selectExpr(*corpus.KEY_COLUMNS, "inline(runs)", "1 AS sign")
            .drop("key")
            .unionByName(workspace.store(first_occurrences).withColumn("sign", lit(-1)))
        )
        return materialize_to_parquet(
            signed_runs.selectExpr(
                *corpus.KEY_COLUMNS,
                "stack(2, start, sign, start + n_windows, -sign) AS (at, step)",
            )
            .groupBy(*corpus.KEY_COLUMNS, "at")
            .agg(F.sum("step").alias("step"))
            .filter("step != 0")
            .groupBy(corpus.KEY_COLUMNS)
            .agg(sort_array(collect_list("at")).alias("marks"))
        )


def extract_anchored_fragments(
    texts: TextBatch, width: int
) -> tuple[np.ndarray, Records]:
    """Return each fragment's row index, anchor hash (``key``), ``start`` and ``n_windows``."""
    anchor_bytes = min(_ANCHOR_BYTES, 1 << width.bit_length() - 1)
    words = sliding_uint64(texts.data)
    anchor_positions = np.full(len(texts.data), -1, dtype=np.int32)
    for start in range(0, len(texts.data) - width + 1, _HASHED_TOGETHER):
        stop = min(start + _HASHED_TOGETHER, len(texts.data) - width + 1)
        anchor_positions[start:stop] = start + _find_minimizers(
            words[start : stop + width - 8], width, anchor_bytes
        )
    tail_lengths = np.minimum(np.diff(texts.offsets), width - 1)
    anchor_positions[concat_ranges(texts.offsets[1:] - tail_lengths, tail_lengths)] = -1

    run_bounds = run_offsets(anchor_positions)
    is_valid = anchor_positions[run_bounds[:-1]] >= 0
    starts = run_bounds[:-1][is_valid]
    anchors = anchor_positions[starts].astype(np.int64)
    row_indices = np.searchsorted(texts.offsets, starts, "right") - 1
    keys = texts.hashes(anchors, anchors + anchor_bytes)
    starts = starts - texts.offsets[row_indices]

    # In periodic text the same anchor recurs every few bytes. Merge its fragments after the first.
    is_same_anchor = (keys == np.roll(keys, 1)) & (starts > 0)
    is_merged = (
        is_same_anchor
        & np.roll(is_same_anchor, 1)
        & (starts // width == np.roll(starts, 1) // width)
    )
    group_starts = np.flatnonzero(~is_merged)
    n_windows = segment_sums(
        np.diff(run_bounds)[is_valid], np.append(group_starts, len(keys))
    )
    return row_indices[group_starts], {
        "key": keys[group_starts],
        "start": starts[group_starts],
        "n_windows": n_windows,
    }


def _find_minimizers(words: np.ndarray, width: int, anchor_bytes: int) -> np.ndarray:
    """Return the start of each window's minimizer, its leftmost substring with the smallest hash."""
    hashes, span = words * GOLDEN_RATIO_64, 8
    while span < anchor_bytes:
        left = hashes[:-span]
        hashes = ((left ^ (left >> np.uint64(29))) + hashes[span:]) * GOLDEN_RATIO_64
        span *= 2
    minima = (hashes & ~_LOW_HALF) | np.arange(len(hashes), dtype=np.uint64)
    span, n_substrings = 1, width - anchor_bytes + 1
    while span < n_substrings:
        shift = min(span, n_substrings - span)
        minima = np.minimum(minima[:-shift], minima[shift:])
        span = span + shift
    return minima.astype(np.int32)


def _build_distinct_fragments(
    docs: DataFrame, candidates: DataFrame, width: int, workspace: Workspace
) -> DataFrame:
    """Return each distinct ``fragment`` with its partition ``key`` and first occurrence."""
    candidate_docs = corpus.with_doc_key(docs).join(candidates, corpus.KEY_COLUMNS)
    fragment_expr = (
        f"substring(bytes, int(start) + 1, int(n_windows) + {width - 1}) AS fragment"
    )
    raw_fragments = workspace.store(
        with_materialized_column(candidate_docs, "bytes", col("text").cast("binary"))
        .selectExpr(*corpus.KEY_COLUMNS, "bytes", "inline(runs)")
        .selectExpr(*corpus.KEY_COLUMNS, "key", "start", fragment_expr)
    )
    fragments = workspace.store(
        _deduplicate_fragments(raw_fragments), replacing=raw_fragments
    )
    hot_keys = workspace.store(
        fragments.groupBy("key").count().filter(col("count") > CROWD)
    )
    if hot_keys.isEmpty():
        return fragments
    windows = (
        fragments.join(hot_keys, "key", "semi")
        .selectExpr(
            "*", f"explode(sequence(0, octet_length(fragment) - {width})) AS skip"
        )
        .selectExpr(
            *corpus.KEY_COLUMNS,
            "start + skip AS start",
            f"substring(fragment, skip + 1, {width}) AS fragment",
        )
        .selectExpr("*", "xxhash64(fragment) AS key")
    )
    return fragments.join(hot_keys, "key", "anti").unionByName(
        workspace.store(_deduplicate_fragments(windows))
    )


def _deduplicate_fragments(fragments: DataFrame) -> DataFrame:
    first_occurrence = F.min(struct(*corpus.KEY_COLUMNS, "start")).alias("first")
    return (
        fragments.groupBy("key", "fragment")
        .agg(first_occurrence)
        .select("key", "fragment", "first.*")
    )


def _find_first_occurrences(fragments: DataFrame, width: int) -> DataFrame:
    """Return the document key, ``start`` and ``n_windows`` of each run of first occurrences."""
    total_bytes = fragments.selectExpr("nvl(sum(octet_length(fragment)), 0)").first()[0]
    parallelism = fragments.sparkSession.sparkContext.defaultParallelism
    n_shards = max(parallelism, math.ceil(total_bytes / SHARD_BYTES))
    sharded = fragments.withColumn("key", pmod("key", n_shards).cast("int"))
    return group_round_robin(
        sharded, "key", max(parallelism, n_shards // _SHARDS_PER_TASK)
    ).applyInArrow(
        lambda shard: _find_first_in_shard(shard, width),
        "doc long, version long, start long, n_windows long",
    )


def _find_first_in_shard(shard: pa.Table, width: int) -> pa.Table:
    # Sort in corpus order so that a window's first occurrence has the smallest position.
    shard = shard.sort_by(
        [(name, "ascending") for name in (*corpus.KEY_COLUMNS, "start")]
    )
    fragments = TextBatch.of(shard["fragment"].combine_chunks())
    size = len(fragments.data)
    suffixes = build_suffix_array(fragments.data)
    group_starts = np.flatnonzero(
        (build_plcp_array(fragments.data, suffixes) < width)[suffixes]
    )

    is_window = np.zeros(size, dtype=bool)
    is_window[
        concat_ranges(fragments.offsets[:-1], np.diff(fragments.offsets) - width + 1)
    ] = True
    is_first = np.zeros(size + 1, dtype=bool)
    is_first[
        np.minimum.reduceat(np.where(is_window[suffixes], suffixes, size), group_starts)
    ] = True

    starts, stops = true_runs(is_first[:-1], fragments.offsets)
    row_indices = np.searchsorted(fragments.offsets, starts, "right") - 1
    starts_in_doc = (
        shard["start"].to_numpy()[row_indices] + starts - fragments.offsets[row_indices]
    )
    doc_keys = {name: shard[name].take(row_indices) for name in corpus.KEY_COLUMNS}
    return pa.table(doc_keys | {"start": starts_in_doc, "n_windows": stops - starts})


def _remove_spans(
    texts: TextBatch, marks: pa.ListArray, width: int
) -> dict[str, pa.Array | np.ndarray]:
    boundaries, offsets = from_lists(marks)
    boundaries = boundaries + np.repeat(texts.offsets[:-1], np.diff(offsets))
    is_removed = np.zeros(len(texts.data), dtype=bool)
    for start, stop in boundaries.reshape(-1, 2).tolist():
        is_removed[start : stop + width - 1] = True

    starts, stops = true_runs(is_removed, texts.offsets)
    offsets = np.searchsorted(starts, texts.offsets)
    doc_offsets = np.repeat(texts.offsets[:-1], np.diff(offsets))
    spans = pa.StructArray.from_arrays(
        [starts - doc_offsets, stops - doc_offsets], ["start", "stop"]
    )
    n_bytes = np.diff(texts.offsets)
    deduplicated = TextBatch(
        texts.data[~is_removed],
        sizes_to_offsets(n_bytes - segment_sums(stops - starts, offsets)),
    )
    return {
        "n_bytes": n_bytes,
        "spans": to_lists(spans, offsets),
        "kept": deduplicated.to_arrow(pa.binary()),
    }
