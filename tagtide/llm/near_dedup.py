"""Near-duplicate document detection with weighted MinHash and LSH.

Each document is represented as a TF-IDF vector of its word shingles. Improved consistent weighted
sampling (Ioffe, 2010) turns it into a signature whose entries collide with probability equal to the
weighted Jaccard similarity. Documents that share an LSH band are compared exactly, and pairs at or
above the threshold are linked. A duplicate class is a connected component of the resulting graph.

Document frequencies are computed exactly over the corpus. They also allow lossless pruning: a
shingle unique to one document contributes only to the union, so a document with too much weight in
unique shingles has no near duplicate and needs no signature.

A text shorter than the shingle width yields one shingle. A text without words matches only
identical texts, and null is treated as empty.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, floor, octet_length, struct

from tagtide.llm import corpus
from tagtide.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
    hash_sequences,
    segment_sums,
)
from tagtide.llm.batches import TextBatch
from tagtide.llm.linking import link_similar
from tagtide.llm.repeats import Records, find_repeated_keys
from tagtide.operators.counts import count_by
from tagtide.storage.scratch import Workspace, materialize_to_parquet

# Weights are fixed-point integers with this scale, so their sums do not depend on order.
WEIGHT_SCALE = 1024

_VECTOR_DTYPE = np.dtype([("key", "<u8"), ("weight", "<i8")])
_BYTES_PER_WORD = 6


@dataclass(frozen=True)
class NearDedupConfig:
    """MinHash LSH settings. The defaults miss 1 in 20,000 pairs exactly at the threshold."""

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 25
    band_rows: int = 5
    seed: int = 1


def idf(doc_freq: np.ndarray, n_docs: int) -> np.ndarray:
    """Return ``1 + ln(1 + ln(n_docs / doc_freq))``, scaled by ``WEIGHT_SCALE`` and rounded.

    With a single logarithm, the text shared by a large cluster of near duplicates would have
    negligible weight relative to their small edits, so the cluster's size would hide it.
    """
    return np.rint(WEIGHT_SCALE * (1 + np.log1p(np.log(n_docs / doc_freq)))).astype(
        np.int64
    )


def shingle_counts(texts: TextBatch, width: int) -> tuple[np.ndarray, Records]:
    """Return the row index, ``key`` and ``tf`` of each text's distinct shingles.

    Each record also includes ``total``, the number of shingles in its text.
    """
    hashes, words = texts.word_hashes()
    n_words = np.diff(words.offsets)
    n_shingles = np.maximum(n_words - width + 1, 1)
    offsets = sizes_to_offsets(n_shingles)

    # Zero-pad each text so that a short one still yields a full shingle.
    padded_starts = words.offsets[:-1] + width * np.arange(len(texts))
    padded = np.zeros(len(hashes) + width * len(texts), dtype=np.uint64)
    padded[concat_ranges(padded_starts, n_words)] = hashes
    wordless_rows = np.flatnonzero(n_words == 0)
    padded[padded_starts[wordless_rows]] = texts.hashes(
        texts.offsets[wordless_rows], texts.offsets[wordless_rows + 1]
    )
    rolling_hashes = padded
    for position in range(1, width):
        rolling_hashes = rolling_hashes[:-1] * GOLDEN_RATIO_64 + padded[position:]
    keys = mix64(rolling_hashes[concat_ranges(padded_starts, n_shingles)])

    for start, stop in zip(offsets.tolist(), offsets[1:].tolist()):
        keys[start:stop].sort()
    rows = offsets_to_segment_ids(offsets)
    runs = run_offsets(keys + rows.view(np.uint64))
    rows = rows[runs[:-1]]
    return rows, {
        "key": keys[runs[:-1]],
        "tf": np.diff(runs),
        "total": n_shingles[rows],
    }


class WeightedSampler:
    """Improved consistent weighted sampling (ICWS).

    Each sample needs three random numbers per feature. They are read from small precomputed tables
    indexed by disjoint bits of the feature key, which is much faster than generating them on demand.
    """

    _ROW_BITS = 11
    _BLOCK = 512

    def __init__(self, n_samples: int, seed: int):
        rng = np.random.default_rng(seed)
        shape = (1 << self._ROW_BITS, n_samples)
        self._r = rng.standard_gamma(2, shape, np.float32)
        self._beta = rng.random(shape, np.float32)
        self._halves_of_c = rng.standard_exponential((2, *shape), np.float32)

    def signature(self, keys: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return a hash of the selected feature and its quantised log weight for each sample."""
        sample_idx = np.arange(self._r.shape[1])
        min_log_a = np.full(len(sample_idx), np.inf, np.float32)
        signature = np.zeros(len(sample_idx), np.uint64)
        for start in range(0, len(keys), self._BLOCK):
            block = slice(start, start + self._BLOCK)
            levels, log_a = self._draw(keys[block], weights[block])
            min_idx = log_a.argmin(axis=0)
            is_new_min = log_a[min_idx, sample_idx] < min_log_a
            min_log_a[is_new_min] = log_a[min_idx, sample_idx][is_new_min]
            level = levels[min_idx, sample_idx].astype(np.int64).view(np.uint64)
            signature[is_new_min] = (keys[block][min_idx] + level * GOLDEN_RATIO_64)[
                is_new_min
            ]
        return signature

    def _draw(
        self, keys: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        rows = [
            (keys.view(np.int64) >> self._ROW_BITS * i) % len(self._r) for i in range(4)
        ]
        r, beta = self._r[rows[0]], self._beta[rows[1]]
        c = self._halves_of_c[0, rows[2]] + self._halves_of_c[1, rows[3]]
        levels = np.floor(np.log(weights.astype(np.float32))[:, None] / r + beta)
        return levels, np.log(c) - r * (levels - beta + 1)


def near_duplicate_classes(
    docs: DataFrame, config: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and ``kept`` for each input row.

    ``class_id`` is the smallest id in the class and identifies the retained document. ``class_size``
    counts rows. Duplicate rows get the same result, and other columns are ignored.
    """
    joined = corpus.with_doc_key(docs).join(
        _find_duplicate_classes(docs, config), corpus.KEY_COLUMNS, "left"
    )
    return joined.selectExpr(
        "doc_id",
        f"coalesce(nullif(first.doc, {corpus.NULL_ID}), doc_id) AS class_id",
        "coalesce(class_size, 1) AS class_size",
        "coalesce(first = struct(doc, version), true) AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, config: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return exactly one unmodified row per class, even if the input has fully duplicated rows."""
    classes = _find_duplicate_classes(docs, config)
    is_first = "first = struct(doc, version)"
    duplicates = classes.filter(f"NOT {is_first} OR n_rows > 1")
    retained_docs = corpus.restore_input_rows(
        corpus.with_doc_key(docs).join(duplicates, corpus.KEY_COLUMNS, "anti")
    )
    repeated_canonical = classes.filter(f"{is_first} AND n_rows > 1")
    if repeated_canonical.isEmpty():
        return retained_docs
    copies = corpus.with_doc_key(docs).join(
        repeated_canonical, corpus.KEY_COLUMNS, "semi"
    )
    return retained_docs.union(
        corpus.restore_input_rows(
            corpus.keep_first_per_group(copies, *corpus.KEY_COLUMNS)
        )
    )


def _find_duplicate_classes(docs: DataFrame, config: NearDedupConfig) -> DataFrame:
    """Return the key, ``n_rows``, ``first`` and ``class_size`` of documents in multi-row classes."""
    spark = docs.sparkSession
    with Workspace(spark) as workspace:
        sized_docs = corpus.with_doc_key(docs).withColumn("size", octet_length("text"))
        doc_counts, stats = workspace.store_measured(
            count_by(sized_docs, *corpus.KEY_COLUMNS, "size"),
            n_docs="count(1)",
            n_bytes="nvl(sum(size), 0)",
            has_repeats="any(n > 1)",
        )
        distinct_docs = (
            corpus.select_texts(docs).distinct() if stats["has_repeats"] else docs
        )
        with Workspace(spark) as count_workspace:
            vectors = _build_candidate_vectors(
                distinct_docs,
                stats["n_docs"],
                stats["n_bytes"],
                config,
                count_workspace,
            )
            candidates = workspace.store(vectors)
        nodes = workspace.store(
            candidates.select("node", "buckets", "payload").dropDuplicates(["node"])
        )
        components = link_similar(
            nodes,
            lambda payloads: _make_jaccard_comparator(payloads, config.threshold),
            workspace,
        )
        members = workspace.store(
            doc_counts.join(
                candidates.join(components, "node"), corpus.KEY_COLUMNS, "left"
            )
            .filter("isnotnull(component) OR n > 1")
            .selectExpr(
                *corpus.KEY_COLUMNS,
                "n AS n_rows",
                "nvl(component, doc || ' ' || version) AS component",
            )
        )
        classes = members.groupBy("component").agg(
            F.min(struct(*corpus.KEY_COLUMNS)).alias("first"),
            F.sum("n_rows").alias("class_size"),
        )
        joined = members.join(
            workspace.store(classes.filter("class_size > 1")), "component"
        )
        return materialize_to_parquet(joined.drop("component"))


def _build_candidate_vectors(
    docs: DataFrame,
    n_docs: int,
    n_bytes: int,
    config: NearDedupConfig,
    workspace: Workspace,
) -> DataFrame:
    """Build vectors and LSH buckets for candidate documents. Equal vectors share a ``node``."""
    shared_shingles = find_repeated_keys(
        docs,
        lambda texts: shingle_counts(texts, config.shingle_words),
        [("tf", np.int32), ("total", np.int32)],
        n_docs + n_bytes // _BYTES_PER_WORD,
        workspace,
    )
    schema = "doc long, version long, node string, buckets array<long>, payload binary"

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sampler = None
        for batch in batches:
            sampler = sampler or WeightedSampler(
                config.bands * config.band_rows, config.seed
            )
            if rows := list(_compute_batch_signatures(batch, n_docs, sampler, config)):
                yield pa.RecordBatch.from_pylist(rows)

    # Filtering by count is safe: unshared shingles have the highest IDF, so the shared fraction
    # of the count is an upper bound on the shared fraction of the weight.
    return (
        shared_shingles.repartition(*corpus.KEY_COLUMNS)
        .groupBy(*corpus.KEY_COLUMNS, "total")
        .agg(
            collect_list(struct("key", "tf", "n")).alias("shared"),
            F.sum("tf").alias("tf"),
        )
        .filter(col("tf") >= floor(config.threshold * col("total")))
        .mapInArrow(compute_signatures, schema)
    )


def _compute_batch_signatures(
    batch: pa.RecordBatch,
    n_docs: int,
    sampler: WeightedSampler,
    config: NearDedupConfig,
) -> Iterator[dict]:
    all_keys, all_tfs, doc_freqs = (
        field.to_numpy() for field in batch["shared"].flatten().flatten()
    )
    all_weights = all_tfs * idf(doc_freqs, n_docs)
    offsets = sizes_to_offsets(batch["shared"].value_lengths().to_numpy())
    bands = np.arange(config.bands + 1)
    records = batch.select([*corpus.KEY_COLUMNS, "total"]).to_pylist()
    for record, start, stop in zip(records, offsets, offsets[1:]):
        sorted_idx = start + np.argsort(all_keys[start:stop])
        keys = all_keys[sorted_idx].view(np.uint64)
        weights = all_weights[sorted_idx]
        unshared_weight = (record.pop("total") - all_tfs[sorted_idx].sum()) * idf(
            1, n_docs
        )
        if weights.sum() / (weights.sum() + unshared_weight) < config.threshold:
            continue
        if unshared_weight:
            # Collapse all unshared shingles into one feature for both sampling and comparison.
            unshared_key = np.uint64(
                xxhash.xxh64_intdigest(f"{record['doc']} {record['version']}".encode())
            )
            keys = np.append(keys, unshared_key)
            weights = np.append(weights, unshared_weight)
        payload = np.rec.fromarrays([keys, weights], dtype=_VECTOR_DTYPE).tobytes()
        buckets = hash_sequences(
            sampler.signature(keys, weights), bands * config.band_rows
        )
        yield record | {
            "node": xxhash.xxh128_hexdigest(payload),
            "buckets": buckets.view(np.int64) ^ bands[:-1],
            "payload": payload,
        }


def _make_jaccard_comparator(
    payloads: list[bytes], threshold: float
) -> Callable[[int, np.ndarray], np.ndarray]:
    """Build a predicate for weighted Jaccard similarity: ``sum(min) / sum(max) >= threshold``."""
    entries = np.frombuffer(b"".join(payloads), _VECTOR_DTYPE)
    sizes = np.array([len(payload) // _VECTOR_DTYPE.itemsize for payload in payloads])
    offsets = sizes_to_offsets(sizes)
    weights = entries["weight"]
    totals = segment_sums(weights, offsets)
    features, feature_ids = np.unique(entries["key"], return_inverse=True)
    dense = np.zeros(len(features), dtype=np.int64)

    def is_similar(row: int, candidates: np.ndarray) -> np.ndarray:
        row_slice = slice(offsets[row], offsets[row + 1])
        candidate_idx = concat_ranges(offsets[candidates], sizes[candidates])
        dense[feature_ids[row_slice]] = weights[row_slice]
        intersection = segment_sums(
            np.minimum(dense[feature_ids[candidate_idx]], weights[candidate_idx]),
            sizes_to_offsets(sizes[candidates]),
        )
        dense[feature_ids[row_slice]] = 0
        return (
            intersection / (totals[row] + totals[candidates] - intersection)
            >= threshold
        )

    return is_similar
