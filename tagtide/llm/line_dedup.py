"""Exact and near-duplicate line removal across a corpus.

Each line is normalised to its words, with A-Z lowercased and digits replaced by 0. Its SimHash is
computed from its distinct words, weighted by length, and is split into blocks. By the pigeonhole
principle, fingerprints whose Hamming distance is less than the number of blocks share a block. Each
word contributes to only half of the blocks, so an edit flips bits in some and leaves others intact.

Multiple edits rarely leave a block intact, so each line gets additional keys (see ``edit_keys``):
many ordered samples of its character n-grams and, for short lines, its deletion neighbourhood.
Lines that share any key are linked if their edit similarity reaches the threshold. Only the first
occurrence in the corpus is kept from each connected component.

Identical lines and similar short lines always become candidate pairs. For longer lines, recall is
near perfect when edits are confined to some words, and lower when small edits affect most words.

Lines are delimited by line feeds. Lines with no words are never removed.
"""

import string
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, split, struct

from tagtide.llm import corpus
from tagtide.llm.arrays import (
    GOLDEN_RATIO_64,
    distinct,
    mix64,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    hash_sequences,
    chunk_slices,
    segment_sums,
    true_runs,
)
from tagtide.llm.batches import (
    IS_WORD_BYTE,
    ByteSpans,
    TextBatch,
    make_translation_table,
    iter_text_slices,
)
from tagtide.llm.edit_distance import pairs_within_edits, within_edits
from tagtide.llm.edit_keys import NUM_HASH_TABLES, deletion_keys, sample_keys
from tagtide.llm.linking import link_similar
from tagtide.llm.repeats import BUCKET_RECORDS
from tagtide.llm.shared_keys import (
    collect_bucket_lists,
    build_packed_buckets,
    filter_by_serials,
)
from tagtide.operators.once import with_materialized_column
from tagtide.storage.scratch import Workspace, materialize_to_parquet

__all__ = ["LineDedup", "Lines", "block_keys", "remove_repeated_lines", "within_edits"]

# Non-word bytes map to zero.
_NORMAL_BYTE = IS_WORD_BYTE * make_translation_table(
    (string.ascii_uppercase + string.digits).encode(),
    (string.ascii_lowercase + "0" * 10).encode(),
)
# Approximate upper bound on the number of keys per short line.
_SHORT_KEYS = 1024
# Number of sample passes whose keys are generated in one scan and held on disk at the same time.
_PASSES_PER_SCAN = 3
# Intermediate tables are mostly hashes and text, which gain little from costlier Parquet options.
_LIGHT_PARQUET = {
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
    "parquet.size.statistics.enabled": "false",
}
_HASH_JOIN_SETTING = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"
_PARTITION_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

# Eight one-byte counters are summed at once, so a line chunk's total weight must not exceed 255.
_MAX_WEIGHT = 7
_PIECE_WORDS = 255 // _MAX_WEIGHT
_LOW_BIT_OF_BYTES = np.uint64(0x0101010101010101)
# SimHash makes many passes over the words, so process them in batches that fit the CPU cache.
_CACHED_WORDS = 1 << 16


@dataclass(frozen=True)
class LineDedup:
    """Settings for line deduplication.

    Edit similarity is 1 minus the Levenshtein distance divided by the longer line's length in
    characters.

    More blocks increase recall. Random collisions stay rare while ``256 ** block_bytes`` exceeds
    the number of distinct lines; ``block_bytes`` must be at most 7. A word's weight is half its
    byte length. If the total weight of a block's words is below ``quorum``, the block uses all of
    the line's words, so that a few common words cannot make dissimilar lines collide.

    Each of the ``sample_passes`` adds 24 samples of ``sample_grams`` n-grams of ``gram_chars``
    characters. More passes increase recall; so do fewer or shorter n-grams, at the cost of more
    random collisions. The search is exhaustive among lines of up to ``short_chars`` characters.
    """

    threshold: float = 0.8
    blocks: int = 8
    block_bytes: int = 4
    quorum: int = 12
    sample_passes: int = 6
    sample_grams: int = 5
    gram_chars: int = 6
    short_chars: int = 19

    def edits(self, longer_length: int) -> int:
        """Return the maximum edit distance allowed, given the longer line's character count."""
        return int(round((1 - self.threshold) * longer_length, 6))


class Lines:
    """The ``row``, ``number``, ``key`` and words of each line in a batch that contains words."""

    def __init__(self, texts: TextBatch):
        self._normal = TextBatch(texts.classes(_NORMAL_BYTE), texts.offsets)
        bounds = true_runs(self._normal.data != 0, texts.offsets)
        words = ByteSpans(*bounds, np.searchsorted(bounds[0], texts.offsets))
        newlines = np.flatnonzero(texts.data == ord("\n"))
        offsets = distinct(
            np.concatenate([words.offsets, np.searchsorted(words.starts, newlines)])
        )
        self._words = ByteSpans(words.starts, words.ends, offsets)
        self._hashes = self._normal.hashes(words.starts, words.ends)

        starts = words.starts[offsets[:-1]]
        self.row = np.searchsorted(texts.offsets, starts, "right") - 1
        self.number = (
            np.searchsorted(newlines, starts)
            - np.searchsorted(newlines, texts.offsets)[self.row]
        )
        self.key = hash_sequences(self._hashes, offsets).view(np.int64)

    def normalised(self) -> pa.StringArray:
        starts, ends, offsets = self._words
        spaced = self._normal.data.copy()
        spaced[np.delete(ends, offsets[1:] - 1)] = ord(" ")
        data = np.frombuffer(spaced.tobytes().replace(b"\0", b""), np.uint8)
        return TextBatch(
            data, sizes_to_offsets(segment_sums(ends - starts + 1, offsets) - 1)
        ).to_arrow()

    def fingerprints(self, settings: LineDedup) -> np.ndarray:
        """Compute SimHash fingerprints, returning one row of bytes per line.

        Each bit is the weighted majority over its block's words. The longest words contribute to
        every block: they are often ids, and the only difference between lines from one template.
        """
        result = np.empty(
            (len(self.key), settings.blocks * settings.block_bytes), np.uint8
        )
        hashes, weights, offsets = self._weighted_words()
        for lines in chunk_slices(offsets, _CACHED_WORDS):
            bounds = offsets[lines.start : lines.stop + 1]
            words = slice(bounds[0], bounds[-1])
            result[lines] = _simhash(
                hashes[words], weights[words], bounds - bounds[0], settings
            )
        return result

    def _weighted_words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each line's distinct words, sorted by line index, 32-bit hash and weight."""
        weights = np.minimum(
            (self._words.ends - self._words.starts + 1) // 2, _MAX_WEIGHT
        )
        hashes = self._hashes.astype(np.uint32).astype(np.int64)
        packed = distinct(
            offsets_to_segment_ids(self._words.offsets) << 35 | hashes << 3 | weights
        )
        offsets = np.searchsorted(packed, np.arange(len(self._words.offsets)) << 35)
        return (
            (packed % (1 << 35)).view(np.uint64),
            (packed & 7).view(np.uint64),
            offsets,
        )


def _simhash(
    hashes: np.ndarray, weights: np.ndarray, offsets: np.ndarray, settings: LineDedup
) -> np.ndarray:
    """Compute the SimHash of each sequence of weighted hashes. Sequences must be non-empty."""
    starts, sizes = offsets[:-1], np.diff(offsets)
    n_chunks = -(-sizes // _PIECE_WORDS)
    chunk_starts = np.repeat(starts, n_chunks) + _PIECE_WORDS * concat_ranges(
        0, n_chunks
    )
    chunk_offsets = sizes_to_offsets(n_chunks)
    line_totals = np.add.reduceat(weights, starts)
    long_word_weights = weights * (weights == _MAX_WEIGHT)
    block_weights = np.empty_like(weights)
    bits = np.empty_like(hashes)
    counters = np.zeros(
        (len(chunk_starts) + 1, settings.blocks, settings.block_bytes), np.uint64
    )
    thresholds = np.empty(
        (len(starts), settings.blocks, 1), np.min_scalar_type(line_totals.max())
    )
    for block in range(settings.blocks):
        hashes = mix64(hashes + GOLDEN_RATIO_64)
        np.right_shift(hashes.view(np.int64), 63, out=block_weights.view(np.int64))
        block_weights &= weights
        block_weights |= long_word_weights
        block_totals = np.add.reduceat(block_weights, starts)
        below_quorum = np.flatnonzero(block_totals < settings.quorum)
        word_idx = concat_ranges(starts[below_quorum], sizes[below_quorum])
        block_weights[word_idx], block_totals[below_quorum] = (
            weights[word_idx],
            line_totals[below_quorum],
        )
        thresholds[:, block, 0] = block_totals // 2
        for bit in range(settings.block_bytes):
            np.right_shift(hashes, np.uint64(bit), out=bits)
            bits &= _LOW_BIT_OF_BYTES
            bits *= block_weights
            np.add.reduceat(bits, chunk_starts, out=counters[1:, block, bit])
    # Several widened counters share one prefix sum. Carries between them cancel in the differences.
    prefix_sums = (
        counters.view(np.uint8).astype(thresholds.dtype).view(np.uint64).cumsum(axis=0)
    )
    bit_weights = np.diff(prefix_sums[chunk_offsets], axis=0).view(thresholds.dtype)
    return np.packbits(bit_weights > thresholds).reshape(len(starts), -1)


def block_keys(fingerprints: np.ndarray, settings: LineDedup) -> np.ndarray:
    """Pack the index and bytes of each fingerprint block into a single integer key."""
    keys = np.tile(np.arange(settings.blocks), (len(fingerprints), 1))
    for byte in range(settings.block_bytes):
        keys = keys << 8 | fingerprints[:, byte :: settings.block_bytes]
    return keys


def remove_repeated_lines(
    docs: DataFrame, settings: LineDedup = LineDedup()
) -> DataFrame:
    """Deduplicate lines across the corpus.

    Returns ``doc_id``, ``n_lines``, ``removed_lines`` (0-based) and the remaining ``text`` for each
    input row. Null text is treated as empty, i.e. one line with no words. Rows with the same id and
    text count as one document and get the same result. Other columns are ignored.
    """
    joined = corpus.with_doc_key(docs).join(
        _find_lines_to_remove(docs, settings), corpus.KEY_COLUMNS, "left"
    )
    retained_sql = (
        "transform(array_except(sequence(0, size(lines) - 1), removed), i -> lines[i])"
    )
    return with_materialized_column(joined, "lines", split("text", "\n")).selectExpr(
        "doc_id",
        "bigint(size(lines)) AS n_lines",
        "coalesce(removed, array()) AS removed_lines",
        f"if(isnull(removed), text, array_join({retained_sql}, chr(10))) AS text",
    )


def _find_lines_to_remove(docs: DataFrame, settings: LineDedup) -> DataFrame:
    position = struct(*corpus.KEY_COLUMNS, "number")
    with _prefer_hash_joins(docs.sparkSession), Workspace(
        docs.sparkSession, _LIGHT_PARQUET
    ) as work:
        occurrences = work.store(
            _extract_line_occurrences(docs, settings).selectExpr(
                "*",
                "monotonically_increasing_id() AS serial",
                f"if({_is_short_sql(settings)}, text, NULL) AS short_text",
            )
        )
        lines, counts = work.store_measured(
            occurrences.groupBy("line").agg(
                expr("min(serial) AS serial"),
                expr("count(1) > 1 AS recurs"),
                expr("count(short_text) > 0 AS is_short"),
            ),
            n_lines="count(1)",
            n_short="count_if(is_short)",
        )
        distinct_lines = filter_by_serials(occurrences, lines, work)
        buckets = work.store(
            _find_shared_buckets(distinct_lines, settings, work, **counts),
            replacing=distinct_lines,
        )
        items = work.store(
            filter_by_serials(occurrences, buckets, work)
            .join(buckets, "serial")
            .selectExpr(
                "serial AS node", "line", "buckets", "pivots", "binary(text) AS payload"
            )
        )
        comparer = partial(_make_comparer, settings)
        components = link_similar(items, comparer, work, by_table=False, in_bulk=True)

        components = components.join(items, "node").select("line", "component")
        line_components = (
            lines.filter("recurs")
            .join(components, "line", "full")
            .selectExpr("line", "coalesce(component, serial) AS component")
        )
        members = work.store(
            occurrences.join(line_components, "line").select(
                *corpus.KEY_COLUMNS, "number", "component"
            )
        )
        first_occurrences = work.store(
            members.groupBy("component").agg(F.min(position).alias("first"))
        )
        return materialize_to_parquet(
            members.join(first_occurrences, "component")
            .filter(position != col("first"))
            .groupBy(corpus.KEY_COLUMNS)
            .agg(expr("sort_array(collect_list(int(number))) AS removed"))
        )


@contextmanager
def _prefer_hash_joins(spark: SparkSession) -> Iterator[None]:
    """Let AQE use a shuffled hash join, avoiding a sort, when one side's partitions are all small."""
    if spark.conf.get(_HASH_JOIN_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_HASH_JOIN_SETTING, spark.conf.get(_PARTITION_SETTING, "64m"))
    try:
        yield
    finally:
        spark.conf.unset(_HASH_JOIN_SETTING)


def _extract_line_occurrences(docs: DataFrame, settings: LineDedup) -> DataFrame:
    """Return one row for each line that contains words.

    Columns are the document key, ``number``, ``line`` (the hash), ``text`` and ``fingerprint``.
    """

    def extract_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in iter_text_slices(batches):
            lines = Lines(texts)
            fingerprints = lines.fingerprints(settings)
            packed = TextBatch(
                fingerprints.ravel(),
                fingerprints.shape[1] * np.arange(len(fingerprints) + 1),
            )
            yield pa.record_batch(
                {name: ids[name].take(lines.row) for name in corpus.KEY_COLUMNS}
                | {
                    "number": lines.number,
                    "line": lines.key,
                    "text": lines.normalised(),
                }
                | {"fingerprint": packed.to_arrow(pa.binary())}
            )

    keyed_docs = corpus.with_doc_key(docs).select(*corpus.KEY_COLUMNS, "text")
    return keyed_docs.mapInArrow(
        extract_lines,
        "doc long, version long, number long, line long, text string, fingerprint binary",
    )


def _is_short_sql(settings: LineDedup) -> str:
    max_chars = settings.short_chars
    return f"octet_length(text) <= {4 * max_chars:d} AND length(text) <= {max_chars:d}"


def _find_shared_buckets(
    lines: DataFrame, settings: LineDedup, work: Workspace, n_lines: int, n_short: int
) -> DataFrame:
    """Bucket distinct lines by shared keys and aggregate them with ``collect_bucket_lists``.

    Only one scan's keys are on disk at a time.
    """

    def run_scan(
        key_fn: Callable, n_rows: int, n_keys: int, *columns: str
    ) -> DataFrame:
        df = lines.select("serial", *columns).dropna()
        key_fn = partial(key_fn, settings)
        slice_rows = -(-BUCKET_RECORDS // n_keys)
        return work.store(
            build_packed_buckets(
                df, key_fn, n_rows * n_keys, slice_rows, n_lines, with_pivots=True
            )
        )

    first_seeds, *seed_batches = list(
        batched(range(settings.sample_passes), _PASSES_PER_SCAN)
    ) or [()]
    n_first_keys = settings.blocks + NUM_HASH_TABLES * len(first_seeds)
    scans = [
        run_scan(
            partial(_compute_block_and_sample_keys, first_seeds),
            n_lines,
            n_first_keys,
            "fingerprint",
            "text",
        ),
        *(
            run_scan(
                partial(_compute_sample_keys, seeds),
                n_lines,
                NUM_HASH_TABLES * len(seeds),
                "text",
            )
            for seeds in seed_batches
        ),
        run_scan(_compute_deletion_keys, n_short, _SHORT_KEYS, "short_text"),
    ]
    return collect_bucket_lists(reduce(DataFrame.union, scans))


def _compute_block_and_sample_keys(
    seeds: Sequence[int], settings: LineDedup, lines: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    fingerprints = TextBatch.of(lines["fingerprint"]).data.reshape(len(lines), -1)
    samples = [_compute_sample_keys(seeds, settings, lines)[1]] if seeds else []
    return np.arange(len(lines)), np.vstack(
        [block_keys(fingerprints, settings).T.copy(), *samples]
    )


def _compute_sample_keys(
    seeds: Sequence[int], settings: LineDedup, lines: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    texts = lines["text"].to_numpy(zero_copy_only=False).tolist()
    keys = sample_keys(texts, settings.gram_chars, settings.sample_grams, seeds)
    return np.arange(len(lines)), keys


def _compute_deletion_keys(
    settings: LineDedup, lines: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    return deletion_keys(lines["short_text"].to_pylist(), settings.edits)


def _make_comparer(
    settings: LineDedup, payloads: list[bytes]
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    lines = [payload.decode() for payload in payloads]
    lengths, inverse = np.unique([len(line) for line in lines], return_inverse=True)
    max_edits = np.array(
        [settings.edits(length) for length in lengths.tolist()], np.int64
    )[inverse]
    return lambda left, right: pairs_within_edits(
        lines, left, right, np.maximum(max_edits[left], max_edits[right])
    )
