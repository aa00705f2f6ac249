"""Document quality scoring with k-nearest neighbours (k-NN) in a latent semantic space.

Each text has two kinds of hashed features: words and *shapes*. Shapes describe a token's form
(length, capitalisation, punctuation, repetition) and the transitions between tokens. Both are
TF-IDF weighted, with document frequencies from the whole corpus. The leading singular vectors of
the labelled sample span the latent space. The sample's vectors are broadcast, every document is
compared with all of them in blocks, and its nearest neighbours vote, weighted by cosine
similarity.

A score depends only on the text. A text with no similar examples, such as a null or empty one,
gets the fraction of positive examples, or 0.5 if there are no examples. Tied neighbours all vote.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tagtide.llm import corpus, labelled
from tagtide.llm.arrays import GOLDEN_RATIO_64, mix64, offsets_to_segment_ids, to_lists
from tagtide.llm.batches import (
    TextBatch,
    make_translation_table,
    make_byte_mask,
    map_texts,
    iter_text_slices,
)
from tagtide.llm.tallies import count_slots
from tagtide.storage.scratch import Workspace

DIMENSIONS = 64
NEIGHBOURS = 9

# Hash slots per feature type, and the fraction of a vector's squared norm given to shapes.
_HASH_SLOTS = 512
_SHAPE_WEIGHT = 0.8
_BLOCK_ROWS = 256
_MAX_GRAM_TASKS = 16

_IS_TOKEN_BYTE = ~make_byte_mask(string.whitespace)
_LETTERS_AND_DIGITS = string.ascii_lowercase + string.ascii_uppercase + string.digits
_BYTE_CLASSES = make_translation_table(
    _LETTERS_AND_DIGITS.encode() + bytes(range(128, 256)),
    b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 128,
)


def term_counts(texts: TextBatch) -> Iterator[np.ndarray]:
    """Yield a matrix of hashed word and shape counts for each block of texts."""
    for start in range(0, len(texts), _BLOCK_ROWS):
        block = texts[start : min(start + _BLOCK_ROWS, len(texts))]
        hashes, words = block.word_hashes()
        shapes, rows = _extract_shape_features(block)
        yield np.hstack(
            [
                _count(hashes, offsets_to_segment_ids(words.offsets), len(block)),
                _count(shapes, rows, len(block)),
            ]
        )


def _extract_shape_features(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return three hashed shape features per token, and the row index of each feature."""
    starts, ends, offsets = texts.runs(_IS_TOKEN_BYTE)
    byte_classes = texts.classes(_BYTE_CLASSES)
    rows = offsets_to_segment_ids(offsets)
    has_previous = np.diff(rows, prepend=-1) == 0
    token_hashes = texts.hashes(starts, ends)
    is_repeat = has_previous & (token_hashes == np.roll(token_hashes, 1))
    matches_previous_two = is_repeat & np.roll(is_repeat, 1)
    first, middle, last = (
        byte_classes[idx].astype(np.int64)
        for idx in (starts, (starts + ends - 1) // 2, ends - 1)
    )
    lengths = np.minimum(ends - starts, 16)
    features = [
        (first << 8 | middle) << 8 | last,
        1 << 24 | lengths << 8 | last,
        2 << 24 | (np.roll(last, 1) * has_previous << 8 | first) << 8 | last,
    ]
    return mix64(
        (np.array(features) << 1 | matches_previous_two).ravel().view(np.uint64)
        + GOLDEN_RATIO_64
    ), np.tile(rows, 3)


def _count(hashes: np.ndarray, rows: np.ndarray, n_rows: int) -> np.ndarray:
    flat_idx = rows * _HASH_SLOTS + hashes.view(np.int64) % _HASH_SLOTS
    return np.bincount(flat_idx, minlength=n_rows * _HASH_SLOTS).reshape(
        n_rows, _HASH_SLOTS
    )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)


def _tf_idf(texts: TextBatch, idf: np.ndarray) -> Iterator[np.ndarray]:
    for counts in term_counts(texts):
        words, shapes = np.hsplit(np.sqrt(counts) * idf, 2)
        yield np.hstack(
            [
                _normalize_rows(words) * (1 - _SHAPE_WEIGHT) ** 0.5,
                _normalize_rows(shapes) * _SHAPE_WEIGHT**0.5,
            ]
        )


class LatentSpace:
    def __init__(self, idf: np.ndarray, axes: np.ndarray):
        self._idf, self._axes = idf, axes

    @classmethod
    def fit(cls, docs: DataFrame, examples: DataFrame, dimensions: int) -> LatentSpace:
        """Fit the axes as the top eigenvectors of the examples' Gram matrix, summed by partition."""

        def get_nonzero_slots(_: pa.RecordBatch, texts: TextBatch) -> np.ndarray:
            return np.concatenate(
                [np.nonzero(counts)[1] for counts in term_counts(texts)]
            )

        doc_freq = count_slots(
            corpus.select_texts(docs).select("text"), get_nonzero_slots, 2 * _HASH_SLOTS
        )
        idf = 1 + np.log((1 + docs.count()) / (1 + doc_freq))

        def compute_partial_gram(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            gram = np.zeros((2 * _HASH_SLOTS, 2 * _HASH_SLOTS))
            for _, texts in iter_text_slices(batches):
                for block in _tf_idf(texts, idf):
                    gram += block.T @ block
            yield pa.record_batch({"gram": [gram.astype(np.float32).tobytes()]})

        gram = np.zeros((2 * _HASH_SLOTS, 2 * _HASH_SLOTS))
        partial_grams = examples.coalesce(_MAX_GRAM_TASKS).mapInArrow(
            compute_partial_gram, "gram binary"
        )
        for row in partial_grams.collect():
            gram += np.frombuffer(row.gram, np.float32).reshape(gram.shape)
        eigenvalues, eigenvectors = np.linalg.eigh(gram)
        return cls(idf, (eigenvectors * (eigenvalues > 1e-4))[:, -dimensions:].copy())

    def vectors(self, texts: TextBatch) -> Iterator[np.ndarray]:
        """Yield L2-normalized embeddings for each block of texts."""
        for block in _tf_idf(texts, self._idf):
            yield _normalize_rows(block @ self._axes).astype(np.float32)


class QualityModel(NamedTuple):
    space: LatentSpace
    vectors: np.ndarray
    labels: np.ndarray


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = labelled.MAX_EXAMPLES,
    dimensions: int = DIMENSIONS,
) -> QualityModel:
    """Fit a model on at most ``max_examples`` documents with a ``label`` (1 = good) in ``labels``.

    The vectors broadcast for scoring take ``4 * max_examples * dimensions`` bytes (5 MB by default).
    """
    with Workspace(docs.sparkSession) as workspace:
        examples = labelled.sample_examples(docs, labels, max_examples, workspace)
        space = LatentSpace.fit(docs, examples, dimensions)

        def embed_batch(texts: TextBatch) -> dict[str, pa.Array]:
            flat_vectors = np.vstack(list(space.vectors(texts))).ravel()
            return {
                "vector": to_lists(flat_vectors, dimensions * np.arange(len(texts) + 1))
            }

        table = (
            map_texts(examples, embed_batch, "vector array<float>")
            .toArrow()
            .sort_by("doc_id")
        )
    vectors = (
        table["vector"].combine_chunks().flatten().to_numpy().reshape(-1, dimensions)
    )
    return QualityModel(space, vectors, table["label"].to_numpy())


def predict_knn(
    queries: np.ndarray, vectors: np.ndarray, labels: np.ndarray, n_neighbours: int
) -> np.ndarray:
    """Return the mean label of each query's neighbours, weighted by positive cosine similarity."""
    if len(labels) == 0:
        return np.full(len(queries), 0.5)
    similarities = queries @ vectors.T
    kth = max(len(labels) - n_neighbours, 0)
    min_similarity = np.maximum(np.partition(similarities, kth, axis=1)[:, kth], 1e-6)
    query_idx, neighbour_idx = np.divmod(
        np.flatnonzero(similarities >= min_similarity[:, None]), len(labels)
    )
    weights = similarities[query_idx, neighbour_idx]
    total_weight = np.bincount(query_idx, weights, len(queries))
    positive_weight = np.bincount(
        query_idx, weights * labels[neighbour_idx], len(queries)
    )
    return np.divide(
        positive_weight,
        total_weight,
        out=np.full(len(queries), labels.mean()),
        where=total_weight > 0,
    )


def score_quality(
    docs: DataFrame, model: QualityModel, n_neighbours: int = NEIGHBOURS
) -> DataFrame:
    """Return ``doc_id`` and a ``score`` in [0, 1] for every row, regardless of its id.

    Other columns are ignored.
    """
    space = model.space
    broadcast_examples = docs.sparkSession.sparkContext.broadcast(
        (model.vectors, model.labels)
    )

    def score_batch(texts: TextBatch) -> dict[str, np.ndarray]:
        scores = [
            predict_knn(block, *broadcast_examples.value, n_neighbours)
            for block in space.vectors(texts)
        ]
        return {"score": np.concatenate(scores)}

    return map_texts(corpus.select_texts(docs), score_batch, "score double")
