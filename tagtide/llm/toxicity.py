"""Toxicity scoring for deobfuscated text.

A few words can make a text toxic regardless of its length, so the model is a noisy-OR: each feature
has its own probability of making a text toxic, which is 0 for nearly all features. The terms of a
text are its deobfuscated words and their stems, and each term yields two features: presence and
recurrence. A clear insult counts whenever it is present, while a term with benign uses counts when
a text keeps repeating it. The deobfuscation language model is built from counts over the whole
corpus, and the probabilities are fitted on a bounded sample of labelled rows.

A score depends only on the text. Null or empty text scores the same as text with no matching
features. If there are no toxic training examples, every score is below 0.5.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    col,
    explode,
    expr,
    ln,
    row_number,
    try_divide,
    when,
    zeroifnull,
)

from tagtide.llm import corpus, labelled
from tagtide.llm.arrays import (
    GOLDEN_RATIO_64,
    from_lists,
    mix64,
    sliding_uint64,
    offsets_to_segment_ids,
    to_lists,
)
from tagtide.llm.batches import TextBatch, map_texts, make_text_udf
from tagtide.llm.deobfuscation import Deobfuscator
from tagtide.storage.scratch import Workspace

THRESHOLD = 0.5

# A feature's slot is a hash in the high bits and a rank in the low four bits. The rank increases
# from short stems to whole words, and from recurrence features to presence features.
_SLOT_BITS = 31
_N_RANKS = 16
_PRESENT = 8
# A term recurs if it occurs at least twice, and at least once per this many words.
_RECURRENCE_WORDS = 256
_STEM_BYTES = range(4, 9)
_FILTER_SIZE = 1 << 20
# Each distinct word is decoded once per slice, so larger slices avoid more repeated work.
_SLICE_BYTES = 2 << 20

# Examples that share this many of their smallest slots are near-duplicates and count once.
_SKETCH_SLOTS = 6
# G-statistic thresholds for a term's association with toxic texts. A candidate must pass on its
# occurrence count, and on the number of texts in which it is either present or recurring.
_MIN_SIGNIFICANCE = {"uses": 16.0, "present": 8.0, "recurring": 3.0}
# Discounts, in examples, subtracted from a feature's expected count. They keep a rare word from
# overfitting to a single toxic text that no other feature explains.
_PRESENCE_DISCOUNT = 1.0
_RECURRENCE_DISCOUNT = 0.25
_EM_ITERATIONS = 40
# Insults co-occur, so a few of them can absorb all the weight. A word in this many toxic examples
# and no clean ones gets this minimum probability, so three such words make a text toxic.
_UNAMBIGUOUS_MIN_EXAMPLES = 5
_UNAMBIGUOUS_PROBABILITY = 0.25


def extract_features(texts: TextBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return feature hash slots, their counts (0 for recurrence features) and per-text offsets.

    A word counts once per distinct preceding word, so duplicated lines do not inflate counts.
    """
    hashes, words = texts.word_hashes()
    row_ids = offsets_to_segment_ids(words.offsets)
    prev_hashes = np.roll(hashes, 1) * (np.diff(row_ids, prepend=-1) == 0)
    _, unique_idx = np.unique(
        mix64(prev_hashes + row_ids.view(np.uint64)) + hashes, return_index=True
    )
    unique_idx.sort()
    row_ids, hashes, starts = (
        row_ids[unique_idx],
        hashes[unique_idx],
        words.starts[unique_idx],
    )
    prefixes = sliding_uint64(texts.data)[starts]
    sizes = words.ends[unique_idx] - starts
    stems = [
        (
            row_ids[sizes >= size],
            mix64(prefixes[sizes >= size] << np.uint64(64 - 8 * size)),
        )
        for size in _STEM_BYTES
    ]
    terms = [
        row << _SLOT_BITS
        | hashed.view(np.int64) & (1 << _SLOT_BITS) - _N_RANKS
        | _PRESENT
        | rank
        for rank, (row, hashed) in enumerate([*stems, (row_ids, hashes)])
    ]
    slots, counts = np.unique(np.concatenate(terms), return_counts=True)
    n_words = np.bincount(row_ids)[slots >> _SLOT_BITS]
    recurring = np.flatnonzero((counts > 1) & (counts * _RECURRENCE_WORDS >= n_words))
    slots = np.insert(slots, recurring, slots[recurring] - _PRESENT)
    counts = np.insert(counts, recurring, 0)
    offsets = np.searchsorted(slots >> _SLOT_BITS, np.arange(len(texts) + 1))
    return (
        (slots % (1 << _SLOT_BITS)).astype(np.int32),
        counts.astype(np.int32),
        offsets,
    )


class ToxicityModel(NamedTuple):
    """Noisy-OR model with sorted feature slots (``cues``) and their probabilities (``chances``).

    ``leak`` is the probability that a text with no matching features is toxic.
    """

    restorer: Deobfuscator
    cues: np.ndarray
    chances: np.ndarray
    leak: float

    def scores(self, texts: TextBatch) -> pa.DoubleArray:
        slots, _, offsets = extract_features(self.restorer.restore(texts))
        feature_ids, offsets = _match_features(self.cues, slots, offsets)
        return pa.array(
            _noisy_or(
                self.chances[feature_ids],
                offsets_to_segment_ids(offsets),
                len(texts),
                self.leak,
            )
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = labelled.MAX_EXAMPLES
) -> ToxicityModel:
    """Fit a model on up to ``max_examples`` documents with a ``label`` (1: toxic) in ``labels``."""
    deobfuscator = Deobfuscator.fit(docs)

    def featurize(texts: TextBatch) -> dict[str, pa.Array]:
        slots, counts, offsets = extract_features(deobfuscator.restore(texts))
        return {"slots": to_lists(slots, offsets), "uses": to_lists(counts, offsets)}

    with Workspace(docs.sparkSession) as workspace:
        featurized = map_texts(
            labelled.sample_examples(docs, labels, max_examples, workspace),
            featurize,
            "slots array<int>, uses array<int>",
            _SLICE_BYTES,
        )
        dedup_window = Window.partitionBy(
            "label", F.slice("slots", 1, _SKETCH_SLOTS)
        ).orderBy("doc_id")
        examples = workspace.store(
            featurized.withColumn("copy", row_number().over(dedup_window)).filter(
                "copy = 1"
            )
        )
        features = _select_features(examples, workspace)

        @arrow_udf("array<int>")
        def to_feature_ids(slots: pa.Array) -> pa.Array:
            return to_lists(*_match_features(features, *from_lists(slots)))

        table = examples.select(
            "doc_id", "label", to_feature_ids("slots").alias("cues")
        ).toArrow()
    table = table.sort_by("doc_id")
    feature_ids, offsets = from_lists(table["cues"].combine_chunks())
    row_ids, feature_ids = _keep_most_specific(
        offsets_to_segment_ids(offsets), feature_ids, features % _N_RANKS
    )
    discounts = np.where(features & _PRESENT, _PRESENCE_DISCOUNT, _RECURRENCE_DISCOUNT)
    is_toxic = table["label"].to_numpy()
    probs, leak = _fit_probabilities(row_ids, feature_ids, is_toxic, discounts)
    probs = np.maximum(
        probs,
        _UNAMBIGUOUS_PROBABILITY
        * _unambiguous_word_mask(features, feature_ids, is_toxic[row_ids]),
    )
    return ToxicityModel(deobfuscator, features[probs > 0], probs[probs > 0], leak)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 for every row, regardless of its id.

    Other columns are ignored.
    """
    texts = corpus.select_texts(docs)
    return map_texts(
        texts,
        lambda batch: {"score": model.scores(batch)},
        "score double",
        _SLICE_BYTES,
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return docs.filter(
        make_text_udf(model.scores, "double", _SLICE_BYTES)(corpus.sanitized_text())
        < threshold
    )


def _select_features(examples: DataFrame, workspace: Workspace) -> np.ndarray:
    """Return the sorted slots that are significantly overrepresented in toxic texts.

    Uses a G-test against the toxic texts' share of all features.
    """
    measures = {
        "uses": "uses",
        "present": "int(uses > 0)",
        "recurring": "int(uses = 0)",
    }
    term_stats = workspace.store(
        examples.selectExpr("label", "inline(arrays_zip(slots, uses))")
        .groupBy(expr(f"slots | {_PRESENT}").alias("slot"))
        .agg(
            *(expr(f"sum({sql}) AS {name}") for name, sql in measures.items()),
            *(
                expr(f"sum(label * {sql}) AS toxic_{name}")
                for name, sql in measures.items()
            ),
        )
    )
    base_rates = term_stats.selectExpr(
        *(f"try_divide(sum(toxic_{name}), sum({name})) AS {name}" for name in measures)
    ).first()

    def is_overrepresented(name: str) -> Column:
        n_toxic = col(f"toxic_{name}")
        n = col(name)
        base_rate = min(base_rates[name] or 0.5, 0.5)
        g_statistic = 2 * sum(
            zeroifnull(observed * ln(try_divide(observed, n * expected_rate)))
            for observed, expected_rate in (
                (n_toxic, base_rate),
                (n - n_toxic, 1 - base_rate),
            )
        )
        return (n_toxic > n * base_rate) & (g_statistic > _MIN_SIGNIFICANCE[name])

    slots = array(
        when(is_overrepresented("present"), col("slot")),
        when(is_overrepresented("recurring"), col("slot") - _PRESENT),
    )
    features = term_stats.filter(is_overrepresented("uses")).select(
        explode(array_compact(slots))
    )
    return np.sort(features.toArrow()[0].to_numpy())


def _match_features(
    features: np.ndarray, slots: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the features found in each sequence of slots, and their offsets."""
    prefilter = np.zeros(_FILTER_SIZE, dtype=bool)
    prefilter[features & _FILTER_SIZE - 1] = True
    hits = np.flatnonzero(prefilter[slots & _FILTER_SIZE - 1])
    hits = hits[np.isin(slots[hits], features)]
    return np.searchsorted(features, slots[hits]).astype(np.int32), np.searchsorted(
        hits, offsets
    )


def _keep_most_specific(
    row_ids: np.ndarray, feature_ids: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the highest-ranked features among those that occur in exactly the same rows.

    This stops the model from learning the stem 'lose' from the word 'loser'.
    """
    row_set_hashes = np.zeros(len(ranks), np.uint64)
    np.add.at(
        row_set_hashes, feature_ids, mix64(row_ids.astype(np.uint64) + GOLDEN_RATIO_64)
    )
    _, group_ids = np.unique(row_set_hashes, return_inverse=True)
    max_ranks = np.zeros_like(ranks)
    np.maximum.at(max_ranks, group_ids, ranks)
    keep_mask = (ranks == max_ranks[group_ids])[feature_ids]
    return row_ids[keep_mask], feature_ids[keep_mask]


def _unambiguous_word_mask(
    features: np.ndarray, feature_ids: np.ndarray, is_toxic: np.ndarray
) -> np.ndarray:
    """Return a mask of the whole-word features found in enough toxic rows and no clean rows."""
    n_clean, n_toxic = (
        np.bincount(feature_ids, is_toxic == label, len(features)) for label in (0, 1)
    )
    is_word = features % _N_RANKS == _PRESENT + len(_STEM_BYTES)
    return is_word & (n_clean == 0) & (n_toxic >= _UNAMBIGUOUS_MIN_EXAMPLES)


def _noisy_or(
    probs: np.ndarray, row_ids: np.ndarray, n_rows: int, leak: float
) -> np.ndarray:
    return 1 - (1 - leak) * np.exp(np.bincount(row_ids, np.log1p(-probs), n_rows))


def _fit_probabilities(
    row_ids: np.ndarray,
    feature_ids: np.ndarray,
    labels: np.ndarray,
    discounts: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Fit the feature and leak probabilities by expectation maximisation on (row, feature) pairs.

    Each feature starts from its fraction of toxic rows. Features that only co-occur with predictive
    ones lose weight to them, and the discount removes the remainder. The discount ramps up over the
    first half of the iterations, while the weight is still spread across many features.
    """
    n_features = len(discounts)
    n_rows = np.maximum(np.bincount(feature_ids, minlength=n_features), 1)
    probs = np.bincount(feature_ids, labels[row_ids], n_features) / (n_rows + 1)
    leak = 0.01
    for step in range(1, _EM_ITERATIONS + 1):
        row_weights = labels / _noisy_or(probs[feature_ids], row_ids, len(labels), leak)
        expected_counts = probs * np.bincount(
            feature_ids, row_weights[row_ids], n_features
        )
        probs = (
            np.maximum(
                expected_counts - discounts * min(2 * step / _EM_ITERATIONS, 1), 0
            )
            / n_rows
        )
        leak = (leak * row_weights.sum() + 0.1) / (len(labels) + 1)
    return probs, float(leak)
