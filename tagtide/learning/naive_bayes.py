"""Multinomial naive Bayes backed by a DataFrame, supporting any number of words and labels.

With smoothing ``alpha``, a label's score for a text of ``m`` in-vocabulary words is

    ln(n_texts) - m * ln(n_words / alpha + vocabulary size) + sum of ln(1 + count / alpha)

where ``n_texts`` and ``n_words`` are the label's training totals, and the sum runs over the text's
words that occur with the label in training. Only those (word, label) pairs are stored and looked
up. Among labels that share no word with a text, the best depends only on ``m``.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, col, expr, lit

from tagtide.functions.sparse import argmax_per_row, sum_sparse_weights
from tagtide.operators.counts import count_by
from tagtide.operators.list_lookup import (
    RARE_MATCHES_COLUMN,
    Matches,
    look_up_elements,
    get_parent_indices,
)
from tagtide.operators.lookup import Lookup
from tagtide.operators.ranking import number_rows
from tagtide.storage.scratch import Workspace, materialize_to_parquet


class NaiveBayes:
    def __init__(self, examples: DataFrame):
        """Train on ``examples``, a materialized DataFrame of ``label`` and ``words``."""
        label_stats = examples.groupBy("label").agg(
            expr("count(1) AS n_texts"), expr("sum(size(words)) AS n_words")
        )
        self._labels = Lookup(number_rows(label_stats, [asc("label")], "code"), "label")
        tokens = self._labels.join(examples).selectExpr("code", "explode(words) AS key")
        counts = expr("collect_list(struct(int(code) AS code, n)) AS value")
        self._words = (
            count_by(tokens, "key", "code")
            .repartition("key")
            .groupBy("key")
            .agg(counts)
        )

    def predict(
        self, texts: DataFrame, smoothings: Sequence[float], words: Column | None = None
    ) -> DataFrame:
        """Add a ``predicted_<i>`` column for each smoothing value.

        ``texts`` must be materialized, with a unique ``text_id`` and a ``words`` column.
        Alternatively, pass ``words`` as an expression to compute it on the fly without storing it.
        All input columns except ``words`` are preserved.

        Out-of-vocabulary words are ignored, ties go to the smaller label, and an empty training
        set gives null predictions. Each text is scored within one task, so no (text, label) pairs
        are shuffled or stored.
        """
        words = col("words") if words is None else words
        label_lookup = self._labels.keyed_by("code")
        with Workspace(texts.sparkSession) as workspace:
            scored = self._best_codes(texts, words, smoothings, workspace)
            for i in range(len(smoothings)):
                joined = label_lookup.join(
                    scored, "left", code=f"code_{i}", label=f"predicted_{i}"
                )
                scored = joined.drop(f"code_{i}", "n_texts", "n_words")
            return materialize_to_parquet(scored)

    def _best_codes(
        self,
        texts: DataFrame,
        words: Column,
        smoothings: Sequence[float],
        workspace: Workspace,
    ) -> DataFrame:
        model, metrics = workspace.store_measured(
            self._words, vocabulary="greatest(count(1), 1)"
        )
        df, match = look_up_elements(
            texts.withColumn("words", words),
            "text_id",
            "words",
            model,
            "12L * size(value)",
            workspace,
        )
        stats = (
            self._labels.table.select("code", "n_texts", "n_words")
            .toArrow()
            .sort_by("code")
        )
        stats_bc = texts.sparkSession.sparkContext.broadcast(stats)
        fallback_codes = np.array(
            [row.code for row in self._fallbacks().collect()], np.int64
        )
        code_cols = [f"code_{i}" for i in range(len(smoothings))]

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                predictions = _predict_label_codes(
                    match(batch),
                    len(batch),
                    stats_bc.value,
                    fallback_codes,
                    smoothings,
                    **metrics,
                )
                scored = batch.drop_columns(["words", RARE_MATCHES_COLUMN])
                for name, codes in zip(code_cols, predictions):
                    scored = scored.append_column(
                        name, pa.array(codes, mask=codes == 0)
                    )
                yield scored

        passthrough = df.drop("words", RARE_MATCHES_COLUMN)
        schema = passthrough.withColumns(
            dict.fromkeys(code_cols, lit(None).cast("long"))
        ).schema
        return df.withColumn("words", words).mapInArrow(score_batches, schema)

    def _fallbacks(self) -> DataFrame:
        """Return the codes of labels that can score highest without sharing a word with the text.

        These form a Pareto frontier: no other label has at least as many texts and fewer words.
        Their text counts are distinct, so N examples yield fewer than sqrt(2N) such labels.
        """
        fewest_words = expr("min(struct(n_words, code)) AS leanest")
        window = "OVER (ORDER BY n_texts DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        return (
            self._labels.table.groupBy("n_texts")
            .agg(fewest_words)
            .selectExpr(
                "n_texts", "leanest.*", f"min(leanest.n_words) {window} AS rival_words"
            )
            .filter("rival_words IS NULL OR n_words < rival_words")
            .select("code")
        )


def _predict_label_codes(
    known: Matches,
    n_rows: int,
    label_stats: pa.Table,
    fallback_codes: np.ndarray,
    smoothings: Sequence[float],
    vocabulary: int,
) -> np.ndarray:
    """Return the best label code per smoothing and text. Codes start at 1; 0 means no label."""
    seen_codes, seen_counts = (
        field.to_numpy() for field in known.values.flatten().flatten()
    )
    # Append a sentinel word to each text, with count 0 for every fallback label, so that those
    # labels are always scored.
    sentinel_index = len(known.values)
    row_indices = np.arange(n_rows)
    row_ends = np.searchsorted(known.rows, row_indices, "right")
    counts = np.append(seen_counts, np.zeros_like(fallback_codes))
    chunks = sum_sparse_weights(
        np.insert(known.rows, row_ends, row_indices),
        np.insert(known.places, row_ends, sentinel_index),
        np.append(
            get_parent_indices(known.values),
            np.full_like(fallback_codes, sentinel_index),
        ),
        np.append(seen_codes, fallback_codes) - 1,
        [np.log(1 + counts / alpha) for alpha in smoothings],
    )
    codes, n_texts, n_words = (column.to_numpy() for column in label_stats.columns)
    log_priors = np.log(n_texts) - codes * (1e-7 / (len(codes) + 1))
    log_norms = [np.log(n_words / alpha + vocabulary) for alpha in smoothings]
    n_known = np.bincount(known.rows, minlength=n_rows)
    predictions = np.zeros((len(smoothings), n_rows), np.int64)
    for rows, cols, weights in chunks:
        for predicted, log_norm, weight in zip(predictions, log_norms, weights):
            best = argmax_per_row(
                rows, log_priors[cols] - n_known[rows] * log_norm[cols] + weight
            )
            predicted[rows[best]] = codes[cols[best]]
    return predictions


def choose_smoothing(
    examples: DataFrame, candidates: Sequence[float], folds: int = 5
) -> float:
    """Return the best candidate that significantly beats add-one on a holdout set, or else 1.0."""
    is_holdout = f"pmod(xxhash64(words), {folds:d}) = 0"
    model = NaiveBayes(examples.filter(f"NOT {is_holdout}"))
    predictions = model.predict(examples.filter(is_holdout), [1.0, *candidates])
    gain_exprs = [
        f"int(predicted_{i} <=> label) - int(predicted_0 <=> label)"
        for i in range(1, len(candidates) + 1)
    ]
    metrics = predictions.selectExpr(
        *(f"struct(nvl(sum({gain}), 0), count_if({gain} != 0))" for gain in gain_exprs)
    )
    significant = [
        (gain, alpha)
        for alpha, (gain, n_discordant) in zip(candidates, metrics.first())
        if gain > 3 * math.sqrt(n_discordant)
    ]
    return max(significant, default=(0, 1.0))[1]
