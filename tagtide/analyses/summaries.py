"""Select the most representative post for each hashtag and daily batch."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    explode,
    expr,
    monotonically_increasing_id,
)

from tagtide.operators import tokens
from tagtide.operators.counts import count_by, sum_by
from tagtide.operators.list_lookup import (
    RARE_MATCHES_COLUMN,
    build_list_array,
    look_up_elements,
)
from tagtide.operators.lookup import Lookup
from tagtide.operators.ranking import get_shuffle_partitions
from tagtide.operators.stop_list import StopList
from tagtide.storage.scratch import Workspace, materialize_to_parquet

_GROUP = ["batch", "hashtag"]
# Scores within this rounding tolerance are tied. Ties go to the first text in code-point order.
_TIE = 1e-9
# Approximate number of words per group shard and per task, respectively.
_SHARE_WORDS = 500_000
_TASK_WORDS = 2_000_000


def find_representative_posts(posts: DataFrame, stop: StopList) -> DataFrame:
    """Return the distinct text closest to the TF-IDF centroid of each batch and hashtag.

    Cosine similarity to the group's vector sum is proportional to the mean similarity to its texts,
    so no pairwise comparison is needed. The dot products also add up to the sum's squared norm.
    """
    batches_agg = expr("collect_set(batch) AS batches")
    distinct_texts = posts.filter("text IS NOT NULL").groupBy("text").agg(batches_agg)
    tokenized = tokens.extract_hashtags(
        tokens.extract_words(distinct_texts, stop), stop
    )
    with_ids = tokenized.filter("size(words) > 0").withColumns(
        {
            "hashtags": array_distinct("hashtags"),
            "text_id": monotonically_increasing_id(),
        }
    )
    with Workspace(posts.sparkSession) as workspace:
        texts, metrics = workspace.store_measured(with_ids, n="count(1)")
        dot_products = workspace.store(
            _compute_dot_products(
                workspace.store(_build_tfidf_vectors(texts, metrics["n"], workspace)),
                metrics["n"],
            )
        )
        group_stats = dot_products.groupBy(_GROUP).agg(
            expr("count(1) AS n_texts"),
            expr("max(product) AS best"),
            expr("sqrt(sum(product)) AS norm"),
        )
        return materialize_to_parquet(
            dot_products.join(workspace.store(group_stats), _GROUP)
            .filter(f"(best - product) / norm <= {_TIE}")
            .join(texts.filter("size(hashtags) > 0"), "text_id")
            .groupBy(*_GROUP, "n_texts")
            .agg(expr("min(text) AS text"), expr("max(best / norm) AS score"))
        )


def _build_tfidf_vectors(
    texts: DataFrame, n_texts: int, workspace: Workspace
) -> DataFrame:
    """Return the tagged texts with ``holders``, the document frequency of each of their ``words``
    across all texts, and ``length``, the L2 norm of their TF-IDF vector."""
    doc_frequencies = count_by(
        texts.selectExpr("explode(array_distinct(words)) AS key"), "key", name="value"
    )
    tagged_texts = texts.filter("size(hashtags) > 0").drop("text")
    lookup_rows, match_batch = look_up_elements(
        tagged_texts, "text_id", "words", doc_frequencies, "8", workspace
    )

    def add_tfidf_columns(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matches = match_batch(batch)
            doc_counts = matches.values.to_numpy()
            row_word_keys = matches.rows * len(doc_counts) + matches.places
            unique_keys, term_counts = np.unique(row_word_keys, return_counts=True)
            row_indices, word_indices = np.divmod(unique_keys, len(doc_counts))
            tfidf = term_counts * np.log1p(n_texts / doc_counts[word_indices])
            yield (
                batch.drop_columns(RARE_MATCHES_COLUMN)
                .append_column(
                    "holders",
                    build_list_array(
                        matches.rows, doc_counts[matches.places], len(batch)
                    ),
                )
                .append_column(
                    "length", pa.array(np.sqrt(np.bincount(row_indices, tfidf * tfidf)))
                )
            )

    passthrough_fields = [
        f"{name} {dtype}"
        for name, dtype in lookup_rows.drop(RARE_MATCHES_COLUMN).dtypes
    ]
    return lookup_rows.mapInArrow(
        add_tfidf_columns,
        ", ".join([*passthrough_fields, "holders array<long>, length double"]),
    )


def _compute_dot_products(vectors: DataFrame, n_texts: int) -> DataFrame:
    """Compute the dot ``product`` of each unit vector with its group's sum, per group and ``text_id``.

    Each vector is shuffled to a shard of its group and exploded only after the shuffle. Shards of
    a large group exchange partial sums through rows with a null ``text_id``.
    """
    group_vectors = vectors.withColumn("batch", explode("batches")).withColumn(
        "hashtag", explode("hashtags")
    )
    n_shards = expr(f"ceil(sum(size(holders)) / {_SHARE_WORDS}) AS n_shares")
    large_groups = Lookup(
        group_vectors.groupBy(_GROUP).agg(n_shards).filter("n_shares > 1"), *_GROUP
    )
    sharded = large_groups.join(group_vectors, "left").selectExpr(
        *_GROUP,
        "nvl(pmod(xxhash64(text_id), n_shares), 0) AS share",
        *("n_shares", "text_id", "words", "holders", "length"),
    )
    shard_keys = [*_GROUP, "share"]
    weights_sql = f"transform(holders, n -> log1p({n_texts:d} / n) / length)"

    def explode_vectors(df: DataFrame, values_sql: str) -> DataFrame:
        inline_sql = f"inline(arrays_zip(words, {values_sql})) AS (word, weight)"
        return df.selectExpr(*shard_keys, "text_id", inline_sql)

    partial_sums = sum_by(
        explode_vectors(sharded.filter("n_shares > 1"), weights_sql),
        *shard_keys,
        "word",
        of="weight",
    )
    other_shard_sums = (
        partial_sums.selectExpr(
            "*", "sum(n) OVER (PARTITION BY batch, hashtag, word) - n AS rest"
        )
        .filter("rest > 0")
        .selectExpr(*shard_keys, "array(word) AS words", "array(rest) AS rests")
    )
    n_words = group_vectors.selectExpr("nvl(sum(size(holders)), 0)").first()[0]
    n_partitions = max(get_shuffle_partitions(vectors), n_words // _TASK_WORDS)
    repartitioned = sharded.unionByName(
        other_shard_sums, allowMissingColumns=True
    ).repartition(n_partitions, *shard_keys)
    with_totals = explode_vectors(
        repartitioned, f"nvl(rests, {weights_sql})"
    ).selectExpr(
        "*", "sum(weight) OVER (PARTITION BY word, hashtag, batch, share) AS total"
    )
    text_weights = with_totals.filter("text_id IS NOT NULL")
    return sum_by(
        text_weights, *shard_keys, "text_id", of="weight * total", name="product"
    ).drop("share")
