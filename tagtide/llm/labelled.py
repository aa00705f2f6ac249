"""Bounded sampling of labelled texts for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, expr, pmod, xxhash64

from tagtide.llm import corpus
from tagtide.storage.scratch import Workspace

MAX_EXAMPLES = 20_000


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``.

    Null ids belong to no fold.
    """
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def sample_examples(
    docs: DataFrame, labels: DataFrame, limit: int, workspace: Workspace
) -> DataFrame:
    """Sample up to ``limit`` documents by id hash, returning ``doc_id``, ``text`` and ``label``.

    ``labels`` must have ``doc_id`` and ``label`` columns. Rows with a null id or a label other than
    0 or 1 are ignored. Conflicting labels are resolved by majority vote, with ties going to 1. If
    several texts share an id, the lexicographically greatest is used.
    """
    majority_labels = workspace.store(
        labels.selectExpr("bigint(doc_id) AS doc_id", "int(label) AS label")
        .filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(expr("int(avg(label) >= 0.5) AS label"))
        .join(corpus.select_texts(docs), "doc_id", "semi")
    )
    # Prefilter so that the number of rows reaching the final sort stays close to the limit.
    sample_key = pmod(xxhash64("doc_id"), 1 << 52) / (1 << 52)
    candidates = majority_labels.filter(
        sample_key * majority_labels.count() < 2 * limit + 100
    )
    sampled_labels = candidates.orderBy(sample_key, "doc_id").limit(limit)
    examples = corpus.select_texts(docs).join(
        broadcast(workspace.store(sampled_labels)), "doc_id"
    )
    return workspace.store(
        examples.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    )
