"""Exact deduplication that avoids skew by keeping heavily duplicated texts out of the shuffle.

Texts are duplicates if they match after collapsing each run of ASCII whitespace to one space. A
Misra-Gries summary finds candidate heavy-hitter digests, and an exact count verifies them and picks
the id to keep for each. These groups are broadcast so that their rows are resolved map-side. The
remaining rows are shuffled by digest, and none of those digests exceeds ``1 / counters`` of all
rows.

A null text matches an empty string, but not a whitespace-only one. Null ids rank last when choosing
the row to keep.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, explode, regexp_replace, sha2

from tagtide.llm import corpus
from tagtide.storage.scratch import Workspace, materialize_to_parquet

NUM_COUNTERS = 4096

# Cap the number of per-partition summaries, because a single task merges them.
_NUM_SUMMARIES = 1024

EXACT_GROUPS_SQL = r"""
WITH digests AS (
    SELECT doc_id,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id IS NOT DISTINCT FROM min(doc_id) OVER equal AS kept, text_sha256
FROM digests
WINDOW equal AS (PARTITION BY text_sha256)
"""


def hash_normalized_text(text: Column) -> Column:
    """Return the SHA-256 of the whitespace-normalized text. The regex skips single spaces."""
    return sha2(regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "), 256)


def find_heavy_hitter_groups(
    digests: DataFrame, counters: int = NUM_COUNTERS
) -> DataFrame:
    """Return the duplicate groups that each hold more than ``1 / counters`` of all rows.

    There are fewer than ``counters`` such groups. ``counters`` must be at most 10,000. Spark's
    ``freqItems`` implements the mergeable Misra-Gries summary.
    """
    summary = (
        digests.select("text_sha256")
        .coalesce(_NUM_SUMMARIES)
        .freqItems(["text_sha256"], 1 / counters)
    )
    candidates = summary.select(explode("text_sha256_freqItems").alias("text_sha256"))
    candidate_groups = _group_by_digest(
        digests.join(broadcast(candidates), "text_sha256", "semi")
    )
    return materialize_to_parquet(
        candidate_groups.filter(col("group_size") > max(1, digests.count() // counters))
    )


def find_exact_duplicate_groups(
    docs: DataFrame, counters: int = NUM_COUNTERS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    ``keep_id`` is the smallest id in the duplicate group and ``group_size`` is its row count. All
    rows whose id equals ``keep_id`` are marked as kept. Other input columns are ignored.
    """
    digests = materialize_to_parquet(_compute_digests(docs))
    heavy_hitters = broadcast(find_heavy_hitter_groups(digests, counters))
    infrequent_digests = digests.join(heavy_hitters, "text_sha256", "anti")
    duplicate_groups = materialize_to_parquet(
        _group_by_digest(infrequent_digests).filter("group_size > 1")
    )
    return (
        digests.join(heavy_hitters, "text_sha256")
        .unionByName(infrequent_digests.join(duplicate_groups, "text_sha256", "left"))
        .selectExpr(
            "doc_id",
            "coalesce(keep_id, doc_id) AS keep_id",
            "coalesce(group_size, 1) AS group_size",
            "isnull(group_size) OR doc_id <=> keep_id AS kept",
            "text_sha256",
        )
    )


def drop_exact_duplicates(docs: DataFrame, counters: int = NUM_COUNTERS) -> DataFrame:
    """Return exactly one unmodified row per duplicate group, even if entire rows are identical."""
    with Workspace(docs.sparkSession) as workspace:
        heavy_hitters = find_heavy_hitter_groups(
            workspace.store(_compute_digests(docs)), counters
        )
    candidates = (
        corpus.with_doc_key(docs)
        .select(
            "row",
            *corpus.KEY_COLUMNS,
            "doc_id",
            hash_normalized_text(col("text")).alias("text_sha256")
        )
        .join(broadcast(heavy_hitters), "text_sha256", "left")
        .filter("isnull(group_size) OR doc_id <=> keep_id")
    )
    return corpus.restore_input_rows(
        corpus.keep_first_per_group(candidates, "text_sha256")
    )


def _compute_digests(docs: DataFrame) -> DataFrame:
    return corpus.select_texts(docs).select(
        "doc_id", hash_normalized_text(col("text")).alias("text_sha256")
    )


def _group_by_digest(digests: DataFrame) -> DataFrame:
    return digests.groupBy("text_sha256").agg(
        F.min("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
