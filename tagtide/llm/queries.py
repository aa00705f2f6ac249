"""Queries that run each operator on a folder of tables and summarize the result per document."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tagtide.llm import (
    bpe,
    decontamination,
    exact_dedup,
    licenses,
    line_dedup,
    near_dedup,
    quality,
    suffix_dedup,
    token_files,
    toxicity,
)
from tagtide.llm.labelled import in_fold
from tagtide.llm.pretokens import resolve_tokenizer_path
from tagtide.llm.tables import read_table
from tagtide.storage.scratch import new_scratch_path

TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
BPE_DIGESTS = (
    "octet_length(packed_ids) DIV 4 AS n_tokens",
    "sha2(packed_ids, 256) AS ids_sha256",
    "sha2(decoded, 256) AS decoded_sha256",
)

# Label name -> (number of folds, index of the fold held out from training).
HOLDOUT_FOLDS = {"toxic": (5, 0), "quality": (3, 1)}


def load_training_labels(spark: SparkSession, folder: str, label_col: str) -> DataFrame:
    """Load ``doc_id`` and ``label_col`` (aliased to ``label``), excluding the holdout fold."""
    labels = read_table(spark, folder, "labels").filter(
        ~in_fold(*HOLDOUT_FOLDS[label_col])
    )
    return labels.select("doc_id", col(label_col).alias("label"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of earlier lines in the corpus."""
    return line_dedup.remove_repeated_lines(read_table(spark, folder)).selectExpr(
        "doc_id",
        "n_lines",
        "bigint(size(removed_lines)) AS n_removed",
        "removed_lines",
        "text",
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents with identical text and identify the one to keep in each group."""
    return exact_dedup.find_exact_duplicate_groups(read_table(spark, folder))


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip compressed token files and return each document's offset, count and checksum."""
    output_path = new_scratch_path(spark, "tokens").path
    token_files.write_token_files(
        read_table(spark, folder),
        output_path,
        resolve_tokenizer_path(TOKENIZER),
        END_ID,
    )
    return token_files.read_token_files(spark, output_path).selectExpr(
        "doc_id",
        "start",
        "octet_length(packed_ids) DIV 4 AS n_tokens",
        "crc32(packed_ids) AS ids_crc32",
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document's word overlap with benchmark passages and the items it matches."""
    contamination = decontamination.measure_contamination(
        read_table(spark, folder), read_table(spark, folder, "benchmark")
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "contaminated",
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    vocabulary = bpe.Vocabulary(resolve_tokenizer_path(MULTILINGUAL_RANKS))
    return bpe.round_trip(read_table(spark, folder), vocabulary).selectExpr(
        "doc_id", *BPE_DIGESTS
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train the toxicity model and score each document."""
    docs = read_table(spark, folder)
    model = toxicity.fit_toxicity(docs, load_training_labels(spark, folder, "toxic"))
    return _select_predictions(toxicity.score_toxicity(docs, model), "toxic")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate class and whether the document is retained."""
    return near_dedup.near_duplicate_classes(read_table(spark, folder))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train the quality model and score each document."""
    docs = read_table(spark, folder)
    model = quality.fit_quality(docs, load_training_labels(spark, folder, "quality"))
    return _select_predictions(quality.score_quality(docs, model), "quality")


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate passages and return per-document removal counts and the remaining text's digest."""
    return suffix_dedup.remove_repeats(read_table(spark, folder)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document's license phrase matches and the labels of all detected notices."""
    return licenses.scan_licenses(read_table(spark, folder)).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(places)) AS n_base",
        "array_min(places.word) AS first_word",
        "array_max(places.word) AS last_word",
        "array_join(sort_array(array_distinct(places.label)), ',') AS base_labels",
        "array_join(sort_array(array_union(places.label, spans.label)), ',') AS labels",
        "score",
        "spans",
    )


def _select_predictions(scores: DataFrame, label_col: str) -> DataFrame:
    predicted = (col("score") >= 0.5).cast("int")
    is_holdout = in_fold(*HOLDOUT_FOLDS[label_col])
    return scores.select(
        "doc_id", is_holdout.alias("held_out"), "score", predicted.alias("predicted")
    )
