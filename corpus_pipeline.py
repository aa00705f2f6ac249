"""Pipeline that filters, deduplicates and tokenizes raw documents for training.

Removes toxic documents, then exact and near duplicates, then documents contaminated with benchmark
text, and tokenizes the rest. Each stage writes its output to Parquet for the next stage to read, so
losing an executor only requires recomputing part of one stage.

The filtering stages return retained rows unchanged, with all columns. Null text is treated as
empty, non-null ids take precedence over null ids, duplicate rows are reduced to one, and empty
input produces empty output.

    python corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tagtide import build_session
from tagtide.llm import bpe, decontamination, exact_dedup, near_dedup, toxicity
from tagtide.llm.pretokens import resolve_tokenizer_path
from tagtide.llm.queries import BPE_DIGESTS, MULTILINGUAL_RANKS, load_training_labels
from tagtide.llm.tables import read_table
from tagtide.storage.scratch import Workspace, materialize_to_parquet


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the documents and labels in ``sf_dir``."""
    labels = load_training_labels(spark, sf_dir, "toxic")
    model = toxicity.fit_toxicity(read_table(spark, sf_dir), labels)
    return toxicity.drop_toxic(docs, model)


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the smallest id in each group."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return near_dedup.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark passages make up at least 5% of the content."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's packed token ids, with digests of the ids and the decoded text."""
    vocabulary = bpe.Vocabulary(resolve_tokenizer_path(MULTILINGUAL_RANKS))
    return bpe.round_trip(docs, vocabulary).selectExpr(
        "doc_id", *BPE_DIGESTS, "packed_ids"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a directory with ``documents``, ``labels`` and ``benchmark`` tables."""
    *filter_stages, (_, final_stage) = STAGES
    docs, checkpoint = read_table(spark, sf_dir), None
    with Workspace(spark) as workspace:
        for _, stage in filter_stages:
            docs = checkpoint = workspace.store(
                stage(spark, docs, sf_dir), replacing=checkpoint
            )
        return materialize_to_parquet(final_stage(spark, docs, sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(
        description="From raw documents to training tokens."
    )
    parser.add_argument(
        "tables", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="new folder for the result")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
