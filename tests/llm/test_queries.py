"""Test the predefined queries and the corpus pipeline against directories of Parquet tables."""

import hashlib
import shutil
from functools import cache

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr, when

import corpus_pipeline
from tagtide.llm import decontamination, exact_dedup, near_dedup, queries
from tagtide.llm.labelled import in_fold
from tagtide.llm.tables import read_table
from tests.llm.corpora import to_multiset, make_documents_df, make_edge_case_rows

TABLES = ("documents", "labels", "benchmark")
CLASSIFIERS = {"toxic": queries.toxicity_scores, "quality": queries.quality_scores}


@pytest.fixture(scope="module")
def folder(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.exact_duplicates, exact_dedup.EXACT_GROUPS_SQL),
        (queries.benchmark_contamination, decontamination.CONTAMINATION_SQL),
    ],
    ids=["exact_duplicates", "benchmark_contamination"],
)
def test_query_matches_reference_sql(spark, folder, query, sql):
    with duckdb.connect() as conn:
        for name in TABLES:
            conn.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        assert to_multiset(query(spark, folder)) == to_multiset(
            conn.sql(sql).fetchall()
        )


@pytest.mark.parametrize(
    "query",
    [
        queries.deduplicated_lines,
        queries.exact_duplicates,
        queries.token_file_round_trip,
        queries.benchmark_contamination,
        queries.bpe_round_trip,
        queries.toxicity_scores,
        queries.near_duplicates,
        queries.quality_scores,
        queries.deduplicated_passages,
        queries.license_findings,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_return_no_rows(spark, folder, tmp_path, query):
    for name in TABLES:
        pq.write_table(
            pq.read_table(f"{folder}/{name}.parquet")[:0], tmp_path / f"{name}.parquet"
        )
    assert query(spark, str(tmp_path)).collect() == []


@cache
def held_out_rows(spark, folder: str, label: str):
    scored_df = CLASSIFIERS[label](spark, folder).join(
        read_table(spark, folder, "labels"), "doc_id"
    )
    return (
        scored_df.where("held_out")
        .withColumn("right", expr(f"predicted = {label}"))
        .toPandas()
    )


XFAIL_TOXICITY_FALSE_NEGATIVES = pytest.mark.xfail(
    strict=True,
    raises=AssertionError,
    reason="6 of the 97 held-out toxic documents are junk in which no insult is left",
)


@pytest.mark.parametrize(
    "label", ["quality", pytest.param("toxic", marks=XFAIL_TOXICITY_FALSE_NEGATIVES)]
)
def test_held_out_recall_exceeds_threshold_for_each_class(spark, data_dir, label):
    rows = held_out_rows(spark, str(data_dir / "sf0.1"), label)
    assert (rows.groupby(label).right.mean() > 0.95).tolist() == [True, True]


@pytest.mark.parametrize("label", CLASSIFIERS)
def test_predicts_held_out_labels_when_inferable_from_text(spark, data_dir, label):
    rows = held_out_rows(spark, str(data_dir / "sf0.1"), label)
    assert rows.right.mean() > 0.985
    assert rows[rows[label] == 0].right.mean() > 0.995
    assert rows[(rows[label] == 1) & (rows.quality == 1)].right.mean() > 0.95


@pytest.mark.parametrize("label", CLASSIFIERS)
def test_held_out_labels_do_not_leak_into_scores(spark, folder, tmp_path, label):
    shutil.copy(f"{folder}/documents.parquet", tmp_path)
    flipped_label = when(
        in_fold(*queries.HOLDOUT_FOLDS[label]), 1 - col(label)
    ).otherwise(col(label))
    read_table(spark, folder, "labels").withColumn(label, flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    baseline_scores, flipped_label_scores = (
        dict(CLASSIFIERS[label](spark, input_dir).select("doc_id", "score").collect())
        for input_dir in (folder, str(tmp_path))
    )
    assert flipped_label_scores == pytest.approx(baseline_scores, abs=1e-4)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_pipeline_outputs_clean_deduplicated_documents(spark, data_dir, scale):
    folder = str(data_dir / scale)
    encoded_df = corpus_pipeline.run(spark, folder)
    retained_df = read_table(spark, folder).join(encoded_df, "doc_id")
    rows = retained_df.select("text", "decoded_sha256").collect()
    assert len(rows) > 0.7 * read_table(spark, folder).count()
    assert all(
        hashlib.sha256(text.encode()).hexdigest() == digest for text, digest in rows
    )
    assert near_dedup.near_duplicate_classes(retained_df).where("NOT kept").isEmpty()
    benchmark_df = read_table(spark, folder, "benchmark")
    assert (
        decontamination.measure_contamination(retained_df, benchmark_df)
        .where("contaminated")
        .isEmpty()
    )
    toxic_df = read_table(spark, folder, "labels").where("toxic = 1")
    assert toxic_df.join(encoded_df, "doc_id").count() < 0.1 * toxic_df.count()


def test_pipeline_handles_edge_case_rows(spark, folder, tmp_path):
    make_documents_df(spark, make_edge_case_rows()).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    for name in TABLES[1:]:
        shutil.copy(f"{folder}/{name}.parquet", tmp_path)
    retained_df = corpus_pipeline.run(spark, str(tmp_path)).select("doc_id")
    assert to_multiset(retained_df) == to_multiset(
        (i,) for i in (1001, 1003, 1004, 1005, 1006, 1006, None, -7, 2**62, 1007, 1008)
    )
