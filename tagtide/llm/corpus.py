"""Helpers to normalize ``doc_id`` and ``text`` and to map operator results back to input rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    make_valid_utf8,
    row_number,
    struct,
    to_json,
    when,
    xxhash64,
)

# Composite key that identifies and orders all documents, even when ids are null or duplicated.
KEY_COLUMNS = ["doc", "version"]
NULL_ID = 2**63 - 1


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit(""))


def select_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select ``doc_id``, a sanitized non-null ``text`` and any extra columns."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        sanitized_text().alias("text"),
        *extra_columns,
    )


def with_doc_key(docs: DataFrame) -> DataFrame:
    """Return ``select_texts`` plus the document key and the original row as the struct ``row``.

    Nesting the input columns in a struct avoids name collisions with an operator's own columns.
    """
    return select_texts(docs, struct("*").alias("row")).selectExpr(
        "*",
        f"coalesce(doc_id, {NULL_ID}) AS doc",
        "xxhash64(isnull(doc_id), text) AS version",
    )


def restore_input_rows(
    keyed_docs: DataFrame, new_text: Column | None = None
) -> DataFrame:
    """Restore the input rows from ``with_doc_key`` output, optionally replacing non-null text."""
    if new_text is not None:
        updated_text = when(isnotnull("row.text"), new_text)
        keyed_docs = keyed_docs.select(
            col("row").withField("text", updated_text).alias("row")
        )
    return keyed_docs.select("row.*")


def keep_first_per_group(keyed_docs: DataFrame, *group_columns: str) -> DataFrame:
    """Keep the ``with_doc_key`` row with the smallest id per group, breaking ties by content hash.

    Spark applies the limit in every task before the shuffle, so a group may be of any size.
    """
    tiebreaker = xxhash64(to_json(col("row").dropFields("text")))
    window = Window.partitionBy(*group_columns).orderBy(*KEY_COLUMNS, tiebreaker)
    return (
        keyed_docs.withColumn("place", row_number().over(window))
        .filter("place = 1")
        .drop("place")
    )


def total(docs: DataFrame, sql_expr: str = "octet_length(text)") -> int:
    """Sum a SQL expression over all documents. Defaults to the text size in bytes."""
    return select_texts(docs).selectExpr(f"nvl(sum({sql_expr}), 0)").first()[0]
