"""Data quality checks for raw dumps: malformed lines, duplicates and schema drift."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit, when

from tagtide.functions.times import parse_timestamp
from tagtide.operators.counts import sum_by
from tagtide.operators.lookup import Lookup
from tagtide.sources import dumps
from tagtide.storage.scratch import checkpoint_reliably, checkpoint_with_metrics

_LEVELS_PER_PASS = 3

# Map a variant to its JSON type using the prefix of its Spark type name.
_JSON_TYPE = """
    CASE left(coalesce(schema_of_variant(value), 'VOID'), 4)
        WHEN 'VOID' THEN 'null' WHEN 'OBJE' THEN 'object' WHEN 'ARRA' THEN 'array'
        WHEN 'STRI' THEN 'string' WHEN 'BOOL' THEN 'boolean' ELSE 'number'
    END"""


def audit_lines(lines: DataFrame) -> DataFrame:
    """Return the line count and first line id per file and status.

    The status is the first that applies: the ``reason`` from ``dumps.classify_lines``, 'bad_time',
    'repeat' (an earlier valid line in any file has the same id), or 'ok'.
    """
    classified = dumps.classify_lines(lines, ["id", "created_at"])
    timestamp_error = when(parse_timestamp("record.created_at").isNull(), "bad_time")
    validated = checkpoint_reliably(
        classified.select(
            "file_path",
            "line_id",
            "record.id",
            coalesce("reason", timestamp_error).alias("fault"),
        )
    )
    duplicate_ids = (
        validated.filter("fault IS NULL AND id IS NOT NULL")
        .groupBy("id")
        .agg(expr("min(line_id) AS original"), expr("count(1) AS n"))
        .filter("n > 1")
        .drop("n")
    )
    status_sql = "coalesce(fault, IF(line_id > original, 'repeat', 'ok')) AS status"
    return (
        Lookup(duplicate_ids, "id")
        .join(validated, "left")
        .groupBy("file_path", expr(status_sql))
        .agg(expr("count(1) AS n"), expr("min(line_id) AS first_line_id"))
    )


def count_top_level_fields(records: DataFrame) -> int:
    """Count distinct top-level keys. Requires the ``keys`` column from ``dumps.with_keys``."""
    return records.selectExpr("explode(keys)").distinct().count()


def profile_columns(lines: DataFrame) -> DataFrame:
    """Return the non-null record count for each top-level key."""
    counts = (
        dumps.parse_untyped_records(lines)
        .selectExpr("explode(fields) AS (column_name, value)")
        .groupBy("column_name")
        .agg(
            expr(
                "count_if(value IS NOT NULL AND NOT is_variant_null(value)) AS non_null"
            )
        )
    )
    counts, metrics = checkpoint_with_metrics(counts, n_columns="count(1)")
    return counts.withColumn("n_columns", lit(metrics["n_columns"]))


def schema_by_file(lines: DataFrame) -> DataFrame:
    """Return each file's field paths and JSON types at any depth, with a file count per pair.

    Each pass flattens a few levels of nesting and counts the fields. Only more deeply nested
    objects need another pass, so typical records are read once.
    """
    pending = dumps.parse_untyped_records(lines).selectExpr(
        "file_path", "string(NULL) AS field_path", "fields", "1L AS n"
    )
    pass_counts = []
    while True:
        flattened = _explode_fields(pending)
        for _ in range(_LEVELS_PER_PASS - 1):
            flattened = _expand_nested_fields(flattened)
        with_nested_json = flattened.selectExpr(
            "*", "IF(size(fields) > 0, to_json(fields), NULL) AS inside"
        )
        counts, metrics = checkpoint_with_metrics(
            sum_by(with_nested_json, "file_path", "field_path", "json_type", "inside"),
            n="count(inside)",
        )
        pass_counts.append(counts)
        if metrics["n"] == 0:
            break
        pending = counts.filter("inside IS NOT NULL").selectExpr(
            "file_path",
            "field_path",
            "n",
            "parse_json(inside)::map<string, variant> AS fields",
        )
    totals = sum_by(
        reduce(DataFrame.unionByName, pass_counts),
        "file_path",
        "field_path",
        "json_type",
    )
    return totals.selectExpr(
        "*", "count(1) OVER (PARTITION BY field_path, json_type) AS n_files"
    )


def _explode_fields(objects: DataFrame) -> DataFrame:
    """Explode ``fields`` into one row per entry. Nested objects get their own ``fields`` map."""
    return _infer_field_types(
        objects.selectExpr("*", "explode(fields) AS (key, value)"), _JSON_TYPE
    )


def _expand_nested_fields(parents: DataFrame) -> DataFrame:
    """Flatten one more level, returning parent and child rows. A null sentinel keeps the parent."""
    entries_sql = "IF(fields IS NULL, NULL, array_append(map_entries(fields), NULL))"
    exploded = parents.selectExpr("*", f"inline_outer({entries_sql}) AS (key, value)")
    return _infer_field_types(exploded, f"IF(key IS NULL, json_type, {_JSON_TYPE})")


def _infer_field_types(entries: DataFrame, json_type_sql: str) -> DataFrame:
    typed_entries = entries.selectExpr(
        "file_path",
        "concat_ws('.', field_path, key) AS field_path",
        f"{json_type_sql} AS json_type",
        "n",
        "value",
    )
    fields_sql = "IF(json_type = 'object', value::map<string, variant>, NULL)"
    return typed_entries.selectExpr("* EXCEPT (value)", f"{fields_sql} AS fields")
