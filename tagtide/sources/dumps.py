"""Read, write and parse daily feed dumps in JSON Lines format."""

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    contains,
    expr,
    from_json,
    json_object_keys,
    lit,
    lower,
    monotonically_increasing_id,
    when,
)

from tagtide.operators.lookup import Lookup
from tagtide.operators.once import with_materialized_column
from tagtide.operators.posts import as_posts
from tagtide.storage.scratch import checkpoint_reliably

POINT_TYPE = "struct<type: string, coordinates: array<double>>"
PLACE_TYPE = "struct<country: string, country_code: string, full_name: string>"

# Record schema: the post fields, followed by the feed's delete and limit notices.
RECORD_FIELDS = {
    "id": "bigint",
    "created_at": "string",
    "text": "string",
    "lang": "string",
    "user": "struct<id: bigint, screen_name: string>",
    "place": PLACE_TYPE,
    "geo": POINT_TYPE,
    "coordinates": POINT_TYPE,
    "delete": "struct<status: struct<id: bigint>>",
    "limit": "string",
}

# Spark's JSON parsers stop after the first value and would accept '{...} junk'. Each line is
# therefore wrapped in an array and followed by a sentinel, which is the second element only if the
# line is exactly one value. The key is random so input cannot forge or override the array or sentinel.
_SENTINEL_KEY = f"seal_{uuid.uuid4().hex[:12]}"
_ENVELOPE_SQL = (
    f"""concat('{{"{_SENTINEL_KEY}":[', raw_line, ',{{"{_SENTINEL_KEY}":true}}]}}')"""
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "doubtful",
}


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read files, directories or glob patterns into ``raw_line`` and ``file_path`` columns.

    Part files in a ``dump=<path>`` directory are treated as a single file with that path.
    """
    return _scan(spark, paths).drop("split_start")


def read_numbered_lines(
    spark: SparkSession, paths: Sequence[str], start_id: int = 1
) -> DataFrame:
    """Like ``read_lines``, but add a ``line_id`` counting from ``start_id`` in path and line order.

    Lines are numbered within each input split, then offset by the row counts of the preceding
    splits. Only one row per split is sorted, and the lines themselves are not shuffled.
    """
    lines_df = checkpoint_reliably(
        _scan(spark, paths).withColumn("place", monotonically_increasing_id())
    )
    offsets_df = (
        lines_df.groupBy("file_path", "split_start")
        .agg(expr("count(1) AS n"), expr("max(place) AS last_place"))
        .selectExpr(
            "*", "sum(n) OVER (ORDER BY file_path, split_start) - last_place AS shift"
        )
    )
    joined_df = Lookup(offsets_df, "file_path", "split_start").join(lines_df)
    return joined_df.selectExpr(
        f"place + shift + {start_id - 1:d} AS line_id", "file_path", "raw_line"
    )


def source_file() -> Column:
    """Return each row's source file path with percent-encoding decoded."""
    return expr("url_decode(replace(_metadata.file_path, '+', '%2B'))")


def _scan(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    lines_df = spark.read.text(list(paths))
    file_path = expr("string(dump)") if "dump" in lines_df.columns else source_file()
    with_metadata_df = lines_df.select(file_path, "value", "_metadata.file_block_start")
    return with_metadata_df.toDF("file_path", "raw_line", "split_start")


def write_dumps(lines_df: DataFrame, output_dir: str) -> None:
    """Write raw lines as JSON Lines, partitioned by source file for ``read_lines`` to recover.

    Each source file becomes a directory of part files, so large files are written in parallel.
    """
    # The leading './' stops Spark from inferring a numeric type for a name such as '007'.
    dumps_df = lines_df.selectExpr("concat('./', file_path) AS dump", "raw_line")
    dumps_df.write.partitionBy("dump").text(output_dir)


def prefilter_by_keyword(lines_df: DataFrame, keyword: str) -> DataFrame:
    """Drop lines that cannot contain the keyword (case-insensitive) to avoid costly JSON parsing.

    JSON can encode a plain keyword's characters only literally or as Unicode escapes, so lines
    with such an escape are kept. Keywords with characters outside ``[A-Za-z0-9#@_]`` skip the filter.
    """
    if not re.fullmatch(r"[A-Za-z0-9#@_]+", keyword):
        return lines_df
    has_escape = contains("raw_line", lit("\\u"))
    return lines_df.filter(
        has_escape | contains(lower("raw_line"), lit(keyword.lower()))
    )


def decode(
    lines_df: DataFrame, fields: Sequence[str] = tuple(RECORD_FIELDS)
) -> DataFrame:
    """Parse the selected fields of ``raw_line`` into a ``record`` struct column.

    The record is null unless the line is exactly one valid JSON object. A field with an unexpected
    type becomes null without invalidating the record.
    """
    fields_ddl = ", ".join(f"`{name}`: {RECORD_FIELDS[name]}" for name in fields)
    schema = f"{_SENTINEL_KEY} array<struct<{fields_ddl}, {_SENTINEL_KEY}: boolean>>, doubtful string"
    envelope = expr(_ENVELOPE_SQL)
    parsed_df = with_materialized_column(
        lines_df, "_parsed", from_json(envelope, schema, _STRICT_JSON_OPTIONS)
    )
    is_valid_sql = (
        f"size(_parsed.{_SENTINEL_KEY}) = 2 AND get(_parsed.{_SENTINEL_KEY}, 1).{_SENTINEL_KEY} "
        "AND (_parsed.doubtful IS NULL OR try_parse_json(_parsed.doubtful) IS NOT NULL)"
    )
    record = expr(f"get(_parsed.{_SENTINEL_KEY}, 0)").dropFields(_SENTINEL_KEY)
    return parsed_df.withColumn("record", when(expr(is_valid_sql), record)).drop(
        "_parsed"
    )


def classify_lines(lines_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Apply ``decode`` and add a rejection ``reason``, which is null for posts with text."""
    return decode(
        lines_df, list(dict.fromkeys([*fields, "text", "delete", "limit"]))
    ).selectExpr(
        "*",
        r"""CASE
            WHEN record IS NULL THEN IF(raw_line RLIKE r'[^\x00-\x20]', 'malformed', 'blank')
            WHEN record.delete IS NOT NULL THEN 'delete_notice'
            WHEN record.limit IS NOT NULL THEN 'limit_notice'
            WHEN record.text IS NULL THEN 'no_text'
        END AS reason""",
    )


def records(
    lines_df: DataFrame, fields: Sequence[str] = tuple(RECORD_FIELDS)
) -> DataFrame:
    """Keep lines that are exactly one valid JSON object and add the selected fields as columns."""
    valid_df = decode(lines_df, fields).filter("record IS NOT NULL")
    return valid_df.selectExpr("* EXCEPT (record)", "record.*")


def parse_untyped_records(lines_df: DataFrame) -> DataFrame:
    """Like ``records``, but schemaless: ``fields`` maps each top-level key to a variant."""
    parse_sql = f"try_variant_get(try_parse_json({_ENVELOPE_SQL}), '$.{_SENTINEL_KEY}', 'array<map<string, variant>>')"
    return (
        with_materialized_column(lines_df, "_parsed", expr(parse_sql))
        .filter(
            f"size(_parsed) = 2 AND map_contains_key(get(_parsed, 1), '{_SENTINEL_KEY}')"
        )
        .selectExpr("* EXCEPT (_parsed)", "get(_parsed, 0) AS fields")
        .filter("fields IS NOT NULL")
    )


def with_keys(lines_df: DataFrame) -> DataFrame:
    """Add each line's top-level ``keys``. Only reliable for lines that are one valid JSON object."""
    return lines_df.withColumn("keys", json_object_keys("raw_line"))


def batch_label(path_col: str) -> Column:
    """Extract the first ``Day<digits>`` match from a path's basename, defaulting to the basename."""
    basename_sql = f"substring_index({path_col}, '/', -1)"
    return expr(f"coalesce(regexp_substr({basename_sql}, 'Day[0-9]+'), {basename_sql})")


def parse_posts(
    lines_df: DataFrame, fields: Sequence[str] = tuple(RECORD_FIELDS)
) -> DataFrame:
    """Parse lines into posts with their source file's ``batch`` label, skipping malformed lines."""
    parsed_df = (
        records(lines_df, fields)
        .drop("raw_line")
        .withColumn("batch", batch_label("file_path"))
    )
    if "user" in fields:
        parsed_df = parsed_df.selectExpr(
            "* EXCEPT (user)", "user.id AS user_id", "user.screen_name"
        )
    return as_posts(parsed_df)


def read_posts(
    spark: SparkSession,
    paths: Sequence[str],
    fields: Sequence[str] = tuple(RECORD_FIELDS),
) -> DataFrame:
    """Read posts from dumps into one DataFrame. Selecting fewer ``fields`` reduces parsing cost."""
    return parse_posts(read_lines(spark, paths), fields)


def read_with_inferred_schema(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read dumps with all their fields for exploration. Schema inference costs an extra pass.

    Malformed lines are dropped. All-null fields are omitted because their type cannot be inferred.
    """
    return spark.read.json(list(paths), mode="DROPMALFORMED", dropFieldIfAllNull=True)
