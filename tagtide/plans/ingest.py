"""Query plans for feed ingestion, data quality checks and storage."""

from pyspark.sql import DataFrame, SparkSession

from tagtide.analyses import dump_quality
from tagtide.jobs.ingest import POST_COLUMNS, DateArchive, PostTable
from tagtide.jobs.stores import HashtagTotals, PostStore
from tagtide.plans.sql import DUMPS, POSTS
from tagtide.sources.tables import Tables
from tagtide.storage.scratch import new_scratch_path


def ingest_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest dump lines into the typed post table, quarantining invalid lines."""
    table = PostTable(spark, new_scratch_path(spark, "posts").path)
    table.ingest(Tables(spark, folder).lines())
    return table.posts().select(*POST_COLUMNS)


INGEST_POSTS_SQL = f"""{DUMPS}
SELECT line_id, id AS post_id, text, created_at, ts, local_ts, batch, country
FROM posts WHERE text IS NOT NULL"""


def audit_dump_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Count valid posts, duplicates, notices and invalid lines per dump file."""
    return dump_quality.audit_lines(Tables(spark, folder).lines())


AUDIT_DUMP_LINES_SQL = rf"""{DUMPS},
checked AS (
    SELECT line_id, lines.file_path, id, CASE
        WHEN NOT regexp_matches(raw_line, '[^\x00-\x20]') THEN 'blank'
        WHEN lines.record IS NULL THEN 'malformed'
        WHEN (lines.record ->> '$.delete') IS NOT NULL THEN 'delete_notice'
        WHEN (lines.record ->> '$.limit') IS NOT NULL THEN 'limit_notice'
        WHEN text IS NULL THEN 'no_text'
        WHEN ts IS NULL THEN 'bad_time' END AS fault
    FROM lines LEFT JOIN posts USING (line_id)),
marked AS (
    SELECT *, id IS NOT NULL AND line_id > min(line_id) OVER (PARTITION BY id, fault) AS again
    FROM checked)
SELECT file_path, coalesce(fault, if(again, 'repeat', 'ok')) AS status,
       count(*) AS n, min(line_id) AS first_line_id
FROM marked GROUP BY ALL"""


def profile_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Count non-null values for each top-level field in the dumps."""
    return dump_quality.profile_columns(Tables(spark, folder).lines())


PROFILE_COLUMNS_SQL = f"""{DUMPS}
SELECT field.key AS column_name, count(*) FILTER (field.type != 'NULL') AS non_null,
       (count(*) OVER ())::INT AS n_columns
FROM source, json_each(record) AS field GROUP BY field.key"""


def dump_schema_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Report nested fields and their types per dump file to detect schema drift."""
    return dump_quality.schema_by_file(Tables(spark, folder).lines())


DUMP_SCHEMA_BY_FILE_SQL = f"""{DUMPS},
fields AS (
    SELECT file_path, child.key AS field_path, child.type AS kind, child.value AS content
    FROM source, json_each(record) AS child
    UNION ALL
    SELECT file_path, field_path || '.' || child.key, child.type, child.value
    FROM (SELECT * FROM fields WHERE kind = 'OBJECT'), json_each(content) AS child),
counts AS (
    SELECT file_path, field_path,
           CASE WHEN kind = 'VARCHAR' THEN 'string'
                WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(kind) END AS json_type,
           count(*) AS n
    FROM fields GROUP BY ALL)
SELECT *, count(*) OVER (PARTITION BY field_path, json_type) AS n_files FROM counts"""


def upsert_post_store(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the dumps sequentially, apply delete notices and return the current posts."""
    store = PostStore(spark, new_scratch_path(spark, "post-store").path)
    store.merge_files(Tables(spark, folder).read("dump_lines"))
    return store.posts()


UPSERT_POST_STORE_SQL = f"""{DUMPS}
SELECT id AS post_id, line_id, text, created_at, country FROM source
WHERE id IS NOT NULL AND text IS NOT NULL
  AND id NOT IN (SELECT deleted_id FROM source WHERE deleted_id IS NOT NULL)
QUALIFY line_id = max(line_id) OVER (PARTITION BY id)"""


def merge_hashtag_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Merge batches incrementally and return the stored hashtag totals and time ranges."""
    tables = Tables(spark, folder)
    store = HashtagTotals(spark, new_scratch_path(spark, "hashtag-totals").path)
    store.merge_batches(tables.posts(), tables.stop_list())
    return store.totals()


MERGE_HASHTAG_TOTALS_SQL = f"""{POSTS}
SELECT hashtag, count(*) AS n, count(DISTINCT batch) AS n_batches,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM dated_tags GROUP BY ALL"""


def refile_posts_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all batches partitioned by post date and summarize each partition."""
    archive = DateArchive(spark, new_scratch_path(spark, "by-date").path)
    archive.load_all(Tables(spark, folder).read("raw_posts"))
    return archive.summary()


REFILE_POSTS_BY_DATE_SQL = f"""{POSTS}
SELECT ts::DATE AS post_date, batch, count(*) AS n, min(ts) AS first_ts, max(ts) AS last_ts
FROM posts GROUP BY ALL"""
