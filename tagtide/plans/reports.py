"""Query plans for daily reports. Tables are first exported to dump files to mirror production."""

from pyspark.sql import DataFrame, SparkSession

from tagtide.jobs import all_reports, investigation, reports
from tagtide.plans.defaults import KEYWORD, MORNING_HOURS
from tagtide.plans.sql import DUMPS, top_k_sql, slot_counts_sql
from tagtide.sources.tables import Tables
from tagtide.storage.scratch import new_scratch_path


def _get_input_paths(spark: SparkSession, folder: str) -> tuple[list[str], str]:
    tables = Tables(spark, folder)
    return tables.dump_files(), tables.stop_file()


def _create_output_folder(spark: SparkSession) -> str:
    return new_scratch_path(spark, "reports").path


def trending_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 words in the dumps."""
    return reports.trending_words(spark, *_get_input_paths(spark, folder))


TRENDING_WORDS_SQL = DUMPS + top_k_sql(
    "SELECT token, count(*) AS n FROM tokens WHERE ts IS NOT NULL GROUP BY ALL",
    "token",
    10,
)


def event_timeframe(spark: SparkSession, folder: str) -> DataFrame:
    """Report the first and last timestamps of the most frequent hashtag in the dumps."""
    return reports.event_timeframe(
        spark, *_get_input_paths(spark, folder), _create_output_folder(spark)
    )


EVENT_TIMEFRAME_SQL = f"""{DUMPS}
SELECT hashtag, count(*) AS n, min(ts) AS first_ts, max(ts) AS last_ts,
       hashtag || ' started at ' || first(created_at ORDER BY ts, created_at)
               || ' and ended at ' || first(created_at ORDER BY ts DESC, created_at) AS report
FROM dated_tags GROUP BY hashtag ORDER BY n DESC, hashtag LIMIT 1"""


def hashtag_hourly_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Report 24 hourly counts for each of the top 10 hashtags per batch."""
    return reports.hashtag_hourly_profile(
        spark, *_get_input_paths(spark, folder), _create_output_folder(spark)
    )


_TAGS_PER_BATCH = "SELECT batch, hashtag, count(*) AS n FROM dated_tags GROUP BY ALL"

HASHTAG_HOURLY_PROFILE_SQL = f"""{DUMPS},
chart AS ({top_k_sql(_TAGS_PER_BATCH, "hashtag", 10, per="batch")})
SELECT batch, hashtag, day_label, {slot_counts_sql("hour(local_ts)", 24)} AS hours
FROM dated_tags JOIN chart USING (batch, hashtag) GROUP BY batch, hashtag, day_label"""


def keyword_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Return posts in the dumps that contain the keyword, with one row per matching word."""
    return reports.keyword_posts(
        spark, *_get_input_paths(spark, folder), KEYWORD, _create_output_folder(spark)
    )


KEYWORD_POSTS_SQL = f"""{DUMPS}
SELECT id AS post_id, text, word AS token FROM words WHERE contains(word, '{KEYWORD}')"""


def keyword_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words that co-occur with the keyword in the dumps."""
    return reports.keyword_cooccurrence(
        spark, *_get_input_paths(spark, folder), KEYWORD, _create_output_folder(spark)
    )


KEYWORD_COOCCURRENCE_SQL = f"""{DUMPS}
SELECT other.word, count(*) AS n FROM words JOIN all_words AS other USING (row_no)
WHERE contains(words.word, '{KEYWORD}') GROUP BY ALL"""


def keyword_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Count keyword occurrences in the dumps per country, ranked by descending count."""
    return reports.keyword_countries(
        spark, *_get_input_paths(spark, folder), KEYWORD, _create_output_folder(spark)
    )


KEYWORD_COUNTRIES_SQL = f"""{DUMPS}
SELECT country, count(*) AS n,
       (row_number() OVER (ORDER BY count(*) DESC, country NULLS LAST))::INT AS rank
FROM words WHERE contains(word, '{KEYWORD}') GROUP BY country"""


def run_all_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Run all five reports as one restartable job and return a summary row per reported item."""
    return all_reports.run_reports(
        spark,
        *_get_input_paths(spark, folder),
        _create_output_folder(spark),
        keyword=KEYWORD,
    )


RUN_ALL_REPORTS_SQL = f"""
SELECT 'hashtag_hourly_profile' AS report, batch, day_label, hashtag AS item,
       list_sum(hours)::BIGINT AS n
FROM ({HASHTAG_HOURLY_PROFILE_SQL})
UNION ALL SELECT 'trending_words', NULL, NULL, token, n FROM ({TRENDING_WORDS_SQL})
UNION ALL SELECT 'event_timeframe', NULL, NULL, hashtag, n FROM ({EVENT_TIMEFRAME_SQL})
UNION ALL SELECT 'keyword_cooccurrence', NULL, NULL, word, n FROM ({KEYWORD_COOCCURRENCE_SQL})
UNION ALL SELECT 'keyword_countries', NULL, NULL, country, n FROM ({KEYWORD_COUNTRIES_SQL})"""


def investigate_event(spark: SparkSession, folder: str) -> DataFrame:
    """Report the time range, words and countries for the top morning hashtag in the dumps."""
    input_paths = _get_input_paths(spark, folder)
    return investigation.investigate_event(
        spark, *input_paths, _create_output_folder(spark), MORNING_HOURS
    )


INVESTIGATE_EVENT_SQL = f"""{DUMPS},
leader AS (
    SELECT hashtag, count(*) FILTER (hour(local_ts) BETWEEN 8 AND 10) AS n,
           min(ts) AS first_ts, max(ts) AS last_ts
    FROM dated_tags GROUP BY hashtag HAVING n > 0 ORDER BY n DESC, hashtag LIMIT 1),
matches AS (SELECT row_no, country FROM words, leader WHERE contains(word, lower(hashtag[2:]))),
uses AS (
    SELECT 'keyword_countries' AS report, country AS item FROM matches
    UNION ALL SELECT 'keyword_ranked_words', word FROM matches JOIN all_words USING (row_no)
    UNION ALL SELECT 'top_words_if_hashtag_seen', word FROM all_words, leader
    UNION ALL SELECT 'hashtag_top_words', word FROM all_words
    WHERE row_no IN (SELECT row_no FROM tags JOIN leader USING (hashtag)))
SELECT report, item, count(*) AS n,
       row_number() OVER (PARTITION BY report ORDER BY count(*) DESC, item NULLS LAST) AS rank,
       NULL::TIMESTAMP AS first_ts, NULL::TIMESTAMP AS last_ts
FROM uses GROUP BY report, item QUALIFY rank <= 20 OR starts_with(report, 'keyword')
UNION ALL SELECT 'event_timeframe_in_hours', hashtag, n, NULL, first_ts, last_ts FROM leader
UNION ALL SELECT 'fields', NULL, count(DISTINCT field.key), NULL, NULL, NULL
FROM source, json_each(record) AS field"""
