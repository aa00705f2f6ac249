"""Query plans for per-post columns and filters: timestamps, locations and token lists."""

from pyspark.sql import DataFrame, SparkSession

from tagtide.analyses import words
from tagtide.operators import posts, tokens
from tagtide.plans.defaults import MORNING_HOURS
from tagtide.plans.sql import POSTS
from tagtide.sources.tables import Tables


def project_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Project feed records to the post columns used by the analyses."""
    columns = [
        "id AS post_id",
        "text",
        "created_at",
        "ts",
        "local_ts",
        "batch",
        "country",
    ]
    return Tables(spark, folder).posts().selectExpr(*columns)


PROJECT_POSTS_SQL = f"""{POSTS}
SELECT id AS post_id, text, created_at, ts, local_ts, batch, country FROM posts"""


def project_location(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the nested place, coordinates and geo fields into country, longitude and latitude."""
    posts_with_coords = posts.with_point(Tables(spark, folder).posts())
    return posts_with_coords.select("id", "text", "country", "longitude", "latitude")


LOCATED_POSTS = f"""{POSTS},
located AS (
    SELECT *, list_filter(
               [posts.coordinates.coordinates, list_reverse(geo.coordinates)],
               lambda pair: len(pair) = 2 AND abs(pair[1]) <= 180 AND abs(pair[2]) <= 90
           )[1] AS point,
           point[1] AS longitude, point[2] AS latitude,
           floor(longitude)::INT AS lon_cell, floor(latitude)::INT AS lat_cell
    FROM posts)
"""

PROJECT_LOCATION_SQL = (
    f"{LOCATED_POSTS} SELECT id, text, country, longitude, latitude FROM located"
)


def normalize_times(spark: SparkSession, folder: str) -> DataFrame:
    """Derive UTC and local timestamps, hour, minute of hour, minute of day and day label."""
    parsed = Tables(spark, folder).posts().select("id", "created_at", "ts", "local_ts")
    with_time_parts = posts.with_minute_of_hour(posts.with_hour(parsed))
    return posts.with_day_label(posts.with_minute_of_day(with_time_parts))


NORMALIZE_TIMES_SQL = f"""{POSTS}
SELECT id, created_at, ts, local_ts, hour(local_ts)::INT AS hour, minute(local_ts)::INT AS minute,
       (hour(local_ts) * 60 + minute(local_ts))::INT AS minute_of_day, day_label
FROM posts"""


def with_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Return each post's local hour."""
    return posts.with_hour(Tables(spark, folder).posts()).select("id", "hour")


WITH_HOUR_SQL = f"SELECT id, hour FROM ({NORMALIZE_TIMES_SQL})"


def with_minute_of_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Return each post's local minute of the hour (0-59)."""
    return posts.with_minute_of_hour(Tables(spark, folder).posts()).select(
        "id", "minute"
    )


WITH_MINUTE_OF_HOUR_SQL = f"SELECT id, minute FROM ({NORMALIZE_TIMES_SQL})"


def with_minute_of_day(spark: SparkSession, folder: str) -> DataFrame:
    """Return each post's local time as minutes since midnight."""
    return posts.with_minute_of_day(Tables(spark, folder).posts()).select(
        "id", "minute_of_day"
    )


WITH_MINUTE_OF_DAY_SQL = f"SELECT id, minute_of_day FROM ({NORMALIZE_TIMES_SQL})"


def with_day_label(spark: SparkSession, folder: str) -> DataFrame:
    """Return each post's day label (local weekday and month)."""
    return posts.with_day_label(Tables(spark, folder).posts()).select("id", "day_label")


WITH_DAY_LABEL_SQL = f"SELECT id, day_label FROM ({NORMALIZE_TIMES_SQL})"


def filter_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Return posts whose local hour is within ``MORNING_HOURS``, regardless of date."""
    morning_posts = posts.filter_hours(Tables(spark, folder).posts(), *MORNING_HOURS)
    return morning_posts.select("id", "created_at", "text")


FILTER_HOURS_SQL = f"""{POSTS}
SELECT id, created_at, text FROM posts
WHERE hour(local_ts) BETWEEN {MORNING_HOURS[0]} AND {MORNING_HOURS[1]}"""


def post_token_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Return arrays of raw tokens, hashtags and words for each post."""
    tables = Tables(spark, folder)
    return words.token_lists(tables.posts(), tables.stop_list())


POST_TOKEN_LISTS_SQL = f"""{POSTS},
tag_lists AS (SELECT row_no, list(hashtag ORDER BY piece_no) AS found FROM tags GROUP BY ALL),
word_lists AS (SELECT row_no, list(word ORDER BY piece_no) AS found FROM all_words GROUP BY ALL)
SELECT id, coalesce(string_split(text, ' '), []) AS pieces,
       coalesce(tag_lists.found, []) AS hashtags, coalesce(word_lists.found, []) AS words
FROM posts LEFT JOIN tag_lists USING (row_no) LEFT JOIN word_lists USING (row_no)"""


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """Split each post's text into raw tokens on single spaces."""
    return tokens.tokenize(Tables(spark, folder).posts()).select("id", "pieces")


TOKENIZE_SQL = f"SELECT id, pieces FROM ({POST_TOKEN_LISTS_SQL})"


def extract_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each post's hashtags in order of appearance."""
    tables = Tables(spark, folder)
    return tokens.extract_hashtags(tables.posts(), tables.stop_list()).select(
        "id", "hashtags"
    )


EXTRACT_HASHTAGS_SQL = f"SELECT id, hashtags FROM ({POST_TOKEN_LISTS_SQL})"


def extract_words(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each post's lowercased words in order of appearance, including empty strings."""
    tables = Tables(spark, folder)
    posts_with_words = tokens.extract_words(
        tables.posts(), tables.stop_list(), keep_empty=True
    )
    return posts_with_words.select("id", "words")


EXTRACT_WORDS_SQL = f"SELECT id, words FROM ({POST_TOKEN_LISTS_SQL})"
