"""Query plans for word co-occurrence with a single keyword or a watchlist."""

from pyspark.sql import DataFrame, SparkSession

from tagtide.analyses import keywords
from tagtide.jobs import lists
from tagtide.operators.counts import sum_by
from tagtide.plans.defaults import KEYWORD
from tagtide.plans.sql import POSTS, top_k_sql
from tagtide.sources.tables import Tables
from tagtide.storage.scratch import new_scratch_path


def keyword_word_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Count co-occurring words for each token that contains the keyword."""
    tables = Tables(spark, folder)
    return keywords.keyword_word_pairs(tables.posts(), tables.stop_list(), KEYWORD)


KEYWORD_WORD_PAIRS_SQL = f"""{POSTS}
SELECT words.word AS token, other.word, count(*) AS n
FROM words JOIN all_words AS other USING (row_no)
WHERE contains(words.word, '{KEYWORD}') GROUP BY ALL"""


def count_word_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Sum pair counts across keyword variants to get each word's weighted co-occurrence."""
    return sum_by(keyword_word_pairs(spark, folder), "word")


COUNT_WORD_PAIRS_SQL = f"""
SELECT word, sum(n)::BIGINT AS n FROM ({KEYWORD_WORD_PAIRS_SQL}) GROUP BY ALL"""


def keyword_ranked_words(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all words that co-occur with the keyword and write them in rank order."""
    tables = Tables(spark, folder)
    output_path = new_scratch_path(spark, "reports").path
    return lists.keyword_ranked_words(
        tables.posts(), tables.stop_list(), KEYWORD, output_path
    )


KEYWORD_RANKED_WORDS_SQL = f"""
SELECT *, row_number() OVER (ORDER BY n DESC, word) AS rank FROM ({COUNT_WORD_PAIRS_SQL})"""


def keyword_word_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each word's lift: its rate in posts with the keyword divided by its overall rate."""
    tables = Tables(spark, folder)
    return keywords.keyword_word_lift(tables.posts(), tables.stop_list(), KEYWORD)


KEYWORD_WORD_LIFT_SQL = f"""{POSTS},
matching AS (SELECT DISTINCT row_no, true AS matches FROM words WHERE contains(word, '{KEYWORD}')),
counts AS (
    SELECT word, count(DISTINCT row_no) FILTER (matches) AS n_with, count(DISTINCT row_no) AS n_all
    FROM words LEFT JOIN matching USING (row_no) GROUP BY word)
SELECT *, (n_with / (SELECT count(*) FROM matching))
          / (n_all / (SELECT count(text) FROM posts)) AS lift
FROM counts WHERE n_with > 0"""


def watchlist_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 co-occurring words for each watchlist keyword."""
    tables = Tables(spark, folder)
    return keywords.watchlist_cooccurrence(
        tables.posts(), tables.stop_list(), tables.watchlist()
    )


WATCHLIST_COOCCURRENCE_SQL = f"""{POSTS},
matches AS MATERIALIZED (
    SELECT row_no, keyword FROM words JOIN keywords ON contains(word, keyword)),
counts AS (SELECT keyword, word, count(*) AS n FROM matches JOIN words USING (row_no) GROUP BY ALL)
{top_k_sql("FROM counts", "word", 20, per="keyword")}"""


def watchlist_hourly_share(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the hourly share of posts containing each watchlist keyword."""
    tables = Tables(spark, folder)
    return keywords.watchlist_hourly_share(
        tables.posts(), tables.stop_list(), tables.watchlist()
    )


WATCHLIST_HOURLY_SHARE_SQL = f"""{POSTS},
hours AS (
    SELECT date_trunc('hour', ts) AS hour_start, count(*) AS n_total
    FROM posts WHERE ts IS NOT NULL AND text IS NOT NULL GROUP BY ALL),
grid AS (SELECT *, unnest((SELECT list(keyword) FROM keywords)) AS keyword FROM hours),
counts AS (
    SELECT keyword, date_trunc('hour', ts) AS hour_start, count(DISTINCT row_no) AS n
    FROM words JOIN keywords ON contains(word, keyword) GROUP BY ALL)
SELECT keyword, hour_start, coalesce(n, 0) AS n_posts, n_total, n_posts / n_total AS share
FROM grid LEFT JOIN counts USING (keyword, hour_start)"""
