"""Rankings and counts of tokens, words and phrases."""

from pyspark.sql import DataFrame, SparkSession

from tagtide.analyses import words
from tagtide.operators import ranking, tokens
from tagtide.plans.sql import POSTS, top_k_sql, stop_key_sql
from tagtide.sources.tables import Tables

_TOKEN_COUNTS = "SELECT token, count(*) AS n FROM tokens GROUP BY ALL"


def _load_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    tables = Tables(spark, folder)
    return tokens.token_counts(tables.posts(), tables.stop_list())


def sort_by_count(spark: SparkSession, folder: str) -> DataFrame:
    """Return all tokens in descending order of count."""
    return ranking.sort_by_count(_load_token_counts(spark, folder), "token")


SORT_BY_COUNT_SQL = f"{POSTS} {_TOKEN_COUNTS} ORDER BY n DESC, token"


def top_k(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 10 most frequent tokens across all posts, with or without a timestamp."""
    return ranking.top_k(_load_token_counts(spark, folder), "token", 10)


TOP_K_SQL = POSTS + top_k_sql(_TOKEN_COUNTS, "token", 10)


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full vocabulary with counts, ranks and running totals."""
    tables = Tables(spark, folder)
    return words.vocabulary(tables.posts(), tables.stop_list())


COUNT_TOKENS_SQL = f"""{POSTS}
SELECT *, row_number() OVER down AS rank, (sum(n) OVER down)::BIGINT AS running_n
FROM ({_TOKEN_COUNTS}) WINDOW down AS (ORDER BY n DESC, token)"""


def trending_hashtag_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 50 most frequent tokens that start with '#'."""
    tables = Tables(spark, folder)
    return words.trending_hashtag_tokens(tables.posts(), tables.stop_list())


TRENDING_HASHTAG_TOKENS_SQL = POSTS + top_k_sql(
    "SELECT token, count(*) AS n FROM tokens WHERE ts IS NOT NULL AND token ^@ '#' GROUP BY ALL",
    "token",
    50,
)


def count_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Count occurrences, distinct posts and distinct authors for each mention."""
    tables = Tables(spark, folder)
    return words.mention_counts(tables.posts(), tables.stop_list())


COUNT_MENTIONS_SQL = f"""{POSTS}
SELECT token AS mention, count(*) AS n, count(DISTINCT row_no) AS n_posts,
       count(DISTINCT user_id) AS n_authors
FROM tokens WHERE starts_with(token, '@') GROUP BY ALL"""


def token_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the raw tokens matched by each filter rule, per batch."""
    tables = Tables(spark, folder)
    return words.token_filter_audit(tables.posts(), tables.stop_list())


TOKEN_FILTER_AUDIT_SQL = f"""{POSTS}
SELECT batch, CASE
           WHEN piece = '' THEN 'empty'
           WHEN stopped THEN 'stop'
           WHEN units < 2 THEN 'short'
           WHEN starts_with(piece, '&') THEN 'entity'
           WHEN contains(piece, '''') THEN 'apostrophe'
           WHEN starts_with(piece, 'http://') OR contains(piece, 'https://') THEN 'link'
           WHEN starts_with(piece, '#') THEN 'hashtag'
           WHEN starts_with(piece, '@') THEN 'mention'
           ELSE 'word' END AS kind,
       count(*) AS n, count(DISTINCT piece) AS n_distinct
FROM pieces GROUP BY ALL"""


def top_words_per_time_frame(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 10 most frequent tokens for each analyst-defined hour range."""
    tables = Tables(spark, folder)
    time_frames_df = tables.read("time_frames")
    return words.top_words_per_time_frame(
        tables.posts(), tables.stop_list(), time_frames_df
    )


TOP_WORDS_PER_TIME_FRAME_SQL = f"""{POSTS},
counts AS (
    SELECT frame_id, token, count(*) AS n
    FROM tokens JOIN time_frames ON hour(local_ts) BETWEEN first_hour AND last_hour GROUP BY ALL)
{top_k_sql("FROM counts", "token", 10, per="frame_id")}"""


def top_words_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 tokens per language, using the French stop list for French posts."""
    tables = Tables(spark, folder)
    stop_lists_by_lang = {"fr": tables.stop_list("stop_words_fr")}
    return words.top_words_by_language(
        tables.posts(), tables.stop_list(), stop_lists_by_lang
    )


TOP_WORDS_BY_LANGUAGE_SQL = f"""{POSTS},
french AS (SELECT {stop_key_sql("entry")} FROM stop_words_fr),
counts AS (
    SELECT lang, piece AS token, count(*) AS n FROM pieces
    WHERE NOT noise AND NOT if(lang = 'fr', {stop_key_sql("piece")} IN (FROM french), stopped)
    GROUP BY ALL)
{top_k_sql("FROM counts", "token", 10, per="lang")}"""


def rising_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 10 tokens with the highest hour-over-hour growth for each hour."""
    tables = Tables(spark, folder)
    return words.rising_words(tables.posts(), tables.stop_list())


RISING_WORDS_SQL = f"""{POSTS},
hourly AS (
    SELECT date_trunc('hour', ts) AS hour_start, token, count(*) AS n
    FROM tokens WHERE ts IS NOT NULL GROUP BY ALL),
risers AS (
    SELECT this.*, coalesce(prior.n, 0) AS n_before
    FROM hourly AS this LEFT JOIN hourly AS prior
      ON prior.token = this.token AND prior.hour_start = this.hour_start - INTERVAL 1 HOUR
    WHERE this.n > n_before)
{top_k_sql("FROM risers", "token", 10, per="hour_start", by="(n + 1) / (n_before + 1)")}"""


def trending_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 bigrams and top 10 trigrams per batch."""
    tables = Tables(spark, folder)
    return words.trending_phrases(tables.posts(), tables.stop_list())


TRENDING_PHRASES_SQL = f"""{POSTS},
runs AS (
    SELECT batch, row_no, piece_no, 1 AS n_words, word AS phrase FROM words
    UNION ALL
    SELECT runs.batch, runs.row_no, words.piece_no, n_words + 1, phrase || ' ' || word
    FROM runs JOIN words ON words.row_no = runs.row_no AND words.piece_no = runs.piece_no + 1
    WHERE n_words < 3),
counts AS (SELECT batch, n_words, phrase, count(*) AS n FROM runs WHERE n_words > 1 GROUP BY ALL)
{top_k_sql("FROM counts", "phrase", 10, per="batch, n_words")}"""


def stop_word_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Return words that are frequent in every batch but missing from the stop list."""
    tables = Tables(spark, folder)
    return words.stop_word_candidates(tables.posts(), tables.stop_list())


STOP_WORD_CANDIDATES_SQL = f"""{POSTS},
batches AS (SELECT batch, count(*) AS n_texts FROM posts WHERE text IS NOT NULL GROUP BY ALL),
counts AS (SELECT batch, word, count(DISTINCT row_no) AS n FROM words GROUP BY ALL)
SELECT word, sum(n)::BIGINT AS n_posts, min(n / n_texts) AS min_share, max(n / n_texts) AS max_share
FROM counts JOIN batches USING (batch) GROUP BY word
HAVING count_if(100 * n >= n_texts) = (SELECT count(*) FROM batches)"""


def word_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return word pairs that co-occur in at least five posts."""
    tables = Tables(spark, folder)
    return words.word_pair_counts(tables.posts(), tables.stop_list())


WORD_PAIR_COUNTS_SQL = f"""{POSTS},
held AS (SELECT DISTINCT row_no, word FROM words)
SELECT a.word AS word_a, b.word AS word_b, count(*) AS n_posts
FROM held AS a JOIN held AS b USING (row_no) WHERE a.word < b.word
GROUP BY ALL HAVING n_posts >= 5"""
