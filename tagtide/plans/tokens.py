"""One plan per token filter, each returning a row for every raw token that passes it."""

from pyspark.sql import DataFrame, SparkSession

from tagtide.operators import tokens
from tagtide.plans.defaults import KEYWORD
from tagtide.plans.sql import POSTS
from tagtide.sources.tables import Tables


def explode_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per raw token, with its post ID."""
    tokenized_df = tokens.tokenize(Tables(spark, folder).posts()).select("id", "pieces")
    return tokens.explode_tokens(tokenized_df, "pieces")


EXPLODE_TOKENS_SQL = f"{POSTS} SELECT id, piece AS token FROM pieces"


def _load_pieces(spark: SparkSession, folder: str) -> DataFrame:
    return tokens.piece_occurrences(Tables(spark, folder).posts()).select("id", "token")


def filter_noise_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Drop stop words, single characters, HTML entities and tokens containing an apostrophe."""
    return tokens.filter_noise_tokens(
        _load_pieces(spark, folder), Tables(spark, folder).stop_list()
    )


FILTER_NOISE_TOKENS_SQL = f"{EXPLODE_TOKENS_SQL} WHERE NOT stopped AND NOT noise"


def filter_stopwords(spark: SparkSession, folder: str) -> DataFrame:
    """Drop tokens that are in the stop list."""
    return tokens.filter_stopwords(
        _load_pieces(spark, folder), Tables(spark, folder).stop_list()
    )


FILTER_STOPWORDS_SQL = f"{EXPLODE_TOKENS_SQL} WHERE NOT stopped"


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Drop URL tokens."""
    return tokens.filter_urls(_load_pieces(spark, folder))


FILTER_URLS_SQL = f"""{EXPLODE_TOKENS_SQL}
WHERE NOT starts_with(piece, 'http://') AND NOT contains(piece, 'https://')"""


def filter_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    """Keep tokens that start with '#'."""
    return tokens.filter_hashtags(_load_pieces(spark, folder))


FILTER_HASHTAGS_SQL = f"{EXPLODE_TOKENS_SQL} WHERE starts_with(piece, '#')"


def filter_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Keep tokens that start with '@'."""
    return tokens.filter_mentions(_load_pieces(spark, folder))


FILTER_MENTIONS_SQL = f"{EXPLODE_TOKENS_SQL} WHERE starts_with(piece, '@')"


def filter_keyword(spark: SparkSession, folder: str) -> DataFrame:
    """Keep tokens that contain the keyword (case-insensitive)."""
    return tokens.filter_keyword(_load_pieces(spark, folder), KEYWORD)


FILTER_KEYWORD_SQL = f"{EXPLODE_TOKENS_SQL} WHERE contains(lower(piece), '{KEYWORD}')"
