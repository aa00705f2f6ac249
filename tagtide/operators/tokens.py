"""Extract tokens, hashtags and words from text, as an array per post or one row per occurrence.

* *Tokens* are case-preserved and include URLs. Noise and stop words are dropped.
* *Hashtags* are case-preserved and start with '#'. Too-short tags, URLs and stop words are dropped.
* *Words* are lowercased. URLs and stop words are dropped.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    contains,
    explode,
    expr,
    lit,
    lower,
)

from tagtide.functions import text
from tagtide.operators.counts import count_by
from tagtide.operators.once import block_filter_pushdown
from tagtide.operators.posts import filter_valid_time
from tagtide.operators.stop_list import StopList


def tokenize(posts: DataFrame) -> DataFrame:
    """Add a ``pieces`` column with the text split on spaces. Null text yields an empty array."""
    return posts.withColumn("pieces", coalesce(text.split_tokens("text"), array()))


def extract_hashtags(posts: DataFrame, stop_list: StopList) -> DataFrame:
    """Add a ``hashtags`` array column, preserving text order and duplicates."""
    hashtags = coalesce(F.filter(text.split_tokens("text"), text.is_hashtag), array())
    with_hashtags = stop_list.drop_elements(
        posts.withColumn("hashtags", hashtags), "hashtags"
    )
    return block_filter_pushdown(with_hashtags, "hashtags")


def extract_words(
    posts: DataFrame, stop_list: StopList, keep_empty: bool = False
) -> DataFrame:
    """Add a ``words`` array column, preserving text order and duplicates.

    If ``keep_empty`` is set, empty tokens from leading or consecutive spaces count as words.
    """
    if keep_empty:
        words = F.filter(
            text.split_lowercase_tokens("text"), lambda token: ~text.is_link(token)
        )
    else:
        words = coalesce(
            F.filter(text.split_tokens(lower("text")), text.is_word), array()
        )
    with_words = stop_list.drop_elements(posts.withColumn("words", words), "words")
    return block_filter_pushdown(with_words, "words")


def explode_tokens(df: DataFrame, array_column: str) -> DataFrame:
    """Explode an array column into ``token`` rows. Empty and null arrays produce no rows."""
    return df.withColumn("token", explode(array_column)).drop(array_column)


def explode_slices(df: DataFrame, array_column: str, length: int) -> DataFrame:
    """Explode an array into consecutive slices of ``length`` elements. The last may be shorter."""
    start_expr = f"explode(sequence(1, size({array_column}), {length:d})) AS _start"
    return (
        df.filter(f"size({array_column}) > 0")
        .selectExpr("*", start_expr)
        .withColumn(array_column, expr(f"slice({array_column}, _start, {length:d})"))
        .drop("_start")
    )


def piece_occurrences(posts: DataFrame) -> DataFrame:
    """Return one row per raw ``token`` in the text, without filtering."""
    return posts.withColumn("token", explode(text.split_tokens("text")))


def token_occurrences(posts: DataFrame, stop_list: StopList) -> DataFrame:
    """Return one row per ``token`` occurrence, excluding noise and stop words."""
    return filter_noise_tokens(piece_occurrences(posts), stop_list)


def hashtag_occurrences(
    posts: DataFrame, stop_list: StopList, once: bool = False
) -> DataFrame:
    """Return one row per ``hashtag`` occurrence, deduplicated per post if ``once`` is set."""
    tokens = (
        array_distinct(text.split_tokens("text")) if once else text.split_tokens("text")
    )
    candidates = prefilter_hashtag_posts(posts).withColumn("hashtag", explode(tokens))
    return stop_list.drop_rows(candidates.filter(text.is_hashtag("hashtag")), "hashtag")


def dated_hashtag_occurrences(posts: DataFrame, stop_list: StopList) -> DataFrame:
    """Return one row per ``hashtag`` occurrence in posts with a valid timestamp."""
    return hashtag_occurrences(filter_valid_time(posts), stop_list)


def word_occurrences(
    posts: DataFrame, stop_list: StopList, keep_empty: bool = False
) -> DataFrame:
    """Return one row per ``word`` occurrence. See ``extract_words`` for ``keep_empty``."""
    return stop_list.drop_rows(word_candidates(posts, keep_empty), "word")


def word_candidates(
    posts: DataFrame, keep_empty: bool = False, once: bool = False
) -> DataFrame:
    """Return the rows of ``word_occurrences`` before stop word removal.

    If ``once`` is set, words are deduplicated within each post.
    """
    if keep_empty:
        tokens = text.split_lowercase_tokens("text")
        predicate = ~text.is_link("word")
    else:
        tokens = text.split_tokens(lower("text"))
        predicate = text.is_word("word")
    candidates = array_distinct(tokens) if once else tokens
    return posts.withColumn("word", explode(candidates)).filter(predicate)


def token_counts(posts: DataFrame, stop_list: StopList, *keys: str) -> DataFrame:
    """Count occurrences as ``n``, grouped by ``keys`` and ``token``.

    Raw tokens are aggregated first, so filters run per distinct token instead of per occurrence.
    """
    counts = count_by(piece_occurrences(posts), *keys, "token")
    return filter_noise_tokens(block_filter_pushdown(counts, "token"), stop_list)


def drop_stopword_counts(counts: DataFrame, stop_list: StopList) -> DataFrame:
    """Drop stop words from aggregated ``word_candidates``, checking each distinct word once."""
    return stop_list.drop_rows(block_filter_pushdown(counts, "word"), "word")


def prefilter_hashtag_posts(posts: DataFrame) -> DataFrame:
    """Keep posts containing '#'. The filter is pushed down to the scan, so others skip parsing."""
    return posts.filter("contains(text, '#')")


def filter_stopwords(tokens: DataFrame, stop_list: StopList) -> DataFrame:
    """Drop stop words. Punctuation is not stripped, so ``the,`` is kept."""
    return stop_list.drop_rows(tokens, "token")


def filter_noise_tokens(tokens: DataFrame, stop_list: StopList) -> DataFrame:
    """Drop stop words, single characters, HTML entities and tokens with an apostrophe."""
    return filter_stopwords(tokens.filter(~text.is_noise("token")), stop_list)


def filter_urls(tokens: DataFrame) -> DataFrame:
    """Drop URL tokens."""
    return tokens.filter(~text.is_link("token"))


def filter_hashtags(tokens: DataFrame, min_units: int = 1) -> DataFrame:
    """Keep tokens that start with '#' and have at least ``min_units`` UTF-16 code units."""
    return tokens.filter(
        text.has_hashtag_prefix("token") & text.has_utf16_units("token", min_units)
    )


def filter_mentions(tokens: DataFrame) -> DataFrame:
    """Keep tokens that start with '@'."""
    return tokens.filter(text.is_mention("token"))


def filter_keyword(tokens: DataFrame, keyword: str) -> DataFrame:
    """Keep tokens that contain ``keyword`` as a case-insensitive literal substring."""
    return tokens.filter(contains(lower("token"), lower(lit(keyword))))
