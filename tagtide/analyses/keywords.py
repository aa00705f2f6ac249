"""Keyword matching and word co-occurrence.

A word *matches* if it contains the keyword as a case-insensitive substring. A post's *weight* is
its number of matching words.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, lower

from tagtide.functions import text
from tagtide.functions.times import HOUR, slot_start
from tagtide.operators import tokens
from tagtide.operators.counts import count_by, sum_by
from tagtide.operators.once import block_filter_pushdown
from tagtide.operators.posts import filter_valid_time, with_slot
from tagtide.operators.ranking import ranking_order, number_rows, top_k_per
from tagtide.operators.stop_list import StopList
from tagtide.operators.watchlist import Watchlist
from tagtide.storage.scratch import checkpoint_with_metrics

_CONTAINS_KEYWORD_SQL = "contains(lower(text), keyword)"


def filter_by_keyword(posts: DataFrame, stop: StopList, keyword: str) -> DataFrame:
    """Return posts with a matching word, adding the ``matches`` array and ``weight``.

    Only texts that pass a substring prefilter are tokenized.
    """
    candidates = _with_keyword(posts, keyword).filter(_CONTAINS_KEYWORD_SQL)
    return _with_matches(candidates, stop).filter("weight > 0")


def filter_by_watchlist(
    posts: DataFrame, stop: StopList, watchlist: Watchlist
) -> DataFrame:
    """Like ``filter_by_keyword`` for a watchlist, with one row per post and matched ``keyword``."""
    return _with_matches(watchlist.find_keywords(posts), stop).filter("weight > 0")


def with_keyword_weights(posts: DataFrame, stop: StopList, keyword: str) -> DataFrame:
    """Add ``matches`` and ``weight`` to every post. Posts without a match have weight 0."""
    return _with_matches(
        _with_keyword(posts, keyword), stop, f"IF({_CONTAINS_KEYWORD_SQL}, text, '')"
    )


def _with_keyword(posts: DataFrame, keyword: str) -> DataFrame:
    if not keyword:
        raise ValueError("the keyword must not be empty")
    return posts.withColumn("keyword", lower(lit(keyword)))


def _with_matches(
    posts: DataFrame, stop: StopList, text_sql: str = "text"
) -> DataFrame:
    matching_tokens = expr(
        f"filter(split(lower({text_sql}), ' '), piece -> contains(piece, keyword))"
    )
    with_matches = posts.withColumn("matches", F.filter(matching_tokens, text.is_word))
    without_stopwords = block_filter_pushdown(
        stop.drop_elements(with_matches, "matches"), "matches"
    )
    return without_stopwords.selectExpr("*", "size(matches) AS weight")


def _weighted_words(
    posts: DataFrame, stop: StopList, *keys: str, keep_empty: bool
) -> DataFrame:
    """Sum occurrence weights as ``n``, grouped by ``keys`` and word."""
    counts = sum_by(
        tokens.word_candidates(posts, keep_empty), *keys, "word", of="weight"
    )
    return tokens.drop_stopword_counts(counts, stop)


def keyword_posts(posts: DataFrame, stop: StopList, keyword: str) -> DataFrame:
    """Return one row per matching word, as ``token``, with the post id and original text."""
    matched_posts = filter_by_keyword(posts, stop, keyword)
    return matched_posts.selectExpr(
        "id AS post_id", "text", "explode(matches) AS token"
    )


def keyword_cooccurrence(posts: DataFrame, stop: StopList, keyword: str) -> DataFrame:
    """Count words in matching posts, including the empty string, weighted by post weight."""
    return _weighted_words(
        filter_by_keyword(posts, stop, keyword), stop, keep_empty=True
    )


def keyword_ranked_words(posts: DataFrame, stop: StopList, keyword: str) -> DataFrame:
    """Return ``keyword_cooccurrence`` with a ``rank`` column, sorted by rank."""
    return number_rows(
        keyword_cooccurrence(posts, stop, keyword), ranking_order("word")
    )


def keyword_word_pairs(posts: DataFrame, stop: StopList, keyword: str) -> DataFrame:
    """Return ``keyword_cooccurrence`` grouped by ``token``, the word that matched the keyword."""
    token_weights = (
        filter_by_keyword(posts, stop, keyword)
        .selectExpr("text", "matches", "explode(array_distinct(matches)) AS token")
        .selectExpr(
            "text", "token", "size(filter(matches, form -> form = token)) AS weight"
        )
    )
    return _weighted_words(token_weights, stop, "token", keep_empty=True)


def keyword_word_lift(posts: DataFrame, stop: StopList, keyword: str) -> DataFrame:
    """Compute each word's lift: its probability in matching posts relative to all posts."""
    # Appending a space gives every post an empty token, whose counts provide both post totals.
    occurrences = with_keyword_weights(
        posts.filter("text IS NOT NULL"), stop, keyword
    ).selectExpr(
        "weight", "explode(array_distinct(split(lower(text) || ' ', ' '))) AS word"
    )
    counts = occurrences.groupBy("word").agg(
        expr("count_if(weight > 0) AS n_with"), expr("count(1) AS n_all")
    )
    counts, totals = checkpoint_with_metrics(
        counts.filter("n_with > 0"),
        matching="coalesce(max(n_with), 1)",
        posts="coalesce(max(n_all), 1)",
    )
    lift_sql = f"(n_with / {totals['matching']}) / (n_all / {totals['posts']})"
    word_counts = stop.drop_rows(counts.filter(text.is_word("word")), "word")
    return word_counts.selectExpr("*", f"{lift_sql} AS lift")


def watchlist_cooccurrence(
    posts: DataFrame, stop: StopList, watchlist: Watchlist, k: int = 20
) -> DataFrame:
    """Return the top ``k`` co-occurring words per watchlist keyword, weighted by post weight."""
    matched_posts = filter_by_watchlist(posts, stop, watchlist)
    counts = _weighted_words(matched_posts, stop, "keyword", keep_empty=False)
    return top_k_per(counts, ["keyword"], "word", k)


def watchlist_hourly_share(
    posts: DataFrame, stop: StopList, watchlist: Watchlist
) -> DataFrame:
    """Return the share of posts matching each watchlist keyword per UTC hour, including zeros."""
    valid_posts = filter_valid_time(posts.filter("text IS NOT NULL"))
    hourly_totals = count_by(with_slot(valid_posts, HOUR), "slot", name="n_total")
    matched_posts = with_slot(
        filter_valid_time(filter_by_watchlist(posts, stop, watchlist)), HOUR
    )
    return (
        watchlist.for_each_keyword(hourly_totals)
        .join(count_by(matched_posts, "keyword", "slot"), ["keyword", "slot"], "left")
        .withColumn("hour_start", slot_start("slot", HOUR))
        .selectExpr(
            "keyword",
            "hour_start",
            "coalesce(n, 0) AS n_posts",
            "n_total",
            "coalesce(n, 0) / n_total AS share",
        )
    )
