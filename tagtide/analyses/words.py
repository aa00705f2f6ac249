"""Token, word and phrase rankings: overall, per hour, per language and per daily file."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lower, transform, when

from tagtide.functions import text
from tagtide.functions.literals import in_strings_sql
from tagtide.functions.times import HOUR, slot_start
from tagtide.operators import baskets, tokens
from tagtide.operators.counts import count_by, sum_by
from tagtide.operators.lookup import Lookup
from tagtide.operators.once import block_filter_pushdown, with_materialized_column
from tagtide.operators.posts import (
    ALL_HOURS,
    filter_valid_time,
    filter_hours,
    with_hour,
    with_slot,
)
from tagtide.operators.ranking import ranking_order, number_rows, top_k, top_k_per
from tagtide.operators.series import trailing_window_sql
from tagtide.operators.stop_list import StopList


def trending_words(
    posts: DataFrame, stop: StopList, hours: tuple[int, int] = ALL_HOURS, k: int = 10
) -> DataFrame:
    """Return the ``k`` most frequent tokens in posts written within an hour range."""
    return top_k(tokens.token_counts(filter_hours(posts, *hours), stop), "token", k)


def trending_hashtag_tokens(
    posts: DataFrame, stop: StopList, hours: tuple[int, int] = ALL_HOURS, k: int = 50
) -> DataFrame:
    """Like ``trending_words`` for tokens starting with '#', even if short or containing a link."""
    raw_tokens = tokens.piece_occurrences(
        filter_hours(tokens.prefilter_hashtag_posts(posts), *hours)
    )
    occurrences = tokens.filter_noise_tokens(
        raw_tokens.filter(text.has_hashtag_prefix("token")), stop
    )
    return top_k(count_by(occurrences, "token"), "token", k)


def vocabulary(posts: DataFrame, stop: StopList) -> DataFrame:
    """Return every token with its count, rank and cumulative count in rank order."""
    return number_rows(
        tokens.token_counts(posts, stop), ranking_order("token"), running="n"
    )


def token_lists(posts: DataFrame, stop: StopList) -> DataFrame:
    """Return each post's raw tokens, hashtags and words (including empty ones) for downstream use."""
    extracted = tokens.extract_words(
        tokens.extract_hashtags(posts, stop), stop, keep_empty=True
    )
    return tokens.tokenize(extracted).select("id", "pieces", "hashtags", "words")


def mention_counts(posts: DataFrame, stop: StopList) -> DataFrame:
    """Count occurrences, posts and distinct authors for each mention as written."""
    candidates = posts.filter("contains(text, '@')")
    with_mentions = with_materialized_column(
        candidates, "found", F.filter(text.split_tokens("text"), text.is_mention)
    )
    # Append each post's distinct mentions to its full list to count occurrences and posts in one pass.
    exploded = with_mentions.selectExpr(
        "user_id",
        "size(found) AS n_found",
        "posexplode(found || array_distinct(found)) AS (place, token)",
    )
    author_counts = (
        tokens.filter_noise_tokens(exploded, stop)
        .groupBy(expr("token AS mention"), "user_id")
        .agg(
            expr("count_if(place < n_found) AS n"),
            expr("count_if(place >= n_found) AS n_posts"),
        )
    )
    return author_counts.groupBy("mention").agg(
        expr("sum(n) AS n"),
        expr("sum(n_posts) AS n_posts"),
        expr("count(user_id) AS n_authors"),
    )


def token_filter_audit(posts: DataFrame, stop: StopList) -> DataFrame:
    """Count raw tokens per batch, classified by the first text rule they match."""
    counts = stop.flag(
        count_by(tokens.piece_occurrences(posts), "batch", "token"), "token", "stopped"
    )
    kind = (
        when(expr("token = ''"), "empty")
        .when(col("stopped"), "stop")
        .when(text.is_short("token"), "short")
        .when(text.is_html_entity("token"), "entity")
        .when(text.has_apostrophe("token"), "apostrophe")
        .when(text.is_link("token"), "link")
        .when(text.has_hashtag_prefix("token"), "hashtag")
        .when(text.is_mention("token"), "mention")
        .otherwise("word")
    )
    return counts.groupBy("batch", kind.alias("kind")).agg(
        expr("sum(n) AS n"), expr("count(1) AS n_distinct")
    )


def top_words_per_time_frame(
    posts: DataFrame, stop: StopList, time_frames: DataFrame, k: int = 10
) -> DataFrame:
    """Compute ``trending_words`` for multiple hour ranges in one pass over the posts.

    ``time_frames`` has columns ``frame_id``, ``first_hour`` and ``last_hour``. A frame with
    reversed or null bounds produces no rows.
    """
    range_keys = ["first_hour", "last_hour"]
    clamped_frames = time_frames.filter(
        "first_hour <= last_hour AND first_hour <= 23 AND last_hour >= 0"
    )
    clamped_frames = clamped_frames.selectExpr(
        "frame_id",
        "greatest(first_hour, 0) AS first_hour",
        "least(last_hour, 23) AS last_hour",
    )
    # There are at most 300 distinct hour ranges, regardless of the number of frames.
    ranges = clamped_frames.select(*range_keys).distinct()
    range_hours = ranges.selectExpr(
        "*", "explode(sequence(first_hour, last_hour)) AS hour"
    )
    hourly_counts = tokens.token_counts(
        with_hour(filter_valid_time(posts)), stop, "hour"
    )
    counts = sum_by(
        hourly_counts.join(broadcast(range_hours), "hour"), *range_keys, "token"
    )
    top_tokens = top_k_per(counts, range_keys, "token", k)
    return clamped_frames.join(top_tokens, range_keys).select(
        "frame_id", "token", "n", "rank"
    )


def top_words_by_language(
    posts: DataFrame, stop: StopList, stop_by_lang: Mapping[str, StopList], k: int = 10
) -> DataFrame:
    """Return the top ``k`` tokens per language, using ``stop`` as the fallback stop list."""
    counts = block_filter_pushdown(
        count_by(tokens.piece_occurrences(posts), "lang", "token"), "token"
    )
    stop_by_predicate = {
        in_strings_sql("lang", [lang]): lang_stop_list
        for lang, lang_stop_list in stop_by_lang.items()
    }
    stop_by_predicate[f"{in_strings_sql('lang', stop_by_lang)} IS NOT TRUE"] = stop
    for predicate, stop_list in stop_by_predicate.items():
        flagged = stop_list.flag(counts, "token", "stopped")
        counts = flagged.filter(f"(stopped AND {predicate}) IS NOT TRUE").drop(
            "stopped"
        )
    return top_k_per(counts.filter(~text.is_noise("token")), ["lang"], "token", k)


def rising_words(posts: DataFrame, stop: StopList, k: int = 10) -> DataFrame:
    """Return the top ``k`` tokens per UTC hour by hour-over-hour growth, with add-one smoothing."""
    hourly_counts = tokens.token_counts(
        with_slot(filter_valid_time(posts), HOUR), stop, "slot"
    )
    rising_tokens = (
        hourly_counts.selectExpr(
            "*", f"{trailing_window_sql('sum(n)', 'token', 1)} AS n_before"
        )
        .filter("n > n_before")
        .selectExpr("*", "(n + 1) / (n_before + 1) AS growth")
    )
    return top_k_per(rising_tokens, ["slot"], "token", k, by="growth").select(
        slot_start("slot", HOUR).alias("hour_start"), "token", "n", "n_before", "rank"
    )


def trending_phrases(
    posts: DataFrame, stop: StopList, lengths: tuple[int, ...] = (2, 3), k: int = 10
) -> DataFrame:
    """Return the top ``k`` n-grams per batch and length. N-grams never span a non-word token."""
    nullable_words = transform(
        text.split_tokens(lower("text")), lambda token: when(text.is_word(token), token)
    )
    masked = stop.blank_elements(
        posts.select("batch", nullable_words.alias("words")), "words"
    )
    # Non-words and positions past the end of the text are null, which makes the whole n-gram null.
    ngrams_sql = ", ".join(
        f"struct({length:d} AS n_words, {_ngram_sql(length)} AS phrase)"
        for length in lengths
    )
    occurrences = (
        block_filter_pushdown(masked, "words")
        .selectExpr("*", "posexplode(words) AS (place, word)")
        .filter("word IS NOT NULL")
        .selectExpr("batch", f"inline(array({ngrams_sql}))")
        .filter("phrase IS NOT NULL")
    )
    counts = count_by(occurrences, "batch", "n_words", "phrase")
    return top_k_per(counts, ["batch", "n_words"], "phrase", k)


def _ngram_sql(length: int) -> str:
    return " || ' ' || ".join(
        f"get(words, place + {offset})" for offset in range(length)
    )


def stop_word_candidates(
    posts: DataFrame, stop: StopList, one_in: int = 100
) -> DataFrame:
    """Find words not in the stop list that occur in at least 1 / ``one_in`` of every batch's posts."""
    texts = posts.filter("text IS NOT NULL")
    batch_totals = Lookup(count_by(texts, "batch", name="n_texts"), "batch")
    counts = count_by(tokens.word_candidates(texts, once=True), "batch", "word")
    frequent_words = batch_totals.join(counts).filter(f"n * {one_in:d} >= n_texts")
    return (
        tokens.drop_stopword_counts(frequent_words, stop)
        .groupBy("word")
        .agg(
            expr("count(1) AS n_batches"),
            expr("sum(n) AS n_posts"),
            expr("min(n / n_texts) AS min_share"),
            expr("max(n / n_texts) AS max_share"),
        )
        .filter(f"n_batches = {batch_totals.n_rows}")
        .drop("n_batches")
    )


def word_pair_counts(posts: DataFrame, stop: StopList, min_posts: int = 5) -> DataFrame:
    """Return word pairs that co-occur in at least ``min_posts`` posts, at any distance."""
    word_sets = baskets.build_distinct_baskets(
        tokens.extract_words(posts, stop), "words"
    )
    return baskets.find_frequent_pairs(word_sets, min_posts).toDF(
        "word_a", "word_b", "n_posts"
    )
