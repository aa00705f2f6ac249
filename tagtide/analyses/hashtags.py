"""Hashtag counts, daily profiles and summary statistics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_contains,
    asc_nulls_last,
    contains,
    expr,
    lit,
    row_number,
)

from tagtide.functions import text
from tagtide.functions.times import DAY
from tagtide.operators import ranking, tokens
from tagtide.operators.counts import count_by, sum_by
from tagtide.operators.lookup import Lookup
from tagtide.operators.posts import (
    filter_key_equals,
    with_day_label,
    with_hour,
    with_minute_of_day,
    with_slot,
)
from tagtide.operators.series import count_vector, trailing_window_sql
from tagtide.operators.stop_list import StopList
from tagtide.storage.scratch import checkpoint_reliably

_PROFILE_KEYS = ("batch", "hashtag", "day_label")
_HASHTAGS_PER_ROW = 16


def get_hashtag_occurrences(
    posts: DataFrame, stop: StopList, hashtag: str
) -> DataFrame:
    """Return one row per occurrence of ``hashtag``, matched exactly."""
    candidates = posts.filter(contains("text", lit(hashtag)))
    return filter_key_equals(
        tokens.hashtag_occurrences(candidates, stop), "hashtag", hashtag
    )


def hourly_counts(posts: DataFrame, stop: StopList) -> DataFrame:
    """Count occurrences per batch, hashtag, day label and hour as written, omitting empty hours."""
    occurrences = with_hour(
        with_day_label(tokens.dated_hashtag_occurrences(posts, stop))
    )
    return count_by(occurrences, *_PROFILE_KEYS, "hour")


def hour_vectors(hourly: DataFrame) -> DataFrame:
    """Collect ``hourly_counts`` into a 24-element ``hours`` array per batch, hashtag and day label."""
    return count_vector(hourly, _PROFILE_KEYS, "hour", 24, "hours")


def hourly_profile(posts: DataFrame, stop: StopList, k: int = 10) -> DataFrame:
    """Return counts by hour as written for each batch's top ``k`` hashtags, per day label."""
    return hour_vectors(
        ranking.filter_top_k_series(hourly_counts(posts, stop), ["batch"], "hashtag", k)
    )


def minute_profile(posts: DataFrame, stop: StopList, k: int = 10) -> DataFrame:
    """Count the top ``k`` hashtags by minute of day and of hour to reveal scheduled posting."""
    occurrences = with_minute_of_day(tokens.dated_hashtag_occurrences(posts, stop))
    top_counts = ranking.filter_top_k_series(
        count_by(occurrences, "hashtag", "minute_of_day"), [], "hashtag", k
    )
    sum_over_hours_sql = "aggregate(sequence(0, 23), 0L, (n, hour) -> n + by_minute_of_day[hour * 60 + m])"
    return count_vector(
        top_counts, ["hashtag"], "minute_of_day", 1440, "by_minute_of_day"
    ).selectExpr(
        "hashtag",
        "aggregate(by_minute_of_day, 0L, (total, n) -> total + n) AS n",
        "by_minute_of_day",
        f"transform(sequence(0, 59), m -> {sum_over_hours_sql}) AS by_minute_of_hour",
    )


def time_rollup(posts: DataFrame, stop: StopList) -> DataFrame:
    """Roll up each hashtag's counts at four levels: total, batch, day label and hour."""
    keys = ["hashtag", "batch", "day_label", "hour"]
    grouping_sets = [keys[:depth] for depth in range(1, len(keys) + 1)]
    level_sql = "elt(bit_count(grouping_id()) + 1, 'hour', 'day', 'batch', 'total')"
    return (
        hourly_counts(posts, stop)
        .groupingSets(grouping_sets, *keys)
        .agg(expr(f"{level_sql} AS level"), expr("sum(n) AS n"))
        .select("level", *keys, "n")
    )


def occurrence_index(posts: DataFrame, stop: StopList) -> DataFrame:
    """Sort and number all hashtag occurrences by hashtag, timestamp and post id.

    Duplicates get a copy number as a tiebreaker, so a skewed key can span partitions.
    """
    counts = count_by(
        tokens.dated_hashtag_occurrences(posts, stop), "hashtag", "ts", "id"
    )
    replicated = ranking.replicate_rows(counts, "n", "copy")
    sort_order = [asc_nulls_last(name) for name in ("hashtag", "ts", "id", "copy")]
    return ranking.number_rows(replicated, sort_order, "position").select(
        "position", "hashtag", "ts", "id"
    )


def get_first_occurrences(occurrences: DataFrame) -> DataFrame:
    """Return each hashtag's earliest dated occurrence, breaking ties by id, author and text."""
    sort_columns = ("ts", "id", "user_id", "text")
    window = Window.partitionBy("hashtag").orderBy(*map(asc_nulls_last, sort_columns))
    ranked = occurrences.select(
        "hashtag", *sort_columns, row_number().over(window).alias("place")
    )
    return ranked.filter("place = 1").drop("place")


def top_words_of_hashtag(
    posts: DataFrame, stop: StopList, hashtag: str, k: int = 20
) -> DataFrame:
    """Return the top ``k`` words, including the empty string, in posts that contain ``hashtag``."""
    candidates = tokens.extract_hashtags(
        posts.filter(contains("text", lit(hashtag))), stop
    )
    return _get_top_words(
        candidates.filter(array_contains("hashtags", hashtag)), stop, k
    )


def top_words_if_seen(
    posts: DataFrame, stop: StopList, hashtag: str, k: int = 20
) -> DataFrame:
    """Return the top ``k`` words across all posts, or no rows if no post contains ``hashtag``."""
    hashtag_exists = not get_hashtag_occurrences(posts, stop, hashtag).isEmpty()
    return _get_top_words(posts.filter(lit(hashtag_exists)), stop, k)


def _get_top_words(posts: DataFrame, stop: StopList, k: int) -> DataFrame:
    counts = count_by(tokens.word_candidates(posts, keep_empty=True), "word")
    return ranking.top_k(tokens.drop_stopword_counts(counts, stop), "word", k)


def top_words_per_hashtag(posts: DataFrame, stop: StopList, k: int = 20) -> DataFrame:
    """Return the top ``k`` words per hashtag, counting a post once per distinct hashtag.

    Duplicate texts are processed once and weighted by their count. A text with many hashtags is
    spread across several tasks.
    """
    with_hashtags = tokens.extract_hashtags(tokens.prefilter_hashtag_posts(posts), stop)
    hashtag_sets = with_hashtags.selectExpr(
        "text", "array_distinct(hashtags) AS hashtags"
    )
    text_counts = count_by(
        tokens.explode_slices(hashtag_sets, "hashtags", _HASHTAGS_PER_ROW),
        "text",
        "hashtags",
    )
    occurrences = tokens.word_occurrences(text_counts, stop).selectExpr(
        "explode(hashtags) AS hashtag", "word", "n"
    )
    return ranking.top_k_per(
        sum_by(occurrences, "hashtag", "word"), ["hashtag"], "word", k
    )


def daily_rank_moves(posts: DataFrame, stop: StopList, k: int = 10) -> DataFrame:
    """Return the top ``k`` hashtags per UTC date, with previous-day rank and streak in days.

    The previous rank may be far outside the top ``k``. It is computed by counting higher-ranked
    hashtags, which avoids sorting the whole day.
    """
    occurrences = with_slot(tokens.dated_hashtag_occurrences(posts, stop), DAY)
    daily_counts = checkpoint_reliably(count_by(occurrences, "slot", "hashtag"))
    with_previous = daily_counts.selectExpr(
        "*", f"{trailing_window_sql('sum(n)', 'hashtag', 1)} AS n_before"
    )
    daily_top_k = (
        ranking.top_k_per(with_previous, ["slot"], "hashtag", k)
        .selectExpr(
            "*", "slot - row_number() OVER (PARTITION BY hashtag ORDER BY slot) AS run"
        )
        .selectExpr(
            "*", "row_number() OVER (PARTITION BY hashtag, run ORDER BY slot) AS streak"
        )
    )
    entry_sql = "struct(slot AS day, hashtag, n, rank, streak, n_before)"
    by_previous_day = daily_top_k.groupBy(expr("slot - 1 AS slot"))
    top_k_lookup = Lookup(
        by_previous_day.agg(expr(f"collect_list({entry_sql}) AS entries")), "slot"
    )
    ranked_at_or_above = (
        top_k_lookup.join(daily_counts)
        .selectExpr("hashtag", "n", "explode(entries) AS entry")
        .filter("entry.n_before > 0")
        .filter(
            "n > entry.n_before OR (n = entry.n_before AND hashtag <= entry.hashtag)"
        )
    )
    return (
        top_k_lookup.table.selectExpr("explode(entries) AS entry")
        .join(
            count_by(ranked_at_or_above, "entry", name="rank_before"), "entry", "left"
        )
        .selectExpr(
            "date_from_unix_date(int(entry.day)) AS post_date",
            "entry.hashtag",
            "entry.n",
            "entry.rank",
            "rank_before",
            "entry.streak",
        )
    )


def author_concentration(posts: DataFrame, stop: StopList) -> DataFrame:
    """Return each hashtag's post, author and repost counts, and its top author's share of posts."""
    authored_posts = posts.filter("user_id IS NOT NULL").withColumn(
        "is_repost", text.is_repost("text")
    )
    occurrences = tokens.hashtag_occurrences(authored_posts, stop, once=True)
    author_counts = occurrences.groupBy("hashtag", "user_id").agg(
        expr("count(1) AS n"), expr("count_if(is_repost) AS n_reposts")
    )
    return author_counts.groupBy("hashtag").agg(
        expr("sum(n) AS n_posts"),
        expr("count(1) AS n_authors"),
        expr("sum(n_reposts) AS n_reposts"),
        expr("min_by(user_id, struct(-n, user_id)) AS top_user_id"),
        expr("max(n) / sum(n) AS top_share"),
    )


def merge_spelling_variants(posts: DataFrame, stop: StopList) -> DataFrame:
    """Aggregate hashtags by stem, which normalizes case and trailing punctuation."""
    counts = count_by(tokens.hashtag_occurrences(posts, stop), "hashtag")
    return counts.groupBy(text.hashtag_stem("hashtag").alias("stem")).agg(
        expr("sum(n) AS n"),
        expr("count(1) AS n_spellings"),
        expr("min_by(hashtag, struct(-n, hashtag)) AS top_spelling"),
        expr("max(n) AS top_n"),
    )
