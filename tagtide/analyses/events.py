"""Start, peak and end times of hashtag events. Posts without a valid timestamp are skipped."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, collect_set, expr

from tagtide.functions.times import DAY, HOUR, MINUTE
from tagtide.operators import series, tokens
from tagtide.operators.counts import count_by, span_by, sum_by
from tagtide.operators.lookup import Lookup
from tagtide.operators.once import with_materialized_column
from tagtide.operators.posts import ALL_HOURS, filter_valid_time, with_slot
from tagtide.operators.ranking import sort_by_count, top_k_per
from tagtide.operators.stop_list import StopList
from tagtide.operators.watchlist import Watchlist
from tagtide.storage.scratch import checkpoint_reliably

EPISODE_GAP_SECONDS = 30 * MINUTE

# Formatted with a hashtag and the raw timestamp strings of its first and last post.
_REPORT_TEMPLATE = "%s started at %s and ended at %s"

_SPAN_COVERS_SEGMENT_SQL = "span.first <= segment AND segment < span.after"


def event_timeframe(
    posts: DataFrame, stop: StopList, hours: tuple[int, int] = ALL_HOURS
) -> DataFrame:
    """Return ``event_timeframe_in_hours`` plus a ``report`` with the raw start and end timestamps.

    Occurrences are hash-aggregated by timestamp string, so only the rows at the top hashtag's
    first and last timestamps need sorting.
    """
    occurrences = tokens.dated_hashtag_occurrences(posts, stop)
    counts = checkpoint_reliably(
        count_by(occurrences, "hashtag", "created_at", "ts", "local_ts", name="uses")
    )
    top_counts = counts.join(
        broadcast(_get_top_hashtag_span(counts, hours, "uses")), "hashtag"
    )
    start_sql, end_sql = (
        f"min(created_at) FILTER (WHERE ts = {bound})"
        for bound in ("first_ts", "last_ts")
    )
    return (
        top_counts.filter("ts IN (first_ts, last_ts)")
        .groupBy("hashtag", "n", "first_ts", "last_ts")
        .agg(
            expr(
                f"format_string('{_REPORT_TEMPLATE}', hashtag, {start_sql}, {end_sql}) AS report"
            )
        )
    )


def event_timeframe_in_hours(
    posts: DataFrame, stop: StopList, hours: tuple[int, int]
) -> DataFrame:
    """Return the top hashtag within a range of local hours, with its time span over all hours."""
    return _get_top_hashtag_span(tokens.dated_hashtag_occurrences(posts, stop), hours)


def _get_top_hashtag_span(
    occurrences: DataFrame, hours: tuple[int, int], weight: str = "1"
) -> DataFrame:
    hour_filter = "hour(local_ts) BETWEEN {:d} AND {:d}".format(*hours)
    spans = occurrences.groupBy("hashtag").agg(
        expr(f"sum({weight}) FILTER (WHERE {hour_filter}) AS n"),
        expr("min(ts) AS first_ts"),
        expr("max(ts) AS last_ts"),
    )
    return sort_by_count(spans.filter("n > 0"), "hashtag").limit(1)


def lifespans(
    posts: DataFrame, stop: StopList, watchlist: Watchlist | None = None
) -> DataFrame:
    """Return each hashtag's first and last timestamp, optionally restricted to a watchlist."""
    occurrences = tokens.hashtag_occurrences(posts, stop)
    if watchlist is not None:
        occurrences = watchlist.keep_hashtags(occurrences)
    return span_by(filter_valid_time(occurrences), "hashtag").drop("n")


def timeline(posts: DataFrame, stop: StopList) -> DataFrame:
    """Count occurrences per hashtag and second."""
    return count_by(tokens.dated_hashtag_occurrences(posts, stop), "hashtag", "ts")


def growth_curves(posts: DataFrame, stop: StopList) -> DataFrame:
    """Return the ``timeline`` with each hashtag's running total and ``position`` (1 is latest)."""
    return _build_cumulative_timeline(posts, stop).selectExpr(
        "hashtag", "ts", "n", "running_n", "total_rows - running_rows + 1 AS position"
    )


def percentile_spans(posts: DataFrame, stop: StopList) -> DataFrame:
    """Return the exact timestamps when each hashtag reached 5%, 50% and 95% of its occurrences."""
    return (
        _build_cumulative_timeline(posts, stop)
        .groupBy("hashtag")
        .agg(
            expr("sum(n) AS n"),
            expr("min(ts) FILTER (WHERE 20 * running_n >= total_n) AS start_ts"),
            expr("min(ts) FILTER (WHERE 2 * running_n >= total_n) AS middle_ts"),
            expr("min(ts) FILTER (WHERE 20 * running_n >= 19 * total_n) AS end_ts"),
        )
    )


def _build_cumulative_timeline(posts: DataFrame, stop: StopList) -> DataFrame:
    return series.running_totals(
        timeline(posts, stop), "hashtag", "unix_seconds(ts)", DAY
    )


def episodes(
    posts: DataFrame, stop: StopList, gap_seconds: int = EPISODE_GAP_SECONDS
) -> DataFrame:
    """Sessionize each hashtag's timeline using an inactivity gap of ``gap_seconds``."""
    spans = series.preaggregate_spans(
        tokens.dated_hashtag_occurrences(posts, stop), "hashtag", gap_seconds
    )
    return series.merge_spans(spans, "hashtag", gap_seconds)


def peak_windows(
    posts: DataFrame, stop: StopList, window_seconds: int = HOUR
) -> DataFrame:
    """Return the sliding window of ``window_seconds`` with the most occurrences per hashtag."""
    return (
        series.sliding_totals(timeline(posts, stop), "hashtag", window_seconds)
        .groupBy("hashtag")
        .agg(
            expr("min_by(ts, struct(-window_n, ts)) AS peak_start"),
            expr("max(window_n) AS peak_n"),
            expr("sum(n) AS n"),
        )
    )


def words_during_events(
    posts: DataFrame, stop: StopList, watchlist: Watchlist, k: int = 10
) -> DataFrame:
    """Return the top ``k`` words of all posts, tagged or not, in each watched hashtag's time span.

    Span boundaries split each day into segments that are fully inside or outside every span. Words
    are counted once per segment, then summed per event. Overlapping spans therefore neither
    duplicate posts nor require a range join.
    """
    posts_by_day = with_slot(filter_valid_time(posts).select("ts", "text"), DAY)
    span_lookup = Lookup(
        spans_by_day(lifespans(posts, stop, watchlist), posts_by_day), "slot"
    )
    segment_start = expr("array_max(filter(cuts, cut -> cut <= unix_seconds(ts)))")
    segmented = with_materialized_column(
        span_lookup.join(posts_by_day), "segment", segment_start
    )
    event_posts = segmented.filter(
        f"exists(spans, span -> {_SPAN_COVERS_SEGMENT_SQL})"
    ).select("slot", "segment", "text")
    word_counts = count_by(
        tokens.word_candidates(event_posts), "slot", "segment", "word"
    )
    segment_counts = checkpoint_reliably(
        tokens.drop_stopword_counts(word_counts, stop).selectExpr(
            "*", "sum(n) OVER (PARTITION BY word) AS overall"
        )
    )

    # The k-th highest count in any segment is a lower bound on the event's k-th highest count.
    # Long-tail words with a lower overall count cannot reach the top k, so prune before summing.
    kth_words = top_k_per(segment_counts, ["slot", "segment"], "word", k).filter(
        f"rank = {k:d}"
    )
    lower_bounds = (
        _join_segments_to_events(kth_words, span_lookup)
        .groupBy("hashtag")
        .agg(expr("max(n) AS floor"))
    )
    candidates = (
        Lookup(lower_bounds, "hashtag")
        .join(_join_segments_to_events(segment_counts, span_lookup), "left")
        .filter("overall >= coalesce(floor, 0)")
    )
    return top_k_per(sum_by(candidates, "hashtag", "word"), ["hashtag"], "word", k)


def _join_segments_to_events(
    segment_counts: DataFrame, span_lookup: Lookup
) -> DataFrame:
    """Return each segment row once per covering span, with that span's ``hashtag``."""
    with_spans = span_lookup.join(segment_counts).selectExpr(
        *segment_counts.columns, "explode(spans) AS span"
    )
    return with_spans.filter(_SPAN_COVERS_SEGMENT_SQL).select(
        *segment_counts.columns, "span.hashtag"
    )


def spans_by_day(spans: DataFrame, posts: DataFrame) -> DataFrame:
    """Return the ``spans`` overlapping each day ``slot``, with their boundaries as ``cuts``.

    Days without posts are omitted, so an outlier date adds one day rather than the whole range.
    """
    span_sql = "struct(hashtag, unix_seconds(first_ts) AS first, unix_seconds(last_ts) + 1 AS after)"
    days_sql = f"filter(active, day -> span.first < (day + 1) * {DAY} AND day * {DAY} < span.after)"
    return (
        spans.selectExpr(f"{span_sql} AS span")
        .withColumn("active", posts.agg(collect_set("slot")).scalar())
        .selectExpr("span", f"explode({days_sql}) AS slot")
        .groupBy("slot")
        .agg(expr("collect_list(span) AS spans"))
        .selectExpr("*", "array_distinct(spans.first || spans.after) AS cuts")
    )
