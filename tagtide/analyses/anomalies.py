"""Anomaly detection, event detection and similarity search on hashtag time series."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, expr

from tagtide.functions.times import HOUR, slot_start
from tagtide.graphs.components import label_components
from tagtide.operators import baskets, tokens
from tagtide.operators.counts import count_by
from tagtide.operators.lookup import Lookup
from tagtide.operators.posts import filter_valid_time, with_hour, with_slot
from tagtide.operators.series import trailing_window_sql
from tagtide.operators.stop_list import StopList
from tagtide.operators.watchlist import Watchlist
from tagtide.storage.scratch import checkpoint_reliably


def _count_hashtags_by_hour(posts: DataFrame, stop: StopList) -> DataFrame:
    return count_by(
        with_slot(tokens.dated_hashtag_occurrences(posts, stop), HOUR),
        "hashtag",
        "slot",
    )


def detect_bursts(
    posts: DataFrame, stop: StopList, hours: int = 24, z_threshold: int = 3
) -> DataFrame:
    """Return the UTC hours in which a hashtag's z-score exceeds ``z_threshold``.

    The mean and standard deviation cover the preceding ``hours`` hours, with missing hours counted
    as 0 and the standard deviation floored at 1. The comparison is rearranged to use integer
    arithmetic, so it is exact at the threshold.
    """
    decimal_n = "CAST(n AS decimal(12))"
    rolling_sums = _count_hashtags_by_hour(posts, stop).selectExpr(
        "*",
        f"CAST({trailing_window_sql('sum(n)', 'hashtag', hours)} AS decimal(16)) AS total",
        f"{trailing_window_sql(f'sum({decimal_n} * {decimal_n})', 'hashtag', hours)} AS squares",
    )
    scaled_stats = rolling_sums.selectExpr(
        "*",
        f"CAST({hours:d} * n - total AS decimal(16)) AS excess",
        f"{hours:d} * squares - total * total AS spread",
    )
    return (
        scaled_stats.filter(f"excess > {z_threshold * hours:d}")
        .filter(f"excess * excess > {z_threshold**2:d} * spread")
        .withColumn("hour_start", slot_start("slot", HOUR))
        .selectExpr(
            "hashtag",
            "hour_start",
            "n",
            f"double(total) / {hours:d} AS mean",
            f"sqrt(spread) / {hours:d} AS sd",
            f"excess / greatest(sqrt(spread), {hours:d}) AS score",
        )
    )


def detect_hourly_anomalies(
    posts: DataFrame, stop: StopList, threshold: int = 3
) -> DataFrame:
    """Detect spikes and drops in hashtag counts relative to the same local hour in all batches.

    The score is the deviation from the median divided by the median absolute deviation (MAD,
    floored at 1), so a single outlier day does not skew its own baseline. Returns rows whose
    absolute score exceeds ``threshold``.
    """
    occurrences = with_hour(tokens.dated_hashtag_occurrences(posts, stop))
    all_batches = posts.select("batch").distinct().agg(collect_list("batch")).scalar()
    # Counts that never exceed the threshold cannot deviate from their median by more than it, so
    # prune the long tail before zero-filling. Each group has one count per daily file.
    zero_filled = (
        count_by(occurrences, "hashtag", "hour", "batch")
        .groupBy("hashtag", "hour")
        .agg(expr("map_from_entries(collect_list(struct(batch, n))) AS counts"))
        .filter(f"array_max(map_values(counts)) > {threshold:d}")
        .withColumn("batches", all_batches)
        .selectExpr("hashtag", "hour", "counts", "explode_outer(batches) AS batch")
        .selectExpr(
            "hashtag",
            "hour",
            "batch",
            "coalesce(try_element_at(counts, batch), 0) AS n",
        )
    )
    hour_window = "OVER (PARTITION BY hashtag, hour)"
    return (
        zero_filled.selectExpr("*", f"median(n) {hour_window} AS median")
        .selectExpr("*", f"median(abs(n - median)) {hour_window} AS mad")
        .selectExpr("*", "(n - median) / greatest(mad, 1) AS score")
        .filter(f"abs(score) > {threshold:d}")
    )


def find_similar_hashtag_series(
    posts: DataFrame, stop: StopList, watchlist: Watchlist, threshold_percent: int = 70
) -> DataFrame:
    """Find hashtags whose hourly series resembles a watched hashtag's, by cosine similarity."""
    hourly_counts = checkpoint_reliably(
        _count_hashtags_by_hour(posts, stop).selectExpr(
            "*", "sum(double(n) * n) OVER (PARTITION BY hashtag) AS squares"
        )
    )
    member_sql = (
        "struct(hashtag AS watched, n AS watched_n, squares AS watched_squares)"
    )
    by_hour = watchlist.keep_hashtags(hourly_counts).groupBy("slot")
    watched_lookup = Lookup(
        by_hour.agg(expr(f"collect_list({member_sql}) AS members")), "slot"
    )
    similarities = (
        watched_lookup.join(hourly_counts)
        .selectExpr("hashtag", "n", "squares", "inline(members)")
        .filter("watched != hashtag")
        .groupBy("watched", "hashtag", "watched_squares", "squares")
        .agg(
            expr("sum(double(n) * watched_n) AS dot"), expr("count(1) AS shared_hours")
        )
        .selectExpr("*", "dot / sqrt(squares * watched_squares) AS cosine")
    )
    # Small series can fall exactly on the threshold, so use integer arithmetic for close cases.
    dot, squares, watched_squares = (
        f"CAST({name} AS decimal(16))" for name in ("dot", "squares", "watched_squares")
    )
    threshold = threshold_percent / 100
    exceeds_threshold = (
        f"IF(abs(cosine - {threshold}D) < 1e-9 AND greatest(squares, watched_squares) < 1e15, "
        f"10000 * {dot} * {dot} > {threshold_percent**2:d} * {squares} * {watched_squares}, "
        f"cosine > {threshold}D)"
    )
    return similarities.filter(exceeds_threshold).select(
        "watched", "hashtag", "cosine", "shared_hours"
    )


def detect_events(
    posts: DataFrame,
    stop: StopList,
    min_posts: int = 3,
    factor: int = 3,
    hours: int = 24,
) -> DataFrame:
    """Detect events as connected components of hashtag bursts, without a watchlist.

    A burst is a hashtag and UTC hour with at least ``min_posts`` posts and more than ``factor``
    times its mean over the preceding ``hours`` hours. Two bursts are connected if they have the
    same hashtag in adjacent hours, or share an hour and at least 25% of the smaller burst's posts.
    """
    tagged_posts = tokens.extract_hashtags(
        with_slot(filter_valid_time(tokens.prefilter_hashtag_posts(posts)), HOUR), stop
    )
    hashtag_baskets = baskets.build_distinct_baskets(tagged_posts, "hashtags", "slot")
    bursts = (
        baskets.count_items(hashtag_baskets, "slot")
        .selectExpr(
            "*", f"{trailing_window_sql('sum(n_posts)', 'item', hours)} AS n_before"
        )
        .filter(
            f"n_posts >= {min_posts:d} AND {hours:d} * n_posts > {factor:d} * n_before"
        )
    )
    # Collapse a hashtag's bursts in consecutive hours into one graph node (gaps and islands).
    run_id_sql = (
        "concat(item, ' ', slot - row_number() OVER (PARTITION BY item ORDER BY slot))"
    )
    burst_lookup = Lookup(
        bursts.selectExpr("slot", "item", "n_posts", f"{run_id_sql} AS node"),
        "slot",
        "item",
    )
    burst_items = burst_lookup.join(
        baskets.explode_baskets(hashtag_baskets)
    ).selectExpr("basket", "weight", "slot", "struct(node, n_posts) AS item")
    edges = (
        baskets.count_pairs(baskets.regroup_baskets(burst_items, "slot"), "slot")
        .filter("4 * n_posts >= least(a.n_posts, b.n_posts)")
        .selectExpr("a.node AS a", "b.node AS b")
    )
    return (
        label_components(burst_lookup.table, edges)
        .groupBy("component")
        .agg(
            slot_start("min(slot)", HOUR).alias("first_hour"),
            slot_start("max(slot)", HOUR).alias("last_hour"),
            expr("sort_array(collect_set(item)) AS hashtags"),
            expr("count(1) AS n_bursts"),
        )
        .drop("component")
    )
