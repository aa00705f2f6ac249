"""Clustering and next-day forecasting of hourly hashtag usage."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tagtide.operators import tokens
from tagtide.operators.counts import count_by
from tagtide.operators.posts import filter_valid_time, with_hour
from tagtide.operators.series import count_vector
from tagtide.operators.stop_list import StopList
from tagtide.storage.scratch import checkpoint_reliably

Centroids = dict[int, list[float]]


def cluster_hourly_profiles(
    posts: DataFrame,
    stop: StopList,
    k: int = 4,
    min_count: int = 10,
    tolerance: float = 0.01,
) -> DataFrame:
    """Cluster hashtags by their hourly usage distribution with k-means.

    Hours are taken as written in the timestamp. Clusters are initialized from ``k`` equal ranges of
    the peak hour, so the result is deterministic and never worse than that assignment. Iteration
    stops once the fraction of hashtags closer to another centroid is at most ``tolerance``. Only
    per-cluster aggregates are collected to the driver.
    """
    hourly = count_by(
        with_hour(tokens.dated_hashtag_occurrences(posts, stop)), "hashtag", "hour"
    )
    profiles = checkpoint_reliably(
        count_vector(hourly, ["hashtag"], "hour", 24, "hours")
        .selectExpr("*", "aggregate(hours, 0L, (total, uses) -> total + uses) AS n")
        .filter(f"n >= {min_count:d}")
        .selectExpr("hashtag", "n", "transform(hours, uses -> uses / n) AS shape")
    )
    cluster_sql = f"int((array_position(shape, array_max(shape)) - 1) * {k:d} div 24)"
    centroids, _ = _update_centroids(profiles, cluster_sql, cluster_sql)
    while centroids:
        nearest_sql = _nearest_centroid_sql(centroids)
        next_centroids, moved_fraction = _update_centroids(
            profiles, cluster_sql, nearest_sql
        )
        if moved_fraction <= tolerance:
            break
        cluster_sql, centroids = nearest_sql, next_centroids
    centroids_sql = ", ".join(
        _array_sql(centroids.get(cluster, [])) for cluster in range(k)
    )
    assigned_centroid = f"array({centroids_sql})[cluster]"
    return profiles.selectExpr("*", f"{cluster_sql} AS cluster").selectExpr(
        "hashtag",
        "n",
        "cluster",
        f"sqrt({_squared_distance_sql(assigned_centroid)}) AS distance",
    )


def _update_centroids(
    profiles: DataFrame, old_sql: str, new_sql: str
) -> tuple[Centroids, float]:
    """Return the centroids for assignment ``new_sql`` and the fraction of profiles reassigned."""
    mean = f"array({', '.join(f'avg(shape[{hour}])' for hour in range(24))}) AS mean"
    clusters = (
        profiles.selectExpr("shape", f"{old_sql} AS before", f"{new_sql} AS cluster")
        .groupBy("cluster")
        .agg(
            expr(mean),
            expr("count(1) AS n"),
            expr("count_if(before != cluster) AS moved"),
        )
        .collect()
    )
    moved_fraction = sum(row.moved for row in clusters) / max(
        1, sum(row.n for row in clusters)
    )
    return {row.cluster: row.mean for row in clusters}, moved_fraction


def _nearest_centroid_sql(centroids: Centroids) -> str:
    candidates = ", ".join(
        f"struct({_squared_distance_sql(_array_sql(centroid))} AS distance, {cluster} AS cluster)"
        for cluster, centroid in centroids.items()
    )
    return f"array_min(array({candidates})).cluster"


def _squared_distance_sql(mean: str) -> str:
    return f"aggregate(zip_with(shape, {mean}, (x, y) -> x - y), 0D, (total, d) -> total + d * d)"


def _array_sql(values: list[float]) -> str:
    return (
        f"CAST(array({', '.join(f'{value!r}D' for value in values)}) AS array<double>)"
    )


def forecast_hours(posts: DataFrame, stop: StopList, target_batch: str) -> DataFrame:
    """Forecast one batch's hourly counts from the other batches, alongside the ``actual`` counts.

    Only hashtags that occur in every other batch are included. The baseline is each hour's mean
    count. A smoothed variant clips counts far above the hour's median, since spikes rarely repeat,
    and blends adjacent hours. It is used for a hashtag only if it significantly beats the baseline
    in leave-one-out cross-validation over the historical batches.
    """
    is_history = col("batch") != target_batch
    n_days = (
        filter_valid_time(posts).filter(is_history).select("batch").distinct().count()
    )
    occurrences = with_hour(tokens.dated_hashtag_occurrences(posts, stop))
    # The collected list is bounded: at most 24 entries per hashtag and daily file.
    recurring = (
        count_by(occurrences, "hashtag", "batch", "hour")
        .withColumn("is_history", is_history)
        .groupBy("hashtag")
        .agg(expr("collect_list(struct(batch, is_history, hour, n)) AS cells"))
        .filter(
            f"size(array_distinct(filter(cells, it -> it.is_history).batch)) = {max(n_days, 1)}"
        )
    )
    history_batches = "array_distinct(filter(cells, it -> it.is_history).batch)"
    folds = recurring.selectExpr(
        "*", f"explode(array_append({history_batches}, NULL)) AS trial"
    )
    forecasts = _with_smoothed_mean(_build_hourly_history(folds, n_days))

    per_fold = "OVER (PARTITION BY hashtag, trial)"
    gain = f"sum(pow(mean - actual, 2) - pow(smoothed - actual, 2)) {per_fold}"
    per_tag = "OVER (PARTITION BY hashtag)"
    is_significant = (
        f"avg(gain) {per_tag} > 2 * stddev(gain) {per_tag} / sqrt({max(n_days, 1)})"
    )
    return (
        forecasts.selectExpr(
            "*", f"IF(trial IS NOT NULL AND hour = 0, {gain}, NULL) AS gain"
        )
        .selectExpr("*", f"IF({is_significant}, smoothed, mean) AS forecast")
        .filter("trial IS NULL")
        .select("hashtag", "hour", "actual", "forecast")
    )


def _build_hourly_history(folds: DataFrame, n_days: int) -> DataFrame:
    """Return, per hour, the ``actual`` count of the held-out ``trial`` batch and the sorted counts
    of the other historical ``days``. A null ``trial`` denotes the target batch."""
    train = "filter(cells, it -> it.hour = hour AND it.is_history AND NOT it.batch <=> trial).n"
    holdout = "filter(cells, it -> it.hour = hour AND coalesce(it.batch = trial, NOT it.is_history)).n"
    hourly = folds.selectExpr("*", "explode(sequence(0, 23)) AS hour")
    return (
        hourly.selectExpr(
            "* EXCEPT (cells)",
            f"{train} AS seen",
            f"coalesce(get({holdout}, 0), 0) AS actual",
        )
        .selectExpr("*", f"{n_days} - int(trial IS NOT NULL) AS n_days")
        .filter("n_days > 0")
        .selectExpr(
            "*", "sort_array(array_repeat(0L, n_days - size(seen)) || seen) AS days"
        )
    )


def _with_smoothed_mean(hourly: DataFrame) -> DataFrame:
    """Add each hour's ``mean`` and ``smoothed`` mean.

    After clipping outliers, each level shrinks up to a third of the way toward the mean of the
    adjacent hours. Shrinkage is strongest for rare hashtags, whose hourly variation is mostly
    noise, and minimal for frequent ones.
    """
    median = "(days[(n_days - 1) div 2] + days[n_days div 2]) / 2"
    hour_window = "OVER (PARTITION BY hashtag, trial ORDER BY hour)"
    prev_level = f"coalesce(lag(level) {hour_window}, lead(level, 23) {hour_window})"
    next_level = f"coalesce(lead(level) {hour_window}, lag(level, 23) {hour_window})"
    return (
        # Clip spikes at twice the median plus three Poisson standard deviations.
        hourly.selectExpr("*", f"2 * {median} + 3 * sqrt({median} + 1) AS ceiling")
        .selectExpr(
            "*",
            "aggregate(days, 0D, (total, n) -> total + n) / n_days AS mean",
            "aggregate(days, 0D, (total, n) -> total + least(n, ceiling)) / n_days AS level",
        )
        .selectExpr("*", f"({prev_level} + {next_level}) / 2 - level AS pull")
        .selectExpr("*", "9 * (level + pull / 2 + 1) / n_days AS chance")
        .selectExpr(
            "*", "level + pull / 3 * chance / (chance + pull * pull) AS smoothed"
        )
    )
