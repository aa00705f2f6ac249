"""Keyword and hashtag usage by location. Countries are not normalized; null is its own group."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tagtide.analyses import keywords
from tagtide.operators import tokens
from tagtide.operators.counts import count_by, span_by, sum_by
from tagtide.operators.lookup import Lookup
from tagtide.operators.posts import assign_grid_cells
from tagtide.operators.ranking import ranking_order, number_rows, top_k_per
from tagtide.operators.stop_list import StopList
from tagtide.operators.watchlist import Watchlist

_CELL_COLUMNS = ("lon_cell", "lat_cell")


def keyword_countries(posts: DataFrame, stop: StopList, keyword: str) -> DataFrame:
    """Rank countries by the number of words matching a keyword, sorted by rank."""
    matching_posts = keywords.filter_by_keyword(posts, stop, keyword)
    return rank_countries(sum_by(matching_posts, "country", of="weight"))


def rank_countries(counts: DataFrame) -> DataFrame:
    """Add a ``rank`` column to per-country counts and sort by it."""
    return number_rows(counts, ranking_order("country")).withColumn(
        "rank", expr("int(rank)")
    )


def watched_country_counts(
    posts: DataFrame, stop: StopList, watchlist: Watchlist
) -> DataFrame:
    """Count matching words per watched keyword and country."""
    return sum_by(
        keywords.filter_by_watchlist(posts, stop, watchlist),
        "keyword",
        "country",
        of="weight",
    )


def watchlist_countries(
    posts: DataFrame, stop: StopList, watchlist: Watchlist
) -> DataFrame:
    """Return ``watched_country_counts`` with a per-post ``rate`` to normalize for country size."""
    country_totals = count_by(posts.filter("text IS NOT NULL"), "country").toDF(
        "sized", "country_posts"
    )
    return (
        watched_country_counts(posts, stop, watchlist)
        .join(country_totals, expr("country <=> sized"))
        .selectExpr(
            "keyword", "country", "n", "country_posts", "n / country_posts AS rate"
        )
    )


def top_hashtags_per_country(
    posts: DataFrame, stop: StopList, k: int = 10
) -> DataFrame:
    """Return the top ``k`` hashtags per batch and country."""
    counts = count_by(
        tokens.hashtag_occurrences(posts, stop), "batch", "country", "hashtag"
    )
    return top_k_per(counts, ["batch", "country"], "hashtag", k)


def country_spread(posts: DataFrame, stop: StopList) -> DataFrame:
    """Rank each hashtag's countries by first occurrence, with the lag from the earliest country."""
    occurrences = tokens.dated_hashtag_occurrences(posts.filter("country != ''"), stop)
    arrival_window = "OVER (PARTITION BY hashtag ORDER BY first_ts, country)"
    return span_by(occurrences, "hashtag", "country").selectExpr(
        "* EXCEPT (last_ts)",
        f"unix_seconds(first_ts) - unix_seconds(min(first_ts) {arrival_window}) AS lag_seconds",
        f"row_number() {arrival_window} AS arrival",
    )


def keyword_grid(posts: DataFrame, stop: StopList, keyword: str) -> DataFrame:
    """Count geotagged posts and matching words per one-degree grid cell."""
    geotagged = assign_grid_cells(posts.filter("text IS NOT NULL")).select(
        *_CELL_COLUMNS, "text"
    )
    return (
        keywords.with_keyword_weights(geotagged, stop, keyword)
        .groupBy(*_CELL_COLUMNS)
        .agg(expr("count(1) AS n_posts"), expr("sum(weight) AS n"))
    )


def impute_countries(posts: DataFrame) -> DataFrame:
    """Impute a geotagged post's missing country as the most common one in its 3 x 3 neighborhood.

    Votes are aggregated per cell before being exploded to neighbors, avoiding a self-join of posts.
    """
    geotagged = assign_grid_cells(posts)
    neighbor_votes = (
        count_by(geotagged.filter("country != ''"), *_CELL_COLUMNS, "country")
        .withColumn("lon_cell", expr("explode(sequence(lon_cell - 1, lon_cell + 1))"))
        .withColumn("lat_cell", expr("explode(sequence(lat_cell - 1, lat_cell + 1))"))
    )
    top_countries = top_k_per(
        sum_by(neighbor_votes, *_CELL_COLUMNS, "country"), _CELL_COLUMNS, "country", 1
    )
    missing_country = geotagged.filter("country IS NULL OR country = ''")
    return (
        Lookup(top_countries, *_CELL_COLUMNS)
        .join(
            missing_country.select("id", "longitude", "latitude", *_CELL_COLUMNS),
            "left",
        )
        .selectExpr("id", "longitude", "latitude", "country", "coalesce(n, 0) AS votes")
    )
