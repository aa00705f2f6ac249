"""Plans for keyword and hashtag activity by country and coordinates."""

from pyspark.sql import DataFrame, SparkSession

from tagtide.analyses import geography, hotspots
from tagtide.operators.counts import count_by
from tagtide.plans.defaults import KEYWORD
from tagtide.plans.posts import LOCATED_POSTS
from tagtide.plans.sql import POSTS, top_k_sql
from tagtide.sources.tables import Tables


def count_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Count records per country, grouping records with no country under null."""
    return count_by(Tables(spark, folder).posts(), "country")


COUNT_BY_COUNTRY_SQL = f"{POSTS} SELECT country, count(*) AS n FROM source GROUP BY ALL"


def watchlist_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Return each watchlist keyword's occurrence count and rate per post, by country."""
    tables = Tables(spark, folder)
    return geography.watchlist_countries(
        tables.posts(), tables.stop_list(), tables.watchlist()
    )


WATCHLIST_COUNTRIES_SQL = f"""{POSTS},
counts AS (
    SELECT keyword, country, count(*) AS n
    FROM words JOIN keywords ON contains(word, keyword) GROUP BY ALL),
sizes AS (SELECT country, count(text) AS country_posts FROM posts GROUP BY ALL)
SELECT counts.*, country_posts, n / country_posts AS rate
FROM counts JOIN sizes ON counts.country IS NOT DISTINCT FROM sizes.country"""


def top_hashtags_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 hashtags per batch and country."""
    tables = Tables(spark, folder)
    return geography.top_hashtags_per_country(tables.posts(), tables.stop_list())


TOP_HASHTAGS_PER_COUNTRY_SQL = f"""{POSTS},
counts AS (SELECT batch, country, hashtag, count(*) AS n FROM tags GROUP BY ALL)
{top_k_sql("FROM counts", "hashtag", 10, per="batch, country")}"""


def hashtag_country_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Find where each hashtag first appeared and how long it took to reach other countries."""
    tables = Tables(spark, folder)
    return geography.country_spread(tables.posts(), tables.stop_list())


HASHTAG_COUNTRY_SPREAD_SQL = f"""{POSTS}
SELECT *, date_diff('second', min(first_ts) OVER (PARTITION BY hashtag), first_ts) AS lag_seconds,
       (row_number() OVER (PARTITION BY hashtag ORDER BY first_ts, country))::INT AS arrival
FROM (SELECT hashtag, country, count(*) AS n, min(ts) AS first_ts
      FROM dated_tags WHERE country != '' GROUP BY ALL)"""


def keyword_geo_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Count keyword occurrences per one-degree grid cell."""
    tables = Tables(spark, folder)
    return geography.keyword_grid(tables.posts(), tables.stop_list(), KEYWORD)


KEYWORD_GEO_GRID_SQL = f"""{LOCATED_POSTS}
SELECT lon_cell, lat_cell, count(DISTINCT row_no) AS n_posts, count(word) AS n
FROM located
LEFT JOIN (SELECT row_no, word FROM words WHERE contains(word, '{KEYWORD}')) USING (row_no)
WHERE point IS NOT NULL AND text IS NOT NULL GROUP BY ALL"""


def fill_country_from_points(spark: SparkSession, folder: str) -> DataFrame:
    """Impute the country from nearby posts for posts that have only coordinates."""
    return geography.impute_countries(Tables(spark, folder).posts())


FILL_COUNTRY_FROM_POINTS_SQL = f"""{LOCATED_POSTS},
unplaced AS (FROM located WHERE point IS NOT NULL AND coalesce(country, '') = ''),
voters AS (FROM located WHERE point IS NOT NULL AND country != ''),
ballots AS (
    SELECT post.row_no, post.id, post.longitude, post.latitude, voters.country,
           count(voters.row_no) AS votes
    FROM unplaced AS post LEFT JOIN voters
      ON abs(post.lon_cell - voters.lon_cell) <= 1 AND abs(post.lat_cell - voters.lat_cell) <= 1
    GROUP BY ALL)
SELECT * EXCLUDE (row_no) FROM ballots
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY votes DESC, country) = 1"""


def keyword_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the locations of keyword posts by density, separating hotspots from noise points."""
    tables = Tables(spark, folder)
    return hotspots.keyword_hotspots(tables.posts(), tables.stop_list(), KEYWORD)


KEYWORD_HOTSPOTS_SQL = f"""{POSTS},
located AS (
    SELECT [p FOR p IN [coordinates.coordinates, list_reverse(geo.coordinates)]
            IF len(p) = 2 AND abs(p[1]) <= 180 AND abs(p[2]) <= 90][1] AS p
    FROM posts WHERE row_no IN (SELECT row_no FROM words WHERE contains(word, '{KEYWORD}'))),
spots AS (SELECT p, count(*) AS n_posts FROM located WHERE p IS NOT NULL GROUP BY ALL),
near AS MATERIALIZED (
    SELECT a.p, b.p AS q, b.n_posts FROM spots a, spots b
    WHERE sin(radians(a.p[2] - b.p[2]) / 2) ^ 2
        + cos(radians(a.p[2])) * cos(radians(b.p[2])) * sin(radians(a.p[1] - b.p[1]) / 2) ^ 2
        <= sin(25 / 6371 / 2) ^ 2),
cores AS (SELECT p FROM near GROUP BY p HAVING sum(n_posts) >= 5),
near_cores AS MATERIALIZED (FROM near WHERE q IN (FROM cores)),
reach AS (
    SELECT p, p AS q FROM cores
    UNION SELECT reach.p, near_cores.q FROM reach JOIN near_cores ON near_cores.p = reach.q),
numbers AS (SELECT p AS q, dense_rank() OVER (ORDER BY min(q)) AS hotspot FROM reach GROUP BY p),
lowest AS (SELECT p, min(hotspot) AS hotspot FROM near JOIN numbers USING (q) GROUP BY p)
SELECT p[1] AS longitude, p[2] AS latitude, n_posts, p IN (FROM cores) AS core, hotspot
FROM spots LEFT JOIN lowest USING (p)"""
