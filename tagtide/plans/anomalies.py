"""Plans for burst, anomaly and event detection."""

from pyspark.sql import DataFrame, SparkSession

from tagtide.analyses import anomalies
from tagtide.plans.sql import POSTS
from tagtide.sources.tables import Tables

_HOURLY = f"""{POSTS},
hourly AS (
    SELECT hashtag, date_trunc('hour', ts) AS hour_start, count(*) AS n,
           count(DISTINCT row_no) AS n_posts
    FROM dated_tags GROUP BY ALL)"""

_DAY_BEFORE = """(PARTITION BY hashtag ORDER BY hour_start
    RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 HOUR PRECEDING)"""


def hashtag_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Find hours in which a hashtag's count spikes above its trailing 24-hour baseline."""
    tables = Tables(spark, folder)
    return anomalies.detect_bursts(tables.posts(), tables.stop_list())


HASHTAG_BURSTS_SQL = f"""{_HOURLY},
sums AS (
    SELECT *, coalesce(sum(n) OVER earlier, 0) AS total,
           24 * coalesce(sum(n * n) OVER earlier, 0) - total * total AS spread
    FROM hourly WINDOW earlier AS {_DAY_BEFORE})
SELECT hashtag, hour_start, n, total / 24 AS mean, sqrt(spread) / 24 AS sd,
       (n - mean) / greatest(sd, 1) AS score
FROM sums WHERE 24 * n - total > 72 AND (24 * n - total) * (24 * n - total) > 9 * spread"""


def hashtag_profile_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Detect spikes and drops in hashtag counts relative to the same hour across all batches."""
    tables = Tables(spark, folder)
    return anomalies.detect_hourly_anomalies(tables.posts(), tables.stop_list())


HASHTAG_PROFILE_ANOMALIES_SQL = f"""{POSTS},
counts AS (
    SELECT hashtag, hour(local_ts)::INT AS hour, batch, count(*) AS seen
    FROM dated_tags GROUP BY ALL),
grid AS (
    SELECT *, unnest((SELECT list(DISTINCT batch) FROM posts)) AS batch
    FROM (SELECT DISTINCT hashtag, hour FROM counts)),
centred AS (
    SELECT hashtag, hour, batch, coalesce(seen, 0) AS n,
           median(coalesce(seen, 0)) OVER (PARTITION BY hashtag, hour) AS median
    FROM grid LEFT JOIN counts USING (hashtag, hour, batch))
SELECT *, median(abs(n - median)) OVER (PARTITION BY hashtag, hour) AS mad,
       (n - median) / greatest(mad, 1) AS score
FROM centred QUALIFY abs(score) > 3"""


def hashtags_moving_together(spark: SparkSession, folder: str) -> DataFrame:
    """Find hashtags with hourly counts similar to a watchlist hashtag's. They need not co-occur."""
    tables = Tables(spark, folder)
    return anomalies.find_similar_hashtag_series(
        tables.posts(), tables.stop_list(), tables.watchlist()
    )


HASHTAGS_MOVING_TOGETHER_SQL = f"""{_HOURLY},
series AS (SELECT *, sum(n * n) OVER (PARTITION BY hashtag) AS squares FROM hourly),
products AS (
    SELECT a.hashtag AS watched, b.hashtag, a.squares * b.squares AS squares,
           sum(a.n * b.n) AS dot, count(*) AS shared_hours
    FROM series AS a JOIN series AS b USING (hour_start)
    WHERE a.hashtag IN (FROM watched_tags) AND a.hashtag != b.hashtag GROUP BY ALL)
SELECT watched, hashtag, dot / sqrt(squares) AS cosine, shared_hours
FROM products WHERE 100 * dot * dot > 49 * squares"""


def detect_events(spark: SparkSession, folder: str) -> DataFrame:
    """Detect events without a watchlist by clustering bursts that are adjacent or share posts."""
    tables = Tables(spark, folder)
    return anomalies.detect_events(tables.posts(), tables.stop_list())


DETECT_EVENTS_SQL = f"""{_HOURLY},
bursts AS MATERIALIZED (
    SELECT *, row_number() OVER () AS burst FROM hourly
    QUALIFY n_posts >= 3 AND 8 * n_posts > coalesce(sum(n_posts) OVER {_DAY_BEFORE}, 0)),
held AS (
    SELECT DISTINCT row_no, burst, n_posts FROM dated_tags JOIN bursts
      ON bursts.hashtag = dated_tags.hashtag AND hour_start = date_trunc('hour', ts)),
links AS (
    SELECT a.burst, b.burst AS other FROM bursts AS a JOIN bursts AS b USING (hashtag)
    WHERE abs(epoch(a.hour_start) - epoch(b.hour_start)) = 3600
    UNION
    SELECT a.burst, b.burst FROM held AS a JOIN held AS b USING (row_no)
    GROUP BY a.burst, b.burst HAVING 4 * count(*) >= min(least(a.n_posts, b.n_posts))),
reach AS (
    SELECT burst, burst AS origin FROM bursts
    UNION SELECT other, origin FROM reach JOIN links USING (burst) WHERE origin < other)
SELECT min(hour_start) AS first_hour, max(hour_start) AS last_hour,
       list_sort(list(DISTINCT hashtag)) AS hashtags, count(*) AS n_bursts
FROM bursts JOIN (SELECT burst, min(origin) AS event FROM reach GROUP BY ALL) USING (burst)
GROUP BY event"""
