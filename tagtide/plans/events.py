"""Plans for hashtag timelines, lifespans and peaks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from tagtide.analyses import events
from tagtide.plans.defaults import MORNING_HOURS
from tagtide.plans.sql import POSTS, top_k_sql
from tagtide.sources.tables import Tables

_SPANS = "SELECT hashtag, min(ts) AS first_ts, max(ts) AS last_ts FROM dated_tags GROUP BY hashtag"
_WATCHED_SPANS = f"{_SPANS} HAVING hashtag IN (FROM watched_tags)"
_TIMELINE = f"{POSTS}, timeline AS (SELECT hashtag, ts, count(*) AS n FROM dated_tags GROUP BY ALL)"


def event_timeframe_in_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top hashtag in the morning hours, with its lifespan across all hours."""
    tables = Tables(spark, folder)
    return events.event_timeframe_in_hours(
        tables.posts(), tables.stop_list(), MORNING_HOURS
    )


EVENT_TIMEFRAME_IN_HOURS_SQL = f"""{POSTS}
SELECT hashtag,
       count(*) FILTER (hour(local_ts) BETWEEN {MORNING_HOURS[0]} AND {MORNING_HOURS[1]}) AS n,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM dated_tags GROUP BY hashtag HAVING n > 0 ORDER BY n DESC, hashtag LIMIT 1"""


def first_last_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first-seen and last-seen timestamps of every hashtag."""
    tables = Tables(spark, folder)
    return events.lifespans(tables.posts(), tables.stop_list())


FIRST_LAST_SEEN_SQL = POSTS + _SPANS


def hashtag_lifespan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first-seen and last-seen timestamps of each watchlist hashtag."""
    tables = Tables(spark, folder)
    return events.lifespans(tables.posts(), tables.stop_list(), tables.watchlist())


HASHTAG_LIFESPAN_SQL = POSTS + _WATCHED_SPANS


def sort_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Count occurrences per hashtag and second, sorted by descending timestamp."""
    tables = Tables(spark, folder)
    return events.timeline(tables.posts(), tables.stop_list()).orderBy(
        desc("ts"), "hashtag"
    )


SORT_TIMELINE_SQL = f"{_TIMELINE} SELECT * FROM timeline ORDER BY ts DESC, hashtag"


def count_by_second(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-second counts and running totals for each hashtag."""
    tables = Tables(spark, folder)
    return events.growth_curves(tables.posts(), tables.stop_list())


COUNT_BY_SECOND_SQL = f"""{_TIMELINE}
SELECT *, (sum(n) OVER (PARTITION BY hashtag ORDER BY ts))::BIGINT AS running_n,
       row_number() OVER (PARTITION BY hashtag ORDER BY ts DESC) AS position
FROM timeline"""


def hashtag_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each hashtag's occurrences into episodes using a 30-minute inactivity gap."""
    tables = Tables(spark, folder)
    return events.episodes(tables.posts(), tables.stop_list())


HASHTAG_EPISODES_SQL = f"""{_TIMELINE},
gaps AS (
    SELECT *, epoch(ts) - epoch(lag(ts) OVER (PARTITION BY hashtag ORDER BY ts)) AS gap
    FROM timeline),
numbered AS (
    SELECT *, 1 + count(*) FILTER (gap >= 1800) OVER (PARTITION BY hashtag ORDER BY ts) AS episode
    FROM gaps)
SELECT hashtag, episode, min(ts) AS first_ts, max(ts) AS last_ts, sum(n)::BIGINT AS n
FROM numbered GROUP BY ALL"""


def event_core_span(spark: SparkSession, folder: str) -> DataFrame:
    """Return each hashtag's start, median and end times, using percentiles to exclude outliers."""
    tables = Tables(spark, folder)
    return events.percentile_spans(tables.posts(), tables.stop_list())


EVENT_CORE_SPAN_SQL = f"""{POSTS}
SELECT hashtag, n, times[(n + 19) // 20] AS start_ts, times[(n + 1) // 2] AS middle_ts,
       times[(19 * n + 19) // 20] AS end_ts
FROM (SELECT hashtag, count(*) AS n, list(ts ORDER BY ts) AS times FROM dated_tags GROUP BY ALL)"""


def hashtag_peak_window(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 60-minute window with the most occurrences of each hashtag."""
    tables = Tables(spark, folder)
    return events.peak_windows(tables.posts(), tables.stop_list())


HASHTAG_PEAK_WINDOW_SQL = f"""{_TIMELINE},
windows AS (
    SELECT *, sum(n) OVER (PARTITION BY hashtag ORDER BY ts
                           RANGE BETWEEN CURRENT ROW AND INTERVAL 3599 SECONDS FOLLOWING) AS inside
    FROM timeline)
SELECT hashtag, first(ts ORDER BY inside DESC, ts) AS peak_start, max(inside)::BIGINT AS peak_n,
       sum(n)::BIGINT AS n
FROM windows GROUP BY hashtag"""


def words_during_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 words across all posts during each watchlist hashtag's lifespan."""
    tables = Tables(spark, folder)
    return events.words_during_events(
        tables.posts(), tables.stop_list(), tables.watchlist()
    )


WORDS_DURING_EVENTS_SQL = f"""{POSTS},
counts AS (
    SELECT hashtag, word, count(*) AS n
    FROM ({_WATCHED_SPANS}) JOIN words ON ts BETWEEN first_ts AND last_ts GROUP BY ALL)
{top_k_sql("FROM counts", "word", 10, per="hashtag")}"""
