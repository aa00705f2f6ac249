"""Streaming query plans. Each replays a table in arrival order and returns the final result."""

from pyspark.sql import DataFrame, SparkSession

from tagtide.plans.events import HASHTAG_EPISODES_SQL
from tagtide.plans.geography import WATCHLIST_COUNTRIES_SQL
from tagtide.plans.ingest import INGEST_POSTS_SQL
from tagtide.plans.sql import DUMPS, POSTS, top_k_sql
from tagtide.sources.tables import Tables
from tagtide.storage.scratch import new_scratch_path
from tagtide.streaming import posts, totals, windows
from tagtide.streaming.base import StreamingJob
from tagtide.streaming.feed import replay


def _create_job_folder(spark: SparkSession) -> str:
    return new_scratch_path(spark, "live").path


def _replay_posts(tables: Tables, job: StreamingJob) -> DataFrame:
    raw_posts = tables.read("raw_posts").select(
        "id", "created_at", "text", "place", "received_at"
    )
    return replay(raw_posts, "unix_seconds(received_at)", job)


def _replay_lines(tables: Tables, job: StreamingJob) -> DataFrame:
    return replay(tables.read("dump_lines"), "line_id", job)


def stream_ingest_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream dump lines into the typed post table with exactly-once semantics across restarts."""
    ingested_posts = _replay_lines(
        Tables(spark, folder), posts.StreamingIngest(spark, _create_job_folder(spark))
    )
    return ingested_posts.select("line_id", "post_id", "text", "ts", "country", "batch")


STREAM_INGEST_POSTS_SQL = f"""
SELECT line_id, post_id, text, ts, country, batch FROM ({INGEST_POSTS_SQL})"""


def stream_unique_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate redelivered posts in the feed."""
    return _replay_posts(
        Tables(spark, folder), posts.PostDeduplicator(spark, _create_job_folder(spark))
    )


STREAM_UNIQUE_POSTS_SQL = (
    "SELECT DISTINCT id, created_at, text FROM raw_posts WHERE id IS NOT NULL"
)


def stream_trending_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 tokens per one-hour window, sliding every 15 minutes."""
    tables = Tables(spark, folder)
    job = windows.TrendingWords(spark, _create_job_folder(spark), tables.stop_list())
    return _replay_posts(tables, job)


STREAM_TRENDING_WORDS_SQL = f"""{POSTS},
placed AS (
    SELECT token, time_bucket(INTERVAL 15 MINUTES, ts)
                  - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM tokens WHERE ts IS NOT NULL),
counts AS (SELECT window_start, token, count(*) AS n FROM placed GROUP BY ALL)
{top_k_sql("FROM counts", "token", 10, per="window_start")}"""


def stream_burst_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Emit an alert when a hashtag's 10-minute count spikes above its previous hour's total."""
    tables = Tables(spark, folder)
    return _replay_posts(
        tables,
        windows.BurstAlerts(spark, _create_job_folder(spark), tables.stop_list()),
    )


STREAM_BURST_ALERTS_SQL = f"""{POSTS},
slots AS (
    SELECT hashtag, time_bucket(INTERVAL 10 MINUTES, ts) AS slot_start, count(*) AS n
    FROM dated_tags GROUP BY ALL)
SELECT *, coalesce(sum(n) OVER (
    PARTITION BY hashtag ORDER BY slot_start
    RANGE BETWEEN INTERVAL 60 MINUTES PRECEDING AND INTERVAL 10 MINUTES PRECEDING
), 0)::BIGINT AS n_before
FROM slots QUALIFY n >= 3 AND n > n_before"""


def stream_event_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each hashtag into episodes, extending and merging them as late posts arrive."""
    tables = Tables(spark, folder)
    job = windows.EventEpisodes(spark, _create_job_folder(spark), tables.stop_list())
    return _replay_posts(tables, job)


STREAM_EVENT_EPISODES_SQL = f"SELECT * EXCLUDE (episode) FROM ({HASHTAG_EPISODES_SQL})"


def stream_hashtag_hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count hashtags per hour, with a separate count for posts arriving over an hour late."""
    tables = Tables(spark, folder)
    job = totals.HourlyHashtagCounts(
        spark, _create_job_folder(spark), tables.stop_list()
    )
    return _replay_posts(tables, job)


STREAM_HASHTAG_HOURLY_COUNTS_SQL = f"""{POSTS},
marked AS (SELECT *, coalesce(epoch(received_at) - epoch(ts) > 3600, false) AS late FROM dated_tags)
SELECT hashtag, date_trunc('hour', ts) AS hour_start,
       count(*) FILTER (NOT late) AS n, count(*) FILTER (late) AS n_late
FROM marked GROUP BY ALL"""


def stream_keyword_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain running counts per watchlist keyword and country."""
    tables = Tables(spark, folder)
    job = totals.KeywordCountries(
        spark, _create_job_folder(spark), tables.stop_list(), tables.watchlist()
    )
    return _replay_posts(tables, job)


STREAM_KEYWORD_COUNTRIES_SQL = (
    f"SELECT keyword, country, n FROM ({WATCHLIST_COUNTRIES_SQL})"
)


def stream_hashtag_counts_with_deletes(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain hashtag totals, retracting a post's counts when its delete notice arrives."""
    tables = Tables(spark, folder)
    job = totals.HashtagTotalsWithDeletes(
        spark, _create_job_folder(spark), tables.stop_list()
    )
    return _replay_lines(tables, job)


STREAM_HASHTAG_COUNTS_WITH_DELETES_SQL = f"""{DUMPS},
marked AS (SELECT hashtag, coalesce(id IN (SELECT deleted_id FROM source), false) AS gone FROM tags)
SELECT hashtag, count(*) FILTER (NOT gone) AS n, count(*) FILTER (gone) AS n_deleted
FROM marked GROUP BY ALL"""
