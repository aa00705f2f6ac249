"""Plans for feed outages, late-arriving posts and automated accounts."""

from pyspark.sql import DataFrame, SparkSession

from tagtide.analyses import feed_health
from tagtide.plans.sql import POSTS
from tagtide.sources.tables import Tables


def arrival_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distribution of post arrival delays for each batch."""
    return feed_health.arrival_delays(Tables(spark, folder).posts())


ARRIVAL_DELAYS_SQL = f"""{POSTS},
waits AS (SELECT batch, epoch(received_at) - epoch(ts) AS waited FROM posts WHERE ts IS NOT NULL),
counts AS (
    SELECT batch,
           CASE WHEN waited < 0 THEN 'early' WHEN waited <= 60 THEN 'minute'
                WHEN waited <= 3600 THEN 'hour' WHEN waited <= 86400 THEN 'day'
                WHEN waited > 86400 THEN 'later' ELSE 'unknown' END AS delay,
           count(*) AS n
    FROM waits GROUP BY ALL)
SELECT *, n / sum(n) OVER (PARTITION BY batch) AS share FROM counts"""


def scheduled_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Find accounts that post on a regular schedule."""
    return feed_health.find_scheduled_accounts(Tables(spark, folder).posts())


SCHEDULED_ACCOUNTS_SQL = f"""{POSTS},
habits AS (
    SELECT user_id, minute(ts), count(*) AS n, count(DISTINCT date_trunc('minute', ts)) AS active
    FROM posts WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL)
SELECT user_id, sum(n)::BIGINT AS n_posts, sum(active)::BIGINT AS n_minutes,
       sum(active * (active - 1)) / (n_minutes * (n_minutes - 1)) AS regularity
FROM habits GROUP BY user_id HAVING n_minutes >= 20 AND regularity >= 5 / 60"""


def feed_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Detect periods of very low feed volume and count their posts that arrived later."""
    return feed_health.detect_outages(Tables(spark, folder).posts())


FEED_OUTAGES_SQL = f"""{POSTS},
arrivals AS (SELECT *, floor(epoch(received_at) / 600)::BIGINT AS slot FROM posts),
slots AS (SELECT slot, count(*) AS n FROM arrivals WHERE slot IS NOT NULL GROUP BY ALL),
usual AS (SELECT median(n) AS usual FROM slots),
runs AS (
    SELECT lag(slot) OVER (ORDER BY slot) + 1 AS opens, slot AS closes, usual
    FROM slots, usual WHERE n >= usual / 4 QUALIFY closes - opens >= 3)
SELECT make_timestamp(opens * 600000000) AS start_ts, make_timestamp(closes * 600000000) AS end_ts,
       count(*) FILTER (slot >= opens AND slot < closes) AS n_received,
       usual * (closes - opens) AS n_expected,
       count(*) FILTER (slot >= closes AND epoch(ts) >= opens * 600 AND epoch(ts) < closes * 600)
           AS n_recovered
FROM runs, arrivals GROUP BY opens, closes, usual"""
