"""Plans for reposts, hashtag adoption cascades and coordinated posting."""

from pyspark.sql import DataFrame, SparkSession

from tagtide.analyses import coordination, diffusion
from tagtide.plans.sql import POSTS
from tagtide.sources.tables import Tables


def most_reposted_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Rank original posts by the number of reposts that quote them."""
    return diffusion.most_reposted(Tables(spark, folder).posts())


MOST_REPOSTED_POSTS_SQL = """
WITH originals AS (
    SELECT id, screen_name, text, 'RT @' || screen_name || ': ' || text AS whole,
           if(length(whole) > 140, whole[:139] || '…', whole) AS quote
    FROM raw_posts
    WHERE id IS NOT NULL AND screen_name IS NOT NULL AND NOT starts_with(text, 'RT @')
    QUALIFY row_number() OVER (PARTITION BY quote ORDER BY id, screen_name, text) = 1),
counts AS (
    SELECT o.id, o.screen_name, o.text,
           count(DISTINCT r.id) AS n_reposts, count(DISTINCT r.user_id) AS n_authors
    FROM originals o JOIN raw_posts r ON r.text = quote AND r.id IS NOT NULL GROUP BY ALL)
SELECT *, row_number() OVER (ORDER BY n_reposts DESC, id, screen_name, text) AS rank FROM counts"""


def hashtag_cascades(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each account's likely parent and root in each hashtag's adoption cascade."""
    tables = Tables(spark, folder)
    return diffusion.hashtag_cascades(tables.posts(), tables.stop_list())


HASHTAG_CASCADES_SQL = f"""{POSTS},
adopted AS (
    SELECT hashtag, lower(screen_name) AS handle, min(ts) AS first_ts
    FROM dated_tags WHERE screen_name != '' GROUP BY ALL),
mentions AS (
    SELECT lower(screen_name) AS handle, min(ts) AS since,
           lower(regexp_extract(piece, '^@([A-Za-z0-9_]+)', 1)) AS target
    FROM pieces WHERE ts IS NOT NULL GROUP BY ALL),
parents AS (
    SELECT a.hashtag, a.handle, first(b.handle ORDER BY b.first_ts DESC, b.handle) AS parent
    FROM adopted a JOIN mentions m ON m.handle = a.handle AND since <= a.first_ts
    JOIN adopted b ON b.handle = target AND b.hashtag = a.hashtag AND b.first_ts < a.first_ts
    GROUP BY ALL),
links AS MATERIALIZED (FROM adopted LEFT JOIN parents USING (hashtag, handle)),
chains AS (
    SELECT *, handle AS root, 0 AS depth FROM links WHERE parent IS NULL
    UNION ALL
    SELECT links.*, root, depth + 1
    FROM chains JOIN links ON links.hashtag = chains.hashtag AND links.parent = chains.handle)
FROM chains"""


def coordinated_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Find and group accounts that post identical text within a minute of each other."""
    return coordination.find_coordinated_accounts(Tables(spark, folder).posts())


COORDINATED_ACCOUNTS_SQL = rf"""{POSTS},
shares AS MATERIALIZED (
    SELECT DISTINCT a.user_id, b.user_id AS partner, text FROM posts a JOIN posts b USING (text)
    WHERE a.user_id != b.user_id AND abs(epoch(a.ts) - epoch(b.ts)) <= 60
      AND regexp_matches(text, '[^\x00-\x20]')),
links AS MATERIALIZED (SELECT user_id, partner FROM shares GROUP BY ALL HAVING count(*) > 1),
reach AS (
    SELECT DISTINCT user_id, user_id AS member FROM shares
    UNION SELECT reach.user_id, partner FROM reach JOIN links ON links.user_id = member)
FROM (SELECT user_id, count(DISTINCT partner) AS n_partners, count(DISTINCT text) AS n_texts
      FROM shares GROUP BY ALL)
JOIN (SELECT user_id, min(member) AS group_id, count(*) AS n_members FROM reach GROUP BY ALL)
USING (user_id)"""
