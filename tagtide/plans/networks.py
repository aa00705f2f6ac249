"""Query plans for the hashtag co-occurrence and mention graphs."""

from pyspark.sql import DataFrame, SparkSession

from tagtide.analyses import networks
from tagtide.plans.defaults import HASHTAG
from tagtide.plans.sql import POSTS
from tagtide.sources.tables import Tables

_EDGES = f"""{POSTS},
held AS (
    SELECT *, count(*) OVER (PARTITION BY hashtag) AS size
    FROM (SELECT DISTINCT row_no, hashtag FROM tags)),
edges AS (
    SELECT a.hashtag, b.hashtag AS other, count(*) AS n_posts,
           min(a.size + b.size) - count(*) AS n_either
    FROM held AS a JOIN held AS b USING (row_no) WHERE a.hashtag != b.hashtag
    GROUP BY a.hashtag, b.hashtag)"""


def hashtag_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return co-occurring hashtag pairs with their post count and Jaccard similarity."""
    tables = Tables(spark, folder)
    return networks.hashtag_pairs(tables.posts(), tables.stop_list())


HASHTAG_PAIRS_SQL = f"""{_EDGES}
SELECT hashtag AS hashtag_a, other AS hashtag_b, n_posts, n_posts / n_either AS jaccard
FROM edges WHERE hashtag < other"""


def hashtag_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster hashtags into connected components over strong co-occurrence edges."""
    tables = Tables(spark, folder)
    return networks.hashtag_clusters(tables.posts(), tables.stop_list())


HASHTAG_CLUSTERS_SQL = f"""{_EDGES},
reach AS (
    SELECT hashtag, hashtag AS origin FROM held
    UNION
    SELECT other, origin FROM reach JOIN edges USING (hashtag)
    WHERE n_posts >= 2 AND 10 * n_posts >= n_either AND origin < other)
SELECT hashtag, min(origin) AS cluster, count(*) OVER (PARTITION BY min(origin)) AS n_members
FROM reach GROUP BY hashtag"""


def hashtag_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Detect communities in the full hashtag co-occurrence graph."""
    tables = Tables(spark, folder)
    return networks.hashtag_communities(tables.posts(), tables.stop_list())


def hashtag_neighbourhood(spark: SparkSession, folder: str) -> DataFrame:
    """Find all hashtags reachable from the target hashtag by breadth-first search."""
    tables = Tables(spark, folder)
    return networks.hashtag_neighbourhood(tables.posts(), tables.stop_list(), HASHTAG)


HASHTAG_NEIGHBOURHOOD_SQL = f"""{_EDGES},
reach (hashtag, hops, via) USING KEY (hashtag) AS (
    SELECT DISTINCT hashtag, 0, NULL::VARCHAR FROM held WHERE hashtag = '{HASHTAG}'
    UNION ALL
    SELECT other, hops + 1, min(hashtag) FROM reach JOIN edges USING (hashtag)
    WHERE n_posts >= 2 AND other NOT IN (SELECT hashtag FROM recurring.reach)
    GROUP BY other, hops)
SELECT * FROM reach"""


def frequent_hashtag_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Find frequent itemsets of two to four hashtags that appear in the same post."""
    tables = Tables(spark, folder)
    return networks.frequent_hashtag_sets(tables.posts(), tables.stop_list())


FREQUENT_HASHTAG_SETS_SQL = f"""{_EDGES},
subsets AS (
    SELECT row_no, [hashtag] AS hashtags FROM held WHERE size >= 3
    UNION ALL
    SELECT row_no, list_append(hashtags, hashtag) FROM subsets JOIN held USING (row_no)
    WHERE size >= 3 AND len(hashtags) < 4 AND hashtag > hashtags[-1])
SELECT hashtags, count(*) AS n_posts FROM subsets WHERE len(hashtags) > 1 GROUP BY ALL
HAVING n_posts >= 3 AND 10000 * n_posts >= (SELECT count(DISTINCT row_no) FROM held)"""


def mention_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Rank accounts by PageRank in the mention graph."""
    return networks.mention_influence(Tables(spark, folder).posts())
