"""Graph analyses of hashtag co-occurrence and account mentions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower

from tagtide.functions import text
from tagtide.graphs.communities import find_communities
from tagtide.graphs.components import label_components, name_groups
from tagtide.graphs.pagerank import pagerank
from tagtide.graphs.search import breadth_first_search
from tagtide.operators import baskets, tokens
from tagtide.operators.lookup import Lookup
from tagtide.operators.stop_list import StopList


def _get_hashtag_sets(posts: DataFrame, stop: StopList) -> DataFrame:
    return baskets.build_distinct_baskets(
        tokens.extract_hashtags(tokens.prefilter_hashtag_posts(posts), stop), "hashtags"
    )


def _with_union_size(pairs: DataFrame, item_counts: Lookup) -> DataFrame:
    """Add ``n_either``, the number of posts that contain ``a`` or ``b``."""
    with_count_a = item_counts.join(pairs, item="a", n_posts="n_a")
    with_both_counts = item_counts.join(with_count_a, item="b", n_posts="n_b")
    return with_both_counts.selectExpr(
        "a", "b", "n_posts", "n_a + n_b - n_posts AS n_either"
    )


def hashtag_pairs(posts: DataFrame, stop: StopList) -> DataFrame:
    """Return co-occurring hashtag pairs with the Jaccard similarity of their post sets."""
    hashtag_sets = _get_hashtag_sets(posts, stop)
    item_counts = Lookup(baskets.count_items(hashtag_sets), "item")
    return _with_union_size(baskets.count_pairs(hashtag_sets), item_counts).selectExpr(
        "a AS hashtag_a", "b AS hashtag_b", "n_posts", "n_posts / n_either AS jaccard"
    )


def hashtag_clusters(
    posts: DataFrame, stop: StopList, min_posts: int = 2, one_in: int = 10
) -> DataFrame:
    """Cluster hashtags into connected components, each named after its smallest hashtag.

    An edge requires ``min_posts`` shared posts and a Jaccard similarity of at least 1 / ``one_in``.
    """
    hashtag_sets = _get_hashtag_sets(posts, stop)
    item_counts = Lookup(baskets.count_items(hashtag_sets), "item")
    frequent_pairs = baskets.find_frequent_pairs(hashtag_sets, min_posts)
    edges = _with_union_size(frequent_pairs, item_counts).filter(
        f"{one_in:d} * n_posts >= n_either"
    )
    components = label_components(item_counts.table.selectExpr("item AS node"), edges)
    return name_groups(components, "component").toDF("hashtag", "cluster", "n_members")


def hashtag_communities(posts: DataFrame, stop: StopList) -> DataFrame:
    """Detect densely connected communities in the full hashtag co-occurrence graph."""
    edges = baskets.count_pairs(_get_hashtag_sets(posts, stop)).toDF("a", "b", "weight")
    communities = name_groups(find_communities(edges), "community")
    return communities.toDF("hashtag", "community", "n_members")


def hashtag_neighbourhood(
    posts: DataFrame, stop: StopList, hashtag: str, min_posts: int = 2
) -> DataFrame:
    """Find hashtags reachable from ``hashtag`` via edges with at least ``min_posts`` shared posts."""
    hashtag_sets = _get_hashtag_sets(posts, stop)
    start_nodes = (
        baskets.explode_baskets(hashtag_sets)
        .filter(col("item") == hashtag)
        .selectExpr("item AS node")
    )
    edges = baskets.find_frequent_pairs(hashtag_sets, min_posts)
    return breadth_first_search(edges, start_nodes).toDF("hashtag", "hops", "via")


def frequent_hashtag_sets(
    posts: DataFrame,
    stop: StopList,
    min_posts: int = 3,
    one_in: int = 10_000,
    max_size: int = 4,
) -> DataFrame:
    """Find hashtag itemsets in at least ``min_posts`` posts and 1 / ``one_in`` of tagged posts."""
    hashtag_sets = _get_hashtag_sets(posts, stop)
    n_tagged = hashtag_sets.agg(F.sum("weight")).first()[0] or 0
    min_support = max(min_posts, -(-n_tagged // one_in))
    return baskets.find_frequent_itemsets(hashtag_sets, min_support, max_size).toDF(
        "hashtags", "n_posts"
    )


def mention_edges(posts: DataFrame) -> DataFrame:
    """Return distinct edges from author ``src`` to mentioned account ``dst``, without self-loops."""
    candidates = posts.filter("screen_name != '' AND contains(text, '@')")
    return (
        tokens.filter_mentions(tokens.piece_occurrences(candidates))
        .select(
            lower("screen_name").alias("src"),
            text.mentioned_handle("token").alias("dst"),
        )
        .filter("dst NOT IN ('', src)")
        .distinct()
    )


def mention_influence(posts: DataFrame) -> DataFrame:
    """Compute each account's PageRank in the mention graph."""
    return pagerank(mention_edges(posts)).toDF("handle", "in_degree", "score")
