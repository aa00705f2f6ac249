"""Co-occurrence of items, such as words or hashtags, within posts.

A *basket* is the set of items in one post, so its size is bounded by text length rather than data
volume. Identical sets are deduplicated into one weighted basket, items below the minimum support
are pruned before pairs are generated, and pair generation for large baskets is distributed across
tasks. All three optimizations are exact.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id, sort_array

from tagtide.operators.counts import count_by, sum_by
from tagtide.operators.lookup import Lookup
from tagtide.operators.ranking import get_shuffle_partitions
from tagtide.storage.scratch import checkpoint_reliably

TILE_ITEMS = 256


def build_distinct_baskets(
    posts: DataFrame, items_col: str, *group_cols: str
) -> DataFrame:
    """Return an array column's distinct non-empty sets as ``basket``, ``items`` and ``weight``.

    ``weight`` is the number of posts with that set. Sets are deduplicated within ``group_cols``.
    """
    itemsets = posts.filter(f"size({items_col}) > 0").selectExpr(
        *group_cols, f"sort_array(array_distinct({items_col})) AS items"
    )
    weighted = count_by(itemsets, *group_cols, "items", name="weight")
    return checkpoint_reliably(
        weighted.withColumn("basket", monotonically_increasing_id())
    )


def explode_baskets(baskets: DataFrame) -> DataFrame:
    """Return one row per basket and ``item``."""
    return baskets.selectExpr("* EXCEPT (items)", "explode(items) AS item")


def regroup_baskets(basket_items: DataFrame, *group_cols: str) -> DataFrame:
    """Group exploded items back into baskets, dropping baskets with fewer than two items."""
    baskets = basket_items.groupBy("basket", "weight", *group_cols).agg(
        expr("collect_list(item) AS items")
    )
    return baskets.filter("size(items) > 1")


def count_items(baskets: DataFrame, *group_cols: str) -> DataFrame:
    """Return the post count ``n_posts`` for each ``item``."""
    return sum_by(
        explode_baskets(baskets), *group_cols, "item", of="weight", name="n_posts"
    )


def drop_rare_items(baskets: DataFrame, min_posts: int) -> DataFrame:
    """Drop items in fewer than ``min_posts`` posts, as no frequent itemset can contain them."""
    frequent_items = (
        count_items(baskets).filter(f"n_posts >= {min_posts:d}").select("item")
    )
    return regroup_baskets(
        Lookup(frequent_items, "item").join(explode_baskets(baskets), "semi")
    )


def pairs(baskets: DataFrame, tile_items: int = TILE_ITEMS) -> DataFrame:
    """Return one row per basket and item pair, with ``a`` < ``b``.

    Baskets larger than ``tile_items`` are split into blocks. Each pair of blocks forms a tile, and
    tiles are shuffled across tasks, so no row expands to more than one tile's pairs.
    """
    sorted_baskets = baskets.withColumn("items", sort_array("items"))
    small_baskets = sorted_baskets.filter(f"size(items) <= {tile_items:d}").selectExpr(
        "* EXCEPT (items)", "items AS _left", "items AS _right"
    )
    tiles = (
        sorted_baskets.filter(f"size(items) > {tile_items:d}")
        .selectExpr("*", f"explode(sequence(1, size(items), {tile_items:d})) AS _row")
        .selectExpr(
            "*", f"explode(sequence(_row, size(items), {tile_items:d})) AS _column"
        )
        .selectExpr(
            "* EXCEPT (items, _row, _column)",
            f"slice(items, _row, {tile_items:d}) AS _left",
            f"slice(items, _column, {tile_items:d}) AS _right",
        )
        .repartition(get_shuffle_partitions(baskets), "basket", "_left", "_right")
    )
    return (
        small_baskets.unionByName(tiles)
        .selectExpr("* EXCEPT (_left)", "explode(_left) AS a")
        .selectExpr("* EXCEPT (_right)", "explode(_right) AS b")
        .filter("a < b")
    )


def count_pairs(baskets: DataFrame, *group_cols: str) -> DataFrame:
    """Return the post count ``n_posts`` for each co-occurring item pair, with ``a`` < ``b``."""
    return sum_by(pairs(baskets), *group_cols, "a", "b", of="weight", name="n_posts")


def find_frequent_pairs(baskets: DataFrame, min_posts: int) -> DataFrame:
    """Like ``count_pairs``, but return only pairs that occur in at least ``min_posts`` posts.

    Most pairs fall below the threshold, so items are encoded as integers for counting and only
    the frequent pairs are decoded.
    """
    frequent_items = count_items(baskets).filter(f"n_posts >= {min_posts:d}")
    code_by_item = Lookup(
        frequent_items.selectExpr("item", "monotonically_increasing_id() AS code"),
        "item",
    )
    encoded = regroup_baskets(
        code_by_item.join(explode_baskets(baskets)).selectExpr(
            "basket", "weight", "code AS item"
        )
    )
    # Encoded baskets are so small that Spark would use too few partitions for pair generation.
    repartitioned = encoded.repartition(get_shuffle_partitions(baskets), "basket")
    frequent_pairs = count_pairs(repartitioned).filter(f"n_posts >= {min_posts:d}")
    item_by_code = code_by_item.keyed_by("code")
    decoded = item_by_code.join(
        item_by_code.join(frequent_pairs, code="a", item="x"), code="b", item="y"
    )
    return decoded.selectExpr("least(x, y) AS a", "greatest(x, y) AS b", "n_posts")


def find_frequent_itemsets(
    baskets: DataFrame, min_posts: int, max_size: int
) -> DataFrame:
    """Return sorted itemsets ``items`` of size 2 to ``max_size`` with ``n_posts`` >= ``min_posts``.

    Itemsets are mined level by level. For each frequent prefix in a basket, the basket is projected
    onto the items that extend the prefix to a frequent itemset. Pairs of those items are the
    candidates for the next level.
    """
    projected = drop_rare_items(baskets, min_posts).selectExpr(
        "*", "slice(items, 1, 0) AS prefix"
    )
    itemsets = None
    for size in range(2, max_size + 1):
        candidates = pairs(
            checkpoint_reliably(projected) if size < max_size else projected
        )
        support = sum_by(candidates, "prefix", "a", "b", of="weight", name="n_posts")
        frequent = Lookup(
            support.filter(f"n_posts >= {min_posts:d}"), "prefix", "a", "b"
        )
        level_itemsets = frequent.table.selectExpr(
            "prefix || array(a, b) AS items", "n_posts"
        )
        itemsets = (
            level_itemsets if itemsets is None else itemsets.unionByName(level_itemsets)
        )
        if size == max_size or frequent.n_rows == 0:
            return itemsets
        extensions = frequent.join(candidates, "semi").selectExpr(
            "basket", "weight", "prefix || array(a) AS prefix", "b AS item"
        )
        projected = regroup_baskets(extensions, "prefix")
    raise ValueError("max_size must be at least 2")
