"""Test the operators against plain Python on both the small-input and large-input code paths."""

import random
from collections import Counter
from datetime import UTC
from itertools import accumulate, combinations

import pytest
from pyspark.sql.functions import spark_partition_id

from tagtide import StopList, Watchlist
from tagtide.analyses import keywords, words
from tagtide.operators import baskets, ranking, series, tokens
from tagtide.operators.lookup import Lookup, find_hot_keys, split_by_keys
from tagtide.sources.tables import Tables
from tests import samples
from tests.compare import rows


def to_multiset(df) -> Counter:
    return Counter(map(repr, rows(df)))


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_large_lookup_matches_plain_join(spark, tight_broadcasts, how):
    keys = [7] * 200 + [None] * 100 + [999] * 50 + list(range(100))
    facts_df = samples.make_df(
        spark, "key int, place int", [(key, i) for i, key in enumerate(keys)]
    )
    lookup_df = samples.make_df(
        spark, "key int, name string", [(k, f"n{k}") for k in range(1, 80, 2)]
    )
    joined_df = Lookup(lookup_df, "key").join(facts_df, how)
    assert to_multiset(joined_df) == to_multiset(facts_df.join(lookup_df, "key", how))


def test_hot_and_null_keys_are_excluded_from_shuffle(spark):
    facts_df = samples.make_df(
        spark, "key int", [(k,) for k in [7] * 20 + [None] * 10 + [1, 2]]
    )
    hot_df, remaining_df = split_by_keys(facts_df, find_hot_keys(facts_df, ["key"], 2))
    assert hot_df.count() == 30
    assert sorted(rows(remaining_df)) == [(1,), (2,)]


@pytest.mark.parametrize(
    "analysis",
    [
        words.trending_words,
        words.token_lists,
        words.trending_phrases,
        words.token_filter_audit,
    ],
)
def test_joined_stop_list_matches_inlined(spark, awkward, analysis):
    tables = Tables(spark, awkward)
    joined = StopList(tables.read("stop_words"), max_inline=2)
    expected = to_multiset(analysis(tables.posts(), tables.stop_list()))
    assert to_multiset(analysis(tables.posts(), joined)) == expected


def test_joined_watchlist_matches_inlined(spark, awkward):
    tables = Tables(spark, awkward)
    posts_df = tables.posts()
    stop = tables.stop_list()
    inlined = tables.watchlist()
    joined = Watchlist(tables.read("watch_terms"), max_inline=2)
    expected = to_multiset(keywords.watchlist_hourly_share(posts_df, stop, inlined))
    assert (
        to_multiset(keywords.watchlist_hourly_share(posts_df, stop, joined)) == expected
    )
    tags_df = tokens.hashtag_occurrences(posts_df, stop).select("hashtag", "id")
    assert to_multiset(joined.keep_hashtags(tags_df)) == to_multiset(
        inlined.keep_hashtags(tags_df)
    )


def test_rows_are_numbered_across_partitions_and_stay_in_order(spark, many_partitions):
    rng = random.Random(1)
    counts = [(f"w{i}", rng.choice([1, 1, 1, 2, 9])) for i in range(500)] + [(None, 2)]
    counts_df = samples.make_df(spark, "word string, n bigint", counts)
    numbered_df = ranking.number_rows(counts_df, ranking.ranking_order("word"))
    sorted_counts = sorted(counts, key=lambda row: (-row[1], row[0] is None, row[0]))
    assert rows(numbered_df) == [
        (*row, rank) for rank, row in enumerate(sorted_counts, start=1)
    ]
    assert numbered_df.select(spark_partition_id()).distinct().count() > 1
    assert rows(ranking.sort_by_count(counts_df, "word")) == sorted_counts


def test_replicate_rows_spreads_hot_key_across_partitions(spark):
    counts_df = samples.make_df(
        spark, "key string, n bigint", [("flood", 95), ("pair", 2), ("ten", 10)]
    )
    copies_df = ranking.replicate_rows(counts_df, "n", "copy", per_task=10)
    expected = [(key, copy) for key, n in rows(counts_df) for copy in range(1, n + 1)]
    assert sorted(rows(copies_df)) == expected
    assert (
        copies_df.filter("key = 'flood'")
        .select(spark_partition_id())
        .distinct()
        .count()
        > 1
    )


def test_running_totals_accumulate_across_blocks(spark):
    steps = sorted(random.Random(2).sample(range(-50, 50), 40))
    counts_df = samples.make_df(
        spark, "key int, step int, n bigint", [(1, s, s % 7) for s in steps]
    )
    totals_df = series.running_totals(counts_df, "key", "step", block_size=8).orderBy(
        "step"
    )
    running = list(accumulate(step % 7 for step in steps))
    expected = [
        (total, row_num, running[-1], 40)
        for row_num, total in enumerate(running, start=1)
    ]
    assert (
        rows(totals_df.select("running_n", "running_rows", "total_n", "total_rows"))
        == expected
    )


def test_sliding_totals_include_the_start_and_exclude_the_end(spark):
    seconds = sorted(random.Random(3).sample(range(100), 45))
    data = [
        ("k", samples.timestamp_at(second).replace(tzinfo=UTC), second + 1)
        for second in seconds
    ]
    counts_df = samples.make_df(spark, "key string, ts timestamp, n bigint", data)
    totals_df = (
        series.sliding_totals(counts_df, "key", 10).orderBy("ts").select("window_n")
    )
    assert rows(totals_df) == [
        (sum(s + 1 for s in seconds if 0 <= s - t < 10),) for t in seconds
    ]


def test_count_vector_fills_gaps_at_both_ends(spark):
    data = [("a", 0, 5), ("a", 4, 1), ("b", 2, 7)]
    counts_df = samples.make_df(spark, "key string, slot int, n bigint", data)
    vectors_df = series.count_vector(counts_df, ["key"], "slot", 5, "vector")
    assert dict(rows(vectors_df)) == {"a": [5, 0, 0, 0, 1], "b": [0, 0, 7, 0, 0]}


@pytest.fixture(scope="module")
def item_lists() -> list[list[str]]:
    rng = random.Random(4)
    lists = [
        rng.choices("abcdefghijkl", k=rng.choice([0, 1, 3, 5, 25])) for _ in range(30)
    ]
    return lists + [["x", "y", "rare"]] + [["x", "y", "z"]] * 6


def count_itemsets(item_lists: list[list[str]], sizes: range) -> Counter:
    itemsets = [sorted(set(items)) for items in item_lists]
    return Counter(
        subset for items in itemsets for k in sizes for subset in combinations(items, k)
    )


def as_baskets(spark, item_lists):
    items_df = samples.make_df(
        spark, "found array<string>", [(items,) for items in item_lists]
    )
    return baskets.build_distinct_baskets(items_df, "found")


def test_tiling_large_baskets_emits_each_pair_once(spark, item_lists):
    pair_counts = Counter()
    pairs_df = baskets.pairs(as_baskets(spark, item_lists), tile_items=3)
    for a, b, weight in rows(pairs_df.select("a", "b", "weight")):
        pair_counts[a, b] += weight
    assert pair_counts == count_itemsets(item_lists, range(2, 3))


def test_frequent_itemsets_match_brute_force_counts(spark, item_lists):
    result_df = baskets.find_frequent_itemsets(
        as_baskets(spark, item_lists), min_posts=6, max_size=4
    )
    expected = {
        items: n
        for items, n in count_itemsets(item_lists, range(2, 5)).items()
        if n >= 6
    }
    assert {tuple(items): n for items, n in rows(result_df)} == expected
