"""Synthetic-data tests for reposts, cascades, coordination, hotspots, outages and representative posts."""

import random
from itertools import combinations

import numpy as np
import pytest

from tagtide.analyses import coordination, diffusion, feed_health, hotspots, summaries
from tests import samples
from tests.compare import rows
from tests.samples import timestamp_at, post


def test_reposts_match_original_even_when_truncated_mid_hashtag(spark):
    long_text = "😀" * 125 + " #thunderstorm"
    truncated_repost = "RT @ann: " + "😀" * 125 + " #thu…"
    records = [
        post(long_text, id=2, screen_name="ann"),
        post(long_text + " again", id=3, screen_name="ann"),
        post("viral", id=4, screen_name="bob"),
        post("unnoticed", id=5, screen_name="bob"),
        *[post(truncated_repost, id=6)] * 2,
        post("RT @cy: its original is missing", id=7),
        post("RT @Bob: viral", id=8),
        *(post("RT @bob: viral", id=100 + n, user_id=n % 700) for n in range(3000)),
    ]
    assert rows(diffusion.most_reposted(samples.posts(spark, records))) == [
        (4, "bob", "viral", 3000, 700, 1),
        (2, "ann", long_text, 1, 0, 2),
    ]


def test_deep_cascade_resolves_to_its_root(spark, stop):
    chain = [
        post(f"#rain @U{n - 1}: @u{n - 2}", at=n, screen_name=f"u{n}")
        for n in range(70)
    ]
    edge_cases = [
        post("#rain @u5", at=5, screen_name="same_second"),
        post("#rain", at=90, screen_name="afterwards"),
        post("@u5", at=91, screen_name="afterwards"),
        post("@u5", at=0, screen_name="Follower"),
        post("#rain", at=90, screen_name="follower"),
    ]
    cascades_df = diffusion.hashtag_cascades(
        samples.posts(spark, chain + edge_cases), stop
    )
    assert {handle: rest for _, handle, _, *rest in rows(cascades_df)} == {
        **{f"u{n}": [f"u{n - 1}" if n else None, "u0", n] for n in range(70)},
        "same_second": [None, "same_second", 0],
        "afterwards": [None, "afterwards", 0],
        "follower": ["u5", "u0", 6],
    }


def test_coordinated_accounts_match_brute_force_reference(spark):
    rng = random.Random(2)
    postings = [
        (
            rng.choice("abcdefgh"),
            rng.randrange(80),
            rng.randrange(40) * 30 + rng.randrange(2),
        )
        for _ in range(300)
    ]
    matches_by_user = {user: set() for _, user, _ in postings}
    for (text_a, user_a, time_a), (text_b, user_b, time_b) in combinations(postings, 2):
        if text_a == text_b and user_a != user_b and abs(time_a - time_b) <= 60:
            matches_by_user[user_a].add((user_b, text_a))
            matches_by_user[user_b].add((user_a, text_a))
    components = {user: {user} for user in matches_by_user}
    for user, matches in matches_by_user.items():
        for (partner_a, _), (partner_b, _) in combinations(matches, 2):
            if partner_a == partner_b:
                merged = components[user] | components[partner_a]
                components |= dict.fromkeys(merged, merged)
    posts = samples.posts(
        spark, [post(text, at=second, user_id=user) for text, user, second in postings]
    )
    assert sorted(rows(coordination.find_coordinated_accounts(posts))) == [
        (
            user,
            *(len(set(values)) for values in zip(*matches)),
            min(components[user]),
            len(components[user]),
        )
        for user, matches in sorted(matches_by_user.items())
        if matches
    ]


def test_coordination_avoids_pair_explosion_on_viral_text(spark):
    viral_df = spark.range(100_000).selectExpr("id AS user_id", "'viral' AS text")
    coordinated_df = spark.range(3).selectExpr("id AS user_id", "'buy now' AS text")
    posts = viral_df.union(coordinated_df).selectExpr(
        "*", "timestamp_seconds(user_id % 60) AS ts", "0 AS local_ts"
    )
    grouped = coordination.find_coordinated_accounts(posts).groupBy(
        "n_partners", "n_texts", "n_members"
    )
    assert sorted(rows(grouped.count())) == [(99_999, 1, 1, 99_997), (99_999, 2, 3, 3)]


@pytest.mark.parametrize("min_posts", [5, 14])
def test_hotspots_match_reference_dbscan_including_pole_and_antimeridian(
    spark, min_posts
):
    rng = np.random.default_rng(min_posts)
    clusters = (
        rng.uniform(-1.2, 1.2, (40, 1, 2)) + rng.normal(0, 0.02, (40, 8, 2)) + [10, 45]
    )
    areas = [
        clusters.reshape(-1, 2),
        rng.normal([180, 0], 0.6, (300, 2)),
        rng.uniform([0, 89], [360, 90], (100, 2)),
    ]
    points = np.unique((np.vstack(areas) + 180) % 360 - 180, axis=0)
    weights = rng.integers(1, 3, len(points))

    lon, lat = np.radians(points).T
    haversine = np.sin((lat - lat[:, None]) / 2) ** 2
    haversine += (
        np.outer(np.cos(lat), np.cos(lat)) * np.sin((lon - lon[:, None]) / 2) ** 2
    )
    adjacency = 2 * 6371 * np.arcsin(np.sqrt(haversine)) <= 25
    core_mask = adjacency @ weights >= min_posts
    labels = np.arange(len(points), dtype=float)
    for _ in range(200):
        labels = np.where(adjacency & core_mask, labels, np.inf).min(axis=1)
    cluster_ids = {
        label: cluster_id
        for cluster_id, label in enumerate(np.unique(labels[core_mask]), 1)
    }

    input_rows = [
        (*point, weight) for point, weight in zip(points.tolist(), weights.tolist())
    ]
    points_df = samples.make_df(
        spark, "longitude double, latitude double, n_posts bigint", input_rows
    )
    assert len(cluster_ids) > 3
    assert sorted(rows(hotspots.find_hotspots(points_df, 25, min_posts))) == [
        (*point, is_core, cluster_ids.get(label))
        for point, is_core, label in zip(input_rows, core_mask, labels)
    ]


def test_detects_outage_of_three_low_volume_slots_between_normal_slots(spark):
    normal_posts = [post("", at=600 * slot) for slot in (1, 2, 6, 9) for _ in range(8)]
    isolated_posts = [
        post("", at=-6000),
        post("", at=600 * 3, delay=600),
        post("", at=600 * 30),
    ]
    late_posts = [
        post("", at=600 * 5, delay=600),
        post("", at=600 * 2, delay=2400),
        post("", received_at=None),
    ]
    outages_df = feed_health.detect_outages(
        samples.posts(spark, normal_posts + isolated_posts + late_posts)
    )
    assert rows(outages_df) == [(timestamp_at(1800), timestamp_at(3600), 1, 24.0, 1)]


def test_representative_post_is_most_similar_among_distinct_texts(spark, stop):
    texts = [
        "#rain wet cold",
        "#rain wet",
        "#rain cold",
        *["#rain buy now"] * 9,
        "#tie y",
        "#tie x",
        None,
    ]
    result_df = summaries.find_representative_posts(
        samples.posts(spark, map(post, texts)), stop
    )
    assert sorted(row[1:4] for row in rows(result_df)) == [
        ("#rain", 4, "#rain wet cold"),
        ("#tie", 2, "#tie x"),
    ]
