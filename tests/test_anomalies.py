"""Boundary tests for anomaly thresholds and time gaps."""

from tagtide import Watchlist
from tagtide.analyses import anomalies, events, feed_health
from tests import samples
from tests.compare import rows
from tests.samples import timestamp_at, post

HOUR = 3600


def test_burst_score_must_be_strictly_above_three(spark, stop):
    # Twelve hourly counts of 4 and twelve of 0 give mean 2 and stddev 2, so the threshold is 8.
    history = [post("#even #over " * 4, at=hour * HOUR) for hour in range(0, 24, 2)]
    latest = post("#even " * 8 + "#over " * 9 + "#new3 " * 3, at=24 * HOUR)
    actual = rows(
        anomalies.detect_bursts(samples.posts(spark, [*history, latest]), stop)
    )
    assert [row for row in actual if row[1] == timestamp_at(24 * HOUR)] == [
        ("#over", timestamp_at(24 * HOUR), 9, 2.0, 2.0, 3.5)
    ]


def test_cosine_similarity_must_be_strictly_above_threshold(spark, stop):
    # (7, 7, 1, 1) has norm 10, so its cosine similarity with (1, 0, 0, 0) is exactly 0.7.
    series = {"#watched": [1, 0, 0, 0], "#limit": [7, 7, 1, 1], "#above": [7, 7, 1, 0]}
    posts = [
        post(f"{tag} " * n, at=hour * HOUR)
        for tag in series
        for hour, n in enumerate(series[tag])
    ]
    watchlist = Watchlist.of(spark, hashtags=["#watched"])
    result_df = anomalies.find_similar_hashtag_series(
        samples.posts(spark, posts), stop, watchlist
    )
    assert rows(result_df.select("hashtag", "shared_hours")) == [("#above", 1)]


def test_detects_drop_to_zero_in_batch_without_hashtags(spark, stop):
    posts = [post("#daily " * 9, batch=f"Day{day}") for day in (1, 2, 3)] + [
        {"batch": "Day4"}
    ]
    result_df = anomalies.detect_hourly_anomalies(samples.posts(spark, posts), stop)
    assert rows(result_df) == [("#daily", 0, "Day4", 0, 9.0, 0.0, -9.0)]


def test_gap_of_exactly_half_an_hour_starts_an_episode(spark, stop):
    posts_df = samples.posts(
        spark, [post("#wave", at=second) for second in (10, 1809, 3609)]
    )
    assert sorted(rows(events.episodes(posts_df, stop))) == [
        ("#wave", 1, timestamp_at(10), timestamp_at(1809), 2),
        ("#wave", 2, timestamp_at(3609), timestamp_at(3609), 1),
    ]


def test_bursts_connect_through_adjacent_hours_and_shared_posts(spark, stop):
    hour_by_text = {"#quake": 0, "#quake #relief": 1, "#relief": 2, "#match": 1}
    posts = [post(text, at=hour * HOUR) for text, hour in hour_by_text.items()] * 3
    assert sorted(rows(anomalies.detect_events(samples.posts(spark, posts), stop))) == [
        (timestamp_at(0), timestamp_at(2 * HOUR), ["#quake", "#relief"], 4),
        (timestamp_at(HOUR), timestamp_at(HOUR), ["#match"], 1),
    ]


def test_scheduled_accounts_exclude_frequent_posters_and_single_bursts(spark):
    times = {
        1: range(0, 40 * 900, 900),
        2: range(0, 40 * 1021, 1021),
        3: range(40),
        None: [0],
    }
    posts = [
        post("hi", at=second, user_id=user) for user in times for second in times[user]
    ]
    result_df = feed_health.find_scheduled_accounts(samples.posts(spark, posts))
    assert rows(result_df) == [(1, 40, 40, 9 / 39)]
