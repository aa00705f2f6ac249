"""Tests for text, time and keyword rules, using seven sample posts and hand-computed results."""

from datetime import datetime

import pytest

from tagtide import StopList
from tagtide.analyses import events, geography, hashtags, keywords, words
from tagtide.operators import posts as post_columns
from tagtide.operators import tokens
from tagtide.operators.counts import sum_by
from tests import samples
from tests.compare import rows

POSTS = [
    ("Day1", "Thu Feb 06 08:15:00 +0000 2020", "RT @ann the #Storm is here", "France"),
    (
        "Day1",
        "Thu Feb 06 08:15:00 +0000 2020",
        "#Storm #Storm storms https://t.example",
        "India",
    ),
    ("Day1", "Thu Feb 06 10:59:59 +0000 2020", "#storm #ab #abc &amp; don't x", None),
    ("Day1", "Thu Feb 06 23:30:00 +0000 2020", "#Storm  here ", "France"),
    ("Day1", "Fri Feb 07 08:05:00 +0000 2020", "#Storm over\n#calm 😀", None),
    ("Day2", "Fri Feb 07 11:00:00 +0000 2020", "#calm #calm! @bob here", None),
    (
        "Day2",
        "Sat Feb 8 01:10:00 +0530 2020",
        "#calm #xhttp://a #yhttps://b HTTPS://T/Z",
        None,
    ),
]
STORM_SPAN = (datetime(2020, 2, 6, 8, 15), datetime(2020, 2, 7, 8, 5))


@pytest.fixture(scope="module")
def posts(spark):
    records = [
        {
            "id": i,
            "batch": batch,
            "created_at": time,
            "text": text,
            "place": {"country": country},
        }
        for i, (batch, time, text, country) in enumerate(POSTS, start=1)
    ]
    return samples.posts(spark, records)


def test_extracts_hashtags_and_words_per_post(posts, stop):
    assert rows(
        words.token_lists(posts, stop).orderBy("id").select("hashtags", "words")
    ) == [
        (["#Storm"], ["@ann", "#storm", "here"]),
        (["#Storm", "#Storm"], ["#storm", "#storm", "storms"]),
        (["#storm", "#abc"], ["#storm", "#ab", "#abc", "&amp;", "don't", "x"]),
        (["#Storm"], ["#storm", "", "here"]),
        (["#Storm"], ["#storm", "over\n#calm", "😀"]),
        (["#calm", "#calm!"], ["#calm", "#calm!", "@bob", "here"]),
        (["#calm", "#xhttp://a"], ["#calm", "#xhttp://a"]),
    ]


@pytest.mark.parametrize(
    ("text", "pieces", "found_hashtags", "found_words"),
    [
        (None, [], [], []),
        ("", [""], [], [""]),
        ("  ", ["", "", ""], [], []),
        (" Up  ", ["", "Up", "", ""], [], ["", "up"]),
        ("\tTHE\r\n the,", ["\tTHE\r\n", "the,"], [], ["the,"]),
        ("#😀 #😀z", ["#😀", "#😀z"], ["#😀z"], ["#😀", "#😀z"]),
        ("ΟΔΟΣ İ", ["ΟΔΟΣ", "İ"], [], ["οδος", "i̇"]),
    ],
)
def test_tokenizes_null_blank_and_unicode_text(
    spark, stop, text, pieces, found_hashtags, found_words
):
    tokens_df = words.token_lists(samples.posts(spark, [samples.post(text)]), stop)
    assert rows(tokens_df) == [(1, pieces, found_hashtags, found_words)]


def test_blank_stop_list_line_filters_empty_tokens(spark):
    stop_list = StopList.of(spark, ["\r"])
    words_df = tokens.word_occurrences(
        samples.posts(spark, [samples.post(" a \t b")]), stop_list, keep_empty=True
    )
    assert rows(words_df.select("word")) == [("a",), ("b",)]


def test_local_ts_keeps_wall_clock_time_and_ts_applies_utc_offset(posts):
    time_df = post_columns.with_day_label(
        post_columns.with_minute_of_day(posts.filter("id = 7"))
    )
    assert rows(time_df.select("ts", "local_ts", "minute_of_day", "day_label")) == [
        (
            datetime(2020, 2, 7, 19, 40),
            datetime(2020, 2, 8, 1, 10),
            70,
            "SATURDAY FEBRUARY",
        )
    ]


def test_preserves_local_time_in_session_timezone_dst_gap(spark):
    dst_gap_df = samples.posts(
        spark, [{"created_at": "Sun Mar 10 02:30:00 +0000 2024"}]
    )
    assert rows(post_columns.with_hour(dst_gap_df).select("local_ts", "hour")) == [
        (datetime(2024, 3, 10, 2, 30), 2)
    ]


def test_hour_ranges_are_inclusive_and_do_not_wrap(posts):
    assert post_columns.filter_hours(posts, 8, 10).count() == 4
    assert post_columns.filter_hours(posts, 23, 1).count() == 0


def test_filter_key_equals_is_null_safe(posts):
    assert post_columns.filter_key_equals(posts, "country", None).count() == 4


def test_trending_words_keep_case_and_links_and_break_ties_by_code_point(posts, stop):
    singletons = [
        "#ab",
        "#abc",
        "#storm",
        "@ann",
        "here",
        "https://t.example",
        "over\n#calm",
    ]
    expected = [("#Storm", 4)] + [(token, 1) for token in [*singletons, "storms", "😀"]]
    assert (
        rows(words.trending_words(posts, stop, hours=(8, 10)).drop("rank")) == expected
    )


def test_trending_hashtag_tokens_keep_short_tags(posts, stop):
    ranked_df = words.trending_hashtag_tokens(posts, stop, k=3)
    assert rows(ranked_df) == [("#Storm", 5, 1), ("#calm", 2, 2), ("#ab", 1, 3)]


def test_event_timeframe_orders_timestamps_chronologically_not_lexically(posts, stop):
    report = f"#Storm started at {POSTS[0][1]} and ended at {POSTS[4][1]}"
    assert rows(events.event_timeframe(posts, stop)) == [
        ("#Storm", 5, *STORM_SPAN, report)
    ]


def test_hour_filter_selects_top_hashtag_without_narrowing_timeframe(posts, stop):
    timeframe_df = events.event_timeframe_in_hours(posts, stop, (23, 23))
    assert rows(timeframe_df) == [("#Storm", 1, *STORM_SPAN)]
    assert rows(events.event_timeframe_in_hours(posts, stop, (3, 4))) == []


def test_hourly_profile_has_one_vector_per_day_label(posts, stop):
    profile_df = hashtags.hourly_profile(posts, stop, k=1).filter("batch = 'Day1'")
    assert dict(rows(profile_df.select("day_label", "hours"))) == {
        "THURSDAY FEBRUARY": [0] * 8 + [3] + [0] * 14 + [1],
        "FRIDAY FEBRUARY": [0] * 8 + [1] + [0] * 15,
    }


def test_post_is_listed_once_per_matching_word(posts, stop):
    matches_df = keywords.keyword_posts(posts, stop, "STORM")
    assert sorted(post_id for post_id, _, _ in rows(matches_df)) == [
        1,
        2,
        2,
        2,
        3,
        4,
        5,
    ]


def test_weighted_cooccurrence_equals_the_sum_of_all_pairs(posts, stop):
    singletons = ["", "#ab", "#abc", "&amp;", "@ann", "don't", "over\n#calm", "x", "😀"]
    expected = {"#storm": 10, "storms": 3, "here": 2} | dict.fromkeys(singletons, 1)
    assert dict(rows(keywords.keyword_cooccurrence(posts, stop, "storm"))) == expected
    assert (
        dict(rows(sum_by(keywords.keyword_word_pairs(posts, stop, "storm"), "word")))
        == expected
    )


def test_keyword_countries_counts_matches_and_ranks_nulls_last_on_ties(posts, stop):
    ranked_df = geography.keyword_countries(posts, stop, "storm")
    assert rows(ranked_df) == [("India", 3, 1), ("France", 2, 2), (None, 2, 3)]


def test_ranks_top_words_for_hashtag_and_across_all_posts(posts, stop):
    assert rows(hashtags.top_words_of_hashtag(posts, stop, "#calm", k=1)) == [
        ("#calm", 2, 1)
    ]
    assert rows(hashtags.top_words_if_seen(posts, stop, "#calm", k=1)) == [
        ("#storm", 6, 1)
    ]
    assert rows(hashtags.top_words_if_seen(posts, stop, "#Calm")) == []


def test_counts_all_words_per_hashtag_in_long_duplicate_posts(spark, stop):
    tags = [f"#tag{i}" for i in range(50)]
    long_posts_df = samples.posts(
        spark, [samples.post(" ".join(tags * 2 + ["rain"] * 5000))] * 3
    )
    top_words_df = hashtags.top_words_per_hashtag(long_posts_df, stop, k=1)
    assert sorted(rows(top_words_df)) == [
        (tag, "rain", 15_000, 1) for tag in sorted(tags)
    ]


def test_rejects_empty_keyword(posts, stop):
    with pytest.raises(ValueError, match="keyword"):
        keywords.keyword_posts(posts, stop, "")
