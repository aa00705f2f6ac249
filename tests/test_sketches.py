"""Tests that compare sketch estimates with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from tagtide import as_posts
from tagtide.analyses import sketches
from tagtide.plans import sketches as plans
from tagtide.plans.sql import POSTS
from tests import samples
from tests.compare import rows, fetch_sql_rows


@pytest.fixture(params=["awkward", "week"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_finds_all_heavy_hitters_within_error_bound(spark, folder):
    counts = fetch_sql_rows(
        f"{POSTS} SELECT batch, token, count(*) FROM tokens GROUP BY ALL", folder
    )
    exact = {(batch, token): n for batch, token, n in counts}
    totals = dict(
        fetch_sql_rows(
            f"{POSTS} SELECT batch, count(*) FROM tokens GROUP BY ALL", folder
        )
    )
    estimates = rows(plans.approx_trending_words(spark, folder))
    heavy_hitters = {key for key, n in exact.items() if 500 * n >= totals[key[0]]}
    assert heavy_hitters <= {row[:2] for row in estimates}
    for batch, token, estimate, total in estimates:
        assert total == totals[batch] <= 1000 * exact[batch, token]
        assert abs(estimate - exact[batch, token]) <= total / 2000


def test_sketches_stay_accurate_on_high_cardinality_input(spark, stop):
    text_expr = "concat_ws(' ', '#all', 'once' || id, IF(id % 240 = 0, 'heavy', 'single' || id)) AS text"
    posts = as_posts(
        spark.range(120_000).selectExpr("'Day1' AS batch", "id AS user_id", text_expr)
    )
    heavy_hitters = dict(
        rows(
            sketches.find_heavy_hitters(posts, stop, one_in=720).select(
                "token", "n_estimate"
            )
        )
    )
    assert heavy_hitters == pytest.approx(
        {"#all": 120_000, "heavy": 500}, abs=360_000 / 720 / 4
    )
    reach = rows(sketches.estimate_reach(sketches.author_sketches(posts, stop)))
    assert [n_authors for _, _, n_authors in reach] == pytest.approx(
        [120_000] * 2, rel=0.05
    )


def test_reach_is_within_tolerance_per_batch_and_overall(spark, folder):
    query = f"""{POSTS} SELECT hashtag, batch, count(DISTINCT user_id) FROM tags
        WHERE user_id IS NOT NULL GROUP BY hashtag, ROLLUP (batch)"""
    exact = {(hashtag, batch): n for hashtag, batch, n in fetch_sql_rows(query, folder)}
    estimates = {
        row[:2]: row[2] for row in rows(plans.approx_hashtag_reach(spark, folder))
    }
    assert estimates == pytest.approx(exact, rel=0.05, abs=1)


def test_quantiles_are_observed_values_within_one_percent_rank_error(spark, folder):
    query = f"{POSTS} SELECT hashtag, list(ts ORDER BY ts) FROM dated_tags GROUP BY ALL"
    timestamps = dict(fetch_sql_rows(query, folder))
    estimates = rows(plans.approx_event_quantiles(spark, folder))
    assert {row[0]: row[1] for row in estimates} == {
        hashtag: len(timestamps[hashtag]) for hashtag in timestamps
    }
    for hashtag, n, *quantiles in estimates:
        assert quantiles == sorted(quantiles)
        for fraction, ts in zip((0.05, 0.5, 0.95), quantiles):
            lower_rank = bisect_left(timestamps[hashtag], ts)
            upper_rank = bisect_right(timestamps[hashtag], ts)
            assert lower_rank < upper_rank
            assert (
                lower_rank <= (fraction + 0.01) * n + 1
                and upper_rank >= (fraction - 0.01) * n - 1
            )


def test_word_estimates_never_undercount_and_stay_within_error_bound(spark, folder):
    exact = Counter(fetch_sql_rows(f"{POSTS} SELECT word, batch FROM words", folder))
    totals = Counter(batch for _, batch in exact.elements())
    keywords = fetch_sql_rows(f"{POSTS} SELECT keyword FROM keywords", folder)
    estimates = rows(plans.approx_word_lookup(spark, folder))
    assert len(estimates) == len(keywords) * len(totals)
    for keyword, batch, estimate, total in estimates:
        assert total == totals[batch]
        assert 0 <= estimate - exact[keyword, batch] <= total / 1000


def test_batch_without_words_yields_zero_estimates(spark, stop):
    sketch = sketches.WordSketch(depth=2, width=4)
    summaries_df = sketch.summarize(samples.posts(spark, [samples.post("the")]), stop)
    keywords_df = samples.make_df(spark, "keyword string", [("rain",)])
    assert rows(sketch.estimate(summaries_df, keywords_df)) == [("rain", "Day1", 0, 0)]
