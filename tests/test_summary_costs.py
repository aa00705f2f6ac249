"""Tests for representative post selection and its disk usage on large, synthetic groups."""

import random

from tagtide.analyses import summaries
from tagtide.plans.catalog import PLANS, sql_of
from tests import samples
from tests.compare import assert_same_result, rows, run_sql
from tests.costs import disk_limit
from tests.samples import post


def test_does_not_materialize_hashtag_word_pairs_per_post(spark, stop):
    rng = random.Random(1)
    words = [f"w{n}" for n in range(20_000)]
    tags = [f"#tag{n}" for n in range(10)]
    texts = [" ".join(tags + rng.sample(words, 100)) for _ in range(400)]
    with samples.configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with disk_limit(spark, megabytes=7):
            result_df = summaries.find_representative_posts(
                samples.posts(spark, map(post, texts)), stop
            )
    assert sorted(rows(result_df.select("hashtag", "n_texts"))) == [
        (tag, 400) for tag in tags
    ]


def test_partitioning_groups_and_vocabulary_preserves_results(
    spark, awkward, tight_broadcasts, monkeypatch
):
    monkeypatch.setattr(summaries, "_SHARE_WORDS", 20)
    plan_name = "typical_post_per_hashtag"
    assert_same_result(
        PLANS[plan_name](spark, awkward), run_sql(sql_of(plan_name), awkward)
    )
