"""Disk usage tests for hashtag cascades on a dense mention graph. All posts are synthetic."""

from tagtide.analyses import diffusion
from tests import samples
from tests.compare import rows
from tests.costs import disk_limit
from tests.samples import post


def test_does_not_materialize_mention_hashtag_pairs(spark, stop):
    all_mentions = " ".join(f"@u{n}" for n in range(100))
    tags_per_user = [" ".join(f"#tag{n}x{i}" for i in range(200)) for n in range(100)]
    records = [
        post(f"#rain {all_mentions} {tags}", at=n // 50, screen_name=f"u{n}")
        for n, tags in enumerate(tags_per_user)
    ]
    with samples.configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with disk_limit(spark, megabytes=8):
            cascades_df = diffusion.hashtag_cascades(
                samples.posts(spark, records), stop
            )
    assert cascades_df.count() == 100 * 201
    assert sorted(rows(cascades_df.filter("depth > 0").drop("first_ts"))) == [
        ("#rain", f"u{n}", "u0", "u0", 1) for n in range(50, 100)
    ]
