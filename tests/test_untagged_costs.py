"""Disk usage of assigning untagged posts when many events share a term. All posts are synthetic."""

import pytest

from tagtide.learning import untagged
from tests import samples
from tests.compare import rows
from tests.costs import disk_limit
from tests.samples import post


def test_does_not_materialize_post_event_pairs_on_disk(spark, stop):
    texts = [
        *(f"#event{n % 100:02d} storm own{n}" for n in range(2000)),
        *(f"#other own{n}" for n in range(2000, 10_000)),
        *["storm ahead"] * 8000,
    ]
    later_post = post("storm in an hour without events", at=7200)
    df = samples.posts(
        spark, [later_post, *(post(text, id=n) for n, text in enumerate(texts))]
    )
    with disk_limit(spark, megabytes=3):
        results = rows(untagged.attach_untagged_posts(df, stop, min_probability=0))
    odds = 20 / 9981 * (20 / 21) / (1981 / 9982)
    assert [row[4] for row in results] == pytest.approx(
        [odds / (1 + 100 * odds)] * 8000
    )
    assert {(event, *evidence) for *_, event, _, evidence in results} == {
        ("#event00", "storm")
    }
