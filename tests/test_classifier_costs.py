"""Disk usage tests for classifier models too large to broadcast. All posts are synthetic."""

import random
from collections.abc import Iterator

import pytest

from tagtide.learning import classifiers
from tagtide.operators.lookup import BROADCAST_BYTES_CONF, DEFAULT_BROADCAST_BYTES
from tests import samples
from tests.compare import rows
from tests.costs import disk_limit


@pytest.fixture(autouse=True)
def small_broadcasts(spark) -> Iterator[None]:
    with samples.configured(spark, {BROADCAST_BYTES_CONF: "30000"}):
        yield


def test_does_not_materialize_post_country_pairs(spark, stop):
    posts_df = spark.range(6030).selectExpr(
        "id",
        "concat('hello town', id % 201, ' own', id) AS text",
        "'land' || id % 201 AS country",
    )
    with disk_limit(spark, megabytes=4):
        predictions_df = classifiers.predict_country(posts_df, stop)
        assert predictions_df.filter("predicted = country").count() == 6030


@pytest.fixture
def rated(spark):
    """Return long posts of common words and their labels. Each hashtag determines the sentiment."""
    rng = random.Random(1)
    vocabulary = [f"w{n}" for n in range(8)]
    labelled_tags = [("#sun " * 5, "positive"), ("#hail " * 5, "negative")] * 1000
    data = [
        (n, f"{tags}own{n} {' '.join(rng.choices(vocabulary, k=150))}", n, sentiment)
        for n, (tags, sentiment) in enumerate(labelled_tags)
    ]
    df = samples.make_df(
        spark, "id long, text string, post_id long, sentiment string", data
    )
    return df.select("id", "text"), df.select("post_id", "sentiment")


def test_does_not_materialize_common_word_occurrences(spark, stop, rated):
    posts_df, labels_df = rated
    with disk_limit(spark, megabytes=12):
        actual = rows(classifiers.predict_sentiment(posts_df, stop, labels_df))
    assert len(actual) == 2000 and all(
        label == predicted for _, _, label, _, predicted in actual
    )


def test_hashtag_mood_on_long_posts_stays_within_disk_limit(spark, stop, rated):
    posts_df, labels_df = rated
    with disk_limit(spark, megabytes=12):
        predictions_df = classifiers.predict_sentiment(posts_df, stop, labels_df)
        sentiments = sorted(rows(classifiers.hashtag_mood(predictions_df, stop)))
    assert sentiments == [("#hail", 1000, 0, 1000, -1.0), ("#sun", 1000, 1000, 0, 1.0)]


@pytest.fixture
def wordy(spark):
    """Return 3 MB of posts. 10% are labelled, and only those contain a unique word."""
    rng = random.Random(1)
    vocabulary = [f"{n * 7919**3:x}" for n in range(1, 101)]
    labelled_tags = [("#sun " * 20, "positive"), ("#hail " * 20, "negative")] * 1500
    data = [
        (
            n,
            tags + " ".join(rng.choices(vocabulary, k=80)) + f" own{n}" * (n < 300),
            sentiment,
        )
        for n, (tags, sentiment) in enumerate(labelled_tags)
    ]
    df = samples.make_df(spark, "id long, text string, mood string", data)
    return df.selectExpr("*", "if(id < 300, mood, NULL) AS label")


@pytest.mark.parametrize(
    ("budget", "megabytes"), [(DEFAULT_BROADCAST_BYTES, 1.8), (20000, 3.2)]
)
def test_scoring_does_not_write_tokens_to_disk(spark, stop, wordy, budget, megabytes):
    with samples.configured(spark, {BROADCAST_BYTES_CONF: str(budget)}), disk_limit(
        spark, megabytes
    ):
        predictions_df = classifiers.classify_texts(wordy, stop)
        assert predictions_df.filter("predicted = mood").count() == 3000


def test_posts_are_shuffled_once_when_labels_exceed_broadcast_threshold(
    spark, stop, wordy, monkeypatch
):
    monkeypatch.setattr(classifiers, "MAX_HOT_KEYS", 5, raising=False)
    posts_df = wordy.union(wordy.filter("id < 10")).select("id", "text")
    labels_df = wordy.selectExpr("id AS post_id", "label AS sentiment")
    settings = {
        BROADCAST_BYTES_CONF: str(DEFAULT_BROADCAST_BYTES),
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with samples.configured(spark, settings), disk_limit(spark, megabytes=3.2):
        predictions_df = classifiers.predict_sentiment(posts_df, stop, labels_df)
        sentiments = sorted(rows(classifiers.hashtag_mood(predictions_df, stop)))
    assert sentiments == [("#hail", 1500, 0, 1500, -1.0), ("#sun", 1500, 1500, 0, 1.0)]
