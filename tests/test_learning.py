"""Test the models against baselines, held-out rows and synthetic data with known structure."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tagtide import Watchlist
from tagtide.learning import (
    classifiers,
    rhythms,
    similar_words,
    terms,
    topics,
    untagged,
)
from tagtide.learning.naive_bayes import NaiveBayes
from tagtide.plans import models
from tagtide.plans.sql import POSTS
from tagtide.sources.tables import Tables
from tests import samples
from tests.compare import rows, fetch_sql_rows
from tests.samples import post

HOUR = 3600
THEMES = {
    "#flood": ["river", "levee", "sandbag", "rescue", "boats", "soaked"],
    "#final": ["goal", "keeper", "penalty", "stadium", "whistle", "offside"],
    "#ballot": ["vote", "poll", "mayor", "turnout", "recount", "debate"],
}
THEME_OF = {word: tag for tag, words in THEMES.items() for word in [tag, *words]}


def train_naive_bayes(examples: list[tuple[list[str], str]]):
    class_counts = Counter(label for _, label in examples)
    word_counts = defaultdict(Counter)
    for words, label in examples:
        word_counts[label].update(words)
    vocab = {word for words, _ in examples for word in words}
    totals = {label: word_counts[label].total() + len(vocab) for label in class_counts}

    def score(words: list[str], label: str) -> float:
        probs = [
            (word_counts[label][word] + 1) / totals[label]
            for word in words
            if word in vocab
        ]
        return math.log(class_counts[label]) + sum(map(math.log, probs))

    return lambda words: max(class_counts, key=lambda label: score(words, label))


@pytest.mark.parametrize("plan", [models.predict_post_country, models.post_sentiment])
def test_held_out_accuracy_is_comparable_to_naive_bayes_baseline(spark, data_dir, plan):
    week = str(data_dir / "sf0.1")
    query = f"{POSTS} SELECT any_value(text), list(word) FROM words GROUP BY row_no"
    words = defaultdict(list, fetch_sql_rows(query, week))
    predictions = rows(plan(spark, week))
    train = [
        (words[text], label)
        for _, text, label, split, _ in predictions
        if split == "train"
    ]
    held_out = [row for row in predictions if row[3] == "test"]
    test = [
        (words[text], label, predicted) for _, text, label, _, predicted in held_out
    ]
    assert len(test) >= 500
    baseline = train_naive_bayes(train)
    accuracy = np.mean([predicted == label for _, label, predicted in test])
    assert (
        accuracy >= np.mean([baseline(text) == label for text, label, _ in test]) - 0.01
    )
    assert {row[4] for row in predictions} <= {label for _, label in train}
    assert len({(row[1], row[4]) for row in predictions}) == len(
        {row[1] for row in predictions}
    )


def test_thousands_of_labels_are_learned_from_words_seen_once(spark, stop):
    data = [
        (5 * n + offset, f"word{n} shared", f"land{n}")
        for n in range(2001)
        for offset in (0, 1)
    ]
    predictions_df = classifiers.classify_texts(
        samples.make_df(spark, "id long, text string, label string", data), stop
    )
    assert predictions_df.filter("split = 'test' AND predicted = label").count() == 2001


def test_distributed_naive_bayes_matches_reference(spark):
    rng = random.Random(1)
    examples = [
        (
            rng.choices(
                "abcdefghijklmnopqrstuvwx"[label:], k=rng.randrange(1 + label**2)
            ),
            f"L{label}",
        )
        for label in range(8)
        for _ in range(2 + 3 * label)
    ]
    texts = [rng.choices("abcdefghijyz", k=rng.randrange(9)) for _ in range(300)]
    model = NaiveBayes(
        samples.make_df(spark, "words array<string>, label string", examples)
    )
    predictions_df = model.predict(
        samples.make_df(spark, "text_id long, words array<string>", enumerate(texts)),
        [1.0],
    )
    expected = list(enumerate(map(train_naive_bayes(examples), texts)))
    assert sorted(rows(predictions_df.select("text_id", "predicted_0"))) == expected


def test_labels_use_majority_vote_and_test_labels_do_not_leak(spark, stop):
    texts = {1: "great day", 2: "awful day", 3: "so great", 5: "awful", None: "no id"}
    posts_df = samples.posts(
        spark, [post(text, id=post_id) for post_id, text in texts.items()] * 2
    )
    data = [
        (1, "good"),
        (1, "good"),
        (1, "bad"),
        (2, "good"),
        (2, "bad"),
        (3, None),
        (5, "odd"),
    ]
    labels_df = samples.make_df(spark, "post_id bigint, sentiment string", data)
    assert sorted(rows(classifiers.predict_sentiment(posts_df, stop, labels_df))) == [
        (1, "great day", "good", "train", "good"),
        (2, "awful day", "bad", "train", "bad"),
        (3, "so great", None, "unlabelled", "good"),
        (5, "awful", "odd", "test", "bad"),
    ]


@pytest.mark.parametrize(("post_id", "predicted"), [(1, "Norland"), (5, None)])
def test_country_with_one_or_no_training_row(spark, stop, post_id, predicted):
    data = [
        post("", id=post_id, place={"country": "Norland"}),
        post("hi", place={"country": ""}),
    ]
    predictions_df = classifiers.predict_country(samples.posts(spark, data), stop)
    by_country = dict(rows(predictions_df.select("country", "predicted")))
    assert by_country == {"Norland": predicted, None: predicted}


def test_hashtag_mood_counts_each_post_once_per_hashtag(spark, stop):
    scored = [
        ("#rain #rain", "negative"),
        ("#rain #spring", "positive"),
        ("#rain", "negative"),
    ]
    posts_df = samples.make_df(
        spark, "text string, predicted string", [*scored, ("#rain #hail", None)]
    )
    sentiments = sorted(rows(classifiers.hashtag_mood(posts_df, stop)))
    assert sentiments == [
        ("#hail", 1, 0, 0, None),
        ("#rain", 4, 1, 2, -1 / 3),
        ("#spring", 1, 1, 0, 1.0),
    ]


def get_hourly_counts(tables_dir: str) -> dict[str, dict[str, np.ndarray]]:
    counts = defaultdict(lambda: defaultdict(lambda: np.zeros(24)))
    query = f"{POSTS} SELECT hashtag, batch, hour(local_ts) FROM dated_tags"
    for hashtag, batch, hour in fetch_sql_rows(query, tables_dir):
        counts[hashtag][batch][hour] += 1
    return counts


def test_shape_clusters_converge_and_beat_peak_hour_baseline(spark, week):
    totals = {
        hashtag: sum(days.values()) for hashtag, days in get_hourly_counts(week).items()
    }
    hashtags, sizes, clusters, distances = zip(
        *rows(models.hourly_shape_clusters(spark, week))
    )
    assert dict(zip(hashtags, sizes)) == {
        t: n.sum() for t, n in totals.items() if n.sum() >= 10
    }
    shapes = np.array([totals[hashtag] / totals[hashtag].sum() for hashtag in hashtags])

    def compute_centroid_distances(labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        centroids = np.array(
            [shapes[labels == label].mean(axis=0) for label in range(4)]
        )
        distance_matrix = np.linalg.norm(shapes[:, None] - centroids, axis=2)
        return distance_matrix[np.arange(len(shapes)), labels], distance_matrix.min(
            axis=1
        )

    assigned, nearest = compute_centroid_distances(np.array(clusters))
    assert distances == pytest.approx(assigned)
    assert np.mean(assigned <= nearest) >= 0.95
    assert np.sum(assigned**2) <= np.sum(
        compute_centroid_distances(shapes.argmax(axis=1) // 6)[0] ** 2
    )


def test_forecast_beats_historical_mean(spark, week):
    history = [f"Day{day}" for day in range(1, 7)]
    recurring = {
        tag: days
        for tag, days in get_hourly_counts(week).items()
        if set(history) <= set(days)
    }
    forecasts = rows(models.forecast_hashtag_hours(spark, week))
    assert sorted(row[:3] for row in forecasts) == sorted(
        (tag, hour, days["Day7"][hour])
        for tag, days in recurring.items()
        for hour in range(24)
    )
    baseline_errors = [
        sum(days[d] for d in history) / 6 - days["Day7"] for days in recurring.values()
    ]
    assert sum((row[3] - row[2]) ** 2 for row in forecasts) < np.sum(
        np.square(baseline_errors)
    )
    assert min(row[3] for row in forecasts) >= 0


def test_forecast_preserves_daily_peak_and_ignores_burst_and_target_day(spark, stop):
    daily = [
        post("#news " * 200, at=8 * HOUR, batch=f"Day{day}") for day in range(1, 6)
    ]
    bursts = [
        post("#news " * 500, at=15 * HOUR),
        post("#news " * 900, at=3 * HOUR, batch="next"),
    ]
    result_df = rhythms.forecast_hours(
        samples.posts(spark, daily + bursts), stop, "next"
    )
    forecasts = dict(rows(result_df.select("hour", "forecast")))
    assert forecasts == pytest.approx(
        {hour: 200 * (hour == 8) for hour in range(24)}, abs=2
    )


@pytest.mark.parametrize("kind", ["steady", "bursty", "noisy"])
def test_forecast_error_is_within_tolerance_of_mean_baseline(spark, stop, kind):
    rng = np.random.default_rng(3)
    counts = rng.poisson({"steady": 0, "bursty": 1, "noisy": 3}[kind], (6, 7, 24))
    counts[:, :, 8] += [5, 6, 5, 5, 6, 5, 6]
    if kind == "bursty":
        counts += 60 * (rng.random(counts.shape) < 0.01)
    records = [
        post(f"#tag{tag} " * n, at=hour * HOUR, batch=f"Day{day + 1}")
        for (tag, day, hour), n in np.ndenumerate(counts)
    ]
    results = rows(rhythms.forecast_hours(samples.posts(spark, records), stop, "Day7"))
    assert len(results) == 6 * 24
    baseline_sse = np.sum((counts[:, :6].mean(axis=1) - counts[:, 6]) ** 2)
    assert (
        sum((forecast - actual) ** 2 for *_, actual, forecast in results)
        <= 1.05 * baseline_sse
    )


@pytest.mark.parametrize("size", [33, 1000])
def test_all_terms_of_a_long_post_are_paired(spark, stop, size):
    posts_df = samples.posts(spark, [post(" ".join(f"term{n}" for n in range(size)))])
    pairs_df = terms.TermAssociations(
        terms.extract_terms(posts_df, stop), min_posts=1
    ).pairs()
    assert pairs_df.count() == math.comb(size, 2)


def test_main_event_assignment_meets_recall_and_precision_thresholds(spark, data_dir):
    tables = Tables(spark, str(data_dir / "sf0.1"))
    posts_df, is_masked = tables.posts(), "id % 5 = 0 AND contains(text, '#')"
    masked_text = expr(f"IF({is_masked}, regexp_replace(text, '#[^ ]*', ''), text)")
    assigned_df = untagged.attach_untagged_posts(
        posts_df.withColumn("text", masked_text), tables.stop_list()
    )
    labels = dict(
        rows(
            posts_df.filter(is_masked).selectExpr(
                "id", "contains(lower(text), '#asim')"
            )
        )
    )
    is_correct = [
        labels[n]
        for (n,) in rows(assigned_df.filter("event = '#asim'").select("id"))
        if n in labels
    ]
    assert sum(is_correct) > 0.25 * sum(labels.values()) and np.mean(is_correct) > 0.5


@pytest.fixture(scope="module")
def themed(spark):
    """Return two hours of posts on three topics plus noise. Every fifth post omits its hashtag."""
    rng = random.Random(5)
    filler = [f"filler{i}" for i in range(40)]
    records = []
    for post_id in range(3000):
        tag = [*THEMES, *[None] * 9][post_id % 12]
        words = rng.sample(filler, 3) + (rng.sample(THEMES[tag], 3) if tag else [])
        if post_id % 5:
            words.append(tag or f"#own{post_id}")
        text = " ".join(rng.choice([word, word.title(), f"{word},"]) for word in words)
        records.append(post(text, at=rng.randrange(2 * HOUR), id=post_id))
    edge_cases = [post(None), post("", id=None), post("river goal " * 900)]
    return samples.posts(spark, records + edge_cases)


def test_untagged_posts_are_assigned_to_their_original_event(themed, stop):
    assigned_df = untagged.attach_untagged_posts(themed, stop).filter(
        "length(text) < 200"
    )
    expected = {
        n: list(THEMES)[n % 12] for n in range(0, 3000, 5) if n % 12 < len(THEMES)
    }
    assert dict(rows(assigned_df.select("id", "event"))) == expected


def test_discovers_synthetic_topics_and_their_shares(themed, stop):
    actual = rows(topics.discover_topics(themed, stop))
    vocabularies = [sorted([tag, *words]) for tag, words in THEMES.items()]
    assert sorted(sorted(top_words) for _, top_words, *_ in actual) == sorted(
        vocabularies
    )
    assert [share for *_, share in actual] == pytest.approx([1 / 12] * 3, rel=0.02)


def test_similar_words_match_keyword_topic(spark, themed, stop):
    watchlist = Watchlist.of(spark, keywords=["Levee", "goal", "unseen", None])
    actual = rows(similar_words.similar_words(themed, stop, watchlist, k=6))
    assert Counter(keyword for keyword, *_ in actual) == {"levee": 6, "goal": 6}
    for keyword, word, similarity, _ in actual:
        assert word != keyword and THEME_OF[word] == THEME_OF[keyword]
        assert 0.5 < similarity <= 1
