"""Text classifiers that predict a post's country and sentiment."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lower, monotonically_increasing_id

from tagtide.functions import text
from tagtide.learning.naive_bayes import NaiveBayes, choose_smoothing
from tagtide.operators import tokens
from tagtide.operators.counts import count_by
from tagtide.operators.lookup import MAX_HOT_KEYS, find_hot_keys, split_by_keys
from tagtide.operators.ranking import estimate_partitions, top_k_per
from tagtide.operators.stop_list import StopList
from tagtide.storage.scratch import Workspace, materialize_to_parquet

# With many small classes, add-one smoothing of rare words can outweigh the informative ones.
LIGHTER_SMOOTHINGS = (0.3, 0.1)


def classify_texts(df: DataFrame, stop: StopList) -> DataFrame:
    """Add ``split`` and ``predicted`` to rows of ``id``, ``text`` and a nullable ``label``.

    Labelled rows whose id is divisible by 5 are held out as 'test'. Naive Bayes is trained on all
    words of the remaining labelled rows and scores every row, using words as the only features.
    """
    split = "CASE WHEN label IS NULL THEN 'unlabelled' WHEN id % 5 = 0 THEN 'test' ELSE 'train' END"
    df = df.selectExpr("*", f"{split} AS split")
    with Workspace(df.sparkSession) as workspace:
        texts = workspace.store(df.withColumn("text_id", monotonically_increasing_id()))
        tokenized = tokens.extract_words(texts.filter("split = 'train'"), stop)
        examples = workspace.store(tokenized.select("label", "words", "text_id"))
        smoothing = choose_smoothing(examples, LIGHTER_SMOOTHINGS)
        # Links and stop words need no filtering: the model ignores out-of-vocabulary tokens.
        scored = NaiveBayes(examples).predict(
            texts, [smoothing], text.split_tokens(lower("text"))
        )
    return scored.drop("text_id").withColumnRenamed("predicted_0", "predicted")


def predict_country(posts: DataFrame, stop: StopList) -> DataFrame:
    """Predict each distinct post's country from its text, training on posts that have one."""
    df = (
        _filter_valid_posts(posts)
        .selectExpr("id", "text", "nullif(country, '') AS label")
        .distinct()
    )
    return classify_texts(df, stop).withColumnRenamed("label", "country")


def predict_sentiment(
    posts: DataFrame, stop: StopList, ratings: DataFrame
) -> DataFrame:
    """Predict each distinct post's sentiment, training on raters' ``post_id`` and ``sentiment``."""
    votes = ratings.selectExpr("post_id AS id", "sentiment AS label").filter(
        "label IS NOT NULL"
    )
    majority = top_k_per(count_by(votes, "id", "label"), ["id"], "label", 1).select(
        "id", "label"
    )
    texts = _filter_valid_posts(posts).select("id", "text")
    return classify_texts(
        _deduplicate_and_label(texts, materialize_to_parquet(majority)), stop
    )


def _deduplicate_and_label(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Deduplicate on ``id`` and ``text``, then left join each id's ``label``.

    Both steps share one shuffle by id, regardless of the number of labels. Hot ids could skew that
    shuffle, so they are deduplicated separately before their join.
    """
    n_bytes = df.selectExpr("nvl(sum(64L + octet_length(text)), 0)").first()[0]
    hot_ids = find_hot_keys(df, ["id"], MAX_HOT_KEYS)
    hot_rows, other_rows = split_by_keys(df, hot_ids)
    hot_labels, other_labels = split_by_keys(labels, hot_ids)
    return (
        other_rows.repartition(estimate_partitions(df, n_bytes), "id")
        .distinct()
        .join(other_labels, "id", "left")
        .unionByName(hot_rows.distinct().join(hot_labels, "id", "left"))
    )


def hashtag_mood(scored: DataFrame, stop: StopList) -> DataFrame:
    """Aggregate the output of ``predict_sentiment`` into a ``mood`` score per hashtag.

    The score ranges from -1 (negative) to 1 (positive). It is null if none of the hashtag's posts
    has a prediction.
    """
    return (
        tokens.hashtag_occurrences(scored, stop, once=True)
        .groupBy("hashtag")
        .agg(
            expr("count(1) AS n_posts"),
            expr("count_if(predicted = 'positive') AS n_positive"),
            expr("count_if(predicted = 'negative') AS n_negative"),
            expr("count(predicted) AS n_scored"),
        )
        .selectExpr(
            "* EXCEPT (n_scored)",
            "try_divide(n_positive - n_negative, n_scored) AS mood",
        )
    )


def _filter_valid_posts(posts: DataFrame) -> DataFrame:
    return posts.filter("id IS NOT NULL AND text IS NOT NULL")
