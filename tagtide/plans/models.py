"""Query plans for the machine learning models."""

from pyspark.sql import DataFrame, SparkSession

from tagtide.learning import classifiers, rhythms, similar_words, topics, untagged
from tagtide.plans.defaults import LAST_BATCH
from tagtide.sources.tables import Tables


def hourly_shape_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group hashtags into four clusters by hourly usage profile."""
    tables = Tables(spark, folder)
    return rhythms.cluster_hourly_profiles(tables.posts(), tables.stop_list())


def forecast_hashtag_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast hourly counts of recurring hashtags in the last batch from earlier batches."""
    tables = Tables(spark, folder)
    return rhythms.forecast_hours(tables.posts(), tables.stop_list(), LAST_BATCH)


def predict_post_country(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each post's country from its text, training on posts with a known country."""
    tables = Tables(spark, folder)
    return classifiers.predict_country(tables.posts(), tables.stop_list())


def post_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each post's sentiment with a classifier trained on labeled posts."""
    tables = Tables(spark, folder)
    labels = tables.read("sentiment_labels")
    return classifiers.predict_sentiment(tables.posts(), tables.stop_list(), labels)


def hashtag_mood(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate predicted sentiment over each hashtag's distinct posts."""
    stop_list = Tables(spark, folder).stop_list()
    return classifiers.hashtag_mood(post_sentiment(spark, folder), stop_list)


def attach_untagged_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Assign posts without hashtags to events based on shared vocabulary."""
    tables = Tables(spark, folder)
    return untagged.attach_untagged_posts(tables.posts(), tables.stop_list())


def discover_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a topic model and return each topic's top words and share of each batch."""
    tables = Tables(spark, folder)
    return topics.discover_topics(tables.posts(), tables.stop_list())


def keyword_similar_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 10 most similar words to each watchlist keyword, for query expansion."""
    tables = Tables(spark, folder)
    return similar_words.similar_words(
        tables.posts(), tables.stop_list(), tables.watchlist()
    )
