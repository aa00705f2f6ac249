"""Query plans for approximate aggregations using bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession

from tagtide.analyses import sketches
from tagtide.sources.tables import Tables
from tagtide.storage.scratch import materialize_to_parquet


def approx_trending_words(spark: SparkSession, folder: str) -> DataFrame:
    """Find the heavy-hitter tokens in each batch without counting the long tail."""
    tables = Tables(spark, folder)
    return sketches.find_heavy_hitters(tables.posts(), tables.stop_list())


def approx_hashtag_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each hashtag's distinct author count per batch and overall from stored sketches."""
    tables = Tables(spark, folder)
    stored_sketches = materialize_to_parquet(
        sketches.author_sketches(tables.posts(), tables.stop_list())
    )
    return sketches.estimate_reach(stored_sketches)


def approx_event_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of each hashtag's occurrence timestamps."""
    tables = Tables(spark, folder)
    return sketches.event_quantiles(tables.posts(), tables.stop_list())


def approx_word_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate whole-word counts per watchlist keyword and batch using only stored sketches."""
    tables = Tables(spark, folder)
    sketch = sketches.WordSketch()
    stored_sketches = materialize_to_parquet(
        sketch.summarize(tables.posts(), tables.stop_list())
    )
    return sketch.estimate(stored_sketches, tables.watchlist().keywords())
