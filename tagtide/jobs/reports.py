"""Daily report jobs that read JSON dumps and a stop-word file and write text and JSON files.

Each job returns the rows of its report. Malformed lines are skipped, and missing inputs raise an
error before anything is written.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tagtide.analyses import events, geography, hashtags, keywords, words
from tagtide.jobs import lists
from tagtide.operators.counts import sum_by
from tagtide.operators.posts import ALL_HOURS
from tagtide.operators.stop_list import StopList
from tagtide.sinks.reports import (
    write_counts,
    write_field_count,
    write_lines,
    write_profiles,
)
from tagtide.sources import dumps
from tagtide.sources.stop_files import read_stop_list
from tagtide.storage.paths import SharedPath
from tagtide.storage.scratch import checkpoint_reliably, checkpoint_with_metrics

logger = logging.getLogger(__name__)


def require_inputs(
    spark: SparkSession, dump_paths: Sequence[str], stop_file: str
) -> None:
    """Raise unless the stop-word file exists and every dump path or glob has a match."""
    if isinstance(dump_paths, str) or not dump_paths:
        raise ValueError("dump_paths must be a list of at least one path")
    paths = [*dump_paths, stop_file]
    if missing := [
        path for path in paths if not SharedPath(spark, path).matches_anything()
    ]:
        raise FileNotFoundError(f"missing input: {', '.join(missing)}")


def _load_inputs(
    spark: SparkSession,
    dump_paths: Sequence[str],
    stop_file: str,
    *fields: str,
    keyword: str = "",
) -> tuple[DataFrame, StopList]:
    """Load the posts and the stop list, parsing only ``text`` and the requested ``fields``."""
    require_inputs(spark, dump_paths, stop_file)
    lines = dumps.prefilter_by_keyword(dumps.read_lines(spark, dump_paths), keyword)
    return dumps.parse_posts(lines, ["text", *fields]), read_stop_list(spark, stop_file)


def trending_words(
    spark: SparkSession,
    dump_paths: Sequence[str],
    stop_file: str,
    hours: tuple[int, int] = ALL_HOURS,
    k: int = 10,
) -> DataFrame:
    """Return the ``k`` most frequent words in a range of hours."""
    return words.trending_words(
        *_load_inputs(spark, dump_paths, stop_file, "created_at"), hours, k
    )


def event_timeframe(
    spark: SparkSession,
    dump_paths: Sequence[str],
    stop_file: str,
    output: str,
    hours: tuple[int, int] = ALL_HOURS,
) -> DataFrame:
    """Write the span of the hashtag that leads some hours to ``output/event-timeframe``."""
    posts, stop = _load_inputs(spark, dump_paths, stop_file, "created_at")
    timeframe = checkpoint_reliably(events.event_timeframe(posts, stop, hours))
    write_lines(timeframe, "report", output, "event-timeframe")
    return timeframe


def hashtag_hourly_profile(
    spark: SparkSession,
    dump_paths: Sequence[str],
    stop_file: str,
    output: str,
    k: int = 10,
) -> DataFrame:
    """Write each dump's top hashtags by hour to ``output/<batch>-top-<k>-hashtag.json``."""
    posts, stop = _load_inputs(spark, dump_paths, stop_file, "created_at")
    profile = checkpoint_reliably(hashtags.hourly_profile(posts, stop, k))
    write_profiles(profile, output, k)
    return profile


def keyword_posts(
    spark: SparkSession,
    dump_paths: Sequence[str],
    stop_file: str,
    keyword: str,
    output: str,
) -> DataFrame:
    """Write a post's text once per word that matches the keyword to ``output/keyword-posts``."""
    posts, stop = _load_inputs(spark, dump_paths, stop_file, "id", keyword=keyword)
    matched_posts = checkpoint_reliably(keywords.keyword_posts(posts, stop, keyword))
    write_lines(matched_posts, "text", output, "keyword-posts")
    return matched_posts


def keyword_cooccurrence(
    spark: SparkSession,
    dump_paths: Sequence[str],
    stop_file: str,
    keyword: str,
    output: str,
) -> DataFrame:
    """Write the counts of the words used with the keyword to ``output/keyword-words``."""
    posts, stop = _load_inputs(spark, dump_paths, stop_file, keyword=keyword)
    counts = checkpoint_reliably(keywords.keyword_cooccurrence(posts, stop, keyword))
    write_counts(counts, "word", output, "keyword-words")
    return counts


def keyword_countries(
    spark: SparkSession,
    dump_paths: Sequence[str],
    stop_file: str,
    keyword: str,
    output: str,
) -> DataFrame:
    """Write the keyword's uses per country, largest first, to ``output/keyword-countries``.

    The dumps' number of top-level fields is found in the same pass. It is logged and written to
    ``output/input-fields.txt``.
    """
    require_inputs(spark, dump_paths, stop_file)
    lines = dumps.with_keys(dumps.read_lines(spark, dump_paths))
    posts = dumps.parse_posts(lines, ["text", "place"])
    weighted = keywords.with_keyword_weights(
        posts, read_stop_list(spark, stop_file), keyword
    )
    # Explode each post into one row per field, plus a null-field row that carries its country.
    facts = weighted.selectExpr(
        "explode(array_append(keys, NULL)) AS field", "country", "weight"
    )
    facts = facts.withColumn("country", expr("IF(field IS NULL, country, NULL)"))
    totals, metrics = checkpoint_with_metrics(
        sum_by(facts, "field", "country", of="weight"), n_fields="count(field)"
    )
    ranked = geography.rank_countries(
        totals.filter("field IS NULL AND n > 0").drop("field")
    )
    write_counts(ranked, "country", output, "keyword-countries")
    logger.info("The input has %d top-level fields", metrics["n_fields"])
    write_field_count(metrics["n_fields"], SharedPath(spark, output))
    return ranked


def keyword_ranked_words(
    spark: SparkSession,
    dump_paths: Sequence[str],
    stop_file: str,
    keyword: str,
    output: str,
) -> DataFrame:
    """Write all words used with the keyword, commonest first, to ``output/ranked-words``."""
    posts, stop = _load_inputs(spark, dump_paths, stop_file, keyword=keyword)
    return lists.keyword_ranked_words(posts, stop, keyword, output)


def hashtag_top_words(
    spark: SparkSession,
    dump_paths: Sequence[str],
    stop_file: str,
    hashtag: str,
    output: str,
) -> DataFrame:
    """Write the commonest words of the posts with the hashtag to ``output/hashtag-words``."""
    posts, stop = _load_inputs(spark, dump_paths, stop_file, keyword=hashtag)
    return lists.hashtag_top_words(posts, stop, hashtag, output)


def top_words_if_hashtag_seen(
    spark: SparkSession,
    dump_paths: Sequence[str],
    stop_file: str,
    hashtag: str,
    output: str,
) -> DataFrame:
    """Write the most frequent words in all posts to ``output/top-words`` if the hashtag occurs."""
    return lists.top_words_if_hashtag_seen(
        *_load_inputs(spark, dump_paths, stop_file), hashtag, output
    )
