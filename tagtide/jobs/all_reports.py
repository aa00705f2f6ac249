"""A restartable job that generates multiple reports while parsing the dumps only once."""

import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tagtide.analyses import dump_quality, events, geography, hashtags, keywords, words
from tagtide.jobs.reports import require_inputs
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
from tagtide.storage.scratch import checkpoint_reliably, materialize_to_parquet

logger = logging.getLogger(__name__)

REPORT_NAMES = (
    "trending_words",
    "event_timeframe",
    "hashtag_hourly_profile",
    "keyword_cooccurrence",
    "keyword_countries",
)

_SUMMARY_SCHEMA = "report string, batch string, day_label string, item string, n bigint"
_FINISHED = "_FINISHED"


@dataclass(frozen=True)
class _Report:
    compute: Callable[[DataFrame, StopList], DataFrame]
    write: Callable[[DataFrame, str], object]
    summary_columns: tuple[str, ...]
    parameter: object = None
    counts_fields: bool = False


def _build_reports(hours: tuple[int, int], keyword: str | None) -> dict[str, _Report]:
    day_total = "aggregate(hours, 0L, (total, n) -> total + n) AS n"
    return {
        "trending_words": _Report(
            lambda posts, stop_list: words.trending_words(posts, stop_list, hours),
            lambda df, folder: write_counts(df, "token", folder, "text"),
            ("token AS item", "n"),
            hours,
        ),
        "event_timeframe": _Report(
            events.event_timeframe,
            lambda df, folder: write_lines(df, "report", folder, "text"),
            ("hashtag AS item", "n"),
        ),
        "hashtag_hourly_profile": _Report(
            hashtags.hourly_profile,
            write_profiles,
            ("batch", "day_label", "hashtag AS item", day_total),
        ),
        "keyword_cooccurrence": _Report(
            lambda posts, stop_list: keywords.keyword_cooccurrence(
                posts, stop_list, keyword
            ),
            lambda df, folder: write_counts(df, "word", folder, "text"),
            ("word AS item", "n"),
            keyword,
        ),
        "keyword_countries": _Report(
            lambda posts, stop_list: geography.keyword_countries(
                posts, stop_list, keyword
            ),
            lambda df, folder: write_counts(df, "country", folder, "text"),
            ("country AS item", "n"),
            keyword,
            counts_fields=True,
        ),
    }


def run_reports(
    spark: SparkSession,
    dump_paths: Sequence[str],
    stop_file: str,
    output: str,
    hours: tuple[int, int] = ALL_HOURS,
    keyword: str | None = None,
    names: Sequence[str] = REPORT_NAMES,
) -> DataFrame:
    """Write each named report to ``output/<name>`` and return a summary row per reported item.

    Each completed report has a marker file recording its inputs and parameters. A restart skips
    reports with a matching marker and recomputes the others. Any failed write fails the run.
    """
    names = list(dict.fromkeys(names))
    if not names or not set(names) <= set(REPORT_NAMES):
        raise ValueError(f"choose one or more of the reports {', '.join(REPORT_NAMES)}")
    if not keyword and any(name.startswith("keyword_") for name in names):
        raise ValueError("the keyword reports need a keyword")
    require_inputs(spark, dump_paths, stop_file)

    root = SharedPath(spark, output)
    reports = _build_reports(hours, keyword)
    fingerprint = _fingerprint_inputs(spark, dump_paths, stop_file)
    settings = {
        name: json.dumps([fingerprint, reports[name].parameter]) for name in names
    }
    pending = [name for name in names if not _is_finished(root / name, settings[name])]
    if pending:
        stop_list = read_stop_list(spark, stop_file)
        lines = dumps.read_lines(spark, dump_paths)
        if any(reports[name].counts_fields for name in pending):
            lines = dumps.with_keys(lines)
        posts = dumps.parse_posts(lines, ["created_at", "text", "place"])
        if len(pending) > 1:
            posts = materialize_to_parquet(posts.drop("file_path", "place"))
        for name in pending:
            logger.info("Writing report %s", name)
            folder = root / name
            folder.set_aside(root)
            _write_report(reports[name], posts, stop_list, folder)
            (folder / _FINISHED).publish_text(settings[name])
    summary_paths = [(root / name / "summary").path for name in names]
    return spark.read.schema(_SUMMARY_SCHEMA).parquet(*summary_paths)


def _fingerprint_inputs(
    spark: SparkSession, dump_paths: Sequence[str], stop_file: str
) -> int | None:
    """Hash file metadata to detect added, removed or modified inputs without reading contents."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = reader.load([*dump_paths, stop_file])
    return files.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()[0]


def _is_finished(folder: SharedPath, settings: str) -> bool:
    marker = folder / _FINISHED
    return marker.exists() and marker.read_text() == settings


def _write_report(
    report: _Report, posts: DataFrame, stop_list: StopList, folder: SharedPath
) -> None:
    report_df = checkpoint_reliably(report.compute(posts, stop_list))
    report.write(report_df, folder.path)
    if report.counts_fields:
        write_field_count(dump_quality.count_top_level_fields(posts), folder)
    summary = report_df.selectExpr(
        f"'{folder.name}' AS report", *report.summary_columns
    )
    summary.write.parquet((folder / "summary").path)
