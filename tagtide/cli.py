"""Command-line interface: ``python -m tagtide COMMAND --help``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tagtide.analyses import dump_quality
from tagtide.jobs import all_reports, investigation, reports
from tagtide.jobs.ingest import PostTable
from tagtide.operators.counts import count_by
from tagtide.plans.catalog import PLANS
from tagtide.session import build_session
from tagtide.sources import dumps
from tagtide.sources.tables import SCHEMAS, Tables
from tagtide.streaming import posts, totals, windows
from tagtide.streaming.feed import read_inbox

# Streaming job name -> (job class, source table, loaders for the required lookup lists).
_STREAMS = {
    "ingest": (posts.StreamingIngest, "dump_lines", []),
    "unique-posts": (posts.PostDeduplicator, "raw_posts", []),
    "trending-words": (windows.TrendingWords, "raw_posts", [Tables.stop_list]),
    "burst-alerts": (windows.BurstAlerts, "raw_posts", [Tables.stop_list]),
    "episodes": (windows.EventEpisodes, "raw_posts", [Tables.stop_list]),
    "hourly-counts": (totals.HourlyHashtagCounts, "raw_posts", [Tables.stop_list]),
    "countries": (
        totals.KeywordCountries,
        "raw_posts",
        [Tables.stop_list, Tables.watchlist],
    ),
    "totals": (totals.HashtagTotalsWithDeletes, "dump_lines", [Tables.stop_list]),
}


def _ingest(spark: SparkSession, dump_paths: Sequence[str], output: str) -> DataFrame:
    """Load dumps into a typed post table, and show why lines were quarantined."""
    table = PostTable(spark, output)
    table.ingest_files(dump_paths)
    return count_by(table.quarantine(), "batch", "reason").orderBy("batch", "reason")


def _audit(spark: SparkSession, dump_paths: Sequence[str]) -> DataFrame:
    """Count each dump's valid, duplicate and malformed lines."""
    audit = dump_quality.audit_lines(dumps.read_numbered_lines(spark, dump_paths))
    return audit.orderBy("file_path", "status")


def _query(
    spark: SparkSession, plan: str, tables: str, output: str | None = None
) -> DataFrame:
    """Run a predefined query over a folder of tables, and optionally save it as Parquet."""
    result = PLANS[plan](spark, tables)
    if output is None:
        return result
    result.write.parquet(output)
    return spark.read.parquet(output)


def _stream(
    spark: SparkSession,
    job: str,
    inbox: str,
    output: str,
    tables: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Start or resume a streaming job on the Parquet files that arrive in a folder."""
    job_class, source_table, loaders = _STREAMS[job]
    if loaders and tables is None:
        raise ValueError(f"the job {job} needs --tables for its stop list")
    stream_job = job_class(
        spark, output, *(load(Tables(spark, tables)) for load in loaders)
    )
    stream_job.start(
        read_inbox(spark, inbox, SCHEMAS[source_table]), every
    ).awaitTermination()
    return stream_job.read()


_COMMANDS: dict[str, Callable[..., DataFrame]] = {
    "trending-words": reports.trending_words,
    "event-timeframe": reports.event_timeframe,
    "hourly-profile": reports.hashtag_hourly_profile,
    "keyword-posts": reports.keyword_posts,
    "keyword-words": reports.keyword_cooccurrence,
    "keyword-countries": reports.keyword_countries,
    "ranked-words": reports.keyword_ranked_words,
    "hashtag-words": reports.hashtag_top_words,
    "top-words": reports.top_words_if_hashtag_seen,
    "investigate": investigation.investigate_event,
    "all-reports": all_reports.run_reports,
    "ingest": _ingest,
    "audit": _audit,
    "query": _query,
    "stream": _stream,
}

# Command parameter name -> (CLI flag, argparse options).
_OPTIONS = {
    "dump_paths": (
        "--dumps",
        {"nargs": "+", "help": "JSON-lines files, folders or patterns"},
    ),
    "stop_file": ("--stop-file", {"help": "text file with one stop word per line"}),
    "output": ("--output", {"help": "folder to write to"}),
    "keyword": ("--keyword", {"help": "matched inside words, in any case"}),
    "hashtag": ("--hashtag", {"help": "with its '#', exactly as spelled"}),
    "findings": ("--reports", {"nargs": "+", "choices": investigation.REPORT_NAMES}),
    "hours": ("--hours", {"nargs": 2, "type": int, "metavar": ("FIRST", "LAST")}),
    "k": ("--top", {"type": int, "help": "length of the chart"}),
    "names": ("--reports", {"nargs": "+", "choices": all_reports.REPORT_NAMES}),
    "plan": (
        "--name",
        {"choices": PLANS, "metavar": "NAME", "help": "one of: %(choices)s"},
    ),
    "tables": ("--tables", {"help": "folder of Parquet tables"}),
    "job": ("--job", {"choices": _STREAMS}),
    "inbox": ("--inbox", {"help": "folder in which files arrive"}),
    "every": (
        "--every",
        {"help": "interval such as '1 minute'; without it, catch up and stop"},
    ),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tagtide")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in _COMMANDS.items():
        summary = inspect.getdoc(function).replace("``", "").splitlines()[0]
        command = subparsers.add_parser(name, help=summary, description=summary)
        _, *parameters = inspect.signature(function).parameters.values()
        for parameter in parameters:
            flag, options = _OPTIONS[parameter.name]
            required = parameter.default is parameter.empty
            command.add_argument(
                flag,
                dest=parameter.name,
                required=required,
                default=argparse.SUPPRESS,
                **options,
            )
        command.add_argument(
            "--show", type=int, default=50, help="number of result rows to print"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = vars(_build_parser().parse_args(argv))
    command = _COMMANDS[arguments.pop("command")]
    n_rows = arguments.pop("show")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tagtide").setLevel(logging.INFO)
    command(build_session(), **arguments).show(n_rows, truncate=False)
