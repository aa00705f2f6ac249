"""An end-to-end job that reads the dumps and reports on the top event in a range of hours."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tagtide.analyses import dump_quality, events
from tagtide.jobs import lists
from tagtide.jobs.reports import require_inputs
from tagtide.operators.posts import ALL_HOURS, as_posts
from tagtide.sinks.reports import write_field_count, write_lines
from tagtide.sources import dumps
from tagtide.sources.stop_files import read_stop_list
from tagtide.storage.paths import SharedPath
from tagtide.storage.scratch import Workspace, checkpoint_reliably

_SPAN_REPORT = "event_timeframe_in_hours"
# Report name -> (job function, search term type, item column).
_LIST_REPORTS = {
    "keyword_ranked_words": (lists.keyword_ranked_words, "keyword", "word"),
    "hashtag_top_words": (lists.hashtag_top_words, "hashtag", "word"),
    "top_words_if_hashtag_seen": (lists.top_words_if_hashtag_seen, "hashtag", "word"),
    "keyword_countries": (lists.keyword_countries, "keyword", "country"),
}

REPORT_NAMES = (_SPAN_REPORT, *_LIST_REPORTS)


def investigate_event(
    spark: SparkSession,
    dump_paths: Sequence[str],
    stop_file: str,
    output: str,
    hours: tuple[int, int] = ALL_HOURS,
    findings: Sequence[str] = REPORT_NAMES,
    hashtag: str | None = None,
    keyword: str | None = None,
) -> DataFrame:
    """Find the top hashtag in a range of hours, and write its timeframe, word lists and countries.

    The list reports cover all posts, regardless of ``hours``. They use ``hashtag``, which defaults
    to the top hashtag, and ``keyword``, which defaults to the hashtag without its '#'. The input's
    top-level field count is always written. The dumps are parsed once, and the result has one row
    per reported item.
    """
    if not set(findings) <= set(REPORT_NAMES):
        raise ValueError(f"choose among the reports {', '.join(REPORT_NAMES)}")
    require_inputs(spark, dump_paths, stop_file)
    stop_list = read_stop_list(spark, stop_file)
    lines = dumps.with_keys(dumps.read_lines(spark, dump_paths))
    parsed = dumps.parse_posts(lines, ["created_at", "text", "place"])
    with Workspace(spark) as workspace:
        posts = as_posts(
            workspace.store(parsed.select("created_at", "text", "country", "keys"))
        )
        n_fields = dump_quality.count_top_level_fields(posts)
        write_field_count(n_fields, SharedPath(spark, output))
        reports = [_build_field_count_row(spark, n_fields)]

        timeframe = checkpoint_reliably(events.event_timeframe(posts, stop_list, hours))
        if _SPAN_REPORT in findings:
            write_lines(timeframe, "report", output, "event-timeframe")
            reports.append(_as_report(timeframe, _SPAN_REPORT, "hashtag"))

        hashtag = hashtag or next((row.hashtag for row in timeframe.take(1)), "")
        terms = {"hashtag": hashtag, "keyword": keyword or hashtag[1:]}
        for name, (job, term_type, item_col) in _LIST_REPORTS.items():
            if name in findings and terms[term_type]:
                reports.append(
                    _as_report(
                        job(posts, stop_list, terms[term_type], output), name, item_col
                    )
                )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), reports
    )


def _build_field_count_row(spark: SparkSession, n_fields: int) -> DataFrame:
    return spark.sql(
        f"SELECT 'fields' AS report, string(NULL) AS item, {n_fields:d}L AS n, "
        "bigint(NULL) AS rank, timestamp(NULL) AS first_ts, timestamp(NULL) AS last_ts"
    )


def _as_report(df: DataFrame, name: str, item_col: str) -> DataFrame:
    return df.withColumnRenamed(item_col, "item").withColumn("report", lit(name))
