"""Plans that run the file readers and writers in isolation and return the data read back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, substring_index

from tagtide.analyses import events, geography, hashtags, keywords
from tagtide.operators.counts import count_by
from tagtide.plans.defaults import KEYWORD
from tagtide.plans.reports import EVENT_TIMEFRAME_SQL, HASHTAG_HOURLY_PROFILE_SQL
from tagtide.plans.sql import DUMPS, POSTS, stop_key_sql
from tagtide.sinks.reports import write_counts, write_lines, write_profiles
from tagtide.sources import dumps
from tagtide.sources.stop_files import read_stop_words
from tagtide.sources.tables import Tables
from tagtide.storage.paths import SharedPath
from tagtide.storage.scratch import new_scratch_path

_FIELDS = ("id", "created_at", "text", "place")
_COLUMNS = ("id", "created_at", "text", "country")


def scan_json(spark: SparkSession, folder: str) -> DataFrame:
    """Write all raw lines to a single dump and read it back with the declared schema."""
    path = new_scratch_path(spark, "dump").path
    Tables(spark, folder).lines().select("raw_line").write.text(path)
    return dumps.read_posts(spark, [path], _FIELDS).select(*_COLUMNS)


SCAN_JSON_SQL = f"{DUMPS} SELECT {', '.join(_COLUMNS)} FROM source"


def scan_json_multi(spark: SparkSession, folder: str) -> DataFrame:
    """Read the daily dumps from a list of paths into one DataFrame, keeping duplicates."""
    (dump_dir,) = Tables(spark, folder).dump_files()
    paths = [dump.path for dump in SharedPath(spark, dump_dir).glob("dump=*")]
    return dumps.read_posts(spark, paths, _FIELDS).select(*_COLUMNS)


SCAN_JSON_MULTI_SQL = SCAN_JSON_SQL


def scan_json_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Read the daily dumps and label each record with the batch of its source file."""
    posts = dumps.read_posts(spark, Tables(spark, folder).dump_files(), _FIELDS)
    return posts.select(*_COLUMNS, "batch")


SCAN_JSON_BATCHES_SQL = f"{DUMPS} SELECT {', '.join(_COLUMNS)}, batch FROM source"


def scan_stopwords(spark: SparkSession, folder: str) -> DataFrame:
    """Read the English and French stop word files into one normalized lookup table."""
    tables = Tables(spark, folder)
    english, french = (
        read_stop_words(spark, tables.stop_file(name)).selectExpr(
            f"'{lang}' AS lang", "*"
        )
        for lang, name in [("en", "stop_words"), ("fr", "stop_words_fr")]
    )
    return english.unionByName(french)


SCAN_STOPWORDS_SQL = f"""
SELECT 'en' AS lang, {stop_key_sql("entry")} AS word, count(*) AS n FROM stop_words GROUP BY ALL
UNION ALL SELECT 'fr', {stop_key_sql("entry")}, count(*) FROM stop_words_fr GROUP BY ALL"""


def _read_output_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path, lineSep="\n").toDF("line")


def sink_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Write a report of keyword occurrences per country and return its lines."""
    tables = Tables(spark, folder)
    counts = geography.keyword_countries(tables.posts(), tables.stop_list(), KEYWORD)
    output = new_scratch_path(spark, "reports").path
    return _read_output_lines(spark, write_counts(counts, "country", output, "counts"))


SINK_COUNTS_SQL = f"""{POSTS}
SELECT coalesce(country, 'null') || ', ' || count(*) AS line
FROM words WHERE contains(word, '{KEYWORD}') GROUP BY country"""


def sink_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Write the post texts that match the keyword and count each distinct output line.

    Text is not escaped, so a post containing a newline spans multiple lines.
    """
    tables = Tables(spark, folder)
    posts = keywords.keyword_posts(tables.posts(), tables.stop_list(), KEYWORD)
    output = new_scratch_path(spark, "reports").path
    return count_by(
        _read_output_lines(spark, write_lines(posts, "text", output, "texts")), "line"
    )


SINK_TEXTS_SQL = f"""{POSTS}
SELECT line, count(*) AS n FROM (
    SELECT unnest(string_split(text, chr(10))) AS line FROM words WHERE contains(word, '{KEYWORD}'))
GROUP BY ALL"""


def sink_profile_json(spark: SparkSession, folder: str) -> DataFrame:
    """Write the hourly profile as JSON and parse it back, including each source file name."""
    tables = Tables(spark, folder)
    posts = dumps.parse_posts(tables.lines(), ["created_at", "text"])
    profile = hashtags.hourly_profile(posts, tables.stop_list())
    output = new_scratch_path(spark, "reports").path
    write_profiles(profile, output)
    file_name = substring_index(dumps.source_file(), "/", -1).alias("file_name")
    parse_expr = "from_json(value, 'map<string, map<string, array<bigint>>>')"
    return (
        spark.read.text(output)
        .select(file_name, expr(f"explode({parse_expr}) AS (hashtag, days)"))
        .selectExpr("file_name", "hashtag", "explode(days) AS (day_label, hours)")
    )


SINK_PROFILE_JSON_SQL = f"""
SELECT batch || '-top-10-hashtag.json' AS file_name, * EXCLUDE (batch)
FROM ({HASHTAG_HOURLY_PROFILE_SQL})"""


def sink_timeframe_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write a one-line report of the top hashtag's start and end times and read it back."""
    tables = Tables(spark, folder)
    posts = dumps.parse_posts(tables.lines(), ["created_at", "text"])
    timeframe = events.event_timeframe(posts, tables.stop_list())
    output = new_scratch_path(spark, "reports").path
    return _read_output_lines(
        spark, write_lines(timeframe, "report", output, "timeframe")
    )


SINK_TIMEFRAME_REPORT_SQL = f"SELECT report AS line FROM ({EVENT_TIMEFRAME_SQL})"
