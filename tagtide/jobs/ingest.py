"""Ingest raw lines and dump files into typed Parquet tables, which are far cheaper to query."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_from_unix_date, expr

from tagtide.functions.times import DAY, parse_timestamp, to_time_slot
from tagtide.operators.counts import span_by
from tagtide.operators.posts import as_posts
from tagtide.sinks.batch_table import BatchTable
from tagtide.sources import dumps
from tagtide.sources.tables import SCHEMAS
from tagtide.storage.paths import SharedPath
from tagtide.storage.versioned import VersionedTable

POST_COLUMNS = (
    "line_id",
    "post_id",
    "text",
    "created_at",
    "ts",
    "local_ts",
    "batch",
    "country",
)

_EXTRA_POST_COLUMNS = ("lang", "user_id", "screen_name", "geo", "coordinates")
_QUARANTINE_COLUMNS = ("file_path", "raw_line", "reason")
_SCHEMA = (
    "line_id bigint, post_id bigint, text string, created_at string, ts timestamp, "
    "local_ts timestamp_ntz, country string, lang string, user_id bigint, screen_name string, "
    f"geo {dumps.POINT_TYPE}, coordinates {dumps.POINT_TYPE}, "
    "file_path string, raw_line string, reason string, section string, batch string"
)


def route_lines(lines: DataFrame) -> DataFrame:
    """Parse batch or streaming lines and set each line's ``section`` to posts or quarantine.

    A valid post is one complete JSON object with non-null text. Other lines are quarantined with
    their raw content.
    """
    fields = ["id", "created_at", "lang", "user", "place", "geo", "coordinates"]
    parsed = dumps.classify_lines(lines, fields).withColumn(
        "batch", dumps.batch_label("file_path")
    )
    is_rejected = "record.text IS NULL"
    flattened = parsed.selectExpr(
        f"IF({is_rejected}, 'quarantine', 'posts') AS section",
        "batch",
        "line_id",
        *(
            f"record.{name}"
            for name in ("id", "text", "created_at", "lang", "geo", "coordinates")
        ),
        "record.place.country",
        "record.user.id AS user_id",
        "record.user.screen_name",
        *(f"IF({is_rejected}, {name}, NULL) AS {name}" for name in _QUARANTINE_COLUMNS),
    )
    return as_posts(flattened).withColumnRenamed("id", "post_id")


class PostTable:
    """Typed posts and quarantined lines, both partitioned by batch.

    The two are ``section`` partitions of one table, so a single pass and commit writes each line
    to exactly one of them.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._table = BatchTable(SharedPath(spark, folder), _SCHEMA, "section")
        self._line_ranges = VersionedTable(
            self._table.folder / "_line_ranges",
            "file_path string, first_line_id bigint, last_line_id bigint",
        )

    def ingest(self, lines: DataFrame) -> None:
        """Load rows of ``line_id``, ``file_path`` and ``raw_line``, overwriting their batches."""
        self._table.replace_batches(route_lines(lines))

    def ingest_files(self, dump_paths: Sequence[str]) -> None:
        """Load dump files, assigning each a previously unused range of line IDs.

        The ranges are committed first, so a failed load leaves a gap but never an ID collision.
        """
        next_id = (
            self._line_ranges.read()
            .selectExpr("nvl(max(last_line_id), 0) + 1")
            .first()[0]
        )
        lines = dumps.read_numbered_lines(self._table.folder.spark, dump_paths, next_id)
        self._line_ranges.commit(
            lines.groupBy("file_path").agg(
                expr("min(line_id) AS first_line_id"),
                expr("max(line_id) AS last_line_id"),
            )
        )
        self.ingest(lines)

    def posts(self) -> DataFrame:
        df = self._table.read().filter("section = 'posts'")
        return df.select(*POST_COLUMNS, *_EXTRA_POST_COLUMNS)

    def quarantine(self) -> DataFrame:
        df = self._table.read().filter("section = 'quarantine'")
        return df.select("line_id", *_QUARANTINE_COLUMNS, "batch")


class DateArchive:
    """Raw feed records, partitioned by UTC creation date.

    Late-arriving posts go to the partition for their creation date, and records without a valid
    timestamp go to the null partition.
    """

    def __init__(self, spark: SparkSession, folder: str):
        schema = f"{SCHEMAS['raw_posts']}, post_date date"
        self._table = BatchTable(SharedPath(spark, folder), schema, "post_date")

    def load_batch(self, records: DataFrame, batch: str) -> None:
        """Write one batch's records, overwriting any earlier load of that batch."""
        self._table.replace_batches(
            _with_date(records.filter(col("batch") == batch)), {batch}
        )

    def load_all(self, records: DataFrame) -> None:
        """Write every batch in ``records`` in one pass, overwriting any earlier load of each."""
        self._table.replace_batches(_with_date(records))

    def records(self) -> DataFrame:
        return self._table.read()

    def summary(self) -> DataFrame:
        """Return the record count and the first and last timestamps per date and batch."""
        return span_by(as_posts(self.records()), "post_date", "batch")


def _with_date(records: DataFrame) -> DataFrame:
    post_date = date_from_unix_date(to_time_slot("_ts", DAY).cast("int"))
    dated_df = records.withColumn("_ts", parse_timestamp("created_at")).withColumn(
        "post_date", post_date
    )
    # Rebalance to coalesce a date's few late posts into one file and split the skewed main date.
    return dated_df.drop("_ts").hint("rebalance", "post_date", "batch")
