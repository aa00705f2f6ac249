"""Incremental tables that merge daily files one at a time, exactly once and in any order."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tagtide.functions.literals import in_strings_sql
from tagtide.operators import tokens
from tagtide.operators.counts import distinct_labels, span_by
from tagtide.operators.lookup import Lookup
from tagtide.operators.stop_list import StopList
from tagtide.sources import dumps
from tagtide.storage.paths import SharedPath
from tagtide.storage.scratch import Workspace
from tagtide.storage.versioned import (
    IDS_PER_RANGE,
    ChangeId,
    VersionedTable,
    id_range_partition_expr,
)


class PostStore:
    """Stores the latest version of every post that has not been deleted.

    A merge looks up a file's ids by reading only the key columns of the matching id-range
    partitions. It writes only the changes: inserts, updates that reference the line they replace,
    and deletes, which remain as tombstones. Reads skip superseded versions, and ``compact``
    removes them.
    """

    _SCHEMA = (
        "post_id bigint, line_id bigint, text string, created_at string, country string, "
        "action string, replaced_line bigint"
    )

    def __init__(
        self, spark: SparkSession, path: str, ids_per_range: int = IDS_PER_RANGE
    ):
        self._part = id_range_partition_expr("post_id", ids_per_range)
        self._table = VersionedTable(SharedPath(spark, path), self._SCHEMA, self._part)

    def merge_files(self, lines: DataFrame) -> None:
        """Merge new files from a DataFrame of ``line_id``, ``file_path`` and ``raw_line``.

        All new files are parsed in a single pass, and each is committed separately.
        """
        new_files = _get_unmerged_labels(self._table, lines, "file_path")
        if not new_files:
            return
        with Workspace(lines.sparkSession) as workspace:
            latest = _get_latest_per_post(
                lines.filter(in_strings_sql("file_path", new_files))
            )
            get_file_rows = workspace.split(latest, "file_path")
            for file_path in new_files:
                self._merge(get_file_rows(file_path), file_path)

    def merge_file(self, lines: DataFrame, file_path: str) -> None:
        """Merge one file unless already merged, keeping the highest ``line_id`` per post."""
        self.merge_files(lines.withColumn("file_path", lit(file_path)))

    def _merge(self, incoming: DataFrame, file_path: str) -> None:
        ids = Lookup(
            incoming.select("post_id"),
            "post_id",
            parts=f"to_json(collect_set({self._part}))",
        )
        stored = self._table.read(json.loads(ids.metrics["parts"]))
        existing = (
            ids.join(stored.select("post_id", "line_id", "action"), "semi")
            .groupBy("post_id")
            .agg(
                expr("max(line_id) AS replaced_line"),
                expr("any(action = 'delete') AS gone"),
            )
        )
        action_sql = """CASE
            WHEN gone THEN NULL
            WHEN deleted THEN 'delete'
            WHEN replaced_line IS NULL THEN 'insert'
            WHEN latest.line_id > replaced_line THEN 'update'
        END AS action"""
        changes = (
            incoming.join(existing, "post_id", "left")
            .selectExpr("post_id", "latest.*", action_sql, "replaced_line")
            .filter("action IS NOT NULL")
        )
        self._table.commit(changes, ChangeId(file_path))

    def posts(self) -> DataFrame:
        return (
            self._unreplaced()
            .filter("action != 'delete'")
            .drop("action", "replaced_line")
        )

    def compact(self) -> None:
        """Rewrite the store without the versions that were updated or deleted."""
        current = self._unreplaced().withColumn("replaced_line", expr("bigint(NULL)"))
        self._table.commit(current, replacing=self._table.parts())

    def _unreplaced(self) -> DataFrame:
        versions = self._table.read()
        replacements = versions.filter("replaced_line IS NOT NULL")
        superseded_keys = replacements.selectExpr("post_id", "replaced_line AS line_id")
        return versions.join(superseded_keys, ["post_id", "line_id"], "anti")


def _get_unmerged_labels(
    table: VersionedTable, df: DataFrame, column: str
) -> list[str]:
    return [
        name
        for name in distinct_labels(df, column)
        if not table.has_applied(ChangeId(name))
    ]


def _get_latest_per_post(lines: DataFrame) -> DataFrame:
    """Return a ``deleted`` flag and the ``latest`` version (null if deleted) per file and post."""
    version_sql = "struct(line_id, text, created_at, place.country AS country)"
    upsert_sql = (
        f"struct(IF(text IS NULL, NULL, id) AS post_id, {version_sql} AS version)"
    )
    delete_sql = "struct(delete.status.id AS post_id, NULL AS version)"
    return (
        dumps.records(lines, ["id", "text", "created_at", "place", "delete"])
        .selectExpr("file_path", f"inline(array({upsert_sql}, {delete_sql}))")
        .filter("post_id IS NOT NULL")
        .groupBy("file_path", "post_id")
        .agg(expr("any(version IS NULL) AS deleted"), expr("max(version) AS latest"))
        .withColumn("latest", expr("IF(deleted, NULL, latest)"))
    )


class HashtagTotals:
    """Incrementally maintains each hashtag's occurrence count, batch count and time span."""

    _SCHEMA = "hashtag string, n bigint, n_batches bigint, first_ts timestamp, last_ts timestamp"

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(
            SharedPath(spark, path), self._SCHEMA, combine=_merge_totals
        )

    def merge_batches(self, posts: DataFrame, stop: StopList) -> None:
        """Merge the batches in ``posts`` that have not been merged yet.

        All new batches are aggregated in a single pass, and each is committed separately.
        """
        pending = _get_unmerged_labels(self._table, posts, "batch")
        if not pending:
            return
        tags = tokens.dated_hashtag_occurrences(
            posts.filter(in_strings_sql("batch", pending)), stop
        )
        with Workspace(posts.sparkSession) as workspace:
            get_batch_totals = workspace.split(
                span_by(tags, "batch", "hashtag"), "batch"
            )
            for batch in pending:
                self._table.append(
                    get_batch_totals(batch).selectExpr("*", "1L AS n_batches"),
                    ChangeId(batch),
                )

    def totals(self) -> DataFrame:
        return self._table.read()


def _merge_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy("hashtag").agg(
        expr("sum(n) AS n"),
        expr("sum(n_batches) AS n_batches"),
        expr("min(first_ts) AS first_ts"),
        expr("max(last_ts) AS last_ts"),
    )
