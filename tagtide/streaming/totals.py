"""Streaming jobs that maintain running totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tagtide.analyses.geography import watched_country_counts
from tagtide.functions.times import DAY, HOUR, slot_start
from tagtide.operators import tokens
from tagtide.operators.counts import count_by, sum_by
from tagtide.operators.lookup import Lookup
from tagtide.operators.posts import as_posts, filter_valid_time, with_slot
from tagtide.operators.stop_list import StopList
from tagtide.operators.watchlist import Watchlist
from tagtide.sources import dumps
from tagtide.storage.scratch import (
    checkpoint_reliably,
    checkpoint_with_partition_values,
)
from tagtide.storage.versioned import (
    IDS_PER_RANGE,
    ChangeId,
    VersionedTable,
    id_range_partition_expr,
)
from tagtide.streaming.base import MergingJob


class HourlyHashtagCounts(MergingJob):
    """Counts occurrences per hashtag and UTC hour, with a separate count for late posts.

    A post is late if it was received more than ``late_seconds`` after it was created. Late posts
    are also stored in a side table.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        stop_list: StopList,
        late_seconds: int = HOUR,
        part_seconds: int = DAY,
    ):
        super().__init__(spark, folder)
        self._stop = stop_list
        delay_expr = "unix_micros(received_at) - unix_micros(ts)"
        self._is_late = f"coalesce({delay_expr} > {late_seconds * 1_000_000:d}L, false)"
        self._late = VersionedTable(
            self.folder / "late_posts",
            "id bigint, created_at string, text string, ts timestamp, received_at timestamp",
            f"floor(unix_seconds(received_at) / {part_seconds:d})",
        )
        self._counts = VersionedTable(
            self.folder / "counts",
            "hashtag string, slot bigint, n bigint, n_late bigint",
            f"floor(slot * {HOUR} / {part_seconds:d})",
            self._add_up,
        )

    def absorb(self, batch_df: DataFrame, change_id: ChangeId) -> None:
        posts = filter_valid_time(as_posts(batch_df)).selectExpr(
            "*", f"{self._is_late} AS is_late"
        )
        self._late.append(posts.filter("is_late"), change_id)
        occurrences = tokens.hashtag_occurrences(
            with_slot(posts, HOUR), self._stop
        ).selectExpr(
            "hashtag", "slot", "bigint(NOT is_late) AS n", "bigint(is_late) AS n_late"
        )
        self._counts.append(self._add_up(occurrences), change_id)

    def read(self) -> DataFrame:
        hour_start = slot_start("slot", HOUR).alias("hour_start")
        return self._counts.read().select("hashtag", hour_start, "n", "n_late")

    def late_posts(self) -> DataFrame:
        return self._late.read()

    @staticmethod
    def _add_up(counts: DataFrame) -> DataFrame:
        by_hour = counts.groupBy("hashtag", "slot")
        return by_hour.agg(expr("sum(n) AS n"), expr("sum(n_late) AS n_late"))


class KeywordCountries(MergingJob):
    """Counts matching words per watchlist keyword and country, including null countries."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        stop_list: StopList,
        watchlist: Watchlist,
    ):
        super().__init__(spark, folder)
        self._stop = stop_list
        self._watchlist = watchlist
        schema = "keyword string, country string, n bigint"
        self._counts = VersionedTable(self.folder / "counts", schema)

    def absorb(self, batch_df: DataFrame, change_id: ChangeId) -> None:
        counts = watched_country_counts(as_posts(batch_df), self._stop, self._watchlist)
        self._counts.merge(
            counts, change_id, lambda df: sum_by(df, "keyword", "country")
        )

    def read(self) -> DataFrame:
        return self._counts.read()


class HashtagTotalsWithDeletes(MergingJob):
    """Counts hashtags in dump lines, moving a post's counts to ``n_deleted`` when it is deleted.

    A narrow ledger table stores each post's hashtags, and each delete notice as a tombstone row
    with a null hashtag. A delete therefore applies exactly once, whether it arrives before or after
    its post. The ledger is partitioned into ranges of ``ids_per_range`` ids, and the totals are
    stored as signed deltas.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        stop_list: StopList,
        ids_per_range: int = IDS_PER_RANGE,
    ):
        super().__init__(spark, folder)
        self._stop = stop_list
        self._part = id_range_partition_expr("id", ids_per_range)
        schema = "id bigint, hashtag string, n bigint"
        self._ledger = VersionedTable(self.folder / "ledger", schema, self._part)
        schema = "hashtag string, n bigint, n_deleted bigint"
        self._totals = VersionedTable(
            self.folder / "totals", schema, combine=self._add_up
        )

    def absorb(self, batch_df: DataFrame, change_id: ChangeId) -> None:
        if self._ledger.has_applied(change_id):
            return
        new_entries, partitions = checkpoint_with_partition_values(
            self._ledger_entries(batch_df), self._part
        )
        # Commit the totals first: their deltas depend on the ledger's state before this batch.
        if not self._totals.has_applied(change_id):
            deltas = self._changes(new_entries, self._ledger.read(partitions))
            self._totals.commit(self._add_up(deltas), change_id)
        self._ledger.commit(new_entries.filter("id IS NOT NULL"), change_id)

    def read(self) -> DataFrame:
        return self._totals.read()

    def _ledger_entries(self, lines: DataFrame) -> DataFrame:
        parsed = dumps.records(lines, ["id", "text", "delete"])
        records = tokens.extract_hashtags(parsed, self._stop)
        occurrences_expr = "transform(hashtags, tag -> struct(id, tag AS hashtag))"
        tombstone_expr = "struct(delete.status.id AS id, string(NULL) AS hashtag)"
        entries = records.selectExpr(
            f"inline({occurrences_expr} || array({tombstone_expr}))"
        )
        return count_by(
            entries.filter("id IS NOT NULL OR hashtag IS NOT NULL"), "id", "hashtag"
        )

    @staticmethod
    def _changes(new_entries: DataFrame, ledger: DataFrame) -> DataFrame:
        """Compute the count deltas from new hashtag occurrences and first-time deletes."""
        existing_entries = checkpoint_reliably(
            Lookup(new_entries.select("id").distinct(), "id").join(ledger, "semi")
        )
        tombstones = (
            existing_entries.withColumn("is_new", lit(False))
            .unionByName(new_entries.withColumn("is_new", lit(True)))
            .filter("hashtag IS NULL")
        )
        deleted_ids = Lookup(
            tombstones.groupBy("id").agg(expr("every(is_new) AS is_new")), "id"
        )
        additions = deleted_ids.join(
            new_entries.filter("hashtag IS NOT NULL"), "left"
        ).selectExpr(
            "hashtag",
            "IF(is_new IS NULL, n, 0) AS n",
            "IF(is_new IS NULL, 0, n) AS n_deleted",
        )
        retractions = deleted_ids.join(
            existing_entries.filter("hashtag IS NOT NULL")
        ).filter("is_new")
        return additions.unionByName(
            retractions.selectExpr("hashtag", "-n AS n", "n AS n_deleted")
        )

    @staticmethod
    def _add_up(totals: DataFrame) -> DataFrame:
        by_hashtag = totals.groupBy("hashtag")
        return by_hashtag.agg(expr("sum(n) AS n"), expr("sum(n_deleted) AS n_deleted"))
