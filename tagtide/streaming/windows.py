"""Windowed streaming jobs: rankings, burst alerts and episodes."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tagtide.analyses.events import EPISODE_GAP_SECONDS
from tagtide.functions.literals import in_numbers_sql
from tagtide.functions.times import DAY, MINUTE, slot_start
from tagtide.operators import series, tokens
from tagtide.operators.counts import count_by, sum_by
from tagtide.operators.lookup import Lookup
from tagtide.operators.posts import as_posts, filter_valid_time, with_slot
from tagtide.operators.ranking import top_k_per
from tagtide.operators.stop_list import StopList
from tagtide.storage.scratch import (
    checkpoint_reliably,
    checkpoint_with_metrics,
    checkpoint_with_partition_values,
)
from tagtide.storage.versioned import ChangeId, VersionedTable
from tagtide.streaming.base import MergingJob


class TimeSlotJob(MergingJob):
    """Maintains counts per ``item`` and time ``slot``, and a result over a sliding window of slots.

    Each micro-batch appends its counts. Results are recomputed only for slots whose window includes
    one of the batch's slots, and appended as a new version (``edition``). Each version has a marker
    row with a null item, so an empty result also supersedes the previous version. Subclasses must
    set the three class attributes.
    """

    slot_seconds: int
    result_schema: str
    # The result of slot s depends on the counts of the slots s + offset.
    offsets: range

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        stop_list: StopList,
        part_seconds: int = DAY,
    ):
        super().__init__(spark, folder)
        self._stop = stop_list
        self._slots_per_part = max(1, part_seconds // self.slot_seconds)
        partition_expr = f"floor(slot / {self._slots_per_part})"
        schema = "slot bigint, item string, n bigint"
        self._counts = VersionedTable(
            self.folder / "counts",
            schema,
            partition_expr,
            lambda df: sum_by(df, "slot", "item"),
            "slot",
        )
        self._results = VersionedTable(
            self.folder / "results",
            f"{self.result_schema}, edition bigint",
            partition_expr,
            _get_latest_versions,
        )

    def absorb(self, batch_df: DataFrame, change_id: ChangeId) -> None:
        if self._results.has_applied(change_id):
            return
        posts = with_slot(filter_valid_time(as_posts(batch_df)), self.slot_seconds)
        batch_counts, batch_slots = checkpoint_with_partition_values(
            self._count(posts), "slot"
        )
        self._counts.append(batch_counts, change_id)

        stale_slots = {slot - offset for slot in batch_slots for offset in self.offsets}
        input_slots = {slot + offset for slot in stale_slots for offset in self.offsets}
        counts = self._counts.read(self._parts(input_slots)).filter(
            in_numbers_sql("slot", input_slots)
        )
        recomputed = self._derive(counts).filter(in_numbers_sql("slot", stale_slots))
        stale_slots_expr = f"explode(sequence(slot - {self.offsets[-1]}, slot - ({self.offsets[0]}))) AS slot"
        markers = (
            batch_counts.select("slot")
            .distinct()
            .selectExpr(stale_slots_expr)
            .distinct()
        )
        updates = recomputed.unionByName(markers, allowMissingColumns=True)
        self._results.commit(
            updates.withColumn("edition", lit(self._results.version())), change_id
        )

    def _result_rows(self) -> DataFrame:
        return self._results.read().filter("item IS NOT NULL")

    def _parts(self, slots: set[int]) -> set[int]:
        return {slot // self._slots_per_part for slot in slots}

    @abstractmethod
    def _count(self, posts: DataFrame) -> DataFrame:
        """Return the occurrence count ``n`` per ``slot`` and ``item``."""

    @abstractmethod
    def _derive(self, counts: DataFrame) -> DataFrame:
        """Compute the result rows from the given counts. Each row must include its ``slot``."""


def _get_latest_versions(results: DataFrame) -> DataFrame:
    rank_expr = "rank() OVER (PARTITION BY slot ORDER BY edition DESC) AS age"
    return results.selectExpr("*", rank_expr).filter("age = 1").drop("age")


class TrendingWords(TimeSlotJob):
    """Ranks the top ten tokens in one-hour sliding windows that start on each UTC quarter hour."""

    slot_seconds = 15 * MINUTE
    result_schema = "slot bigint, item string, n bigint, rank int"
    offsets = range(4)
    k = 10

    def read(self) -> DataFrame:
        start = slot_start("slot", self.slot_seconds)
        rankings = self._result_rows().select(start, "item", "n", "rank")
        return rankings.toDF("window_start", "token", "n", "rank")

    def _count(self, posts: DataFrame) -> DataFrame:
        return tokens.token_counts(posts, self._stop, "slot").withColumnRenamed(
            "token", "item"
        )

    def _derive(self, counts: DataFrame) -> DataFrame:
        windows_expr = f"explode(sequence(slot - {self.offsets[-1]}, slot)) AS slot"
        window_counts = sum_by(
            counts.selectExpr(windows_expr, "item", "n"), "slot", "item"
        )
        return top_k_per(window_counts, ["slot"], "item", self.k)


class BurstAlerts(TimeSlotJob):
    """Alerts when a hashtag's count in a ten-minute slot exceeds its total for the preceding hour.

    Late posts can trigger, update or retract an alert.
    """

    slot_seconds = 10 * MINUTE
    result_schema = "slot bigint, item string, n bigint, n_before bigint"
    offsets = range(-6, 1)
    min_uses = 3

    def read(self) -> DataFrame:
        start = slot_start("slot", self.slot_seconds)
        alerts = self._result_rows().select("item", start, "n", "n_before")
        return alerts.toDF("hashtag", "slot_start", "n", "n_before")

    def _count(self, posts: DataFrame) -> DataFrame:
        counts = count_by(
            tokens.hashtag_occurrences(posts, self._stop), "slot", "hashtag"
        )
        return counts.withColumnRenamed("hashtag", "item")

    def _derive(self, counts: DataFrame) -> DataFrame:
        baseline_expr = series.trailing_window_sql("sum(n)", "item", -self.offsets[0])
        with_baseline = counts.selectExpr("*", f"{baseline_expr} AS n_before")
        return with_baseline.filter(f"n >= {self.min_uses} AND n > n_before")


class EventEpisodes(MergingJob):
    """Sessionizes hashtag occurrences into episodes. A late post can extend one or merge two.

    Episodes are partitioned by end time. Each micro-batch looks up the episodes within the session
    gap of its own time range for each hashtag, and appends those that change as a changelog: the
    old row with ``sign`` -1 and the new row with ``sign`` 1.
    """

    _EPISODE = ("hashtag", "first_ts", "last_ts", "n")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        stop_list: StopList,
        gap_seconds: int = EPISODE_GAP_SECONDS,
        part_seconds: int = DAY,
    ):
        super().__init__(spark, folder)
        self._stop = stop_list
        self._gap = gap_seconds
        self._part_seconds = part_seconds
        self._episodes = VersionedTable(
            self.folder / "episodes",
            "hashtag string, first_ts timestamp, last_ts timestamp, n bigint, sign bigint",
            f"floor(unix_seconds(last_ts) / {part_seconds:d})",
            self._net,
        )

    def absorb(self, batch_df: DataFrame, change_id: ChangeId) -> None:
        if self._episodes.has_applied(change_id):
            return
        occurrences = tokens.dated_hashtag_occurrences(as_posts(batch_df), self._stop)
        min_partition_expr = f"floor((unix_seconds(min(first_ts)) - {self._gap:d}) / {self._part_seconds:d})"
        batch_spans, metrics = checkpoint_with_metrics(
            series.preaggregate_spans(occurrences, "hashtag", self._gap),
            first_part=min_partition_expr,
        )
        if metrics["first_part"] is None:
            return
        candidate_partitions = {
            part for part in self._episodes.parts() if part >= metrics["first_part"]
        }
        time_ranges = batch_spans.groupBy("hashtag").agg(
            expr(f"unix_seconds(min(first_ts)) - {self._gap:d} AS earliest"),
            expr(f"unix_seconds(max(last_ts)) + {self._gap:d} AS latest"),
        )
        overlapping = (
            Lookup(time_ranges, "hashtag")
            .join(self._episodes.entries(candidate_partitions))
            .filter(
                "unix_seconds(last_ts) >= earliest AND unix_seconds(first_ts) <= latest"
            )
        )
        existing = checkpoint_reliably(self._net(overlapping).drop("sign"))
        merged = series.merge_spans(
            existing.unionByName(batch_spans), "hashtag", self._gap
        )
        changelog = existing.selectExpr("*", "-1 AS sign").union(
            merged.selectExpr(*self._EPISODE, "1")
        )
        self._episodes.commit(self._net(changelog), change_id)

    def read(self) -> DataFrame:
        return self._episodes.read().drop("sign")

    @classmethod
    def _net(cls, changelog: DataFrame) -> DataFrame:
        return sum_by(changelog, *cls._EPISODE, of="sign", name="sign").filter(
            "sign != 0"
        )
