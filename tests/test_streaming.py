"""Micro-batch tests for streaming jobs, covering late data and failures between commits."""

from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from tagtide import Watchlist
from tagtide.storage.versioned import ChangeId
from tagtide.streaming import posts, totals, windows
from tagtide.streaming.base import StreamingJob
from tagtide.streaming.feed import read_inbox
from tests import samples
from tests.compare import rows
from tests.costs import measured_cost
from tests.samples import delete_notice, timestamp_at, post, stop_at_commit

DAY = 86400


@dataclass
class FeedSimulator:
    """Feeds input files to a streaming job, recreating the job each run to simulate a restart."""

    new_job: Callable[[], StreamingJob]
    inbox: Path

    def deliver(self, batch_df: DataFrame, stop_at: int | None = None) -> list[tuple]:
        batch_df.coalesce(1).write.mode("append").parquet(str(self.inbox))
        stream_df = read_inbox(batch_df.sparkSession, str(self.inbox), batch_df.schema)
        if stop_at is not None:
            with stop_at_commit(stop_at):
                self.new_job().start(stream_df).awaitTermination()
        self.new_job().start(stream_df).awaitTermination()
        return sorted(rows(self.new_job().read()), key=repr)


@pytest.fixture
def feed(spark, tmp_path) -> Callable[..., FeedSimulator]:
    def make_simulator(
        job_type: type[StreamingJob], *job_args: object
    ) -> FeedSimulator:
        return FeedSimulator(
            lambda: job_type(spark, str(tmp_path / "job"), *job_args),
            tmp_path / "inbox",
        )

    return make_simulator


def test_ingest_replays_uncommitted_micro_batch_without_duplicates(
    spark, feed, tmp_path
):
    simulator = feed(posts.StreamingIngest)
    simulator.deliver(
        samples.lines(spark, [(1, "Day1", {"text": "one"}), (2, "Day1", "no JSON")])
    )
    (tmp_path / "job/progress/commits/0").unlink()
    (tmp_path / "job/progress/commits/.0.crc").unlink()
    stored_rows = simulator.deliver(
        samples.lines(spark, [(3, "Day2", {"text": "one"})])
    )
    assert [row[0] for row in stored_rows] == [1, 3]
    assert rows(simulator.new_job().table.quarantine().select("line_id", "reason")) == [
        (2, "malformed")
    ]


def test_deduplicates_across_restarts(spark, feed):
    simulator = feed(posts.PostDeduplicator)
    first_batch = [
        post("same"),
        post("same"),
        post(None, created_at=None),
        post("no id", id=None),
    ]
    simulator.deliver(samples.records(spark, first_batch))
    second_batch = [
        post("same", delay=30 * DAY, batch="Day9"),
        post(None, created_at=None),
        post("edit"),
    ]
    stored_rows = simulator.deliver(samples.records(spark, second_batch), stop_at=1)
    assert [text for _, _, text in stored_rows] == ["edit", "same", None]


@pytest.mark.parametrize("stop_at", [1, 2])
def test_late_posts_update_rankings_only_in_affected_windows(
    spark, stop, feed, stop_at
):
    simulator = feed(windows.TrendingWords, stop)
    simulator.deliver(samples.records(spark, [post("rain", at=DAY)]))
    rankings = simulator.deliver(
        samples.records(spark, [post("sun sun", at=DAY - 1801)]), stop_at
    )
    assert [row[1:] for row in rankings if row[0] == timestamp_at(DAY - 2700)] == [
        ("rain", 1, 2),
        ("sun", 2, 1),
    ]
    assert [row[1:] for row in rankings if row[0] == timestamp_at(DAY - 1800)] == [
        ("rain", 1, 1)
    ]
    assert len(rankings) == 8


def test_late_posts_retract_alert_across_midnight(spark, stop, feed):
    simulator = feed(windows.BurstAlerts, stop)
    alerts = simulator.deliver(samples.records(spark, [post("#rain", at=DAY)] * 3))
    assert alerts == [("#rain", timestamp_at(DAY), 3, 0)]
    alerts = simulator.deliver(
        samples.records(spark, [post("#rain", at=DAY - 3600)] * 3), stop_at=2
    )
    assert alerts == [("#rain", timestamp_at(DAY - 3600), 3, 0)]


def test_late_post_merges_two_episodes(spark, stop, feed):
    simulator = feed(windows.EventEpisodes, stop)
    initial_posts = [
        post("#rain", at=DAY - 1000),
        post("#rain", at=DAY + 2000),
        post("#past", at=-DAY),
    ]
    assert len(simulator.deliver(samples.records(spark, initial_posts))) == 3
    assert simulator.deliver(
        samples.records(spark, [post("#rain", at=DAY + 500)]), stop_at=1
    ) == [
        ("#past", timestamp_at(-DAY), timestamp_at(-DAY), 1),
        ("#rain", timestamp_at(DAY - 1000), timestamp_at(DAY + 2000), 3),
    ]


def test_posts_over_an_hour_late_are_counted_separately_and_retained(spark, stop, feed):
    simulator = feed(totals.HourlyHashtagCounts, stop)
    on_time_posts = [post("#rain", delay=3600), post("#rain", received_at=None)]
    simulator.deliver(samples.records(spark, on_time_posts))
    counts = simulator.deliver(
        samples.records(spark, [post("#rain", delay=3601, id=9)]), stop_at=2
    )
    assert counts == [("#rain", timestamp_at(0), 2, 1)]
    assert rows(simulator.new_job().late_posts().select("id")) == [(9,)]


def test_null_country_count_accumulates_across_micro_batches(spark, stop, feed):
    simulator = feed(
        totals.KeywordCountries, stop, Watchlist.of(spark, keywords=["Rain"])
    )
    simulator.deliver(
        samples.records(spark, [post("rain"), post("rains", place={"country": ""})])
    )
    counts = simulator.deliver(samples.records(spark, [post("RAIN drain")]), stop_at=1)
    assert counts == [("rain", "", 1), ("rain", None, 3)]


def test_delete_is_applied_once_regardless_of_arrival_order(spark, stop, feed):
    def make_lines(*records):
        return samples.lines(spark, [(0, "Day1", record) for record in records])

    simulator = feed(totals.HashtagTotalsWithDeletes, stop)
    rain_post, hail_post = {"id": 1, "text": "#rain #rain"}, {"id": 2, "text": "#hail"}
    assert simulator.deliver(
        make_lines(rain_post, {"text": "#rain"}, delete_notice(2))
    ) == [("#rain", 3, 0)]
    after_delete = simulator.deliver(
        make_lines(delete_notice(1), delete_notice(1), hail_post), stop_at=2
    )
    assert after_delete == [("#hail", 0, 1), ("#rain", 1, 2)]
    assert simulator.deliver(make_lines(delete_notice(1), rain_post)) == [
        ("#hail", 0, 1),
        ("#rain", 1, 4),
    ]


@pytest.mark.parametrize(
    "job_type",
    [
        posts.PostDeduplicator,
        windows.TrendingWords,
        windows.BurstAlerts,
        windows.EventEpisodes,
        totals.HourlyHashtagCounts,
        totals.HashtagTotalsWithDeletes,
    ],
)
def test_late_post_cost_is_independent_of_state_size(spark, stop, tmp_path, job_type):
    def make_micro_batch(records: list[dict]) -> DataFrame:
        if job_type is totals.HashtagTotalsWithDeletes:
            return samples.lines(
                spark, [(0, "f", {"id": r["id"], "text": r["text"]}) for r in records]
            )
        return samples.records(spark, records)

    late_posts = [post("#rain", at=day * DAY + 80_000, id=day) for day in range(7)]
    job_args = [] if job_type is posts.PostDeduplicator else [stop]
    costs = []
    for size in (70, 14_000):
        job = job_type(spark, str(tmp_path / str(size)), *job_args)
        initial_posts = [
            post(f"#rain #tag{n}", at=n % 7 * DAY + n * 37 % 60_000, id=9 + n)
            for n in range(size)
        ]
        job.absorb(make_micro_batch(initial_posts), ChangeId("stream", 0))
        with measured_cost(spark, tmp_path) as cost:
            job.absorb(make_micro_batch(late_posts), ChangeId("stream", 1))
        costs.append(cost)
    small_state_cost, large_state_cost = costs
    assert 0 < large_state_cost.written_rows == small_state_cost.written_rows
    assert 0 < large_state_cost.shuffled_bytes < 2 * small_state_cost.shuffled_bytes
