"""Tests for stored tables under reruns, duplicate inputs and interrupted writes."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import expr

from tagtide import as_posts
from tagtide.analyses import words
from tagtide.jobs.ingest import DateArchive, PostTable
from tagtide.jobs.stores import HashtagTotals, PostStore
from tagtide.operators.counts import distinct_labels, sum_by
from tagtide.storage.paths import SharedPath
from tagtide.storage.scratch import Workspace, checkpoint_root
from tagtide.storage.versioned import ChangeId, VersionedTable
from tests import samples
from tests.compare import rows
from tests.costs import measured_cost, recorded_plans
from tests.samples import (
    delete_notice,
    format_feed_timestamp,
    timestamp_at,
    post,
    stop_at_commit,
)

DAY = 86400


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))


def test_ingest_quarantines_non_posts_and_rerun_overwrites_batch(spark, tmp_path):
    table = PostTable(spark, str(tmp_path / "posts"))
    contents = [
        {"text": ""},
        "{cut off for this test",
        " ",
        delete_notice(1),
        {"id": 5},
    ]
    day1_lines = [
        (line_id, "Day1.json", content)
        for line_id, content in enumerate(contents, start=1)
    ]
    table.ingest(
        samples.lines(spark, [*day1_lines, (6, "Day2.json", {"text": "kept"})])
    )
    assert sorted(rows(table.posts().select("line_id", "batch"))) == [
        (1, "Day1"),
        (6, "Day2"),
    ]
    assert sorted(rows(table.quarantine().select("line_id", "raw_line", "reason"))) == [
        (2, contents[1], "malformed"),
        (3, " ", "blank"),
        (4, '{"delete": {"status": {"id": 1}}}', "delete_notice"),
        (5, '{"id": 5}', "no_text"),
    ]

    table.ingest(samples.lines(spark, [(1, "Day1.json", {"text": "mended"})]))
    assert sorted(rows(table.posts().select("line_id", "text"))) == [
        (1, "mended"),
        (6, "kept"),
    ]
    assert table.quarantine().isEmpty()


def test_failed_reload_preserves_existing_batch(spark, tmp_path):
    table = PostTable(spark, str(tmp_path / "posts"))
    lines_df = samples.lines(spark, [(1, "Day1", {"text": "old"})])
    table.ingest(lines_df)
    with pytest.raises(Exception, match="made up"):
        table.ingest(
            lines_df.withColumn(
                "raw_line", expr("string(raise_error('a made up failure'))")
            )
        )
    assert rows(table.posts().select("text")) == [("old",)]
    assert not list(tmp_path.glob("posts/_draft*"))


def test_line_ids_are_unique_across_loads(spark, tmp_path):
    day1_path, day2_path = (
        samples.write_dump(tmp_path / day, [{"text": day}] * 2)
        for day in ("Day1", "Day2")
    )
    for path in (day1_path, day2_path, day1_path):
        table = PostTable(spark, str(tmp_path / "posts"))
        table.ingest_files([path])
    stored_rows = sorted(rows(table.posts().select("line_id", "batch")))
    assert stored_rows == [(3, "Day2"), (4, "Day2"), (5, "Day1"), (6, "Day1")]


def test_distinct_labels_paginates_through_all_values(spark):
    files_df = spark.range(50).selectExpr("format_string('file%02d', id % 10) AS name")
    assert list(distinct_labels(files_df, "name", page_size=5)) == [
        f"file{n:02d}" for n in range(10)
    ]


def test_workspace_deletes_replaced_tables_and_cleans_up_on_exit(spark):
    with Workspace(spark) as workspace:
        old_df = workspace.store(spark.range(3))
        new_df = workspace.store(old_df, replacing=old_df)
        old_path, new_path = (
            Path(urlparse(df.inputFiles()[0]).path) for df in (old_df, new_df)
        )
        assert new_df.count() == 3 and not old_path.exists()
    assert not new_path.parents[1].exists()


def test_analyses_run_on_an_ingested_table(spark, stop, tmp_path):
    table = PostTable(spark, str(tmp_path / "posts"))
    table.ingest(
        samples.lines(
            spark,
            [(1, "Day1", {"text": "rain", "created_at": format_feed_timestamp(0)})],
        )
    )
    assert rows(words.trending_words(as_posts(table.posts()), stop)) == [("rain", 1, 1)]


def test_batch_reload_replaces_only_its_rows_across_date_partitions(spark, tmp_path):
    archive = DateArchive(spark, str(tmp_path / "archive"))
    day2_records = [
        post("on time", at=DAY, batch="Day2"),
        post("late", batch="Day2"),
        {"batch": "Day2"},
    ]
    archive.load_all(samples.records(spark, [post("first"), *day2_records]))
    assert dict(rows(archive.records().select("text", "post_date"))) == {
        "first": date(2024, 2, 28),
        "late": date(2024, 2, 28),
        "on time": date(2024, 2, 29),
        None: None,
    }
    archive.load_batch(samples.records(spark, day2_records[:1]), "Day2")
    assert sorted(rows(archive.records().select("text"))) == [("first",), ("on time",)]


STORE_FILES = {
    "a": [
        (1, {"id": 1, "text": "old"}),
        (2, {"id": 2, "text": "doomed"}),
        (3, delete_notice(3)),
    ],
    "b": [
        (4, {"id": 1, "text": "new"}),
        (5, delete_notice(2)),
        (6, {"id": 3, "text": "too late"}),
    ],
    "c": [
        (7, {"id": 2, "text": "again"}),
        (8, {"id": 1}),
        (9, {"id": 4, "text": "plain"}),
    ],
}
CURRENT_POSTS = [(1, 4, "new"), (4, 9, "plain")]


def make_store_lines(spark, file_names):
    input_rows = [
        (line_id, name, record)
        for name in file_names
        for line_id, record in STORE_FILES[name]
    ]
    return samples.lines(spark, input_rows)


def collect_stored_posts(store: PostStore) -> list[tuple]:
    return sorted(rows(store.posts().select("post_id", "line_id", "text")))


@pytest.mark.parametrize("order", ["abca", "cbab"])
def test_post_store_is_unaffected_by_merge_order_replays_and_compaction(
    spark, tmp_path, order
):
    store = PostStore(spark, str(tmp_path))
    for step, name in enumerate(order):
        store.merge_file(make_store_lines(spark, name), f"{name}-{step}")
        if step == 1:
            store.compact()
    assert collect_stored_posts(store) == CURRENT_POSTS


def test_post_store_recovers_from_interrupted_merge(spark, tmp_path):
    with stop_at_commit(2):
        PostStore(spark, str(tmp_path)).merge_files(make_store_lines(spark, "abc"))
    restarted_store = PostStore(spark, str(tmp_path))
    assert collect_stored_posts(restarted_store) == [(1, 1, "old"), (2, 2, "doomed")]
    restarted_store.merge_files(make_store_lines(spark, "abc"))
    assert collect_stored_posts(restarted_store) == CURRENT_POSTS
    assert len(list(tmp_path.glob("commits/v*"))) == 3


def test_post_store_parses_json_once_for_all_files(spark, tmp_path):
    with recorded_plans(spark) as plans:
        PostStore(spark, str(tmp_path)).merge_files(make_store_lines(spark, "abc"))
    assert sum("from_json" in plan for plan in plans) == 1


def test_merge_shuffles_only_affected_ids(spark, tmp_path):
    store = PostStore(spark, str(tmp_path))
    store.merge_files(
        samples.lines(
            spark, [(-n, "old", {"id": n, "text": ""}) for n in range(50_000)]
        )
    )
    with measured_cost(spark, tmp_path) as cost:
        store.merge_files(make_store_lines(spark, "a"))
    assert cost.written_rows == 3 and cost.shuffled_bytes < 10_000


def test_hashtag_totals_merge_each_batch_exactly_once(spark, stop, tmp_path):
    posts = samples.posts(
        spark,
        [
            post("#rain #rain", at=9),
            post("#rain #hail", batch="Day2"),
            post("none", batch="Day3"),
        ],
    )
    with stop_at_commit(2):
        HashtagTotals(spark, str(tmp_path)).merge_batches(posts, stop)
    store = HashtagTotals(spark, str(tmp_path))
    for _ in range(2):
        store.merge_batches(posts, stop)
        assert sorted(rows(store.totals())) == [
            ("#hail", 1, 1, timestamp_at(0), timestamp_at(0)),
            ("#rain", 3, 2, timestamp_at(0), timestamp_at(9)),
        ]


class TestVersionedTable:
    SCHEMA = "day bigint, n bigint"

    def open(self, spark, table_path) -> VersionedTable:
        return VersionedTable(SharedPath(spark, str(table_path)), self.SCHEMA, "day")

    def add(self, spark, table, sequence_number, *days):
        counts_df = samples.make_df(spark, self.SCHEMA, [(day, 1) for day in days])
        table.merge(
            counts_df, ChangeId("feed", sequence_number), lambda df: sum_by(df, "day")
        )

    def test_merge_rewrites_only_affected_partitions_and_is_visible_to_readers(
        self, spark, tmp_path
    ):
        table = self.open(spark, tmp_path)
        reader = self.open(spark, tmp_path)
        assert reader.read().isEmpty()
        self.add(spark, table, 0, -1, 2)
        self.add(spark, table, 1, 2)
        assert sorted(rows(reader.read())) == [(-1, 1), (2, 2)]
        assert len(list(tmp_path.glob("data/*/part=-1"))) == 1

    def test_appends_are_compacted_without_losing_rows(
        self, spark, tmp_path, monkeypatch
    ):
        monkeypatch.setattr(VersionedTable, "MAX_FOLDERS", 2)
        table = self.open(spark, tmp_path)
        for n in range(3):
            table.commit(samples.make_df(spark, self.SCHEMA, [(1, n)]))
        assert sorted(rows(table.read())) == [(1, 0), (1, 1), (1, 2)]
        assert len(table.read().inputFiles()) == 1

    def test_compaction_combines_entries_and_skips_older_compacted_data(
        self, spark, tmp_path, monkeypatch
    ):
        monkeypatch.setattr(VersionedTable, "MAX_FOLDERS", 1)
        table_path = SharedPath(spark, str(tmp_path))
        table = VersionedTable(
            table_path, self.SCHEMA, combine=lambda df: sum_by(df, "day")
        )
        for sequence_number in [*range(7), 6]:
            table.append(
                samples.make_df(spark, self.SCHEMA, [(1, 1)]),
                ChangeId("feed", sequence_number),
            )
        assert sorted(rows(table.entries())) == [(1, 1), (1, 2), (1, 4)]
        assert rows(table.read()) == [(1, 7)]

    def test_writer_deletes_only_its_own_superseded_directories(self, spark, tmp_path):
        self.add(spark, self.open(spark, tmp_path), 0, 1)
        (previous_run_dir,) = tmp_path.glob("data/*/part=1")
        table = self.open(spark, tmp_path)
        for sequence_number in range(1, 8):
            self.add(spark, table, sequence_number, 1)
        assert rows(table.read()) == [(1, 8)]
        assert previous_run_dir.exists()
        assert (
            len(list(tmp_path.glob("data/*/part=1"))) == 2 + VersionedTable.COMMITS_KEPT
        )
