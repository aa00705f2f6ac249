"""Test every plan against its reference SQL and check physical plan invariants."""

import pyarrow.parquet as pq
import pytest

from tagtide.analyses import events
from tagtide.functions.times import DAY
from tagtide.operators.posts import with_slot
from tagtide.plans import reports
from tagtide.plans.catalog import PLANS, sql_of
from tagtide.storage.scratch import checkpoint_reliably
from tests import samples
from tests.compare import assert_same_result, run_sql
from tests.costs import get_physical_plan, recorded_plans
from tests.samples import post

REPORTS = [name for name, plan in PLANS.items() if plan.__module__ == reports.__name__]


def find_expensive_operators(plans: list[str]) -> set[str]:
    expensive_operators = (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    )
    return {
        operator
        for operator in expensive_operators
        for plan in plans
        if operator in plan
    }


@pytest.mark.parametrize("name", PLANS)
def test_plan_matches_sql_without_expensive_operators(spark, chosen_tables, name):
    with recorded_plans(spark) as plans:
        result_df = PLANS[name](spark, chosen_tables)
        if query := sql_of(name):
            assert_same_result(result_df, run_sql(query, chosen_tables))
        else:
            result_df.toArrow()
    assert plans and not find_expensive_operators(plans)


def test_detects_expensive_operator_upstream_of_checkpoint(spark):
    with recorded_plans(spark) as plans:
        checkpoint_reliably(spark.range(2).crossJoin(spark.range(2).toDF("other")))
    assert find_expensive_operators(plans)


def test_timeline_is_sorted_by_timestamp_descending(spark, awkward, many_partitions):
    timestamps = [row.ts for row in PLANS["sort_timeline"](spark, awkward).collect()]
    assert len(set(timestamps)) > 10 and timestamps == sorted(timestamps, reverse=True)


def test_hashtag_index_files_are_sorted_by_hashtag(spark, awkward, many_partitions):
    files = sorted(PLANS["sort_by_hashtag"](spark, awkward).inputFiles())
    stored_rows = [row for file in files for row in pq.read_table(file).to_pylist()]
    assert len(files) > 1
    assert [row["position"] for row in stored_rows] == list(
        range(1, len(stored_rows) + 1)
    )
    assert [row["hashtag"] for row in stored_rows] == sorted(
        row["hashtag"] for row in stored_rows
    )


def test_outlier_date_adds_only_one_day_to_event(spark, stop):
    outlier = post("#rain", created_at="Fri Dec 31 00:00:00 +0000 9999")
    posts_df = with_slot(
        samples.posts(spark, [post("#rain"), post("dry", at=5 * DAY), outlier]), DAY
    )
    assert events.spans_by_day(events.lifespans(posts_df, stop), posts_df).count() == 3


def test_event_timeframe_does_not_sort_occurrences(spark, stop):
    with recorded_plans(spark) as plans:
        events.event_timeframe(samples.posts(spark, [post("#rain")]), stop).collect()
    (occurrences_plan,) = [plan for plan in plans if "explode(split(" in plan]
    assert "Sort" not in occurrences_plan


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql_on_realistic_week(spark, week, name):
    assert_same_result(PLANS[name](spark, week), run_sql(sql_of(name), week))


@pytest.mark.parametrize(
    "name", ["audit_dump_lines", "hashtag_pairs", "words_during_events"]
)
def test_plan_matches_sql_when_broadcast_threshold_is_exceeded(
    spark, awkward, tight_broadcasts, name
):
    assert_same_result(PLANS[name](spark, awkward), run_sql(sql_of(name), awkward))


@pytest.mark.parametrize(
    "name", ["count_tokens", "sort_by_hashtag", "hashtag_clusters"]
)
def test_plan_matches_sql_with_many_partitions(spark, awkward, many_partitions, name):
    assert_same_result(PLANS[name](spark, awkward), run_sql(sql_of(name), awkward))


def test_scan_prunes_columns_and_pushes_down_hashtag_filter(spark, awkward):
    plan = get_physical_plan(PLANS["top_hashtags_per_country"](spark, awkward))
    assert (
        "ReadSchema: struct<text:string,place:struct<country:string>,batch:string>"
        in plan
    )
    assert "StringContains(text,#)" in plan


def test_top_k_limit_is_applied_before_shuffle(spark, awkward):
    plan = get_physical_plan(PLANS["top_words_per_hashtag"](spark, awkward))
    assert "row_number(), 20, Partial" in plan


def test_json_and_timestamps_are_parsed_once(spark, awkward):
    plan = get_physical_plan(PLANS["trending_words"](spark, awkward))
    assert (
        plan.count("from_json(")
        == plan.count("gettimestamp(")
        == plan.count("FileScan")
        == 1
    )
