from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from tagtide.llm.shared_keys import (
    collect_bucket_lists,
    build_packed_buckets,
    filter_by_serials,
    assign_shared_buckets,
)
from tagtide.storage.scratch import Workspace


def get_member_sets(memberships) -> list[frozenset]:
    members_by_bucket = defaultdict(set)
    for serial, bucket in memberships:
        members_by_bucket[bucket].add(serial)
    return [
        frozenset(serials) for serials in members_by_bucket.values() if len(serials) > 1
    ]


def test_buckets_group_rows_by_shared_key_regardless_of_skew(spark):
    def extract_keys(batch):
        return np.arange(len(batch)), np.array(
            [batch[name].to_numpy() for name in "abcd"]
        )

    input_df = spark.range(80_000, numPartitions=2).selectExpr(
        "monotonically_increasing_id() AS serial",
        "4 * (id % 79000) AS a",
        "4 * (id % 79000) + 1 AS b",
        "4 * if(id < 20000 OR id % 9000 = 0, 0, id) + 2 AS c",
        "4 * if(id < 400, bigint(sqrt(id)), id) + 3 AS d",
    )
    with Workspace(spark) as workspace:
        stored_df = workspace.store(input_df)
        actual = get_member_sets(
            assign_shared_buckets(stored_df, extract_keys, 320_000).collect()
        )
        expected = get_member_sets(
            (serial, key) for serial, *keys in stored_df.collect() for key in keys
        )
    assert set(actual) == set(expected)
    assert len(actual) == len(expected) - 1000


def test_rows_with_single_shared_key_form_one_bucket(spark):
    def extract_keys(batch):
        return np.arange(len(batch)), np.full(len(batch), -7)

    input_df = spark.range(100, numPartitions=2).selectExpr(
        "monotonically_increasing_id() AS serial"
    )
    with Workspace(spark) as workspace:
        actual = get_member_sets(
            assign_shared_buckets(
                workspace.store(input_df), extract_keys, 100
            ).collect()
        )
    assert [len(serials) for serials in actual] == [100]


@pytest.mark.parametrize("fits", [True, False])
def test_filters_by_serials_with_and_without_broadcast(spark, request, fits):
    if not fits:
        request.getfixturevalue("tight_broadcasts")
    input_df = spark.range(80_000, numPartitions=2).selectExpr(
        "id", "monotonically_increasing_id() AS serial"
    )
    with Workspace(spark) as workspace:
        stored_df = workspace.store(input_df)
        actual = filter_by_serials(
            stored_df, stored_df.filter("id % 7 < 2"), workspace
        ).collect()
    assert sorted(row.id for row in actual) == [n for n in range(80_000) if n % 7 < 2]


def test_pivots_and_buckets_cover_exactly_the_pairs_sharing_a_key(spark):
    def extract_keys(batch):
        return np.arange(len(batch)), np.array(
            [batch[name].to_numpy() for name in "abcd"]
        )

    def get_member_pairs(memberships):
        member_sets = get_member_sets(memberships)
        return {
            pair for serials in member_sets for pair in combinations(sorted(serials), 2)
        }

    input_df = spark.range(900, numPartitions=3).selectExpr(
        "monotonically_increasing_id() AS serial",
        "4 * (id % 800) AS a",
        "4 * (id % 31) + 1 AS b",
        "4 * if(id BETWEEN 550 AND 650 OR id % 97 = 0, 0, id) + 2 AS c",
        "4 * bigint(sqrt(2 * id)) + 3 AS d",
    )
    with Workspace(spark) as workspace:
        stored_df = workspace.store(input_df)
        actual = collect_bucket_lists(
            build_packed_buckets(stored_df, extract_keys, 3600, with_pivots=True)
        ).collect()
        expected = get_member_pairs(
            (serial, key) for serial, *keys in stored_df.collect() for key in keys
        )
    pivot_pairs = {(pivot, row.serial) for row in actual for pivot in row.pivots}
    bucket_pairs = get_member_pairs(
        (row.serial, bucket) for row in actual for bucket in row.buckets
    )
    assert pivot_pairs | bucket_pairs == expected
    assert {row.serial for row in actual} == {
        serial for pair in expected for serial in pair
    }


def test_filters_by_sparse_serials(spark):
    input_df = spark.range(80_000, numPartitions=2).selectExpr(
        "id", "monotonically_increasing_id() AS serial"
    )
    selected_ids = [63, 64, 700, 32_767, 33_000, 45_000]
    with Workspace(spark) as workspace:
        stored_df = workspace.store(input_df)
        actual = filter_by_serials(
            stored_df, stored_df.filter(stored_df.id.isin(selected_ids)), workspace
        ).collect()
    assert sorted(row.id for row in actual) == selected_ids
