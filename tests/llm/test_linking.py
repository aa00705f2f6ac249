import random

import numpy as np

from tagtide.llm import linking
from tagtide.llm.linking import link_similar
from tagtide.storage.scratch import Workspace
from tests.llm.corpora import brute_force_components


def test_pair_is_compared_once_per_pivot_and_only_if_it_shares_a_bucket(spark):
    comparison_count = spark.sparkContext.accumulator(0)

    def make_comparator(payloads):
        def is_similar(index, other_indices):
            comparison_count.add(len(other_indices))
            return np.array(
                [payloads[index] == payloads[other] for other in other_indices], bool
            )

        return is_similar

    rows = [
        (1, list(range(51)), b"pivot"),
        (2, list(range(50)), b"one"),
        (3, list(range(50)), b"two"),
        (4, [50], b"one"),
        (5, [50], b"one"),
    ]
    items_df = spark.createDataFrame(
        rows, "node long, buckets array<long>, payload binary"
    )
    with Workspace(spark) as workspace:
        components_df = link_similar(
            workspace.store(items_df), make_comparator, workspace, by_table=False
        )
        component_by_node = {row.node: row.component for row in components_df.collect()}
    assert (
        component_by_node[4] == component_by_node[5]
        and len(set(component_by_node.values())) == 4
    )
    assert comparison_count.value == 4 + 2


def test_bulk_mode_batches_comparisons_across_tiles_and_skips_connected_pairs(spark):
    call_count = spark.sparkContext.accumulator(0)
    comparison_count = spark.sparkContext.accumulator(0)

    def make_comparator(payloads):
        def is_similar(left_indices, right_indices):
            call_count.add(1)
            comparison_count.add(len(right_indices))
            return np.array(payloads)[left_indices] == np.array(payloads)[right_indices]

        return is_similar

    rows = [(n, [n // 20], b"copy" if n % 20 else b"pivot") for n in range(4000)]
    items_df = spark.createDataFrame(
        rows, "node long, buckets array<long>, payload binary"
    )
    with Workspace(spark) as workspace:
        components_df = link_similar(
            workspace.store(items_df),
            make_comparator,
            workspace,
            by_table=False,
            in_bulk=True,
        )
        groups = {
            (row.node // 20, row.node % 20 > 0, row.component)
            for row in components_df.collect()
        }
    assert len(groups) == len({component for *_, component in groups}) == 400
    assert comparison_count.value == 200 * (19 + 18) and call_count.value < 100


def test_large_overlapping_buckets_have_bounded_replication_and_preserve_links(
    spark, monkeypatch
):
    rng = random.Random(0)
    assignment_counts = []
    original_tile_edges = linking._tile_edges
    values = [rng.choice([0, rng.randrange(250)]) for _ in range(600)]
    buckets = [rng.sample(range(40), 10) for _ in values]

    def tile_edges_spy(assignments_df, *args):
        assignment_counts.append(assignments_df.count())
        return original_tile_edges(assignments_df, *args)

    def make_comparator(payloads):
        payload_values = np.array([payload[0] for payload in payloads])
        return (
            lambda left_indices, right_indices: payload_values[left_indices]
            == payload_values[right_indices]
        )

    monkeypatch.setattr(linking, "_tile_edges", tile_edges_spy)
    monkeypatch.setattr(linking, "SIDE_BYTES", 100_000)
    monkeypatch.setattr(linking, "_PIECE_ROWS", 32, raising=False)
    rows = [(node, buckets[node], bytes([value])) for node, value in enumerate(values)]
    items_df = spark.createDataFrame(
        rows, "node long, buckets array<long>, payload binary"
    )
    with Workspace(spark) as workspace:
        components_df = link_similar(
            workspace.store(items_df),
            make_comparator,
            workspace,
            by_table=False,
            in_bulk=True,
        )
        labels = [component for _, component in sorted(components_df.collect())]
    expected = brute_force_components(
        len(values),
        lambda a, b: values[a] == values[b] and bool({*buckets[a]} & {*buckets[b]}),
    )
    assert [labels.index(label) for label in labels] == expected
    assert sum(assignment_counts) <= 8 * len(values)


def test_bulk_mode_batches_pair_generation_across_small_tiles(spark, monkeypatch):
    call_count = spark.sparkContext.accumulator(0)
    original_tile_edges = linking._tile_edges

    def tile_edges_spy(assignments_df, comparator_factory, candidate_fn, in_bulk):
        return original_tile_edges(
            assignments_df,
            comparator_factory,
            lambda tile: call_count.add(1) or candidate_fn(tile),
            in_bulk,
        )

    def make_comparator(payloads):
        return (
            lambda left_indices, right_indices: np.array(payloads)[left_indices]
            == np.array(payloads)[right_indices]
        )

    monkeypatch.setattr(linking, "_tile_edges", tile_edges_spy)
    rows = [(n, [n // 3], b"copy" if n % 3 else b"pivot") for n in range(3000)]
    items_df = spark.createDataFrame(
        rows, "node long, buckets array<long>, payload binary"
    )
    with Workspace(spark) as workspace:
        components_df = link_similar(
            workspace.store(items_df),
            make_comparator,
            workspace,
            by_table=False,
            in_bulk=True,
        )
        groups = {
            (row.node // 3, row.node % 3 > 0, row.component)
            for row in components_df.collect()
        }
    assert len(groups) == len({component for *_, component in groups}) == 2000
    assert 0 < call_count.value < 100
