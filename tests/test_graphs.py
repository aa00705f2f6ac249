"""Test the graph algorithms against single-machine reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from tagtide.graphs.communities import find_communities
from tagtide.graphs.components import label_components, name_groups
from tagtide.graphs.pagerank import pagerank
from tagtide.graphs.search import breadth_first_search
from tagtide.plans import networks
from tagtide.plans.sql import POSTS
from tests import samples
from tests.compare import rows, fetch_sql_rows


def reference_connected_components(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def modularity(weights: dict, labels: dict) -> float:
    total = sum(weights.values())
    volumes = Counter()
    for edge, weight in weights.items():
        for node in edge:
            volumes[labels[node]] += weight
    internal_weight = sum(
        weight for (a, b), weight in weights.items() if labels[a] == labels[b]
    )
    return internal_weight / total - sum(
        (volume / total / 2) ** 2 for volume in volumes.values()
    )


def exact_pagerank(edges: set) -> dict:
    """Solve for the stationary distribution with explicit teleport and dangling-node terms."""
    index = {
        node: i
        for i, node in enumerate(sorted({end for edge in edges for end in edge}))
    }
    adjacency = np.zeros((len(index), len(index)))
    for src, dst in edges:
        adjacency[index[dst], index[src]] = 1
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    transition = 0.85 * adjacency / adjacency.sum(axis=0)
    teleport = np.full(len(index), 0.15 / len(index))
    return dict(zip(index, np.linalg.solve(np.eye(len(index)) - transition, teleport)))


def test_components_of_long_chain_star_and_isolated_nodes(spark, many_partitions):
    chain = random.Random(1).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((399, leaf) for leaf in range(300, 390)),
        (395, 395),
    ]
    nodes_df = samples.make_df(spark, "node int", [(node,) for node in range(400)])
    labelled_df = label_components(
        nodes_df, samples.make_df(spark, "a int, b int", edges)
    )
    expected = reference_connected_components(range(400), edges)
    sizes = Counter(expected.values())
    actual = sorted(rows(name_groups(labelled_df, "component")))
    assert actual == [(node, label, sizes[label]) for node, label in expected.items()]


def test_bfs_has_no_depth_limit_and_picks_smallest_parent(spark):
    edges = [(0, 2), (1, 0), (1, 2), (2, 3), (1, 3), (50, 51)] + [
        (n, n + 1) for n in range(3, 19)
    ]
    sources_df = samples.make_df(spark, "node int", [(0,), (0,)])
    visited_df = breadth_first_search(
        samples.make_df(spark, "a int, b int", edges), sources_df
    )
    expected_prefix = [(0, 0, None), (1, 1, 0), (2, 1, 0), (3, 2, 1)]
    assert sorted(rows(visited_df)) == expected_prefix + [
        (n, n - 1, n - 1) for n in range(4, 20)
    ]


def test_communities_merge_within_but_not_across_cliques(spark):
    cliques = [range(0, 6), range(6, 12), range(12, 18)]
    weights = {pair: 2 for clique in cliques for pair in combinations(clique, 2)}
    weights |= {(node, node + 1): 3 for node in range(0, 18, 2)} | {
        (5, 6): 1,
        (11, 12): 1,
    }
    edges_df = samples.make_df(
        spark, "a int, b int, weight bigint", [(*e, weights[e]) for e in weights]
    )
    communities_df = name_groups(find_communities(edges_df), "community")
    assert sorted(rows(communities_df)) == [
        (node, node // 6 * 6, 6) for node in range(18)
    ]


def test_hashtag_communities_are_connected_and_beat_heaviest_edge_baseline(spark, week):
    weights = {
        (a, b): n for a, b, n, _ in fetch_sql_rows(networks.HASHTAG_PAIRS_SQL, week)
    }
    neighbours = defaultdict(list)
    for (a, b), weight in weights.items():
        neighbours[a].append((-weight, b))
        neighbours[b].append((-weight, a))
    baseline = reference_connected_components(
        neighbours, [(a, min(neighbours[a])[1]) for a in neighbours]
    )

    actual = rows(networks.hashtag_communities(spark, week))
    labels = {hashtag: community for hashtag, community, _ in actual}
    internal_edges = [(a, b) for a, b in weights if labels[a] == labels[b]]
    assert len(actual) == len(neighbours)
    assert labels == reference_connected_components(neighbours, internal_edges)
    assert {community: size for _, community, size in actual} == Counter(
        labels.values()
    )
    assert modularity(weights, labels) > modularity(weights, baseline) + 0.05


def test_pagerank_with_hub_rank_sink_and_dangling_nodes(spark):
    edges = {(0, leaf) for leaf in range(1, 30)} | {
        (1, 0),
        (2, 40),
        (40, 41),
        (41, 40),
        (50, 0),
    }
    scores = pagerank(samples.make_df(spark, "src int, dst int", edges), hub_degree=10)
    assert dict(rows(scores.select("node", "score"))) == pytest.approx(
        exact_pagerank(edges), 1e-3
    )


def test_mention_influence_converges_to_exact_pagerank(spark, week):
    mentions_sql = f"""{POSTS}
        SELECT lower(screen_name) AS src,
               lower(regexp_extract(piece, '^@([A-Za-z0-9_]+)', 1)) AS dst
        FROM pieces WHERE src != '' AND dst != '' AND src != dst"""
    edges = set(fetch_sql_rows(mentions_sql, week))
    actual = rows(networks.mention_influence(spark, week))
    assert {node: score for node, _, score in actual} == pytest.approx(
        exact_pagerank(edges), 1e-3
    )
    assert Counter({node: degree for node, degree, _ in actual}) == Counter(
        dst for _, dst in edges
    )
    assert sum(score for _, _, score in actual) == pytest.approx(1, abs=1e-9)
