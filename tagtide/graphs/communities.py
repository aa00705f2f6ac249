"""Community detection on a weighted graph by greedy modularity maximization."""

from pyspark.sql import DataFrame

from tagtide.graphs.components import symmetrize_edges, map_to_leaders, label_components
from tagtide.operators.counts import sum_by
from tagtide.operators.lookup import Lookup
from tagtide.operators.ranking import top_k_per
from tagtide.storage.scratch import Workspace, checkpoint_reliably


def find_communities(edges: DataFrame, min_gain: float = 0.01) -> DataFrame:
    """Assign each ``node`` to a connected ``community``, given edges ``a``, ``b``, ``weight``.

    The initial communities are the connected components formed by each node's heaviest edge.
    Adjacent communities are then merged, only where modularity increases, until an iteration
    gains less than ``min_gain``.
    """
    edges = checkpoint_reliably(edges)
    top_edges = checkpoint_reliably(
        top_k_per(symmetrize_edges(edges), ["node"], "neighbour", 1, by="weight")
    )
    seeds = label_components(
        top_edges, top_edges.selectExpr("node AS a", "neighbour AS b")
    )
    leaders = Lookup(seeds.selectExpr("node", "component AS leader"), "node")
    assignments = leaders.table.toDF("node", "community")
    with Workspace(edges.sparkSession) as workspace:
        while True:
            edges, metrics = workspace.store_measured(
                _contract(edges, leaders),
                replacing=edges,
                volume="2D * coalesce(sum(weight), 1)",
            )
            leaders = Lookup(
                _choose_merges(edges, metrics["volume"]), "node", gain="sum(gain)"
            )
            assignments = map_to_leaders(leaders, assignments, "community")
            if (leaders.metrics["gain"] or 0) < min_gain:
                return assignments


def _contract(edges: DataFrame, leaders: Lookup) -> DataFrame:
    """Contract each community to one node. Internal edges become a self-loop to preserve volume."""
    relabelled = map_to_leaders(leaders, map_to_leaders(leaders, edges, "a"), "b")
    canonical_edges = relabelled.selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b", "weight"
    )
    return sum_by(canonical_edges, "a", "b", of="weight", name="weight")


def _choose_merges(edges: DataFrame, total_volume: float) -> DataFrame:
    """Select merges of ``node`` into ``leader`` that can be applied together, with their ``gain``.

    Each community proposes a merge into its best higher-volume neighbour. Merge targets do not
    move, and communities with the same target share the penalty for being merged with each other,
    so the summed gains are a lower bound on the modularity increase.
    """
    adjacency = symmetrize_edges(edges)
    volumes = Lookup(
        sum_by(adjacency, "node", of="double(weight)", name="volume"), "node"
    )
    joined = volumes.join(
        volumes.join(adjacency), node="neighbour", volume="leader_volume"
    )
    candidates = (
        joined.filter(
            "leader_volume > volume OR (leader_volume = volume AND neighbour > node)"
        )
        .selectExpr(
            "*", f"weight - volume * leader_volume / {total_volume!r}D AS surplus"
        )
        .filter("surplus > 0")
    )
    proposals = checkpoint_reliably(
        top_k_per(candidates, ["node"], "neighbour", 1, by="surplus")
    )
    targets = Lookup(
        sum_by(proposals, "neighbour", of="volume", name="incoming"), "neighbour"
    )
    penalty = f"volume * (incoming - volume) / 2 / {total_volume!r}D"
    return (
        targets.join(targets.join(proposals, "anti", neighbour="node"))
        .selectExpr(
            "node",
            "neighbour AS leader",
            f"2 * (surplus - {penalty}) / {total_volume!r}D AS gain",
        )
        .filter("gain > 0")
    )
