"""PageRank with a guaranteed per-node error bound.

Teleportation and the score of dangling nodes are both distributed uniformly, so PageRank is
proportional to the series 1 + M1 + M²1 + ..., where M is the damped transition matrix.
Terms are added until they decay by nearly the same ratio at every node. The tail is then
extrapolated as a geometric series, and the scores are normalized to sum to 1.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, expr, lit

from tagtide.operators.lookup import MAX_HOT_KEYS, Lookup, split_by_keys
from tagtide.operators.ranking import get_shuffle_partitions
from tagtide.storage.scratch import Workspace, checkpoint_reliably

HUB_DEGREE = 100_000

_TERMS_PER_CHECKPOINT = 4


class _TransitionEdges(NamedTuple):
    """Edges from ``node`` to ``dst``, weighted by the ``share`` of mass that they propagate.

    Non-hub edges stay partitioned by source, so each term costs one shuffle. Hub edges would skew
    those partitions, so they are not repartitioned and the few hubs' masses are broadcast instead.
    """

    ordinary: DataFrame
    hubs: DataFrame | None = None
    from_hubs: DataFrame | None = None

    def carrying(self, state: DataFrame) -> DataFrame:
        messages = self.ordinary.join(state.hint("shuffle_hash"), "node", "left")
        if self.hubs is None:
            return messages
        hub_state, _ = split_by_keys(state, self.hubs)
        return messages.unionByName(
            self.from_hubs.join(broadcast(hub_state), "node", "left")
        )


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-3,
    hub_degree: int = HUB_DEGREE,
) -> DataFrame:
    """Return ``node``, ``in_degree`` and ``score`` for distinct directed edges ``src``, ``dst``.

    Each score is within the relative ``tolerance`` of its converged value.
    """
    edges = checkpoint_reliably(edges.select("src", "dst"))
    endpoints = (
        "array(struct(src AS node, 1 AS leaves), struct(dst AS node, 0 AS leaves))"
    )
    degrees = (
        edges.selectExpr(f"inline({endpoints})")
        .groupBy("node")
        .agg(expr("sum(leaves) AS out_degree"), expr("sum(1 - leaves) AS in_degree"))
    )
    nodes = Lookup(degrees, "node", n_hubs=f"count_if(out_degree > {hub_degree:d})")
    shares = nodes.join(edges.toDF("node", "dst")).selectExpr(
        "node", "dst", f"{damping!r}D / out_degree AS share"
    )
    with _prepare_transition_edges(shares, nodes) as transitions, Workspace(
        edges.sparkSession
    ) as workspace:
        initial = _propagate_mass(
            shares.selectExpr("*", "0D AS mass", "1D AS term", "0D AS previous")
        )
        # Normalizing to a sum of 1 can double the error.
        masses, total = _sum_power_series(
            initial, transitions, tolerance / (2 + tolerance), workspace
        )
    return nodes.table.join(masses, "node", "left").selectExpr(
        "node",
        "in_degree",
        f"(1 + coalesce(mass, 0)) / {nodes.n_rows + total!r}D AS score",
    )


@contextmanager
def _prepare_transition_edges(
    shares: DataFrame, nodes: Lookup
) -> Iterator[_TransitionEdges]:
    hubs = hub_edges = None
    if n_hubs := min(nodes.metrics["n_hubs"], MAX_HOT_KEYS):
        hubs = checkpoint_reliably(
            nodes.table.orderBy(desc("out_degree")).limit(n_hubs).select("node")
        )
        hub_edges, shares = split_by_keys(shares, hubs)
        hub_edges = checkpoint_reliably(hub_edges)
    non_hub_edges = shares.repartition(get_shuffle_partitions(shares), "node").persist()
    try:
        non_hub_edges.count()
        yield _TransitionEdges(non_hub_edges, hubs, hub_edges)
    finally:
        non_hub_edges.unpersist()


def _sum_power_series(
    initial: DataFrame,
    transitions: _TransitionEdges,
    max_error: float,
    workspace: Workspace,
) -> tuple[DataFrame, float]:
    """Return the ``mass`` that each node receives over its incoming edges, and the total mass."""
    state = _propagate_mass(
        transitions.carrying(initial).withColumn("previous", lit(1.0))
    )
    # With hubs every term is read twice, so checkpoint more often to limit query plan growth.
    terms_per_step = _TERMS_PER_CHECKPOINT if transitions.hubs is None else 2
    for step in count(1):
        previous_state = state
        for _ in range(terms_per_step):
            state = _propagate_mass(transitions.carrying(state))
        state, metrics = workspace.store_measured(
            state,
            replacing=previous_state,
            ratio="coalesce(try_divide(sum(term), sum(previous)), 0)",
            newest="coalesce(max(term / (1 + mass)), 0)",
        )
        n_terms = 3 + step * terms_per_step
        tail_bound = metrics["newest"] * n_terms
        if tail_bound > 0.5:
            continue
        ratio = f"{metrics['ratio']!r}D"
        extrapolated = state.selectExpr(
            "node",
            f"mass + term * {ratio} / (1 - {ratio}) AS mass",
            f"abs(term - {ratio} * previous) / (1 - {ratio}) / (1 + mass) AS residual",
        )
        total, residual = extrapolated.agg(F.sum("mass"), F.max("residual")).first()
        # A vector bounded elementwise by a fraction of the partial sums adds at most about n_terms
        # times that fraction if propagated indefinitely. This bounds the tail, and thus the error.
        if (residual or 0) * n_terms / (1 - tail_bound) <= max_error:
            return checkpoint_reliably(extrapolated), total or 0.0


def _propagate_mass(messages: DataFrame) -> DataFrame:
    """Propagate the partial sum ``mass``, latest ``term`` and ``previous`` term by one hop."""
    return messages.groupBy(expr("dst AS node")).agg(
        expr("sum(share * (1 + coalesce(mass, 0))) AS mass"),
        expr("sum(share * coalesce(term, 0)) AS term"),
        expr("sum(share * coalesce(previous, 0)) AS previous"),
    )
