"""Breadth-first search."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tagtide.graphs.components import symmetrize_edges
from tagtide.operators.lookup import Lookup
from tagtide.storage.scratch import checkpoint_reliably

_LEVELS_PER_CHECKPOINT = 16


def breadth_first_search(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return every ``node`` reachable from ``sources`` over undirected edges, at any depth.

    ``hops`` is its distance, and ``via`` is its smallest neighbour one hop closer to a source.
    A node's neighbours are in the previous, same or next level, so only the last two levels are
    checked for visited nodes.
    """
    adjacency = symmetrize_edges(checkpoint_reliably(edges.select("a", "b")))
    first_level = (
        sources.select("node")
        .distinct()
        .selectExpr("node", "nullif(node, node) AS via")
    )
    levels = [Lookup(first_level, "node")]
    visited = levels[0].table.selectExpr("node", "0 AS hops", "via")
    for hops in count(1):
        outgoing = (
            levels[-1]
            .join(adjacency, "semi")
            .selectExpr("neighbour AS node", "node AS via")
        )
        candidates = outgoing.groupBy("node").agg(expr("min(via) AS via"))
        for level in levels:
            candidates = level.join(candidates, "anti")
        frontier = Lookup(candidates, "node")
        if frontier.n_rows == 0:
            break
        levels = [levels[-1], frontier]
        visited = visited.unionByName(frontier.table.withColumn("hops", lit(hops)))
        if hops % _LEVELS_PER_CHECKPOINT == 0:
            visited = checkpoint_reliably(visited.repartition("node"))
    return visited
