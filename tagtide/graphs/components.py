"""Connected components by randomized contraction.

Each iteration maps every node to a leader, the locally connected node with the lowest hash, and
rewrites the edges between leaders. The graph shrinks by a constant factor on average regardless of
topology, so even a long chain takes O(log n) iterations (Bögeholz, Brand and Todor,
"In-database connected component analysis", 2020). Here *locally connected* means connected within
any one partition of the edges, which reaches beyond direct neighbours and saves iterations.
"""

from collections.abc import Iterator
from itertools import batched, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tagtide.operators.lookup import Lookup
from tagtide.storage.scratch import Workspace, checkpoint_reliably

# Maximum Arrow batches that a task holds in memory at once, by default a million edges.
_BATCHES_IN_MEMORY = 100


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Expand each undirected edge ``a``, ``b`` into two rows of ``node`` and ``neighbour``."""
    directed_pairs = (
        "array(struct(a AS node, b AS neighbour), struct(b AS node, a AS neighbour))"
    )
    return edges.selectExpr("* EXCEPT (a, b)", f"inline({directed_pairs})")


def map_to_leaders(leaders: Lookup, df: DataFrame, column: str) -> DataFrame:
    """Replace each node in ``column`` with its ``leader``, leaving unmatched nodes unchanged."""
    joined = leaders.join(df, "left", node=column, leader="_leader")
    leader_expr = f"coalesce(_leader, {column}) AS {column}"
    return joined.selectExpr(
        *(leader_expr if name == column else name for name in df.columns)
    )


def label_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component``, the representative node of each ``node``'s connected component.

    Nodes are strings or numbers, and ``edges`` has the columns ``a`` and ``b``.
    """
    labelled = nodes.selectExpr("*", "node AS component")
    star_edges = None
    with Workspace(nodes.sparkSession) as workspace:
        for step in count(1):
            star_edges = workspace.store(
                _build_local_star_edges(edges, step), replacing=star_edges
            )
            assignments = star_edges.groupBy(expr("a AS node")).agg(
                expr(f"min(struct(xxhash64({step}, b), b)).b AS leader"),
                expr("min(b) != max(b) AS is_bridge"),
            )
            leaders = Lookup(assignments, "node", bridges="count_if(is_bridge)")
            labelled = map_to_leaders(leaders, labelled, "component")
            if leaders.metrics["bridges"] == 0:
                break
            edges = (
                map_to_leaders(leaders, map_to_leaders(leaders, star_edges, "a"), "b")
                .filter("a != b")
                .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
                .distinct()
            )
    return labelled


def _build_local_star_edges(edges: DataFrame, seed: int) -> DataFrame:
    """Link each node ``a`` to the lowest-hash node ``b`` of its partition-local component."""

    # Nested so that it is pickled by value and executors do not need this package installed.
    def union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, _BATCHES_IN_MEMORY):
            a, b, hash_a, hash_b = pa.Table.from_batches(chunk).columns
            encoded = pa.concat_arrays(a.chunks + b.chunks).dictionary_encode()
            endpoint_ids = encoded.indices.to_numpy()
            hashes = np.empty(len(encoded.dictionary), dtype=np.int64)
            hashes[endpoint_ids] = np.concatenate([hash_a, hash_b])
            hash_order = np.argsort(hashes)
            left, right = np.argsort(hash_order)[endpoint_ids].reshape(2, -1)

            # Union each edge's higher root into its lower one and compress paths until convergence.
            root = np.arange(len(hash_order))
            while (left != right).any():
                np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
                while (root != root[root]).any():
                    root = root[root]
                left, right = root[left], root[right]
            nodes = encoded.dictionary.take(hash_order)
            yield pa.record_batch([nodes, nodes.take(root)], names=["a", "b"])

    hashed = edges.selectExpr(
        "a", "b", f"xxhash64({seed}, a) AS x", f"xxhash64({seed}, b) AS y"
    )
    node_type = hashed.schema["a"].dataType.simpleString()
    return hashed.mapInArrow(union_find, f"a {node_type}, b {node_type}")


def name_groups(labelled: DataFrame, label: str) -> DataFrame:
    """Return each ``node`` with its group's smallest node as ``name`` and the group ``size``."""
    labelled = checkpoint_reliably(labelled.select("node", label))
    groups = labelled.groupBy(label).agg(
        expr("min(node) AS name"), expr("count(1) AS size")
    )
    return Lookup(groups, label).join(labelled).select("node", "name", "size")
