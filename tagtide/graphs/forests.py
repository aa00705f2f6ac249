"""Find the roots of a forest by pointer jumping, in O(log depth) iterations."""

from pyspark.sql import DataFrame

from tagtide.storage.scratch import Workspace, materialize_to_parquet


def find_roots(nodes: DataFrame, *scope_cols: str) -> DataFrame:
    """Add ``root`` and ``depth`` to rows with a ``node`` and its ``parent`` (null for a root).

    Nodes must be unique within ``scope_cols``, and parent links must be acyclic. Each iteration
    replaces a node's pointer with that of the ancestor it points to. Spark splits the skewed join
    for ancestors with many descendants. Roots are excluded from the iterations, so a pointer with
    no match in the join has reached its root.
    """
    with Workspace(nodes.sparkSession) as workspace:
        nodes = workspace.store(nodes)
        roots = nodes.filter("parent IS NULL").selectExpr(
            "*", "node AS root", "0 AS depth"
        )
        state = nodes.filter("parent IS NOT NULL").selectExpr(
            "*", "parent AS root", "1 AS depth", "false AS arrived"
        )
        saved = None
        while True:
            saved, metrics = workspace.store_measured(
                state, saved, n_open="count_if(NOT arrived)"
            )
            if metrics["n_open"] == 0:
                return materialize_to_parquet(roots.union(saved.drop("arrived")))
            ancestors = saved.selectExpr(
                *scope_cols, "node AS root", "struct(root, depth, arrived) AS onward"
            )
            joined = saved.filter("NOT arrived").join(
                ancestors, [*scope_cols, "root"], "left"
            )
            state = saved.filter("arrived").union(
                joined.selectExpr(
                    *nodes.columns,
                    "nvl(onward.root, root)",
                    "depth + nvl(onward.depth, 0)",
                    "nvl(onward.arrived, true)",
                )
            )
