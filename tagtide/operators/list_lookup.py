"""Element-wise lookups on array columns that keep each row intact."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit

from tagtide.operators.counts import count_by, sum_by
from tagtide.operators.lookup import get_broadcast_budget
from tagtide.operators.ranking import estimate_partitions
from tagtide.storage.scratch import Workspace

RARE_MATCHES_COLUMN = "_rare"


class Matches(NamedTuple):
    """Each matched element's row index and its index into ``keys`` and ``values``, in order."""

    rows: np.ndarray
    places: np.ndarray
    keys: pa.Array
    values: pa.Array


Matcher = Callable[[pa.RecordBatch], Matches]


def look_up_elements(
    df: DataFrame,
    row_id: str,
    column: str,
    table: DataFrame,
    value_bytes: str,
    workspace: Workspace,
) -> tuple[DataFrame, Matcher]:
    """Return ``df`` with ``RARE_MATCHES_COLUMN`` added, and a matcher for tasks to call per batch.

    ``df`` must be materialized, with a unique ``row_id`` and string arrays in ``column``. ``table``
    has a unique ``key`` and a ``value``, whose size is given by the SQL expression ``value_bytes``.
    Values for the most frequent keys are broadcast, up to the budget, and the rest are joined onto
    the rows that reference them. Hot keys are therefore never shuffled, and the matches do not
    depend on the budget.
    """
    spark = df.sparkSession
    row_keys = df.selectExpr(row_id, f"explode(array_distinct({column})) AS key")
    row_bytes = f"64L + octet_length(key) + IF(value IS NULL, 0, {value_bytes})"
    key_counts, sizes = workspace.store_measured(
        count_by(row_keys, "key", name="n_uses").join(table, "key", "left"),
        known=f"nvl(sum(IF(value IS NULL, 0, {row_bytes})), 0)",
        lists="nvl(sum(n_uses * (16 + octet_length(key))), 0)",
    )
    # Unmatched keys use broadcast budget only when a shuffle is needed, to filter them out of it.
    fits_budget = sizes["known"] <= get_broadcast_budget(spark)
    frequency_cutoff = (
        0 if fits_budget else _broadcast_frequency_cutoff(key_counts, row_bytes)
    )
    frequent_entries = key_counts.filter(f"n_uses > {frequency_cutoff:d}").select(
        "key", "value"
    )
    broadcast_table = spark.sparkContext.broadcast(
        frequent_entries.filter("value IS NOT NULL").toArrow()
    )
    rare_entries = key_counts.filter(
        f"n_uses <= {frequency_cutoff:d} AND value IS NOT NULL"
    )
    rare_matches = (
        row_keys.join(broadcast(frequent_entries.select("key")), "key", "anti")
        .join(rare_entries.hint("merge"), "key")
        .repartition(estimate_partitions(df, sizes["lists"]), row_id)
        .groupBy(row_id)
        .agg(expr(f"collect_list(struct(key, value)) AS {RARE_MATCHES_COLUMN}"))
    )
    if frequency_cutoff:
        df = df.join(rare_matches, row_id, "left")
    else:
        df = df.withColumn(
            RARE_MATCHES_COLUMN,
            lit(None).cast(rare_matches.schema[RARE_MATCHES_COLUMN].dataType),
        )
    return df, partial(_match_batch, broadcast_table, column)


def _broadcast_frequency_cutoff(key_counts: DataFrame, row_bytes: str) -> int:
    """Return the highest key frequency that does not fit in the broadcast budget, or 0 if all fit.

    The collected histogram is small: N occurrences have fewer than sqrt(2N) distinct frequencies.
    """
    remaining_bytes = get_broadcast_budget(key_counts.sparkSession)
    for frequency, size in sorted(
        sum_by(key_counts, "n_uses", of=row_bytes).collect(), reverse=True
    ):
        remaining_bytes -= size
        if remaining_bytes < 0:
            return frequency
    return 0


def _match_batch(shared: Broadcast, column: str, batch: pa.RecordBatch) -> Matches:
    lists = batch[column]
    elements = lists.flatten().dictionary_encode()
    frequent_entries = shared.value.filter(
        pc.is_in(shared.value["key"], elements.dictionary)
    )
    keys, values = (
        pa.concat_arrays([rare_col, *broadcast_col.cast(rare_col.type).chunks])
        for rare_col, broadcast_col in zip(
            batch[RARE_MATCHES_COLUMN].flatten().flatten(), frequent_entries.columns
        )
    )
    key_indices = (
        pc.index_in(elements.dictionary, keys)
        .fill_null(-1)
        .take(elements.indices)
        .to_numpy()
    )
    is_matched = key_indices >= 0
    return Matches(
        get_parent_indices(lists)[is_matched],
        key_indices[is_matched].astype(np.int64),
        keys,
        values,
    )


def get_parent_indices(lists: pa.ListArray) -> np.ndarray:
    """Return the index of the parent list for each flattened element."""
    return np.repeat(
        np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()
    )


def build_list_array(
    parent_indices: np.ndarray, elements: np.ndarray | pa.Array, n_lists: int
) -> pa.ListArray:
    """Build a list array from ``elements`` and their parent indices, which must be ascending."""
    offsets = np.searchsorted(parent_indices, np.arange(n_lists + 1))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), elements)
