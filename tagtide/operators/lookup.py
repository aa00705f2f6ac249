"""Many-to-one joins that handle key skew."""

from collections.abc import Sequence
from copy import copy
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, desc, expr, xxhash64
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from tagtide.storage.scratch import checkpoint_reliably, checkpoint_with_metrics

BROADCAST_BYTES_CONF = "spark.tagtide.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

# Excluding this many hot keys from a shuffle leaves no key with more than 1/10,000 of the rows.
MAX_HOT_KEYS = 10_000


def get_broadcast_budget(spark: SparkSession) -> int:
    """Return the maximum size of a single broadcast table, in bytes."""
    return int(spark.conf.get(BROADCAST_BYTES_CONF, str(DEFAULT_BROADCAST_BYTES)))


class Lookup:
    """A checkpointed lookup table with unique keys and size metrics, for joining to larger tables.

    The table is broadcast if it fits the broadcast budget. Otherwise, only the rows for the other
    side's hot keys are broadcast, still within the budget, and the remaining keys use a sort-merge
    join. Both strategies return the same rows.
    """

    def __init__(self, table: DataFrame, *keys: str, **metrics: str):
        """Checkpoint ``table``, computing the extra SQL aggregates ``metrics`` in the same pass."""
        row_bytes = _row_bytes_sql(table.schema)
        self.keys = keys
        self.table, self.metrics = checkpoint_with_metrics(
            table,
            n_rows="count(1)",
            all_bytes=f"coalesce(sum({row_bytes}), 0)",
            widest_row=f"coalesce(max({row_bytes}), 1)",
            **metrics,
        )
        self.n_rows: int = self.metrics["n_rows"]
        budget = get_broadcast_budget(table.sparkSession)
        self._fits = self.metrics["all_bytes"] <= budget
        self._n_hot_keys = min(MAX_HOT_KEYS, budget // self.metrics["widest_row"])

    def keyed_by(self, *keys: str) -> Self:
        """Return a lookup on the same table with different join keys, which must also be unique."""
        rekeyed = copy(self)
        rekeyed.keys = keys
        return rekeyed

    def join(self, df: DataFrame, how: str = "inner", **renames: str) -> DataFrame:
        """Join ``df`` to the lookup table using an inner, left, semi or anti join.

        Keyword arguments rename the table's columns first, e.g. ``hashtag="hashtag_a", n="n_a"``.
        """
        table = self.table.withColumnsRenamed(renames) if renames else self.table
        join_keys = [renames.get(key, key) for key in self.keys]
        if self._fits:
            return df.join(broadcast(table), join_keys, how)
        df = checkpoint_reliably(df)
        hot_keys = find_hot_keys(df, join_keys, self._n_hot_keys)
        hot_df, remaining_df = split_by_keys(df, hot_keys)
        hot_table, _ = split_by_keys(table, hot_keys)
        return hot_df.join(broadcast(hot_table), join_keys, how).unionByName(
            remaining_df.join(table.hint("merge"), join_keys, how)
        )


def find_hot_keys(df: DataFrame, keys: Sequence[str], limit: int) -> DataFrame:
    """Return up to ``limit`` of the most frequent keys, including null keys."""
    counts = df.groupBy(*keys).agg(expr("count(1) AS _n_rows"))
    return checkpoint_reliably(
        counts.orderBy(desc("_n_rows")).limit(limit).select(*keys)
    )


def split_by_keys(df: DataFrame, keys_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that match a bounded key set and rows that do not, without a shuffle.

    Only a 64-bit hash of each key is broadcast, regardless of key width.
    """
    cast_keys = (col(field.name).try_cast(field.dataType) for field in keys_df.schema)
    key_hash = xxhash64(*(part for key in cast_keys for part in (key.isNull(), key)))
    hashes_df = broadcast(keys_df.select(key_hash.alias("_listed_hash")))
    join_condition = key_hash == col("_listed_hash")
    return df.join(hashes_df, join_condition, "semi"), df.join(
        hashes_df, join_condition, "anti"
    )


def _row_bytes_sql(schema: StructType) -> str:
    """Return SQL that conservatively estimates a row's size in a hash table, in bytes."""
    terms = [f"{16 + 16 * len(schema)}L"]
    for field in schema:
        if isinstance(field.dataType, StringType):
            terms.append(f"coalesce(octet_length({field.name}), 0)")
        elif isinstance(field.dataType, ArrayType | MapType | StructType):
            terms.append(f"4L * coalesce(octet_length(string({field.name})), 0)")
    return " + ".join(terms)
