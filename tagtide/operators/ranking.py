"""Top-k, ranking and running totals that never sort a whole table or group in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    desc,
    expr,
    monotonically_increasing_id,
    row_number,
)

from tagtide.operators.counts import sum_by
from tagtide.operators.lookup import Lookup
from tagtide.storage.scratch import checkpoint_reliably, checkpoint_with_metrics

# monotonically_increasing_id stores the row number in these low bits, below the partition ID.
_ROW_BITS = 33
_COPIES_PER_TASK = 100_000
_BYTES_PER_TASK = 64 * 1024 * 1024


def ranking_order(item: str, by: str = "n") -> list[Column]:
    """Return the ranking order: ``by`` descending, then ``item`` by code point, nulls last."""
    return [desc(by), asc_nulls_last(item)]


def sort_by_count(counts: DataFrame, item: str) -> DataFrame:
    """Sort all rows by descending count."""
    return counts.orderBy(*ranking_order(item))


def top_k(counts: DataFrame, item: str, k: int, by: str = "n") -> DataFrame:
    """Return the top ``k`` rows with their ``rank``. Each task emits only its local top ``k``."""
    order = ranking_order(item, by)
    top_rows = counts.orderBy(*order).limit(k)
    return top_rows.withColumn("rank", row_number().over(Window.orderBy(*order)))


def top_k_per(
    counts: DataFrame, group_cols: Sequence[str], item: str, k: int, by: str = "n"
) -> DataFrame:
    """Return the top ``k`` rows of each group with their ``rank``.

    Spark also applies the rank limit before the shuffle, so each task emits at most ``k`` rows
    per group regardless of group size.
    """
    rank_window = Window.partitionBy(*group_cols).orderBy(*ranking_order(item, by))
    return counts.withColumn("rank", row_number().over(rank_window)).filter(
        f"rank <= {k:d}"
    )


def filter_top_k_series(
    counts: DataFrame, group_cols: Sequence[str], item: str, k: int
) -> DataFrame:
    """Filter counts per item and time bucket to each group's top ``k`` items by total count."""
    counts = checkpoint_reliably(counts)
    totals = sum_by(counts, *group_cols, item)
    top_items = (
        top_k_per(totals, group_cols, item, k)
        if group_cols
        else sort_by_count(totals, item).limit(k)
    )
    return restrict_to_top_keys(counts, top_items, *group_cols, item)


def restrict_to_top_keys(df: DataFrame, top_keys: DataFrame, *keys: str) -> DataFrame:
    """Keep the rows whose keys appear in ``top_keys``."""
    return Lookup(top_keys.select(*keys), *keys).join(df, "semi")


def number_rows(
    df: DataFrame,
    order: Sequence[Column],
    name: str = "rank",
    running: str | None = None,
) -> DataFrame:
    """Sort by a total order and assign global row numbers starting at 1.

    Rows are numbered within each range partition and offset by the sizes of preceding partitions.
    Checkpointing fixes the sampled range bounds so that the sizes match the rows. If ``running``
    names a count column, its cumulative sum is added as ``running_<count>``. The result is only
    guaranteed to stay sorted when ``running`` is not set.
    """
    sorted_df = df.orderBy(*order).withColumn("_place", monotonically_increasing_id())
    partition_id_sql = f"int(shiftright(_place, {_ROW_BITS}))"
    partitioned, metrics = checkpoint_with_metrics(
        sorted_df, last_part=f"max({partition_id_sql})"
    )
    partitioned = partitioned.selectExpr("*", f"{partition_id_sql} AS _part")
    partition_stats = []
    if metrics["last_part"]:
        totals = partitioned.groupBy("_part").agg(
            expr("count(1)"), expr(f"sum({running or 0})")
        )
        partition_stats = totals.collect()
    row_offset = _partition_offset_sql(
        {partition: size for partition, size, _ in partition_stats}
    )
    new_columns = [f"{row_offset} + _place % {1 << _ROW_BITS} + 1 AS {name}"]
    if running:
        sum_offset = _partition_offset_sql(
            {partition: total for partition, _, total in partition_stats}
        )
        running_window = (
            "OVER (PARTITION BY _part ORDER BY _place ROWS UNBOUNDED PRECEDING)"
        )
        new_columns.append(
            f"{sum_offset} + sum({running}) {running_window} AS running_{running}"
        )
    return partitioned.selectExpr("* EXCEPT (_place, _part)", *new_columns)


def _partition_offset_sql(partition_totals: dict[int, int]) -> str:
    """Return SQL for the sum of ``partition_totals`` over all partitions before the row's own."""
    totals = (
        partition_totals.get(partition, 0)
        for partition in range(max(partition_totals, default=0))
    )
    return f"array({', '.join(f'{offset}L' for offset in accumulate(totals, initial=0))})[_part]"


def replicate_rows(
    counts: DataFrame, count_col: str, name: str, per_task: int = _COPIES_PER_TASK
) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, numbering the copies from 1.

    Counts above ``per_task`` are split into chunks that are exploded across tasks.
    """
    small_counts = counts.filter(f"{count_col} <= {per_task:d}").selectExpr(
        "*", "1L AS _first"
    )
    chunks = (
        counts.filter(f"{count_col} > {per_task:d}")
        .selectExpr("*", f"explode(sequence(1L, {count_col}, {per_task:d}L)) AS _first")
        .repartition(get_shuffle_partitions(counts), "_first", *counts.columns)
    )
    return small_counts.unionByName(chunks).selectExpr(
        f"* EXCEPT ({count_col}, _first)",
        f"explode(sequence(_first, least({count_col}, _first + {per_task - 1:d}))) AS {name}",
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count.

    Use it to repartition small rows that are exploded later and must not be coalesced.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_partitions(df: DataFrame, n_bytes: int) -> int:
    """Return a partition count that uses all cores and keeps tasks small enough to avoid spills."""
    return max(
        df.sparkSession.sparkContext.defaultParallelism, -(-n_bytes // _BYTES_PER_TASK)
    )
