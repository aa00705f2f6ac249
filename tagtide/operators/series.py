"""Operators on time series of counts.

All operators take counts that are pre-aggregated per second, hour or other time slot. The number
of rows per key is therefore bounded by the time range, regardless of how many posts the key has.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr

from tagtide.functions.times import to_time_slot
from tagtide.storage.scratch import checkpoint_reliably


def count_vector(
    counts: DataFrame, keys: Sequence[str], slot: str, size: int, name: str
) -> DataFrame:
    """Collect counts ``n`` for slots 0 to ``size`` - 1 into one dense, zero-filled array per key.

    Runs in linear time by left-padding each count with zeros for the gap since the previous slot.
    """
    sparse_counts = counts.groupBy(*keys).agg(
        expr(f"sort_array(collect_list(struct(int({slot}) AS slot, n))) AS _filled")
    )
    gap_size = "entry.slot - coalesce(get(_filled, i - 1).slot, -1) - 1"
    padded = f"array_repeat(0L, {gap_size}) || array(entry.n)"
    head = f"flatten(transform(_filled, (entry, i) -> {padded}))"
    tail = f"array_repeat(0L, {size - 1:d} - element_at(_filled, -1).slot)"
    return sparse_counts.selectExpr(*keys, f"{head} || {tail} AS {name}")


def trailing_window_sql(aggregate: str, key: str, n_slots: int) -> str:
    """Return SQL for a per-key sum or count over the ``n_slots`` before ``slot``, or 0 if empty."""
    frame = f"RANGE BETWEEN {n_slots:d} PRECEDING AND 1 PRECEDING"
    return f"coalesce({aggregate} OVER (PARTITION BY {key} ORDER BY slot {frame}), 0)"


def running_totals(
    counts: DataFrame, key: str, order: str, block_size: int
) -> DataFrame:
    """Compute running totals of ``n`` by ``order``, an integer SQL expression unique within a key.

    Adds ``running_n`` and ``running_rows``, which include the current row, and the key's
    ``total_n`` and ``total_rows``. No task sees more than ``block_size`` rows of a series: each
    block is summed independently and offset by the totals of the preceding blocks.
    """
    bucketed = checkpoint_reliably(counts).selectExpr(
        "*", f"{order} AS _order", f"floor({order} / {block_size:d}) AS _block"
    )
    preceding_window = f"PARTITION BY {key} ORDER BY _block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    block_offsets = (
        bucketed.groupBy(key, "_block")
        .agg(expr("sum(n) AS n"), expr("count(1) AS n_rows"))
        .selectExpr(
            key,
            "_block",
            f"coalesce(sum(n) OVER ({preceding_window}), 0) AS _n_before",
            f"coalesce(sum(n_rows) OVER ({preceding_window}), 0) AS _rows_before",
            f"sum(n) OVER (PARTITION BY {key}) AS total_n",
            f"sum(n_rows) OVER (PARTITION BY {key}) AS total_rows",
        )
    )
    block_window = (
        f"PARTITION BY {key}, _block ORDER BY _order ROWS UNBOUNDED PRECEDING"
    )
    return bucketed.join(block_offsets.hint("merge"), [key, "_block"]).selectExpr(
        *counts.columns,
        f"_n_before + sum(n) OVER ({block_window}) AS running_n",
        f"_rows_before + count(1) OVER ({block_window}) AS running_rows",
        "total_n",
        "total_rows",
    )


def sliding_totals(counts: DataFrame, key: str, seconds: int) -> DataFrame:
    """Add ``window_n``, the per-key sum of ``n`` over a window of ``seconds`` starting at ``ts``.

    Time is split into blocks of the window length. A window starting at some offset into a block
    covers the rest of that block and the next block up to the same offset. Each count is therefore
    replicated into the preceding block, so two running sums give every window total.
    """
    replicated = counts.selectExpr(
        key,
        "ts",
        f"floor(unix_seconds(ts) / {seconds:d}) AS _block",
        f"pmod(unix_seconds(ts), {seconds:d}) AS _offset",
        "stack(2, 0, n, 0L, 1, 0L, n) AS (_back, n, _lent)",
    ).withColumn("_block", expr("_block - _back"))
    block_window = f"PARTITION BY {key}, _block ORDER BY _offset RANGE BETWEEN UNBOUNDED PRECEDING AND"
    window_n = (
        f"sum(n) OVER ({block_window} UNBOUNDED FOLLOWING) "
        f"+ coalesce(sum(_lent - n) OVER ({block_window} 1 PRECEDING), 0)"
    )
    totals = replicated.selectExpr(key, "ts", "n", "_back", f"{window_n} AS window_n")
    return totals.filter("_back = 0").drop("_back")


def preaggregate_spans(events: DataFrame, key: str, gap_seconds: int) -> DataFrame:
    """Aggregate events into ``first_ts``, ``last_ts`` and ``n`` per key and time slot.

    Slots are ``gap_seconds`` long, so they are too short to contain a session gap.
    """
    return (
        events.groupBy(key, to_time_slot("ts", gap_seconds))
        .agg(
            expr("min(ts) AS first_ts"),
            expr("max(ts) AS last_ts"),
            expr("count(1) AS n"),
        )
        .select(key, "first_ts", "last_ts", "n")
    )


def merge_spans(spans: DataFrame, key: str, gap_seconds: int) -> DataFrame:
    """Sessionize each key's spans, numbering the sessions in ``episode``.

    Spans are merged if they overlap or are less than ``gap_seconds`` apart.
    """
    window = Window.partitionBy(key).orderBy("first_ts", "last_ts")
    prev_max_end = F.max("last_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_episode = f"(unix_seconds(first_ts) - unix_seconds(_reached) < {gap_seconds:d}) IS NOT TRUE"
    return (
        spans.withColumn("_reached", prev_max_end)
        .withColumn("episode", count_if(expr(is_new_episode)).over(window))
        .groupBy(key, "episode")
        .agg(
            expr("min(first_ts) AS first_ts"),
            expr("max(last_ts) AS last_ts"),
            expr("sum(n) AS n"),
        )
    )
