"""Count and time span aggregations. Spark's map-side partial aggregation handles hot keys."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tagtide.storage.scratch import checkpoint_reliably


def count_by(df: DataFrame, *keys: str, name: str = "n") -> DataFrame:
    """Count rows grouped by ``keys``, including null keys."""
    return df.groupBy(*keys).agg(expr(f"count(1) AS {name}"))


def sum_by(counts: DataFrame, *keys: str, of: str = "n", name: str = "n") -> DataFrame:
    """Sum counts or weights grouped by ``keys``."""
    return counts.groupBy(*keys).agg(expr(f"sum({of}) AS {name}"))


def span_by(df: DataFrame, *keys: str) -> DataFrame:
    """Return the row count ``n`` and the earliest and latest timestamps, grouped by ``keys``."""
    return df.groupBy(*keys).agg(
        expr("count(1) AS n"), expr("min(ts) AS first_ts"), expr("max(ts) AS last_ts")
    )


def distinct_labels(
    df: DataFrame, column: str, page_size: int = 10_000
) -> Iterator[str]:
    """Yield the sorted distinct input file labels in ``column``, fetching one page at a time."""
    remaining = labels = checkpoint_reliably(df.select(column).distinct())
    while True:
        page = [row[0] for row in remaining.orderBy(column).take(page_size)]
        yield from page
        if len(page) < page_size:
            return
        remaining = labels.filter(col(column) > page[-1])
