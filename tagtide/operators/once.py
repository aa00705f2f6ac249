"""Optimizer barriers that ensure expensive columns are evaluated once per row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode


def with_materialized_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that downstream filters can read without recomputing it.

    Catalyst pushes a filter below a projection by inlining the column's expression, so parsing
    or tokenization would run once per reference. It cannot push a filter below the generator
    that produces the column, and a single-element generator has negligible overhead.
    """
    return df.withColumn(name, explode(array(value)))


def block_filter_pushdown(df: DataFrame, name: str) -> DataFrame:
    """Prevent filters on an existing column from being pushed below this point in the plan."""
    return with_materialized_column(df, name, col(name))
