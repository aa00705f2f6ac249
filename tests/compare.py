"""Comparison of a plan's result with the DuckDB statement that restates it."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tagtide.sources.tables import SCHEMAS


def run_sql(statement: str, folder: str) -> pa.Table:
    """Run a statement over the tables of a folder."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            table = Path(folder, f"{name}.parquet")
            files = table / "*.parquet" if table.is_dir() else table
            connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        return connection.sql(statement).arrow().read_all()


def fetch_sql_rows(statement: str, folder: str) -> list[tuple]:
    return _to_tuples(run_sql(statement, folder))


def rows(result: DataFrame) -> list[tuple]:
    """A result's rows in their order, with instants as UTC times without a zone."""
    return _to_tuples(result.toArrow())


def assert_same_result(result: DataFrame, expected: pa.Table) -> None:
    """Columns, types and rows must agree. Row order and the last digits of floats are free."""
    actual = result.toArrow()
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    in_order = (
        sorted(_to_tuples(table), key=_sort_key) for table in (actual, expected)
    )
    for got, wanted in zip(*in_order):
        assert got == wanted or all(map(_is_close, got, wanted)), f"{got} != {wanted}"


def _normalize_type(kind: pa.DataType) -> pa.DataType:
    if pa.types.is_timestamp(kind):
        return pa.timestamp("us")
    return (
        pa.list_(_normalize_type(kind.value_type)) if pa.types.is_list(kind) else kind
    )


def _get_column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(field.name, _normalize_type(field.type)) for field in table.schema]


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(
        zip(
            *(
                column.cast(_normalize_type(column.type)).to_pylist()
                for column in table.columns
            )
        )
    )


def _sort_key(row: tuple) -> tuple:
    exact = [(value is None, value) for value in row if not isinstance(value, float)]
    return repr(exact), [value for value in row if isinstance(value, float)]


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
