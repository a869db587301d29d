"""Helpers for comparing Spark results with DuckDB results."""

import math

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from shoptrail.plain_sql import with_shared_ctes
from shoptrail.sources.files import table_path
from shoptrail.sources.schemas import COLUMNS


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for table in COLUMNS:
        connection.read_parquet(table_path(data_dir, table)).create_view(table)
    return connection


def fetch_sql_rows(data_dir: str, query: str) -> list[tuple]:
    """Run a query that may reference the shared CTEs and return its rows."""
    return connect(data_dir).sql(with_shared_ctes(query)).fetchall()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def non_float_sort_key(row: tuple) -> str:
        return repr([value for value in row if not isinstance(value, float)])

    return sorted(
        zip(*(column.to_pylist() for column in table.columns)), key=non_float_sort_key
    )


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows of a DataFrame as sorted tuples, nulls first."""
    rows = zip(*(column.to_pylist() for column in df.toArrow().columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(data_type: pa.DataType) -> str:
        return (
            f"{data_type.value_type}[]"
            if pa.types.is_list(data_type)
            else str(data_type)
        )

    return [(field.name, format_type(field.type)) for field in table.schema]


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order."""
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that ``df`` equals the non-empty result of a query over the tables in ``data_dir``."""
    expected = connect(data_dir).sql(query).to_arrow_table()
    assert expected.num_rows > 0, "the tables give this statement nothing to return"
    assert_tables_equal(df.toArrow(), expected)
