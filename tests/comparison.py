"""Helpers for comparing query results against reference SQL run in DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from acequia.queries import sql
from acequia.sources.schemas import TABLES

TOLERANCE = 1e-9


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the standard tables present in the data directory."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return pa.table(connection.sql(statement))


def assert_matches_sql(result: DataFrame, name: str, data_dir: str) -> None:
    """Assert that the result has the same columns and rows as the named SQL statement, ignoring row order."""
    assert_same_rows(result.toArrow(), run_sql(sql.load_statement(name), data_dir))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables are equal within floating-point tolerance, ignoring row order."""
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual.column_names}\nfound  {actual_row}\nwanted {expected_row}"


def _sorted_rows(table: pa.Table) -> list[list]:
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    sort_column_indices = sorted(
        range(len(columns)), key=lambda index: pa.types.is_floating(columns[index].type)
    )

    def sort_key(row: list) -> list:
        values = (row[index] for index in sort_column_indices)
        return [
            (value is not None, round(value, 6) if isinstance(value, float) else value)
            for value in values
        ]

    return sorted(
        map(list, zip(*(column.to_pylist() for column in columns))), key=sort_key
    )


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, list) and isinstance(wanted, list):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(
            found, wanted, rel_tol=TOLERANCE, abs_tol=TOLERANCE
        )
    return type(found) is type(wanted) and found == wanted
