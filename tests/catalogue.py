"""Helpers for validating query results against the schemas and keys documented in the user guide."""

import re
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

CATALOGUE_PATH = Path(__file__).resolve().parents[1] / "docs" / "queries.md"
ENTRY_PATTERN = re.compile(
    r"^### (\w+)\n\n(.+)\n\n- Key: (?:none|`(.+)`)\n- Columns: `(.+)`$", re.MULTILINE
)


class CatalogueEntry(NamedTuple):
    summary: str
    key: str
    columns: str


CATALOGUE = {
    name: CatalogueEntry(*fields)
    for name, *fields in ENTRY_PATTERN.findall(
        CATALOGUE_PATH.read_text(encoding="utf-8")
    )
}


def assert_matches_catalogue(
    query_name: str, result: DataFrame, rows: pa.Table
) -> None:
    """Assert that a query result has the documented schema and is unique on the documented key, if any."""
    entry = CATALOGUE[query_name]
    assert (
        ", ".join(f"{column} {dtype}" for column, dtype in result.dtypes)
        == entry.columns
    )
    if entry.key:
        assert (
            rows.group_by(entry.key.split(", ")).aggregate([]).num_rows == rows.num_rows
        )


def run_and_validate_query(
    query: Callable[[SparkSession, str], DataFrame], spark: SparkSession, data_dir: str
) -> pa.Table:
    """Run a query, validate it with `assert_matches_catalogue` and return its rows as an Arrow table."""
    result = query(spark, data_dir)
    rows = result.toArrow()
    assert_matches_catalogue(query.__name__, result, rows)
    return rows
