"""Helpers for building small test tables."""

import json
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from acequia.domain import FEATURES
from acequia.sources.readers import get_table_path
from acequia.sources.schemas import TABLES

MONDAY = datetime(2025, 6, 23, tzinfo=UTC)


def at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from `MONDAY`, the start of the test week."""
    return MONDAY + timedelta(**offset)


def write_rows(path: Path | str, table_name: str, rows: Iterable[dict]) -> str:
    """Write rows to Parquet using a standard table's schema. Missing columns are null."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            list(rows), to_arrow_schema(StructType.fromDDL(TABLES[table_name]))
        ),
        path,
    )
    return str(path)


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write the given standard tables to a data directory and return its path."""
    for table_name, rows in tables.items():
        write_rows(get_table_path(str(data_dir), table_name), table_name, rows)
    return str(data_dir)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted by those columns."""
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session config, restoring it on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def make_message(
    id_column: str, message_id: int, minute: int, **payload: object
) -> dict:
    """Build a message from device 1 that is received with no delay."""
    event_time = at(minutes=minute)
    return {
        id_column: message_id,
        "device_id": 1,
        "event_time": event_time,
        "received_at": event_time,
        **payload,
    }


def make_landed_file(
    file_id: int,
    kind: str,
    body: str | None,
    site_id: int = 1,
    hour: int = 0,
    status: int | None = 200,
) -> dict:
    """Build a landed file record."""
    row = {
        "file_id": file_id,
        "site_id": site_id,
        "kind": kind,
        "landed_at": at(hours=hour),
    }
    return {**row, "http_status": status, "body": body}


def make_station_body(*records: object) -> str:
    """Build the JSON body of a station response with one provider."""
    return json.dumps({"Data": {"Providers": [{"Records": records}]}})


def make_leaf(value: float) -> dict:
    """Build a leaf node of a serialized tree."""
    return {"nodeid": 0, "leaf": value}


def split(
    feature: str, threshold: float, left: dict, right: dict, gain: float = 1.0
) -> dict:
    """Build a split node of a serialized tree."""
    return {
        "nodeid": 0,
        "split": feature,
        "split_condition": threshold,
        "gain": gain,
        "children": [left, right],
    }


def make_model_bundle(
    model_id: int, status: list[dict], volume: list[dict], **overrides: object
) -> dict:
    """Build a model bundle, defaulting to an identity scaler and base scores of 0."""
    return {
        "model_id": model_id,
        "trained_at": MONDAY,
        "features": list(FEATURES),
        "scaler_means": [0.0] * 5,
        "scaler_scales": [1.0] * 5,
        "status_base": 0.0,
        "status_trees": [json.dumps(tree) for tree in status],
        "volume_base": 0.0,
        "volume_trees": [json.dumps(tree) for tree in volume],
        **overrides,
    }
