"""Streaming ingestion of landed station responses into the daily station table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acequia.domain import SITE_DAY
from acequia.operators.daily import enrich_stations
from acequia.session import run_concurrently
from acequia.sources import landing, schemas
from acequia.sources.keyed import KeyedTable, TableSpec
from acequia.sources.readers import read_sites
from acequia.sources.station_responses import (
    ITEM_TO_COLUMN,
    parse_station_files,
    extract_station_rows,
)
from acequia.sources.storage import join_path
from acequia.streaming.runner import Pace, StreamJob, with_batch_cache, start

_RECORD_DDL = f"file_id bigint, station_id bigint, {schemas.double_columns_ddl(*ITEM_TO_COLUMN.values())}"

STATION_DAYS = TableSpec(
    f"site_id bigint, obs_date date, {_RECORD_DDL}, vpd double, ra double, landed_at timestamp, record_index int",
    keys=SITE_DAY,
    period=lambda: F.trunc("obs_date", "year"),
    precedence=[*landing.FILE_PRECEDENCE, "record_index"],
)
REJECTED_FILES = TableSpec(landing.QUARANTINE_SCHEMA, keys=["file_id"])
UNDATED_RECORDS = TableSpec(
    f"site_id bigint, record_index int, {_RECORD_DDL}", keys=["file_id", "record_index"]
)


def ingest_stations(
    spark: SparkSession, files: str, sites: str, output: str, pace: Pace = Pace()
) -> StreamJob:
    """Maintain the `station_days` table: the latest enriched record per site and day.

    An older file that arrives late never overwrites a newer record. Failed responses are quarantined in
    `rejected_files`, and records without a date in `undated_records`.
    """
    table_specs = {
        "station_days": STATION_DAYS,
        "rejected_files": REJECTED_FILES,
        "undated_records": UNDATED_RECORDS,
    }
    tables = {
        name: KeyedTable(spark, join_path(output, name), spec)
        for name, spec in table_specs.items()
    }

    def process_batch(commit: int, parsed_files: DataFrame) -> None:
        records = extract_station_rows(parsed_files)
        has_date = F.isnotnull("obs_date")
        enriched = enrich_stations(records.filter(has_date), read_sites(spark, sites))
        run_concurrently(
            spark,
            lambda: tables["station_days"].upsert(commit, enriched),
            lambda: tables["rejected_files"].upsert(
                commit, landing.get_rejected_files(parsed_files)
            ),
            lambda: tables["undated_records"].upsert(commit, records.filter(~has_date)),
        )

    stream = parse_station_files(pace.read(spark, files, schemas.LANDED_FILES))
    return start(
        "ingest_stations",
        [stream],
        with_batch_cache(process_batch),
        tables,
        output,
        pace,
    )
