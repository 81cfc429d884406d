"""Parsing of ground station responses: JSON with a list of daily records for each provider."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acequia.functions.dates import iso_date
from acequia.functions.parsing import decimal_number, integer_number, get_json_value
from acequia.sources import landing

# JSON path of the records array, and the mapping from record fields to measure columns.
RECORDS_PATH = "Data.Providers[0].Records"
ITEM_TO_COLUMN = {
    "DayAirTmpAvg": "tmean",
    "DayAirTmpMin": "tmin",
    "DayAirTmpMax": "tmax",
    "DayRelHumAvg": "humidite",
    "DayEto": "eto",
    "DaySolRadAvg": "solar_radiation",
    "DayWindSpdAvg": "wind_speed",
}
_RECORD_DDL = ", ".join(
    [
        "Date: string",
        "Station: string",
        *(f"{item}: struct<Value: string>" for item in ITEM_TO_COLUMN),
    ]
)


def station_format() -> landing.FileFormat:
    """Return the station file format. A file is valid if its first provider has a records array, even an empty one."""
    records = get_json_value(
        F.col("document"), f"$.{RECORDS_PATH}", f"array<struct<{_RECORD_DDL}>>"
    )
    is_missing_records = F.isnotnull("document") & F.isnull("records")
    return landing.FileFormat(
        "station",
        steps=[landing.parse_response_document(), {"records": records}],
        verdict=landing.response_failure_reason()
        .when(is_missing_records, "missing_fields")
        .otherwise(landing.VERDICT_OK),
        detail=F.when(is_missing_records, RECORDS_PATH),
        n_rows=F.array_size("records"),
        contents={"rows": F.transform("records", _record)},
    )


def parse_station_files(files_df: DataFrame) -> DataFrame:
    """Validate each station file and parse its first provider's records into typed structs."""
    return landing.parse(files_df, station_format())


def extract_station_rows(parsed_df: DataFrame) -> DataFrame:
    """Return one row per record of each valid file. Unparseable values are null."""
    return landing.explode_records(parsed_df, "rows", "file_id", "site_id", "landed_at")


def _record(record: Column, index: Column) -> Column:
    return F.struct(
        index.alias("record_index"),
        iso_date(record["Date"]).alias("obs_date"),
        integer_number(record["Station"]).alias("station_id"),
        *(
            decimal_number(record[item]["Value"]).alias(name)
            for item, name in ITEM_TO_COLUMN.items()
        ),
    )
