"""Queries over landed API responses and uploaded files."""

from pyspark.sql import DataFrame, SparkSession

from acequia.plans import landing
from acequia.queries.jobs import run
from acequia.sources.polls import parse_polls
from acequia.sources.readers import table


def weather_collect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return landed weather as one gap-filled row per site and day, with `ra`, `eto` and `vpd`.

    This is the first source of the merge. Gaps are filled within each file. Where fetches overlap,
    the whole row comes from the latest file, so revised values are never mixed with older ones.
    """
    return run(
        landing.collect_weather, spark, data_dir, files="landed_files", sites="sites"
    )


def station_collect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return station readings that have a valid date, enriched with `vpd` and `ra`.

    Stations measure neither, but the merge requires the same columns from every source. Measured
    values are passed through unchanged.
    """
    return run(
        landing.collect_stations,
        spark,
        data_dir,
        readings="station_days",
        sites="sites",
    )


def soil_collect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return soil logs that have a valid date, with `kc` added and missing crop and irrigation fields imputed.

    Growers often leave these fields blank. Imputed values are sampled based on the row's category
    and moisture, and are deterministic across runs.
    """
    return run(landing.collect_soil, spark, data_dir, logs="soil_days")


def weather_response_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse accepted weather files into one row per file and day.

    Shows the raw values from the service, before any derivation or gap filling. The sentinel value
    -999 and non-numeric values become null.
    """
    return run(landing.unpack_weather, spark, data_dir, files="landed_files")


def station_response_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each station file into one row per record of its first provider.

    Duplicates are kept. Unparseable fields become null, so one bad value does not invalidate the
    whole response.
    """
    return run(landing.unpack_stations, spark, data_dir, files="landed_files")


def current_weather_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated current-weather polls with their outcome and parsed values.

    The outcome distinguishes WiFi outages, service errors and malformed responses. Only successful
    polls have values.
    """
    return parse_polls(table(spark, data_dir, "weather_polls")).distinct()


def dataset_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all uploaded CSV datasets into typed training rows.

    Each file is parsed using its own header, because column order varies between growers. A file
    that is missing a feature or label column produces no rows.
    """
    return run(landing.ingest_uploads, spark, data_dir, files="landed_files")


def landed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation verdict and row count of every landed file.

    Use it to find files to refetch or re-upload: the verdict gives the reason a file was rejected,
    and the count is the number of rows an accepted file produces.
    """
    return run(landing.audit_files, spark, data_dir, files="landed_files")


def weather_history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert landed responses into the weather history and return the result.

    `row_origin` indicates whether a day was kept, inserted or updated. Only a newer file replaces a
    day, so the upsert is idempotent and independent of file order.
    """
    return run(
        landing.upsert_weather_history,
        spark,
        data_dir,
        history="weather_days",
        files="landed_files",
    )
