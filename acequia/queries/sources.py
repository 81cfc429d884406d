"""Queries over the three daily sources: weather, soil logs and ground stations."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acequia.domain import SITE_DAY, WEATHER_MEASURES
from acequia.functions import agronomy
from acequia.operators import coverage, daily, gaps, imputation, profiles
from acequia.plans import merging
from acequia.queries.jobs import run
from acequia.sources.readers import get_table_path, read_parquet_raw, table
from acequia.sources.schemas import SITES, SOIL_MEASURES

SOURCE_TABLES = {
    "weather": "weather_days",
    "soil": "soil_days",
    "station": "station_days",
}
MERGE_INPUT_TABLES = {
    "weather": "weather_days",
    "soil": "soil_days",
    "stations": "station_days",
}


def merge_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all source rows by priority, with quota-assigned categories and median imputation.

    The priority is weather, then soil logs, then stations. Duplicate days in a source fan out in
    the join; use `merge_latest_harmonised` for a deduplicated result without imputation.
    """
    return run(merging.merge_by_priority, spark, data_dir, **MERGE_INPUT_TABLES)


def merge_latest_harmonised(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the sources into one row per site and day, with moisture in percent and the source of key values.

    Use it for analysis rather than training: the category is the one the grower recorded, and
    missing values are not imputed.
    """
    return run(merging.merge_harmonised, spark, data_dir, **MERGE_INPUT_TABLES)


def source_period_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the row count, date range and date quality of each daily table.

    Run it after loading to catch missing months and unparseable dates before they affect
    downstream jobs.
    """
    sources = {
        name: daily.parse_dates(table(spark, data_dir, name))
        for name in SOURCE_TABLES.values()
    }
    datasets = {
        name: table(spark, data_dir, name) for name in ("field_days", "labelled_days")
    }
    return coverage.summarise_periods({**sources, **datasets})


def source_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the duplicate site-days in each source and whether the duplicates conflict.

    `n_merged` is the number of rows `merge_sources` would produce for the day, which gives early
    warning of join fan-out.
    """
    return coverage.find_duplicate_days(
        {
            source: _read_dated_source(spark, data_dir, source)
            for source in SOURCE_TABLES
        }
    )


def source_coverage_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which sources have data for each site and calendar day.

    Days with no data in any source are included, since a merge cannot fill those gaps.
    """
    return coverage.build_coverage_calendar(
        {
            source: _read_dated_source(spark, data_dir, source)
            for source in SOURCE_TABLES
        }
    )


def weather_refetch_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges needed to backfill each site's weather history.

    Each row holds the dates and coordinates for one request to the weather service.
    """
    sites = read_parquet_raw(spark, get_table_path(data_dir, "sites"), SITES)
    return coverage.find_refetch_ranges(
        _read_dated_source(spark, data_dir, "weather"), sites
    )


def source_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the weather source with station readings, by site and measure.

    The merge falls back to station readings when weather is missing. Large errors here mean that
    the fallback would introduce discontinuities in a site's time series.
    """
    weather, stations = (
        daily.latest_per_day(_read_dated_source(spark, data_dir, source))
        for source in ("weather", "station")
    )
    return coverage.compare_sources(
        weather, stations, ["tmean", "tmin", "tmax", "humidite", "soil_temp"]
    )


def radiation_calendar(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2024, 1, 1),
    end: date = date(2024, 12, 31),
) -> DataFrame:
    """Compute extraterrestrial radiation for every site and day in a date range.

    It depends only on latitude and date, so it can be precomputed for the season. Polar day and
    night are handled.
    """
    return daily.build_daily_radiation(table(spark, data_dir, "sites"), start, end)


def evapotranspiration_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute radiation, evapotranspiration and vapour pressures for each weather row with a valid date.

    These measure the evaporative demand on a field. A missing input produces null rather than 0,
    which would be mistaken for a humid day.
    """
    tmean = F.col("tmean")
    humidity = F.col("humidite")
    return daily.with_evapotranspiration(
        _read_dated_source(spark, data_dir, "weather"), table(spark, data_dir, "sites")
    ).select(
        "row_id",
        *SITE_DAY,
        "ra",
        "eto",
        agronomy.saturation_vapour_pressure(tmean).alias("es"),
        agronomy.actual_vapour_pressure(tmean, humidity).alias("ea"),
        "vpd",
    )


def station_eto_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's reported evapotranspiration with the temperature-based estimate.

    `factor` calibrates the estimate to the station's values, for use at nearby sites that only have
    temperature data.
    """
    readings = daily.latest_per_day(_read_dated_source(spark, data_dir, "station"))
    return coverage.compare_eto(
        daily.with_radiation(readings, table(spark, data_dir, "sites"))
    )


def gap_carry_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill, then backward-fill, missing values in each site's weather history.

    Weather changes little from day to day, so a neighbouring value is a reasonable approximation.
    `n_filled` is the number of filled values in the row.
    """
    history = table(spark, data_dir, "weather_days")
    return gaps.carry_fill(
        daily.filter_valid_dates(history),
        gaps.site_series(daily.parse_dates(history)),
        WEATHER_MEASURES,
    )


def crop_attribute_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the crop coefficient to soil logs and impute missing crop names and root depths.

    Recorded values are never overwritten. Imputed values are flagged so that they can be excluded
    from analysis.
    """
    filled = imputation.fill_crop_attributes(table(spark, data_dir, "soil_days"))
    return filled.select(
        "row_id",
        "categorie",
        "kc",
        "crop_name",
        "root_depth_cm",
        "crop_filled",
        "depth_filled",
    )


def irrigation_history_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing irrigation history in soil logs by sampling based on soil moisture.

    Dry soil is assigned recent, large irrigations and wet soil older, smaller ones. Recorded values
    are never overwritten.
    """
    filled = imputation.fill_irrigation_history(table(spark, data_dir, "soil_days"))
    history_columns = (
        "days_since_irrigation",
        "last_irrigation_volume_mm",
        "irrigation_method",
    )
    return filled.select("row_id", "band", *history_columns, "n_filled")


def soil_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise temperature, moisture, acidity, salinity and nutrients by soil type.

    Soil types are entered manually, so grouping ignores case and leading or trailing
    spaces.
    """
    return profiles.soil_type_profile(
        table(spark, data_dir, "soil_days"), SOIL_MEASURES
    )


def _read_dated_source(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    return daily.filter_valid_dates(table(spark, data_dir, SOURCE_TABLES[source]))
