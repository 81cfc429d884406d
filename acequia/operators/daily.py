"""Preparation of the daily sources: date parsing, deduplication and derived weather measures."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acequia.domain import MEASURES, SITE_DAY, WEATHER_MEASURES
from acequia.functions import agronomy
from acequia.functions.dates import iso_date
from acequia.operators.frames import latest_per_key
from acequia.operators.gaps import carry_along
from acequia.operators.moisture import as_percent, is_fraction
from acequia.sources.landing import explode_records


def parse_dates(source: DataFrame) -> DataFrame:
    """Parse `obs_date` from a string; invalid dates become null."""
    return source.withColumn("obs_date", iso_date(F.col("obs_date")))


def filter_valid_dates(source: DataFrame) -> DataFrame:
    """Parse `obs_date` and keep only the rows with a valid date."""
    return parse_dates(source).filter(F.isnotnull("obs_date"))


def filter_invalid_dates(source: DataFrame) -> DataFrame:
    """Return the rows whose `obs_date` cannot be parsed, unchanged."""
    return source.filter(iso_date(F.col("obs_date")).isNull())


def latest_per_day(days: DataFrame) -> DataFrame:
    """Deduplicate by site and day, keeping the most recently loaded row."""
    return latest_per_key(days, SITE_DAY, ["row_id"])


def convert_moisture_to_percent(
    days: DataFrame, columns: Sequence[str] = ("soil_moisture",)
) -> DataFrame:
    """Convert moisture to percent for sites that record it as a fraction. Expects one row per site and day."""
    site_window = Window.partitionBy("site_id")
    return days.withColumns(
        {
            name: as_percent(F.col(name), is_fraction(F.max(name).over(site_window)))
            for name in columns
        }
    )


def with_radiation(days: DataFrame, sites: DataFrame) -> DataFrame:
    """Add extraterrestrial radiation `ra` for each row's date and site; null if the site or its latitude is unknown.

    `sites` grows with the data, so Spark decides from its size whether to broadcast it.
    """
    joined = days.join(sites.select("site_id", "latitude"), "site_id", "left")
    ra = agronomy.extraterrestrial_radiation(F.col("latitude"), F.col("obs_date"))
    return joined.select(*days.columns, ra.alias("ra"))


def with_evapotranspiration(days: DataFrame, sites: DataFrame) -> DataFrame:
    """Add `ra`, `eto` and `vpd` to daily temperatures and humidity."""
    tmean, tmin, tmax, humidity, ra = map(
        F.col, ("tmean", "tmin", "tmax", "humidite", "ra")
    )
    return with_radiation(days, sites).withColumns(
        {
            "eto": agronomy.hargreaves_eto(tmean, tmin, tmax, ra),
            "vpd": agronomy.pressure_deficit(tmean, humidity),
        }
    )


def derive_daily_weather(history: DataFrame, sites: DataFrame) -> DataFrame:
    """Compute `eto` and `vpd` per site and day from the most recently loaded weather history row."""
    return with_evapotranspiration(
        latest_per_day(filter_valid_dates(history)), sites
    ).select(*SITE_DAY, "eto", "vpd")


def enrich_stations(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Add `vpd` and `ra` to station readings, which already include evapotranspiration."""
    vpd = agronomy.pressure_deficit(F.col("tmean"), F.col("humidite"))
    return with_radiation(readings.withColumn("vpd", vpd), sites)


def build_daily_weather(files: DataFrame, precedence: Sequence[str]) -> DataFrame:
    """Build one gap-filled row per site and day from weather files with a `latitude` and a `days` array.

    Measures are derived and then filled within each file's array, so only the final deduplication shuffles.
    Where files overlap, the whole row comes from the file that sorts last by the `precedence` columns.
    """
    tmean, tmin, tmax, humidity, ra = map(
        F.col, ("tmean", "tmin", "tmax", "humidite", "ra")
    )
    steps = [
        {"days": F.sort_array("days")},
        {name: F.col(f"days.{name}") for name in ("obs_date", *WEATHER_MEASURES)},
        {
            "ra": F.transform(
                "obs_date",
                lambda day: agronomy.extraterrestrial_radiation(F.col("latitude"), day),
            )
        },
        {
            "eto": F.transform(
                ra,
                lambda value, i: agronomy.hargreaves_eto(
                    tmean[i], tmin[i], tmax[i], value
                ),
            ),
            "vpd": F.zip_with(tmean, humidity, agronomy.pressure_deficit),
        },
        {name: carry_along(F.col(name)) for name in MEASURES},
        {"days": F.arrays_zip("obs_date", *MEASURES)},
    ]
    exploded = explode_records(
        reduce(lambda df, step: df.withColumns(step), steps, files),
        "days",
        "site_id",
        *precedence,
    )
    return latest_per_key(
        exploded.select(*SITE_DAY, *precedence, *MEASURES), SITE_DAY, precedence
    )


def build_daily_radiation(sites: DataFrame, start: date, end: date) -> DataFrame:
    """Compute daily radiation from `start` to `end` inclusive for every site that has a latitude."""
    return (
        sites.filter(F.isnotnull("latitude"))
        .select(
            "site_id",
            "latitude",
            F.explode(F.sequence(F.lit(start), F.lit(end))).alias("obs_date"),
        )
        .select(
            *SITE_DAY,
            F.dayofyear("obs_date").alias("day_of_year"),
            agronomy.extraterrestrial_radiation(
                F.col("latitude"), F.col("obs_date")
            ).alias("ra"),
        )
    )
