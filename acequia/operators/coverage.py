"""Coverage checks for the daily sources: date ranges, duplicate days, gaps and cross-source agreement."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acequia.domain import SITE_DAY, WEATHER_MEASURES
from acequia.functions.agronomy import hargreaves_eto
from acequia.functions.dates import format_compact_date
from acequia.functions.numeric import all_not_null, null_as_false
from acequia.operators.frames import create_literal_df, union_all
from acequia.operators.gaps import complete_calendar


def summarise_periods(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Summarise the size, date range and date quality of each table. Invalid dates must already be null.

    Aggregating by day, then by site, then by table gives exact distinct counts from plain sums.
    """
    site_days = _union_site_days(tables, "table_name")
    daily_counts = site_days.groupBy("table_name", *SITE_DAY).agg(
        F.count("*").alias("n_rows")
    )
    site_stats = daily_counts.groupBy("table_name", "site_id").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum(F.when(F.isnull("obs_date"), F.col("n_rows"))).alias("n_bad_dates"),
        F.count("obs_date").alias("n_site_days"),
        F.min("obs_date").alias("first_date"),
        F.max("obs_date").alias("last_date"),
    )
    # A placeholder row for each table keeps empty tables in the summary.
    placeholders = create_literal_df(
        site_days.sparkSession, [[name] for name in tables], "table_name string"
    )
    return (
        union_all([site_stats, placeholders])
        .groupBy("table_name")
        .agg(
            F.zeroifnull(F.sum("n_rows")).alias("n_rows"),
            F.count("site_id").alias("n_sites"),
            F.zeroifnull(F.sum("n_bad_dates")).alias("n_bad_dates"),
            F.zeroifnull(F.sum("n_site_days")).alias("n_site_days"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
    )


def find_duplicate_days(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Find site-days duplicated within a source, with their row count after a merge and a conflict flag.

    A source's rows for a day are identical if and only if their min equals their max, so exact
    duplicates are distinguished from conflicts without pairwise comparison.
    """
    records = union_all(
        source.select(
            *SITE_DAY, F.struct(*source.drop("row_id", *SITE_DAY).columns).alias(name)
        )
        for name, source in sources.items()
    )
    count_columns = [f"n_{name}" for name in sources]
    conflicts = [null_as_false(F.min(name) != F.max(name)) for name in sources]
    return (
        records.groupBy(*SITE_DAY)
        .agg(
            *(F.count(name).alias(f"n_{name}") for name in sources),
            math.prod(F.greatest(F.count(name), F.lit(1)) for name in sources).alias(
                "n_merged"
            ),
            F.array_max(F.array(*conflicts)).alias("conflicting"),
        )
        .filter(F.array_max(F.array(*count_columns)) > 1)
    )


def build_coverage_calendar(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return every day in each site's date range, with a `has_<source>` flag for each source."""
    flags = [f"has_{name}" for name in sources]
    coverage = (
        _union_site_days(sources, "source")
        .groupBy(*SITE_DAY)
        .agg(
            *(
                F.bool_or(F.col("source") == name).alias(flag)
                for name, flag in zip(sources, flags)
            )
        )
    )
    day_index = (
        F.row_number().over(Window.partitionBy("site_id").orderBy("obs_date")) - 1
    )
    return complete_calendar(coverage).select(
        *SITE_DAY,
        day_index.alias("day_index"),
        *(null_as_false(F.col(flag)).alias(flag) for flag in flags),
    )


def find_refetch_ranges(weather: DataFrame, sites: DataFrame) -> DataFrame:
    """Find ranges of missing or incomplete days between each site's first date and the table's last.

    A range starts after a complete day, or on an incomplete first day, and ends before the next
    complete day. No rows are generated for the missing days.
    """
    days = weather.groupBy(*SITE_DAY).agg(
        F.bool_or(all_not_null(*WEATHER_MEASURES)).alias("complete")
    )
    site_window = Window.partitionBy("site_id").orderBy("obs_date")
    max_date = weather.agg(F.max("obs_date")).scalar()
    gaps = (
        days.withColumn("is_first", F.row_number().over(site_window) == 1)
        .filter(F.col("complete") | F.col("is_first"))
        .withColumn("next_complete", F.lead("obs_date").over(site_window))
        .select(
            "site_id",
            F.date_add("obs_date", F.col("complete").cast("int")).alias("start"),
            F.coalesce(F.date_sub("next_complete", 1), max_date).alias("end"),
        )
        .filter(F.col("start") <= F.col("end"))
    )
    return gaps.join(sites, "site_id", "left").select(
        "site_id",
        format_compact_date(F.col("start")).alias("start_key"),
        format_compact_date(F.col("end")).alias("end_key"),
        (F.datediff("end", "start") + 1).alias("n_days"),
        "latitude",
        "longitude",
    )


def compare_sources(
    weather: DataFrame, stations: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute means, MAE and RMSE per site and column on shared days. Inputs must be unique per site-day."""
    pairs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(f"w.{name}").alias("weather"),
            F.col(f"s.{name}").alias("station"),
        )
        for name in columns
    ]
    difference = F.col("weather") - F.col("station")
    return (
        weather.alias("w")
        .join(stations.alias("s"), list(SITE_DAY))
        .select("site_id", F.inline(F.array(*pairs)))
        .filter(all_not_null("weather", "station"))
        .groupBy("site_id", "column_name")
        .agg(
            F.count("*").alias("n_days"),
            F.avg("weather").alias("weather_mean"),
            F.avg("station").alias("station_mean"),
            F.avg(F.abs(difference)).alias("mae"),
            F.sqrt(F.avg(difference * difference)).alias("rmse"),
        )
    )


def compare_eto(readings: DataFrame) -> DataFrame:
    """Compare each station's reported ETo with the Hargreaves estimate and fit a least-squares scale factor."""
    reported = F.col("eto")
    estimate = F.col("estimate")
    return (
        readings.withColumn(
            "estimate", hargreaves_eto(*map(F.col, ("tmean", "tmin", "tmax", "ra")))
        )
        .filter(all_not_null(reported, estimate))
        .groupBy("station_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.avg(reported).alias("mean_reported"),
            F.avg(estimate).alias("mean_estimate"),
            F.sqrt(F.avg((reported - estimate) ** 2)).alias("rmse"),
            F.try_divide(F.sum(reported * estimate), F.sum(estimate * estimate)).alias(
                "factor"
            ),
        )
    )


def _union_site_days(tables: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    return union_all(
        table.select(F.lit(name).alias(label_column), *SITE_DAY)
        for name, table in tables.items()
    )
