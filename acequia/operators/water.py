"""Water budget aggregations: crop water requirements, irrigation adequacy and site usage rankings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acequia.domain import SITE_DAY, Range
from acequia.functions.agronomy import crop_coefficient, crop_water_requirement

# Round totals before comparing them, so that floating-point summation order cannot break a tie.
COMPARISON_DECIMALS = 6
# Monthly ratios of applied to required water that count as adequate irrigation.
ADEQUATE_RATIO_RANGE = Range(0.8, 1.2)


def compute_monthly_need(daily_df: DataFrame) -> DataFrame:
    """Aggregate crop water requirements by site, month and category. Expects one row per site and day."""
    required_mm = crop_water_requirement(F.col("eto"), F.col("categorie"))
    return daily_df.groupBy(
        "site_id", F.trunc("obs_date", "month").alias("month_start"), "categorie"
    ).agg(
        crop_coefficient(F.col("categorie")).alias("kc"),
        F.count("*").alias("n_days"),
        F.count(required_mm).alias("n_known"),
        F.sum(required_mm).alias("total_need_mm"),
        F.max(required_mm).alias("peak_need_mm"),
    )


def compute_monthly_adequacy(records_df: DataFrame) -> DataFrame:
    """Compare applied water with the crop water requirement by site and month.

    Only days with both values are included. `verdict` is "short", "adequate" or "excessive".
    """
    applied_mm = F.sum("depth")
    required_mm = F.sum("need")
    low, high = ADEQUATE_RATIO_RANGE
    is_short, is_excessive = (
        F.round(diff, COMPARISON_DECIMALS) > 0
        for diff in (low * required_mm - applied_mm, applied_mm - high * required_mm)
    )
    verdict = (
        F.when(is_short, "short").when(is_excessive, "excessive").otherwise("adequate")
    )
    return (
        _aggregate_daily_depths(records_df)
        .filter(F.isnotnull("need"))
        .groupBy("site_id", F.trunc("obs_date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("n_days"),
            applied_mm.alias("given_mm"),
            required_mm.alias("need_mm"),
            F.try_divide(applied_mm, required_mm).alias("share_of_need"),
            verdict.alias("verdict"),
        )
    )


def rank_sites_by_water_use(records_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` sites by total recorded irrigation depth for each year.

    Spark applies the rank limit within each task before the shuffle.
    """
    rank_window = Window.partitionBy("obs_year").orderBy(
        F.round("total_mm", COMPARISON_DECIMALS).desc(), "site_id"
    )
    return (
        _aggregate_daily_depths(records_df)
        .groupBy("site_id", F.year("obs_date").alias("obs_year"))
        .agg(F.count("*").alias("n_days"), F.sum("depth").alias("total_mm"))
        .select(
            "obs_year",
            F.row_number().over(rank_window).alias("site_rank"),
            "site_id",
            "n_days",
            "total_mm",
        )
        .filter(F.col("site_rank") <= top_n)
    )


def _aggregate_daily_depths(records_df: DataFrame) -> DataFrame:
    """Aggregate applied water (`depth`) and required water (`need`) by site and day.

    Values are averaged so that more frequent logging does not inflate the totals.
    """
    status = F.col("pump_status")
    volume = F.col("irrigation_volume")
    return (
        records_df.filter(status.isin(0, 1) & volume.isNotNull())
        .groupBy(*SITE_DAY)
        .agg(
            F.avg(F.when(status == 1, volume).otherwise(0.0)).alias("depth"),
            F.avg(crop_water_requirement(F.col("eto"), F.col("categorie"))).alias(
                "need"
            ),
        )
    )
