"""Batch jobs over stored device messages."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acequia.operators import daily
from acequia.operators.calibration import calibrate_probes
from acequia.operators.fleet import build_daily_features
from acequia.operators.frames import require_columns
from acequia.operators.messages import build_setting_periods
from acequia.plans.result import JobResult, finish_job
from acequia.sources import schemas
from acequia.sources.readers import read_daily_table, read_parquet, read_sites
from acequia.sources.writers import (
    overwrite_date_partitions,
    spares_inputs,
    write_table,
)


@spares_inputs
def record_settings(spark: SparkSession, events: str, output: str) -> JobResult:
    """Write the validity periods of each device's category, surface and manual override settings."""
    write_result = write_table(
        build_setting_periods(read_parquet(spark, events, schemas.CONTROL_EVENTS)),
        output,
    )
    return finish_job("record_settings", write_result.table, **write_result.figures)


@spares_inputs
def roll_up_days(
    spark: SparkSession,
    ticks: str,
    polls: str,
    sites: str,
    output: str,
    start: date | None = None,
    end: date | None = None,
) -> JobResult:
    """Aggregate device messages into daily dataset rows, overwriting all stored days in the date range."""
    daily_df = build_daily_features(
        _filter_date_range(
            read_parquet(spark, ticks, schemas.SENSOR_TICKS), start, end
        ),
        _filter_date_range(
            read_parquet(spark, polls, schemas.WEATHER_POLLS), start, end
        ),
        read_sites(spark, sites),
    )
    return finish_job(
        "roll_up_days",
        overwrite_date_partitions(daily_df, output, start, end),
        start=start,
        end=end,
    )


@spares_inputs
def calibrate_sensors(
    spark: SparkSession, ticks: str, soil: str, output: str
) -> JobResult:
    """Fit a correction for each device's moisture probe against its site's soil logs."""
    soil_df = read_daily_table(spark, soil, schemas.SOIL_DAYS)
    require_columns(soil_df, ["obs_date", "soil_moisture"])
    daily_soil_df = daily.latest_per_day(daily.filter_valid_dates(soil_df))
    corrections_df = calibrate_probes(
        read_parquet(spark, ticks, schemas.SENSOR_TICKS), daily_soil_df
    )
    metrics = {
        "corrected": F.count_if(F.col("method").isin("offset", "linear")),
        "stuck": F.count_if(F.col("method") == "stuck_probe"),
        "mean_rmse_before": F.avg("rmse_before"),
        "mean_rmse_after": F.avg("rmse_after"),
    }
    write_result = write_table(corrections_df, output, figures=metrics)
    return finish_job("calibrate_sensors", write_result.table, **write_result.figures)


def _filter_date_range(
    df: DataFrame, start: date | None, end: date | None
) -> DataFrame:
    """Filter messages to an inclusive UTC date range, using predicates that push down to the Parquet scan."""
    if start is not None:
        df = df.filter(F.col("event_time") >= datetime.combine(start, time(), UTC))
    if end is not None:
        df = df.filter(
            F.col("event_time") < datetime.combine(end + timedelta(days=1), time(), UTC)
        )
    return df
