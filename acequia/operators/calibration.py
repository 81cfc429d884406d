"""Calibrate moisture probes against the growers' soil logs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acequia.domain import SITE_DAY, Range
from acequia.functions.dates import utc_day
from acequia.functions.sensors import MIN_LIVE_STDDEV
from acequia.operators.daily import convert_moisture_to_percent
from acequia.operators.joins import join_aggregate
from acequia.operators.messages import TICK_COLUMNS, to_soil_readings

MIN_DAYS_FOR_OFFSET = 3
MIN_DAYS_FOR_GAIN = 5
PLAUSIBLE_GAIN_RANGE = Range(0.5, 2.0)


def calibrate_probes(ticks: DataFrame, logs: DataFrame) -> DataFrame:
    """Return the correction `gain * reading + offset_pct` that best fits the logs for each device.

    `logs` must have one row per site and day. The candidates are no correction, an offset and a linear fit.
    They are compared by leave-one-out cross-validation over days, so a correction is selected only if it
    beats the uncorrected baseline on held-out data. `method` holds the selected correction or the reason
    none was selected; `rmse_before` and `rmse_after` are the errors used in the comparison.
    """
    gain, n_days = F.col("line_gain"), F.col("n_days")
    linear_allowed = (n_days >= MIN_DAYS_FOR_GAIN) & gain.between(*PLAUSIBLE_GAIN_RANGE)
    method = (
        F.when(F.col("n_readings") == 0, "no_readings")
        .when(F.col("spread") < MIN_LIVE_STDDEV, "stuck_probe")
        .when(n_days < MIN_DAYS_FOR_OFFSET, "too_few_days")
        .when(
            linear_allowed
            & (F.col("line_rmse") < F.least("offset_rmse", "rmse_before")),
            "linear",
        )
        .when(F.col("offset_rmse") < F.col("rmse_before"), "offset")
        .otherwise("none")
    )
    is_linear = F.col("method") == "linear"
    is_offset = F.col("method") == "offset"
    correction_columns = {
        "gain": F.when(is_linear, gain).otherwise(1.0),
        "offset_pct": F.when(is_linear, F.col("line_offset"))
        .when(is_offset, F.col("mean_gap"))
        .otherwise(0.0),
        "rmse_after": F.coalesce(
            F.when(is_linear, F.col("line_rmse")).when(is_offset, F.col("offset_rmse")),
            "rmse_before",
        ),
    }
    return (
        _fit_candidate_corrections(_pair_daily_readings(ticks, logs))
        .withColumn("method", method)
        .withColumns(correction_columns)
        .select(
            "device_id",
            "n_readings",
            "n_days",
            "method",
            "gain",
            "offset_pct",
            "rmse_before",
            "rmse_after",
        )
    )


def _pair_daily_readings(ticks: DataFrame, logs: DataFrame) -> DataFrame:
    """Join probe readings to the logs, one row per device and day. `probe` and `logged` are both set or both null."""
    # Exclude readings at either end of the scale: they indicate a short circuit or a probe out of the soil.
    moisture = F.col("soil_moisture")
    valid_moisture = F.when((moisture > 0) & (moisture < 100), moisture)
    daily_probe_df = (
        to_soil_readings(ticks)
        .select(*TICK_COLUMNS, "site_id", moisture)
        .distinct()
        .groupBy("device_id", "site_id", utc_day(F.col("event_time")).alias("obs_date"))
        .agg(
            F.count(valid_moisture).alias("n"),
            F.sum(valid_moisture).alias("total"),
            F.sum(valid_moisture * valid_moisture).alias("squares"),
        )
    )
    logged_df = convert_moisture_to_percent(logs).select(
        *SITE_DAY, moisture.alias("logged")
    )
    is_paired = F.isnotnull("logged") & (F.col("n") > 0)
    return (
        join_aggregate(daily_probe_df, logged_df, SITE_DAY)
        .groupBy("device_id", "obs_date")
        .agg(
            *(F.sum(name).alias(name) for name in ("n", "total", "squares")),
            F.avg(F.when(is_paired, F.col("total") / F.col("n"))).alias("probe"),
            F.avg(F.when(is_paired, F.col("logged"))).alias("logged"),
        )
    )


def _fit_candidate_corrections(daily_df: DataFrame) -> DataFrame:
    """Fit offset and linear corrections for each device and compute their closed-form leave-one-out RMSE."""
    device_window = Window.partitionBy("device_id")
    probe = F.col("probe")
    logged = F.col("logged")
    n_days = F.col("n_days")
    fit_stats = {
        "n_days": F.count(probe),
        "mean_gap": F.avg(logged - probe),
        "line_gain": F.regr_slope(logged, probe),
        "line_offset": F.regr_intercept(logged, probe),
    }
    moments = {"mean_probe": F.avg(probe), "probe_variance": F.var_pop(probe)}
    leverage = F.try_divide(
        1 + F.try_divide((probe - F.col("mean_probe")) ** 2, "probe_variance"), n_days
    )
    offset_error = F.try_divide(
        (logged - probe - F.col("mean_gap")) * n_days, n_days - 1
    )
    linear_error = F.try_divide(
        logged - F.col("line_gain") * probe - F.col("line_offset"), 1 - leverage
    )
    n, total = F.sum("n"), F.sum("total")
    variance = F.try_divide(F.sum("squares") - F.try_divide(total * total, n), n - 1)

    def rmse(error: Column) -> Column:
        return F.when(F.count(error) == F.count(probe), F.sqrt(F.avg(error * error)))

    return (
        daily_df.withColumns(
            {
                name: expr.over(device_window)
                for name, expr in {**fit_stats, **moments}.items()
            }
        )
        .groupBy("device_id")
        .agg(
            *(F.first(name).alias(name) for name in fit_stats),
            n.alias("n_readings"),
            F.sqrt(F.abs(variance)).alias("spread"),
            rmse(logged - probe).alias("rmse_before"),
            rmse(offset_error).alias("offset_rmse"),
            rmse(linear_error).alias("line_rmse"),
        )
    )
