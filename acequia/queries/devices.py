"""Queries over stored device messages."""

from pyspark.sql import DataFrame, SparkSession

from acequia.models import replay
from acequia.operators import daily, fleet, messages, tank
from acequia.plans import devices
from acequia.queries.jobs import get_model_registry, run
from acequia.sources.readers import table


def sensor_state_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the device state as of each sensor tick.

    Use this to explain past decisions. Values are point-in-time correct: each is the last valid one
    at or before the tick.
    """
    table_names = ("sensor_ticks", "control_events", "weather_polls")
    return messages.build_device_state(
        *(table(spark, data_dir, name) for name in table_names)
    )


def device_settings_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity periods of each device's settings.

    No-op control events are dropped, so each row covers a period with a constant value.
    """
    return run(devices.record_settings, spark, data_dir, events="control_events")


def pump_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each continuous tank pump run with its duration and stop reason.

    Frequent short runs wear out a pump, and runs that end in a timeout indicate a failing level sensor.
    """
    return tank.compute_pump_runs(table(spark, data_dir, "level_ticks"))


def tank_level_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise tank level and level sensor health by device and day.

    Distance is measured from the sensor down to the water, so a larger value means a lower level.
    """
    return tank.aggregate_daily_levels(table(spark, data_dir, "level_ticks"))


def device_daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate device messages into daily rows that match the dataset schema.

    This lets fleet measurements be labelled and used for training like the daily sources.
    """
    return run(
        devices.roll_up_days,
        spark,
        data_dir,
        ticks="sensor_ticks",
        polls="weather_polls",
        sites="sites",
    )


def live_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each device's readings with the valid ranges and the latest model's training distribution.

    Predictions are unreliable for out-of-distribution inputs and meaningless when a probe is stuck.
    """
    means, scales = get_model_registry(spark, data_dir).newest_scaler()
    return fleet.measure_feature_drift(
        table(spark, data_dir, "sensor_ticks"), means, scales
    )


def fleet_moisture_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise fleet-wide soil moisture by hour.

    Quantiles and device counts use sketches, which avoids shuffling an hour's readings to a single task.
    """
    return fleet.summarise_hourly(table(spark, data_dir, "sensor_ticks"))


def sensor_auto_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a correction for each device's moisture probe against its site's soil logs.

    Low-cost probes vary between units. A correction is returned only if it outperforms the
    uncorrected readings on held-out days.
    """
    return run(
        devices.calibrate_sensors,
        spark,
        data_dir,
        ticks="sensor_ticks",
        soil="soil_days",
    )


def logger_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a correction for each long-running logger's moisture probe against its site's soil logs.

    Loggers report for months rather than days, which is long enough to estimate both gain and offset.
    """
    return run(
        devices.calibrate_sensors,
        spark,
        data_dir,
        ticks="calibration_ticks",
        soil="soil_days",
    )


def device_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gaps of more than 30 minutes between a device's sensor ticks, with their likely cause.

    Weather polls during the gap indicate whether the WiFi, the sensors or the power failed.
    """
    return fleet.detect_outages(
        table(spark, data_dir, "sensor_ticks"), table(spark, data_dir, "weather_polls")
    )


def manual_override_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise how often manual irrigation contradicted or supplemented the model's decision, by device.

    Frequent overrides suggest field conditions that the model does not capture.
    """
    ticks_df = table(spark, data_dir, "sensor_ticks")
    events_df = table(spark, data_dir, "control_events")
    return replay.summarise_manual_overrides(
        ticks_df, events_df, get_model_registry(spark, data_dir)
    )


def assumed_weather_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how each site's live decisions would change if controllers used the actual daily weather.

    Controllers assume constant weather all year. This shows where actual weather data would save
    the most water or prevent under-irrigation.
    """
    ticks_df = table(spark, data_dir, "sensor_ticks")
    events_df = table(spark, data_dir, "control_events")
    weather_df = daily.derive_daily_weather(
        table(spark, data_dir, "weather_days"), table(spark, data_dir, "sites")
    )
    return replay.compare_assumed_weather(
        ticks_df, events_df, weather_df, get_model_registry(spark, data_dir)
    )
