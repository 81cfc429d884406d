"""Queries that run a streaming job over all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from acequia.queries.jobs import drain
from acequia.streaming import alerts, dashboard, live, readings, stations, tank

DECISION_TABLES = {
    "ticks": "sensor_ticks",
    "events": "control_events",
    "models": "model_bundles",
}


def live_decisions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decision log of the full live loop, which also updates commands, usage, dashboard and alerts.

    Ticks are scored the same way as on a controller: with assumed weather values, and even on faulty
    input, which is flagged as `suspect`.
    """
    return drain(
        live.run_live_loop, spark, data_dir, **DECISION_TABLES, polls="weather_polls"
    ).read("decisions")


def irrigation_commands_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the on/off commands for each device's model-driven and manual irrigation lines.

    Only state changes emit a command, so a line's rows alternate between on and off. Late messages
    may add or retract commands.
    """
    return drain(live.issue_commands, spark, data_dir, **DECISION_TABLES).read(
        "commands"
    )


def water_usage_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate decisions, water depth and litres by device and day.

    This is the usage history shown to the grower in the app. Litres can only be computed if the
    grower has entered a surface area.
    """
    return drain(live.total_usage, spark, data_dir, **DECISION_TABLES).read("usage")


def weather_decisions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each tick with the day's observed weather and its site's model, or report why it was skipped.

    Unlike a controller, this job makes no decision when the reading is faulty, the crop is unknown
    or the weather is missing.
    """
    job = drain(
        live.decide_with_weather,
        spark,
        data_dir,
        **DECISION_TABLES,
        weather="weather_days",
        sites="sites"
    )
    return job.read("decisions").drop(
        "site_id", "soil_moisture", "soil_temp", "categorie"
    )


def tank_pump_control_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state of both tank pumps at every level tick.

    Pump m1 refills a low tank and stops when the level cannot be measured; pump m2 runs on command.
    """
    return (
        drain(tank.control_pumps, spark, data_dir, levels="level_ticks")
        .read("pump_states")
        .drop("m1_was_on")
    )


def sensor_convert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate sensor ticks and convert them to physical units.

    A disconnected probe produces a fault flag instead of a temperature. Redelivered ticks are
    dropped no matter how late they arrive.
    """
    return (
        drain(readings.convert_readings, spark, data_dir, ticks="sensor_ticks")
        .read("readings")
        .drop("received_at")
    )


def sensor_hourly_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate soil readings, faults and late ticks by device and hour.

    This feeds the dashboard charts. A late tick updates the hourly window of its event time.
    """
    job = drain(readings.chart_hours, spark, data_dir, ticks="sensor_ticks")
    return job.read("hours").drop("n_moisture", "n_soil_temp")


def device_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each device's ticks into reporting sessions.

    A session ends after 30 minutes of inactivity, so gaps between sessions are outages. A late tick
    may merge two sessions.
    """
    return drain(readings.track_sessions, spark, data_dir, ticks="sensor_ticks").read(
        "sessions"
    )


def dashboard_latest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value for each device and dashboard pin.

    Failed polls and out-of-order messages do not overwrite the current value.
    """
    job = drain(
        dashboard.keep_dashboard,
        spark,
        data_dir,
        ticks="sensor_ticks",
        polls="weather_polls",
    )
    return job.read("dashboard")


def alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per probe, tank sensor, WiFi or weather service failure.

    Provides a single feed for fleet operators. Redelivered messages do not raise duplicate alerts.
    """
    job = drain(
        alerts.raise_alerts,
        spark,
        data_dir,
        ticks="sensor_ticks",
        polls="weather_polls",
        levels="level_ticks",
    )
    return job.read("alerts")


def station_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest landed station record for each site and day, enriched with derived columns.

    Updates the station source incrementally as responses land, without rerunning the batch
    collector over all of them.
    """
    job = drain(
        stations.ingest_stations, spark, data_dir, files="landed_files", sites="sites"
    )
    return job.read("station_days").drop("landed_at", "record_index")
