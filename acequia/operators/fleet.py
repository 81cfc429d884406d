"""Aggregations of the fleet's soil readings: daily and hourly roll-ups, feature drift, sessions and outages."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acequia.domain import MEASURE_RANGES, MEASURES
from acequia.functions.dates import (
    seconds_between,
    time_bucket_start,
    utc_day,
    utc_hour,
)
from acequia.functions.numeric import map_lookup
from acequia.functions.sensors import is_near_constant
from acequia.operators.daily import with_evapotranspiration
from acequia.operators.frames import union_all
from acequia.operators.messages import (
    SOIL_COLUMNS,
    TICK_COLUMNS,
    build_message_series,
    to_soil_readings,
)
from acequia.operators.profiles import approximate_distinct_count, approximate_quantiles
from acequia.operators.series import latest
from acequia.sources.polls import parse_polls

SESSION_GAP_SECONDS = 1800


def build_daily_features(
    ticks: DataFrame, polls: DataFrame, sites: DataFrame
) -> DataFrame:
    """Build one row in the dataset schema for each device and UTC day that has sensor ticks."""
    obs_date = utc_day(F.col("event_time")).alias("obs_date")
    latest_site_id = F.max_by(
        "site_id", F.when(F.isnotnull("site_id"), F.struct("event_time", "tick_id"))
    )
    daily_soil = (
        to_soil_readings(ticks)
        .select(*TICK_COLUMNS, "site_id", *SOIL_COLUMNS)
        .distinct()
        .groupBy("device_id", obs_date)
        .agg(
            latest_site_id.alias("site_id"),
            *(F.avg(name).alias(name) for name in SOIL_COLUMNS),
        )
    )
    daily_weather = (
        parse_polls(polls, ["air_temp", "air_humidity"])
        .drop("outcome")
        .distinct()
        .groupBy("device_id", obs_date)
        .agg(
            F.avg("air_temp").alias("tmean"),
            F.min("air_temp").alias("tmin"),
            F.max("air_temp").alias("tmax"),
            F.avg("air_humidity").alias("humidite"),
        )
    )
    joined = daily_soil.join(daily_weather, ["device_id", "obs_date"], "left")
    return with_evapotranspiration(joined, sites).select(
        "device_id", "obs_date", "site_id", *MEASURES
    )


def measure_feature_drift(
    ticks: DataFrame, means: Mapping[str, float], scales: Mapping[str, float]
) -> DataFrame:
    """Report out-of-range counts, drift from the training mean and stuck probes per device and soil feature."""
    feature, value = F.col("feature"), F.col("value")
    low, high = (
        map_lookup(
            feature, {name: MEASURE_RANGES[name][bound] for name in SOIL_COLUMNS}
        )
        for bound in (0, 1)
    )
    return (
        to_soil_readings(ticks)
        .select("tick_id", "device_id", *SOIL_COLUMNS)
        .distinct()
        .unpivot("device_id", list(SOIL_COLUMNS), "feature", "value")
        .filter(value.isNotNull())
        .groupBy("device_id", "feature")
        .agg(
            F.count("*").alias("n_values"),
            F.count_if(~value.between(low, high)).alias("n_out_of_range"),
            F.avg(value).alias("mean_value"),
            (
                (F.avg(value) - map_lookup(feature, means))
                / map_lookup(feature, scales)
            ).alias("mean_z"),
            is_near_constant(F.stddev_samp(value), F.count_distinct(value)).alias(
                "near_constant"
            ),
        )
    )


def summarise_hourly(ticks: DataFrame) -> DataFrame:
    """Compute approximate moisture quantiles and the approximate device count per UTC hour."""
    moisture = F.col("soil_moisture")
    return (
        to_soil_readings(ticks)
        .filter(moisture.isNotNull())
        .select(*TICK_COLUMNS, moisture)
        .distinct()
        .groupBy(utc_hour(F.col("event_time")).alias("hour_start"))
        .agg(
            F.count("*").alias("n_ticks"),
            *approximate_quantiles(moisture, {"p10": 0.1, "p50": 0.5, "p90": 0.9}),
            approximate_distinct_count(F.col("device_id")).alias("approx_devices"),
        )
    )


def build_activity_spans(readings: DataFrame) -> DataFrame:
    """Pre-aggregate deduplicated ticks into spans that each lie within one session.

    Time buckets are as wide as the session gap, so ticks in the same bucket share a session.
    This leaves at most 48 spans per device and day, however many ticks the device sends.
    """
    return (
        readings.groupBy(
            "device_id",
            time_bucket_start(F.col("event_time"), SESSION_GAP_SECONDS).alias("slot"),
        )
        .agg(
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            F.count("*").alias("n_ticks"),
        )
        .drop("slot")
    )


def merge_sessions(spans: DataFrame) -> DataFrame:
    """Merge each device's spans or sessions that overlap or lie within the session gap."""
    device_window = Window.partitionBy("device_id").orderBy("first_time", "last_time")
    max_prior_end = F.max("last_time").over(
        device_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = max_prior_end.isNull() | (
        seconds_between(max_prior_end, F.col("first_time")) > SESSION_GAP_SECONDS
    )
    return (
        spans.withColumn("opened", F.when(is_new_session, F.col("first_time")))
        .withColumn("opened", F.max("opened").over(device_window))
        .groupBy("device_id", F.col("opened").alias("first_time"))
        .agg(F.max("last_time").alias("last_time"), F.sum("n_ticks").alias("n_ticks"))
    )


def detect_outages(ticks: DataFrame, polls: DataFrame) -> DataFrame:
    """Find the outages between each device's sessions and infer their `cause` from its weather polls.

    The cause is wifi_down if any poll during the outage had no network, sensor_silent if there
    were polls and all had a network, and no_contact if there were none. Outages and polls are
    unioned into one timeline to avoid a range join.
    """
    next_start = F.lead("first_time").over(
        Window.partitionBy("device_id").orderBy("first_time")
    )
    outage_period = F.struct(
        F.col("last_time").alias("silent_from"), F.col("resumed").alias("silent_until")
    )
    outages = (
        build_activity_spans(ticks)
        .withColumn("resumed", next_start)
        .filter(
            seconds_between(F.col("last_time"), F.col("resumed")) > SESSION_GAP_SECONDS
        )
        .select(
            "device_id",
            F.col("last_time").alias("event_time"),
            outage_period.alias("silence"),
        )
    )
    start = F.col("silent_from")
    end = F.col("silent_until")
    event_time = F.col("event_time")
    n_polls = F.count("poll_id")
    n_wifi_down = F.count_if(~F.col("wifi_ok"))
    cause = (
        F.when(n_wifi_down > 0, "wifi_down")
        .when(n_polls > 0, "sensor_silent")
        .otherwise("no_contact")
    )
    timeline = union_all(
        [outages, polls.select("poll_id", "device_id", "event_time", "wifi_ok")]
    )
    return (
        build_message_series(polls)
        .scan(timeline, {"silence": latest(F.col("silence"))}, distinct=True)
        .select("*", "silence.*")
        .filter(F.isnull("poll_id") | ((start < event_time) & (event_time < end)))
        .groupBy("device_id", start, end)
        .agg(
            seconds_between(start, end).alias("duration_seconds"),
            n_polls.alias("n_polls"),
            n_wifi_down.alias("n_wifi_down"),
            cause.alias("cause"),
        )
    )
