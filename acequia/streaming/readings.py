"""Streaming jobs for soil readings: the readings log, hourly aggregates and reporting sessions."""

from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acequia.functions.dates import seconds_between, utc_day, utc_hour
from acequia.operators.fleet import (
    SESSION_GAP_SECONDS,
    build_activity_spans,
    merge_sessions,
)
from acequia.operators.messages import to_soil_readings
from acequia.sources import schemas
from acequia.sources.keyed import KeyedTable, TableSpec
from acequia.sources.storage import join_path
from acequia.streaming.history import DEVICE_TIME_COLUMNS, Reach, append_once, event_day
from acequia.streaming.runner import BatchHandler, Pace, StreamJob, start

LATE_THRESHOLD_SECONDS = 600

READINGS = TableSpec(
    "tick_id bigint, device_id bigint, site_id bigint, event_time timestamp, received_at timestamp, "
    "soil_moisture double, soil_temp double, probe_fault boolean",
    keys=["tick_id"],
    period=event_day,
    append_only=True,
    cluster=DEVICE_TIME_COLUMNS,
)
# Sessionization needs only each tick's id, device and time, not its measurements.
HEARTBEATS = replace(
    READINGS, schema="tick_id bigint, device_id bigint, event_time timestamp"
)
HOURLY_STATS = TableSpec(
    "device_id bigint, hour_start timestamp, n_ticks bigint, n_faults bigint, n_late bigint, min_moisture double, "
    "mean_moisture double, max_moisture double, mean_soil_temp double, n_moisture bigint, n_soil_temp bigint",
    keys=["device_id", "hour_start"],
    period=lambda: utc_day(F.col("hour_start")),
    cluster=["device_id", "hour_start"],
)
SESSIONS = TableSpec(
    "device_id bigint, first_time timestamp, last_time timestamp, n_ticks bigint",
    keys=["device_id", "first_time"],
    cluster=["device_id", "last_time"],
)


def convert_readings(
    spark: SparkSession, ticks: str, output: str, pace: Pace = Pace()
) -> StreamJob:
    """Convert sensor ticks to physical units and append them, deduplicated, to the `readings` table."""
    readings = KeyedTable(spark, join_path(output, "readings"), READINGS)
    handler = partial(append_once, readings)
    return start(
        "convert_readings",
        [_read_soil_stream(spark, ticks, pace)],
        handler,
        {"readings": readings},
        output,
        pace,
    )


def chart_hours(
    spark: SparkSession, ticks: str, output: str, pace: Pace = Pace()
) -> StreamJob:
    """Maintain the `hours` table: reading statistics, faults and late ticks per device and UTC hour."""
    log = KeyedTable(spark, join_path(output, "charted_readings"), READINGS)
    hours = KeyedTable(spark, join_path(output, "hours"), HOURLY_STATS)
    handler = _deduplicating_handler(log, partial(_upsert_hourly_stats, hours))
    tables = {"hours": hours, "charted_readings": log}
    return start(
        "chart_hours",
        [_read_soil_stream(spark, ticks, pace)],
        handler,
        tables,
        output,
        pace,
    )


def track_sessions(
    spark: SparkSession, ticks: str, output: str, pace: Pace = Pace()
) -> StreamJob:
    """Maintain the `sessions` table: the periods in which each device reported without an outage."""
    log = KeyedTable(spark, join_path(output, "signs_of_life"), HEARTBEATS)
    sessions = KeyedTable(spark, join_path(output, "sessions"), SESSIONS)
    handler = _deduplicating_handler(log, partial(_upsert_sessions, sessions))
    tables = {"sessions": sessions, "signs_of_life": log}
    return start(
        "track_sessions",
        [_read_soil_stream(spark, ticks, pace)],
        handler,
        tables,
        output,
        pace,
    )


def _read_soil_stream(spark: SparkSession, ticks: str, pace: Pace) -> DataFrame:
    return to_soil_readings(pace.read(spark, ticks, schemas.SENSOR_TICKS))


def _deduplicating_handler(log: KeyedTable, handler: BatchHandler) -> BatchHandler:
    """Wrap a handler so that it receives only readings not already in the log, which prevents double counting."""

    def process_batch(commit: int, batch: DataFrame) -> None:
        append_once(log, commit, batch)
        handler(commit, log.changes(commit))

    return process_batch


def _upsert_hourly_stats(hours: KeyedTable, commit: int, fresh: DataFrame) -> None:
    """Treat each new reading as a partial aggregate and merge it with the stored statistics for its hour."""
    is_late = (
        seconds_between(F.col("event_time"), F.col("received_at"))
        > LATE_THRESHOLD_SECONDS
    )
    counts = {
        "n_ticks": F.lit(1),
        "n_faults": F.col("probe_fault"),
        "n_late": is_late,
        "n_moisture": F.isnotnull("soil_moisture"),
        "n_soil_temp": F.isnotnull("soil_temp"),
    }
    partial_stats = fresh.select(
        "device_id",
        utc_hour(F.col("event_time")).alias("hour_start"),
        *(count.cast("bigint").alias(name) for name, count in counts.items()),
        *(
            F.col("soil_moisture").alias(f"{statistic}_moisture")
            for statistic in ("min", "mean", "max")
        ),
        F.col("soil_temp").alias("mean_soil_temp"),
    )
    replay_range = Reach(
        commit, partial_stats.withColumnRenamed("hour_start", "event_time")
    )
    affected_keys = partial_stats.select(*HOURLY_STATS.keys).distinct()
    stored_stats = replay_range.read(hours, commit - 1, "hour_start").join(
        affected_keys, HOURLY_STATS.keys, "semi"
    )
    weighted_means = (
        F.try_divide(
            F.sum(F.col(f"mean_{name}") * F.col(f"n_{name}")), F.sum(f"n_{name}")
        ).alias(f"mean_{name}")
        for name in ("moisture", "soil_temp")
    )
    merged_stats = (
        partial_stats.unionByName(stored_stats)
        .groupBy(*HOURLY_STATS.keys)
        .agg(
            *(F.sum(name).alias(name) for name in counts),
            F.min("min_moisture").alias("min_moisture"),
            F.max("max_moisture").alias("max_moisture"),
            *weighted_means,
        )
    )
    hours.upsert(commit, merged_stats)


def _upsert_sessions(sessions: KeyedTable, commit: int, fresh: DataFrame) -> None:
    """Open, extend or merge sessions with the new ticks, without rereading the ticks of stored sessions."""
    earliest_end = F.col("event_time") - F.lit(timedelta(seconds=SESSION_GAP_SECONDS))
    # A session's end time never decreases, so this filter cannot match a stale version but miss the latest.
    stored_sessions = Reach(commit, fresh.withColumn("event_time", earliest_end)).read(
        sessions, commit - 1, "last_time"
    )
    sessions.replace(
        commit,
        stored_sessions,
        merge_sessions(build_activity_spans(fresh).unionByName(stored_sessions)),
    )
