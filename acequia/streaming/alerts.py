"""Streaming job that combines device failures into a single alerts table."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acequia.functions.numeric import map_lookup
from acequia.functions.sensors import echo_distance, is_probe_disconnected, tank_state
from acequia.operators.frames import union_all
from acequia.sources import schemas
from acequia.sources.keyed import KeyedTable, TableSpec
from acequia.sources.landing import VERDICT_OK
from acequia.sources.polls import parse_polls
from acequia.sources.storage import join_path
from acequia.streaming.history import DEVICE_TIME_COLUMNS, append_once, event_day
from acequia.streaming.runner import Pace, StreamJob, with_batch_cache, start

TANK_ALERTS = {"timeout": "echo_timeout", "out_of_range": "distance_out_of_range"}

ALERTS = TableSpec(
    "alert_type string, message_id bigint, device_id bigint, event_time timestamp",
    keys=["alert_type", "message_id"],
    period=event_day,
    append_only=True,
    cluster=DEVICE_TIME_COLUMNS,
)


def raise_alerts(
    spark: SparkSession,
    ticks: str,
    polls: str,
    output: str,
    levels: str | None = None,
    pace: Pace = Pace(),
) -> StreamJob:
    """Append deduplicated probe, WiFi, weather service and tank sensor failures to the `alerts` table."""
    ticks_df = pace.read(spark, ticks, schemas.SENSOR_TICKS)
    poll_outcomes_df = parse_polls(
        pace.read(spark, polls, schemas.WEATHER_POLLS), values=()
    )
    alert_streams = [
        _build_alerts(
            ticks_df,
            "tick_id",
            F.when(is_probe_disconnected(F.col("probe_temp")), "probe_disconnected"),
        ),
        _build_alerts(
            poll_outcomes_df, "poll_id", F.nullif("outcome", F.lit(VERDICT_OK))
        ),
    ]
    if levels is not None:
        tank_alert_type = map_lookup(
            tank_state(echo_distance(F.col("echo_us"))), TANK_ALERTS
        )
        alert_streams.append(
            _build_alerts(
                pace.read(spark, levels, schemas.LEVEL_TICKS),
                "tick_id",
                tank_alert_type,
            )
        )
    alerts_table = KeyedTable(spark, join_path(output, "alerts"), ALERTS)
    batch_handler = with_batch_cache(partial(append_once, alerts_table))
    return start(
        "raise_alerts",
        [union_all(alert_streams)],
        batch_handler,
        {"alerts": alerts_table},
        output,
        pace,
    )


def _build_alerts(
    messages_df: DataFrame, id_column: str, alert_type: Column
) -> DataFrame:
    alerts_df = messages_df.select(
        alert_type.alias("alert_type"),
        F.col(id_column).alias("message_id"),
        "device_id",
        "event_time",
    )
    return alerts_df.filter(F.isnotnull("alert_type"))
