"""Controlling both tank pumps from the stream of level ticks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acequia.operators.messages import build_message_series
from acequia.operators.tank import pump_states, refill_demand, derive_tank_readings
from acequia.session import run_concurrently
from acequia.sources import schemas
from acequia.sources.keyed import KeyedTable, TableSpec
from acequia.sources.storage import join_path
from acequia.streaming.history import (
    DEVICE_TIME_COLUMNS,
    Reach,
    event_day,
    get_initial_states,
    read_once,
)
from acequia.streaming.runner import Pace, StreamJob, start

_TICK_DDL = "tick_id bigint, device_id bigint, event_time timestamp"
_ORDER_COLUMNS = ("event_time", "tick_id")

PUMP_STATES = TableSpec(
    f"{_TICK_DDL}, distance_cm double, reason string, m1_on boolean, m2_on boolean, m1_was_on boolean",
    keys=["tick_id"],
    period=event_day,
    cluster=DEVICE_TIME_COLUMNS,
)
# How each device's refill pump stands now, and the tick that last set it.
REFILL_PUMP_STATES = TableSpec(
    f"{_TICK_DDL}, is_on boolean",
    keys=["device_id"],
    precedence=_ORDER_COLUMNS,
    cluster=["device_id"],
)


def control_pumps(
    spark: SparkSession, levels: str, output: str, pace: Pace = Pace()
) -> StreamJob:
    """Keep the table `pump_states`: both pumps at every level tick, revised when ticks come late."""
    states = KeyedTable(spark, join_path(output, "pump_states"), PUMP_STATES)
    pumps = KeyedTable(spark, join_path(output, "refill_pumps"), REFILL_PUMP_STATES)

    def replay(commit: int, readings: DataFrame) -> None:
        reach = Reach(commit, readings)
        stored = reach.read(states, commit - 1)
        standing = reach.read_devices(pumps, commit - 1)
        with read_once(commit, stored):
            opening = get_initial_states(
                stored, F.col("m1_was_on"), standing, ["device_id"], _ORDER_COLUMNS
            )
            ticks = readings.unionByName(stored.select(*readings.columns))
            states.replace(
                commit, stored, pump_states(ticks, build_message_series(ticks), opening)
            )

    def handle(commit: int, readings: DataFrame) -> None:
        demands = readings.withColumn("is_on", refill_demand()).filter(
            F.isnotnull("is_on")
        )
        run_concurrently(
            spark,
            lambda: replay(commit, readings),
            lambda: pumps.upsert(commit, demands),
        )

    stream = derive_tank_readings(pace.read(spark, levels, schemas.LEVEL_TICKS))
    return start(
        "control_pumps",
        [stream],
        handle,
        {"pump_states": states, "refill_pumps": pumps},
        output,
        pace,
    )
