"""Streaming job that maintains the latest value of each channel on the grower's dashboard."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acequia.functions.sensors import displayed_temperature, moisture_percent
from acequia.operators.frames import union_all
from acequia.session import ROCKSDB_STATE_CONF, create_isolated_session
from acequia.sources import schemas
from acequia.sources.keyed import KeyedTable, TableSpec
from acequia.sources.polls import parse_polls
from acequia.sources.storage import join_path
from acequia.streaming.runner import Pace, StreamJob, with_batch_cache, start

DASHBOARD = TableSpec(
    "device_id bigint, pin string, event_time timestamp, number_value double, text_value string",
    keys=["device_id", "pin"],
)
# Maps each of the app's pins to the column it displays.
PIN_TO_COLUMN = {
    "V0": "soil_moisture",
    "V1": "soil_temp",
    "V2": "air_temp",
    "V5": "description",
    "V6": "air_humidity",
}
TEXT_PINS = ("V5",)


def keep_dashboard(
    spark: SparkSession, ticks: str, polls: str, output: str, pace: Pace = Pace()
) -> StreamJob:
    """Upsert the latest soil or weather value for each device and pin into the `dashboard` table.

    Five values per device are small enough for Spark's state store. Late or duplicate messages
    never overwrite a newer value, and failed polls contribute no values.
    """
    session = create_isolated_session(spark, ROCKSDB_STATE_CONF)
    soil_df = pace.read(session, ticks, schemas.SENSOR_TICKS).select(
        "device_id",
        "event_time",
        F.col("tick_id").alias("message_id"),
        moisture_percent(F.col("moisture_adc")).alias("soil_moisture"),
        displayed_temperature(F.col("probe_temp")).alias("soil_temp"),
    )
    weather_df = parse_polls(
        pace.read(session, polls, schemas.WEATHER_POLLS)
    ).withColumnRenamed("poll_id", "message_id")
    latest_df = _get_latest_pin_values(union_all([soil_df, weather_df]))
    dashboard_table = KeyedTable(session, join_path(output, "dashboard"), DASHBOARD)
    return start(
        "keep_dashboard",
        [latest_df],
        with_batch_cache(dashboard_table.upsert),
        {"dashboard": dashboard_table},
        output,
        pace,
        "update",
    )


def _get_latest_pin_values(messages_df: DataFrame) -> DataFrame:
    """Return the latest non-null value per device and pin, aggregating by device before exploding into pins."""

    def build_pin_aggregate(pin: str) -> Column:
        value = F.col(PIN_TO_COLUMN[pin])
        latest = F.max(
            F.when(
                value.isNotNull(),
                F.struct("event_time", "message_id", value.alias("value")),
            )
        )
        number_value, text_value = (
            (F.lit(None), latest["value"])
            if pin in TEXT_PINS
            else (latest["value"], F.lit(None))
        )
        return F.struct(
            F.lit(pin).alias("pin"),
            latest["event_time"].alias("event_time"),
            number_value.cast("double").alias("number_value"),
            text_value.cast("string").alias("text_value"),
        )

    per_device_df = messages_df.groupBy("device_id").agg(
        F.array(*map(build_pin_aggregate, PIN_TO_COLUMN)).alias("pins")
    )
    return per_device_df.select("device_id", F.inline("pins")).filter(
        F.isnotnull("event_time")
    )
