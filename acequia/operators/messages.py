"""Device message processing: unit conversion, ordering and point-in-time device state.

A redelivered message is an exact duplicate of the original and is counted once in every result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acequia.functions import sensors
from acequia.functions.numeric import all_not_null, map_lookup
from acequia.operators.frames import union_all
from acequia.operators.series import Series, following, latest, previous
from acequia.sources.polls import WEATHER_VALUES, parse_polls

# Maps each app pin to the setting it controls.
SETTING_PINS = {"V3": "categorie", "V4": "surface", "V7": "manual"}

# Each message populates only the id column of its own type. Nulls sort first, so at equal
# timestamps a tick sorts after the other message types and picks up their values.
MESSAGE_ID_COLUMNS = ("tick_id", "poll_id", "event_id")
TICK_COLUMNS = ("tick_id", "device_id", "event_time")
SOIL_COLUMNS = ("soil_moisture", "soil_temp")


def build_message_series(*tables: DataFrame, share: float = 1.0) -> Series:
    """Plan a per-device series over one or more message tables, ordered by event time and then by id.

    If the tables are a random sample of the messages, `share` is the sampling fraction.
    """
    messages = union_all(tables)
    id_columns = [name for name in MESSAGE_ID_COLUMNS if name in messages.columns]
    return Series.plan(messages, ["device_id"], ["event_time", *id_columns], share)


def to_soil_readings(ticks: DataFrame) -> DataFrame:
    """Convert sensor ticks to physical units. A disconnected probe gives a null temperature and sets `probe_fault`."""
    return ticks.select(
        "tick_id",
        "device_id",
        "site_id",
        "event_time",
        "received_at",
        sensors.moisture_percent(F.col("moisture_adc")).alias("soil_moisture"),
        sensors.soil_temperature(F.col("probe_temp")).alias("soil_temp"),
        sensors.is_probe_disconnected(F.col("probe_temp")).alias("probe_fault"),
    )


def to_controller_readings(ticks: DataFrame, *extra_columns: Column) -> DataFrame:
    """Return the ticks a controller scores: those with both readings. A disconnected probe gives a sentinel value."""
    return ticks.filter(all_not_null("moisture_adc", "probe_temp")).select(
        *TICK_COLUMNS,
        sensors.moisture_percent(F.col("moisture_adc")).alias("soil_moisture"),
        sensors.displayed_temperature(F.col("probe_temp")).alias("soil_temp"),
        *extra_columns,
    )


def extract_setting_events(events: DataFrame, *extra_columns: Column) -> DataFrame:
    """Return the app events that write a setting, decoded into `setting` and `setting_value`."""
    setting = F.col("setting")
    raw_value = F.col("int_value")
    value = (
        F.when(setting == "categorie", sensors.crop_code_to_category(raw_value))
        .when(setting == "manual", (raw_value == 1).cast("int"))
        .otherwise(raw_value)
    )
    return (
        events.filter(F.col("pin").isin(*SETTING_PINS) & raw_value.isNotNull())
        .withColumn("setting", map_lookup(F.col("pin"), SETTING_PINS))
        .select(
            "event_id",
            "device_id",
            "event_time",
            "setting",
            value.alias("setting_value"),
            *extra_columns,
        )
    )


def select_setting(
    settings: DataFrame, setting_name: str, output_column: str
) -> DataFrame:
    """Filter to the events of one setting and rename its value to `output_column`."""
    return (
        settings.filter(F.col("setting") == setting_name)
        .drop("setting")
        .withColumnRenamed("setting_value", output_column)
    )


def as_of_join(
    ticks: DataFrame,
    other_tables: Sequence[DataFrame],
    series: Series,
    columns: Sequence[str],
) -> DataFrame:
    """Add the device's latest non-null value of each column to each distinct tick, including the tick's own values.

    All messages are unioned into one timeline and scanned once, which avoids joining ticks to events.
    """
    latest_values = {name: latest(F.col(name)) for name in columns}
    # If ticks have none of the columns, skip re-reading them to compute the state carried between slices.
    sources = (
        union_all([ticks.limit(0), *other_tables])
        if latest_values.keys().isdisjoint(ticks.columns)
        else None
    )
    filled = series.scan(
        union_all([ticks, *other_tables]), latest_values, distinct=True, sources=sources
    )
    return filled.filter(F.isnotnull("tick_id")).select(
        *dict.fromkeys([*ticks.columns, *columns])
    )


def with_settings(
    readings: DataFrame, events: DataFrame, setting_names: Sequence[str]
) -> DataFrame:
    """Add a column per setting to each distinct reading, with its value as of that reading; null if unset."""
    settings = _pivot_settings(events, setting_names)
    return as_of_join(
        readings, [settings], build_message_series(readings, settings), setting_names
    )


def build_device_state(
    ticks: DataFrame, events: DataFrame, polls: DataFrame
) -> DataFrame:
    """Return the device's latest valid readings, settings and weather as of each sensor tick."""
    setting_names = list(SETTING_PINS.values())
    state = as_of_join(
        to_soil_readings(ticks).select(*TICK_COLUMNS, *SOIL_COLUMNS),
        [_pivot_settings(events, setting_names), parse_polls(polls).drop("outcome")],
        build_message_series(ticks, events, polls),
        [*SOIL_COLUMNS, *setting_names, *WEATHER_VALUES],
    )
    renamed = state.withColumnsRenamed({"surface": "surface_m2", "manual": "manual_on"})
    return renamed.withColumn("manual_on", F.col("manual_on") == 1)


def build_setting_periods(events: DataFrame) -> DataFrame:
    """Build the validity periods (SCD type 2) of each device's settings; the current value has a null `valid_to`."""
    periods = build_message_series(events).scan(
        extract_setting_events(events),
        {"before": previous(F.col("setting_value"))},
        ~F.col("setting_value").eqNullSafe(F.col("before")),
        {"valid_to": following(F.col("event_time"))},
        within=["setting"],
        distinct=True,
    )
    valid_from = F.col("event_time").alias("valid_from")
    return periods.select(
        "event_id", "device_id", "setting", "setting_value", valid_from, "valid_to"
    )


def _pivot_settings(events: DataFrame, setting_names: Sequence[str]) -> DataFrame:
    """Return the events of the given settings, with one value column per setting."""
    value_columns = (
        F.when(F.col("setting") == name, F.col("setting_value")).alias(name)
        for name in setting_names
    )
    setting_events = extract_setting_events(events).filter(
        F.col("setting").isin(*setting_names)
    )
    return setting_events.select("event_id", "device_id", "event_time", *value_columns)
