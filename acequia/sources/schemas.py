"""Explicit schemas for the stored tables, so that no job depends on schema inference."""

from pyspark.sql.types import StructType

from acequia.domain import MEASURES, WEATHER_MEASURES


def double_columns_ddl(*columns: str) -> str:
    """Return a DDL string that declares each column as a double."""
    return ", ".join(f"{column} double" for column in columns)


def names(schema: str) -> list[str]:
    """Return the column names of a DDL schema."""
    return StructType.fromDDL(schema).names


SITES = "site_id bigint, site_name string, latitude double, longitude double, model_id bigint"
LANDED_FILES = "file_id bigint, site_id bigint, kind string, landed_at timestamp, http_status int, body string"

# The three source tables store dates as raw, unparsed strings.
_SOURCE_ROW_DDL = "row_id bigint, site_id bigint, obs_date string"
SOIL_MEASURES = (
    "soil_temp",
    "soil_moisture",
    "soil_ph",
    "soil_ec",
    "nitrogen",
    "phosphorus",
    "potassium",
)
STATION_MEASURES = (
    "tmin",
    "tmax",
    "tmean",
    "humidite",
    "eto",
    "solar_radiation",
    "wind_speed",
    "soil_temp",
    "soil_moisture",
)
WEATHER_DAYS = f"{_SOURCE_ROW_DDL}, {double_columns_ddl(*WEATHER_MEASURES)}"
SOIL_DAYS = (
    f"{_SOURCE_ROW_DDL}, {double_columns_ddl(*SOIL_MEASURES)}, soil_type string, categorie int, crop_name string, "
    "root_depth_cm int, growth_stage int, days_since_irrigation int, last_irrigation_volume_mm double, "
    "irrigation_method string"
)
STATION_DAYS = (
    f"{_SOURCE_ROW_DDL}, station_id bigint, {double_columns_ddl(*STATION_MEASURES)}"
)

# The source schemas plus the derived measures added by the collection jobs.
COLLECTED_WEATHER = f"{WEATHER_DAYS}, {double_columns_ddl('ra', 'eto', 'vpd')}"
COLLECTED_SOIL = f"{SOIL_DAYS}, kc double"
COLLECTED_STATIONS = f"{STATION_DAYS}, {double_columns_ddl('vpd', 'ra')}"

FIELD_DAYS = f"row_id bigint, site_id bigint, obs_date date, {double_columns_ddl(*MEASURES)}, categorie int"
LABELLED_DAYS = f"{FIELD_DAYS}, pump_status int, irrigation_volume double"

MODEL_BUNDLES = (
    "model_id bigint, trained_at timestamp, features array<string>, scaler_means array<double>, "
    "scaler_scales array<double>, status_base double, status_trees array<string>, volume_base double, "
    "volume_trees array<string>"
)
SCENARIOS = f"scenario int, {double_columns_ddl('eto', 'vpd', 'soil_moisture', 'soil_temp')}, categorie int"

_MESSAGE_DDL = "device_id bigint, event_time timestamp, received_at timestamp"
SENSOR_TICKS = f"tick_id bigint, {_MESSAGE_DDL}, site_id bigint, moisture_adc int, probe_temp double"
LEVEL_TICKS = f"tick_id bigint, {_MESSAGE_DDL}, echo_us bigint, cmd1 int, cmd2 int"
CONTROL_EVENTS = f"event_id bigint, {_MESSAGE_DDL}, pin string, int_value int"
WEATHER_POLLS = (
    f"poll_id bigint, {_MESSAGE_DDL}, wifi_ok boolean, http_status int, body string"
)

# The standard tables in a data directory, each stored as <name>.parquet.
TABLES = {
    "sites": SITES,
    "landed_files": LANDED_FILES,
    "weather_days": WEATHER_DAYS,
    "soil_days": SOIL_DAYS,
    "station_days": STATION_DAYS,
    "field_days": FIELD_DAYS,
    "labelled_days": LABELLED_DAYS,
    "model_bundles": MODEL_BUNDLES,
    "sensor_ticks": SENSOR_TICKS,
    "calibration_ticks": SENSOR_TICKS,
    "level_ticks": LEVEL_TICKS,
    "control_events": CONTROL_EVENTS,
    "weather_polls": WEATHER_POLLS,
}

# Maps table column names to CSV headers where the two differ.
CSV_HEADERS = {"obs_date": "date", "ra": "Ra", "eto": "ETo", "vpd": "VPD", "kc": "Kc"}
