"""Decode raw values sent by controllers and the grower's app."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from acequia.domain import UNKNOWN_CATEGORY, Range
from acequia.functions.numeric import null_as_false

# Soil probes: the ADC reading for completely dry soil, the reading of a disconnected temperature
# probe, and the sentinel that a controller substitutes for it in display and scoring.
ADC_FULL_SCALE = 4095
PROBE_DISCONNECTED = -127.0
PROBE_FAULT_DISPLAY = -999.0

# Tank sensor: the speed of sound, the sensor's measurement range, and the distance to the water
# above which the tank needs a refill.
SOUND_CM_PER_US = 0.0343
ECHO_RANGE_CM = Range(2.0, 400.0)
REFILL_DISTANCE_CM = 7.5

# Range of app crop codes for each crop category.
CROP_CODES = {1: Range(0, 2), 2: Range(3, 5), 3: Range(6, 8)}

# A probe is considered stuck if its standard deviation or distinct value count is below these thresholds.
MIN_LIVE_STDDEV = 1.0
MIN_LIVE_DISTINCT_VALUES = 20


def moisture_percent(adc: Column) -> Column:
    """Convert an ADC reading to soil moisture in percent. The probe reads 0 when wet and full scale when dry."""
    return 100 - adc / ADC_FULL_SCALE * 100


def is_probe_disconnected(probe_temp: Column) -> Column:
    """Check whether the temperature probe is disconnected. Never returns null."""
    return null_as_false(probe_temp == PROBE_DISCONNECTED)


def soil_temperature(probe_temp: Column) -> Column:
    """Return the probe temperature, or null if the probe is disconnected."""
    return F.when(probe_temp != PROBE_DISCONNECTED, probe_temp)


def displayed_temperature(probe_temp: Column) -> Column:
    """Return the temperature a controller displays, which is a sentinel value if the probe is disconnected."""
    return F.when(probe_temp == PROBE_DISCONNECTED, PROBE_FAULT_DISPLAY).otherwise(
        probe_temp
    )


def echo_distance(echo_us: Column) -> Column:
    """Convert round-trip echo time to the distance to the water in cm, or null if no echo was received."""
    return F.when(echo_us != 0, echo_us * SOUND_CM_PER_US / 2)


def tank_state(distance: Column) -> Column:
    """Classify a distance reading as timeout, out_of_range, refill or level_ok."""
    return (
        F.when(distance.isNull(), "timeout")
        .when(~distance.between(*ECHO_RANGE_CM), "out_of_range")
        .when(distance > REFILL_DISTANCE_CM, "refill")
        .otherwise("level_ok")
    )


def crop_code_to_category(code: Column) -> Column:
    """Map an app crop code to its crop category, or 0 if the code is unknown."""
    cases = (
        F.when(code.between(*code_range), category)
        for category, code_range in CROP_CODES.items()
    )
    return F.coalesce(*cases, F.lit(UNKNOWN_CATEGORY))


def is_near_constant(stddev: Column, n_distinct: Column) -> Column:
    """Check whether a series varies too little to come from a working probe. Never returns null."""
    return null_as_false(stddev < MIN_LIVE_STDDEV) | (
        n_distinct < MIN_LIVE_DISTINCT_VALUES
    )
