"""Convert model outputs into watering decisions and advice for the grower."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from acequia.domain import CROP_CATEGORIES, UNKNOWN_CATEGORY_NAME, VOLUME_RANGE
from acequia.functions.numeric import clip, map_lookup

PUMP_ON_THRESHOLD = 0.5
MINUTES_PER_MM = 10


def log_odds_to_probability(log_odds: Column) -> Column:
    """Convert log-odds to a probability with the sigmoid function."""
    return 1 / (1 + F.exp(-log_odds))


def pump_status(p_on: Column) -> Column:
    """Return 1 if the pump should run, otherwise 0."""
    return (p_on >= PUMP_ON_THRESHOLD).cast("int")


def confidence(p_on: Column) -> Column:
    """Return the probability of the predicted pump status."""
    return F.greatest(p_on, 1 - p_on)


def gated_volume(status: Column, volume_raw: Column) -> Column:
    """Return the irrigation volume: 0 if the pump is off, or the raw volume clipped to its range if it is on."""
    return F.when(status == 1, clip(volume_raw, VOLUME_RANGE)).when(status == 0, 0.0)


def watering_minutes(status: Column, volume: Column) -> Column:
    """Return the pump run time in minutes for a volume, or null if the pump is off."""
    return F.when(status == 1, MINUTES_PER_MM * volume)


def category_name(category: Column) -> Column:
    """Look up the display name of a crop category."""
    names = {code: crop.name for code, crop in CROP_CATEGORIES.items()}
    return F.coalesce(map_lookup(category, names), F.lit(UNKNOWN_CATEGORY_NAME))


def advice_codes(
    eto: Column,
    vpd: Column,
    moisture: Column,
    soil_temp: Column,
    status: Column,
    volume: Column,
) -> Column:
    """Build an array of codes for a day's notable conditions, followed by the irrigation decision code."""
    return F.array_compact(
        F.array(
            F.when(eto > 4, "eto_high").when(eto < 2, "eto_low"),
            F.when(vpd > 0.35, "vpd_high").when(vpd < 0.15, "vpd_low"),
            F.when(moisture < 45, "soil_dry")
            .when(moisture > 65, "soil_wet")
            .when(moisture.between(50, 60), "soil_optimal"),
            F.when(soil_temp < 8, "soil_cold").when(soil_temp > 18, "soil_warm"),
            F.when(status == 0, "no_irrigation")
            .when(volume > 8, "irrigation_heavy")
            .when(volume > 4, "irrigation_moderate")
            .when(status == 1, "irrigation_light"),
        )
    )
