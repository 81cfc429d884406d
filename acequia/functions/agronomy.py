"""Radiation, evapotranspiration, vapour pressure and crop water requirement formulas.

The formulas follow FAO Irrigation and Drainage Paper 56 (Allen et al., 1998). Each function
returns null, never 0, if any of its inputs is null.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from acequia.domain import CROP_CATEGORIES, VOLUME_RANGE
from acequia.functions.numeric import all_not_null, clip, finite_or_null, map_lookup

SOLAR_CONSTANT = 0.082  # MJ/m²/min
MINUTES_PER_DAY = 1440


def day_of_year_angle(day: Column) -> Column:
    """Convert a date's day of year to an angle in radians, using 365 days even in leap years."""
    return 2 * math.pi * F.dayofyear(day) / 365


def extraterrestrial_radiation(latitude: Column, day: Column) -> Column:
    """Compute top-of-atmosphere radiation in MJ/m²/day (equation 21) for a latitude in degrees.

    Beyond the polar circles, the sunset hour angle is 0 during polar night and pi during polar day.
    """
    phi = F.radians(latitude)
    angle = day_of_year_angle(day)
    declination = 0.409 * F.sin(angle - 1.39)
    sunset_angle = F.acos(
        F.least(F.greatest(-F.tan(phi) * F.tan(declination), F.lit(-1.0)), F.lit(1.0))
    )
    exposure = sunset_angle * F.sin(phi) * F.sin(declination) + F.cos(phi) * F.cos(
        declination
    ) * F.sin(sunset_angle)
    radiation = (
        MINUTES_PER_DAY
        / math.pi
        * SOLAR_CONSTANT
        * (1 + 0.033 * F.cos(angle))
        * exposure
    )
    return F.when(all_not_null(latitude, day), F.greatest(radiation, F.lit(0.0)))


def hargreaves_eto(tmean: Column, tmin: Column, tmax: Column, ra: Column) -> Column:
    """Estimate evapotranspiration from temperature and radiation (equation 52).

    `ra` is used in MJ/m²/day without conversion to equivalent evaporation, because the valid
    ranges and saved models assume that scale.
    """
    estimate = 0.0023 * (tmean + 17.8) * F.sqrt(_clamp_non_negative(tmax - tmin)) * ra
    return finite_or_null(_clamp_non_negative(estimate))


def saturation_vapour_pressure(temperature: Column) -> Column:
    """Compute saturation vapour pressure in kPa (equation 11)."""
    return 0.6108 * F.exp(F.try_divide(17.27 * temperature, temperature + 237.3))


def actual_vapour_pressure(temperature: Column, humidity: Column) -> Column:
    """Compute actual vapour pressure in kPa from temperature and relative humidity in percent."""
    return saturation_vapour_pressure(temperature) * humidity / 100


def raw_vapour_pressure_deficit(temperature: Column, humidity: Column) -> Column:
    """Compute saturation minus actual vapour pressure in kPa. Invalid input can make it negative or infinite."""
    return saturation_vapour_pressure(temperature) * (1 - humidity / 100)


def pressure_deficit(temperature: Column, humidity: Column) -> Column:
    """Compute the vapour pressure deficit in kPa, floored at 0, or null if it is not finite."""
    return finite_or_null(
        _clamp_non_negative(raw_vapour_pressure_deficit(temperature, humidity))
    )


def crop_coefficient(category: Column) -> Column:
    """Look up the crop coefficient for a category, or null if the category is unknown."""
    return map_lookup(
        category, {code: crop.kc for code, crop in CROP_CATEGORIES.items()}
    )


def crop_water_requirement(eto: Column, category: Column) -> Column:
    """Compute the crop water requirement in mm/day, clipped to the pump's capacity."""
    return clip(eto * crop_coefficient(category), VOLUME_RANGE)


def synthetic_soil_moisture(day: Column, eto: Column, mean_eto: Column) -> Column:
    """Simulate soil moisture in percent as an annual sine wave, reduced on days with high evapotranspiration."""
    return (
        40 - 1.5 * (eto - mean_eto) + 15 * F.sin(day_of_year_angle(day) - math.pi / 2)
    )


def _clamp_non_negative(value: Column) -> Column:
    return F.when(value <= 0, 0.0).otherwise(value)
