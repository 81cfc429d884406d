"""Domain definitions shared by all jobs: measures, their valid ranges, features and crop categories."""

from typing import NamedTuple


class Range(NamedTuple):
    """Inclusive range of valid values for a column."""

    low: float
    high: float


class CropCategory(NamedTuple):
    """A group of crops with similar water requirements."""

    name: str
    kc: float
    root_depth_cm: int
    share_pct: int
    crops: tuple[str, ...]


# Valid ranges of the daily measures, in dataset order.
MEASURE_RANGES = {
    "tmean": Range(5.0, 45.0),  # °C
    "tmin": Range(0.0, 40.0),  # °C
    "tmax": Range(10.0, 50.0),  # °C
    "humidite": Range(20.0, 95.0),  # relative air humidity, %
    "ra": Range(10.0, 45.0),  # extraterrestrial radiation, MJ/m²/day
    "eto": Range(0.5, 12.0),  # evapotranspiration, mm/day
    "vpd": Range(0.1, 5.0),  # vapour pressure deficit, kPa
    "soil_temp": Range(5.0, 40.0),  # °C
    "soil_moisture": Range(10.0, 70.0),  # %
}
INPUT_RANGES = {**MEASURE_RANGES, "categorie": Range(1, 3)}
VOLUME_RANGE = Range(0.0, 15.0)  # mm/day

# Crop categories by code: display name, crop coefficient, typical root depth, percentage of rows
# when categories are assigned by quota, and typical crops.
CROP_CATEGORIES = {
    1: CropCategory(
        "Légumes", 0.95, 120, 30, ("olivier", "amandier", "figuier", "vigne")
    ),
    2: CropCategory(
        "Arbres fruitiers", 1.10, 60, 50, ("blé", "tomate", "pomme_de_terre", "oignon")
    ),
    3: CropCategory("Céréales", 1.20, 80, 20, ("maïs", "pastèque", "melon", "piment")),
}
UNKNOWN_CATEGORY = 0
UNKNOWN_CATEGORY_NAME = "Inconnu"

SITE_DAY = ("site_id", "obs_date")
MEASURES = tuple(MEASURE_RANGES)
INPUTS = tuple(INPUT_RANGES)
WEATHER_MEASURES = ("tmean", "tmin", "tmax", "humidite", "soil_temp", "soil_moisture")
FEATURES = ("eto", "vpd", "soil_moisture", "soil_temp", "categorie")
LABELS = ("pump_status", "irrigation_volume")

DEFAULT_SEED = 42
