"""Tests that imputed values are valid for their rows, follow their distributions, and preserve observed values."""

import math

import pytest
from pyspark.sql import functions as F
from acequia.queries import datasets
from acequia.queries.sql import load_statement

CATEGORIES = {
    1: (0.95, 120, {"olivier", "amandier", "figuier", "vigne"}),
    2: (1.10, 60, {"blé", "tomate", "pomme_de_terre", "oignon"}),
    3: (1.20, 80, {"maïs", "pastèque", "melon", "piment"}),
}
MOISTURE_BANDS = {
    "dry": (range(0, 3), 8, 15),
    "medium": (range(2, 7), 5, 10),
    "wet": (range(5, 15), 0, 5),
}
HISTORY_COLUMNS = (
    "days_since_irrigation",
    "last_irrigation_volume_mm",
    "irrigation_method",
)


@pytest.fixture
def blank_logs(spark):
    dtypes = {
        "crop_name": "string",
        "root_depth_cm": "int",
        **dict(zip(HISTORY_COLUMNS, ("int", "double", "string"))),
    }
    null_columns = {name: F.lit(None).cast(dtype) for name, dtype in dtypes.items()}
    observed_columns = {"categorie": F.lit(2), "soil_moisture": F.lit(30.0)}
    return (
        spark.range(20_000)
        .toDF("row_id")
        .withColumns({**observed_columns, **null_columns})
    )


def value_proportions(df, column):
    return {value: n / 20_000 for value, n in df.groupBy(column).count().collect()}


def test_regenerated_moisture_is_baseline_plus_gaussian_noise(spark, sample_dir):
    pdf = datasets.moisture_regenerate(spark, sample_dir).toPandas()
    assert len(pdf) >= 100
    assert abs(pdf.noise.mean()) < 25 / math.sqrt(len(pdf))
    assert abs(pdf.noise.std() - 5) < 20 / math.sqrt(len(pdf))
    assert pdf.soil_moisture.equals((pdf.baseline + pdf.noise).clip(10, 70))
