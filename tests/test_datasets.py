"""Tests for merging and building datasets: optional inputs, failures, reports and output invariants."""

import csv

import pandas as pd
import pytest
from acequia.errors import MissingInputError
from acequia.plans import merging
from acequia.queries.sql import load_statement
from acequia.sources.readers import table
from acequia.sources.writers import write_table
from tests.tables import settings, collect_sorted_tuples

DATASET_HEADER = "site_id,date,tmean,tmin,tmax,humidite,Ra,ETo,VPD,soil_temp,soil_moisture,categorie,pump_status,irrigation_volume"


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "out")


def test_merge_requires_weather_source(spark, tmp_path, output):
    with pytest.raises(MissingInputError):
        merging.merge_by_priority(spark, str(tmp_path / "absent"), output)


def test_csv_merge_preserves_all_columns_and_reports_missing_sources(
    spark, tmp_path, output, caplog
):
    (tmp_path / "weather.csv").write_text(
        "date,tmean,origin\n2024-03-01,20,\n2024-03-02,21,sky\n"
    )
    (tmp_path / "soil.csv").write_text(
        "date,Kc,origin,depth (cm.)\n2024-03-01,1.1,log,30\n2024-03-02,,log,\n"
    )
    weather_path, soil_path, stations_path = (
        f"{tmp_path}/{name}.csv" for name in ("weather", "soil", "staitons")
    )
    result = merging.merge_by_priority(
        spark, weather_path, output, soil_path, stations_path
    )
    rows = collect_sorted_tuples(result.table, "tmean", "kc", "origin", "`depth (cm.)`")
    assert rows == [(20, 1.1, "log", "30"), (21, None, "sky", None)]
    assert result.report["undeclared_columns"] == {
        "weather": ["origin"],
        "soil": ["origin", "depth (cm.)"],
    }
    assert (
        result.report["absent_sources"] == {"station": stations_path}
        and stations_path in caplog.text
    )
