"""Tests for ingesting landed files: validation results, quarantine, date ranges and weather history."""

import time
from datetime import date

import pytest
from acequia.queries import landing as queries
from acequia.sources.folders import read_response_folder
from tests.tables import make_landed_file, collect_sorted_tuples

HEADER = "date,ETo,VPD,soil_moisture,soil_temp,categorie,pump_status,irrigation_volume"


def read_quarantine(spark, output_path):
    return spark.read.parquet(f"{output_path}_quarantine")


def test_finds_empty_responses_without_collecting_file_listing(
    spark, tmp_path, monkeypatch
):
    bodies = {
        "top.json": "",
        "1/full.json": "{}",
        "1/a+b %20.json": "",
        "2/june/deep.json": "",
        "2/notes.txt": "",
    }
    for name, body in bodies.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(body)
    monkeypatch.setattr(
        type(spark.range(0)),
        "inputFiles",
        lambda _: pytest.fail("the listing was fetched"),
    )

    files_df = read_response_folder(spark, str(tmp_path), "weather")
    assert "LocalRelation" not in files_df._jdf.queryExecution().analyzed().toString()
    assert collect_sorted_tuples(files_df, "site_id", "file_name", "body") == [
        (0, "top.json", None),
        (1, "a+b %20.json", None),
        (1, "full.json", "{}"),
        (2, "deep.json", None),
    ]
