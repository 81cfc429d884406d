"""Tests for reports, using inputs small enough to verify by hand."""

from datetime import date

import pytest

from acequia.queries import datasets, devices
from tests.tables import (
    at,
    make_model_bundle,
    make_leaf,
    make_message,
    split,
    collect_sorted_tuples,
    write_tables,
)

DRY, WET = 4000, 100


def make_tick(tick_id, minute, adc=DRY, probe_temp=20.0):
    return make_message(
        "tick_id", tick_id, minute, site_id=1, moisture_adc=adc, probe_temp=probe_temp
    )


def make_event(event_id, minute, pin, value):
    return make_message("event_id", event_id, minute, pin=pin, int_value=value)


def test_outage_cause_is_inferred_from_polls_during_outage(spark, tmp_path):
    ticks = [make_tick(minute, minute) for minute in (0, 30, 100, 100, 200, 300)]
    wifi_by_minute = {
        15: False,
        30: False,
        50: True,
        60: False,
        150: True,
        200: False,
        400: False,
    }
    polls = [
        make_message("poll_id", minute, minute, wifi_ok=ok)
        for minute, ok in wifi_by_minute.items()
    ]
    outages_df = devices.device_outages(
        spark, write_tables(tmp_path, sensor_ticks=ticks, weather_polls=polls * 2)
    )
    assert [
        row[1:]
        for row in collect_sorted_tuples(
            outages_df,
            "silent_from",
            "duration_seconds",
            "n_polls",
            "n_wifi_down",
            "cause",
        )
    ] == [
        (4200, 2, 1, "wifi_down"),
        (6000, 1, 0, "sensor_silent"),
        (6000, 0, 0, "no_contact"),
    ]


def test_manual_override_summary_counts_overruled_and_doubled_decisions(
    spark, tmp_path
):
    tables = {
        "model_bundles": [
            make_model_bundle(
                1,
                [split("soil_moisture", 50, make_leaf(1), make_leaf(-1))],
                [make_leaf(5)],
            )
        ],
        "control_events": [
            make_event(1, 15, "V3", 0),
            make_event(2, 20, "V7", 1),
            make_event(3, 40, "V7", 0),
        ],
        "sensor_ticks": [
            make_tick(1, 10, WET),
            make_tick(2, 20, WET),
            make_tick(2, 20, WET),
            make_tick(3, 30),
            make_tick(4, 40),
        ],
    }
    (summary,) = devices.manual_override_summary(
        spark, write_tables(tmp_path, **tables)
    ).collect()
    expected_counts = {
        "n_decisions": 4,
        "n_suspect": 1,
        "n_model_on": 2,
        "n_overruled": 1,
        "n_doubled": 1,
    }
    assert summary.asDict() == {
        "device_id": 1,
        **expected_counts,
        "overruled_share": 0.5,
    }


def test_assumed_weather_triggers_irrigation_on_zero_eto_day(spark, tmp_path):
    zero_eto_day = {
        "obs_date": str(at().date()),
        "tmean": 9.0,
        "tmin": 9.0,
        "tmax": 9.0,
        "humidite": 90.0,
    }
    tables = {
        "model_bundles": [
            make_model_bundle(
                1, [split("eto", 5, make_leaf(-1), make_leaf(1))], [make_leaf(6)]
            )
        ],
        "sites": [{"site_id": 1, "latitude": 40.0}],
        "weather_days": [{"row_id": 1, "site_id": 1, **zero_eto_day}],
        "control_events": [make_event(1, 15, "V3", 0)],
        # Only the second tick is comparable: the others lack a category, a valid temperature or weather data.
        "sensor_ticks": [
            make_tick(1, 10),
            make_tick(2, 20),
            make_tick(3, 30, probe_temp=-127.0),
            make_tick(4, 2000),
        ],
    }
    (impact,) = devices.assumed_weather_impact(
        spark, write_tables(tmp_path, **tables)
    ).collect()
    assert tuple(impact) == (1, 1, 1, 0, 6, 0)


def test_monthly_adequacy_is_weighted_by_day_not_by_record(spark, tmp_path):
    volumes_by_day = {
        (1, 1): [6.0, 6.0, 6.0],
        (1, 2): [0.0],
        (2, 1): [4.8],
        (3, 1): [7.0, 9.0],
        (3, 2): [None],
    }
    defaults = {"row_id": 0, "site_id": 1, "eto": 5.0, "categorie": 3, "pump_status": 1}
    records = [
        {**defaults, "obs_date": date(2020, *month_day), "irrigation_volume": volume}
        for month_day, volumes in volumes_by_day.items()
        for volume in volumes
    ]
    monthly_df = datasets.irrigation_adequacy_monthly(
        spark, write_tables(tmp_path, labelled_days=records)
    )
    assert [
        row[1:]
        for row in collect_sorted_tuples(
            monthly_df, "month_start", "n_days", "share_of_need", "verdict"
        )
    ] == [
        (2, 0.5, "short"),
        (1, pytest.approx(0.8), "adequate"),
        (1, pytest.approx(8 / 6), "excessive"),
    ]


def test_overflowing_vpd_is_clamped_to_upper_bound(spark, tmp_path):
    base_row = {"row_id": 1, "site_id": 1, "obs_date": date(2022, 1, 1), "categorie": 1}
    data_dir = write_tables(
        tmp_path,
        field_days=[{**base_row, "tmean": -240.0, "humidite": 50.0, "vpd": 1.0}],
    )
    assert collect_sorted_tuples(
        datasets.physical_repair(spark, data_dir), "vpd", "vpd_repaired"
    ) == [(5, True)]
