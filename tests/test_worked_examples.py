"""Small test cases covering ties, nulls and boundary values, with hand-computed expected rows."""

import math
from datetime import date

import pytest

from acequia.domain import WEATHER_MEASURES
from acequia.queries import datasets, devices, scoring, sources, streams
from tests.tables import (
    at,
    make_model_bundle,
    make_leaf,
    make_message,
    split,
    collect_sorted_tuples,
    write_tables,
)

# For eto < 4, predicts off (log-odds -1) with volume 2. Otherwise predicts on (log-odds 1) with volume 20 before clipping.
MODEL = make_model_bundle(
    1,
    [split("eto", 1.5, make_leaf(-1), make_leaf(1))],
    [split("eto", 1.5, make_leaf(-3), split("f0", 3.5, make_leaf(15), make_leaf(15)))],
    scaler_means=[1.0] * 5,
    scaler_scales=[2.0] * 5,
    volume_base=5.0,
)


def assert_rows(df, columns, expected):
    assert collect_sorted_tuples(df, *columns.split()) == [
        pytest.approx(row) for row in expected
    ]


def make_field_day(row_id, need_score, site_id=1, categorie=2, **overrides):
    """Build a field-day row with all four measures interpolated by `need_score`, from lowest (0) to highest (1) water need."""
    measures = {
        "soil_moisture": 50 - 40 * need_score,
        "eto": 16 * need_score,
        "tmean": 32 * need_score,
        "vpd": 4 * need_score,
    }
    return {
        "row_id": row_id,
        "site_id": site_id,
        "categorie": categorie,
        **measures,
        **overrides,
    }


def make_record(row_id, eto, status, volume):
    defaults = {
        "site_id": 1,
        "vpd": 1.0,
        "soil_moisture": 30.0,
        "soil_temp": 20.0,
        "categorie": 1,
    }
    return {
        "row_id": row_id,
        "eto": eto,
        "pump_status": status,
        "irrigation_volume": volume,
        **defaults,
    }


def test_only_days_strictly_above_median_are_labelled_on(spark, tmp_path):
    need_scores = {1: 0, 2: 0.25, 3: 0.25, 4: 0.25, 5: 1}
    days = [make_field_day(*day) for day in need_scores.items()]
    days += [
        make_field_day(6, 0.5, categorie=1),
        make_field_day(7, 0.5, categorie=4),
        make_field_day(8, 1, vpd=math.nan),
    ]
    labels_df = datasets.irrigation_labels(
        spark, write_tables(tmp_path, field_days=days)
    )
    expected_off = [
        (row_id, need_score, 0, 0)
        for row_id, need_score in need_scores.items()
        if need_score < 1
    ]
    expected_on = [(5, 1, 1, 15), (6, 0.5, 1, 7.6), (7, 0.5, 1, None)]
    assert_rows(
        labels_df,
        "row_id need_score pump_status irrigation_volume",
        [*expected_off, *expected_on, (8, None, 0, 0)],
    )


def test_min_max_scaling_and_median_are_computed_per_site(spark, tmp_path):
    # The global median is 0.5. With per-site scaling, site 1 scores 0, 0.25, 0.5, 1 and site 2 scores 0, 1, 1.
    scores_by_site = {1: [0, 0.125, 0.25, 0.5], 2: [0.75, 1, 1], 3: [0.5, 0.5]}
    days = [
        make_field_day(10 * site_id + day, need_score, site_id)
        for site_id in scores_by_site
        for day, need_score in enumerate(scores_by_site[site_id])
    ]
    thresholds_df = datasets.site_label_thresholds(
        spark, write_tables(tmp_path, field_days=days)
    )
    expected = [
        (1, 4, 4, 0.375, 2, 0, 2),
        (2, 3, 3, 1, 0, 3, 3),
        (3, 2, 0, None, 0, 0, 0),
    ]
    assert_rows(
        thresholds_df,
        "site_id n_rows n_scored threshold n_on n_on_overall n_differing",
        expected,
    )


def test_only_inconsistent_status_volume_pairs_are_repaired(spark, tmp_path):
    cases = {
        (5.0, 0, 0.1): (0, "zeroed"),
        (5.0, 0, -1.0): (-1, "none"),
        (5.0, 1, 0.0): (4, "raised"),
        (1.0, 1, 0.0): (2, "raised"),
        (11.0, 1, 0.0): (8, "raised"),
        (math.nan, 1, 0.0): (None, "raised"),
        (5.0, 1, math.inf): (None, "none"),
        (5.0, 2, 0.0): (0, "none"),
        (5.0, None, 3.0): (3, "none"),
    }
    data_dir = write_tables(
        tmp_path,
        labelled_days=[make_record(row_id, *case) for row_id, case in enumerate(cases)],
    )
    expected = [(row_id, *repaired) for row_id, repaired in enumerate(cases.values())]
    assert_rows(
        datasets.label_coherence_repair(spark, data_dir),
        "row_id irrigation_volume correction",
        expected,
    )


@pytest.fixture(scope="module")
def judged_dir(spark, tmp_path_factory):
    """Evaluation data: two true positives (one at the threshold), a false positive, a false negative and incomplete rows."""
    cases = [
        (4.0, 1, 15.0),
        (9.0, 1, 12.0),
        (5.0, 0, 11.0),
        (3.9, 1, 2.0),
        (None, 1, 1.0),
        (1.0, 2, None),
    ]
    always_off_model = make_model_bundle(0, [make_leaf(-1)], [make_leaf(1)])
    records = [make_record(row_id, *case) for row_id, case in enumerate(cases)]
    return write_tables(
        tmp_path_factory.mktemp("judged"),
        labelled_days=records,
        model_bundles=[always_off_model, MODEL],
    )


def test_classifier_metrics_count_valid_rows_and_are_zero_without_predicted_positives(
    spark, judged_dir
):
    expected = [
        (0, 1, 0, 3, 0, 1 / 4, 0, 0, 0),
        (1, 0, 1, 1, 2, 2 / 4, 2 / 3, 2 / 3, 4 / 6),
    ]
    columns = "model_id tn fp fn tp accuracy precision_on recall_on f1"
    assert_rows(scoring.classifier_metrics(spark, judged_dir), columns, expected)


def test_volume_metrics_use_gated_and_clipped_predictions(spark, judged_dir):
    # The actual volumes have mean 10 and a total sum of squares of 94. The newer model's errors are 0, 3, 4 and -2.
    expected = [
        (0, 4, 1 - 494 / 94, 10, math.sqrt(494 / 4)),
        (1, 4, 1 - 29 / 94, 9 / 4, math.sqrt(29 / 4)),
    ]
    assert_rows(
        scoring.volume_metrics(spark, judged_dir),
        "model_id n_rows r2 mae rmse",
        expected,
    )


def test_boosting_curve_starts_from_base_score_and_does_not_clip(spark, judged_dir):
    half_correct_log_loss = (math.log(1 + math.exp(-1)) + math.log(1 + math.e)) / 2
    expected = [("status", 0, math.log(2)), ("status", 1, half_correct_log_loss)]
    expected += [
        ("volume", 0, math.sqrt((100 + 49 + 36 + 9) / 4)),
        ("volume", 1, math.sqrt((25 + 64 + 81 + 0) / 4)),
    ]
    assert_rows(
        scoring.boosting_curve(spark, judged_dir), "task n_trees loss", expected
    )


def test_leaf_rules_keep_tightest_bounds_in_physical_units(spark, judged_dir):
    expected = [("status", 1, None, 4, None, 2), ("status", 2, 4, None, None, 3)]
    expected += [
        ("volume", 1, None, 4, None, 2),
        ("volume", 3, 4, 8, None, 2),
        ("volume", 4, 8, None, None, 1),
    ]
    assert_rows(
        scoring.leaf_rules(spark, judged_dir),
        "task node_id eto_from eto_below vpd_from n_rows",
        expected,
    )


def test_pump_runs_span_commands_and_data_gaps_and_allow_zero_duration(spark, tmp_path):
    low_level = {"echo_us": 900}
    full_level = {"echo_us": 200}
    tick_specs = [
        (1, 0, low_level),
        (1, 0, low_level),
        (2, 1, {**full_level, "cmd1": 1}),
        (3, 1, low_level),
        (4, 600, {"echo_us": 0}),
        (5, 601, low_level),
    ]
    ticks = [
        make_message("tick_id", tick_id, minute, **payload)
        for tick_id, minute, payload in tick_specs
    ]
    runs_df = devices.pump_runs(spark, write_tables(tmp_path, level_ticks=ticks))
    expected = [
        ("m1", 1, 3, "timeout", 36_000),
        ("m1", 5, 1, None, None),
        ("m2", 2, 1, "refill", 0),
    ]
    assert_rows(
        runs_df, "pump start_tick_id n_ticks stop_reason duration_seconds", expected
    )


def test_asof_join_uses_latest_state_at_or_before_tick_time(spark, tmp_path):
    ticks = [
        make_message("tick_id", 1, 5, moisture_adc=0, probe_temp=18.0),
        make_message("tick_id", 2, 10, moisture_adc=None, probe_temp=-127.0),
        make_message("tick_id", 3, 10, moisture_adc=4095, probe_temp=None),
    ]
    event_specs = [(1, 10, "V3", 8), (2, 10, "V3", 3), (3, 10, "V3", None)]
    event_specs += [(4, 9, "v4", 50), (5, 6, "V7", 2), (6, 11, "V4", 9)]
    events = [
        make_message("event_id", event_id, minute, pin=pin, int_value=value)
        for event_id, minute, pin, value in event_specs
    ]
    bodies = {
        6: '{"main": {"temp": 21.5, "humidity": 40}}',
        7: '{"main": {"humidity": 45}}',
    }
    polls = [
        make_message(
            "poll_id", poll_id, poll_id, wifi_ok=True, http_status=200, body=body
        )
        for poll_id, body in bodies.items()
    ]
    data_dir = write_tables(
        tmp_path, sensor_ticks=ticks, control_events=events, weather_polls=polls
    )
    expected_state = (18, 2, None, False, 21.5, 45)
    assert_rows(
        devices.sensor_state_asof(spark, data_dir),
        "tick_id soil_moisture soil_temp categorie surface_m2 manual_on air_temp air_humidity",
        [
            (1, 100, 18, None, None, None, None, None),
            (2, 100, *expected_state),
            (3, 0, *expected_state),
        ],
    )


def test_refetch_ranges_extend_to_latest_date_across_all_sites(spark, tmp_path):
    day_specs = [
        (1, "2024-02-27", None),
        (1, "2024-02-28", "tmin"),
        (1, "2024-02-28", "tmax"),
        (1, "2024-03-01", "tmin"),
        (1, "2024-03-01", None),
        (2, "2024-03-03", "tmean"),
        (3, "2024-02-30", None),
    ]
    days = [
        {
            "row_id": row_id,
            "site_id": site_id,
            "obs_date": obs_date,
            **{name: 1.0 for name in WEATHER_MEASURES if name != missing_measure},
        }
        for row_id, (site_id, obs_date, missing_measure) in enumerate(day_specs)
    ]
    data_dir = write_tables(
        tmp_path, weather_days=days, sites=[{"site_id": 1, "latitude": 36.0}]
    )
    expected = [(1, "20240228", "20240229", 2, 36), (1, "20240302", "20240303", 2, 36)]
    expected += [(2, "20240303", "20240303", 1, None)]
    assert_rows(
        sources.weather_refetch_ranges(spark, data_dir),
        "site_id start_key end_key n_days latitude",
        expected,
    )


def test_water_usage_uses_last_surface_area_set_before_midnight(spark, tmp_path):
    dry_soil_model = make_model_bundle(
        1, [split("soil_moisture", 50, make_leaf(1), make_leaf(-1))], [make_leaf(6)]
    )
    tick_specs = [
        (1, 0, 4095),
        (1, 0, 4095),
        (2, 1439, 0),
        (3, 1440, 4095),
        (4, 1500, None),
        (5, -1, 4095),
    ]
    ticks = [
        make_message("tick_id", tick_id, minute, moisture_adc=adc, probe_temp=20.0)
        for tick_id, minute, adc in tick_specs
    ]
    event_specs = [(1, 1439, 99), (2, 1439, 10), (3, 1440, 0)]
    late_received_at = at(days=5)
    events = [
        make_message(
            "event_id",
            event_id,
            minute,
            pin="V4",
            int_value=surface_m2,
            received_at=late_received_at,
        )
        for event_id, minute, surface_m2 in event_specs
    ]
    data_dir = write_tables(
        tmp_path,
        sensor_ticks=ticks,
        control_events=events,
        model_bundles=[dry_soil_model],
    )
    usage_df = streams.water_usage_stream(spark, data_dir)
    assert collect_sorted_tuples(
        usage_df,
        "usage_date",
        "n_decisions",
        "n_on",
        "depth_mm",
        "surface_m2",
        "litres",
    ) == [
        (date(2025, 6, 22), 1, 1, 6, None, None),
        (date(2025, 6, 23), 2, 1, 3, 10, 30),
        (date(2025, 6, 24), 1, 1, 6, 0, None),
    ]
