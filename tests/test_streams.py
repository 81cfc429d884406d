"""Streams reach the same result for any arrival order, batch boundaries and restarts."""

import inspect
import shutil
from itertools import takewhile
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from acequia.errors import OccupiedOutputError
from acequia.operators.messages import to_controller_readings, extract_setting_events
from acequia.operators.skew import MIN_SLICE_ROWS_SETTING
from acequia.queries.sql import load_statement
from acequia.sources import schemas
from acequia.sources.keyed import KeyedTable
from acequia.sources.readers import get_table_path
from acequia.streaming import (
    alerts,
    dashboard,
    history,
    live,
    readings,
    revisions,
    stations,
    tank,
)
from acequia.streaming.arrivals import start_with_batch_summary
from acequia.streaming.runner import Pace
from tests.comparison import assert_same_rows, run_sql
from tests.tables import (
    at,
    make_model_bundle,
    make_landed_file,
    make_leaf,
    make_message,
    settings,
    split,
    make_station_body,
    collect_sorted_tuples,
    write_rows,
    write_tables,
)

DRAIN_PACE = Pace(drain=True)
STREAM_TABLES = {
    "ticks": "sensor_ticks",
    "levels": "level_ticks",
    "events": "control_events",
    "polls": "weather_polls",
    "files": "landed_files",
}
STATIC_TABLES = {"models": "model_bundles", "sites": "sites", "weather": "weather_days"}
# Each job with its main table and the statement that this must end up equal to.
JOBS = {
    live.run_live_loop: ("decisions", "live_decisions_stream"),
    live.issue_commands: ("commands", "irrigation_commands_stream"),
    live.total_usage: ("usage", "water_usage_stream"),
    live.decide_with_weather: ("decisions", "weather_decisions_stream"),
    tank.control_pumps: ("pump_states", "tank_pump_control_stream"),
    readings.convert_readings: ("readings", "sensor_convert_stream"),
    readings.chart_hours: ("hours", "sensor_hourly_stream"),
    readings.track_sessions: ("sessions", "device_sessions_stream"),
    dashboard.keep_dashboard: ("dashboard", "dashboard_latest_stream"),
    alerts.raise_alerts: ("alerts", "alerts_stream"),
    stations.ingest_stations: ("station_days", "station_ingest_stream"),
}
CATEGORY_3_ONLY_MODEL = make_model_bundle(
    1, [split("categorie", 2.5, make_leaf(-1), make_leaf(1))], [make_leaf(5)]
)
parametrize_jobs = pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)


class StreamingJobHarness:
    """A job with inbox folders that a test delivers rows to."""

    def __init__(self, spark, job, folder, static_dir):
        parameters = inspect.signature(job).parameters
        self.inboxes = {
            name: folder / name for name in STREAM_TABLES if name in parameters
        }
        static = {
            name: get_table_path(static_dir, table)
            for name, table in STATIC_TABLES.items()
            if name in parameters
        }
        inputs = {
            **static,
            **{name: str(inbox) for name, inbox in self.inboxes.items()},
        }
        self.start = lambda pace=DRAIN_PACE: job(
            spark, **inputs, output=str(folder / "output"), pace=pace
        )
        for inbox in self.inboxes.values():
            inbox.mkdir()

    def deliver(self, **rows):
        for name, delivered in rows.items():
            inbox = self.inboxes[name]
            hidden = write_rows(inbox / ".arriving", STREAM_TABLES[name], delivered)
            Path(hidden).rename(inbox / f"{len(list(inbox.iterdir()))}.parquet")

    def run(self, **rows):
        self.deliver(**rows)
        return self.start().wait()


def read_main_table(started, job):
    return started.read(JOBS[job][0]).toArrow()


def assert_matches_expected(rows, job, data_dir):
    wanted = run_sql(load_statement(JOBS[job][1]), data_dir)
    assert_same_rows(rows.select(wanted.column_names), wanted)


def assert_final_table(started, job, data_dir):
    assert_matches_expected(read_main_table(started, job), job, data_dir)


def make_tick(tick_id, minute):
    return make_message("tick_id", tick_id, minute, moisture_adc=2000, probe_temp=20.0)


def test_a_late_category_revises_decisions_and_withdraws_a_command(spark, tmp_path):
    rig = StreamingJobHarness(
        spark,
        live.issue_commands,
        tmp_path,
        write_tables(tmp_path, model_bundles=[CATEGORY_3_ONLY_MODEL]),
    )
    cereals = make_message("event_id", 1, 15, pin="V3", int_value=7)
    first = rig.run(
        ticks=[make_tick(1, 10), make_tick(2, 20), make_tick(3, 3000)], events=[cereals]
    )
    assert collect_sorted_tuples(first.read("commands"), "message_id", "is_on") == [
        (2, True)
    ]

    revised = rig.run(events=[make_message("event_id", 2, 10, pin="V3", int_value=8)])
    assert collect_sorted_tuples(
        revised.read("decisions"), "tick_id", "predicted_volume"
    ) == [(1, 5), (2, 5), (3, 5)]
    assert collect_sorted_tuples(revised.read("commands"), "message_id", "is_on") == [
        (1, True)
    ]
    assert collect_sorted_tuples(revised.tables["decisions"].changes(1), "tick_id") == [
        (1,)
    ]


def test_the_lines_stand_as_their_last_command_left_them(spark, tmp_path):
    rig = StreamingJobHarness(
        spark,
        live.issue_commands,
        tmp_path,
        write_tables(tmp_path, model_bundles=[CATEGORY_3_ONLY_MODEL]),
    )
    events = [
        make_message("event_id", 1, 5, pin="V3", int_value=7),
        make_message("event_id", 2, 6, pin="V7", int_value=1),
    ]
    lines = rig.run(ticks=[make_tick(1, 10)], events=events).read("lines")
    assert collect_sorted_tuples(lines, "actuator", "is_on") == [
        ("manual", True),
        ("model", True),
    ]
    lines = rig.run(
        events=[make_message("event_id", 3, 8, pin="V3", int_value=0)]
    ).read("lines")
    assert collect_sorted_tuples(lines, "actuator", "is_on") == [
        ("manual", True),
        ("model", False),
    ]


def corrupt_oldest_partition(output, table):
    """Damage made up for the test: a batch that opens the table's oldest files fails."""
    files = list(output.glob(f"{table}/version=0/period=2025-06-23/*.parquet"))
    assert files
    for file in files:
        file.write_bytes(b"not parquet")


def test_commands_go_on_without_reading_earlier_days(spark, tmp_path):
    rig = StreamingJobHarness(
        spark,
        live.issue_commands,
        tmp_path,
        write_tables(tmp_path, model_bundles=[CATEGORY_3_ONLY_MODEL]),
    )
    rig.run(
        ticks=[make_tick(1, 10)],
        events=[make_message("event_id", 1, 5, pin="V3", int_value=7)],
    )
    for table in ("decisions", "commands"):
        corrupt_oldest_partition(tmp_path / "output", table)
    later = rig.run(
        ticks=[make_tick(2, 5000), make_tick(3, 5020)],
        events=[make_message("event_id", 2, 5010, pin="V3", int_value=0)],
    )
    assert collect_sorted_tuples(
        later.tables["commands"].changes(1), "message_id", "is_on"
    ) == [(3, False)]


def test_pumps_go_on_without_reading_earlier_days(spark, tmp_path):
    rig = StreamingJobHarness(spark, tank.control_pumps, tmp_path, "")
    rig.run(levels=[make_message("tick_id", 1, 0, echo_us=900)])
    corrupt_oldest_partition(tmp_path / "output", "pump_states")
    later = rig.run(levels=[make_message("tick_id", 2, 9000, echo_us=200, cmd1=1)])
    assert collect_sorted_tuples(
        later.tables["pump_states"].changes(1), "tick_id", "m1_on"
    ) == [(2, True)]


def test_a_late_level_tick_revises_commanded_ticks_days_later(spark, tmp_path):
    rig = StreamingJobHarness(spark, tank.control_pumps, tmp_path, "")
    rig.run(levels=[make_message("tick_id", 1, 0, echo_us=900)])
    commanded = rig.run(levels=[make_message("tick_id", 3, 9000, echo_us=200, cmd1=1)])
    assert collect_sorted_tuples(commanded.read("pump_states"), "tick_id", "m1_on") == [
        (1, True),
        (3, True),
    ]
    revised = rig.run(levels=[make_message("tick_id", 2, 10, echo_us=200)])
    assert collect_sorted_tuples(revised.read("pump_states"), "tick_id", "m1_on") == [
        (1, True),
        (2, False),
        (3, False),
    ]


def test_a_late_tick_unites_two_sessions(spark, tmp_path):
    rig = StreamingJobHarness(spark, readings.track_sessions, tmp_path, "")
    assert collect_sorted_tuples(
        rig.run(ticks=[make_tick(1, 0), make_tick(3, 60)]).read("sessions"), "n_ticks"
    ) == [(1,), (1,)]
    assert collect_sorted_tuples(
        rig.run(ticks=[make_tick(2, 30), make_tick(1, 0)]).read("sessions"), "n_ticks"
    ) == [(3,)]


def test_failed_responses_and_undated_records_are_quarantined(spark, tmp_path):
    rig = StreamingJobHarness(
        spark, stations.ingest_stations, tmp_path, write_tables(tmp_path, sites=[])
    )
    records = make_station_body({"Date": "2025-06-01"}, {"Date": "2025-06-31"})
    finished = rig.run(
        files=[
            make_landed_file(1, "station", records),
            make_landed_file(2, "station", "busy", status=503),
        ]
    )
    assert finished.read("station_days").count() == 1
    assert collect_sorted_tuples(
        finished.read("rejected_files"), "file_id", "verdict", "body"
    ) == [(2, "http_error", "busy")]
    assert collect_sorted_tuples(
        finished.read("undated_records"), "file_id", "record_index"
    ) == [(1, 1)]


def count_rows_read(spark, work):
    """How many rows the tasks of some work take from files and caches."""
    context = spark.sparkContext._jsc.sc()

    def by_stage():
        context.listenerBus().waitUntilEmpty()
        quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages = (
            context.statusStore()
            .stageList(None, False, False, quantiles, None)
            .iterator()
        )
        while stages.hasNext():
            yield stages.next()

    last = next((stage.stageId() for stage in by_stage()), -1)
    work()
    return sum(
        stage.inputRecords()
        for stage in takewhile(lambda stage: stage.stageId() > last, by_stage())
    )


@pytest.mark.parametrize(
    "job",
    [live.run_live_loop, tank.control_pumps, readings.chart_hours],
    ids=lambda job: job.__name__,
)
def test_a_two_day_late_tick_reads_no_more_when_other_devices_have_more_history(
    spark, tmp_path, job
):
    def sent(device, minute):
        return {
            **make_tick(device * 10_000 + minute, minute),
            "device_id": device,
            "echo_us": 900,
        }

    def cost(minutes_apart):
        (folder := tmp_path / str(minutes_apart)).mkdir()
        rig = StreamingJobHarness(
            spark,
            job,
            folder,
            write_tables(folder, model_bundles=[CATEGORY_3_ONLY_MODEL]),
        )
        inbox = next(iter(rig.inboxes))
        others = [
            sent(device, minute)
            for device in range(2, 30)
            for minute in range(0, 4000, minutes_apart)
        ]
        rig.run(
            **{inbox: [*others, *(sent(1, minute) for minute in range(0, 4000, 10))]}
        )
        return count_rows_read(
            spark, lambda: rig.run(**{inbox: [sent(1, 1125), sent(1, 4005)]})
        )

    assert 0 < cost(minutes_apart=1) <= 1.1 * cost(minutes_apart=10)


def test_tables_are_kept_by_one_job_and_checkpoint_only(spark, tmp_path):
    static = write_tables(tmp_path, model_bundles=[CATEGORY_3_ONLY_MODEL])
    rig = StreamingJobHarness(spark, live.issue_commands, tmp_path, static)
    rig.run(ticks=[make_tick(1, 10)])
    inputs = *map(str, rig.inboxes.values()), get_table_path(static, "model_bundles")
    with pytest.raises(OccupiedOutputError, match="kept by issue_commands"):
        live.total_usage(spark, *inputs, f"{tmp_path}/output")
    shutil.rmtree(tmp_path / "output" / "_checkpoints")
    with pytest.raises(OccupiedOutputError, match="not by the checkpoint"):
        rig.run(ticks=[make_tick(2, 20)])


@pytest.mark.parametrize(
    "batches",
    [[[0, 1, 2, 3, 4]], [[0], [1], [2], [3], [4], [4]]],
    ids=["at once", "one by one"],
)
def test_revisions_record_each_day_whose_end_changes_a_decision(
    spark, tmp_path, batches
):
    def on_day(day, row):
        return {**row, "received_at": at(days=day, hours=23)}

    def crop(event_id, minute, code):
        return make_message("event_id", event_id, minute, pin="V3", int_value=code)

    deliveries = [
        {"ticks": [on_day(0, make_tick(1, 10))], "events": [on_day(0, crop(1, 30, 4))]},
        {"ticks": [on_day(1, make_tick(2, 20))], "events": [on_day(1, crop(2, 5, 7))]},
        # The third day changes the crop and changes it back, which is no revision.
        {"ticks": [], "events": [on_day(2, crop(3, 6, 0))]},
        {"ticks": [], "events": [on_day(2, crop(4, 6, 8))]},
        {"ticks": [on_day(4, make_tick(3, 40))], "events": [on_day(4, crop(5, 20, 0))]},
    ]
    rig = StreamingJobHarness(
        spark,
        revisions.log_revisions,
        tmp_path,
        write_tables(tmp_path, model_bundles=[CATEGORY_3_ONLY_MODEL]),
    )
    for batch in batches:
        job = rig.run(
            **{
                name: [row for part in batch for row in deliveries[part][name]]
                for name in rig.inboxes
            }
        )
    logged = job.read("revisions").selectExpr("*", "day(published_on) AS day")
    assert collect_sorted_tuples(
        logged, "tick_id", "revision", "day", "categorie", "predicted_volume"
    ) == [
        (1, 0, 23, 0, 0),
        (1, 1, 24, 3, 5),
        (2, 0, 24, 3, 5),
        (2, 1, 27, 1, 0),
        (3, 0, 27, 2, 0),
    ]


def with_received_at(day, row):
    return {**row, "received_at": at(days=day, hours=23)}


def test_a_late_tick_is_logged_without_reading_the_log(spark, tmp_path):
    rig = StreamingJobHarness(
        spark,
        revisions.log_revisions,
        tmp_path,
        write_tables(tmp_path, model_bundles=[CATEGORY_3_ONLY_MODEL]),
    )
    rig.run(
        ticks=[make_tick(1, 20)],
        events=[make_message("event_id", 1, 5, pin="V3", int_value=7)],
    )
    corrupt_oldest_partition(tmp_path / "output", "revisions")
    later = rig.run(ticks=[with_received_at(1, make_tick(2, 10))])
    assert collect_sorted_tuples(
        later.tables["revisions"].changes(1), "tick_id", "revision", "categorie"
    ) == [(2, 0, 3)]


@pytest.mark.parametrize(
    "n_named", [0, history.MAX_NAMED_DEVICES], ids=["joined", "named"]
)
def test_revisions_count_on_across_batches_and_copies(
    spark, tmp_path, sliced, monkeypatch, n_named
):
    def crop(event_id, day, code):
        return with_received_at(
            day, make_message("event_id", event_id, event_id, pin="V3", int_value=code)
        )

    monkeypatch.setattr(history, "MAX_NAMED_DEVICES", n_named)
    rig = StreamingJobHarness(
        spark,
        revisions.log_revisions,
        tmp_path,
        write_tables(tmp_path, model_bundles=[CATEGORY_3_ONLY_MODEL]),
    )
    # The second tick comes from a clock that is days ahead.
    ticks = [
        with_received_at(0, make_tick(1, 10)),
        with_received_at(0, make_tick(2, 9000)),
    ]
    rig.run(ticks=ticks * 3)
    rig.run(ticks=ticks, events=[crop(1, 0, 7), crop(2, 1, 0)])
    rig.run(
        events=[
            with_received_at(1, make_message("event_id", 9, 1, pin="V7", int_value=1))
        ]
    )
    job = rig.run(events=[crop(3, 1, 8), crop(4, 2, 4), crop(5, 3, 5), crop(6, 4, 0)])
    logged = job.read("revisions").selectExpr("*", "day(published_on) AS day")
    expected = [
        (tick_id, *row)
        for tick_id in (1, 2)
        for row in [(0, 23, 3), (1, 25, 2), (2, 27, 1)]
    ]
    assert (
        collect_sorted_tuples(logged, "tick_id", "revision", "day", "categorie")
        == expected
    )


def make_decision_harness(spark, job, folder):
    return StreamingJobHarness(
        spark,
        job,
        folder,
        write_tables(
            folder, model_bundles=[CATEGORY_3_ONLY_MODEL], sites=[], weather_days=[]
        ),
    )


@pytest.mark.parametrize(
    "job",
    [revisions.log_revisions, live.decide_with_weather],
    ids=lambda job: job.__name__,
)
@pytest.mark.parametrize(
    ("slice_rows", "scans"), [("50000", 2), ("500", 3)], ids=["ordinary", "oversized"]
)
def test_a_batch_is_scanned_once_for_planning_and_then_only_to_decide(
    spark, tmp_path, job, slice_rows, scans
):
    rig = make_decision_harness(spark, job, tmp_path)
    for first in (0, 5000):
        ticks = [make_tick(minute, minute) for minute in range(first, first + 3000)]
        rig.deliver(
            ticks=ticks,
            events=[make_message("event_id", first, first, pin="V3", int_value=7)],
        )
        with settings(spark, {MIN_SLICE_ROWS_SETTING: slice_rows}):
            assert count_rows_read(spark, rig.run) / len(ticks) == pytest.approx(
                scans, abs=0.1
            )


def test_the_live_loop_reads_its_first_decisions_once_for_each_table_they_feed(
    spark, tmp_path
):
    rig = make_decision_harness(spark, live.run_live_loop, tmp_path)
    ticks = [make_tick(minute, minute) for minute in range(3000)]
    rig.deliver(
        ticks=ticks, events=[make_message("event_id", 1, 0, pin="V3", int_value=7)]
    )
    readers = [
        "outline",
        "decisions",
        "dashboard",
        "alerts",
        "commands",
        "lines",
        "usage",
    ]
    assert count_rows_read(spark, rig.run) / len(ticks) == pytest.approx(
        len(readers), abs=0.1
    )


def make_edge_case_batches():
    """Messages made up for the test: none at all, then copies and gaps, then a late crop setting."""
    gaps = [
        {**make_tick(2, 20), "moisture_adc": None},
        {**make_tick(3, 30), "probe_temp": float("nan")},
        make_tick(None, 40),
    ]
    unusable = [
        make_message("event_id", 1, 1, pin=None, int_value=7),
        make_message("event_id", 2, 6, pin="V3", int_value=None),
    ]
    cereals = make_message("event_id", 3, 5, pin="V3", int_value=7)
    return [
        {"ticks": [], "events": []},
        {"ticks": [make_tick(1, 10), *gaps] * 2, "events": unusable},
        {"ticks": [], "events": [with_received_at(1, cereals)] * 2},
    ]


def test_revisions_pass_over_empty_files_gaps_and_copies(spark, tmp_path):
    rig = make_decision_harness(spark, revisions.log_revisions, tmp_path)
    for delivery in make_edge_case_batches():
        job = rig.run(**delivery)
    assert collect_sorted_tuples(
        job.read("revisions"), "tick_id", "revision", "categorie"
    ) == [(1, 0, 0), (1, 1, 3)]
    assert collect_sorted_tuples(job.read("crop_settings"), "event_id") == [(3,)]


def test_weather_decisions_pass_over_empty_files_and_copies_but_keep_gaps(
    spark, tmp_path
):
    rig = make_decision_harness(spark, live.decide_with_weather, tmp_path)
    for delivery in make_edge_case_batches():
        job = rig.run(**delivery)
    outcomes = collect_sorted_tuples(
        job.read("decisions"), "tick_id", "categorie", "outcome"
    )
    assert outcomes == [
        (1, 3, "no_weather"),
        (2, 3, "sensor_fault"),
        (3, 3, "sensor_fault"),
    ]
    assert (
        collect_sorted_tuples(job.read("settings"), "event_id")
        == collect_sorted_tuples(job.read("standing_settings"), "event_id")
        == [(3,)]
    )


def test_an_outline_is_kept_out_of_memory_and_released_even_if_its_batch_fails(
    spark, tmp_path, monkeypatch
):
    def kept():
        return {
            key: rdd.getStorageLevel().useMemory()
            for key, rdd in spark._jsc.getPersistentRDDs().items()
        }

    def failing(table, commit, versions):
        during.update(kept())
        raise OSError("an outage made up for the test")

    before, during = kept(), {}
    monkeypatch.setattr(KeyedTable, "_write", failing)
    with pytest.raises(StreamingQueryException):
        make_decision_harness(spark, revisions.log_revisions, tmp_path).run(
            ticks=[make_tick(1, 10)]
        )
    assert {in_memory for key, in_memory in during.items() if key not in before} == {
        False
    }
    assert kept().keys() <= before.keys()
    assert (
        spark.conf.get(
            "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", None
        )
        is None
    )


def test_an_outline_is_small_and_still_shows_a_flood_of_one_tick(spark, tmp_path):
    found = {}

    def note(commit, arrivals):
        found["outline"] = tuple(
            arrivals.earliest.selectExpr(
                "count(*)", "unix_seconds(min(event_time))"
            ).first()
        )
        found["settings"] = collect_sorted_tuples(arrivals.settings, "event_id")
        found["cuts"] = arrivals.series(arrivals.settings).cuts

    def job(spark, ticks, events, output, pace):
        streams = [
            to_controller_readings(pace.read(spark, ticks, schemas.SENSOR_TICKS)),
            extract_setting_events(pace.read(spark, events, schemas.CONTROL_EVENTS)),
        ]
        return start_with_batch_summary("note", streams, note, {}, output, pace)

    events = [
        make_message("event_id", event_id, 30, pin="V3", int_value=7)
        for event_id in (None, 1, 1, 2)
    ]
    with settings(spark, {MIN_SLICE_ROWS_SETTING: "1000"}):
        StreamingJobHarness(spark, job, tmp_path, "").run(
            ticks=[make_tick(1, 10), *[make_tick(2, 20)] * 10_000], events=events
        )
    assert found["outline"] == (pytest.approx(200, abs=70), at(minutes=10).timestamp())
    assert found["settings"] == [(None,), (1,), (2,)]
    assert len(found["cuts"]) > len(set(found["cuts"]))


def test_many_late_devices_are_reached_exactly_with_a_short_filter(spark, monkeypatch):
    monkeypatch.setattr(history, "MAX_NAMED_DEVICES", 40)
    late = spark.range(48).selectExpr(
        "id AS device_id", "timestamp_seconds(3600 * id) AS event_time"
    )
    stored = spark.range(2500).selectExpr(
        "id % 50 AS device_id", "timestamp_seconds(3600 * (id DIV 50)) AS event_time"
    )
    reached = history.Reach(1, late).within(stored)
    hours = reached.selectExpr("device_id", "unix_seconds(event_time) DIV 3600 AS hour")
    assert collect_sorted_tuples(hours, "device_id", "hour") == [
        (device, hour) for device in range(48) for hour in range(device, 50)
    ]
    assert (
        reached._jdf.queryExecution().analyzed().toString().count("timestamp_micros(")
        == 3
    )
