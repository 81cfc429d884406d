"""Streaming jobs that make irrigation decisions and optionally maintain downstream tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import SparkSession

from acequia.models.registry import read_models
from acequia.operators.messages import extract_setting_events
from acequia.session import run_concurrently
from acequia.sources import schemas
from acequia.streaming.alerts import raise_alerts
from acequia.streaming.arrivals import MicroBatch, start_with_batch_summary
from acequia.streaming.commands import CommandLog
from acequia.streaming.dashboard import keep_dashboard
from acequia.streaming.decisions import (
    DecisionLog,
    DevicePolicy,
    DecisionPolicy,
    WeatherPolicy,
)
from acequia.streaming.runner import Pace, StreamJob
from acequia.streaming.usage import UsageLog

# Logs derived from the decision log and updated after it in every batch.
DownstreamLogType = type[CommandLog] | type[UsageLog]


def run_live_loop(
    spark: SparkSession,
    ticks: str,
    events: str,
    polls: str,
    models: str,
    output: str,
    pace: Pace = Pace(),
) -> StreamJob:
    """Run the control loop for all devices, maintaining `decisions`, `commands`, `usage`, `dashboard` and `alerts`."""
    policy = DevicePolicy(read_models(spark, models))
    job_starters = (
        lambda: _decide(
            spark,
            "run_live_loop",
            ticks,
            events,
            policy,
            [CommandLog, UsageLog],
            output,
            pace,
        ),
        lambda: keep_dashboard(spark, ticks, polls, output, pace),
        lambda: raise_alerts(spark, ticks, polls, output, pace=pace),
    )
    combined_job = StreamJob([], {})
    try:
        for start_job in job_starters:
            job = start_job()
            combined_job = StreamJob(
                [*combined_job.queries, *job.queries],
                {**combined_job.tables, **job.tables},
            )
    except Exception:
        combined_job.stop()
        raise
    return combined_job


def issue_commands(
    spark: SparkSession,
    ticks: str,
    events: str,
    models: str,
    output: str,
    pace: Pace = Pace(),
) -> StreamJob:
    """Maintain the `commands` and `lines` tables: the state changes and current state of each device's two lines."""
    policy = DevicePolicy(read_models(spark, models))
    return _decide(
        spark, "issue_commands", ticks, events, policy, [CommandLog], output, pace
    )


def total_usage(
    spark: SparkSession,
    ticks: str,
    events: str,
    models: str,
    output: str,
    pace: Pace = Pace(),
) -> StreamJob:
    """Maintain the `usage` table: decision counts, water depth and litres per device and day."""
    policy = DevicePolicy(read_models(spark, models))
    return _decide(
        spark, "total_usage", ticks, events, policy, [UsageLog], output, pace
    )


def decide_with_weather(
    spark: SparkSession,
    ticks: str,
    events: str,
    weather: str,
    sites: str,
    models: str,
    output: str,
    pace: Pace = Pace(),
) -> StreamJob:
    """Maintain the `decisions` table using observed weather and each site's deployed model."""
    policy = WeatherPolicy(read_models(spark, models), weather, sites)
    return _decide(
        spark, "decide_with_weather", ticks, events, policy, [], output, pace
    )


def _decide(
    spark: SparkSession,
    job_name: str,
    ticks: str,
    events: str,
    policy: DecisionPolicy,
    downstream_types: Sequence[DownstreamLogType],
    output: str,
    pace: Pace,
) -> StreamJob:
    decision_log = DecisionLog(spark, output, policy)
    downstream_logs = [log_type(spark, output) for log_type in downstream_types]

    def process_batch(commit: int, batch: MicroBatch) -> None:
        decision_log.apply(commit, batch)
        run_concurrently(
            spark,
            *(
                partial(log.follow, decision_log, commit, batch)
                for log in downstream_logs
            )
        )

    streams = [
        policy.readings(pace.read(spark, ticks, schemas.SENSOR_TICKS)),
        extract_setting_events(pace.read(spark, events, schemas.CONTROL_EVENTS)),
    ]
    tables = {
        name: table
        for log in (decision_log, *downstream_logs)
        for name, table in log.tables.items()
    }
    return start_with_batch_summary(
        job_name, streams, process_batch, tables, output, pace
    )
