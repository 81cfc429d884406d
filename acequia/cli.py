"""Command-line interface: `python -m acequia <job> --option value ...`.

Each job's options are generated from its function signature, so the two stay in sync.
"""

import argparse
import dataclasses
import inspect
import json
import logging
import sys
import typing
from collections.abc import Callable, Sequence
from datetime import date
from typing import Any

from pyspark.sql import SparkSession

from acequia import queries
from acequia.errors import JobError, OccupiedOutputError
from acequia.plans import (
    chain,
    datasets,
    devices,
    landing,
    merging,
    retention,
    scoring,
    training,
    tuning,
)
from acequia.plans.result import JobResult, finish_job
from acequia.session import LOCAL_MODE_CONF, build_session
from acequia.sources.readers import get_table_path
from acequia.sources.schemas import TABLES
from acequia.sources.storage import is_within
from acequia.sources.writers import write_table
from acequia.streaming import (
    alerts,
    dashboard,
    live,
    readings,
    revisions,
    stations,
    tank,
)
from acequia.streaming.runner import StreamJob

MAX_DISPLAY_ROWS = 20


def run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> JobResult:
    """Run a named query on a directory of standard tables and optionally write the result."""
    queries_by_name = queries.by_name()
    if name not in queries_by_name:
        raise JobError(
            f"there is no query {name}; choose from {', '.join(sorted(queries_by_name))}"
        )
    if output and any(
        is_within(spark, output, get_table_path(data_dir, table)) for table in TABLES
    ):
        raise OccupiedOutputError(f"the output {output} overlaps a table of {data_dir}")
    result_df = queries_by_name[name](spark, data_dir)
    if output is None:
        return finish_job(name, result_df)
    write_result = write_table(result_df, output)
    return finish_job(name, write_result.table, **write_result.figures)


JOBS = (
    landing.unpack_weather,
    landing.unpack_stations,
    landing.collect_weather,
    landing.collect_weather_folder,
    landing.collect_stations,
    landing.collect_soil,
    landing.ingest_uploads,
    landing.audit_files,
    landing.upsert_weather_history,
    merging.merge_by_priority,
    merging.merge_harmonised,
    datasets.convert_records,
    datasets.repair_records,
    datasets.build_dataset,
    datasets.validate_dataset,
    datasets.export_dataset,
    training.clean_records,
    training.standardise_features,
    training.split_records,
    training.describe_training,
    training.train,
    training.bundle_models,
    training.check_export,
    training.backtest_classifier,
    training.backtest_regressor,
    tuning.tune_depth,
    scoring.score_table,
    scoring.try_scenarios,
    scoring.spot_check,
    scoring.export_models,
    chain.build_from_raw,
    chain.release_from_raw,
    devices.record_settings,
    devices.roll_up_days,
    devices.calibrate_sensors,
    live.run_live_loop,
    live.issue_commands,
    live.total_usage,
    live.decide_with_weather,
    revisions.log_revisions,
    tank.control_pumps,
    readings.convert_readings,
    readings.chart_hours,
    readings.track_sessions,
    dashboard.keep_dashboard,
    alerts.raise_alerts,
    stations.ingest_stations,
    retention.list_superseded,
    run_query,
)


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="acequia", description="Irrigation analytics on Spark."
    )
    parser.add_argument(
        "--single-machine",
        action="store_true",
        help="run here, with settings for small tables",
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job. Batch jobs print their first rows and report; streaming jobs block until termination."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    spark = (
        build_session("local[*]", LOCAL_MODE_CONF)
        if args.single_machine
        else build_session()
    )
    try:
        result = args.job(spark, **_build_job_kwargs(args.job, args))
    except JobError as error:
        print(f"acequia: {error}", file=sys.stderr)
        return 1
    if isinstance(result, StreamJob):
        result.wait()
    else:
        result.table.show(MAX_DISPLAY_ROWS, truncate=False)
        print(json.dumps(result.report, indent=2, default=str, ensure_ascii=False))
    return 0


def _get_job_parameters(target: Callable) -> list[inspect.Parameter]:
    return [
        parameter
        for parameter in inspect.signature(target).parameters.values()
        if parameter.name != "spark"
    ]


def _add_options(parser: argparse.ArgumentParser, target: Callable) -> None:
    """Add one CLI option per parameter, expanding dataclass parameters into one option per field."""
    for parameter in _get_job_parameters(target):
        flag = f"--{parameter.name.replace('_', '-')}"
        param_type = next(
            iter(typing.get_args(parameter.annotation)), parameter.annotation
        )
        if dataclasses.is_dataclass(param_type):
            _add_options(parser, param_type)
        elif param_type is bool:
            parser.add_argument(flag, action="store_true")
        elif parameter.default is parameter.empty:
            parser.add_argument(flag, type=param_type, required=True)
        else:
            convert = date.fromisoformat if param_type is date else param_type
            nargs = "+" if isinstance(parameter.default, tuple) else None
            parser.add_argument(
                flag,
                type=convert,
                nargs=nargs,
                default=parameter.default,
                help="default: %(default)s",
            )


def _build_job_kwargs(target: Callable, args: argparse.Namespace) -> dict[str, Any]:
    def resolve_value(parameter: inspect.Parameter) -> Any:
        param_type = parameter.annotation
        return (
            param_type(**_build_job_kwargs(param_type, args))
            if dataclasses.is_dataclass(param_type)
            else getattr(args, parameter.name)
        )

    return {
        parameter.name: resolve_value(parameter)
        for parameter in _get_job_parameters(target)
    }
