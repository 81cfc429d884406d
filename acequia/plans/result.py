"""The batch job result type and reporting helpers."""

import json
from collections.abc import Mapping
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame

from acequia.session import log


class JobResult(NamedTuple):
    """A job's main output table and its run metrics."""

    table: DataFrame
    report: dict[str, Any]


def finish_job(job: str, table: DataFrame, **report: Any) -> JobResult:
    """Log a job's report as one line of JSON, and return it with the table."""
    log.info("%s: %s", job, json.dumps(report, default=str, ensure_ascii=False))
    return JobResult(table, report)


def compute_metrics(df: DataFrame, metrics: Mapping[str, Column]) -> dict[str, Any]:
    """Compute named aggregates over the whole DataFrame in a single pass."""
    return (
        df.agg(*(expr.alias(name) for name, expr in metrics.items())).first().asDict()
    )


def collect_as_dicts(summary_df: DataFrame) -> list[dict[str, Any]]:
    """Collect a summary to the driver as dicts for a report. Its row count must not grow with the data."""
    return [row.asDict() for row in summary_df.collect()]
