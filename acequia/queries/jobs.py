"""Helpers that run a job on the standard tables of a data directory and write to a new output directory."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from acequia.models.registry import Registry, read_models
from acequia.plans.result import JobResult
from acequia.sources.readers import get_table_path
from acequia.sources.storage import new_temp_path
from acequia.streaming.runner import Pace, StreamJob


def run(
    job: Callable[..., JobResult],
    spark: SparkSession,
    data_dir: str,
    options: dict | None = None,
    **tables: str
) -> DataFrame:
    """Run a batch job and return its output table. `tables` maps the job's input parameters to table names."""
    return job(
        spark, **_build_job_paths(job, spark, data_dir, tables), **(options or {})
    ).table


def drain(
    job: Callable[..., StreamJob], spark: SparkSession, data_dir: str, **tables: str
) -> StreamJob:
    """Run a streaming job until it has processed all available data in `tables`, then return it."""
    return job(
        spark, **_build_job_paths(job, spark, data_dir, tables), pace=Pace(drain=True)
    ).wait()


def get_model_registry(spark: SparkSession, data_dir: str) -> Registry:
    """Load the model registry from a data directory."""
    return read_models(spark, get_table_path(data_dir, "model_bundles"))


def _build_job_paths(
    job: Callable, spark: SparkSession, data_dir: str, tables: dict[str, str]
) -> dict[str, str]:
    input_paths = {
        parameter: get_table_path(data_dir, table_name)
        for parameter, table_name in tables.items()
    }
    return {**input_paths, "output": new_temp_path(spark, job.__name__)}
