"""Reporting of obsolete keyed table directories for storage retention tooling."""

from pyspark.sql import SparkSession

from acequia.errors import MissingInputError
from acequia.operators.frames import create_literal_df
from acequia.plans.result import JobResult, finish_job
from acequia.sources.keyed import CommitLog


def list_superseded(spark: SparkSession, table: str) -> JobResult:
    """List the directories of a keyed table that were superseded by compaction and are safe to delete."""
    commit_log = CommitLog(spark, table)
    if commit_log.last_commit() < 0:
        raise MissingInputError(f"there is no keyed table at {table}")
    superseded_dirs = commit_log.superseded()
    return finish_job(
        "list_superseded",
        create_literal_df(spark, zip(superseded_dirs), "folder string"),
        folders=superseded_dirs,
    )
