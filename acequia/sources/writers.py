"""Writers that overwrite a table, overwrite date partitions, or publish a new table version.

Output is written to a staging directory and renamed into place once complete, so a failed job leaves the
previous output intact. Only directories with this library's marker file are overwritten. Old data is not
deleted but moved to `_replaced` next to the output, where the storage retention policy can clean it up.
"""

import inspect
import uuid
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime
from functools import wraps
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from acequia.errors import OccupiedOutputError
from acequia.operators.frames import by_name
from acequia.sources import schemas, storage
from acequia.sources.readers import MULTI_LINE_MARKER, is_csv

OUTPUT_MARKER = "_ACEQUIA"
DATE_PARTITION_PREFIX = "obs_date="
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class WriteResult(NamedTuple):
    """The written table, read back from storage, and the metrics observed during the write."""

    table: DataFrame
    figures: dict[str, Any]


def write_table(
    df: DataFrame,
    path: str,
    columns: Sequence[str] | None = None,
    figures: Mapping[str, Column] | None = None,
) -> WriteResult:
    """Overwrite the output at `path`, as CSV if the path ends in .csv and as Parquet otherwise.

    `rows_written` and the aggregate metrics in `figures` are observed during the write, so reporting
    needs no extra scan. The metrics may reference columns that are not in `columns`.
    """
    return _write(
        df, path, _save_csv if is_csv(path) else _save_parquet, columns, figures
    )


def write_csv(df: DataFrame, path: str) -> WriteResult:
    """Overwrite the output at `path` with CSV files, each with a header, regardless of the path's extension."""
    return _write(df, path, _save_csv, None, None)


def write_json(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the output at `path` with UTF-8 JSON Lines and read the result back."""
    writer = df.write.options(
        **storage.SUCCESS_MARKER_OPTIONS, encoding="UTF-8", ignoreNullFields=False
    )
    replace_folder(df.sparkSession, path, writer.json)
    return df.sparkSession.read.schema(df.schema).json(path)


def replace_folder(
    spark: SparkSession, path: str, write_fn: Callable[[str], None]
) -> None:
    """Call `write_fn` on a staging directory, then swap that directory in for the output at `path`."""
    require_replaceable(spark, path)
    staging_path = _hidden_sibling_path(path, "_drafts")
    write_fn(staging_path)
    storage.write_text_file(spark, storage.join_path(staging_path, OUTPUT_MARKER))
    if storage.exists(spark, path):
        storage.move(spark, path, _hidden_sibling_path(path, "_replaced"))
    storage.move(spark, staging_path, path)


def overwrite_date_partitions(
    df: DataFrame, path: str, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Overwrite the `obs_date` partitions from `start` to `end` inclusive, leaving the others unchanged.

    The range defaults to that of the new rows, which must fall within it. Dates in range with no new rows are cleared.
    """
    spark = df.sparkSession
    require_replaceable(spark, path)
    staging_path = _hidden_sibling_path(path, "_drafts")
    backup_path = _hidden_sibling_path(path, "_replaced")
    df.hint("rebalance", "obs_date").write.parquet(staging_path, partitionBy="obs_date")
    storage.write_text_file(spark, storage.join_path(path, OUTPUT_MARKER))

    existing, staged = (
        storage.matching_names(spark, folder, f"{DATE_PARTITION_PREFIX}*")
        for folder in (path, staging_path)
    )
    bounds = [
        *staged,
        *(f"{DATE_PARTITION_PREFIX}{day}" for day in (start, end) if day),
    ]
    for partition in sorted({*existing, *staged}):
        if partition in existing and bounds and min(bounds) <= partition <= max(bounds):
            storage.move(
                spark,
                storage.join_path(path, partition),
                storage.join_path(backup_path, partition),
            )
        if partition in staged:
            storage.move(
                spark,
                storage.join_path(staging_path, partition),
                storage.join_path(path, partition),
            )
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def publish_version(
    df: DataFrame,
    path: str,
    columns: Sequence[str] | None = None,
    figures: Mapping[str, Column] | None = None,
) -> WriteResult:
    """Write the next version of a table. Readers see the previous version until the write completes."""
    next_version_path = storage.version_path(
        path, storage.get_latest_version(df.sparkSession, path) + 1
    )
    return write_table(df, next_version_path, columns, figures)


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise `OccupiedOutputError` if the path holds anything other than a previous output of this library."""
    if storage.exists(spark, storage.join_path(path, OUTPUT_MARKER)):
        return
    if storage.is_file(spark, path) or storage.matching_names(spark, path, "*"):
        raise OccupiedOutputError(
            f"{path} is not an earlier output and will not be replaced"
        )


def spares_inputs(job: Callable) -> Callable:
    """Decorate a job to reject an `output` that equals, is nested under, or would overwrite one of its input paths."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args: Any, **kwargs: Any) -> Any:
        bound_args = inspect.signature(job).bind(spark, *args, **kwargs).arguments
        output = bound_args.pop("output")
        will_overwrite = storage.exists(spark, storage.join_path(output, OUTPUT_MARKER))
        for source in (
            value for value in bound_args.values() if isinstance(value, str)
        ):
            if (
                storage.is_within(spark, output, source)
                or will_overwrite
                and storage.is_within(spark, source, output)
            ):
                raise OccupiedOutputError(
                    f"the output {output} overlaps the input {source}"
                )
        return job(spark, *args, **kwargs)

    return wrapper


def _hidden_sibling_path(path: str, hidden_dir: str) -> str:
    """Return a unique path in a hidden directory next to the output, which readers of the parent directory skip."""
    parent, separator, name = path.rstrip("/").rpartition("/")
    return f"{parent}{separator}{hidden_dir}/{name}/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def _write(
    df: DataFrame,
    path: str,
    save_fn: Callable[[DataFrame, str], DataFrame],
    columns: Sequence[str] | None,
    figures: Mapping[str, Column] | None,
) -> WriteResult:
    columns = [by_name(name) for name in columns or df.columns]
    # Spark does not prune columns below an observation, so project first unless custom metrics may need them.
    df = df if figures else df.select(*columns)
    metrics = {"rows_written": F.count(F.lit(1)), **(figures or {})}
    observation = Observation()
    observed_df = df.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    written_df = save_fn(observed_df.select(*columns), path)
    return WriteResult(written_df, Row(**observation.get).asDict(recursive=True))


def _save_parquet(rows: DataFrame, path: str) -> DataFrame:
    replace_folder(
        rows.sparkSession,
        path,
        rows.write.options(**storage.SUCCESS_MARKER_OPTIONS).parquet,
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _save_csv(rows: DataFrame, path: str) -> DataFrame:
    """Write CSV and read it back. If any string has a line break, add a marker so readers do not split the files."""
    spark = rows.sparkSession
    observation = Observation()
    concatenated_strings = F.concat_ws(
        "", *(by_name(name) for name, dtype in rows.dtypes if dtype == "string")
    )
    multi_line_count = F.count_if(concatenated_strings.rlike("[\r\n]")).alias("breaks")
    csv_df = rows.observe(observation, multi_line_count).withColumnsRenamed(
        schemas.CSV_HEADERS
    )

    def write_files(folder: str) -> None:
        csv_df.write.options(**storage.SUCCESS_MARKER_OPTIONS, **CSV_OPTIONS).csv(
            folder
        )
        if observation.get["breaks"]:
            storage.write_text_file(spark, storage.join_path(folder, MULTI_LINE_MARKER))

    replace_folder(spark, path, write_files)
    reader = spark.read.schema(csv_df.schema).options(**CSV_OPTIONS)
    return reader.csv(path, multiLine=observation.get["breaks"] > 0).toDF(*rows.columns)
