"""Validation of landed files across all supported formats."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acequia.sources.landing import VERDICT_OK, VERDICT_COLUMNS
from acequia.sources.station_responses import station_format
from acequia.sources.uploads import upload_format
from acequia.sources.weather_responses import weather_format


def audit_files(files: DataFrame) -> DataFrame:
    """Return each file with its validation verdict and row count (`n_rows`), in a single pass over the bodies."""
    defaults = {
        "verdict": F.lit("unknown_kind"),
        "detail": F.lit(None).cast("string"),
        "n_rows": F.lit(0),
    }
    audited = files.withColumns(defaults)
    for file_format in (weather_format(), station_format(), upload_format()):
        is_kind = F.col("kind") == file_format.kind
        for step in file_format.steps:
            audited = audited.withColumns(
                {name: F.when(is_kind, value) for name, value in step.items()}
            )
        format_results = {
            "verdict": file_format.verdict,
            "detail": file_format.detail,
            "n_rows": file_format.n_rows,
        }
        audit_columns = (
            F.when(is_kind, value).otherwise(F.col(name)).alias(name)
            for name, value in format_results.items()
        )
        audited = audited.select(*files.columns, *audit_columns)
    is_accepted = F.col("verdict") == VERDICT_OK
    n_rows = F.when(is_accepted, F.col("n_rows")).otherwise(0).cast("bigint")
    return audited.withColumn("body", F.when(~is_accepted, F.col("body"))).select(
        *VERDICT_COLUMNS, n_rows.alias("n_rows")
    )
