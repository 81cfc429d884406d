"""Shared helpers for parsing landed files: formats, validation verdicts and quarantine."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acequia.functions.parsing import parse_json_object

VERDICT_OK = "ok"
HTTP_OK = 200
FILE_COLUMNS = ("file_id", "site_id", "kind", "landed_at", "http_status")
VERDICT_COLUMNS = (*FILE_COLUMNS, "verdict", "detail", "body")
QUARANTINE_SCHEMA = (
    "file_id bigint, site_id bigint, kind string, landed_at timestamp, http_status int, "
    "verdict string, detail string, body string"
)
# When several files cover the same day, the last one in this sort order takes precedence.
FILE_PRECEDENCE = ("landed_at", "file_id")


class FileFormat(NamedTuple):
    """Parsing and validation rules for one kind of file.

    `steps` add intermediate columns in order, so expensive expressions are evaluated only once. The
    other expressions use those columns: the `verdict`, a `detail` listing the fields missing from a
    parseable file, and, for an accepted file, its row count and its named `contents` columns.
    """

    kind: str
    steps: Sequence[Mapping[str, Column]]
    verdict: Column
    detail: Column
    n_rows: Column
    contents: Mapping[str, Column]


def parse(
    files: DataFrame, file_format: FileFormat, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Parse the files of one format, returning their metadata, verdict and any `extra_columns`.

    Accepted files keep their parsed contents; rejected files keep their raw body.
    """
    files = files.filter(F.col("kind") == file_format.kind)
    for step in (*file_format.steps, {"verdict": file_format.verdict}):
        files = files.withColumns(dict(step))
    is_accepted = F.col("verdict") == VERDICT_OK
    return files.select(
        *FILE_COLUMNS,
        *extra_columns,
        "verdict",
        file_format.detail.alias("detail"),
        F.when(~is_accepted, F.col("body")).alias("body"),
        *(
            F.when(is_accepted, content).alias(name)
            for name, content in file_format.contents.items()
        ),
    )


def parse_response_document() -> dict[str, Column]:
    """Return the step that parses a successful response's JSON body into `document`, or null if it is invalid."""
    return {
        "document": F.when(
            F.col("http_status") == HTTP_OK, parse_json_object(F.col("body"))
        )
    }


def response_failure_reason() -> Column:
    """Return the reason a response has no `document`. Callers can chain `when` clauses for further checks."""
    is_http_error = ~F.col("http_status").eqNullSafe(HTTP_OK)
    return (
        F.when(is_http_error, "http_error")
        .when(is_empty(), "empty")
        .when(F.isnull("document"), "bad_json")
    )


def is_empty() -> Column:
    """Return whether a file's body is null or empty."""
    return F.isnull("body") | (F.col("body") == "")


def format_missing_names(fields: Mapping[str, Column]) -> Column:
    """Return the names of the null `fields` as a comma-separated string, or null if none are missing."""
    return F.nullif(
        F.concat_ws(
            ", ", *(F.when(value.isNull(), name) for name, value in fields.items())
        ),
        F.lit(""),
    )


def explode_records(
    parsed: DataFrame, array_column: str, *passthrough_columns: str
) -> DataFrame:
    """Explode an array of structs into one row per element, keeping the file's `passthrough_columns`."""
    # Given a bare column, Spark infers a non-empty array filter that parses each file a second time.
    return parsed.select(
        *passthrough_columns, F.inline(F.coalesce(array_column, F.array()))
    )


def get_rejected_files(parsed: DataFrame) -> DataFrame:
    """Return the files that must be refetched or re-uploaded, in the quarantine schema."""
    return parsed.filter(F.col("verdict") != VERDICT_OK).select(*VERDICT_COLUMNS)
