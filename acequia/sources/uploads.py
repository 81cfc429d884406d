"""Parsing of uploaded datasets: unquoted CSV text whose header varies between files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acequia.domain import FEATURES, LABELS
from acequia.functions.dates import iso_date
from acequia.functions.parsing import decimal_number, truncated_number
from acequia.sources import landing
from acequia.sources.schemas import CSV_HEADERS

REQUIRED_COLUMNS = (*FEATURES, *LABELS)
INTEGER_COLUMNS = ("categorie", "pump_status")
LINE_END_PATTERN = r"\r?\n"


def upload_format() -> landing.FileFormat:
    """Return the upload file format. A file is valid if its header includes all features and labels.

    `places` holds each column's 1-based position, using the first of any duplicate headers. `rows` holds
    the non-empty data lines with no more fields than the header, and `overlong` those with too many.
    """
    headers = {
        name: CSV_HEADERS.get(name, name) for name in ("obs_date", *REQUIRED_COLUMNS)
    }
    positions = (
        F.nullif(F.array_position("header", header), F.lit(0)).cast("int").alias(name)
        for name, header in headers.items()
    )
    missing_headers = landing.format_missing_names(
        {headers[name]: F.col("places")[name] for name in REQUIRED_COLUMNS}
    )

    def annotate_line(line: Column, index: Column) -> Column:
        fits_header = F.array_size(F.split(line, ",")) <= F.array_size("header")
        is_data = (index > 0) & (line != "")
        return F.struct(
            (index + 1).alias("line_number"),
            line.alias("line"),
            F.when(is_data, fits_header).alias("fits"),
        )

    steps = [
        {"header": F.split(F.split("body", LINE_END_PATTERN, 2)[0], ",")},
        {
            "places": F.struct(*positions),
            "lines": F.transform(F.split("body", LINE_END_PATTERN), annotate_line),
        },
        {"absent": F.when(~landing.is_empty(), missing_headers)},
    ]
    verdict = (
        F.when(landing.is_empty(), "empty")
        .when(F.isnotnull("absent"), "missing_fields")
        .otherwise(landing.VERDICT_OK)
    )
    contents = {
        "places": F.col("places"),
        "rows": F.filter("lines", lambda line: line["fits"]),
        "overlong": F.filter("lines", lambda line: ~line["fits"]),
    }
    return landing.FileFormat(
        "dataset",
        steps,
        verdict,
        F.col("absent"),
        F.array_size(contents["rows"]),
        contents,
    )


def parse_uploads(files_df: DataFrame) -> DataFrame:
    """Validate each upload's header and separate valid lines from those with too many fields."""
    return landing.parse(files_df, upload_format())


def extract_upload_rows(parsed_df: DataFrame) -> DataFrame:
    """Return one typed training row per valid line. Missing and unparseable values are null."""

    def get_field(name: str) -> Column:
        return F.try_element_at("fields", F.col("places")[name])

    numeric_columns = (
        (truncated_number if name in INTEGER_COLUMNS else decimal_number)(
            get_field(name)
        ).alias(name)
        for name in REQUIRED_COLUMNS
    )
    return (
        landing.explode_records(parsed_df, "rows", "file_id", "site_id", "places")
        .withColumn("fields", F.split("line", ","))
        .select(
            "file_id",
            "line_number",
            "site_id",
            iso_date(F.trim(get_field("obs_date"))).alias("obs_date"),
            *numeric_columns
        )
    )


def extract_upload_rejects(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected files, plus each line that has too many fields along with its `line_number`."""
    lines_df = parsed_df.select(*landing.VERDICT_COLUMNS, F.inline_outer("overlong"))
    verdict = F.when(F.isnotnull("line"), "too_many_fields").otherwise(F.col("verdict"))
    return (
        lines_df.withColumns({"verdict": verdict, "body": F.coalesce("line", "body")})
        .filter(F.col("verdict") != landing.VERDICT_OK)
        .select(*landing.VERDICT_COLUMNS, "line_number")
    )
