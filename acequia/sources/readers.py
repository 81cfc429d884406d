"""Batch and streaming readers with explicit schemas. NaN and infinite values are read as null."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from acequia.errors import MissingInputError
from acequia.functions.dates import iso_date
from acequia.functions.parsing import decimal_number, integer_number, truncated_number
from acequia.operators.frames import by_name, nullify_non_finite, require_columns
from acequia.session import apply_defaults, log
from acequia.sources import schemas, storage

SINGLE_SITE_ID = 0
# Cap the micro-batch size so that a failure while processing a backlog loses little work.
MAX_BATCH_BYTES = 256 * 2**30
# CSV is parsed line by line by default, so files stay splittable and a stray quote corrupts only one line.
# Quoted line breaks are supported if this setting is true or the input has this library's marker file.
MULTI_LINE_SETTING = "spark.acequia.csv.multiLine"
MULTI_LINE_MARKER = "_MULTILINE"

_STRING_PARSERS = {
    "double": decimal_number,
    "int": truncated_number,
    "bigint": integer_number,
    "date": iso_date,
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in a data directory."""
    return storage.join_path(data_dir, f"{name}.parquet")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the standard tables from a data directory."""
    return read_parquet(spark, get_table_path(data_dir, name), schemas.TABLES[name])


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table that is known to match the given schema."""
    return nullify_non_finite(read_parquet_raw(spark, path, schema))


def read_parquet_raw(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table without nulling non-finite values, for data that is only passed through."""
    _require_path(spark, path)
    return apply_defaults(spark).read.schema(schema).parquet(path)


def read_stream(
    spark: SparkSession, path: str, schema: str, max_files: int | None = None
) -> DataFrame:
    """Read a directory of Parquet files, or a single file, as a stream."""
    _require_path(spark, path)
    rate_limit = (
        {"maxFilesPerTrigger": max_files}
        if max_files
        else {"maxBytesPerTrigger": MAX_BATCH_BYTES}
    )
    reader = apply_defaults(spark).readStream.schema(schema).options(**rate_limit)
    if storage.is_file(spark, path):
        # The file source accepts only directories and globs, so turn the file name into a glob.
        parent, separator, name = path.rpartition("/")
        path = f"{parent}{separator}{{{name}}}"
    return nullify_non_finite(reader.parquet(path))


def read_table(
    spark: SparkSession, path: str, schema: str, keep_others: bool = False
) -> DataFrame:
    """Read a user-supplied Parquet or CSV table and cast its columns to the types in the schema.

    Missing columns are not added, so jobs can distinguish them from all-null ones. Strings that
    cannot be parsed as the column's type become null. For a versioned table, the latest version is read.
    Columns outside the schema are appended uncast if `keep_others` is set, and otherwise logged and dropped.
    A CSV line with an unclosed quote or too many fields fails the job with an error naming the file.
    """
    _require_path(spark, path)
    if (latest_version := storage.get_latest_version(spark, path)) >= 0:
        path = storage.version_path(path, latest_version)
    apply_defaults(spark)
    has_csv = is_csv(path) or storage.matching_names(spark, path, "*.csv")
    raw_df = _read_csv(spark, path) if has_csv else spark.read.parquet(path)
    source_types = dict(raw_df.dtypes)
    present_fields = [
        field for field in StructType.fromDDL(schema) if field.name in source_types
    ]
    extra_columns = raw_df.drop(*(field.name for field in present_fields)).columns
    if extra_columns and not keep_others:
        log.warning("%s: ignoring the columns %s", path, ", ".join(extra_columns))
    cast_columns = (
        _cast_to_field(field, source_types[field.name]) for field in present_fields
    )
    return nullify_non_finite(
        raw_df.select(
            *cast_columns, *map(by_name, extra_columns if keep_others else [])
        )
    )


def read_daily_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read daily records with `read_table` and add any missing ID columns."""
    return ensure_id_columns(read_table(spark, path, schema))


def ensure_id_columns(daily_df: DataFrame) -> DataFrame:
    """Add `site_id` and `row_id` columns to daily records if they are missing.

    Input without site IDs is treated as a single site. Row IDs are generated in file order and
    materialized so that they stay stable across later actions.
    """
    if "site_id" not in daily_df.columns:
        daily_df = daily_df.select(
            F.lit(SINGLE_SITE_ID).cast("bigint").alias("site_id"), "*"
        )
    if "row_id" not in daily_df.columns:
        daily_df = storage.materialize(
            daily_df.select(F.monotonically_increasing_id().alias("row_id"), "*"),
            "numbered",
        )
    return daily_df


def read_sites(spark: SparkSession, path: str) -> DataFrame:
    """Read the sites table, which must have `site_id` and `latitude` columns."""
    sites_df = read_table(spark, path, schemas.SITES)
    require_columns(sites_df, ["site_id", "latitude"])
    return sites_df


def is_csv(path: str) -> bool:
    """Return whether the path has a .csv extension."""
    return path.rstrip("/").lower().endswith(".csv")


def _read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files as strings and map headers to table column names, keeping the first of any duplicates."""
    multi_line = storage.exists(spark, storage.join_path(path, MULTI_LINE_MARKER))
    reader = spark.read.options(
        escape='"', multiLine=multi_line or spark.conf.get(MULTI_LINE_SETTING, "false")
    )
    header_to_column = {header: name for name, header in schemas.CSV_HEADERS.items()}
    raw_headers = [header or "" for header in reader.csv(path).first() or []]
    if not (
        columns := [header_to_column.get(header, header) for header in raw_headers]
    ):
        return spark.range(0).select()
    # Spark can only validate that all files share a header if it has no duplicate names.
    has_duplicates = len(set(map(str.lower, raw_headers))) < len(raw_headers)
    field_names = [
        *(map(str, range(len(raw_headers))) if has_duplicates else raw_headers),
        "_corrupt_record",
    ]
    schema = StructType([StructField(name, StringType()) for name in field_names])
    reader = reader.schema(schema).options(
        columnPruning=False, enforceSchema=has_duplicates
    )
    raw_df = reader.csv(path, header=True).toDF(
        *map(str, range(len(columns))), "odd_line"
    )
    lowercase_names = [name.lower() for name in columns]
    first_indices = (
        lowercase_names.index(name) for name in dict.fromkeys(lowercase_names) if name
    )
    aliased_columns = (
        F.col(str(index)).alias(columns[index]) for index in first_indices
    )
    return raw_df.filter(
        _assert_well_formed(F.col("odd_line"), F.col("0"), len(columns))
    ).select(*aliased_columns)


def _assert_well_formed(line: Column, first_field: Column, num_columns: int) -> Column:
    """Evaluate to true, or raise on an unclosed quote or too many fields. Short lines pass, padded with nulls."""
    unquoted = F.regexp_replace(line, '"[^"]*"', "")
    is_malformed = unquoted.contains('"') | (
        F.regexp_count(unquoted, F.lit(",")) >= num_columns
    )
    error_message = F.format_string(
        "%s has a malformed line, which begins with %.80s",
        F.input_file_name(),
        first_field,
    )
    return F.when(is_malformed, F.raise_error(error_message)).otherwise(True)


def _cast_to_field(field: StructField, source_type: str) -> Column:
    value = F.col(field.name)
    parser = (
        _STRING_PARSERS.get(field.dataType.simpleString())
        if source_type == "string"
        else None
    )
    return (parser(value) if parser else value.try_cast(field.dataType)).alias(
        field.name
    )


def _require_path(spark: SparkSession, path: str) -> None:
    if not storage.exists(spark, path):
        raise MissingInputError(f"nothing found at {path}")
