"""Read responses saved as plain files into the schema of the landed files table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acequia.errors import MissingInputError
from acequia.functions.parsing import integer_number
from acequia.operators.frames import union_all
from acequia.session import apply_defaults
from acequia.sources import landing, storage
from acequia.sources.readers import SINGLE_SITE_ID


def read_response_folder(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    """Read each `.json` file under `folder` as a successful response of the given kind, with its `file_name`.

    The site ID is the subfolder name, which must be an integer. Files directly in `folder` get `SINGLE_SITE_ID`.
    """
    if not storage.exists(spark, folder):
        raise MissingInputError(f"nothing found at {folder}")
    reader = apply_defaults(spark).read.options(
        recursiveFileLookup=True, pathGlobFilter="*.json"
    )
    text_files = reader.text(folder, wholetext=True)
    bodies = text_files.select(
        F.col("_metadata.file_path").alias("path"), F.col("value").alias("body")
    )
    # Zero-byte files produce no rows, so recover them from the file listing that Spark has already built.
    all_files = storage.list_input_files(text_files)
    non_empty_files = reader.load(folder, format="binaryFile").select(
        F.col("_metadata.file_path").alias("path")
    )
    depth = storage.depth(spark, folder)
    empty_files = _parse_file_paths(all_files, depth).join(
        _parse_file_paths(non_empty_files, depth), ["site_id", "file_name"], "anti"
    )
    return union_all([_parse_file_paths(bodies, depth), empty_files]).withColumns(
        {
            "file_id": F.lit(None).cast("bigint"),
            "kind": F.lit(kind),
            "landed_at": F.lit(None).cast("timestamp"),
            "http_status": F.lit(landing.HTTP_OK),
        }
    )


def _parse_file_paths(files: DataFrame, depth: int) -> DataFrame:
    """Replace the `path` URL with `site_id` and `file_name`, given the path depth of the base folder."""
    path = F.regexp_replace("path", "^[^/]*(//[^/]*)?/", "")
    segments = F.split(F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))), "/")
    invalid_site_error = F.raise_error(
        F.format_string("the subfolder of %s is not a site id", "path")
    )
    site_id = F.when(
        F.array_size(segments) > depth + 1,
        F.coalesce(integer_number(segments[depth]), invalid_site_error),
    )
    parsed = files.withColumns(
        {
            "site_id": site_id.otherwise(SINGLE_SITE_ID),
            "file_name": F.element_at(segments, -1),
        }
    )
    return parsed.drop("path")
