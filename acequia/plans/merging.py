"""Jobs that merge the three daily sources. Weather is required; soil and stations are optional."""

from collections.abc import Iterable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acequia.domain import CROP_CATEGORIES, DEFAULT_SEED, SITE_DAY, WEATHER_MEASURES
from acequia.errors import MissingInputError
from acequia.functions.draws import DeterministicRandom
from acequia.operators import daily, merge
from acequia.operators.frames import create_literal_df, require_columns
from acequia.plans.result import JobResult, finish_job
from acequia.session import log
from acequia.sources import schemas
from acequia.sources.readers import read_table, ensure_id_columns
from acequia.sources.storage import exists, materialize
from acequia.sources.writers import spares_inputs, write_table

EXPECTED_MEASURES = (*WEATHER_MEASURES, "eto")
EXPECTED_COLUMNS = {**dict.fromkeys(EXPECTED_MEASURES, "double"), "categorie": "int"}
SOURCE_SCHEMAS = {
    "weather": schemas.COLLECTED_WEATHER,
    "soil": schemas.COLLECTED_SOIL,
    "station": schemas.COLLECTED_STATIONS,
}


@spares_inputs
def merge_by_priority(
    spark: SparkSession,
    weather: str,
    output: str,
    soil: str | None = None,
    stations: str | None = None,
    seed: int = DEFAULT_SEED,
) -> JobResult:
    """Merge the sources row by row, assign categories by quota, and impute missing values with site medians.

    All source columns are preserved. The report lists missing sources and columns not declared in the schemas.
    """
    sources, source_report = _read_sources(spark, weather, soil, stations)
    sources = _add_null_columns(
        sources,
        (name for name in source_report["missing_columns"] if name in WEATHER_MEASURES),
    )
    sources = {name: daily.parse_dates(df) for name, df in sources.items()}
    row_id_cols = [f"{name}_row_id" for name in sources]
    combined_df = materialize(merge.combine_rows(sources), "combined-sources")
    merged_df = merge.complete_merge(
        combined_df, DeterministicRandom(row_id_cols, seed)
    )
    metrics = {
        "first_date": F.min("obs_date").cast("string"),
        "last_date": F.max("obs_date").cast("string"),
        **{
            f"category_{code}_pct": 100
            * F.avg((F.col("categorie") == code).cast("int"))
            for code in CROP_CATEGORIES
        },
    }
    write_result = write_table(merged_df, output, figures=metrics)
    return finish_job(
        "merge_by_priority", write_result.table, **write_result.figures, **source_report
    )


@spares_inputs
def merge_harmonised(
    spark: SparkSession,
    weather: str,
    output: str,
    soil: str | None = None,
    stations: str | None = None,
) -> JobResult:
    """Merge the latest records into one row per site and day, in common units and without imputation."""
    sources, source_report = _read_sources(spark, weather, soil, stations)
    sources = _add_null_columns(sources, source_report["missing_columns"])
    merged_df = merge.combine_days(
        {name: daily.filter_valid_dates(df) for name, df in sources.items()}
    )
    write_result = write_table(
        merged_df,
        output,
        [*SITE_DAY, *EXPECTED_MEASURES, "categorie", *merge.PROVENANCE],
    )
    return finish_job(
        "merge_harmonised", write_result.table, **write_result.figures, **source_report
    )


def _read_sources(
    spark: SparkSession, weather: str, soil: str | None, stations: str | None
) -> tuple[dict[str, DataFrame], dict[str, Any]]:
    """Return the sources in priority order, with a report of missing sources and schema mismatches.

    A missing optional source becomes an empty DataFrame with only the key columns.
    """
    sources = {}
    missing_sources = {}
    undeclared_cols = {}
    for (name, schema), path in zip(SOURCE_SCHEMAS.items(), (weather, soil, stations)):
        if name != "weather" and not (path and exists(spark, path)):
            missing_sources[name], sources[name] = path, create_literal_df(
                spark, [], schema
            ).select("row_id", *SITE_DAY)
            log.warning(
                "going on without the %s source (%s)",
                name,
                f"nothing at {path}" if path else "none given",
            )
            continue
        # A source's ID column may already have the prefixed name used in the merged table.
        source_id_col = f"{name}_row_id"
        source_df = read_table(
            spark, path, f"{schema}, {source_id_col} bigint", keep_others=True
        )
        require_columns(source_df, ["obs_date"])
        if source_id_col in source_df.columns:
            source_df = source_df.drop("row_id").withColumnRenamed(
                source_id_col, "row_id"
            )
        sources[name] = ensure_id_columns(source_df)
        if extra_cols := sources[name].drop(*schemas.names(schema)).columns:
            undeclared_cols[name] = extra_cols
    if sources["weather"].isEmpty():
        raise MissingInputError(f"the weather source at {weather} is empty")
    if missing_cols := [
        name
        for name in EXPECTED_COLUMNS
        if all(name not in df.columns for df in sources.values())
    ]:
        log.warning("no source has the columns %s", ", ".join(missing_cols))
    return sources, {
        "absent_sources": missing_sources,
        "undeclared_columns": undeclared_cols,
        "missing_columns": missing_cols,
    }


def _add_null_columns(
    sources: dict[str, DataFrame], columns: Iterable[str]
) -> dict[str, DataFrame]:
    null_cols = {name: F.lit(None).cast(EXPECTED_COLUMNS[name]) for name in columns}
    return {**sources, "weather": sources["weather"].withColumns(null_cols)}
