"""Dataset profiling: column statistics and the class balance of categories and statuses."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acequia.domain import CROP_CATEGORIES, UNKNOWN_CATEGORY
from acequia.functions.numeric import map_lookup
from acequia.operators.frames import create_literal_df, unpivot_columns, union_all
from acequia.operators.ranks import medians_of
from acequia.sources.storage import materialize

# Sketch sizes: quantiles have a rank error of at most 0.01%, and distinct counts have a standard
# error of 0.6%.
QUANTILE_ACCURACY = 10_000
HLL_PRECISION_BITS = 15


def approximate_quantiles(
    value: Column, quantiles: Mapping[str, float]
) -> list[Column]:
    """Return one column per named quantile, all computed from a single sketch."""
    sketch = F.approx_percentile(value, list(quantiles.values()), QUANTILE_ACCURACY)
    return [sketch[index].alias(name) for index, name in enumerate(quantiles)]


def approximate_distinct_count(value: Column) -> Column:
    """Estimate the distinct count with HyperLogLog. Values must not be null."""
    return F.hll_sketch_estimate(
        F.hll_sketch_agg(F.xxhash64(value), HLL_PRECISION_BITS)
    )


def exact_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the exact counts, min, max, mean, standard deviation and median of each column.

    The input is scanned once to build value counts, from which all statistics are derived.
    """
    column = F.col("column_name")
    value = F.col("value")
    n = F.col("n")
    counts = materialize(
        unpivot_columns(df, [], columns)
        .groupBy(column, value)
        .agg(F.count("*").alias("n")),
        "value-counts",
    )
    median = map_lookup(column, medians_of(counts, column, value, n)).cast("double")
    # Centre on the median to avoid the catastrophic cancellation of raw sums of squares.
    deviation = value - F.col("median")
    n_values = F.sum(F.when(value.isNotNull(), n))
    sum_dev = F.sum(n * deviation)
    sum_sq_dev = F.sum(n * deviation**2)
    statistics = (
        counts.withColumn("median", median)
        .groupBy(column)
        .agg(
            n_values.alias("n_values"),
            F.sum(F.when(value.isNull(), n)).alias("n_missing"),
            F.count(value).alias("n_distinct"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            (F.sum(n * value) / n_values).alias("mean_value"),
            F.sqrt(
                F.try_divide(sum_sq_dev - sum_dev * sum_dev / n_values, n_values - 1)
            ).alias("sample_deviation"),
            F.max("median").alias("median_value"),
        )
    )
    column_names = create_literal_df(
        df.sparkSession, [[name] for name in columns], "column_name string"
    )
    return column_names.join(statistics, "column_name", "left").fillna(
        0, ["n_values", "n_missing", "n_distinct"]
    )


def yearly_profile(days: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute approximate quantiles and distinct counts by year, in one pass that shuffles only sketches."""
    value = F.col("value")
    return (
        unpivot_columns(
            days.withColumn("obs_year", F.year("obs_date")), ["obs_year"], columns
        )
        .filter(value.isNotNull())
        .groupBy("obs_year", "column_name")
        .agg(
            F.count("*").alias("n_values"),
            *approximate_quantiles(value, {"p05": 0.05, "p50": 0.5, "p95": 0.95}),
            approximate_distinct_count(value).alias("approx_distinct"),
        )
    )


def soil_type_profile(logs: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, min, mean and max of each column by trimmed, lowercased soil type."""
    soil_type = F.coalesce(
        F.nullif(F.lower(F.trim("soil_type")), F.lit("")), F.lit("unknown")
    )
    summaries = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("n_values"),
            F.min(name).alias("min_value"),
            F.avg(name).alias("mean_value"),
            F.max(name).alias("max_value"),
        )
        for name in columns
    ]
    stats_by_type = logs.groupBy(soil_type.alias("soil_type")).agg(
        F.array(*summaries).alias("summaries")
    )
    return stats_by_type.select("soil_type", F.inline("summaries"))


def category_shares(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each category's percentage of rows per table; nulls and unknown codes map to category 0."""
    code = F.col("code")
    labelled_tables = (
        table.select(F.lit(name).alias("table_name"), "categorie")
        for name, table in tables.items()
    )
    counts = (
        union_all(labelled_tables)
        .groupBy("table_name", F.col("categorie").alias("code"))
        .agg(F.count("*").alias("n_rows"))
        .withColumn(
            "categorie",
            F.when(code.isin(*CROP_CATEGORIES), code).otherwise(UNKNOWN_CATEGORY),
        )
    )
    zero_counts = [
        (name, category, 0)
        for name in tables
        for category in (*CROP_CATEGORIES, UNKNOWN_CATEGORY)
    ]
    placeholders = create_literal_df(
        counts.sparkSession,
        zero_counts,
        "table_name string, categorie int, n_rows bigint",
    )
    share_pct = F.try_divide(
        100 * F.col("n_rows"), F.sum("n_rows").over(Window.partitionBy("table_name"))
    )
    return (
        union_all([counts, placeholders])
        .groupBy("table_name", "categorie")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.array_sort(F.collect_list(code)).alias("codes"),
        )
        .select(
            "table_name", "categorie", "n_rows", share_pct.alias("share_pct"), "codes"
        )
    )


def status_balance(dataset: DataFrame) -> DataFrame:
    """Count pump-off and pump-on days per category, with mean volumes; `unbalanced` if either count is zero."""
    is_off = F.col("pump_status") == 0
    is_on = F.col("pump_status") == 1
    n_off = F.zeroifnull("n_off")
    n_on = F.zeroifnull("n_on")
    counts = dataset.groupBy("categorie").agg(
        F.count_if(is_off).alias("n_off"),
        F.count_if(is_on).alias("n_on"),
        F.avg(F.when(is_off, F.col("irrigation_volume"))).alias("mean_volume_off"),
        F.avg(F.when(is_on, F.col("irrigation_volume"))).alias("mean_volume_on"),
    )
    categories = create_literal_df(
        dataset.sparkSession, [[code] for code in CROP_CATEGORIES], "categorie int"
    )
    return categories.join(counts, "categorie", "left").select(
        "categorie",
        n_off.alias("n_off"),
        n_on.alias("n_on"),
        F.try_divide(100 * n_on, n_off + n_on).alias("on_pct"),
        "mean_volume_off",
        "mean_volume_on",
        ((n_off == 0) | (n_on == 0)).alias("unbalanced"),
    )
