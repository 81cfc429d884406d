"""DataFrame helpers shared by the other operators."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from acequia.errors import MissingColumnsError
from acequia.functions.numeric import finite_or_null


def by_name(name: str) -> Column:
    """Reference a column by its exact name, escaping the dots or backticks a user-supplied header may contain."""
    return F.col("`" + name.replace("`", "``") + "`")


def missing_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the names in `columns` that are missing from `df`."""
    existing_columns = set(df.columns)
    return [name for name in columns if name not in existing_columns]


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise `MissingColumnsError`, listing every missing column, if `df` lacks any of `columns`."""
    if missing := missing_columns(df, columns):
        raise MissingColumnsError(f"missing columns: {', '.join(missing)}")


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinities in double columns with null, which aggregates skip and comparisons do not match."""
    return df.withColumns(
        {
            name: finite_or_null(by_name(name))
            for name, dtype in df.dtypes
            if dtype == "double"
        }
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def unpivot_columns(
    df: DataFrame, id_columns: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Unpivot `value_columns` into `column_name` and `value` rows, keeping `id_columns`."""
    return df.unpivot(list(id_columns), list(value_columns), "column_name", "value")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the row that sorts last by `order_by`.

    Uses an aggregation instead of a window: partial aggregation runs before the shuffle, so a
    hot key costs no more than any other. `order_by` must break ties between differing rows of a
    key and, if it is a single column, must not be null.
    """
    value_columns = [name for name in df.columns if name not in keys]
    grouped = df.groupBy(*keys)
    if len(order_by) == 1:
        # Without structs in the aggregation buffer, Spark can use a hash aggregate instead of sorting.
        return grouped.agg(
            *(F.max_by(name, order_by[0]).alias(name) for name in value_columns)
        ).select(*df.columns)
    other_columns = [name for name in value_columns if name not in order_by]
    latest = grouped.agg(F.max(F.struct(*order_by, *other_columns)).alias("_row"))
    return latest.select(
        *(name if name in keys else f"_row.{name}" for name in df.columns)
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows, with an exact size known to the optimizer."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
