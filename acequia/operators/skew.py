"""Detection of skewed keys, which have too many rows for a single task.

Skewed keys are detected from a bounded sample. They only affect partitioning: operators return
the same result regardless of which keys are treated as skewed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

MIN_SLICE_ROWS_SETTING = "spark.acequia.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 50_000

# Slices are hashed to shuffle partitions, so each partition needs several to balance the load.
SLICES_PER_PARTITION = 16
# Together these cap the sample at about one million rows, regardless of table size.
MAX_SLICES = 50_000
SAMPLES_PER_SLICE = 20


def get_min_slice_rows(spark: SparkSession) -> int:
    """Return the row count below which a group is not worth splitting."""
    return int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS)))


def get_sample_fraction(spark: SparkSession) -> float:
    """Return a sampling fraction large enough to compute split points for a table of any size."""
    return min(1.0, SAMPLES_PER_SLICE / get_min_slice_rows(spark))


def compute_split_points(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], fraction: float = 1.0
) -> list[tuple]:
    """Return sorted `(*keys, *order)` points that split each skewed key into roughly equal slices.

    Only these columns are read, so prefer a stored table to a DataFrame that is expensive to compute.
    Otherwise, pass a random sample along with its sampling `fraction`.
    """
    spark = df.sparkSession
    n_rows = round(df.count() / fraction)
    n_slices = min(
        MAX_SLICES,
        SLICES_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    rows_per_slice = max(get_min_slice_rows(spark), n_rows // n_slices)
    if n_rows <= rows_per_slice:
        return []

    step = min(SAMPLES_PER_SLICE, rows_per_slice)
    sample_df = df.select(*keys, *order).sample(
        min(1.0, step / rows_per_slice / fraction), seed=0
    )
    # Select every nth sample on the executors, so only the split points of skewed keys reach the driver.
    row_index = (
        F.row_number().over(Window.partitionBy(*keys).orderBy(*sample_df.columns)) - 1
    )
    points_df = (
        sample_df.withColumn("_is_cut", (row_index > 0) & (row_index % step == 0))
        .filter("_is_cut")
        .drop("_is_cut")
    )
    return sorted(
        map(tuple, points_df.collect()),
        key=lambda point: [(value is not None, value) for value in point],
    )


def find_skewed_keys(df: DataFrame, key: str) -> list:
    """Return the skewed values of a non-null key column."""
    return sorted({value for (value,) in compute_split_points(df, [key], [])})


def split_by_skew(
    df: DataFrame, key: str, skewed_keys: Sequence
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into (non-skewed, skewed) rows. Both filters are pushed down to the scan."""
    is_skewed = F.col(key).isin(list(skewed_keys))
    return df.filter(~is_skewed), df.filter(is_skewed)
