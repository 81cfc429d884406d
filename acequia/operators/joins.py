"""Joins that stay parallel when the join keys are skewed."""

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acequia.operators.frames import union_all
from acequia.operators.skew import MAX_SLICES, get_min_slice_rows
from acequia.sources.storage import materialize


def join_aggregate(
    df: DataFrame, aggregate: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join `df` to an aggregate that has one row per key.

    The aggregate grows with the data, so it has no broadcast hint: Spark broadcasts it while it
    is small, and otherwise splits the skewed partitions. Skew join optimization only applies when
    both sides are read directly from a shuffle, which the rebalance after the aggregate ensures.
    """
    return df.join(aggregate.hint("rebalance"), list(keys), "left")


def full_join(tables: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Full outer join tables that share no columns except `keys`. Null keys match each other."""
    return reduce(
        lambda left, right: _null_safe_join(left, right, keys, "full"), tables
    )


def full_join_skewed(tables: Mapping[str, DataFrame], keys: Sequence[str]) -> DataFrame:
    """Run `full_join` with salting for skewed keys.

    `tables` maps the name of each table's row id column to the table. Spark cannot split a hot
    key in a full outer join, so keys that produce too many rows are salted here: the table with
    the most rows for the key is hashed across the salt buckets, and the others are replicated to
    every bucket. There are never more replicas than output rows.
    """
    skewed_keys = materialize(
        _find_skewed_keys(list(tables.values()), keys), "crowded-keys"
    )
    if skewed_keys.isEmpty():
        return full_join(list(tables.values()), keys)

    def add_salt(table_index: int, row_id_column: str) -> DataFrame:
        salts = (
            F.when(F.isnull("_cells"), F.array(F.lit(0)))
            .when(
                F.col("_dealt") == table_index,
                F.array(F.pmod(F.hash(row_id_column), "_cells")),
            )
            .otherwise(F.sequence(F.lit(0), F.col("_cells") - 1))
        )
        with_skew_info = _null_safe_join(
            tables[row_id_column], skewed_keys.hint("rebalance"), keys, "left"
        )
        return with_skew_info.withColumn("_cell", F.explode(salts)).drop("_cells")

    joined = full_join(
        [add_salt(*entry) for entry in enumerate(tables)], [*keys, "_dealt", "_cell"]
    )
    # Drop replicas in salt buckets that got no row from the hashed table; they only appear to be unmatched.
    is_valid_row = F.isnull("_dealt") | F.isnotnull(F.get(F.array(*tables), "_dealt"))
    return joined.filter(is_valid_row).drop("_dealt", "_cell")


def _null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    right_keys = {key: f"_right_{key}" for key in keys}
    join_conditions = [F.col(key).eqNullSafe(F.col(right_keys[key])) for key in keys]
    return (
        left.join(right.withColumnsRenamed(right_keys), join_conditions, how)
        .withColumns({key: F.coalesce(key, right_keys[key]) for key in keys})
        .drop(*right_keys.values())
    )


def _find_skewed_keys(tables: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Find skewed keys, with the index of the table to hash (`_dealt`) and the salt bucket count (`_cells`)."""
    rows_per_bucket = get_min_slice_rows(tables[0].sparkSession)
    counts = [
        F.greatest(F.count_if(F.col("_table") == index), F.lit(1)).cast("double")
        for index in range(len(tables))
    ]
    max_count = F.array_max(F.array(*counts))
    n_output_rows = math.prod(counts)
    return (
        union_all(
            table.select(*keys, F.lit(index).alias("_table"))
            for index, table in enumerate(tables)
        )
        .groupBy(*keys)
        .agg(
            (F.array_position(F.array(*counts), max_count) - 1)
            .cast("int")
            .alias("_dealt"),
            F.ceil(
                F.least(n_output_rows / rows_per_bucket, max_count, F.lit(MAX_SLICES))
            )
            .cast("int")
            .alias("_cells"),
        )
        .filter(F.col("_cells") > 1)
    )
