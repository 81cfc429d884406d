"""Join and ranking helpers that keep partitions balanced when keys are skewed."""

from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acequia.operators.frames import create_literal_df
from acequia.sources.storage import materialize

MAX_BROADCAST_KEYS_CONF = "spark.acequia.llm.maxBroadcastKeys"
MAX_BROADCAST_KEYS = 1_000_000
# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
ROW_BITS = 33


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join `df` to `lookup_df` on `keys`, salting the join keys to handle skew.

    The salt is a hash of `salt_col` modulo the number of shuffle partitions. Each lookup row is replicated
    only for the salts that occur with its key, so it never has more replicas than matching rows.
    """
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = df.withColumn(
        "_salt", F.pmod(F.xxhash64(salt_col), F.lit(num_salts)).cast("int")
    )
    replicated_df = (
        salted_df.select(*keys, "_salt").distinct().join(lookup_df, list(keys))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def broadcast_keys_if_small(keys_df: DataFrame) -> DataFrame:
    """Deduplicate and materialize fixed-width keys for filtering a wide table, broadcasting them if small.

    Up to `spark.acequia.llm.maxBroadcastKeys` keys are broadcast, which avoids shuffling the wide rows.
    Larger key sets fall back to a shuffle join, with the same result.
    """
    distinct_keys = materialize(keys_df.distinct(), "keys")
    limit = int(
        keys_df.sparkSession.conf.get(MAX_BROADCAST_KEYS_CONF, str(MAX_BROADCAST_KEYS))
    )
    return (
        F.broadcast(distinct_keys) if distinct_keys.count() <= limit else distinct_keys
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until it no longer collides with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def range_sort(
    df: DataFrame, sort_cols: Sequence[Column | str], position_col: str
) -> DataFrame:
    """Sort globally by range partitioning, and add an increasing but non-consecutive `position_col`."""
    sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    return sorted_df.withColumn(position_col, F.monotonically_increasing_id())


class RankedRows(NamedTuple):
    """Rows ranked within their groups, and the row count of each group."""

    rows: DataFrame
    sizes: Counter[int]


def rank_in_groups(
    stored_df: DataFrame, group_col: str, position_col: str
) -> RankedRows:
    """Convert the positions of a materialized `range_sort` to zero-based ranks per group, without shuffling the rows.

    `group_col` must be an integer column and the leading sort key. One row per (group, partition) pair is
    collected to the driver, which is fewer than the number of groups plus the number of partitions.
    """
    partition = F.shiftright(stored_df[position_col], ROW_BITS)
    position_ranges = (
        stored_df.groupBy(stored_df[group_col], partition)
        .agg(F.min(position_col), F.count(F.lit(1)))
        .collect()
    )
    sizes, offsets = Counter(), []
    for group_id, partition_id, min_position, row_count in sorted(position_ranges):
        offsets.append((group_id, partition_id, sizes[group_id] - min_position))
        sizes[group_id] += row_count
    offsets_df = create_literal_df(
        stored_df.sparkSession, offsets, "value bigint, number bigint, shift bigint"
    )
    joined_df = stored_df.join(
        F.broadcast(offsets_df),
        (stored_df[group_col] == offsets_df["value"])
        & (partition == offsets_df["number"]),
    )
    ranked_df = joined_df.withColumn(
        position_col, stored_df[position_col] + offsets_df["shift"]
    )
    return RankedRows(
        ranked_df.drop(offsets_df["value"], offsets_df["number"], offsets_df["shift"]),
        sizes,
    )
