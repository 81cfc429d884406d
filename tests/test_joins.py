"""Tests that skewed joins return complete results while splitting hot keys across tasks."""

from itertools import product

from pyspark.sql import functions as F

from acequia.operators.frames import create_literal_df
from acequia.operators.joins import join_aggregate, full_join_skewed
from tests.tables import settings

# Row count per join key in each of the three tables.
ROWS_PER_KEY = {
    1: (9, 2, 0),
    2: (0, 0, 11),
    3: (1, 1, 1),
    4: (3, 7, 3),
    5: (0, 1, 0),
    None: (2, 0, 6),
}


def test_full_join_returns_each_combination_once(spark, sliced):
    def make_ids(key, table_index):
        return [
            100 * (key or 0) + index for index in range(ROWS_PER_KEY[key][table_index])
        ]

    def make_rows(table_index):
        return [
            (key, row_id)
            for key in ROWS_PER_KEY
            for row_id in make_ids(key, table_index)
        ]

    def make_combinations(key):
        return product(
            [key], *(make_ids(key, table_index) or [None] for table_index in range(3))
        )

    tables = {
        name: create_literal_df(spark, make_rows(i), f"key int, {name} bigint")
        for i, name in enumerate("abc")
    }
    expected = [row for key in ROWS_PER_KEY for row in make_combinations(key)]
    actual = full_join_skewed(tables, ["key"]).select("key", "a", "b", "c").collect()
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)


def test_full_join_spreads_hot_key_across_partitions(spark):
    left_df = spark.range(100_000).select(F.lit(1).alias("key"), F.col("id").alias("a"))
    right_df = spark.range(3).select(F.lit(1).alias("key"), F.col("id").alias("b"))
    config = {
        "spark.acequia.minSliceRows": "1000",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, config):
        joined_df = full_join_skewed({"a": left_df, "b": right_df}, ["key"])
        partition_sizes = [
            n for _, n in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 300_000
    assert max(partition_sizes) < 75_000


def test_join_aggregate_splits_hot_key_when_too_large_to_broadcast(spark):
    key = F.when(F.col("id") % 3 > 0, 0).otherwise(F.col("id") % 999)
    df = spark.range(0, 300_000, numPartitions=16).select(
        key.alias("key"), F.xxhash64("id").alias("value")
    )
    config = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings(spark, config):
        max_df = df.groupBy("key").agg(F.max("value").alias("peak"))
        below_max_df = (
            join_aggregate(df, max_df, ["key"])
            .groupBy("key")
            .agg(F.count_if(F.col("value") < F.col("peak")))
        )
        assert sum(n + 1 for _, n in below_max_df.collect()) == 300_000
    assert "skew=true" in below_max_df._jdf.queryExecution().executedPlan().toString()
