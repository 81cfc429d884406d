"""Sharding by jump consistent hashing, implemented with native Spark expressions.

Follows Lamping and Veach, "A Fast, Minimal Memory, Consistent Hash Algorithm" (2014), so a data loader
in any language can compute a key's shard. It needs no hash ring or lookup table, and when shards are
added, rows move only to the new shards.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from acequia.llm.spread import (
    ROW_BITS,
    broadcast_keys_if_small,
    range_sort,
    unique_column_name,
)
from acequia.operators.frames import by_name

# The multiplier of the algorithm's 64-bit linear congruential generator.
LCG_MULTIPLIER = 2862933555777941757
# A key takes about ln(num_shards) jumps, 22 at the maximum shard count. Reaching this limit has probability < 1e-50.
MAX_JUMPS = 128
LOW_32_BITS_MASK = 2**32 - 1


def jump_hash(key: Column, num_shards: int) -> Column:
    """Map a 64-bit key to a shard from 0 to `num_shards - 1`. A null key is treated as 0."""
    if not 0 < num_shards < 2**31:
        raise ValueError("the number of shards must be a positive 32-bit integer")

    def make_state(seed: Column, shard: Column, target: Column) -> Column:
        return F.struct(
            seed.alias("seed"),
            shard.cast("int").alias("shard"),
            target.cast("bigint").alias("target"),
        )

    def jump(state: Column, _: Column) -> Column:
        seed = _next_seed(state["seed"])
        target = (state["target"] + 1) * (
            F.lit(2.0**31) / (F.shiftrightunsigned(seed, 33) + 1)
        )
        return F.when(
            state["target"] < num_shards, make_state(seed, state["target"], target)
        ).otherwise(state)

    initial_state = make_state(
        F.coalesce(key.cast("bigint"), F.lit(0)), F.lit(0), F.lit(0)
    )
    return F.aggregate(
        F.array_repeat(F.lit(0), min(num_shards, MAX_JUMPS)), initial_state, jump
    )["shard"]


def assign_shard(df: DataFrame, num_shards: int, key: str = "doc_id") -> Column:
    """Return each row's shard as a column. Integer keys are used directly; other types are hashed first."""
    is_integer = isinstance(df.schema[key].dataType, IntegralType)
    return jump_hash(F.col(key) if is_integer else F.xxhash64(key), num_shards)


def write_shards(
    df: DataFrame, output_dir: str, num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Write rows to `shard=N` partitions in a new directory, and read them back with `shard` and `slot` columns.

    `slot` is the row's consecutive, zero-based index within its shard, in key order. The files store it as
    a position that has the same order but has gaps. Large shards are sorted and written by multiple tasks.

    Every row is written exactly once, regardless of its contents. Rows with the same key, including null, share
    a shard and get adjacent slots in nondeterministic order. Existing `shard` or `slot` columns are replaced.
    """
    assigned_df = df.withColumn("shard", assign_shard(df, num_shards, key)).drop("slot")
    position_col = unique_column_name(assigned_df, "position")
    # Break ties by source partition ID so that range partitioning can split even a single hot key.
    with_partition_id = assigned_df.withColumn(position_col, F.spark_partition_id())
    sorted_df = range_sort(
        with_partition_id, ["shard", key, position_col], position_col
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir, compression="zstd")
    stored_df = df.sparkSession.read.schema(sorted_df.schema).parquet(output_dir)
    return _compact_slots(stored_df.withColumnRenamed(position_col, "slot"))


def find_rows_to_reshard(
    sharded_df: DataFrame, num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows whose `shard` changes when resharding to `num_shards`, along with their `new_shard`."""
    return sharded_df.withColumn(
        "new_shard", assign_shard(sharded_df, num_shards, key)
    ).filter(F.col("new_shard") != F.col("shard"))


def _compact_slots(stored_df: DataFrame) -> DataFrame:
    """Make slots consecutive within each shard by offsetting each task's range to follow the previous one."""
    task_col = unique_column_name(stored_df, "task")
    offset_col = unique_column_name(stored_df, "shift")
    with_task = stored_df.withColumn(task_col, F.shiftright("slot", ROW_BITS))
    slot_ranges = with_task.groupBy("shard", task_col).agg(
        F.max("slot").alias("last"), F.count("*").alias("length")
    )
    running_count = F.sum("length").over(Window.partitionBy("shard").orderBy(task_col))
    offsets_df = broadcast_keys_if_small(
        slot_ranges.select(
            "shard", task_col, (running_count - 1 - F.col("last")).alias(offset_col)
        )
    )
    compacted_df = with_task.join(offsets_df, ["shard", task_col]).withColumn(
        "slot", F.col("slot") + F.col(offset_col)
    )
    return compacted_df.select(*map(by_name, stored_df.columns))


def _next_seed(seed: Column) -> Column:
    """Compute `seed * LCG_MULTIPLIER + 1` modulo 2**64, using 32-bit halves to avoid overflow in ANSI mode."""
    high_factor = (LCG_MULTIPLIER >> 32) + 1
    low_factor = (LCG_MULTIPLIER & LOW_32_BITS_MASK) - 2**32
    high = F.shiftright(seed, 32)
    low = seed.bitwiseAND(LOW_32_BITS_MASK)
    lower = low * low_factor + 1
    upper = high * low_factor + low * high_factor + F.shiftright(lower, 32)
    return F.shiftleft(upper, 32).bitwiseOR(lower.bitwiseAND(LOW_32_BITS_MASK))
