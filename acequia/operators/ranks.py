"""Exact order statistics and medians that avoid shuffling a large group into a single partition."""

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acequia.operators.frames import unpivot_columns
from acequia.operators.series import Series, total_after, total_before
from acequia.operators.skew import find_skewed_keys, split_by_skew
from acequia.sources.storage import materialize

# The first histogram is logarithmic, so it needs no bounds: all doubles fit into 364,000 buckets.
LOG_RESOLUTION = 256
REFINEMENT_BUCKETS = 4096


class _Bucket(NamedTuple):
    low: float
    high: float
    size: int


class _RankLocation(NamedTuple):
    """The bucket that contains a requested value, and the value's 1-based rank within it."""

    bucket: _Bucket
    rank: int

    @property
    def value(self) -> float | None:
        if self.rank == 1 or self.bucket.low == self.bucket.high:
            return self.bucket.low
        return self.bucket.high if self.rank == self.bucket.size else None


class RankedValues(NamedTuple):
    """The size of a group and its values at the requested ranks."""

    size: int
    at: dict[int, float]


def values_at_ranks(
    df: DataFrame,
    group: Column,
    value: Column,
    rank_fn: Callable[[int], Iterable[int]],
    weight: Column | int = 1,
) -> dict[Hashable, RankedValues]:
    """Return the values at the given 1-based ranks for a small number of groups of any size.

    `rank_fn` maps a group's non-null value count to the requested ranks, with each row counted
    `weight` times. Each pass builds a bounded histogram, and the next refines the buckets that
    contain a requested rank. Only histograms are shuffled. Typical measurements take two passes;
    a trillion distinct values take four.
    """
    values = df.select(
        group.alias("group"),
        value.cast("double").alias("value"),
        F.lit(weight).alias("n"),
    ).dropna()
    signed_log = F.signum("value") * F.log1p(F.abs("value"))
    histograms = _collect_histograms(values, F.floor(signed_log * LOG_RESOLUTION))
    sizes = {
        key: sum(bucket.size for bucket in buckets)
        for key, buckets in histograms.items()
    }
    locations = {
        (key, rank): _locate_rank(histograms[key], rank)
        for key, size in sizes.items()
        for rank in rank_fn(size)
    }

    while unresolved := {
        target: location
        for target, location in locations.items()
        if location.value is None
    }:
        histograms = _refine_histograms(
            values,
            {(key, location.bucket) for (key, _), location in unresolved.items()},
        )
        for (key, rank), location in unresolved.items():
            sub_buckets = [
                bucket
                for bucket in histograms[key]
                if location.bucket.low <= bucket.low <= location.bucket.high
            ]
            locations[key, rank] = _locate_rank(sub_buckets, location.rank)

    return {
        key: RankedValues(
            size, {rank: locations[key, rank].value for rank in rank_fn(size)}
        )
        for key, size in sizes.items()
    }


def medians_of(
    df: DataFrame, group: Column, value: Column, weight: Column | int = 1
) -> dict[Hashable, float]:
    """Return exact medians for a small number of groups, omitting those without values. See `values_at_ranks`."""
    middle_values = values_at_ranks(
        df, group, value, lambda n: {(n + 1) // 2, n // 2 + 1}, weight
    )
    return {
        key: sum(ranked.at.values()) / len(ranked.at)
        for key, ranked in middle_values.items()
    }


def table_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return the exact median of each column over the whole table, or None for a column without values."""
    values = df.select(F.posexplode(F.array(*columns).cast("array<double>")))
    medians = medians_of(values, F.col("pos"), F.col("col"))
    return {name: medians.get(index) for index, name in enumerate(columns)}


def with_group_medians(
    df: DataFrame, key: str, columns: Sequence[str], order: Sequence[str] = ()
) -> DataFrame:
    """Add the exact per-key `median_<column>` to each row of a materialized table.

    A non-skewed key is shuffled into one partition. A skewed key stays distributed and, if `order`
    is given, is range-partitioned by those columns.
    """
    window_medians = {
        f"median_{name}": F.median(name).over(Window.partitionBy(key))
        for name in columns
    }
    skewed_keys = find_skewed_keys(df, key)
    if not skewed_keys:
        return df.withColumns(window_medians)
    non_skewed_df, skewed_df = split_by_skew(df, key, skewed_keys)
    # Safe to broadcast: one row per skewed key, and the sample used to detect them bounds their number.
    medians = F.broadcast(compute_group_medians(skewed_df, [key], columns))
    skewed_df = skewed_df.repartitionByRange(key, *order) if order else skewed_df
    return non_skewed_df.withColumns(window_medians).unionByName(
        skewed_df.join(medians, key, "left")
    )


def compute_group_medians(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute the exact `median_<column>` for each key with at least one non-null value, regardless of its size.

    Rows are first reduced to value counts. A value is a middle value if the counts below and above
    it differ by no more than its own count. The median is the mean of the one or two such values.
    """
    group_columns = [*keys, "column_name"]
    values = unpivot_columns(df, keys, columns).filter(F.isnotnull("value"))
    counts = materialize(
        values.groupBy(*group_columns, "value").agg(F.count("*").alias("n")),
        "value-counts",
    )
    middle_values = Series.plan(counts, group_columns, ["value"]).scan(
        counts,
        {"below": total_before(F.col("n")), "above": total_after(F.col("n"))},
        F.abs(F.col("below") - F.col("above")) <= F.col("n"),
    )
    return middle_values.groupBy(*keys).agg(
        *(
            F.avg(F.when(F.col("column_name") == name, F.col("value"))).alias(
                f"median_{name}"
            )
            for name in columns
        )
    )


def _collect_histograms(
    values: DataFrame, bucket_id: Column
) -> dict[Hashable, list[_Bucket]]:
    """Collect each group's buckets in ascending order. Rows with a null `bucket_id` are dropped."""
    bucket_stats = (
        values.withColumn("bucket", bucket_id)
        .filter(F.isnotnull("bucket"))
        .groupBy("group", "bucket")
        .agg(F.min("value"), F.max("value"), F.sum("n"))
    )
    histograms = defaultdict(list)
    for key, _, low, high, size in bucket_stats.collect():
        histograms[key].append(_Bucket(low, high, size))
    return {key: sorted(buckets) for key, buckets in histograms.items()}


def _refine_histograms(
    values: DataFrame, buckets: Iterable[tuple[Hashable, _Bucket]]
) -> dict[Hashable, list[_Bucket]]:
    value = F.col("value")
    sub_bucket_ids = [
        F.when(
            (F.col("group") == key) & value.between(low, high),
            index * (REFINEMENT_BUCKETS + 1)
            + F.floor((value - low) / (high - low) * REFINEMENT_BUCKETS),
        )
        for index, (key, (low, high, _)) in enumerate(buckets)
    ]
    return _collect_histograms(values, F.coalesce(*sub_bucket_ids))


def _locate_rank(buckets: Sequence[_Bucket], rank: int) -> _RankLocation:
    for bucket in buckets:
        if rank <= bucket.size:
            return _RankLocation(bucket, rank)
        rank -= bucket.size
    raise ValueError(
        "the rank lies beyond the values; did the table change between passes?"
    )
