"""Tests that running values are independent of split points and that splitting spreads hot keys across tasks."""

from datetime import date, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from acequia.operators.frames import create_literal_df
from acequia.operators.series import (
    Series,
    following,
    latest,
    previous,
    total_after,
    total_before,
)
from acequia.operators.skew import get_sample_fraction
from tests import tables
from tests.tables import collect_sorted_tuples

SERIES_ROWS = st.lists(
    st.tuples(st.sampled_from([1, 1, 1, 2]), st.none() | st.none() | st.integers(0, 9)),
    max_size=40,
)


def compute_expected_neighbors(rows):
    for key, position, value in rows:
        before = [v for k, p, v in rows if k == key and p < position and v is not None]
        after = [v for k, p, v in rows if k == key and p > position and v is not None]
        last = before[-1] if before else None
        yield key, position, last if value is None else value, last, (
            after[0] if after else None
        ), sum(before), sum(after)


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(SERIES_ROWS, st.lists(st.integers(-1, 41), max_size=12))
def test_running_values_are_independent_of_split_points(
    spark, keyed_values, split_points
):
    rows = [
        (key, position, value) for position, (key, value) in enumerate(keyed_values)
    ]
    df = create_literal_df(spark, rows, "key bigint, place bigint, value bigint")
    series = Series(
        ["key"], ["place"], [(1, position) for position in sorted(split_points)]
    )
    step = {
        func.__name__: func(F.col("value"))
        for func in (latest, previous, following, total_before, total_after)
    }
    assert collect_sorted_tuples(
        series.scan(df, step), "key", "place", *step
    ) == sorted(compute_expected_neighbors(rows), key=lambda row: row[:2])


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(SERIES_ROWS, st.lists(st.integers(-1, 41), max_size=12))
def test_scan_deduplicates_and_applies_filter_before_later_steps(
    spark, keyed_values, split_points
):
    rows = [
        (key, position, value) for position, (key, value) in enumerate(keyed_values)
    ]
    df = create_literal_df(
        spark, [*rows, *rows[::2], *rows[::3]], "key bigint, place bigint, value bigint"
    )
    series = Series(
        ["key"], ["place"], [(1, position) for position in sorted(split_points)]
    )
    steps = (
        {"number": total_before(F.lit(1))},
        F.isnotnull("value"),
        {"next": following(F.col("number"))},
    )
    expected = []
    for key in (1, 2):
        non_null_indices = [
            index
            for index, value in enumerate(v for k, _, v in rows if k == key)
            if value is not None
        ]
        expected += [
            (key, index, next_index)
            for index, next_index in zip(
                non_null_indices, [*non_null_indices[1:], None]
            )
        ]
    assert (
        collect_sorted_tuples(
            series.scan(df, *steps, distinct=True), "key", "number", "next"
        )
        == expected
    )


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    SERIES_ROWS,
    st.lists(
        st.tuples(st.sampled_from([1, 1, 2]), st.integers(-1, 41)),
        min_size=1,
        max_size=12,
    ),
)
def test_non_null_source_rows_suffice_to_carry_values_across_slices(
    spark, keyed_values, split_points
):
    rows = [
        (key, position, value) for position, (key, value) in enumerate(keyed_values)
    ]
    df = create_literal_df(
        spark, [*rows, *rows[::2]], "key bigint, place bigint, value bigint"
    )
    series = Series(["key"], ["place"], sorted(split_points))
    step = {
        func.__name__: func(F.col("value")) for func in (latest, previous, following)
    }
    result_df = series.scan(
        df, step, distinct=True, sources=df.filter(F.isnotnull("value"))
    )
    assert collect_sorted_tuples(result_df, "key", "place", *step) == sorted(
        row[:5] for row in compute_expected_neighbors(rows)
    )


def test_plan_splits_hot_key_from_sample(spark):
    key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 5000)
    fraction = get_sample_fraction(spark)
    sample_df = (
        spark.range(2_000_000).select(key.alias("key"), "id").sample(fraction, seed=1)
    )
    split_points = Series.plan(sample_df, ["key"], ["id"], fraction).cuts
    assert {key for key, _ in split_points} == {0}
    assert len(split_points) == pytest.approx(20, abs=5)


@pytest.mark.parametrize(("n_copies", "shuffles_first"), [(2, False), (200_000, True)])
def test_deduplicates_before_shuffle_only_when_heavily_duplicated(
    spark, n_copies, shuffles_first
):
    df = spark.range(400_000).select(
        F.lit(1).alias("key"), F.greatest("id", F.lit(n_copies - 1)).alias("id")
    )
    result_df = Series.plan(df, ["key"], ["id"]).scan(
        df, {"before": previous(F.col("id"))}, distinct=True
    )
    assert (
        "Deduplicate" in result_df._jdf.queryExecution().analyzed().toString()
    ) == shuffles_first
    assert result_df.filter("before = id - 1").count() == 400_000 - n_copies


def test_uniformly_distributed_keys_are_not_split(spark):
    df = spark.range(400_000).select((F.col("id") % 1000).alias("key"), "id")
    assert not Series.plan(df, ["key"], ["id"]).cuts


@pytest.mark.parametrize(
    "n_times", [1, 100_000], ids=["all at one time", "spread over time"]
)
def test_scan_spreads_hot_key_across_partitions(spark, n_times):
    n_rows = 600_000
    key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 5000)
    df = spark.range(n_rows).select(
        key.alias("key"), F.timestamp_seconds(F.col("id") % n_times).alias("time"), "id"
    )
    config = {
        "spark.acequia.minSliceRows": "1000",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with tables.settings(spark, config):
        result_df = Series.plan(df, ["key"], ["time", "id"]).scan(
            df, {"before": total_before(F.lit(1))}
        )
        stats_df = result_df.groupBy(F.spark_partition_id()).agg(
            F.count("*").alias("n"), F.max("before").alias("before")
        )
        max_partition_size, max_row_index = stats_df.agg(
            F.max("n"), F.max("before")
        ).first()
    assert max_partition_size < n_rows / 10
    assert max_row_index == n_rows / 2 - 1


@pytest.fixture
def gappy(spark):
    values = {0: None, 1: 1.0, 2: None, 6: None, 7: 4.0, 9: None}
    rows = [
        (offset, 1, date(2024, 1, 1) + timedelta(days=offset), value)
        for offset, value in values.items()
    ]
    other_site_row = (99, 2, date(2024, 1, 5), None)
    return create_literal_df(
        spark,
        [*rows, other_site_row],
        "row_id bigint, site_id bigint, obs_date date, x double",
    )


def collect_ordered_values(df):
    return [row["x"] for row in df.orderBy("site_id", "obs_date").collect()]
