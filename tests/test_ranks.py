"""Tests that medians and other order statistics are exact."""

import math
import statistics
from random import Random

import pytest
from pyspark.sql import functions as F

from acequia.operators.frames import create_literal_df
from acequia.operators.ranks import (
    compute_group_medians,
    medians_of,
    table_medians,
    values_at_ranks,
    with_group_medians,
)

RANDOM = Random(3)
VALUE_CASES = {
    "one value": [4.0],
    "two values": [1.0, 4.0],
    "constant": [2.5] * 50,
    "mostly tied": [0.0] * 400 + [-0.0] * 50 + [RANDOM.gauss(0, 1) for _ in range(100)],
    "all distinct": [RANDOM.gauss(-20, 0.001) for _ in range(30_000)],
    "neighbouring doubles": [1 + step * math.ulp(1.0) for step in range(101)],
    "every magnitude": [
        sign * 10.0**power for power in range(-300, 300, 7) for sign in (1, 1, -1)
    ],
}


@pytest.mark.parametrize("kind", VALUE_CASES)
def test_table_median(spark, kind):
    df = create_literal_df(
        spark,
        [(value, None) for value in [*VALUE_CASES[kind], None]],
        "x double, empty double",
    )
    assert table_medians(df, ["x", "empty"]) == {
        "x": statistics.median(VALUE_CASES[kind]),
        "empty": None,
    }


@pytest.fixture
def all_columns(spark):
    rows = [(kind, x) for kind, values in VALUE_CASES.items() for x in values]
    return create_literal_df(spark, rows, "kind string, x double")


def test_values_at_multiple_ranks_for_multiple_groups(all_columns):
    actual = values_at_ranks(
        all_columns,
        F.col("kind"),
        F.col("x"),
        lambda n: {1, n // 3 + 1, n * 9 // 10 + 1, n},
    )
    for kind, values in VALUE_CASES.items():
        assert actual[kind].size == len(values)
        assert actual[kind].at == {
            rank: sorted(values)[rank - 1] for rank in actual[kind].at
        }


def test_group_medians_with_hot_key(all_columns, sliced):
    actual = dict(compute_group_medians(all_columns, ["kind"], ["x"]).collect())
    assert actual == {
        kind: statistics.median(values) for kind, values in VALUE_CASES.items()
    }


def test_medians_from_value_counts(all_columns):
    actual = medians_of(
        all_columns.groupBy("kind", "x").count(),
        F.col("kind"),
        F.col("x"),
        F.col("count"),
    )
    assert actual == {
        kind: statistics.median(values) for kind, values in VALUE_CASES.items()
    }


def test_adds_group_median_to_every_row_for_hot_and_regular_keys(all_columns, sliced):
    df = all_columns.withColumn("empty", F.lit(None).cast("double"))
    result_df = with_group_medians(df, "kind", ["x", "empty"], order=["x"])
    actual = {
        tuple(row)
        for row in result_df.groupBy("kind", "median_x", "median_empty")
        .count()
        .collect()
    }
    assert actual == {
        (kind, statistics.median(values), None, len(values))
        for kind, values in VALUE_CASES.items()
    }
