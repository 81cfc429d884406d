"""Tests that approximate profiles match exact results within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from acequia.operators.profiles import yearly_profile
from acequia.queries.sql import load_statement


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_quantiles_within_error(values, estimates, relative_error):
    values, n = sorted(values), len(values)
    for quantile, value in estimates.items():
        min_rank = bisect_left(values, value) + 1
        max_rank = bisect_right(values, value)
        assert min_rank <= max_rank
        assert (
            min_rank - (relative_error * n + 1)
            <= quantile * n
            <= max_rank + (relative_error * n + 1)
        )


def assert_approx_distinct_count(values, estimate):
    assert abs(estimate - len(set(values))) <= 0.05 * len(set(values)) + 2


def assert_yearly_profile(rows, profile_df, columns):
    groups = defaultdict(list)
    for row in rows:
        for name in columns:
            if row[name] is not None:
                groups[row["obs_date"].year, name].append(row[name])
    actual = {(row.obs_year, row.column_name): row for row in profile_df.collect()}
    assert {key: row.n_values for key, row in actual.items()} == {
        key: len(values) for key, values in groups.items()
    }
    for key, row in actual.items():
        assert_quantiles_within_error(
            groups[key], {0.05: row.p05, 0.5: row.p50, 0.95: row.p95}, 0.001
        )
        assert_approx_distinct_count(groups[key], row.approx_distinct)


def test_yearly_profile_when_input_exceeds_sketch_capacity(spark):
    df = spark.range(0, 300_000, numPartitions=5).selectExpr(
        "DATE '2024-05-01' AS obs_date", "exp(sin(id)) AS x"
    )
    assert_yearly_profile(df.toArrow().to_pylist(), yearly_profile(df, ["x"]), ["x"])
