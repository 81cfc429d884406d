"""Skew-aware running aggregates over ordered rows.

A window sends all rows of a key to one task, which is fine for non-skewed keys. Skewed keys are
range-partitioned into slices instead: the window runs within each slice, and the carry-over from
other slices is computed from one summary row per slice.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from acequia.functions.numeric import all_not_null
from acequia.operators.frames import create_literal_df, union_all
from acequia.operators.skew import compute_split_points, split_by_skew

SLICE_COLUMN = "_slice"


@dataclass(frozen=True, eq=False)
class RunningAggregate:
    """A running aggregate over a series: either the nearest non-null value or a cumulative sum."""

    value: Column
    summed: bool = False
    backward: bool = False
    inclusive: bool = True

    def summary(self, position: Column) -> Column:
        """Return the per-slice aggregate to carry over, given each row's position in the slice."""
        if self.summed:
            return F.sum(self.value)
        agg_func = F.min_by if self.backward else F.max_by
        return agg_func(self.value, F.when(self.value.isNotNull(), position))

    def combine(self, slice_value: Column, carry_over: Column) -> Column:
        """Combine the running value within a slice with the carry-over from other slices."""
        return (
            slice_value + F.zeroifnull(carry_over)
            if self.summed
            else F.coalesce(slice_value, carry_over)
        )


# A scan step is either a mapping of output column names to running aggregates, or a filter condition.
SeriesStep = Mapping[str, RunningAggregate] | Column


def latest(value: Column) -> RunningAggregate:
    """Return the last non-null value up to and including the current row."""
    return RunningAggregate(value)


def previous(value: Column) -> RunningAggregate:
    """Return the last non-null value before the current row."""
    return RunningAggregate(value, inclusive=False)


def following(value: Column) -> RunningAggregate:
    """Return the first non-null value after the current row."""
    return RunningAggregate(value, backward=True, inclusive=False)


def total_before(value: Column) -> RunningAggregate:
    """Return the sum over all rows before the current row."""
    return RunningAggregate(value, summed=True, inclusive=False)


def total_after(value: Column) -> RunningAggregate:
    """Return the sum over all rows after the current row."""
    return RunningAggregate(value, summed=True, backward=True, inclusive=False)


@dataclass(frozen=True)
class Series:
    """A window specification: rows partitioned by non-null `keys` and sorted ascending by `order`.

    Only exact duplicates may tie on `order`. Instantiate directly when the row count per key is
    bounded (e.g. one row per day); otherwise use `Series.plan`.
    """

    keys: Sequence[str]
    order: Sequence[str]
    cuts: Sequence[tuple] = ()

    @classmethod
    def plan(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        fraction: float = 1.0,
    ) -> "Series":
        """Build a series with split points for the skewed keys of `df`.

        `df` only needs to be representative of the given `fraction` of the rows to scan.
        """
        return cls(
            keys,
            order,
            compute_split_points(df, keys, _temporal_to_numeric(df, order), fraction),
        )

    def scan(
        self,
        df: DataFrame,
        *steps: SeriesStep,
        within: Sequence[str] = (),
        distinct: bool = False,
        sources: DataFrame | None = None,
    ) -> DataFrame:
        """Apply the steps in order, sharing one shuffle. A step may reference columns added by earlier steps.

        `within` lists additional non-null partition columns, and `distinct` removes duplicate rows.
        For a single step without sums or `within`, `sources` may provide the subset of `df` that holds all
        of the step's non-null values; slice summaries are then computed from that subset alone.
        """
        group_cols = [*self.keys, *within]

        def apply_steps(
            step_df: DataFrame, partition_cols: Sequence[str], add_aggregates: Callable
        ) -> DataFrame:
            step_df = (
                _drop_adjacent_duplicates(step_df, partition_cols, self.order)
                if distinct
                else step_df
            )
            for step in steps:
                step_df = (
                    add_aggregates(step_df, step, group_cols)
                    if isinstance(step, Mapping)
                    else step_df.filter(step)
                )
            return step_df

        if not self.cuts:
            return apply_steps(df, group_cols, self._scan_whole)
        non_skewed_df, skewed_df = split_by_skew(
            df, self.keys[0], sorted({point[0] for point in self.cuts})
        )
        # Repeated split points mean that duplicates of one row fill entire slices, so deduplicate before the shuffle.
        if distinct and len(set(self.cuts)) < len(self.cuts):
            skewed_df = skewed_df.distinct()
        # Filter nulls explicitly: Spark would infer this filter for the summaries only, preventing shuffle reuse.
        numbered_df = skewed_df.filter(all_not_null(*group_cols)).withColumn(
            SLICE_COLUMN, self._slice_number(df)
        )
        sliced_df = numbered_df.repartition(*group_cols, SLICE_COLUMN)
        scan_slices = partial(
            self._scan_slices, placed=None if sources is None else self._placed(sources)
        )
        return apply_steps(non_skewed_df, group_cols, self._scan_whole).unionByName(
            apply_steps(sliced_df, [*group_cols, SLICE_COLUMN], scan_slices).drop(
                SLICE_COLUMN
            )
        )

    def _scan_whole(
        self,
        df: DataFrame,
        step: Mapping[str, RunningAggregate],
        group_cols: Sequence[str],
    ) -> DataFrame:
        return df.withColumns(_build_window_columns(step, group_cols, self.order))

    def _scan_slices(
        self,
        df: DataFrame,
        step: Mapping[str, RunningAggregate],
        group_cols: Sequence[str],
        placed: DataFrame | None,
    ) -> DataFrame:
        slice_keys = [*group_cols, SLICE_COLUMN]
        carry_cols = {name: f"_inherited_{name}" for name in step}
        if placed is None:
            placed = df.withColumn(
                "_place",
                F.row_number().over(
                    Window.partitionBy(*slice_keys).orderBy(*self.order)
                ),
            )
        summary_df = placed.groupBy(*slice_keys).agg(
            *(
                agg.summary(F.col("_place")).alias(carry_cols[name])
                for name, agg in step.items()
            )
        )
        carry_aggs = {
            carry_cols[name]: replace(
                step[name], value=F.col(carry_cols[name]), inclusive=False
            )
            for name in step
        }
        carry_df = summary_df.withColumns(
            _build_window_columns(carry_aggs, group_cols, [SLICE_COLUMN])
        )
        windowed_df = df.withColumns(
            _build_window_columns(step, slice_keys, self.order)
        )
        # Use a left join, or Spark might broadcast the data rows to the summaries and run them in one task again.
        return (
            windowed_df.join(carry_df, slice_keys, "left")
            .withColumns(
                {
                    name: agg.combine(F.col(name), F.col(carry_cols[name]))
                    for name, agg in step.items()
                }
            )
            .select(*windowed_df.columns)
        )

    def _placed(self, sources: DataFrame) -> DataFrame:
        """Return the source rows of skewed keys with their slice number and position.

        Placeholder rows are added so that every slice gets a summary.
        """
        _, skewed_df = split_by_skew(
            sources, self.keys[0], sorted({point[0] for point in self.cuts})
        )
        placed = skewed_df.withColumns(
            {SLICE_COLUMN: self._slice_number(sources), "_place": F.struct(*self.order)}
        )
        placeholders = [
            (*point[: len(self.keys)], i + offset)
            for i, point in enumerate(self.cuts)
            for offset in (0, 1)
        ]
        schema = placed.select(*self.keys, SLICE_COLUMN).schema.toDDL()
        return union_all(
            [placed, create_literal_df(sources.sparkSession, placeholders, schema)]
        )

    def _slice_number(self, df: DataFrame) -> Column:
        """Count the split points at or before each row using binary search."""
        sort_cols = [*map(F.col, self.keys), *_temporal_to_numeric(df, self.order)]
        schema = df.select(*sort_cols).schema
        split_points = F.from_json(
            F.lit(json.dumps([dict(zip(schema.names, point)) for point in self.cuts])),
            ArrayType(schema),
        )
        strides = [2**power for power in reversed(range(len(self.cuts).bit_length()))]

        def advance(index: Column, stride: Column) -> Column:
            can_advance = F.try_element_at(split_points, index + stride) <= F.struct(
                *sort_cols
            )
            return F.when(can_advance, index + stride).otherwise(index)

        # Make the column non-nullable, or joining on it would add a null filter that repeats the search.
        return F.zeroifnull(F.aggregate(F.lit(strides), F.lit(0), advance))


def _build_window_columns(
    step: Mapping[str, RunningAggregate],
    partition_cols: Sequence[str],
    order: Sequence[str],
) -> dict[str, Column]:
    """Build a window expression for each running aggregate.

    Aggregates over following rows use a reversed sort order to keep the run time linear.
    """
    windows = {
        (backward, inclusive): Window.partitionBy(*partition_cols)
        .orderBy(*map(F.desc if backward else F.asc, order))
        .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
        for backward, inclusive in {
            (agg.backward, agg.inclusive) for agg in step.values()
        }
    }

    def apply_window(agg: RunningAggregate) -> Column:
        window = windows[agg.backward, agg.inclusive]
        if agg.summed:
            return F.zeroifnull(F.sum(agg.value).over(window))
        return F.last(agg.value, ignorenulls=True).over(window)

    return {name: apply_window(agg) for name, agg in step.items()}


def _drop_adjacent_duplicates(
    df: DataFrame, partition_cols: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate rows. Duplicates are adjacent in the window order, so no extra shuffle or sort is needed."""
    window = Window.partitionBy(*partition_cols).orderBy(*order)
    is_first = F.row_number().over(window) == F.rank().over(window)
    return (
        df.withColumn("_first_copy", is_first).filter("_first_copy").drop("_first_copy")
    )


def _temporal_to_numeric(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Convert date and timestamp columns to epoch numbers, which Spark and Python interpret identically."""
    converters = {"date": F.unix_date, "timestamp": F.unix_micros}
    dtypes = dict(df.dtypes)
    return [converters.get(dtypes[name], F.col)(name).alias(name) for name in columns]
