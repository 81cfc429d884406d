"""Numeric and boolean column helpers with explicit null handling."""

import math
from collections.abc import Hashable, Iterable, Mapping
from functools import reduce
from operator import add, and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from acequia.domain import Range


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(value) < math.inf, value)


def clip(value: Column, bounds: Range) -> Column:
    """Clip a value to a fixed range."""
    return clamp(value, F.lit(bounds.low), F.lit(bounds.high))


def clamp(value: Column, low: Column, high: Column) -> Column:
    """Apply the lower bound, then the upper bound. Null bounds are ignored and null values stay null."""
    return F.when(value.isNotNull(), F.least(F.greatest(value, low), high))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def null_as_false(condition: Column) -> Column:
    """Treat a null condition as false."""
    return F.coalesce(condition, F.lit(False))


def all_not_null(*values: Column | str) -> Column:
    """Check whether all values are non-null."""
    return reduce(and_, (F.isnotnull(value) for value in values))


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the true conditions in each row. The conditions must not be null."""
    return reduce(add, (condition.cast("int") for condition in conditions))


def map_lookup(key: Column, mapping: Mapping[Hashable, object]) -> Column:
    """Look up `key` in a small static mapping, returning null if it is not found."""
    cases = [F.when(key == code, F.lit(value)) for code, value in mapping.items()]
    return F.coalesce(*cases, F.lit(None))
