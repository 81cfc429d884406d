"""Helpers for reading only the stored history that new messages can affect."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acequia.functions.dates import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    time_bucket_start,
    utc_day,
)
from acequia.operators.frames import union_all
from acequia.operators.joins import join_aggregate
from acequia.sources.keyed import KeyedTable

# Sort order within message files, so that a filter can skip to one device's recent rows.
DEVICE_TIME_COLUMNS = ("device_id", "event_time")
# Limits on how many devices a filter lists, and how many of them get an individual lower bound.
MAX_NAMED_DEVICES = 4096
MAX_PER_DEVICE_BOUNDS = 256
# Devices whose start time is this close to the latest start time share one lower bound.
ON_TIME_SECONDS = 900


def event_day() -> Column:
    """Return the UTC day of `event_time`, the partition key of message tables."""
    return utc_day(F.col("event_time"))


class Reach:
    """An open-ended time range per device with new messages, starting at or before its earliest one.

    The lower bounds are inlined as filter literals, so the scan skips other days, other devices and earlier times:
    a late message extends the range for its own device only. If there are too many devices to list, the filter
    lists those with the earliest bounds, and a join selects the others from the recent rows.
    """

    def __init__(self, commit: int, *messages: DataFrame) -> None:
        message_times = union_all(df.select(*DEVICE_TIME_COLUMNS) for df in messages)
        self._devices = message_times.groupBy("device_id").agg(
            F.min("event_time").alias("_since")
        )
        # On the first commit every stored row comes from these messages, so no filtering is needed.
        self._is_everything = commit == 0

    @property
    def first_day(self) -> date:
        """The earliest UTC day in range for any device, or `date.max` if there are no messages."""
        return (
            date(1970, 1, 1) + timedelta(microseconds=min(self._bounds.values()))
            if self._bounds
            else date.max
        )

    def read(
        self, table: KeyedTable, as_of: int, time_col: str = "event_time"
    ) -> DataFrame:
        """Read the table rows whose `time_col` is within the range."""
        if self._is_everything:
            return table.read(as_of)
        return table.read(as_of, lambda df: self.within(df, time_col), self.first_day)

    def read_devices(self, table: KeyedTable, as_of: int) -> DataFrame:
        """Read all table rows for the devices in the range, regardless of time."""

        def filter_devices(df: DataFrame) -> DataFrame:
            if self._names_all:
                return df.filter(_build_device_predicate(self._bounds))
            return self._joined(df, F.isnotnull("_since"))

        return table.read(as_of, None if self._is_everything else filter_devices)

    def within(self, rows: DataFrame, time_col: str = "event_time") -> DataFrame:
        """Filter to the rows whose `time_col` is within the range."""
        devices_by_bound = {}
        shared_bound = max(self._bounds.values(), default=0)
        for device_id, bound in self._bounds.items():
            # Every row is tested against every bound, so round down to whole days when an exact join follows.
            if bound < shared_bound and not self._names_all:
                bound -= bound % (SECONDS_PER_DAY * MICROS_PER_SECOND)
            devices_by_bound.setdefault(bound, []).append(device_id)
        device_filters = {
            bound: _build_device_predicate(device_ids)
            for bound, device_ids in devices_by_bound.items()
        }
        if not self._names_all:
            device_filters[shared_bound] = "true"
        predicate = " OR ".join(
            f"{device_filter} AND {time_col} >= timestamp_micros({bound})"
            for bound, device_filter in device_filters.items()
        )
        rows = rows.filter(predicate or "false")
        return (
            rows
            if self._names_all
            else self._joined(rows, F.col(time_col) >= F.col("_since"))
        )

    @cached_property
    def _bounds(self) -> dict[int, int]:
        """Lower bounds in epoch microseconds by device id, for the devices that start earliest."""
        start_times = self._devices.select(
            F.unix_micros("_since").alias("micros"), "device_id"
        )
        earliest = start_times.orderBy("micros").limit(MAX_NAMED_DEVICES + 1).collect()
        if not earliest:
            return {}
        late_cutoff = earliest[-1]["micros"] - ON_TIME_SECONDS * MICROS_PER_SECOND
        shared_bound = earliest[
            min(
                sum(since < late_cutoff for since, _ in earliest), MAX_PER_DEVICE_BOUNDS
            )
        ]["micros"]
        return {device_id: min(since, shared_bound) for since, device_id in earliest}

    @property
    def _names_all(self) -> bool:
        return len(self._bounds) <= MAX_NAMED_DEVICES

    def _joined(self, rows: DataFrame, condition: Column) -> DataFrame:
        return (
            join_aggregate(rows, self._devices, ["device_id"])
            .filter(condition)
            .drop("_since")
        )


def append_once(
    table: KeyedTable, commit: int, messages: DataFrame, reach: Reach | None = None
) -> None:
    """Append messages not already stored. Duplicates share a device and time, so only the replay range is searched.

    Pass the messages' replay range as `reach`, if available, to avoid recomputing it.
    """
    table.append(
        commit, messages, (reach or Reach(commit, messages)).read(table, commit - 1)
    )


@contextmanager
def read_once(commit: int, *frames: DataFrame) -> Iterator[None]:
    """Cache DataFrames that a batch reuses. Skipped for the first batch, whose plain scans are cheaper uncached."""
    cached_dfs = [df.persist() for df in frames] if commit else []
    try:
        yield
    finally:
        for df in cached_dfs:
            df.unpersist()


def get_initial_states(
    replayed_rows: DataFrame,
    was_on: Column,
    current_states: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Return each key's `is_on` state at the start of a replay, without reading older history.

    If the replay covers stored rows, use `was_on` from the first one. Otherwise the replay starts
    after all stored rows, so use the state in `current_states`.
    """
    prior_states = replayed_rows.select(
        *keys, was_on.alias("was_on"), F.struct(*order).alias("place")
    )
    candidates = union_all([prior_states, current_states.select(*keys, "is_on")])
    return candidates.groupBy(*keys).agg(
        F.coalesce(F.min_by("was_on", "place"), F.max("is_on")).alias("is_on")
    )


def truncate_to_day(messages: DataFrame) -> DataFrame:
    """Truncate `event_time` to the start of its UTC day, so that a replay range covers the whole day."""
    return messages.withColumn(
        "event_time", time_bucket_start(F.col("event_time"), SECONDS_PER_DAY)
    )


def _build_device_predicate(device_ids: Iterable[int]) -> str:
    id_list = ", ".join(f"{device_id}L" for device_id in device_ids)
    return f"device_id IN ({id_list})" if id_list else "false"
