"""Audit log of live decisions: their end-of-day values and any revisions caused by late crop settings."""

from dataclasses import replace
from datetime import date, timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acequia.domain import UNKNOWN_CATEGORY
from acequia.functions.dates import utc_day
from acequia.models.registry import Registry, read_models
from acequia.models.replay import replay_controller_decisions
from acequia.operators.frames import create_literal_df, union_all
from acequia.operators.messages import (
    as_of_join,
    to_controller_readings,
    select_setting,
    extract_setting_events,
)
from acequia.operators.series import Series
from acequia.session import run_concurrently
from acequia.sources import schemas
from acequia.sources.keyed import KeyedTable, TableSpec
from acequia.sources.storage import join_path
from acequia.streaming.arrivals import MicroBatch, start_with_batch_summary
from acequia.streaming.decisions import SETTINGS
from acequia.streaming.history import (
    DEVICE_TIME_COLUMNS,
    Reach,
    append_once,
    event_day,
    read_once,
)
from acequia.streaming.runner import Pace, StreamJob

CROP_SETTINGS = replace(
    SETTINGS,
    schema="event_id bigint, device_id bigint, event_time timestamp, categorie int, received_on date",
)
REVISIONS = TableSpec(
    "tick_id bigint, revision int, published_on date, device_id bigint, event_time timestamp, categorie int, "
    "predicted_status int, predicted_volume double, soil_moisture double, soil_temp double, received_on date",
    keys=["tick_id", "published_on"],
    period=event_day,
    cluster=DEVICE_TIME_COLUMNS,
)


def log_revisions(
    spark: SparkSession,
    ticks: str,
    events: str,
    models: str,
    output: str,
    pace: Pace = Pace(),
) -> StreamJob:
    """Maintain the `revisions` table: each tick's decision on the day it was received and on later days it changed.

    Messages must arrive in ascending order of the UTC day of `received_at`; a batch may span a partial day or several.
    Rows for the latest day are updated until that day ends. Rows for earlier days are immutable.
    """
    registry = read_models(spark, models)
    settings = KeyedTable(spark, join_path(output, "crop_settings"), CROP_SETTINGS)
    revisions = KeyedTable(spark, join_path(output, "revisions"), REVISIONS)

    def update_revisions(
        commit: int, batch: MicroBatch, days: list[date], stored_revisions: DataFrame
    ) -> None:
        if not days:
            revisions.upsert(commit, create_literal_df(spark, [], REVISIONS.schema))
            return
        prior_settings = Reach(commit, batch.earliest).read_devices(
            settings, commit - 1
        )
        stored_ticks = stored_revisions.groupBy(*batch.readings.columns).agg(
            F.count_if(F.col("published_on") < days[0])
            .cast("int")
            .alias("n_published"),
            F.max("published_on").alias("last_published_on"),
        )
        with read_once(commit, stored_ticks, prior_settings):
            ticks = union_all([batch.readings, stored_ticks])
            categories = batch.settings.unionByName(prior_settings)
            revised_ticks = _compute_revisions(
                ticks, categories, batch.series(stored_ticks, categories), days
            )
            revisions.amend(
                commit,
                replay_controller_decisions(revised_ticks, registry),
                F.col("withdrawn"),
            )

    def process_batch(commit: int, batch: MicroBatch) -> None:
        days = sorted(
            day for (day,) in batch.earliest.select("received_on").distinct().collect()
        )
        # Only crop settings revise stored ticks. A late tick adds its own rows, and a duplicate rewrites them.
        replay_range = Reach(commit, batch.settings)
        stored_revisions = replay_range.read(revisions, commit - 1)
        run_concurrently(
            spark,
            lambda: append_once(settings, commit, batch.settings, replay_range),
            lambda: update_revisions(commit, batch, days, stored_revisions),
        )

    received_on = utc_day(F.col("received_at")).alias("received_on")
    all_settings = extract_setting_events(
        pace.read(spark, events, schemas.CONTROL_EVENTS), received_on
    )
    streams = [
        to_controller_readings(
            pace.read(spark, ticks, schemas.SENSOR_TICKS), received_on
        ),
        select_setting(all_settings, "categorie", "categorie"),
    ]
    tables = {"revisions": revisions, "crop_settings": settings}
    return start_with_batch_summary(
        "log_revisions", streams, process_batch, tables, output, pace
    )


def _compute_revisions(
    ticks: DataFrame, categories: DataFrame, series: Series, days: list[date]
) -> DataFrame:
    """Return a row per tick and day (`published_on`) on which the tick was received or its `categorie` changed.

    Revision numbers continue from the tick's `n_published` rows on earlier days. If the change published on
    `last_published_on` has since been reverted that same day, its row is also returned, flagged as `withdrawn`.
    """
    received_on = F.col("received_on")
    snapshot_cols = {
        day: f"view_{index}"
        for index, day in enumerate([days[0] - timedelta(days=1), *days])
    }
    snapshot_exprs = {
        name: F.when(received_on <= day, F.col("categorie"))
        for day, name in snapshot_cols.items()
    }
    snapshots = as_of_join(
        ticks, [categories.withColumns(snapshot_exprs)], series, list(snapshot_exprs)
    )

    def is_new_or_changed(previous_day: date, day: date) -> Column:
        return (received_on == day) | (
            (received_on < day)
            & (F.col(snapshot_cols[day]) != F.col(snapshot_cols[previous_day]))
        )

    change_flags = F.array(
        *(is_new_or_changed(*day_pair) for day_pair in pairwise(snapshot_cols))
    )
    day_index = F.col("place")
    entries = F.array(
        *(
            F.struct(
                F.lit(day).alias("day"), F.col(snapshot_cols[day]).alias("categorie")
            )
            for day in days
        )
    )
    flagged_ticks = snapshots.fillna(UNKNOWN_CATEGORY, list(snapshot_exprs)).withColumn(
        "news", change_flags
    )
    return (
        flagged_ticks.select(
            *ticks.columns, "news", F.posexplode(entries).alias("place", "entry")
        )
        .filter(
            F.get("news", day_index)
            | (F.col("entry.day") == F.col("last_published_on"))
        )
        .select(
            *ticks.columns,
            "entry.categorie",
            F.col("entry.day").alias("published_on"),
            (
                F.zeroifnull("n_published")
                + F.size(F.array_remove(F.slice("news", 1, day_index), False))
            ).alias("revision"),
            (~F.get("news", day_index)).alias("withdrawn"),
        )
    )
