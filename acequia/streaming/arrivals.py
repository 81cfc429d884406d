"""Micro-batches of ticks and settings, with a small cached summary that avoids repeated scans.

Spark does not push filters or projections down into a micro-batch, so every use of one scans the files
of both streams. Caching all ticks costs more than it saves. Instead, a single scan builds a summary
for planning the work, and the ticks are reread only to compute decisions.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acequia.operators.frames import union_all
from acequia.operators.messages import TICK_COLUMNS, build_message_series
from acequia.operators.series import Series
from acequia.operators.skew import get_sample_fraction
from acequia.sources.keyed import KeyedTable
from acequia.streaming.runner import Pace, StreamJob, start


@dataclass(frozen=True)
class MicroBatch:
    """The messages of a micro-batch. Every use of `readings` rescans its files; other fields use the cached summary.

    `earliest` includes each device's earliest `event_time`, grouped by the other columns common to ticks and settings.
    `earliest_ticks` is the subset that comes from ticks.

    The first action materializes the summary and should run alone, as concurrent actions would each compute it.
    """

    readings: DataFrame
    settings: DataFrame
    earliest: DataFrame
    earliest_ticks: DataFrame
    sampled_ticks: DataFrame

    def series(self, *other_dfs: DataFrame) -> Series:
        """Build the `Series` for scanning the readings together with other messages."""
        sample_fraction = get_sample_fraction(self.readings.sparkSession)
        return build_message_series(
            self.sampled_ticks,
            union_all(other_dfs).sample(sample_fraction, seed=1),
            share=sample_fraction,
        )


def start_with_batch_summary(
    job_name: str,
    streams: Sequence[DataFrame],
    batch_handler: Callable[[int, MicroBatch], None],
    tables: Mapping[str, KeyedTable],
    output: str,
    stream_config: Pace,
) -> StreamJob:
    """Start a job over a readings stream and a settings stream, passing each `MicroBatch` to `batch_handler`."""
    readings_df, settings_df = streams
    is_tick = F.col("_is_tick")
    common_columns = [
        name for name in settings_df.columns if name in readings_df.columns
    ]

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        # Let AQE coalesce the summary's small partitions. This affects the stream's session, not the caller's.
        batch_df.sparkSession.conf.set(
            "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true"
        )
        # Persist to disk so that the summary of a large backlog does not compete with sorts for memory.
        summary_df = _summarize_batch(batch_df, settings_df.columns).persist(
            StorageLevel.DISK_ONLY
        )
        micro_batch = MicroBatch(
            readings=batch_df.filter(is_tick).select(*readings_df.columns),
            settings=summary_df.filter(~is_tick).select(*settings_df.columns),
            earliest=summary_df.select(*common_columns),
            earliest_ticks=summary_df.filter(is_tick).select(*common_columns),
            sampled_ticks=summary_df.filter(F.isnotnull("_draw")).select(*TICK_COLUMNS),
        )
        try:
            batch_handler(batch_id, micro_batch)
        finally:
            summary_df.unpersist()

    messages_df = union_all(
        [
            readings_df.withColumn("_is_tick", F.lit(True)),
            settings_df.withColumn("_is_tick", F.lit(False)),
        ]
    )
    return start(job_name, [messages_df], process_batch, tables, output, stream_config)


def _summarize_batch(batch_df: DataFrame, setting_columns: Sequence[str]) -> DataFrame:
    """Return one row per distinct setting and sampled tick, aggregating a device's other ticks to their earliest time."""
    is_tick = F.col("_is_tick")
    is_sampled = is_tick & (F.col("_draw") < get_sample_fraction(batch_df.sparkSession))
    return (
        batch_df.withColumn("_draw", F.rand(seed=1))
        .groupBy(
            "_is_tick",
            *(name for name in setting_columns if name != "event_time"),
            F.when(~is_tick, F.col("event_time")).alias("_set_at"),
            # Grouping by the random value preserves sampled duplicates, so skew from one repeated tick stays visible.
            *(
                F.when(is_sampled, F.col(name)).alias(name)
                for name in ("tick_id", "_draw")
            ),
        )
        .agg(F.min("event_time").alias("event_time"))
    )
