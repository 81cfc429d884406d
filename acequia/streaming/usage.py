"""Daily water usage per device."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acequia.operators.frames import latest_per_key
from acequia.operators.messages import select_setting
from acequia.operators.series import Series, latest
from acequia.sources.keyed import KeyedTable, TableSpec
from acequia.sources.storage import join_path
from acequia.streaming.arrivals import MicroBatch
from acequia.streaming.decisions import DecisionLog
from acequia.streaming.history import Reach, event_day, truncate_to_day

USAGE = TableSpec(
    "device_id bigint, usage_date date, n_decisions bigint, n_on bigint, "
    "depth_mm double, surface_m2 int, litres double",
    keys=["device_id", "usage_date"],
    period=lambda: F.col("usage_date"),
)


class UsageLog:
    """Maintains the `usage` table of water applied per device and day."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.usage = KeyedTable(spark, join_path(output, "usage"), USAGE)
        self.tables = {"usage": self.usage}

    def follow(self, log: DecisionLog, commit: int, batch: MicroBatch) -> None:
        """Recompute usage for the days whose decisions or surface area may have changed in this commit."""
        new_surfaces = _get_surface_settings(log.settings.changes(commit))
        replay_range = Reach(
            commit,
            truncate_to_day(log.decisions.changes(commit)),
            truncate_to_day(new_surfaces),
        )
        surfaces = new_surfaces.unionByName(
            _get_surface_settings(log.earlier_settings(commit, replay_range, "surface"))
        )
        self.usage.upsert(
            commit,
            compute_daily_usage(replay_range.read(log.decisions, commit), surfaces),
        )


def compute_daily_usage(decisions: DataFrame, surfaces: DataFrame) -> DataFrame:
    """Aggregate decision counts, water depth and litres per device and day, using the end-of-day surface area.

    Volumes are daily rates, so the depth is their mean. One millimetre over one square metre is one litre.
    """
    daily_stats = decisions.groupBy("device_id", event_day().alias("usage_date")).agg(
        F.count("*").alias("n_decisions"),
        F.count_if(F.col("predicted_status") == 1).alias("n_on"),
        F.avg("predicted_volume").alias("depth_mm"),
    )
    daily_surfaces = latest_per_key(
        surfaces.withColumn("usage_date", event_day()),
        USAGE.keys,
        ["event_time", "event_id"],
    )
    surface = F.col("surface_m2")
    return (
        Series(["device_id"], ["usage_date"])
        .scan(
            daily_stats.join(daily_surfaces, USAGE.keys, "full"),
            {"surface_m2": latest(surface)},
        )
        .filter(F.isnotnull("n_decisions"))
        .withColumn("litres", F.when(surface > 0, F.col("depth_mm") * surface))
    )


def _get_surface_settings(settings: DataFrame) -> DataFrame:
    return select_setting(settings, "surface", "surface_m2")
