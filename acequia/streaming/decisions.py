"""The irrigation decision log and the two policies for scoring sensor ticks."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acequia.domain import SITE_DAY, UNKNOWN_CATEGORY
from acequia.functions.numeric import all_not_null
from acequia.models.registry import Registry
from acequia.models.replay import replay_controller_decisions
from acequia.models.scoring import score
from acequia.operators import daily
from acequia.operators.frames import union_all
from acequia.operators.joins import join_aggregate
from acequia.operators.messages import (
    SOIL_COLUMNS,
    TICK_COLUMNS,
    as_of_join,
    to_controller_readings,
    select_setting,
    to_soil_readings,
)
from acequia.session import run_concurrently
from acequia.sources import schemas
from acequia.sources.keyed import KeyedTable, TableSpec
from acequia.sources.readers import read_parquet
from acequia.sources.storage import join_path
from acequia.streaming.arrivals import MicroBatch
from acequia.streaming.history import (
    DEVICE_TIME_COLUMNS,
    Reach,
    append_once,
    event_day,
    read_once,
)

SETTINGS = TableSpec(
    "event_id bigint, device_id bigint, event_time timestamp, setting string, setting_value int",
    keys=["event_id"],
    period=event_day,
    append_only=True,
    cluster=DEVICE_TIME_COLUMNS,
)
# The latest event per device and setting.
CURRENT_SETTINGS = TableSpec(
    SETTINGS.schema,
    keys=["device_id", "setting"],
    precedence=["event_time", "event_id"],
    cluster=["device_id"],
)
_TICK_DDL = "tick_id bigint, device_id bigint, event_time timestamp"
_INPUTS_DDL = "soil_moisture double, soil_temp double, categorie int"
_DECISION_DDL = "predicted_status int, predicted_volume double"


class DecisionPolicy(Protocol):
    """A strategy for turning ticks into decisions. Its `layout` must include the reading columns and `categorie`."""

    layout: TableSpec

    def readings(self, ticks: DataFrame) -> DataFrame:
        """Select the raw ticks to log and convert them to readings."""

    def decide(self, readings: DataFrame, replay_range: Reach) -> DataFrame:
        """Return decision log rows for readings that include `categorie` and all fall within `replay_range`."""


class DevicePolicy:
    """Reproduce the controller's decisions: use fixed weather, and score faulty input but flag it as `suspect`."""

    layout = TableSpec(
        f"{_TICK_DDL}, {_INPUTS_DDL}, suspect boolean, {_DECISION_DDL}",
        keys=["tick_id"],
        period=event_day,
        cluster=DEVICE_TIME_COLUMNS,
    )

    def __init__(self, registry: Registry) -> None:
        self._registry = registry

    def readings(self, ticks: DataFrame) -> DataFrame:
        """Return the ticks that have both readings; a disconnected probe appears as its sentinel value."""
        return to_controller_readings(ticks)

    def decide(self, readings: DataFrame, replay_range: Reach) -> DataFrame:
        """Score every reading with the latest model."""
        return replay_controller_decisions(readings, self._registry)


class WeatherPolicy:
    """Score with the day's observed weather and the site's deployed model, leaving faulty input unscored."""

    layout = TableSpec(
        f"{_TICK_DDL}, site_id bigint, {_INPUTS_DDL}, eto double, vpd double, outcome string, model_id bigint, {_DECISION_DDL}",
        keys=["tick_id"],
        period=event_day,
        cluster=DEVICE_TIME_COLUMNS,
    )

    def __init__(self, registry: Registry, weather: str, sites: str) -> None:
        self._registry = registry
        self._weather = weather
        self._sites = sites

    def readings(self, ticks: DataFrame) -> DataFrame:
        """Return all ticks, with nulls for failed probe measurements."""
        return to_soil_readings(ticks).select(*TICK_COLUMNS, "site_id", *SOIL_COLUMNS)

    def decide(self, readings: DataFrame, replay_range: Reach) -> DataFrame:
        """Assign each reading an `outcome`, and score those with complete inputs.

        Weather and sites are reloaded for each batch to pick up newly loaded days.
        """
        spark = readings.sparkSession
        sites = read_parquet(spark, self._sites, schemas.SITES)
        weather_history = read_parquet(spark, self._weather, schemas.WEATHER_DAYS)
        # Valid ISO dates sort lexicographically, and a filter on the raw string is pushed down to the scan.
        recent_weather = weather_history.filter(
            F.col("obs_date") >= replay_range.first_day.isoformat()
        )
        weather = daily.derive_daily_weather(recent_weather, sites)

        outcome = (
            F.when(~all_not_null(*SOIL_COLUMNS), "sensor_fault")
            .when(F.col("categorie") == UNKNOWN_CATEGORY, "no_category")
            .when(~all_not_null("eto", "vpd"), "no_weather")
            .otherwise("scored")
        )
        deployed_id = F.col("model_id")
        model_id = F.when(deployed_id.isin(self._registry.ids), deployed_id).otherwise(
            self._registry.newest_id
        )
        inputs = (
            join_aggregate(
                readings.withColumn("obs_date", event_day()), weather, SITE_DAY
            )
            .join(sites.select("site_id", "model_id"), "site_id", "left")
            .withColumns(
                {"outcome": outcome, "model_id": F.when(outcome == "scored", model_id)}
            )
        )
        return score(inputs, self._registry)


class DecisionLog:
    """Maintains the `settings`, `standing_settings` and `decisions` tables used by downstream steps of a batch."""

    def __init__(
        self, spark: SparkSession, output: str, policy: DecisionPolicy
    ) -> None:
        self.policy = policy
        self.settings = KeyedTable(spark, join_path(output, "settings"), SETTINGS)
        self.standing = KeyedTable(
            spark, join_path(output, "standing_settings"), CURRENT_SETTINGS
        )
        self.decisions = KeyedTable(
            spark, join_path(output, "decisions"), policy.layout
        )
        self.tables = {
            "settings": self.settings,
            "standing_settings": self.standing,
            "decisions": self.decisions,
        }

    def apply(self, commit: int, batch: MicroBatch) -> None:
        """Score the new readings, and rescore stored readings whose category is changed by a new event."""
        # Run this before the concurrent steps, because it computes the batch summary that they share.
        self.standing.upsert(commit, batch.settings)
        run_concurrently(
            batch.readings.sparkSession,
            lambda: append_once(self.settings, commit, batch.settings),
            lambda: self._decide(commit, batch),
        )

    def earlier_settings(
        self, commit: int, replay_range: Reach, setting_name: str
    ) -> DataFrame:
        """Return a setting's events from before `commit` that apply within the range, possibly with duplicates.

        Most devices need only their current setting. History is read only for those that set it within the range.
        """
        matches_setting = F.col("setting") == setting_name
        current_settings = replay_range.read_devices(self.standing, commit - 1).filter(
            matches_setting
        )
        if commit == 0:
            return current_settings
        history = Reach(commit, replay_range.within(current_settings)).read_devices(
            self.settings, commit - 1
        )
        return union_all([current_settings, history.filter(matches_setting)])

    def _decide(self, commit: int, batch: MicroBatch) -> None:
        readings = batch.readings
        new_categories = _get_category_settings(batch.settings)
        replay_range = Reach(commit, batch.earliest_ticks, new_categories)
        stored_decisions, prior_categories = run_concurrently(
            readings.sparkSession,
            lambda: Reach(commit, new_categories).read(self.decisions, commit - 1),
            lambda: _get_category_settings(
                self.earlier_settings(commit, replay_range, "categorie")
            ),
        )
        with read_once(commit, stored_decisions, prior_categories):
            ticks = readings.unionByName(stored_decisions.select(*readings.columns))
            categories = new_categories.unionByName(prior_categories)
            ticks_to_score = (
                as_of_join(
                    ticks,
                    [categories],
                    batch.series(stored_decisions, categories),
                    ["categorie"],
                )
                .fillna(UNKNOWN_CATEGORY, ["categorie"])
                .join(stored_decisions, ["tick_id", "categorie"], "left_anti")
            )
            self.decisions.upsert(
                commit, self.policy.decide(ticks_to_score, replay_range)
            )


def _get_category_settings(settings: DataFrame) -> DataFrame:
    return select_setting(settings, "categorie", "categorie")
