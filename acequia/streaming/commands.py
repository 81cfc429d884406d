"""On/off commands for each device's model-driven and manual irrigation actuators."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acequia.functions.numeric import null_as_false
from acequia.operators.frames import latest_per_key, union_all
from acequia.operators.messages import select_setting
from acequia.operators.series import Series, previous
from acequia.operators.skew import get_sample_fraction
from acequia.session import run_concurrently
from acequia.sources.keyed import KeyedTable, TableSpec
from acequia.sources.storage import join_path
from acequia.streaming.arrivals import MicroBatch
from acequia.streaming.decisions import DecisionLog
from acequia.streaming.history import (
    DEVICE_TIME_COLUMNS,
    Reach,
    event_day,
    get_initial_states,
    read_once,
)

_ACTUATOR_KEYS = ("device_id", "actuator")
_ORDER_COLUMNS = ("event_time", "message_id")

COMMANDS = TableSpec(
    "device_id bigint, actuator string, message_id bigint, event_time timestamp, is_on boolean",
    keys=["actuator", "message_id"],
    period=event_day,
    cluster=DEVICE_TIME_COLUMNS,
)
ACTUATOR_STATES = TableSpec(
    "device_id bigint, actuator string, is_on boolean",
    keys=_ACTUATOR_KEYS,
    cluster=_ACTUATOR_KEYS,
)


class CommandLog:
    """Maintains the `commands` table of actuator state changes and the `lines` table of current actuator states."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.commands = KeyedTable(spark, join_path(output, "commands"), COMMANDS)
        self.lines = KeyedTable(spark, join_path(output, "lines"), ACTUATOR_STATES)
        self.tables = {"commands": self.commands, "lines": self.lines}

    def follow(
        self, decision_log: DecisionLog, batch_id: int, micro_batch: MicroBatch
    ) -> None:
        """Replay each actuator's signals from the earliest one the batch changed, and store the state changes.

        Actuators are initially off. A late message may add commands and retract others.
        """
        replay_range = Reach(
            batch_id,
            _build_signals(
                decision_log.decisions.changes(batch_id),
                decision_log.settings.changes(batch_id),
            ),
        )
        signals_df = _build_signals(
            replay_range.read(decision_log.decisions, batch_id),
            replay_range.read(decision_log.settings, batch_id),
        )
        existing_commands_df = replay_range.read(self.commands, batch_id - 1)
        current_states_df = replay_range.read_devices(self.lines, batch_id - 1)
        with read_once(batch_id, signals_df, existing_commands_df):
            # Every command toggles its actuator, so the preceding state is the negation of `is_on`.
            initial_states_df = get_initial_states(
                existing_commands_df,
                ~F.col("is_on"),
                current_states_df,
                _ACTUATOR_KEYS,
                _ORDER_COLUMNS,
            )

            def detect_state_changes() -> DataFrame:
                series = (
                    Series.plan(signals_df, _ACTUATOR_KEYS, _ORDER_COLUMNS)
                    if batch_id
                    else _build_initial_series(micro_batch)
                )
                return series.scan(
                    union_all([signals_df, initial_states_df]),
                    {"was_on": previous(F.col("is_on"))},
                    F.isnotnull("message_id")
                    & (F.col("is_on") != null_as_false(F.col("was_on"))),
                )

            run_concurrently(
                signals_df.sparkSession,
                lambda: self.commands.replace(
                    batch_id, existing_commands_df, detect_state_changes()
                ),
                lambda: self.lines.upsert(
                    batch_id, latest_per_key(signals_df, _ACTUATOR_KEYS, _ORDER_COLUMNS)
                ),
            )


def _build_initial_series(micro_batch: MicroBatch) -> Series:
    """Plan the first commit's split points from the batch summary. Its signals are uncached and all from that batch."""
    sample_fraction = get_sample_fraction(micro_batch.readings.sparkSession)
    unscored_ticks_df = micro_batch.sampled_ticks.withColumn(
        "predicted_status", F.lit(None)
    )
    return Series.plan(
        _build_signals(
            unscored_ticks_df, micro_batch.settings.sample(sample_fraction, seed=1)
        ),
        _ACTUATOR_KEYS,
        _ORDER_COLUMNS,
        sample_fraction,
    )


def _build_signals(decisions_df: DataFrame, settings_df: DataFrame) -> DataFrame:
    """Return the actuator state requested by each model decision and each manual button press."""

    def to_signals(
        messages_df: DataFrame, actuator: str, id_column: str, state_column: str
    ) -> DataFrame:
        return messages_df.select(
            "device_id",
            F.lit(actuator).alias("actuator"),
            F.col(id_column).alias("message_id"),
            "event_time",
            (F.col(state_column) == 1).alias("is_on"),
        )

    manual_signals_df = to_signals(
        select_setting(settings_df, "manual", "pressed"),
        "manual",
        "event_id",
        "pressed",
    )
    return to_signals(decisions_df, "model", "tick_id", "predicted_status").unionByName(
        manual_signals_df
    )
