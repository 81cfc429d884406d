"""Water tank levels and pump activity for the refill pump (m1) and the command-driven pump (m2)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acequia.functions.dates import seconds_between, utc_day
from acequia.functions.numeric import null_as_false
from acequia.functions.sensors import echo_distance, tank_state
from acequia.operators.frames import union_all
from acequia.operators.messages import TICK_COLUMNS, build_message_series
from acequia.operators.series import Series, following, previous, total_after

COMMAND_REASON = "command"


def derive_tank_readings(ticks_df: DataFrame) -> DataFrame:
    """Derive each level tick's distance and the `reason` that sets the pump states. Commands take precedence."""
    distance = echo_distance(F.col("echo_us"))
    has_command = (F.col("cmd1") == 1) | (F.col("cmd2") == 1)
    reason = F.when(has_command, COMMAND_REASON).otherwise(tank_state(distance))
    return ticks_df.select(
        *TICK_COLUMNS, distance.alias("distance_cm"), reason.alias("reason")
    )


def refill_demand() -> Column:
    """Return whether a reading sets m1 on or off, or null for a command, which leaves m1 unchanged."""
    return F.when(~_is_command(), F.col("reason") == "refill")


def pump_states(
    readings_df: DataFrame, series: Series, initial_state_df: DataFrame
) -> DataFrame:
    """Deduplicate readings and add `m1_on`, `m2_on` and the previous m1 state, `m1_was_on`.

    A command turns m2 on and leaves m1 unchanged. `initial_state_df` holds each device's m1 state
    (`is_on`) before its first reading; devices missing from it default to off.
    """
    timeline_df = union_all(
        [readings_df.withColumn("is_on", refill_demand()), initial_state_df]
    )
    was_on = null_as_false(F.col("m1_was_on"))
    return (
        series.scan(
            timeline_df,
            {"m1_was_on": previous(F.col("is_on"))},
            F.isnotnull("tick_id"),
            distinct=True,
        )
        .withColumns(
            {
                "m1_on": F.coalesce("is_on", was_on),
                "m2_on": _is_command(),
                "m1_was_on": was_on,
            }
        )
        .drop("is_on")
    )


def compute_pump_runs(ticks_df: DataFrame) -> DataFrame:
    """Return one row per continuous pump run, with its stop time and reason if it has ended.

    Only ticks that change a pump's state are kept. Transitions alternate between on and off, so the
    transition after a start is its stop. The run length is the difference in their remaining tick counts.
    """
    pump_states = {"m1": refill_demand(), "m2": _is_command()}
    transitions = {
        pump: null_as_false(state != null_as_false(F.col(f"{pump}_before")))
        for pump, state in pump_states.items()
    }
    tick = F.struct("event_time", "reason", "to_come")
    transitions_df = build_message_series(ticks_df).scan(
        derive_tank_readings(ticks_df).drop("distance_cm"),
        {
            "to_come": total_after(F.lit(1)),
            **{
                f"{pump}_before": previous(state) for pump, state in pump_states.items()
            },
        },
        transitions["m1"] | transitions["m2"],
        {
            f"{pump}_stop": following(F.when(is_transition, tick))
            for pump, is_transition in transitions.items()
        },
        distinct=True,
    )
    run_structs = (
        F.when(
            transitions[pump] & state,
            F.struct(F.lit(pump).alias("pump"), F.col(f"{pump}_stop").alias("stop")),
        )
        for pump, state in pump_states.items()
    )
    return (
        transitions_df.select(*TICK_COLUMNS, "to_come", F.inline(F.array(*run_structs)))
        .filter(F.isnotnull("pump"))
        .select(
            "device_id",
            "pump",
            F.col("tick_id").alias("start_tick_id"),
            F.col("event_time").alias("start_time"),
            F.col("stop.event_time").alias("stop_time"),
            F.col("stop.reason").alias("stop_reason"),
            (F.col("to_come") - F.coalesce("stop.to_come", F.lit(-1))).alias("n_ticks"),
            seconds_between(F.col("event_time"), F.col("stop.event_time")).alias(
                "duration_seconds"
            ),
        )
    )


def aggregate_daily_levels(ticks_df: DataFrame) -> DataFrame:
    """Aggregate level sensor health and distance statistics by device and UTC day."""
    state = tank_state(F.col("distance_cm"))
    valid_cm = F.col("valid_cm")
    return (
        derive_tank_readings(ticks_df)
        .drop("reason")
        .distinct()
        .withColumn("state", state)
        .withColumn(
            "valid_cm",
            F.when(F.col("state").isin("refill", "level_ok"), F.col("distance_cm")),
        )
        .groupBy("device_id", utc_day(F.col("event_time")).alias("obs_date"))
        .agg(
            F.count_if(F.col("state") == "timeout").alias("n_timeout"),
            F.count_if(F.col("state") == "out_of_range").alias("n_out_of_range"),
            F.count(valid_cm).alias("n_valid"),
            F.count_if(F.col("state") == "refill").alias("n_low"),
            F.min(valid_cm).alias("min_cm"),
            F.avg(valid_cm).alias("mean_cm"),
            F.max(valid_cm).alias("max_cm"),
            F.max_by(
                valid_cm,
                F.when(valid_cm.isNotNull(), F.struct("event_time", "tick_id")),
            ).alias("last_cm"),
        )
    )


def _is_command() -> Column:
    return F.col("reason") == COMMAND_REASON
