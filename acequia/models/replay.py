"""Replay stored sensor ticks through a model to evaluate the controllers' decision logic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acequia.domain import SITE_DAY, UNKNOWN_CATEGORY
from acequia.functions import decisions, sensors
from acequia.functions.dates import utc_day
from acequia.functions.numeric import null_as_false
from acequia.models.registry import Registry
from acequia.models.scoring import (
    filter_scorable,
    score_with_latest_model,
    with_model_outputs,
)
from acequia.operators.joins import join_aggregate
from acequia.operators.messages import (
    SOIL_COLUMNS,
    TICK_COLUMNS,
    to_controller_readings,
    to_soil_readings,
    with_settings,
)

# Fixed weather values that controllers use because they have no daily weather data.
ASSUMED_WEATHER = {"eto": 8.84, "vpd": 0.59}


def replay_controller_decisions(readings: DataFrame, registry: Registry) -> DataFrame:
    """Score readings with the latest model and the assumed weather, flagging faulty input as `suspect`."""
    is_suspect = (F.col("soil_temp") == sensors.PROBE_FAULT_DISPLAY) | (
        F.col("categorie") == UNKNOWN_CATEGORY
    )
    weather_columns = {name: F.lit(value) for name, value in ASSUMED_WEATHER.items()}
    return score_with_latest_model(
        readings.withColumns({**weather_columns, "suspect": is_suspect}), registry
    )


def summarise_manual_overrides(
    ticks: DataFrame, events: DataFrame, registry: Registry
) -> DataFrame:
    """Compare each device's model decisions with the state of its manual button at decision time.

    A decision is *overruled* if the model withheld water while the button was on, and *doubled* if both lines
    ran. Many overruled decisions indicate that the grower distrusts the model; many doubled ones indicate waste.
    """
    readings = with_settings(
        to_controller_readings(ticks), events, ["categorie", "manual"]
    )
    model_on = F.col("predicted_status") == 1
    manual_on = null_as_false(F.col("manual") == 1)
    scored_df = replay_controller_decisions(
        readings.fillna(UNKNOWN_CATEGORY, ["categorie"]), registry
    )
    return scored_df.groupBy("device_id").agg(
        F.count("*").alias("n_decisions"),
        F.count_if("suspect").alias("n_suspect"),
        F.count_if(model_on).alias("n_model_on"),
        F.count_if(manual_on & ~model_on).alias("n_overruled"),
        F.count_if(manual_on & model_on).alias("n_doubled"),
        F.try_divide(F.count_if(manual_on & ~model_on), F.count_if(~model_on)).alias(
            "overruled_share"
        ),
    )


def compare_assumed_weather(
    ticks: DataFrame, events: DataFrame, weather: DataFrame, registry: Registry
) -> DataFrame:
    """Compare each site's decisions under the assumed weather with those under the actual weather.

    `weather` must have one row of `eto` and `vpd` per site and day. Only ticks with valid readings, a crop
    category and known weather are compared, so that weather is the only variable.
    """
    readings = with_settings(
        to_soil_readings(ticks).select(*TICK_COLUMNS, "site_id", *SOIL_COLUMNS),
        events,
        ["categorie"],
    )
    dated_df = readings.filter(F.col("categorie") != UNKNOWN_CATEGORY).withColumn(
        "obs_date", utc_day(F.col("event_time"))
    )
    scorable_df = filter_scorable(join_aggregate(dated_df, weather, SITE_DAY))
    actual_outputs_df = with_model_outputs(
        scorable_df, registry.newest(), "real", F.lit(registry.newest_id)
    )
    assumed_status = F.col("predicted_status")
    actual_status = decisions.pump_status(
        decisions.log_odds_to_probability(F.col("real.status"))
    )
    return (
        replay_controller_decisions(actual_outputs_df, registry)
        .groupBy("site_id")
        .agg(
            F.count("*").alias("n_ticks"),
            F.count_if(assumed_status > actual_status).alias("n_needless_on"),
            F.count_if(assumed_status < actual_status).alias("n_missed_on"),
            F.avg("predicted_volume").alias("assumed_depth_mm"),
            F.avg(decisions.gated_volume(actual_status, F.col("real.volume"))).alias(
                "real_depth_mm"
            ),
        )
    )
