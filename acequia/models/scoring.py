"""Score DataFrames with stored models.

A CASE expression over hundreds of trees is slow to plan and too large for the JIT compiler.
Instead, the trees are sent to the executors as arrays and evaluated on Arrow batches. Only the model id
and the five features leave the JVM, and no shuffle is needed.
"""

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acequia.domain import FEATURES
from acequia.functions import decisions
from acequia.functions.numeric import null_as_false
from acequia.models.registry import Registry
from acequia.models.trees import TASKS, Model, as_matrix
from acequia.operators.frames import union_all


def filter_scorable(df: DataFrame) -> DataFrame:
    """Keep rows where all five features are present."""
    return df.dropna(subset=list(FEATURES))


def with_model_outputs(
    df: DataFrame, registry: Registry, output_col: str, model_id: Column
) -> DataFrame:
    """Add a struct column `output_col` with the `status` log-odds and raw `volume` from each row's model.

    Both are null if a feature is missing or the model id is not in the registry. If the models are too
    large to send to the executors at once, each batch of models scores its rows in a separate pass.
    """
    scored_dfs = []
    for models in registry.shipments():
        batch_df = df
        if registry.newest_id not in models:
            in_batch = null_as_false(model_id.isin(*models))
            batch_df = df.filter(in_batch)
            df = df.filter(~in_batch)
        scored_dfs.append(
            batch_df.withColumn(
                output_col, _build_scoring_udf(models)(model_id, *FEATURES)
            )
        )
    return union_all(scored_dfs)


def with_decision(df: DataFrame, p_on: Column, volume_raw: Column) -> DataFrame:
    """Add `p_on`, `predicted_status`, `confidence`, `volume_raw` and `predicted_volume`."""
    status = decisions.pump_status(F.col("p_on"))
    return df.withColumn("p_on", p_on).withColumns(
        {
            "predicted_status": status,
            "confidence": decisions.confidence(F.col("p_on")),
            "volume_raw": volume_raw,
            "predicted_volume": decisions.gated_volume(status, volume_raw),
        }
    )


def score(df: DataFrame, registry: Registry) -> DataFrame:
    """Score each row with the model identified by its `model_id`."""
    outputs_df = with_model_outputs(df, registry, "_values", F.col("model_id"))
    p_on = decisions.log_odds_to_probability(F.col("_values.status"))
    return with_decision(outputs_df, p_on, F.col("_values.volume")).drop("_values")


def score_with_latest_model(df: DataFrame, registry: Registry) -> DataFrame:
    """Score each row with the latest model and record its id in `model_id`."""
    return score(
        df.withColumn("model_id", F.lit(registry.newest_id).cast("bigint")),
        registry.newest(),
    )


def replicate_per_model(df: DataFrame, registry: Registry) -> DataFrame:
    """Replicate each row once per `model_id`, so that models can be compared in a single pass."""
    return df.withColumn(
        "model_id", F.explode(F.lit(registry.ids).cast("array<bigint>"))
    )


def explain_decisions(scored_df: DataFrame) -> DataFrame:
    """Add the grower-facing columns `category_name`, `duration_minutes` and `advice`."""
    status = F.col("predicted_status")
    volume = F.col("predicted_volume")
    return scored_df.withColumns(
        {
            "category_name": decisions.category_name(F.col("categorie")),
            "duration_minutes": decisions.watering_minutes(status, volume),
            "advice": decisions.advice_codes(
                *map(F.col, ("eto", "vpd", "soil_moisture", "soil_temp")),
                status,
                volume
            ),
        }
    )


def summarise_decisions(scored_df: DataFrame, group_col: str) -> DataFrame:
    """Aggregate pump on/off counts and rates by `group_col`, with the mean and maximum volume when on."""
    status = F.col("predicted_status")
    volume_when_on = F.when(status == 1, F.col("predicted_volume"))
    return scored_df.groupBy(group_col).agg(
        F.count_if(status.isNull()).alias("n_unscored"),
        F.count_if(status == 1).alias("n_on"),
        F.count_if(status == 0).alias("n_off"),
        F.try_divide(100 * F.count_if(status == 1), F.count(status)).alias("on_pct"),
        F.try_divide(100 * F.count_if(status == 0), F.count(status)).alias("off_pct"),
        F.zeroifnull(F.avg(volume_when_on)).alias("mean_volume"),
        F.zeroifnull(F.max(volume_when_on)).alias("max_volume"),
    )


def _build_scoring_udf(models: Mapping[int, Model]) -> Callable[..., Column]:
    def predict_batch(model_id: pa.Array, *columns: pa.Array) -> pa.Array:
        features = as_matrix(columns)
        ids = model_id.fill_null(0).to_numpy()
        is_scorable = np.isfinite(features).all(axis=0) & model_id.is_valid().to_numpy(
            zero_copy_only=False
        )
        outputs = np.full((len(TASKS), len(ids)), np.nan)
        for known_id in models.keys() & np.unique(ids[is_scorable]).tolist():
            row_mask = is_scorable & (ids == known_id)
            outputs[:, row_mask] = [
                models[known_id].value(task, features[:, row_mask]) for task in TASKS
            ]
        return pa.StructArray.from_arrays(
            [pa.array(output, mask=np.isnan(output)) for output in outputs], list(TASKS)
        )

    return F.arrow_udf(predict_batch, "status double, volume double")
