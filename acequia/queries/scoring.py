"""Queries that apply, evaluate and inspect the stored models."""

from pyspark.sql import DataFrame, SparkSession

from acequia.domain import DEFAULT_SEED
from acequia.models import evaluation, nodes
from acequia.models.registry import load_models_from_export
from acequia.models.scoring import (
    explain_decisions,
    filter_scorable,
    score_with_latest_model,
    summarise_decisions,
)
from acequia.plans import scoring
from acequia.queries.jobs import get_model_registry, run
from acequia.sources.readers import get_table_path, table
from acequia.sources.storage import materialize


def batch_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every labelled record with the latest model.

    The volume is 0 when the pump stays off. Records with a missing feature are kept but not
    scored.
    """
    return run(
        scoring.score_table,
        spark,
        data_dir,
        models="model_bundles",
        records="labelled_days",
    )


def scenario_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's decision and advice for the standard field scenarios.

    The scenarios range from a cold winter day to a drought, so an agronomist can quickly
    sanity-check a model.
    """
    return scoring.try_scenarios(spark, get_table_path(data_dir, "model_bundles")).table


def dataset_sample_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample five random records and return their labels alongside the latest model's decision.

    Intended as a manual spot check that the model matches the dataset.
    """
    models_path = get_table_path(data_dir, "model_bundles")
    dataset_path = get_table_path(data_dir, "labelled_days")
    return scoring.spot_check(spark, models_path, dataset_path, seed=DEFAULT_SEED).table


def decision_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each decision of the latest model with advice codes for the grower.

    The codes list notable weather and soil conditions for the day, followed by the size of the
    irrigation.
    """
    scored = score_with_latest_model(
        filter_scorable(table(spark, data_dir, "labelled_days")),
        get_model_registry(spark, data_dir),
    )
    return explain_decisions(scored).select(
        "row_id",
        "category_name",
        "predicted_status",
        "predicted_volume",
        "duration_minutes",
        "advice",
    )


def decision_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the latest model's irrigation frequency and volume per site.

    Sites that are always or never irrigated, or mostly unscored, should be reviewed before the
    model is deployed.
    """
    scored = score_with_latest_model(
        table(spark, data_dir, "labelled_days"), get_model_registry(spark, data_dir)
    )
    return summarise_decisions(scored, "site_id").drop("off_pct")


def classifier_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each model's pump decisions against the labels.

    A false positive wastes water, and a false negative leaves a crop dry.
    """
    return evaluation.judge_classifiers(
        table(spark, data_dir, "labelled_days"), get_model_registry(spark, data_dir)
    )


def volume_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each model's predicted water volumes against the labels.

    Metrics use the volume a device would deliver: zero if the pump stays off, and capped at the
    device's maximum.
    """
    return evaluation.judge_volumes(
        table(spark, data_dir, "labelled_days"), get_model_registry(spark, data_dir)
    )


def model_rollout_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest model with the model currently deployed at each site.

    Shows which growers a rollout would affect and how their water usage would change.
    """
    records = table(spark, data_dir, "labelled_days")
    sites = table(spark, data_dir, "sites")
    return evaluation.rollout_impact(
        records, sites, get_model_registry(spark, data_dir)
    )


def boosting_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest model's loss by number of trees.

    Trees consume flash memory, so the on-device ensemble can be truncated where the loss plateaus.
    """
    return evaluation.loss_by_tree_count(
        table(spark, data_dir, "labelled_days"), get_model_registry(spark, data_dir)
    )


def model_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every model's node table in the on-device format.

    Nodes are numbered in preorder and values use single precision, so a controller can traverse a tree
    as a flat array. Models that fail the parity check after rounding are still included, with a logged warning.
    """
    return run(
        scoring.export_models,
        spark,
        data_dir,
        {"despite_mismatch": True},
        models="model_bundles",
    )


def export_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's predictions with those of its device export over all labelled records.

    Rounding differences should be negligible. The `without_base` variant shows the error introduced
    by firmware that initialises its sums to 0 instead of the base score.
    """
    registry = get_model_registry(spark, data_dir)
    device_nodes = materialize(
        nodes.device_nodes(nodes.node_table(registry.records)), "device-nodes"
    )
    exported = load_models_from_export(
        nodes.device_headers(registry.records), device_nodes
    )
    parity = evaluation.compare_exports(
        table(spark, data_dir, "labelled_days"), registry, exported
    )
    return parity.drop("n_volume_differs")


def stored_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features of every stored ensemble by mean split gain.

    Requires no training data, so it also works for externally trained models.
    """
    return nodes.gain_importance(
        nodes.node_table(table(spark, data_dir, "model_bundles"))
    )


def ensemble_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return size statistics for every stored ensemble.

    Use it to check whether a model fits in a controller's flash memory.
    """
    return nodes.ensemble_sizes(
        nodes.node_table(table(spark, data_dir, "model_bundles"))
    )


def leaf_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest model's leaves as readable rules, with the number of labelled records each covers.

    Thresholds are in physical units, so rules can be checked against domain knowledge. A rule that
    covers few records has little supporting evidence.
    """
    return nodes.leaf_conditions(
        table(spark, data_dir, "labelled_days"), get_model_registry(spark, data_dir)
    )
