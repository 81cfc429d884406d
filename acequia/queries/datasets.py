"""Queries that build, validate and profile the daily datasets."""

from pyspark.sql import DataFrame, SparkSession

from acequia.domain import INPUTS, LABELS, MEASURES, SITE_DAY
from acequia.models.evaluation import judge_labelling_rule
from acequia.operators import (
    daily,
    gaps,
    labels,
    moisture,
    profiles,
    repair,
    sampling,
    water,
)
from acequia.plans import chain, datasets
from acequia.queries.jobs import run
from acequia.sources.readers import table

RAW_TABLES = {
    "files": "landed_files",
    "sites": "sites",
    "soil": "soil_days",
    "stations": "station_days",
}


def final_dataset_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert, repair, label and validate the field records.

    This produces the model training table. It is written only if it passes validation, so a bad
    load cannot overwrite a good dataset.
    """
    return run(datasets.build_dataset, spark, data_dir, records="field_days")


def raw_to_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the labelled dataset end to end from landed responses and raw sources.

    Runs the three collectors, the merge and the dataset build as a single job that can resume after
    an interruption.
    """
    return run(chain.build_from_raw, spark, data_dir, **RAW_TABLES)


def inputs_convert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the ten inputs of the field records to valid units and ranges, and impute missing values.

    This is the first step of the dataset build. Units and stuck probes vary by site, so each site
    is processed independently.
    """
    return run(datasets.convert_records, spark, data_dir, records="field_days")


def moisture_series_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each site records moisture as a fraction and whether its probe appears stuck.

    These two flags determine whether the dataset build rescales or replaces a site's moisture values.
    """
    return moisture.check_moisture(table(spark, data_dir, "field_days")).drop(
        "mean_eto"
    )


def moisture_regenerate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic moisture values for sites with a stuck probe.

    A constant series gives a model no moisture signal. The synthetic values are based on seasonality
    and daily evaporation, with deterministic noise.
    """
    regenerated_df = moisture.regenerate_moisture(table(spark, data_dir, "field_days"))
    return regenerated_df.select(
        "row_id", *SITE_DAY, "baseline", "noise", "soil_moisture"
    )


def physical_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four repairable measures of each field record, with flags for those repaired.

    Temperatures, evapotranspiration and vapour pressure deficit are physically related; a value far
    from the estimate derived from the others is treated as an equipment error.
    """
    repaired_df = run(datasets.repair_records, spark, data_dir, records="field_days")
    return repaired_df.select(
        "row_id", *repair.REPAIRED, *(f"{name}_repaired" for name in repair.REPAIRED)
    )


def incoherence_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count physically inconsistent records by site.

    Repairs clean the training data, but the faulty equipment still needs fixing. The most frequently
    violated rule indicates which sensor to inspect.
    """
    return repair.incoherence_by_site(table(spark, data_dir, "field_days"))


def irrigation_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the need score, pump status and irrigation volume of each field record.

    Field records do not include grower actions, so labels are rule-based: days in the top half by
    need score are assigned their crop water requirement.
    """
    return labels.label_days(table(spark, data_dir, "field_days")).select(
        "row_id", "need_score", *LABELS
    )


def site_label_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-site irrigation thresholds and how they would change each site's labels.

    A global threshold almost always irrigates dry regions and rarely irrigates wet ones. `n_differing`
    shows which sites are affected.
    """
    return labels.site_thresholds(table(spark, data_dir, "field_days"))


def label_rule_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the labelling rule against the grower actions in the labelled records.

    High accuracy on a rule-labelled dataset only shows that a model learnt the rule. This measures
    whether the rule matches real irrigation decisions.
    """
    return judge_labelling_rule(table(spark, data_dir, "labelled_days"))


def label_coherence_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct the recorded labels so that each volume is consistent with its pump status.

    The volume must be zero when the pump is off and positive when it is on; inconsistent records
    would mislead both models.
    """
    return repair.repair_labels(table(spark, data_dir, "labelled_days")).select(
        "row_id", *LABELS, "correction"
    )


def daily_series_interpolate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate each site's field records into a continuous daily series.

    Charts and time aggregations need a row for every day. `observed` distinguishes recorded days
    from interpolated ones.
    """
    return gaps.daily_series(
        daily.latest_per_day(table(spark, data_dir, "field_days")), MEASURES
    )


def category_quota_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a random crop category to each field record, in exact overall proportions.

    This gives a dataset without crop information a 30/50/20 percent category split that is
    reproducible across runs.
    """
    return sampling.assign_categories(
        table(spark, data_dir, "field_days").select("row_id", *SITE_DAY)
    )


def dataset_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run data quality checks on the labelled records and report whether they can be published.

    Returns one row per check, covering value ranges, the presence of both pump statuses, and
    consistency between volume and status. Warnings do not block publishing.
    """
    return run(datasets.validate_dataset, spark, data_dir, dataset="labelled_days")


def dataset_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the labelled records to CSV and read them back.

    The files use the headers and column order that external tools expect, and preserve full
    precision.
    """
    return run(datasets.export_dataset, spark, data_dir, dataset="labelled_days")


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact statistics for each input column of the field records.

    Run this before choosing ranges or fill values; `column_profile_approx` is a cheaper alternative.
    """
    return profiles.exact_profile(table(spark, data_dir, "field_days"), INPUTS)


def column_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles and distinct counts for each measure of the field records, by year.

    This takes a single pass and shuffles only sketches, so it can run after every load to detect
    data drift.
    """
    return profiles.yearly_profile(table(spark, data_dir, "field_days"), MEASURES)


def category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the crop category distribution of each table that has categories.

    Nulls and unknown codes are grouped under category 0 and listed in `codes`, so that their source
    can be traced.
    """
    table_names = ("soil_days", "field_days", "labelled_days")
    return profiles.category_shares(
        {name: table(spark, data_dir, name) for name in table_names}
    )


def category_status_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the pump statuses and mean volumes of the labelled records by crop category.

    A model cannot learn when to irrigate a category with only one status, so such categories are
    flagged as `unbalanced`.
    """
    return profiles.status_balance(table(spark, data_dir, "labelled_days"))


def crop_water_need_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute crop water requirements by site, month and category.

    Use the total to size the monthly water supply and the peak to size the pump.
    """
    return water.compute_monthly_need(
        daily.latest_per_day(table(spark, data_dir, "field_days"))
    )


def irrigation_adequacy_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare recorded irrigation with the crop water requirement by site and month.

    High usage can be appropriate in a hot month. `verdict` flags sites that applied substantially
    more or less water than the weather required.
    """
    return water.compute_monthly_adequacy(table(spark, data_dir, "labelled_days"))


def top_water_use_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten sites by water use for each year.

    These sites have the greatest potential for savings. Each day counts once, regardless of how
    often it was logged.
    """
    return water.rank_sites_by_water_use(table(spark, data_dir, "labelled_days"))
