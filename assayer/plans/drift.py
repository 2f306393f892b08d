"""Drift detection jobs: compare datasets against the baseline, against each other and over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    format_string,
    isnull,
    when,
)

from assayer.functions.numeric import is_true, or_default
from assayer.functions.temporal import week_start
from assayer.operators import drift, triggers
from assayer.operators.category_drift import CategoryComparison, compare_proportions
from assayer.operators.datasets import (
    find_dataset_id,
    fingerprint,
    is_in_dataset,
    resolve_versions,
)
from assayer.operators.distributions import category_counts
from assayer.operators.drift import (
    BINS,
    DISTANCE_THRESHOLD,
    PSI_SIGNIFICANT,
    SIGNIFICANCE,
    DriftTests,
)
from assayer.operators.drift_report import (
    column_report,
    estimate_ks_distances,
    table_report,
)
from assayer.operators.group_drift import compare_groups
from assayer.operators.lane_drift import compare_pairs
from assayer.operators.registry import PRODUCTION
from assayer.operators.skew import skew_safe_join
from assayer.operators.split import in_base
from assayer.plans.common import (
    DatasetVersion,
    split_baseline_samples,
    build_drift_changes,
    resolve_table,
    rejected_requests,
    repartition_samples,
)
from assayer.sources.scratch import run_concurrently, materialize
from assayer.sources.workspace import Replace, Workspace
from assayer.spec import BASELINE, LAB


def _compare_measures(base: DataFrame, current: DataFrame) -> DriftTests:
    return compare_groups(base, current, LAB.measures, "dataset_id")


def _categories(base: DataFrame, current: DataFrame) -> CategoryComparison:
    columns = [LAB.label, *LAB.categoricals]
    return CategoryComparison(
        category_counts(base, [], columns),
        category_counts(current, ["dataset_id"], columns),
    )


def _get_dataset_content_keys(samples: DataFrame) -> DataFrame:
    """Build a ``content`` key from each dataset's ID and fingerprint, so results on changed data are logged as new."""
    content_key = format_string(
        "dataset %d (%.16s)", "dataset_id", fingerprint(samples, LAB.measures, hashes=1)
    )
    return materialize(samples.groupBy("dataset_id").agg(content_key.alias("content")))


def drift_verdict(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    baseline: DatasetVersion = BASELINE,
    significance: float = SIGNIFICANCE,
    psi_threshold: float = PSI_SIGNIFICANT,
    min_gap: float = 0.0,
) -> DataFrame:
    """Determine whether each dataset has drifted enough to require retraining, and log the test results.

    Retraining is required if any measure is flagged or the mean PSI exceeds the threshold. On very large datasets even
    tiny shifts are significant; set ``min_gap`` to the minimum test statistic required to flag a measure.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    samples = workspace.table("lab_samples")
    base_id = find_dataset_id(workspace.table("dataset_versions"), *baseline)
    splits = samples.filter(is_in_dataset(base_id)), samples.filter(
        ~is_in_dataset(base_id)
    )
    tests, content_keys = run_concurrently(
        spark,
        lambda: _compare_measures(*splits).tests(),
        lambda: _get_dataset_content_keys(samples),
    )
    datasets = content_keys.filter(~is_in_dataset(base_id))
    results = materialize(
        drift.assess_drift(
            tests, datasets.select("dataset_id"), significance, psi_threshold, min_gap
        )
    )
    baseline_key = (
        content_keys.filter(is_in_dataset(base_id))
        .agg(or_default(F.max("content"), "no baseline"))
        .scalar()
    )
    source = concat_ws(" against ", "content", baseline_key)
    workspace.publish(
        **build_drift_changes(results.join(datasets, "dataset_id"), source)
    )
    return results


def ks_drift(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    baseline: DatasetVersion = BASELINE,
    significance: float = SIGNIFICANCE,
) -> DataFrame:
    """Test every measure of every dataset against the baseline with the two-sample Kolmogorov-Smirnov test."""
    splits = split_baseline_samples(Workspace(spark, data_dir, store_dir), baseline)
    return _compare_measures(*splits).kolmogorov_smirnov(significance)


def paired_histogram(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    baseline: DatasetVersion = BASELINE,
    bins: int = BINS,
) -> DataFrame:
    """Compute histograms of each dataset and the baseline using shared bins."""
    splits = split_baseline_samples(Workspace(spark, data_dir, store_dir), baseline)
    return _compare_measures(*splits).histogram(bins)


def psi_drift(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    baseline: DatasetVersion = BASELINE,
    bins: int = BINS,
) -> DataFrame:
    """Compute each dataset's per-measure and mean Population Stability Index (PSI) against the baseline."""
    base, current = split_baseline_samples(
        Workspace(spark, data_dir, store_dir), baseline
    )
    feature_psi = materialize(_compare_measures(base, current).stability_index(bins))
    overall_psi = drift.mean_psi(feature_psi, current.select("dataset_id").distinct())
    return feature_psi.unionByName(overall_psi).withColumn(
        "band", drift.psi_severity(col("psi"))
    )


def wasserstein_drift(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    baseline: DatasetVersion = BASELINE,
    threshold: float = DISTANCE_THRESHOLD,
) -> DataFrame:
    """Compute the Wasserstein distance from the baseline per dataset and measure, in baseline standard deviations."""
    splits = split_baseline_samples(Workspace(spark, data_dir, store_dir), baseline)
    return _compare_measures(*splits).wasserstein(threshold)


def chi_square_drift(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    baseline: DatasetVersion = BASELINE,
    significance: float = SIGNIFICANCE,
) -> DataFrame:
    """Test the label and the categorical columns of every dataset against the baseline with the chi-square test."""
    splits = split_baseline_samples(Workspace(spark, data_dir, store_dir), baseline)
    return _categories(*splits).chi_square(significance)


def jensen_shannon_drift(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    baseline: DatasetVersion = BASELINE,
    threshold: float = DISTANCE_THRESHOLD,
) -> DataFrame:
    """Compute the Jensen-Shannon distance of every dataset's label and categorical columns from the baseline."""
    splits = split_baseline_samples(Workspace(spark, data_dir, store_dir), baseline)
    return _categories(*splits).jensen_shannon(threshold)


def proportion_drift(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    baseline: DatasetVersion = BASELINE,
    column: str = "organic",
    significance: float = SIGNIFICANCE,
) -> DataFrame:
    """Test a boolean column of every dataset against the baseline with the two-proportion z-test."""
    base, current = split_baseline_samples(
        Workspace(spark, data_dir, store_dir), baseline
    )
    return compare_proportions(base, current, "dataset_id", column, significance)


def weekly_drift_approx(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    baseline: DatasetVersion = BASELINE,
    error: float = 0.005,
) -> DataFrame:
    """Estimate each week's Kolmogorov-Smirnov distance from the baseline in a single pass."""
    base, current = split_baseline_samples(
        Workspace(spark, data_dir, store_dir), baseline
    )
    weekly_samples = repartition_samples(current).withColumn(
        "week_start", week_start("loaded_at")
    )
    return estimate_ks_distances(
        base, weekly_samples, ["week_start"], LAB.measures, error
    )


def dashboard_drift_report(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    base_share: float = 0.8,
) -> DataFrame:
    """Compare the latest samples with all earlier ones, selecting an appropriate drift test for each column."""
    workspace = Workspace(spark, data_dir, store_dir)
    samples = workspace.table("lab_samples")
    is_base = in_base(samples, ["loaded_at", LAB.key], base_share)
    report = column_report(
        repartition_samples(samples), is_base, LAB.measures, LAB.categoricals
    )
    workspace.publish(drift_report=Replace(report))
    return report


def table_drift(
    spark: SparkSession,
    data_dir: str | None,
    store_dir: str | None = None,
    *,
    base: DataFrame | str,
    current: DataFrame | str,
) -> DataFrame:
    """Test the shared columns of two tables for drift, and list the remaining columns.

    Each input is a DataFrame, the name of an exported or stored table, or a Parquet path.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    report = table_report(
        resolve_table(workspace, base), resolve_table(workspace, current)
    )
    workspace.publish(table_drift_report=Replace(report))
    return report


def requested_dataset_checks(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    baseline: DatasetVersion = BASELINE,
) -> DataFrame:
    """Run the requested drift checks between datasets, testing each distinct pair only once."""
    workspace = Workspace(spark, data_dir, store_dir)
    requests = workspace.table("api_requests")
    dataset_versions = workspace.table("dataset_versions")
    pair_keys = ["dataset_id", "reference_id"]
    checks = materialize(
        triggers.parse_dataset_check_requests(
            requests, dataset_versions, find_dataset_id(dataset_versions, *baseline)
        )
    )
    resolved_checks = checks.dropna(subset=pair_keys).withColumnRenamed(
        "drift_threshold", "threshold"
    )
    pairs, comparison = compare_pairs(
        repartition_samples(workspace.table("lab_samples")),
        "dataset_id",
        LAB.measures,
        resolved_checks.select(*pair_keys),
    )
    tests = skew_safe_join(
        resolved_checks.join(pairs, pair_keys),
        comparison.tests(),
        ["larger", "smaller"],
    )
    results = materialize(
        drift.assess_drift(tests, resolved_checks, psi_threshold=col("threshold"))
    )
    content_keys = _get_dataset_content_keys(workspace.table("lab_samples"))
    keyed_results = results.join(content_keys, "dataset_id", "left").join(
        content_keys.toDF("reference_id", "other"), pair_keys[1], "left"
    )
    source = format_string(
        "request %d, %s against %s", "request_id", "content", "other"
    )
    workspace.publish(
        **build_drift_changes(keyed_results, source),
        rejected_requests=rejected_requests(
            triggers.malformed(requests, triggers.DATASET_CHECK_TRIGGER)
        ),
    )
    summaries = drift.summarize_drift(results, ["request_id"])
    status = when(isnull("retrain"), "not_found").otherwise("checked").alias("status")
    return checks.join(summaries, "request_id", "left").select(
        *checks.columns, status, *summaries.columns[1:]
    )


def stale_production_models(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    psi_threshold: float = PSI_SIGNIFICANT,
) -> DataFrame:
    """Flag production models as stale based on the mean PSI between their training dataset and its latest version."""
    workspace = Workspace(spark, data_dir, store_dir)
    dataset_versions = workspace.table("dataset_versions")
    pair_keys = ["dataset_id", "latest_dataset_id"]
    comparison_keys = ["larger", "smaller"]
    latest = resolve_versions(dataset_versions).select(
        "dataset_name", col("dataset_id").alias("latest_dataset_id")
    )
    latest_id_lookup = skew_safe_join(
        dataset_versions.select("dataset_id", "dataset_name"), latest, "dataset_name"
    )
    training_lineage = (
        workspace.table("data_lineage")
        .filter(col("usage_type") == "train")
        .select("run_id", "dataset_id")
    )
    model_datasets = materialize(
        workspace.table("model_versions")
        .filter(col("stage") == PRODUCTION)
        .join(training_lineage.distinct(), "run_id")
        .join(latest_id_lookup, "dataset_id")
        .select("model_name", "version", *pair_keys)
    )
    pairs, comparison = compare_pairs(
        repartition_samples(workspace.table("lab_samples")),
        "dataset_id",
        LAB.measures,
        model_datasets.select(*pair_keys),
    )
    mean_psi = (
        comparison.stability_index()
        .groupBy(*comparison_keys)
        .agg(count("*").alias("tested"), avg("psi").alias("psi"))
    )
    return skew_safe_join(
        model_datasets, pairs.join(mean_psi, comparison_keys), pair_keys, "left"
    ).select(
        *model_datasets.columns,
        or_default("tested", 0).cast("int").alias("tested_columns"),
        "psi",
        is_true(col("psi") > psi_threshold).alias("stale"),
    )
