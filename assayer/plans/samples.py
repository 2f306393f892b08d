"""Validation, profiling, fingerprinting and splitting jobs for the stored samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from assayer.operators import datasets, profile, quality, split
from assayer.plans.common import repartition_samples
from assayer.sources.scratch import materialize
from assayer.sources.workspace import Replace, Upsert, Workspace
from assayer.spec import LAB, SEED, TEST_SHARE


def _load_samples(
    spark: SparkSession, data_dir: str, store_dir: str | None
) -> DataFrame:
    return Workspace(spark, data_dir, store_dir).table("lab_samples")


def dataset_version_scan(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    version: str = datasets.LATEST,
) -> DataFrame:
    """Read the samples for the given version of each dataset."""
    workspace = Workspace(spark, data_dir, store_dir)
    samples = datasets.scan_version(
        workspace.table("lab_samples"), workspace.table("dataset_versions"), version
    )
    return samples.select(LAB.key, "dataset_name", "dataset_version", *LAB.measures)


def dataset_fingerprints(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute a content fingerprint for each dataset to detect duplicate loads."""
    return datasets.content_fingerprints(
        _load_samples(spark, data_dir, store_dir), "dataset_id", LAB.content
    )


def required_columns(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Check that the feature and label columns exist and contain values before training."""
    return quality.column_presence(
        _load_samples(spark, data_dir, store_dir), LAB.measures
    )


def validate_sample_ranges(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Flag each sample's missing and out-of-range features, and write valid and rejected rows to separate tables.

    In ``strict`` mode, any violation fails the job and nothing is written.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    samples = quality.require_columns(workspace.table("lab_samples"), LAB.feature_names)
    flagged = quality.with_violations(samples, LAB)
    valid = samples.filter(quality.within_bounds(LAB))
    rejected = flagged.filter(~col("is_valid")).drop("is_valid")
    if strict and (invalid_row := rejected.first()):
        raise ValueError(
            f"Sample {invalid_row[LAB.key]} is invalid: {', '.join(invalid_row['violations'])}"
        )
    workspace.publish(valid_samples=Replace(valid), rejected_samples=Replace(rejected))
    return flagged.select(LAB.key, "dataset_id", "violations", "is_valid")


def missing_values(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count the missing values in each dataset, per column and in total."""
    return quality.count_missing_values(
        _load_samples(spark, data_dir, store_dir), ["dataset_id"], LAB.content
    )


def duplicate_rows(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """List the samples that duplicate an earlier sample in the same dataset."""
    return quality.find_duplicate_rows(
        _load_samples(spark, data_dir, store_dir), LAB.key, ["dataset_id"], LAB.content
    )


def describe_samples(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute summary statistics, including exact quartiles, for each measure across all samples."""
    return profile.describe(
        repartition_samples(_load_samples(spark, data_dir, store_dir)), LAB.measures
    )


def feature_statistics(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute exact column profiles for each dataset and upsert them into the statistics table by dataset ID."""
    workspace = Workspace(spark, data_dir, store_dir)
    samples = repartition_samples(workspace.table("lab_samples"))
    profiles = materialize(
        profile.column_profiles(samples, ["dataset_id"], LAB.measures, LAB.categoricals)
    )
    workspace.publish(feature_statistics=Upsert(profiles, ["dataset_id"]))
    return profiles


def feature_statistics_approx(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    accuracy: int = 1000,
) -> DataFrame:
    """Compute approximate profiles of each dataset's measures using sketches, for data too large to sort."""
    samples = repartition_samples(_load_samples(spark, data_dir, store_dir))
    return profile.sketch_profiles(samples, ["dataset_id"], LAB.measures, accuracy)


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Split the labelled samples deterministically into train and test sets, stratified by label."""
    samples = quality.require_columns(
        _load_samples(spark, data_dir, store_dir), [LAB.label]
    )
    return split.split_stratified(
        samples.select(LAB.key, LAB.label), LAB.key, LAB.label, test_share, seed
    )


def split_label_shares(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Compare the label distributions of the stratified train and test sets with the overall distribution."""
    return split.label_shares(
        stratified_split(spark, data_dir, store_dir, test_share=test_share, seed=seed),
        LAB.label,
    )


def random_split(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Split all samples deterministically into train and test sets, without stratification."""
    return split.split_randomly(
        _load_samples(spark, data_dir, store_dir).select(LAB.key),
        LAB.key,
        test_share,
        seed,
    )


def ordered_split(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    base_share: float = 0.8,
) -> DataFrame:
    """Split the samples by load order into an older baseline set and a current set."""
    order_cols = ["loaded_at", LAB.key]
    samples = _load_samples(spark, data_dir, store_dir).select(*order_cols)
    return split.split_in_order(samples, order_cols, base_share).drop("loaded_at")


def kfold_assign(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, *, folds: int = 10
) -> DataFrame:
    """Assign the complete samples to contiguous cross-validation folds."""
    complete_samples = quality.complete_rows(
        _load_samples(spark, data_dir, store_dir), LAB
    )
    return split.assign_folds(complete_samples.select(LAB.key), [LAB.key], folds)
