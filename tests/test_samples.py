from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, floor, sqrt

from assayer.operators import profile, quality
from assayer.plans import samples, samples_sql
from assayer.sources.scratch import literal_table
from assayer.sources.workspace import Workspace
from assayer.spec import LAB
from tests.support import assert_tables_equal, collect_sorted_rows, run_sql


@pytest.fixture
def labelled(spark):
    return spark.range(1599).withColumn("label", floor(sqrt(col("id") % 40)))


@pytest.mark.parametrize("tables", ["medium", "untidy"])
def test_fingerprints_match_iff_content_matches(spark, exports, tables):
    data_dir = exports[tables]
    actual = samples.dataset_fingerprints(spark, data_dir).toArrow()
    assert_tables_equal(
        actual.drop(["fingerprint"]),
        run_sql(samples_sql.DATASETS_WITH_SAME_CONTENT, data_dir),
    )
    fingerprints = actual["fingerprint"].to_pylist()
    original_ids = actual["same_as"].to_pylist()
    assert len(set(map(len, fingerprints))) == 1
    assert len(set(fingerprints)) == len(set(original_ids)) < len(fingerprints)


@pytest.mark.parametrize("tables", ["medium", "untidy"])
def test_approximate_statistics_are_within_error_bounds(spark, exports, tables):
    data_dir = exports[tables]
    datasets = (
        run_sql("SELECT * FROM lab_samples", data_dir).to_pandas().groupby("dataset_id")
    )
    finite_values = {
        (dataset_id, name): pdf[name][np.isfinite(pdf[name])]
        for dataset_id, pdf in datasets
        for name in LAB.measures
    }
    actual = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(
            samples.feature_statistics_approx(spark, data_dir)
        )
    }
    assert set(actual) == {key for key, values in finite_values.items() if len(values)}
    for key, (
        count,
        min_value,
        max_value,
        *quartiles,
        distinct_count,
    ) in actual.items():
        values = finite_values[key].to_numpy()
        assert (count, min_value, max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert abs(distinct_count - len(set(values))) <= 0.05 * len(set(values)) + 2
        for quantile, estimate in zip((0.25, 0.5, 0.75), quartiles, strict=True):
            assert (values < estimate).sum() <= (quantile + 0.01) * count + 1
            assert (values <= estimate).sum() >= (quantile - 0.01) * count - 1


def test_quartiles_are_interpolated(spark):
    df = literal_table(spark, zip([1.0, 2.0, 3.0, 4.0, math.nan, None]), "x double")
    assert collect_sorted_rows(
        profile.describe(df, ["x"]), "value_count", "q1", "median_value", "q3"
    ) == [(4, 1.75, 2.5, 3.25)]


def test_counts_missing_values_and_finds_duplicates(spark):
    rows = [(1, 1.0, 2), (2, 1.0, 2), (3, None, 3), (4, math.nan, 3), (5, 2.0, None)]
    df = literal_table(spark, rows, "id int, x double, y int")
    assert collect_sorted_rows(quality.count_missing_values(df, [], ["x", "y"])) == [
        ("total", 10, 3),
        ("x", 5, 2),
        ("y", 5, 1),
    ]
    assert collect_sorted_rows(
        quality.find_duplicate_rows(df, "id", [], ["x", "y"])
    ) == [(2, 1), (4, 3)]


def test_valid_and_rejected_samples_are_stored_separately(spark, untidy_dir, store):
    validated_df = samples.validate_sample_ranges(spark, untidy_dir, store)
    workspace = Workspace(spark, untidy_dir, store)
    assert collect_sorted_rows(
        workspace.table("valid_samples"), "sample_id"
    ) == collect_sorted_rows(validated_df.where("is_valid"), "sample_id")
    assert collect_sorted_rows(
        workspace.table("rejected_samples"), "sample_id"
    ) == collect_sorted_rows(validated_df.where("!is_valid"), "sample_id")


def test_strict_validation_fails_and_stores_nothing(spark, untidy_dir, store):
    with pytest.raises(ValueError, match="is invalid"):
        samples.validate_sample_ranges(spark, untidy_dir, store, strict=True)
    assert not Workspace(spark, untidy_dir, store).has("valid_samples")


def test_statistics_are_replaced_on_rerun(spark, small_dir, store):
    for _ in range(2):
        statistics_df = samples.feature_statistics(spark, small_dir, store)
    assert_tables_equal(
        Workspace(spark, small_dir, store).table("feature_statistics"), statistics_df
    )


def test_dataset_scan_filters_by_version(spark, untidy_dir):
    scanned_df = samples.dataset_version_scan(spark, untidy_dir, version="v3.0")
    assert collect_sorted_rows(scanned_df, "dataset_name", "dataset_version") == [
        ("core", "v3.0")
    ]


@pytest.mark.parametrize("job", [samples.random_split, samples.stratified_split])
def test_holdout_samples_are_evenly_distributed_across_ids(spark, medium_dir, job):
    holdout_mask = np.array(
        [
            split == "test"
            for _, split in collect_sorted_rows(
                job(spark, medium_dir), "sample_id", "split"
            )
        ]
    )
    assert holdout_mask.sum() == math.ceil(len(holdout_mask) / 5)
    assert [
        chunk.mean() for chunk in np.array_split(holdout_mask, 10)
    ] == pytest.approx([0.2] * 10, abs=0.03)
