from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, floor, rand, randn
from assayer.operators.category_drift import CategoryComparison
from assayer.operators.distributions import count_values
from assayer.operators.drift import DistributionComparison
from assayer.operators.drift_report import choose_test, estimate_ks_distances
from assayer.plans import drift
from assayer.sources.scratch import literal_table
from assayer.sources.workspace import Workspace
from assayer.spec import LAB
from tests.support import (
    assert_tables_equal,
    at,
    export_tables,
    collect_sorted_rows,
    run_sql,
    write_part,
)

RANDOM = np.random.default_rng(7)
TENTHS = [i / 10 for i in range(11)]
DISTRIBUTION_PAIRS = {
    "equal": ([1, 2, 3, 4], [1, 2, 3, 4]),
    "shifted": ([1, 2, 3, 4], [3, 4, 5, 6]),
    "tied": ([0, 0, 1, 1], [0, 1, 1, 1]),
    "disjoint": ([0, 0], [1, 1]),
    "constant": ([5, 5], [5]),
    "tenths": (TENTHS, TENTHS),
    "continuous": (RANDOM.normal(size=3000), RANDOM.normal(0.1, 1.4, 700)),
    "large current": (
        RANDOM.exponential(size=40),
        RANDOM.exponential(size=2500).round(2),
    ),
    "heavy ties": (RANDOM.integers(3, 9, 2000), RANDOM.integers(4, 8, 37)),
    "far from zero": (1e9 + RANDOM.normal(size=500), 1e9 + RANDOM.normal(size=300)),
}


def make_value_counts(spark, cases, sample_index, value_type="double"):
    rows = [
        (name, value)
        for name, samples in cases.items()
        for value in np.array(samples[sample_index]).tolist()
    ]
    return count_values(
        literal_table(spark, rows, f"feature string, value {value_type}"), ["feature"]
    )


def gaps(base, current):
    points = np.unique(np.concatenate([base, current]))
    base_cdf, current_cdf = (
        np.searchsorted(np.sort(sample), points, "right") / len(sample)
        for sample in (base, current)
    )
    return points, np.abs(base_cdf - current_cdf)


@pytest.fixture
def comparison(spark, many_slices):
    return DistributionComparison(
        make_value_counts(spark, DISTRIBUTION_PAIRS, 0),
        make_value_counts(spark, DISTRIBUTION_PAIRS, 1),
    )


def test_kolmogorov_smirnov_matches_numpy(comparison):
    actual = dict(
        collect_sorted_rows(comparison.kolmogorov_smirnov(), "feature", "statistic")
    )
    assert actual == pytest.approx(
        {name: gaps(*samples)[1].max() for name, samples in DISTRIBUTION_PAIRS.items()},
        abs=1e-12,
    )
    assert (actual["equal"], actual["shifted"], actual["tied"], actual["disjoint"]) == (
        0,
        0.5,
        0.25,
        1,
    )


def test_wasserstein_matches_numpy(comparison):
    actual = {row["feature"]: row for row in comparison.wasserstein().collect()}
    for name, samples in DISTRIBUTION_PAIRS.items():
        points, cdf_diffs = gaps(*samples)
        area = cdf_diffs[:-1] @ np.diff(points)
        assert actual[name]["distance"] == pytest.approx(area, abs=1e-10)
        assert actual[name]["statistic"] == pytest.approx(
            area / max(np.std(samples[0]), 0.001), abs=1e-9
        )
    assert actual["shifted"]["distance"] == pytest.approx(2)


def test_wasserstein_handles_value_counts_in_the_trillions(spark):
    schema = "feature string, value double, n bigint"
    base = literal_table(spark, [("f", 5.0, 3 * 10**12), ("f", 7.0, 10**12)], schema)
    current = literal_table(spark, [("f", 4.0, 1), ("f", 6.0, 1)], schema)
    assert collect_sorted_rows(DistributionComparison(base, current).wasserstein()) == [
        pytest.approx(("f", 1, 1 / math.sqrt(0.75), True))
    ]


def test_combined_ks_and_psi_match_individual_tests(comparison):
    expected = (
        comparison.kolmogorov_smirnov()
        .drop("drift_detected")
        .join(comparison.stability_index(), "feature")
    )
    assert_tables_equal(comparison.tests(), expected)


def test_table_drift_compares_shared_columns(spark, store):
    base = literal_table(
        spark,
        [(n, n % 2, "a", n < 4, None, 1, at(), 0) for n in range(8)],
        "`x.y` int, `X.Y` int, value string, is_base boolean, blank double, mixed int, day timestamp_ntz, old int",
    )
    current = literal_table(
        spark,
        [(0, at(), "1", math.nan, True, "b", n % 2, n + 4.0) for n in range(8)],
        "new int, day timestamp_ntz, mixed string, blank double, is_base boolean, value string, `X.Y` int, `x.y` float",
    )
    report = drift.table_drift(spark, None, store, base=base, current=current)
    assert collect_sorted_rows(
        report, "column_name", "status", "test", "drift_detected", "ks_statistic"
    ) == [
        ("X.Y", "tested", "proportion", False, 0),
        ("blank", "no_values", None, None, None),
        ("day", "unsupported", None, None, None),
        ("is_base", "tested", "proportion", True, None),
        ("mixed", "unsupported", None, None, None),
        ("new", "current_only", None, None, None),
        ("old", "base_only", None, None, None),
        ("value", "tested", "proportion", True, None),
        ("x.y", "tested", "ks", False, 0.5),
    ]
    saved_report = Workspace(spark, None, store).table("table_drift_report")
    assert set(collect_sorted_rows(saved_report, "drift_share", "dataset_drift")) == {
        (0.5, True)
    }
    disjoint_report = drift.table_drift(
        spark, None, base=base.select("old"), current=current.select("new")
    )
    assert (
        collect_sorted_rows(disjoint_report, "drift_share", "dataset_drift")
        == [(0, False)] * 2
    )


def test_table_drift_matches_individual_tests_on_large_tables(spark, comparison):
    base, current = (
        literal_table(spark, zip(sample), "continuous double")
        for sample in DISTRIBUTION_PAIRS["continuous"]
    )
    expected = (
        comparison.tests()
        .withColumnRenamed("statistic", "ks_statistic")
        .join(comparison.wasserstein(), "feature")
    )
    metric_columns = [
        "n_base",
        "n_current",
        "statistic",
        "drift_detected",
        "ks_statistic",
        "psi",
    ]
    report = drift.table_drift(spark, None, base=base, current=current)
    assert_tables_equal(
        report.select(*metric_columns),
        expected.where("feature = 'continuous'").select(*metric_columns),
    )


def test_histograms_match_numpy(comparison):
    actual = collect_sorted_rows(
        comparison.histogram(), "feature", "bin", "base_count", "current_count"
    )
    for name, samples in DISTRIBUTION_PAIRS.items():
        edges = np.linspace(min(map(min, samples)), max(map(max, samples)), 11)
        expected = list(
            zip(*[np.histogram(sample, edges)[0] for sample in samples], strict=True)
        )
        assert [row[2:] for row in actual if row[0] == name] == expected
    assert [row[2] for row in actual if row[0] == "tenths"] == [
        1,
        1,
        2,
        0,
        1,
        2,
        1,
        0,
        1,
        2,
    ]


def test_stability_index_of_known_cases(comparison):
    actual = dict(collect_sorted_rows(comparison.stability_index()))
    expected = {
        "equal": 0,
        "shifted": 21.639557,
        "tied": 0.274653,
        "disjoint": 46.051702,
        "constant": 0,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(
        expected, abs=1e-6
    )


def test_category_statistics_of_known_cases(spark):
    cases = {
        "equal": (list("aab"), list("aaaabb")),
        "disjoint": (list("ab"), list("c")),
        "one": (list("aa"), list("a")),
    }
    comparison = CategoryComparison(
        make_value_counts(spark, cases, 0, "string"),
        make_value_counts(spark, cases, 1, "string"),
    )
    distances = dict(
        collect_sorted_rows(comparison.jensen_shannon(), "feature", "statistic")
    )
    assert distances == pytest.approx(
        {"equal": 0, "disjoint": math.sqrt(math.log(2)), "one": 0}
    )
    chi_square_results = {
        row[0]: row[1:]
        for row in collect_sorted_rows(
            comparison.chi_square(), "feature", "statistic", "p_value"
        )
    }
    assert chi_square_results == {
        "equal": (0, 1),
        "one": (0, 1),
        "disjoint": pytest.approx((3, math.exp(-1.5))),
    }


@pytest.mark.parametrize(
    ("numeric", "values", "n_base", "test"),
    [
        (True, 6, 1001, "wasserstein"),
        (True, 5, 1001, "jensen_shannon"),
        (False, 9, 1001, "jensen_shannon"),
        (True, 6, 1000, "ks"),
        (True, 3, 1000, "chi_square"),
        (False, 9, 1000, "chi_square"),
        (True, 2, 1000, "proportion"),
    ],
)
def test_chooses_test_by_type_cardinality_and_sample_size(
    numeric, values, n_base, test
):
    assert choose_test(numeric, values, n_base) == test


def test_ks_estimates_are_within_error_bound_on_large_samples(spark):
    base = spark.range(80_000).select(
        randn(1).alias("smooth"), floor(rand(2) * 4).alias("tied")
    )
    current = spark.range(50_000).select(
        (randn(3) * 1.3).alias("smooth"), floor(rand(4) * 4.5).alias("tied")
    )
    estimated = dict(
        collect_sorted_rows(
            estimate_ks_distances(base, current, [], base.columns, error=0.01),
            "feature",
            "statistic",
        )
    )
    exact = {
        name: gaps(base.toPandas()[name], current.toPandas()[name])[1].max()
        for name in base.columns
    }
    assert estimated == pytest.approx(exact, abs=0.01)


@pytest.mark.parametrize("tables", ["medium", "untidy"])
def test_weekly_ks_estimates_are_close_to_exact_distances(spark, exports, tables):
    data_dir = exports[tables]
    samples = run_sql(
        "SELECT *, date_trunc('week', loaded_at)::DATE AS week FROM lab_samples",
        data_dir,
    ).to_pandas()
    expected = {}
    for week, week_samples in samples[samples.dataset_id != 1].groupby("week"):
        for name in LAB.measures:
            base, current = (
                pdf[name][np.isfinite(pdf[name])]
                for pdf in (samples[samples.dataset_id == 1], week_samples)
            )
            if len(base) and len(current):
                expected[week, name] = (
                    len(base),
                    len(current),
                    pytest.approx(gaps(base, current)[1].max(), abs=0.01),
                )
    assert {
        row[:2]: row[2:]
        for row in collect_sorted_rows(drift.weekly_drift_approx(spark, data_dir))
    } == expected


def test_drift_verdict_logging_is_idempotent(spark, small_dir, store):
    for _ in range(2):
        results = drift.drift_verdict(spark, small_dir, store)
    workspace = Workspace(spark, small_dir, store)
    assert workspace.table("data_drift_events").count() == results.count()
    assert (
        workspace.table("alerts").where("level = 'warning'").count()
        == results.where("drift_detected").count()
        > 0
    )
    drifted_datasets = results.where("retrain").select("dataset_id").distinct()
    assert workspace.table("retraining_requests").count() == drifted_datasets.count()


def test_drift_verdict_is_logged_again_when_data_changes(spark, tmp_path, store):
    def make_samples(dataset_id: int, sample_ids: range, alcohol: float) -> list[dict]:
        return [
            {"sample_id": sample_id, "dataset_id": dataset_id, "alcohol": alcohol}
            for sample_id in sample_ids
        ]

    dataset_versions = [
        {"dataset_id": 1, "dataset_name": "core", "dataset_version": "v1.0"}
    ]
    rows = [*make_samples(1, range(50), 9), *make_samples(2, range(50, 60), 9)]
    data_dir = export_tables(
        tmp_path / "data", lab_samples=rows, dataset_versions=dataset_versions
    )
    drift.drift_verdict(spark, data_dir, store)
    write_part(tmp_path / "data", "lab_samples", make_samples(2, range(60, 100), 12))
    drift.drift_verdict(spark, data_dir, store)
    workspace = Workspace(spark, data_dir, store)
    events = workspace.table("data_drift_events").where("feature_name = 'alcohol'")
    assert collect_sorted_rows(events, "drift_score", "drift_detected") == [
        (0, False),
        (0.8, True),
    ]
    assert (
        workspace.table("retraining_requests").count(),
        workspace.table("alerts").count(),
    ) == (1, 2)


def test_baseline_and_thresholds_are_configurable(spark, untidy_dir):
    results = drift.drift_verdict(
        spark,
        untidy_dir,
        baseline=("core", "v2.0"),
        significance=0.0,
        psi_threshold=100,
    )
    retrain_by_dataset = dict(collect_sorted_rows(results, "dataset_id", "retrain"))
    assert (
        1 in retrain_by_dataset
        and 2 not in retrain_by_dataset
        and not any(retrain_by_dataset.values())
    )


def test_reports_no_drift_without_baseline(spark, tmp_path):
    data_dir = export_tables(
        tmp_path, lab_samples=[{"sample_id": 1, "dataset_id": 4, "alcohol": 9.0}]
    )
    assert collect_sorted_rows(drift.drift_verdict(spark, data_dir)) == [
        (4, "overall", "PSI", 0, None, 0.2, False, False)
    ]


def test_dataset_checks_log_retraining_and_rejected_requests(spark, untidy_dir, store):
    results = drift.requested_dataset_checks(spark, untidy_dir, store)
    workspace = Workspace(spark, untidy_dir, store)
    assert set(
        collect_sorted_rows(results.where("dataset_id = reference_id"), "psi")
    ) == {(0,)}
    assert (
        workspace.table("retraining_requests").count()
        == results.where("retrain").count()
        > 0
    )
    check_requests = (
        workspace.table("api_requests")
        .where("endpoint = '/trigger/dataset-check'")
        .distinct()
    )
    assert (
        workspace.table("rejected_requests").count()
        == check_requests.count() - results.count()
        > 0
    )


def test_min_gap_suppresses_small_but_significant_drift(spark, small_dir):
    significant_results = drift.drift_verdict(spark, small_dir, min_gap=0.2).where(
        "p_value < 0.05"
    )
    assert set(
        collect_sorted_rows(
            significant_results.select(col("statistic") >= 0.2, "drift_detected")
        )
    ) == {(False, False), (True, True)}
