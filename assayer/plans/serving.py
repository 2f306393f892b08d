"""Monitoring jobs for served models: prediction errors, prediction drift, A/B tests and candidate evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, when

from assayer.functions.numeric import finite_or_null
from assayer.operators import evaluation, experiments, registry
from assayer.operators.drift import PSI_SIGNIFICANT
from assayer.operators.ordering import top_n_per_group
from assayer.operators.registry import STAGING, UNSTAGED
from assayer.operators.skew import skew_safe_join
from assayer.sources.scratch import materialize
from assayer.sources.workspace import Replace, Upsert, Workspace

_EXPERIMENT_KEY = ["model_name", "control_version", "treatment_version"]


def _load_prediction_log(
    spark: SparkSession, data_dir: str, store_dir: str | None
) -> DataFrame:
    return Workspace(spark, data_dir, store_dir).table("prediction_log")


def prediction_errors(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute the residual for each served prediction that has a ground-truth label."""
    labelled = evaluation.labelled_predictions(
        _load_prediction_log(spark, data_dir, store_dir)
    )
    return evaluation.with_errors(
        labelled.withColumn("actual", col("actual").cast("double"))
    )


def regression_metrics(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute regression metrics on each run's labelled predictions and compare with a mean-prediction baseline."""
    labelled = evaluation.labelled_predictions(
        _load_prediction_log(spark, data_dir, store_dir).dropna(subset="run_id")
    )
    return evaluation.with_lift(evaluation.metrics(labelled, ["run_id"]))


def prediction_sample(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, *, size: int = 5
) -> DataFrame:
    """Return the first ``size`` labelled predictions of each run for spot checks."""
    labelled = evaluation.labelled_predictions(
        _load_prediction_log(spark, data_dir, store_dir).dropna(subset="run_id"),
        "served_at",
    )
    sample = evaluation.with_errors(
        top_n_per_group(
            labelled, ["run_id"], ["served_at", "prediction_id"], size, "sample_no"
        )
    )
    return sample.select(
        "run_id", "sample_no", "prediction_id", "actual", "predicted", "absolute_error"
    )


def prediction_drift(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    psi_threshold: float = PSI_SIGNIFICANT,
) -> DataFrame:
    """Compute weekly prediction drift and error for each run. Drift can be detected before labels arrive."""
    return evaluation.weekly_prediction_drift(
        _load_prediction_log(spark, data_dir, store_dir), psi_threshold
    )


def ab_assign(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    treatment_share: float = experiments.TREATMENT_SHARE,
    days: int = experiments.TEST_DAYS,
) -> DataFrame:
    """Deterministically assign a fraction of each model's clients to its staged version."""
    workspace = Workspace(spark, data_dir, store_dir)
    ab_tests = experiments.get_running_tests(
        workspace.table("model_versions"), treatment_share, days
    )
    workspace.publish(
        ab_assignments=Replace(
            experiments.assign_arms(ab_tests, workspace.table("prediction_log"))
        )
    )
    return workspace.table("ab_assignments")


def ab_results(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    days: int = experiments.TEST_DAYS,
) -> DataFrame:
    """Compare the live prediction errors of each model's production and staged versions, and record the winner."""
    workspace = Workspace(spark, data_dir, store_dir)
    ab_tests = experiments.get_running_tests(
        workspace.table("model_versions"), days=days
    )
    results = materialize(
        experiments.evaluate_ab_tests(ab_tests, workspace.table("prediction_log"))
    )
    workspace.publish(ab_experiments=Upsert(results, _EXPERIMENT_KEY))
    return results.drop(*ab_tests.columns[1:])


def evaluate_and_stage_job(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    min_r2: float = 0.0,
) -> DataFrame:
    """Evaluate each newly trained version on its trial traffic, create its A/B test, and stage it if it passes.

    The A/B test for a failed version is recorded as stopped, so it receives no traffic.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    versions = workspace.table("model_versions")
    completed_runs = workspace.table("model_runs").filter(
        col("training_status") == "completed"
    )
    candidates = (
        registry.get_candidate_pairs(versions, [UNSTAGED])
        .withColumnsRenamed({"candidate": "treatment", "incumbent": "control"})
        .select("*", "treatment.version", "treatment.run_id")
        .join(completed_runs, "run_id", "semi")
    )
    trial_metrics = evaluation.metrics(
        evaluation.labelled_predictions(
            workspace.table("prediction_log"), "latency_ms"
        ),
        ["run_id"],
        avg(finite_or_null("latency_ms")).alias("inference_time_ms"),
    )
    evaluated = materialize(
        evaluation.with_evaluation_status(
            skew_safe_join(candidates, trial_metrics, "run_id", "left"), min_r2
        )
    )
    passed = col("evaluation_status") == "passed"
    report = evaluated.fillna(0, "test_samples").select(
        *[
            "model_name",
            "version",
            "run_id",
            "test_samples",
            "rmse",
            "r2_score",
            "inference_time_ms",
        ],
        "evaluation_status",
        when(passed, STAGING).otherwise(UNSTAGED).alias("new_stage"),
        col("control.version").alias("control_version"),
    )
    test_statuses = evaluated.select(
        "model_name", when(passed, "running").otherwise("stopped").alias("status")
    )
    workspace.publish(
        model_versions=Replace(
            registry.move(versions, evaluated.filter(passed), STAGING).select(
                *registry.COLUMNS
            )
        ),
        ab_setups=Upsert(
            experiments.create_ab_tests(evaluated).join(test_statuses, "model_name"),
            _EXPERIMENT_KEY,
        ),
        deployment_reports=Upsert(report, ["model_name", "version"]),
    )
    return report
