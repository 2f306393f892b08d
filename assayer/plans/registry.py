"""Model registry jobs: register, compare, stage and promote model versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from assayer.operators import alerts, registry, runs
from assayer.operators.registry import COLUMNS, PRODUCTION, STAGING
from assayer.plans.common import (
    mark_calls_applied,
    append_comparisons,
    get_pending_calls,
    append_alerts,
)
from assayer.sources.scratch import materialize
from assayer.sources.workspace import Append, Replace, Workspace


def _get_scored_version_pairs(workspace: Workspace) -> DataFrame:
    return registry.with_scores(
        registry.get_candidate_pairs(workspace.table("model_versions")),
        workspace.table("model_metrics"),
    )


def latest_versions(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the latest version of each model, overall and per stage."""
    return registry.highest_versions(
        Workspace(spark, data_dir, store_dir).table("model_versions")
    )


def promotion_gate(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Promote each model's latest version if both its R2 and RMSE are no worse than the production version's."""
    workspace = Workspace(spark, data_dir, store_dir)
    gate_results = materialize(
        registry.apply_promotion_gate(_get_scored_version_pairs(workspace))
    )
    workspace.publish(
        model_versions=Replace(
            registry.promote_passed(workspace.table("model_versions"), gate_results)
        )
    )
    return gate_results


def model_comparison(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compare each model's latest version with production on R2, record the result and alert on regressions."""
    workspace = Workspace(spark, data_dir, store_dir)
    scored_pairs = materialize(_get_scored_version_pairs(workspace))
    comparisons = registry.compare_on_r2(scored_pairs)
    regressions = scored_pairs.join(
        comparisons.filter(col("comparison_result") == "worse"), "model_name", "semi"
    )
    regression_alerts = alerts.build_no_improvement_alerts(
        registry.build_comparisons(regressions, workspace.table("model_metrics"))
    )
    workspace.publish(
        model_comparisons=append_comparisons(comparisons),
        alerts=append_alerts(regression_alerts),
    )
    return comparisons


def no_improvement_alerts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Alert on each candidate that fails the promotion gate, comparing all its metrics with production."""
    workspace = Workspace(spark, data_dir, store_dir)
    scored_pairs = materialize(
        _get_scored_version_pairs(workspace).filter(isnotnull("incumbent"))
    )
    rejected = scored_pairs.join(
        registry.apply_promotion_gate(scored_pairs).filter("promoted"),
        "model_name",
        "anti",
    )
    comparisons = materialize(
        registry.build_comparisons(rejected, workspace.table("model_metrics"))
    )
    workspace.publish(
        alerts=append_alerts(alerts.build_no_improvement_alerts(comparisons))
    )
    return comparisons.withColumn("alert", alerts.not_improved()).select(
        "model_name",
        "new_run_id",
        "baseline_run_id",
        "alert.level",
        "alert.subject",
        "comparison",
        "alert.message",
    )


def metric_diff(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compare all metrics of each model's latest version with those of its production version."""
    workspace = Workspace(spark, data_dir, store_dir)
    return registry.compare_metrics(
        registry.get_candidate_pairs(workspace.table("model_versions")),
        workspace.table("model_metrics"),
    )


def stage_latest(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Move the latest version of each model to staging. Returns the full registry."""
    workspace = Workspace(spark, data_dir, store_dir)
    versions = workspace.table("model_versions")
    latest = versions.groupBy("model_name").agg(F.max("version").alias("version"))
    updated_versions = materialize(registry.move(versions, latest, STAGING))
    workspace.publish(model_versions=Replace(updated_versions.select(*COLUMNS)))
    return updated_versions.select(
        "model_name", "version", "run_id", "previous_stage", "stage"
    )


def promote_staged_versions(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Promote each model's latest staged version and archive the versions it replaces. Returns the full registry."""
    workspace = Workspace(spark, data_dir, store_dir)
    versions = workspace.table("model_versions")
    staged = (
        versions.filter(col("stage") == STAGING)
        .groupBy("model_name")
        .agg(F.max("version").alias("version"))
    )
    updated_versions = materialize(registry.move(versions, staged, PRODUCTION))
    promoted = updated_versions.filter(
        (col("previous_stage") == STAGING) & (col("stage") == PRODUCTION)
    )
    workspace.publish(
        model_versions=Replace(updated_versions.select(*COLUMNS)),
        model_runs=Replace(
            runs.mark_deployed(workspace.table("model_runs"), promoted, PRODUCTION)
        ),
        alerts=append_alerts(alerts.build_deployment_alerts(promoted)),
    )
    return updated_versions.select(
        "model_name", "version", "run_id", "previous_stage", "stage"
    )


def promotion_backfill(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Replay the promotion gate over all versions in order to determine which would have reached production."""
    workspace = Workspace(spark, data_dir, store_dir)
    return registry.replay_promotions(
        workspace.table("model_versions"), workspace.table("model_metrics")
    )
