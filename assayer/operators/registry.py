"""Model registry operations: versioning, stage transitions and promotion gates."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    format_string,
    isnotnull,
    isnull,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from assayer.functions.numeric import four_decimals, is_true, or_default
from assayer.operators.history import current_metrics, metrics_by_run
from assayer.operators.ordering import running_totals
from assayer.operators.skew import skew_safe_join
from assayer.operators.succession import successors, with_last_marked

UNSTAGED, STAGING, PRODUCTION, ARCHIVED = STAGES = (
    "none",
    "staging",
    "production",
    "archived",
)
COLUMNS = ("model_name", "version", "stage", "run_id", "creation_time")


def highest(stage: str | None = None) -> Column:
    """Aggregate to the highest version, optionally within one stage, with its stage, run ID and creation time."""
    version_info = struct("version", "stage", "run_id", "creation_time")
    return F.max(
        version_info if stage is None else when(col("stage") == stage, version_info)
    )


def highest_versions(versions: DataFrame) -> DataFrame:
    """Return each model's highest version, overall and per stage."""
    return versions.groupBy("model_name").agg(
        *[
            highest()[field].alias(f"latest_{field}")
            for field in ("version", "stage", "run_id")
        ],
        *[
            F.max(when(col("stage") == stage, col("version"))).alias(f"{stage}_version")
            for stage in STAGES
        ],
    )


def assign_next_versions(
    versions: DataFrame, new_models: DataFrame, order_cols: Sequence[str]
) -> DataFrame:
    """Add ``version`` and ``stage`` to newly logged models, numbering them in order after each model's highest version."""
    max_versions = versions.groupBy("model_name").agg(F.max("version").alias("taken"))
    numbered = skew_safe_join(
        running_totals(new_models, ["model_name"], order_cols, new=lit(1)),
        max_versions,
        "model_name",
        "left",
    )
    version = or_default("taken", 0) + col("new_through")
    return numbered.select(
        *new_models.columns, version.alias("version"), lit(UNSTAGED).alias("stage")
    )


def move(versions: DataFrame, target_versions: DataFrame, stage: str) -> DataFrame:
    """Transition ``target_versions`` (at most one per model) to ``stage`` and add ``previous_stage`` to every row.

    A production version is archived only when another replaces it, so archiving never leaves a model without one.
    """
    targets = target_versions.select("model_name", col("version").alias("chosen"))
    is_replaced = (
        lit(stage == PRODUCTION) & isnotnull("chosen") & (col("stage") == PRODUCTION)
    )
    new_stage = (
        when(col("version") == col("chosen"), stage)
        .when(is_replaced, ARCHIVED)
        .otherwise(col("stage"))
    )
    joined = skew_safe_join(versions.select(*COLUMNS), targets, "model_name", "left")
    return joined.withColumns(
        {"previous_stage": col("stage"), "stage": new_stage}
    ).drop("chosen")


def get_candidate_pairs(
    versions: DataFrame, candidate_stages: Sequence[str] = (UNSTAGED, STAGING)
) -> DataFrame:
    """Pair each model's highest version (``candidate``) with its production version (``incumbent``).

    Only models whose highest version is in ``candidate_stages`` are returned.
    """
    pairs = versions.groupBy("model_name").agg(
        highest().alias("candidate"), highest(PRODUCTION).alias("incumbent")
    )
    return pairs.filter(col("candidate.stage").isin(*candidate_stages))


def get_pairs_for_version(versions: DataFrame, version: int) -> DataFrame:
    """Build pairs like ``get_candidate_pairs``, using the given version number as each model's candidate."""
    candidate = F.max(when(col("version") == version, struct("version", "run_id")))
    return versions.groupBy("model_name").agg(
        candidate.alias("candidate"), highest(PRODUCTION).alias("incumbent")
    )


def with_scores(pairs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Add the current R-squared and RMSE of each candidate and incumbent."""
    scores = metrics_by_run(metrics, ["r2_score", "rmse"])
    for side, prefix in (("candidate", "candidate"), ("incumbent", "production")):
        renamed = scores.toDF("run_id", f"{prefix}_r2", f"{prefix}_rmse")
        pairs = skew_safe_join(
            pairs.withColumn("run_id", col(f"{side}.run_id")), renamed, "run_id", "left"
        ).drop("run_id")
    return pairs


def apply_promotion_gate(scored_pairs: DataFrame) -> DataFrame:
    """Mark a candidate as promoted if its R-squared is no lower and its RMSE no higher than the incumbent's.

    A candidate missing either score is never promoted. Missing incumbent scores default to R-squared 0 and infinite RMSE.
    """
    r2 = col("candidate_r2")
    rmse = col("candidate_rmse")
    meets_baseline = (r2 >= or_default("production_r2", 0.0)) & (
        rmse <= or_default("production_rmse", math.inf)
    )
    return scored_pairs.select(
        "model_name",
        col("candidate.version").alias("candidate_version"),
        col("incumbent.version").alias("production_version"),
        *[r2, rmse, "production_r2", "production_rmse"],
        (
            r2.isNotNull() & rmse.isNotNull() & (isnull("incumbent") | meets_baseline)
        ).alias("promoted"),
    )


def promote_passed(versions: DataFrame, gate_results: DataFrame) -> DataFrame:
    """Return the registry with the candidates that passed ``apply_promotion_gate`` moved to production."""
    passed = gate_results.filter("promoted").withColumnRenamed(
        "candidate_version", "version"
    )
    return move(versions, passed, PRODUCTION).select(*COLUMNS)


def compare_on_r2(scored_pairs: DataFrame) -> DataFrame:
    """Apply a less strict gate that compares only R-squared and treats a tie as 'better'.

    The relative change is reported but does not affect the decision.
    """
    candidate_r2 = col("candidate_r2")
    has_incumbent = isnotnull("incumbent")
    baseline_r2 = when(has_incumbent, or_default("production_r2", 0.0))
    is_better = is_true(candidate_r2 >= baseline_r2)
    return scored_pairs.select(
        "model_name",
        col("candidate.run_id").alias("new_run_id"),
        col("incumbent.run_id").alias("baseline_run_id"),
        candidate_r2.alias("new_metric_value"),
        baseline_r2.alias("baseline_metric_value"),
        when(is_better, "better")
        .when(has_incumbent, "worse")
        .alias("comparison_result"),
        when(baseline_r2 != 0, (candidate_r2 - baseline_r2) / baseline_r2 * 100).alias(
            "improvement_percentage"
        ),
        (is_better | (~has_incumbent & candidate_r2.isNotNull())).alias("deployed"),
    )


def compare_metrics(pairs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Compare the candidate and incumbent on every metric that either has, filling missing values with 0."""
    pair_runs = pairs.filter(isnotnull("incumbent")).select(
        "model_name",
        col("candidate.version").alias("candidate_version"),
        col("incumbent.version").alias("production_version"),
        posexplode(array("candidate.run_id", "incumbent.run_id")).alias(
            "side", "run_id"
        ),
    )
    new_value, baseline_value = (
        F.max(when(col("side") == side, col("metric_value"))) for side in (0, 1)
    )
    return (
        pair_runs.join(current_metrics(metrics).dropna(subset="metric_value"), "run_id")
        .groupBy("model_name", "metric_name", "candidate_version", "production_version")
        .agg(
            or_default(new_value, 0.0).alias("new_value"),
            or_default(baseline_value, 0.0).alias("baseline_value"),
            when(baseline_value.isNull(), "new")
            .when(new_value.isNull(), "baseline")
            .otherwise("both")
            .alias("present_in"),
        )
    )


def build_comparisons(pairs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return each pair's run IDs and a ``comparison`` array with one line per metric from ``compare_metrics``."""
    values = [four_decimals(col(column)) for column in ("new_value", "baseline_value")]
    line = struct(
        "metric_name",
        format_string("%s: New=%s, Baseline=%s", "metric_name", *values).alias("line"),
    )
    lines = (
        compare_metrics(pairs, metrics)
        .groupBy("model_name")
        .agg(sort_array(collect_list(line)).alias("lines"))
    )
    return pairs.join(lines, "model_name", "left").select(
        "model_name",
        col("candidate.version").alias("candidate_version"),
        col("candidate.run_id").alias("new_run_id"),
        col("incumbent.run_id").alias("baseline_run_id"),
        coalesce("lines.line", array()).alias("comparison"),
    )


def replay_promotions(versions: DataFrame, metrics: DataFrame) -> DataFrame:
    """Replay the promotion gate over each model's versions in ascending order, ignoring their current stages."""

    def meets_baseline(candidate: Column, champion: Column) -> Column:
        return (candidate["r2_score"] >= champion["r2_score"]) & (
            candidate["rmse"] <= champion["rmse"]
        )

    key_cols = ["model_name", "version"]
    scored = skew_safe_join(
        versions, metrics_by_run(metrics, ["r2_score", "rmse"]).dropna(), "run_id"
    )
    champions = successors(
        scored.select(*key_cols, "r2_score", "rmse"),
        ["model_name"],
        ["version"],
        meets_baseline,
    )
    decisions = versions.select(*key_cols).join(
        champions.select(*key_cols, lit(True).alias("promoted")), key_cols, "left"
    )
    history = with_last_marked(
        decisions.fillna(False),
        ["model_name"],
        ["version"],
        "promoted",
        "version",
        "champion",
    )
    history = skew_safe_join(
        history,
        champions.groupBy("model_name").agg(F.max("version").alias("last")),
        "model_name",
        "left",
    )
    is_last_champion = col("version") == col("last")
    final_stage = (
        when(~col("promoted"), UNSTAGED)
        .when(is_last_champion, PRODUCTION)
        .otherwise(ARCHIVED)
    )
    return history.select(
        *key_cols,
        col("champion").alias("champion_version"),
        "promoted",
        final_stage.alias("final_stage"),
    )


def summarize_artifacts(versions: DataFrame, artifacts: DataFrame) -> DataFrame:
    """Return the artifact count, total size and model file details for each version's run."""
    latest_model_file = F.max(
        when(
            col("type") == "model_file",
            struct("called_at", "call_id", "path", "size_bytes"),
        )
    )
    run_summaries = artifacts.groupBy("run_id").agg(
        count("*").alias("file_count"),
        F.sum("size_bytes").alias("total_bytes"),
        latest_model_file.alias("model"),
    )
    return skew_safe_join(versions, run_summaries, "run_id", "left").select(
        *["model_name", "version", "stage"],
        *[
            or_default(column, 0).alias(column)
            for column in ("file_count", "total_bytes")
        ],
        isnotnull("model").alias("model_exists"),
        col("model.path").alias("model_path"),
        (col("model.size_bytes") / 1024).alias("model_size_kb"),
    )
