"""Model evaluation: residuals, regression metrics and prediction monitoring over time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, sqrt, var_pop, when, window

from assayer.functions.numeric import finite_or_null, is_true, is_finite
from assayer.functions.temporal import week_start
from assayer.operators.distributions import count_values
from assayer.operators.drift import PSI_SIGNIFICANT, DistributionComparison
from assayer.sources.scratch import materialize

METRICS = ("mse", "rmse", "mae", "r2_score")
# Alert when more than one in this many predictions fail within an hourly window.
ALERT_ONE_IN = 10


def has_valid_prediction() -> Column:
    return (col("status") == "ok") & is_finite("predicted")


def is_labelled() -> Column:
    return has_valid_prediction() & col("actual").isNotNull()


def labelled_predictions(prediction_log: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the deduplicated valid predictions that have a ground-truth label."""
    return (
        prediction_log.filter(is_labelled())
        .select("prediction_id", "run_id", "actual", "predicted", *extra_cols)
        .distinct()
    )


def residual() -> Column:
    """Return ``actual - predicted``, which is positive when the model underpredicts."""
    return col("actual") - col("predicted")


def with_errors(predictions: DataFrame) -> DataFrame:
    error = residual()
    return predictions.withColumns(
        {"error": error, "absolute_error": F.abs(error), "squared_error": error * error}
    )


def r_squared(mse: Column, variance: Column, sample_count: Column) -> Column:
    """Return the fraction of variance explained, or null for fewer than two samples.

    A constant label scores 1 if it is predicted exactly and 0 otherwise.
    """
    return (
        when(sample_count < 2, None)
        .when(variance > 0, 1 - mse / variance)
        .otherwise((mse == 0).cast("double"))
    )


def label_variance(label_col: str) -> Column:
    """Return an aggregate expression for the population variance that is exactly 0 for a constant label."""
    return when(F.min(label_col) < F.max(label_col), var_pop(label_col)).otherwise(0.0)


def metrics(
    predictions: DataFrame, group: Sequence[str] = (), *extra_aggs: Column
) -> DataFrame:
    """Compute ``test_samples`` and the regression metrics of ``predicted`` against ``actual`` in one aggregation."""
    error = residual()
    mse = avg(error * error)
    return predictions.groupBy(*group).agg(
        count("*").alias("test_samples"),
        mse.alias("mse"),
        sqrt(mse).alias("rmse"),
        avg(F.abs(error)).alias("mae"),
        r_squared(mse, label_variance("actual"), count("*")).alias("r2_score"),
        *extra_aggs,
    )


def beats_mean() -> Column:
    """Check whether the model outperforms the baseline of predicting the mean label, whose R-squared is 0."""
    return is_true(col("r2_score") > 0)


def with_lift(scores: DataFrame) -> DataFrame:
    return scores.withColumns(
        {
            "beats_baseline": beats_mean(),
            "improvement": when(beats_mean(), col("r2_score")),
        }
    )


def with_evaluation_status(scores: DataFrame, min_r2: float = 0.0) -> DataFrame:
    return scores.withColumn(
        "evaluation_status",
        when(col("r2_score") > min_r2, "passed").otherwise("failed"),
    )


def weekly_prediction_drift(
    prediction_log: DataFrame, psi_threshold: float = PSI_SIGNIFICANT
) -> DataFrame:
    """Compute prediction count, mean, RMSE and drift (PSI against the run's first week) per run and week."""
    keys = ["run_id", "week_start"]
    predictions = materialize(
        prediction_log.filter(has_valid_prediction() & col("run_id").isNotNull())
        .select(
            "prediction_id",
            "run_id",
            week_start("served_at").alias("week_start"),
            "predicted",
            "actual",
        )
        .distinct()
    )
    weekly_stats = materialize(
        predictions.groupBy(*keys)
        .agg(
            count("*").alias("prediction_count"),
            avg("predicted").alias("mean_prediction"),
            sqrt(avg(residual() * residual())).alias("rmse"),
        )
        .withColumn(
            "is_first",
            col("week_start") == F.min("week_start").over(Window.partitionBy("run_id")),
        )
    )
    counts = count_values(predictions.withColumnRenamed("predicted", "value"), keys)
    baseline_counts = counts.join(weekly_stats.filter("is_first"), keys, "semi").drop(
        "week_start"
    )
    psi_scores = DistributionComparison(baseline_counts, counts).stability_index()
    return (
        weekly_stats.drop("is_first")
        .join(psi_scores, keys)
        .withColumn("drift_detected", col("psi") > psi_threshold)
    )


def hourly_serving_metrics(prediction_log: DataFrame) -> DataFrame:
    """Compute volume, failures, latency, RMSE and an alert flag per run and clock hour. Supports streaming input."""
    failure_count = count_if(col("status") != "ok")
    hourly_groups = prediction_log.dropna(subset="run_id").groupBy(
        "run_id", window("served_at", "1 hour")
    )
    return (
        hourly_groups.agg(
            count("*").alias("prediction_count"),
            failure_count.alias("error_count"),
            avg(finite_or_null("latency_ms")).alias("average_prediction_time_ms"),
            count_if(is_labelled()).alias("labelled_count"),
            sqrt(avg(when(is_labelled(), residual() * residual()))).alias("rmse"),
            (failure_count * ALERT_ONE_IN > count("*")).alias("alert"),
        )
        .withColumn("window", col("window.start"))
        .withColumnRenamed("window", "window_start")
    )
