"""A/B tests between the production and staging versions of a model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    count,
    count_distinct,
    explode,
    lit,
    pmod,
    sqrt,
    try_divide,
    var_samp,
    when,
    xxhash64,
)

from assayer.functions.temporal import span
from assayer.operators.evaluation import labelled_predictions, residual
from assayer.operators.registry import PRODUCTION, STAGING, highest
from assayer.operators.skew import skew_safe_join

TREATMENT_SHARE = 0.1
TEST_DAYS = 7
# The absolute Welch's t-statistic must exceed this to declare a winner (two-sided, 5% significance level).
CRITICAL_VALUE = 1.96

ARMS = ("control", "treatment")
_HASH_BUCKETS = 1_000_000


def create_ab_tests(
    version_pairs: DataFrame,
    treatment_share: float = TREATMENT_SHARE,
    days: int = TEST_DAYS,
) -> DataFrame:
    """Create a test for each row that has both a ``control`` and a ``treatment`` version.

    Each test starts at the creation time of its treatment version.
    """
    start = col("treatment.creation_time")
    return version_pairs.filter(
        col("control").isNotNull() & col("treatment").isNotNull()
    ).select(
        "model_name",
        *[
            col(f"{arm}.{field}").alias(f"{arm}_{field}")
            for arm in ARMS
            for field in ("version", "run_id")
        ],
        lit(treatment_share).alias("traffic_split"),
        start.alias("start_date"),
        (start + span(days=days)).alias("end_date"),
    )


def get_running_tests(
    versions: DataFrame, treatment_share: float = TREATMENT_SHARE, days: int = TEST_DAYS
) -> DataFrame:
    """Return one test per model, comparing its highest staging version with its highest production version."""
    arms = [highest(PRODUCTION).alias("control"), highest(STAGING).alias("treatment")]
    return create_ab_tests(
        versions.groupBy("model_name").agg(*arms), treatment_share, days
    )


def _filter_to_test_period(prediction_log: DataFrame, tests: DataFrame) -> DataFrame:
    run_ids = array_distinct(array("control_run_id", "treatment_run_id"))
    joined = skew_safe_join(
        prediction_log, tests.withColumn("run_id", explode(run_ids)), "run_id"
    )
    return joined.filter(
        (col("served_at") >= col("start_date")) & (col("served_at") < col("end_date"))
    )


def assign_arms(tests: DataFrame, prediction_log: DataFrame) -> DataFrame:
    """Assign each client seen during a test to an arm. Hashing the model and client keeps assignments stable."""
    predictions = prediction_log.dropna(subset="client_id").select(
        "prediction_id", "run_id", "client_id", "served_at"
    )
    clients = (
        _filter_to_test_period(predictions, tests)
        .groupBy(
            "model_name",
            "client_id",
            "traffic_split",
            "control_version",
            "treatment_version",
        )
        .agg(count_distinct("prediction_id").alias("prediction_count"))
    )
    is_treatment = (
        pmod(xxhash64("model_name", "client_id"), lit(_HASH_BUCKETS))
        < col("traffic_split") * _HASH_BUCKETS
    )
    return clients.select(
        *["model_name", "client_id", "prediction_count"],
        when(is_treatment, "treatment").otherwise("control").alias("arm"),
        when(is_treatment, col("treatment_version"))
        .otherwise(col("control_version"))
        .alias("assigned_version"),
    )


def evaluate_ab_tests(
    tests: DataFrame, prediction_log: DataFrame, critical_value: float = CRITICAL_VALUE
) -> DataFrame:
    """Add per-arm absolute error statistics, Welch's t-statistic and the ``winner`` to each test."""

    def build_arm_aggs(arm: str) -> list[Column]:
        error = when(col("run_id") == col(f"{arm}_run_id"), F.abs(residual()))
        variance = when(F.min(error) < F.max(error), var_samp(error)).when(
            count(error) > 1, 0.0
        )
        return [
            count(error).alias(f"{arm}_n"),
            avg(error).alias(f"{arm}_mean"),
            variance.alias(f"{arm}_variance"),
        ]

    predictions = _filter_to_test_period(
        labelled_predictions(prediction_log, "served_at"), tests
    )
    arm_stats = predictions.groupBy("model_name").agg(
        *build_arm_aggs("control"), *build_arm_aggs("treatment")
    )
    control_se_sq, treatment_se_sq = (
        try_divide(f"{arm}_variance", f"{arm}_n") for arm in ARMS
    )
    t_stat = try_divide(
        col("treatment_mean") - col("control_mean"),
        sqrt(treatment_se_sq + control_se_sq),
    )
    winner = when(t_stat < -critical_value, "treatment").when(
        t_stat > critical_value, "control"
    )
    return (
        tests.join(arm_stats, "model_name", "left")
        .fillna(0, [f"{arm}_n" for arm in ARMS])
        .withColumns({"welch_t": t_stat, "winner": winner.otherwise("inconclusive")})
    )
