"""Batch training of the models requested by triggers."""

from __future__ import annotations

import time
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    isnotnull,
    length,
    lit,
    md5,
    when,
)

from assayer.functions.temporal import timestamp_ntz_literal
from assayer.learning.forest import fit_each
from assayer.learning.trees import UNLIMITED
from assayer.operators import evaluation
from assayer.operators.history import HEADLINE_METRICS, with_metrics_prefiltered
from assayer.operators.quality import complete_rows
from assayer.operators.split import split_randomly
from assayer.plans.common import append_with_ids
from assayer.plans.recording import Changes, as_map, training_records
from assayer.plans.requests import get_trigger_decisions
from assayer.plans.training import FOREST
from assayer.sources.scratch import materialize
from assayer.sources.workspace import Workspace
from assayer.spec import AS_OF, LAB, SEED

# Datasets with fewer complete rows than this are too small to train on.
MIN_TRAINING_SAMPLES = 30

_WORKFLOW = "requested_training"
_HYPERPARAMETER_NAMES = ("n_estimators", "max_depth")


def train_requested_models(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    as_of: datetime | str = AS_OF,
) -> DataFrame:
    """Train one forest for each distinct combination of dataset and hyperparameters requested by approved triggers.

    All forests are trained together in a single job, regardless of their number or size. Combinations that have
    already been trained are skipped.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    samples = complete_rows(workspace.table("lab_samples"), LAB, "dataset_id")
    is_approved = (
        (col("decision") == "train")
        & (col("model_name") == FOREST.model_name)
        & isnotnull("dataset_id")
    )
    has_enough_samples = col("sample_count") >= MIN_TRAINING_SAMPLES
    requested_runs = materialize(
        get_trigger_decisions(workspace)
        .filter(is_approved)
        .groupBy("dataset_id", *_HYPERPARAMETER_NAMES)
        .agg(count("*").alias("request_count"))
        .join(
            samples.groupBy("dataset_id").agg(count("*").alias("sample_count")),
            "dataset_id",
            "left",
        )
        .fillna(0, "sample_count")
        .withColumn(
            "status", when(has_enough_samples, "trained").otherwise("too_small")
        )
        .withColumn(
            "run_id",
            md5(concat_ws("/", lit(_WORKFLOW), "dataset_id", *_HYPERPARAMETER_NAMES)),
        )
    )
    pending_runs = materialize(
        requested_runs.filter(has_enough_samples).join(
            workspace.table("model_runs"), "run_id", "anti"
        )
    )
    if not pending_runs.isEmpty():
        workspace.publish(
            **_train_batch(
                workspace,
                pending_runs.withColumn("group", col("run_id")),
                samples,
                as_of,
            )
        )
    return with_metrics_prefiltered(
        requested_runs, workspace.table("model_metrics"), HEADLINE_METRICS
    ).drop("run_id")


def _train_batch(
    workspace: Workspace,
    pending_runs: DataFrame,
    samples: DataFrame,
    as_of: datetime | str,
) -> Changes:
    start_time = time.perf_counter()
    path = workspace.new_path("models/requested")
    run_samples = materialize(
        samples.join(pending_runs.select("dataset_id", "group"), "dataset_id")
    )
    split_samples = split_randomly(run_samples, LAB.key, group=["group"])
    train, test = (
        split_samples.filter(col("split") == split_name)
        for split_name in ("train", "test")
    )
    hyperparameters = pending_runs.select(
        "group",
        col("n_estimators").alias("trees"),
        when(col("max_depth") > 0, col("max_depth"))
        .otherwise(UNLIMITED)
        .alias("max_depth"),
        lit(len(LAB.features)).alias("features_per_split"),
        lit(SEED).alias("seed"),
    )
    forests = fit_each(train, LAB, hyperparameters)
    forests.save(workspace.spark, path, train.select("group", LAB.key))
    predictions = forests.transform_each(test).withColumnRenamed(LAB.label, "actual")
    model_sizes = forests.tables.subtrees.groupBy("group").agg(
        F.sum(length("nodes")).alias("size_bytes")
    )
    trained_runs = materialize(
        pending_runs.join(evaluation.metrics(predictions, ["group"]), "group").join(
            model_sizes, "group", "left"
        )
    )
    trained_runs = trained_runs.withColumns(
        {
            "dag_id": lit(_WORKFLOW),
            "model_name": lit(FOREST.model_name),
            "model_type": lit(FOREST.model_type),
            "model_path": concat(lit(f"{path}#"), "group"),
            "created_at": timestamp_ntz_literal(as_of),
            "training_duration_seconds": lit(time.perf_counter() - start_time),
            "metrics": as_map(
                {name: col(name) for name in ("test_samples", *evaluation.METRICS)},
                "double",
            ),
            "params": as_map(
                {name: col(name) for name in _HYPERPARAMETER_NAMES}, "string"
            ),
        }
    )
    lineage_rows = trained_runs.select(
        "run_id", "dataset_id", lit("train").alias("usage_type"), "created_at"
    )
    lineage_change = append_with_ids(
        workspace, "data_lineage", lineage_rows, ["run_id"]
    )
    return training_records(workspace, trained_runs) | {"data_lineage": lineage_change}
