"""Jobs that score requests with production model versions and roll back failing versions."""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    forall,
    isnull,
    lit,
    posexplode,
    size,
    when,
)

from assayer.functions.numeric import all_of, is_true
from assayer.learning import exported
from assayer.learning.exported import VERSION_KEY
from assayer.learning.model import Model
from assayer.learning.storage import load_model
from assayer.operators import alerts, evaluation, registry
from assayer.operators.registry import ARCHIVED, COLUMNS, PRODUCTION
from assayer.operators.skew import skew_safe_join
from assayer.plans.common import append_alerts
from assayer.sources.scratch import literal_table, materialize
from assayer.sources.workspace import Append, Replace, Upsert, Workspace
from assayer.spec import LAB

_OK = "ok"
_MISSING = "model_missing"
_BROKEN = "load_error"
_PREDICTION_COLUMN = f"{LAB.label}_prediction"


class _ModelStore:
    """Stored models for the given versions: exported model ``files`` and models ``saved`` by the training jobs.

    ``states`` holds the load status of each version that has either. Only the few model names registered by the
    training jobs can have saved models, and only their artifact paths are collected to the driver.
    """

    def __init__(self, workspace: Workspace, versions: DataFrame) -> None:
        files = exported.get_latest_model_files(
            workspace.table("model_files"), versions
        )
        state = when(exported.is_loadable(len(LAB.features)), _OK).otherwise(_BROKEN)
        self.files = materialize(files.withColumn("state", state))
        self.saved = {}
        load_results = []
        if workspace.has("model_artifacts"):
            paths = versions.join(workspace.table("model_artifacts"), "run_id").select(
                *VERSION_KEY, "artifact_path"
            )
            load_results = [
                (*key, self._load(workspace.spark, tuple(key), path))
                for *key, path in paths.collect()
            ]
        saved_states = literal_table(
            workspace.spark,
            load_results,
            "model_name string, version bigint, state string",
        )
        self.states = (
            self.files.select(*saved_states.columns)
            .join(saved_states, VERSION_KEY, "anti")
            .unionByName(saved_states)
        )

    def _load(self, spark: SparkSession, key: tuple[str, int], path: str) -> str:
        try:
            self.saved[key] = load_model(spark, path)
        except FileNotFoundError:
            return _MISSING
        except (AnalysisException, KeyError, ValueError):
            return _BROKEN
        return _OK

    def score(self, records: DataFrame) -> DataFrame:
        def score_with_saved_model(condition: Column, model: Model) -> DataFrame:
            return model.transform(records.filter(condition), _PREDICTION_COLUMN).drop(
                *LAB.feature_names
            )

        conditions = [
            (col("model_name") == name) & (col("version") == version)
            for name, version in self.saved
        ]
        remaining_records = records.filter(
            all_of([lit(True), *(~condition for condition in conditions)])
        )
        scored = exported.score(
            remaining_records, self.files, LAB.feature_names, _PREDICTION_COLUMN
        )
        return reduce(
            DataFrame.unionByName,
            map(score_with_saved_model, conditions, self.saved.values()),
            scored,
        )


def _get_production_versions(versions: DataFrame) -> DataFrame:
    """Return each model with the ``version`` and ``run_id`` of its latest production version, if any."""
    latest = versions.groupBy("model_name").agg(
        registry.highest(PRODUCTION).alias("serving")
    )
    return materialize(latest.select("model_name", "serving.version", "serving.run_id"))


def production_scoring_job(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Score each request with the production version of the requested model.

    There is no fallback if that version is missing or fails to load, and one invalid record rejects the whole request.
    Writes are idempotent: each request is written once, either as predictions or with its rejection reason.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    production_versions = _get_production_versions(workspace.table("model_versions"))
    model_store = _ModelStore(workspace, production_versions)
    state = when(isnull("version"), "no_production_version").otherwise(
        coalesce("state", lit(_MISSING))
    )
    models = production_versions.join(model_store.states, VERSION_KEY, "left").select(
        *VERSION_KEY, state.alias("state")
    )

    def is_valid_record(record: Column) -> Column:
        return is_true(
            all_of(
                record[feature.name].between(feature.low, feature.high)
                for feature in LAB.features
            )
        )

    status = (
        when(isnull("state"), "unknown_model")
        .when(col("state") != _OK, col("state"))
        .when(~is_true(size("records") > 0), "empty_list")
        .when(~forall("records", is_valid_record), "bad_features")
        .otherwise(_OK)
    )
    requests = skew_safe_join(
        workspace.table("model_requests").dropDuplicates(["request_id"]),
        models,
        "model_name",
        "left",
    )
    validated = materialize(requests.withColumn("status", status))
    request_columns = ["request_id", *VERSION_KEY, "status"]
    exploded = validated.filter(col("status") == _OK).select(
        *request_columns, posexplode("records")
    )
    predictions = materialize(
        model_store.score(
            exploded.select(
                *request_columns, (col("pos") + 1).alias("position"), "col.*"
            )
        )
    )
    rejected = validated.filter(col("status") != _OK).select(*request_columns)

    outputs = {
        "production_predictions": predictions,
        "rejected_model_requests": rejected,
    }
    for existing in [workspace.table(name) for name in outputs if workspace.has(name)]:
        outputs = {
            name: df.join(existing, "request_id", "anti")
            for name, df in outputs.items()
        }
    workspace.publish(**{name: Append(df) for name, df in outputs.items()})
    responses = predictions.unionByName(
        rejected.withColumn("position", lit(0)), allowMissingColumns=True
    )
    return responses.select(
        "request_id", "position", *request_columns[1:], _PREDICTION_COLUMN
    )


def rollback_job(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Roll back each failing production version to the latest loadable archived version that precedes it.

    A version fails if its error rate on live traffic exceeds 10% or its R2 is negative. A restored version is not
    evaluated until it has served new predictions; until then the report repeats the rollback that restored it.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    versions = workspace.table("model_versions")
    traffic = materialize(_summarize_traffic(workspace.table("prediction_log")))
    count_columns = ["prediction_count", "error_count"]
    live_metrics = (
        _get_production_versions(versions)
        .dropna(subset="version")
        .join(traffic, "run_id", "left")
        .fillna(0, count_columns)
    )
    prior_rollbacks = []
    if workspace.has("rollbacks"):
        current_counts = live_metrics.selectExpr(
            "model_name",
            "version AS serving_version",
            "prediction_count AS served_before",
        )
        prior_rollbacks = [
            materialize(
                workspace.table("rollbacks")
                .join(current_counts, current_counts.columns, "semi")
                .drop("served_before")
            )
        ]
        live_metrics = live_metrics.join(prior_rollbacks[0], "model_name", "anti")
    is_failing = (
        col("error_count") * evaluation.ALERT_ONE_IN > col("prediction_count")
    ) | is_true(col("r2_score") < 0)

    failing = live_metrics.filter(is_failing).select(
        "model_name", col("version").alias("failed")
    )
    candidates = (
        versions.filter(col("stage") == ARCHIVED)
        .join(failing, "model_name")
        .filter("version < failed")
    )
    loadable = _ModelStore(workspace, materialize(candidates)).states.filter(
        col("state") == _OK
    )
    fallbacks = loadable.groupBy("model_name").agg(F.max("version").alias("fallback"))
    outcome = (
        when(~is_failing, "kept")
        .when(isnull("fallback"), "no_fallback")
        .otherwise("rolled_back")
    )
    report = materialize(
        live_metrics.join(fallbacks, "model_name", "left").select(
            *[*VERSION_KEY, "run_id", *count_columns, "r2_score"],
            outcome.alias("outcome"),
            coalesce("fallback", "version").alias("serving_version"),
        )
    )
    rolled_back = report.filter("outcome = 'rolled_back'")
    restored = rolled_back.selectExpr("model_name", "serving_version AS version")
    served_counts = versions.join(traffic, "run_id").selectExpr(
        "model_name", "version AS serving_version", "prediction_count AS served_before"
    )
    rollback_records = rolled_back.join(
        served_counts, ["model_name", "serving_version"], "left"
    ).fillna(0, "served_before")
    workspace.publish(
        model_versions=Replace(
            registry.move(versions, restored, PRODUCTION).select(*COLUMNS)
        ),
        rollbacks=Upsert(rollback_records, ["model_name"]),
        alerts=append_alerts(
            alerts.build_live_failure_alerts(report.filter("outcome <> 'kept'"))
        ),
    )
    return reduce(DataFrame.unionByName, prior_rollbacks, report)


def _summarize_traffic(prediction_log: DataFrame) -> DataFrame:
    by_run = (
        prediction_log.select("prediction_id", "run_id", "status")
        .distinct()
        .groupBy("run_id")
    )
    counts = by_run.agg(
        count("*").alias("prediction_count"),
        count_if(col("status") != _OK).alias("error_count"),
    )
    scores = evaluation.metrics(
        evaluation.labelled_predictions(prediction_log), ["run_id"]
    ).select("run_id", "r2_score")
    return counts.join(scores, "run_id", "left")
