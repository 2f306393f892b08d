"""Spark SQL views over the tables and standard reports, for ad hoc queries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from assayer.plans import history
from assayer.sources.workspace import Workspace
from assayer.spec import AS_OF


def create_views(workspace: Workspace, as_of: datetime | str = AS_OF) -> None:
    """Register the current snapshot of each table and the standard reports as temporary views for ``spark.sql``."""
    job_args = workspace.spark, workspace.data_dir, workspace.store_dir
    views = {name: workspace.table(name) for name in workspace.table_names()} | {
        "runs_wide": history.runs_wide(*job_args),
        "latest_production_models": history.production_models(*job_args),
        "model_performance_comparison": history.performance_rank(*job_args),
        "recent_workflow_events": history.recent_events(*job_args, as_of=as_of),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def sql(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    query: str,
    as_of: datetime | str = AS_OF,
) -> DataFrame:
    """Run a Spark SQL query over the tables and standard reports."""
    create_views(Workspace(spark, data_dir, store_dir), as_of)
    return spark.sql(query)
