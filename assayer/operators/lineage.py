"""Lineage between runs, datasets and their dependent rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, count, isnull, lit, sort_array, when

from assayer.functions.numeric import or_default
from assayer.operators.skew import skew_safe_join
from assayer.sources.scratch import materialize


def dataset_usage(links: DataFrame, runs: DataFrame, datasets: DataFrame) -> DataFrame:
    """Return one row per linked run and dataset, with counts of links, datasets per run and runs per dataset.

    Links to unknown runs or datasets are dropped.
    """
    pairs = materialize(
        links.groupBy("run_id", "dataset_id")
        .agg(
            sort_array(collect_set("usage_type")).alias("usage_types"),
            count("*").alias("link_count"),
        )
        .join(runs.select("run_id", "model_name", "training_status"), "run_id")
        .join(
            datasets.select("dataset_id", "dataset_name", "dataset_version"),
            "dataset_id",
        )
    )
    per_run = pairs.groupBy("run_id").agg(count("*").alias("datasets_of_run"))
    per_dataset = pairs.groupBy("dataset_id").agg(count("*").alias("runs_of_dataset"))
    return skew_safe_join(
        skew_safe_join(pairs, per_run, "run_id"), per_dataset, "dataset_id"
    ).select(
        *[
            "run_id",
            "dataset_id",
            "model_name",
            "training_status",
            "dataset_name",
            "dataset_version",
        ],
        *["usage_types", "link_count", "datasets_of_run", "runs_of_dataset"],
    )


def find_orphans(
    children: DataFrame, foreign_key: str, parents: DataFrame
) -> DataFrame:
    """Return ``child_id`` and the foreign key of each child with no matching parent. Null keys are ignored."""
    references = children.select(
        col(children.columns[0]).alias("child_id"), foreign_key
    ).dropna(subset=foreign_key)
    return references.join(parents.select(foreign_key), foreign_key, "anti").distinct()


def build_purge_plan(
    requests: DataFrame,
    runs: DataFrame,
    blocking_tables: Sequence[DataFrame],
    cascade_tables: Mapping[str, DataFrame],
) -> DataFrame:
    """Return the ``outcome`` of each run deletion request and the number of rows to delete per cascade table.

    A request is refused if any of ``blocking_tables`` references the run.
    """
    referenced_runs = reduce(
        DataFrame.union, [table.select("run_id") for table in blocking_tables]
    )
    outcome = (
        when(isnull("known"), "unknown")
        .when(col("cited"), "refused")
        .otherwise("purged")
    )
    plan = (
        requests.select("run_id")
        .dropna()
        .distinct()
        .join(runs.select("run_id", lit(True).alias("known")), "run_id", "left")
        .join(
            referenced_runs.distinct().withColumn("cited", lit(True)), "run_id", "left"
        )
        .select("run_id", outcome.alias("outcome"))
    )
    for name, table in cascade_tables.items():
        counts = table.groupBy("run_id").agg(count("*").alias(name))
        delete_count = when(col("outcome") == "purged", or_default(name, 0)).otherwise(
            0
        )
        plan = plan.join(counts, "run_id", "left").withColumn(name, delete_count)
    return plan


def drop_purged_runs(df: DataFrame, plan: DataFrame) -> DataFrame:
    return df.join(plan.filter(col("outcome") == "purged"), "run_id", "anti").select(
        *df.columns
    )
