"""File ingestion jobs: validate dataset files, load them and merge them with the stored samples."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, size

from assayer.functions.numeric import finite_or_null
from assayer.functions.temporal import timestamp_ntz_literal
from assayer.operators import files, quality
from assayer.operators.ordering import with_sequential_ids
from assayer.plans.common import append_with_ids, align_to_schema
from assayer.sources import delimited
from assayer.sources.scratch import materialize
from assayer.sources.workspace import Append, Replace, Workspace
from assayer.spec import AS_OF, LAB, FeatureSpec


def _load_incoming_files(
    spark: SparkSession, data_dir: str, store_dir: str | None
) -> delimited.DelimitedFiles:
    return delimited.from_table(
        Workspace(spark, data_dir, store_dir).table("incoming_files")
    )


def file_schema_check(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Validate the header of every incoming file against the expected columns."""
    schema_checks = files.with_schema_check(
        _load_incoming_files(spark, data_dir, store_dir).files, LAB
    )
    return schema_checks.select(
        "file_name", "missing_columns", "extra_columns", "schema_match", "loadable"
    )


def file_quality_report(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Report the size, missing values, duplicate rows and schema match of every incoming file."""
    return files.quality_report(_load_incoming_files(spark, data_dir, store_dir), LAB)


def file_fingerprints(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute the registration metadata for every incoming file: hash, size, row count and column count."""
    file_metadata = _load_incoming_files(spark, data_dir, store_dir).files.withColumn(
        "column_count", size("names")
    )
    return file_metadata.select(
        "file_name",
        col("md5").alias("dataset_hash"),
        "size_bytes",
        "row_count",
        "column_count",
    )


def load_folder(
    spark: SparkSession,
    data_dir: str | None,
    store_dir: str | None = None,
    *,
    folder: str,
    pattern: str = "*",
    spec: FeatureSpec = LAB,
) -> DataFrame:
    """Load a folder of delimited files into one typed table, and record files that are empty or missing columns."""
    workspace = Workspace(spark, data_dir, store_dir)
    source = delimited.from_folder(spark, folder, pattern)
    workspace.publish(
        loaded_samples=Replace(files.loadable_rows(source.rows, spec)),
        refused_files=Replace(files.refused_files(source.files, spec)),
    )
    return workspace.table("loaded_samples")


def import_files(
    spark: SparkSession,
    data_dir: str | None,
    store_dir: str | None = None,
    *,
    folder: str | None = None,
    dataset_name: str = "incoming",
    as_of: datetime | str = AS_OF,
) -> DataFrame:
    """Register every loadable file as a dataset version named after the file, and append its rows to the samples.

    Reads from ``folder`` if given, otherwise from the ``incoming_files`` table. Already registered files are skipped
    unless their content has changed, in which case they are registered as new versions. Returns the new versions.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    source = (
        delimited.from_folder(spark, folder)
        if folder
        else _load_incoming_files(spark, data_dir, store_dir)
    )
    dataset_versions = workspace.table("dataset_versions")
    registered_files = dataset_versions.filter(
        col("dataset_name") == dataset_name
    ).select("dataset_version", "dataset_hash")
    source = delimited.unseen(source, registered_files.toDF("file_name", "md5"))
    loadable_files = files.with_schema_check(source.files, LAB).filter("loadable")
    file_metadata = loadable_files.withColumnsRenamed(
        {"size_bytes": "dataset_size_bytes", "md5": "dataset_hash"}
    ).withColumns(
        {
            "dataset_name": lit(dataset_name),
            "dataset_version": col("file_name"),
            "dataset_path": concat_ws("/", lit(folder), "file_name"),
            "column_count": size("names"),
            "created_at": timestamp_ntz_literal(as_of),
        }
    )
    existing_ids = dataset_versions.select("dataset_id").union(
        workspace.table("lab_samples").select("dataset_id")
    )
    new_versions = with_sequential_ids(
        file_metadata, ["file_name"], existing_ids, "dataset_id"
    )
    samples = files.loadable_rows(source.rows, LAB).join(
        new_versions.select("file_name", "dataset_id"), "file_name"
    )
    loaded_samples = samples.withColumn("loaded_at", timestamp_ntz_literal(as_of))
    workspace.publish(
        dataset_versions=Append(align_to_schema(dataset_versions, new_versions)),
        lab_samples=append_with_ids(
            workspace,
            "lab_samples",
            materialize(loaded_samples),
            ["dataset_id", "row_no"],
        ),
    )
    return align_to_schema(dataset_versions, new_versions)


def merge_folder(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    folder: str,
    pattern: str = files.DATASET_PATTERN,
    as_of: datetime | str = AS_OF,
) -> DataFrame:
    """Merge the stored samples with a folder's dataset files, and request retraining if quality checks pass."""
    workspace = Workspace(spark, data_dir, store_dir)
    source = delimited.from_folder(spark, folder, pattern)
    stored = workspace.table("lab_samples").select(
        lit("stored").alias("source"),
        *[
            finite_or_null(col(name).cast("double")).alias(name)
            for name in LAB.measures
        ],
    )
    incoming = files.typed_rows(source.rows.filter(files.has_all_measures(LAB)), LAB)
    merged = materialize(
        stored.unionByName(
            incoming.select(lit("incoming").alias("source"), *LAB.measures)
        )
    )
    summary = materialize(quality.merge_summary(merged, LAB, ["stored", "incoming"]))
    retraining_request = summary.filter(
        (col("source") == "merged") & col("ready_for_training")
    ).select(lit(f"merge of {as_of}").alias("source"), lit("new data").alias("reason"))
    workspace.publish(
        merged_samples=Replace(merged),
        unmerged_files=Replace(files.refused_files(source.files, LAB)),
        retraining_requests=Append(retraining_request, ["source"]),
    )
    return summary
