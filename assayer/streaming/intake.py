"""Ingest dataset files from a watched directory. Files must be added atomically, for example by a rename."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, substring_index

from assayer.operators import drift, files
from assayer.operators.distributions import value_counts
from assayer.operators.files import DATASET_PATTERN
from assayer.operators.lane_drift import LaneComparison
from assayer.plans.common import (
    DatasetVersion,
    split_baseline_samples,
    build_drift_changes,
)
from assayer.session import setting
from assayer.sources import delimited, folders
from assayer.sources.delimited import DelimitedFiles
from assayer.sources.scratch import materialize, scratch_scope
from assayer.sources.workspace import Append, Change, Workspace
from assayer.spec import BASELINE, LAB
from assayer.streaming.runner import drain

FILES_PER_BATCH = 10_000

FileBatchHandler = Callable[[DelimitedFiles], dict[str, Change]]

_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_LISTING_PARALLELISM = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_IGNORE_DATA_LOCALITY = "spark.sql.sources.ignoreDataLocality"


def watch_inbox(
    workspace: Workspace,
    name: str,
    inbox: str,
    processed: str,
    handler: FileBatchHandler,
    pattern: str = DATASET_PATTERN,
    files_per_batch: int = FILES_PER_BATCH,
    every: float | None = None,
) -> None:
    """Pass each new matching file in ``inbox`` to ``handler`` once, then move it to ``processed``.

    The stream only discovers file names. Tasks read each batch's files and archive them once its results are published.
    A ledger table tracks file names and checksums, so a redelivered file is processed only if it has changed. Spark's
    file source skips empty files and previously seen names, so a batch pass then processes any remaining files.
    If ``every`` is set, the inbox is polled at that interval, in seconds, until the job is stopped.
    """
    spark = workspace.spark
    ledger_table = f"{name}_files"
    parallelism = workspace.spark.sparkContext.defaultParallelism

    def process_batch(listing_df: DataFrame, _: int = 0) -> dict[str, Change]:
        arrivals = delimited.from_listing(listing_df.distinct(), inbox)
        if workspace.has(ledger_table):
            arrivals = delimited.unseen(arrivals, workspace.table(ledger_table))
        return handler(arrivals) | {
            ledger_table: Append(arrivals.files.select("file_name", "md5"))
        }

    def archive_files(listing_df: DataFrame) -> None:
        folders.archive(listing_df, inbox, processed)

    reader = (
        spark.readStream.format("binaryFile")
        .schema(_LISTING_SCHEMA)
        .option("ignoreMissingFiles", True)
    )
    source_df = reader.load(
        inbox,
        pathGlobFilter=pattern,
        maxFilesPerTrigger=files_per_batch,
        maxFileAge="36500d",
    )
    files_df = source_df.select(
        substring_index("path", "/", -1).alias("file_name"),
        col("length").alias("size_bytes"),
    )
    while True:
        # Avoid launching one task per file just to look up its size, and skip fetching block locations.
        with setting(spark, _LISTING_PARALLELISM, parallelism), setting(
            spark, _IGNORE_DATA_LOCALITY, "true"
        ):
            drain(workspace, name, files_df, process_batch, afterwards=archive_files)
        with scratch_scope():
            if not (
                remaining_df := materialize(folders.listing(spark, inbox, pattern))
            ).isEmpty():
                workspace.publish(**process_batch(remaining_df))
                archive_files(remaining_df)
        if every is None:
            return
        time.sleep(every)


def store_rows(arrivals: DelimitedFiles) -> dict[str, Change]:
    return {"ingested_samples": Append(files.typed_rows(arrivals.rows, LAB))}


def make_validation_handler(
    workspace: Workspace, baseline: DatasetVersion
) -> FileBatchHandler:
    """Build a handler that validates files and tests for drift, including on the numeric columns of invalid files."""
    baseline_counts_df = materialize(
        value_counts(split_baseline_samples(workspace, baseline)[0], [], LAB.measures)
    )

    def validate_files(arrivals: DelimitedFiles) -> dict[str, Change]:
        tests_df = LaneComparison(
            baseline_counts_df, files.numeric_column_counts(arrivals.rows, LAB)
        ).tests()
        drift_df = materialize(
            drift.assess_drift(tests_df, arrivals.files.select("file_name"))
        )
        return {
            "file_reports": Append(files.quality_report(arrivals, LAB)),
            "file_verdicts": Append(drift.summarize_drift(drift_df, ["file_name"])),
            **build_drift_changes(drift_df, concat(lit("file "), "file_name")),
        }

    return validate_files


def ingest_folder(
    spark: SparkSession,
    data_dir: str | None,
    store_dir: str | None = None,
    *,
    inbox: str,
    processed: str,
    pattern: str = DATASET_PATTERN,
    files_per_batch: int = FILES_PER_BATCH,
    every: float | None = None,
) -> DataFrame:
    """Append the rows of each new dataset file to a table and archive the file. Return a per-file summary."""
    workspace = Workspace(spark, data_dir, store_dir)
    watch_inbox(
        workspace,
        "ingested",
        inbox,
        processed,
        store_rows,
        pattern,
        files_per_batch,
        every,
    )
    return files.ingest_summary(workspace.table("ingested_samples"), LAB)


def intake_folder(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    inbox: str,
    processed: str,
    baseline: DatasetVersion = BASELINE,
    pattern: str = DATASET_PATTERN,
    files_per_batch: int = FILES_PER_BATCH,
    every: float | None = None,
) -> DataFrame:
    """Validate each new dataset file, test it for drift, request retraining if it has drifted, and archive it."""
    workspace = Workspace(spark, data_dir, store_dir)
    handler = make_validation_handler(workspace, baseline)
    watch_inbox(
        workspace, "checked", inbox, processed, handler, pattern, files_per_batch, every
    )
    reports_df = workspace.table("file_reports").select(
        "file_name", "row_count", "is_valid"
    )
    return reports_df.join(workspace.table("file_verdicts"), "file_name")
