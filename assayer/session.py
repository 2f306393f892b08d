"""Spark sessions with the settings that the jobs rely on."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

# Settings the jobs expect. All of these can be set on a running session.
JOB_SETTINGS = {
    # Keep the last value of a duplicate JSON key instead of rejecting the whole payload.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Split skewed join partitions even if this adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join to avoid sorting when every partition of one side is small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # The JVM does not JIT-compile larger methods, and parsing a dozen columns can easily generate one.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Batches of 10,000 long texts would use too much off-heap memory in both the JVM and the Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # Streaming deduplication retains every ID by default, so keep state on disk and checkpoint only the changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # These three settings reduce planning and compilation overhead for jobs with many small steps.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Let Python workers reuse memory for temporary NumPy arrays instead of calling mmap for each one.
    "spark.executorEnv.MALLOC_MMAP_THRESHOLD_": str(32 << 20),
    "spark.executorEnv.MALLOC_TRIM_THRESHOLD_": str(64 << 20),
}

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Per-session stack of previous shuffle cleanup values to restore.
_OVERRIDDEN_SETTINGS: dict[SparkSession, list[str]] = {}
_SETTINGS_LOCK = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("assayer")
    if master:
        builder = builder.master(master)
    return configure_session(
        builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()
    )


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the job settings to an existing session without overriding explicitly set values."""
    for name, value in JOB_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


@contextmanager
def setting(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Temporarily override a session setting."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


@contextmanager
def transient_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action instead of waiting for garbage collection.

    Threads may enter and exit in any order; the last to exit restores the original setting.
    """
    with _SETTINGS_LOCK:
        _OVERRIDDEN_SETTINGS.setdefault(spark, []).append(
            spark.conf.get(_SHUFFLE_CLEANUP)
        )
        spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        with _SETTINGS_LOCK:
            spark.conf.set(_SHUFFLE_CLEANUP, _OVERRIDDEN_SETTINGS[spark].pop())
            if not _OVERRIDDEN_SETTINGS[spark]:
                del _OVERRIDDEN_SETTINGS[spark]
