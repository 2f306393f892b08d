"""Intermediate results stored in a shared scratch directory so that they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_SCOPES: ContextVar[tuple[list[DataFrame], ...]] = ContextVar(
    "scratch_scopes", default=()
)

_WRITE_OPTIONS = {
    # No _SUCCESS marker is needed because readers only receive a path after its write completes.
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    # By default Parquet buffers 100 rows before checking the page size, and packed rows can be megabytes each.
    "parquet.page.size.row.check.min": "1",
}


def get_scratch_root(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it gets a temporary folder that goes when Python exits.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that every executor can reach"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="assayer-")
            atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def write_folder(df: DataFrame, path: str) -> None:
    """Write a DataFrame as Parquet to a path that does not exist yet."""
    df.write.options(**_WRITE_OPTIONS).parquet(path)


def materialize(df: DataFrame, target_session: SparkSession | None = None) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage, for results that are reused or nondeterministic.

    Unlike a checkpoint, a Parquet table supports column pruning and gives Spark accurate size statistics for choosing
    broadcast joins. The result is read back in ``target_session``, which defaults to the session of ``df``.
    """
    spark = target_session or df.sparkSession
    path = new_scratch_path(spark, "table")
    write_folder(df, path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _PATHS[materialized_df] = path
    for scope_tables in _SCOPES.get():
        scope_tables.append(materialized_df)
    return materialized_df


def release(*tables: DataFrame) -> None:
    """Delete tables created by ``materialize`` in this run. Call only when they will no longer be read."""
    for table in tables:
        if path := _PATHS.pop(table, None):
            sc = table.sparkSession.sparkContext
            hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
            hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(
                hadoop_path, True
            )


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Release all tables materialized in this scope on exit. Use for repeated steps that persist results elsewhere."""
    scope_tables: list[DataFrame] = []
    token = _SCOPES.set((*_SCOPES.get(), scope_tables))
    try:
        yield
    finally:
        _SCOPES.reset(token)
        release(*scope_tables)


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle."""
    if len(actions) < 2:
        return [action() for action in actions]
    get_scratch_root(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence | Mapping], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which Spark reads without starting Python workers."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(spark_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
