"""Table access for jobs: read-only exports, overlaid with the tables that earlier jobs published to the store.

Jobs never overwrite data. They write new Parquet directories, then commit a small versioned manifest listing the
directories of every table. Readers use the latest manifest, so a job's changes become visible atomically, or not at
all if it fails midway. A store supports one writer at a time; a job that hits a commit conflict fails and can be rerun.

The cost of a small write is proportional to its size: upserts accumulate in a merge-on-read patch until it exceeds a
fraction of the table size, and appended directories are compacted once there are too many.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from assayer.functions.numeric import all_of
from assayer.session import configure_session
from assayer.sources.filesystem import Folder
from assayer.sources.schemas import SAMPLES, SCHEMAS
from assayer.sources.scratch import (
    run_concurrently,
    new_scratch_path,
    literal_table,
    write_folder,
)

MOST_FOLDERS = 16
MAX_PATCH_RATIO = 0.25


@dataclass(frozen=True)
class Replace:
    """Replace the contents of the table with ``rows``."""

    rows: DataFrame


@dataclass(frozen=True)
class Append:
    """Append ``rows`` to the table, skipping those whose ``key`` already exists."""

    rows: DataFrame
    key: Sequence[str] = ()


@dataclass(frozen=True)
class Upsert:
    """Insert ``rows`` into the table, replacing existing rows with the same ``key``."""

    rows: DataFrame
    key: Sequence[str]


Change = Replace | Append | Upsert


class Workspace:
    """A consistent snapshot of the tables.

    Without ``data_dir``, all tables start empty. Without ``store_dir``, changes are published to scratch space.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str | None, store_dir: str | None = None
    ) -> None:
        self.spark = configure_session(spark)
        self.data_dir = data_dir
        self.store_dir = store_dir or new_scratch_path(spark, "store")
        self._manifests = Folder(spark, f"{self.store_dir}/manifests")
        self._version = self._newest_version() if store_dir else 0
        self._manifest = {"tables": {}, "marks": {}}
        if self._version:
            self._manifest = json.loads(
                self._manifests.read(_manifest_name(self._version))
            )

    def _newest_version(self) -> int:
        """Find the latest manifest version by binary search. Versions are consecutive, so no listing is needed."""
        limit = 1
        while self._manifests.has(_manifest_name(limit)):
            limit *= 2
        return bisect_left(
            range(1, limit),
            True,
            key=lambda version: not self._manifests.has(_manifest_name(version)),
        )

    def paths(self, name: str) -> list[str]:
        """Return the Parquet files or directories of a table, excluding its patch."""
        entry = self._manifest["tables"].get(name)
        return entry["paths"] if entry else [f"{self.data_dir}/{name}.parquet"]

    def has(self, name: str) -> bool:
        if name in self._manifest["tables"]:
            return True
        return self.data_dir is not None and Folder(self.spark, self.data_dir).has(
            f"{name}.parquet"
        )

    def table_names(self) -> list[str]:
        declared_names = [
            name for name in SCHEMAS if self.data_dir is None or self.has(name)
        ]
        return sorted({*declared_names, *self._manifest["tables"]})

    def table(self, name: str) -> DataFrame:
        reader = self.spark.read
        if entry := self._manifest["tables"].get(name):
            reader = reader.schema(StructType.fromJson(entry["schema"]))
        elif self.data_dir is None:
            return literal_table(self.spark, [], SCHEMAS[name])
        # Infer the samples schema from the files so that a missing column raises an error instead of reading as null.
        elif name in SCHEMAS and name != SAMPLES:
            reader = reader.schema(SCHEMAS[name])
        df = reader.parquet(*self.paths(name))
        if patch := entry and entry.get("patch"):
            return _upsert_rows(df, reader.parquet(patch["path"]), patch["key"])
        return df

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read an exported table as a file stream. The glob braces let the path match a single file or a directory."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(f"{self.data_dir}/{{{name}.parquet}}")

    def mark(self, name: str, default: object = None) -> object:
        """Return a progress marker recorded by an earlier ``publish``."""
        return self._manifest["marks"].get(name, default)

    def new_path(self, subdir: str) -> str:
        """Return a unique path in the store. It is untracked until a published table or manifest references it."""
        return Folder(self.spark, f"{self.store_dir}/{subdir}/{uuid.uuid4().hex}").path

    def publish(
        self, marks: Mapping[str, object] | None = None, **changes: Change
    ) -> None:
        """Atomically commit the changes to the named tables along with the progress markers in ``marks``."""
        entries = run_concurrently(
            self.spark,
            *[partial(self._write, name, change) for name, change in changes.items()],
        )
        manifest = {
            "tables": self._manifest["tables"]
            | dict(zip(changes, entries, strict=True)),
            "marks": self._manifest["marks"] | dict(marks or {}),
        }
        self._manifests.write(_manifest_name(self._version + 1), json.dumps(manifest))
        self._version, self._manifest = self._version + 1, manifest

    def _write(self, name: str, change: Change) -> dict:
        df = change.rows
        base_paths = []
        patch = None
        path = self.new_path(f"tables/{name}")
        if not isinstance(change, Replace) and self.has(name):
            existing_df = self.table(name)
            entry = self._manifest["tables"].get(name, {})
            if set(df.columns) != set(existing_df.columns):
                raise ValueError(
                    f"Table {name} has the columns {existing_df.columns}, not {df.columns}"
                )
            df = df.to(existing_df.schema)
            read_parquet = self.spark.read.schema(existing_df.schema).parquet
            base_paths = entry.get("paths") or [
                Folder(self.spark, self.paths(name)[0]).path
            ]
            patch = entry.get("patch")
            if isinstance(change, Append):
                # Force a sort-merge join: keys compress so well that Spark would broadcast millions on every append.
                df = (
                    _anti_join(df, existing_df.hint("merge"), change.key)
                    if change.key
                    else df
                )
                if len(base_paths) >= MOST_FOLDERS:
                    base_paths, paths_to_compact = self._large_and_small(base_paths)
                    df = df.unionByName(read_parquet(*paths_to_compact)).hint(
                        "rebalance"
                    )
            elif patch and (
                patch["key"] != list(change.key)
                or self._is_outgrown(base_paths, patch["path"])
            ):
                df = _upsert_rows(existing_df, df, change.key)
                base_paths = []
                patch = None
            else:
                write_folder(
                    (
                        _upsert_rows(read_parquet(patch["path"]), df, change.key)
                        if patch
                        else df
                    ),
                    path,
                )
                patch = {"path": path, "key": list(change.key)}
                return {
                    "schema": existing_df.schema.jsonValue(),
                    "paths": base_paths,
                    "patch": patch,
                }
        write_folder(df, path)
        return {
            "schema": df.schema.jsonValue(),
            "paths": [*base_paths, path],
            "patch": patch,
        }

    def _is_outgrown(self, paths: list[str], patch_path: str) -> bool:
        return Folder(self.spark, patch_path).size() > MAX_PATCH_RATIO * sum(
            Folder(self.spark, path).size() for path in paths
        )

    def _large_and_small(self, paths: list[str]) -> tuple[list[str], list[str]]:
        """Split the paths into those to retain and those to compact.

        A directory is retained while larger than all later ones combined, so a row is rewritten only O(log n) times.
        """
        sizes = [Folder(self.spark, path).size() for path in paths]
        split_index = next(
            (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
            len(paths) - 1,
        )
        return paths[:split_index], paths[split_index:]


def _manifest_name(version: int) -> str:
    return f"{version:010d}.json"


def _upsert_rows(
    target_df: DataFrame, updates_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    return _anti_join(target_df, updates_df, key_cols).unionByName(updates_df)


def _anti_join(
    df: DataFrame, other_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    keys_df = other_df.select(*key_cols).toDF(*[f"taken_{col}" for col in key_cols])
    return df.join(
        keys_df,
        all_of(df[col].eqNullSafe(keys_df[f"taken_{col}"]) for col in key_cols),
        "left_anti",
    )
