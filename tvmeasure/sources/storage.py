"""Versioned output tables with atomic commits.

Each write goes to a new ``version=<n>`` directory and ends with a commit file listing the
directories in that snapshot. An interrupted job therefore leaves the previous version current.
No files are overwritten or deleted, so earlier reads stay valid. Each table supports only one
writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from posixpath import basename, dirname
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tvmeasure.sources import files
from tvmeasure.sources.scratch import new_scratch_path, stage

_COMMIT_FILE = "_COMMIT.json"

CommitMetadata = Mapping[str, Any]
CombineFn = Callable[[DataFrame], DataFrame]


def _parse_version_number(version_dir: str) -> int:
    return int(version_dir.rpartition("=")[2])


class Table:
    """A versioned table that supports overwrite, append and dynamic partition overwrite."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        **options: str | bool,
    ) -> None:
        self.spark = spark
        self.path = path
        self._options = {"format": file_format, **options}

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._last_commit())

    def folders(self) -> list[str]:
        """Return all data directories referenced by the current snapshot."""
        return [f"{self.path}/{part}" for part in self._last_commit().get("parts", [])]

    def superseded(self) -> list[str]:
        """Return the older, unreferenced version directories that a lifecycle rule can expire."""
        referenced_versions = {
            part.partition("/")[0] for part in self._last_commit().get("parts", [])
        }
        current_dir = self._last_version() or ""
        version_dirs = files.glob(self.spark, f"{self.path}/version=*")
        return [
            path
            for path in version_dirs
            if path < current_dir and basename(path) not in referenced_versions
        ]

    def notes(self) -> CommitMetadata:
        """Return the latest commit's progress metadata, which is empty before the first write."""
        return self._last_commit().get("notes", {})

    def read(self, with_version: bool = False) -> DataFrame:
        """Read the current snapshot, optionally including the ``version`` that wrote each row."""
        commit = self._last_commit()
        if not commit:
            raise FileNotFoundError(f"no committed table in {self.path}")
        schema = StructType.fromJson(commit["schema"])
        if with_version:
            schema.add("version", "integer")
        return self._load(commit["parts"], schema)

    def write(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        notes: CommitMetadata | None = None,
    ) -> None:
        """Overwrite the table, recording ``notes`` in the same commit."""
        version = self._save(df, partition_by)
        self._commit(version, [version], df.schema, notes)

    def append(
        self, df: DataFrame, notes: CommitMetadata | None = None, replacing: int = 0
    ) -> None:
        """Append rows, dropping the last ``replacing`` directories from the snapshot."""
        version = self._save(df, ())
        parts = self._last_commit().get("parts", [])
        self._commit(
            version, [*parts[: len(parts) - replacing], version], df.schema, notes
        )

    def replace_partitions(
        self,
        df: DataFrame,
        partition_by: Sequence[str],
        by: str,
        notes: CommitMetadata | None = None,
    ) -> DataFrame:
        """Overwrite the partitions whose value of the partition column ``by`` appears in ``df``.

        Returns the new rows, read back from storage.
        """
        version = self._save(df, partition_by)
        depth = partition_by.index(by) + 1
        pattern = "/".join(
            [self.path, version, *(f"{name}=*" for name in partition_by[:depth])]
        )
        new_parts = [
            "/".join(path.split("/")[-depth - 1 :])
            for path in files.glob(self.spark, pattern)
        ]
        replaced_partitions = set(map(basename, new_parts))
        retained_parts = [
            p
            for p in self._last_commit().get("parts", [])
            if basename(p) not in replaced_partitions
        ]
        self._commit(version, retained_parts + new_parts, df.schema, notes)
        return self._load(new_parts, df.schema)

    def _save(self, df: DataFrame, partition_by: Sequence[str]) -> str:
        latest_dirs = files.glob(self.spark, f"{self.path}/version=*", last=1)
        version_number = _parse_version_number(latest_dirs[0]) + 1 if latest_dirs else 1
        version = f"version={version_number:08d}"
        df.write.save(
            f"{self.path}/{version}", partitionBy=list(partition_by), **self._options
        )
        return version

    def _commit(
        self,
        version: str,
        parts: list[str],
        schema: StructType,
        notes: CommitMetadata | None,
    ) -> None:
        commit = {
            "parts": parts,
            "schema": schema.jsonValue(),
            "notes": dict(notes or {}),
        }
        files.create_text(
            self.spark, f"{self.path}/{version}/{_COMMIT_FILE}", json.dumps(commit)
        )

    def _last_version(self) -> str | None:
        # Check the latest directory first; scanning all versions is only needed after a failed write.
        latest_dirs = files.glob(self.spark, f"{self.path}/version=*", last=1)
        for dir_pattern in [*latest_dirs, f"{self.path}/version=*"]:
            if commit_files := files.glob(
                self.spark, f"{dir_pattern}/{_COMMIT_FILE}", last=1
            ):
                return dirname(commit_files[0])
        return None

    def _last_commit(self) -> dict[str, Any]:
        version_dir = self._last_version()
        return (
            json.loads(files.read_text(self.spark, f"{version_dir}/{_COMMIT_FILE}"))
            if version_dir
            else {}
        )

    def _load(self, parts: list[str], schema: StructType) -> DataFrame:
        data_dirs = [f"{self.path}/{part}" for part in parts]
        df = files.read_partitions(
            self.spark, self.path, data_dirs, schema, **self._options
        )
        return df.select(*[f"`{name.replace('`', '``')}`" for name in schema.names])


class MergedTable:
    """A merge-on-read table with one row per key, which appends updates without reading its data.

    ``combine`` is applied at read time and must reduce the rows of any consecutive updates, each
    tagged with its ``version``, to one row per key. Once ``compact_after`` updates have
    accumulated, the next update compacts the most recent ones into a single version. Older
    versions much larger than the newer ones combined are skipped, which keeps write amplification
    low as the history grows.
    """

    def __init__(
        self, table: Table, combine: CombineFn, compact_after: int = 16
    ) -> None:
        self._table = table
        self._combine = combine
        self._compact_after = compact_after

    def notes(self) -> CommitMetadata:
        """Return the latest commit's progress metadata, which is empty before the first update."""
        return self._table.notes()

    def exists(self) -> bool:
        """Return whether any update has been committed."""
        return self._table.exists()

    def read(
        self, matching: DataFrame | None = None, where: Column | None = None
    ) -> DataFrame:
        """Read the merged rows, optionally restricted to the keys in ``matching``.

        ``where`` filters the stored rows in the scan, before they are combined.
        """
        df = self._table.read(with_version=True)
        if where is not None:
            df = df.filter(where)
        if matching is not None:
            df = df.join(matching, matching.columns, "left_semi")
        return self._combine(df)

    def upsert(self, df: DataFrame, notes: CommitMetadata | None = None) -> None:
        """Upsert rows by key, recording ``notes`` in the same commit."""
        dirs_to_compact = self._due_for_compaction()
        if dirs_to_compact:
            min_version = _parse_version_number(dirs_to_compact[0])
            max_version = _parse_version_number(dirs_to_compact[-1])
            existing_df = self._table.read(with_version=True).filter(
                F.col("version") >= min_version
            )
            df = self._combine(
                df.withColumn("version", F.lit(max_version + 1)).unionByName(
                    existing_df
                )
            )
        self._table.append(df, notes, replacing=len(dirs_to_compact))

    def _due_for_compaction(self) -> list[str]:
        version_dirs = self._table.folders()
        if len(version_dirs) < self._compact_after:
            return []
        sizes = [
            files.size(self._table.spark, version_dir) for version_dir in version_dirs
        ]
        candidate_indices = (
            i for i, size in enumerate(sizes) if size <= 2 * sum(sizes[i + 1 :])
        )
        return version_dirs[next(candidate_indices, -1) :]


class KeyedTable(MergedTable):
    """A :class:`MergedTable` that keeps the latest row for each key."""

    def __init__(
        self, table: Table, keys: Sequence[str], compact_after: int = 16
    ) -> None:
        super().__init__(table, self._newest, compact_after)
        self._keys = list(keys)

    def merge(
        self, df: DataFrame, combine: CombineFn, notes: CommitMetadata | None = None
    ) -> None:
        """Reduce each key's existing and new rows to one with ``combine``, then :meth:`upsert`."""
        if self.exists():
            df = stage(df)
            df = combine(df.unionByName(self.read(matching=df.select(*self._keys))))
        self.upsert(df, notes)

    def _newest(self, df: DataFrame) -> DataFrame:
        columns = [name for name in df.columns if name != "version"]
        value_struct = F.struct(*[name for name in columns if name not in self._keys])
        latest_df = df.groupBy(*self._keys).agg(
            F.max_by(value_struct, "version").alias("newest")
        )
        return latest_df.select(*self._keys, "newest.*").select(*columns)


class Output:
    """The output directory for a job's tables. Defaults to a new path in the scratch directory."""

    def __init__(self, spark: SparkSession, output_dir: str | None = None) -> None:
        self.spark = spark
        self.folder = output_dir or new_scratch_path(spark, "output")

    def path(self, name: str) -> str:
        """Return the path of ``name`` within the output directory."""
        return f"{self.folder}/{name}"

    def table(self, name: str) -> Table:
        """Return the named table."""
        return Table(self.spark, self.path(name))

    def keyed_table(self, name: str, keys: Sequence[str]) -> KeyedTable:
        """Return the named table, configured to upsert on ``keys``."""
        return KeyedTable(self.table(name), keys)

    def merged_table(self, name: str, combine: CombineFn) -> MergedTable:
        """Return the named table, using ``combine`` to reduce its updates to one row per key."""
        return MergedTable(self.table(name), combine)

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the named table with ``df`` and read it back."""
        table = self.table(name)
        table.write(df)
        return table.read()
