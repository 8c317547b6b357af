"""Versioned output tables with atomic commits.

An in-place overwrite deletes before it writes, so a failure in between loses the existing
rows. Instead, Spark writes each change to a new folder, and a small numbered commit file then
lists the folders that make up the table::

    registry/000001-9f2c/part=10/...
    registry/000001-9f2c/part=20/...     replaced by commit 2
    registry/000002-41d7/part=20/...
    registry/commits/000002.json

Files are never deleted, so concurrent readers and earlier versions are unaffected.
"""

from __future__ import annotations

import copy
import json
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, field
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from idloom.errors import ConcurrentWriteError, LoadError
from idloom.functions.frames import create_local_df
from idloom.sources import files
from idloom.sources.merging import MergeRule

_PARTITION_COLUMN = "part"
_DEFAULT_PARTITION = "all"

PartitionFolders = dict[str, list[str]]
# Runs between the data write and the commit. It can return extra commit metadata, or raise to abort the commit.
PreCommitHook = Callable[[], dict[str, Any] | None]


@dataclass(frozen=True)
class _Commit:
    version: int = 0
    folders: PartitionFolders = field(default_factory=dict)
    added: PartitionFolders = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)
    partition_by: str | None = None
    rule: dict[str, Any] | None = None


class StoredTable:
    """A versioned Parquet or text table under `root`, optionally partitioned by one key or date column.

    An instance is pinned to the version it last read or wrote, and its next commit fails if another
    writer has committed since. A commit can include metadata (`notes`), which later versions inherit.

    With a `rule`, appends are upserts and each write must have one row per key. The write cost depends
    only on the new rows, because they are merged with earlier commits at read time (merge-on-read).
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        partition_by: str | None = None,
        file_format: str = "parquet",
        rule: MergeRule | None = None,
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self._partition_by = partition_by
        self._file_format = file_format
        self._commit = self._latest_commit()
        self._rule = MergeRule(**self._commit.rule) if self._commit.rule else rule
        if partition_by and (
            _DEFAULT_PARTITION in self.partitions
            or self._commit.partition_by not in (None, partition_by)
        ):
            raise LoadError(f"{self.root} is not partitioned by {partition_by}")

    @property
    def version(self) -> int:
        """The number of commits so far, or 0 if the table has never been written."""
        return self._commit.version

    @property
    def notes(self) -> dict[str, Any]:
        """The commit metadata accumulated up to this version."""
        return self._commit.notes

    @property
    def partitions(self) -> list[str]:
        """The values of the non-empty partitions, as sorted strings."""
        return sorted(self._commit.folders)

    @property
    def added_partitions(self) -> list[str]:
        """The values of the partitions written by the latest commit."""
        return sorted(self._commit.added)

    def refresh(self) -> None:
        """Update this instance to the latest committed version."""
        self._commit = self._latest_commit()

    def at(self, version: int) -> StoredTable:
        """Return a snapshot of the table as of `version`."""
        snapshot = copy.copy(self)
        snapshot._commit = self._read_commit(version)
        return snapshot

    def folders(self, partitions: Iterable[object] | None = None) -> list[str]:
        """Return the data folder paths for the given partitions, or for all partitions by default."""
        selected_partitions = (
            self.partitions
            if partitions is None
            else sorted({str(value) for value in partitions})
        )
        return [
            f"{self.root}/{folder}"
            for value in selected_partitions
            for folder in self._commit.folders.get(value, [])
        ]

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the given partitions, or all by default. Other partitions are pruned before file listing."""
        rows = self._merged(self.partitions if partitions is None else list(partitions))
        return self._rule.shown(rows) if self._rule else rows

    def read_added(self) -> DataFrame:
        """Read the rows written by the latest commit."""
        return self._scan(
            [
                f"{self.root}/{folder}"
                for added in self._commit.added.values()
                for folder in added
            ]
        )

    def append(self, rows: DataFrame, **metadata: Any) -> None:
        """Append `rows` to the table."""
        self.replace(rows, [], **metadata)

    def overwrite(self, rows: DataFrame, **metadata: Any) -> None:
        """Overwrite the entire table with `rows`."""
        self.replace(rows, self.partitions, **metadata)

    def replace(
        self,
        rows: DataFrame,
        partitions: Iterable[object],
        before_commit: PreCommitHook | None = None,
        **metadata: Any,
    ) -> None:
        """Drop the given partitions and add `rows` in a single commit."""
        added = self._write(rows)
        if before_commit:
            metadata |= before_commit() or {}
        self._publish(partitions, added, metadata)

    def compact(self, partitions: list[str]) -> None:
        """Compact each of the given partitions into a single folder without changing query results."""
        self.replace(self._merged(partitions), partitions)

    def drop(self, partitions: Iterable[object]) -> None:
        """Drop the given partitions without reading or rewriting any rows."""
        self._publish(partitions, {}, {})

    def restore(self, version: int, partitions: Iterable[object] | None = None) -> None:
        """Restore the given partitions, or all by default, to an earlier version in a new commit."""
        snapshot_folders = self._read_commit(version).folders
        selected_partitions = (
            {*self.partitions, *snapshot_folders}
            if partitions is None
            else set(map(str, partitions))
        )
        self._publish(
            selected_partitions,
            {
                value: folders
                for value, folders in snapshot_folders.items()
                if value in selected_partitions
            },
            {},
        )

    def _merged(self, partitions: list) -> DataFrame:
        folders = self.folders(partitions)
        if not self._rule:
            return self._scan(folders)
        # Folders sort oldest first. If the merge key includes the partition column, the partitions' oldest folders have disjoint keys.
        oldest_folders = sorted(
            {folder for value in partitions for folder in self.folders([value])[:1]}
        )
        base_folders = (
            oldest_folders
            if self._commit.partition_by in self._rule.key
            else oldest_folders[:1]
        )
        base_rows = self._scan(base_folders)
        delta_folders = sorted(set(folders) - set(base_folders))
        return (
            self._rule.upsert(base_rows, self._scan(delta_folders))
            if delta_folders
            else base_rows
        )

    def _scan(self, folders: list[str]) -> DataFrame:
        if not folders:
            return create_local_df(self.spark, [], self.schema.toDDL())
        reader = self.spark.read.format(self._file_format).schema(self.schema)
        return reader.option("recursiveFileLookup", True).load(folders)

    def _write(self, rows: DataFrame) -> PartitionFolders:
        folder = f"{self.version + 1:06d}-{uuid4().hex[:12]}"
        path = f"{self.root}/{folder}"
        # Text output relies on each task writing a single file per partition.
        options = {"maxRecordsPerFile": 0} if self._file_format == "text" else {}
        columns = [f"`{name.replace('`', '``')}`" for name in self.schema.names]
        if self._partition_by is None:
            rows.selectExpr(*columns).write.save(path, self._file_format, **options)
            return {_DEFAULT_PARTITION: [folder]}
        rows_with_partition = rows.selectExpr(
            *columns, f"{self._partition_by} AS {_PARTITION_COLUMN}"
        )
        rows_with_partition.write.save(
            path, self._file_format, partitionBy=_PARTITION_COLUMN, **options
        )
        return {
            name.removeprefix(f"{_PARTITION_COLUMN}="): [f"{folder}/{name}"]
            for name in files.list_names(self.spark, path)
        }

    def _publish(
        self,
        dropped: Iterable[object],
        added: PartitionFolders,
        metadata: dict[str, Any],
    ) -> None:
        dropped_partitions = {str(value) for value in dropped}
        folders = {
            value: paths
            for value, paths in self._commit.folders.items()
            if value not in dropped_partitions
        }
        folders.update(
            {
                value: folders.get(value, []) + new_paths
                for value, new_paths in added.items()
            }
        )
        rule = self._rule and asdict(self._rule)
        commit = _Commit(
            self.version + 1,
            folders,
            added,
            self.notes | metadata,
            self._partition_by,
            rule,
        )
        try:
            files.create_text_atomically(
                self.spark,
                self._commit_path(commit.version),
                json.dumps(asdict(commit), indent=1),
            )
        except FileExistsError as exc:
            raise ConcurrentWriteError(
                f"{self.root} was changed by another job"
            ) from exc
        self._commit = commit

    def _latest_commit(self) -> _Commit:
        names = files.list_names(self.spark, f"{self.root}/commits")
        return self._read_commit(
            max((int(name.removesuffix(".json")) for name in names), default=0)
        )

    def _read_commit(self, version: int) -> _Commit:
        if version == 0:
            return _Commit()
        text = files.read_text(self.spark, self._commit_path(version))
        if text is None:
            raise LoadError(f"{self.root} has no version {version}")
        return _Commit(**json.loads(text))

    def _commit_path(self, version: int) -> str:
        return f"{self.root}/commits/{version:06d}.json"


def publish(rows: DataFrame, root: str) -> DataFrame:
    """Create or overwrite the Parquet table at `root` with `rows`, and read it back."""
    table = StoredTable(rows.sparkSession, root, rows.schema)
    table.overwrite(rows)
    return table.read()


def read_published(spark: SparkSession, root: str) -> DataFrame:
    """Read the latest version of a stored Parquet table, inferring the schema from its files."""
    folders = StoredTable(spark, root, StructType()).folders()
    if not folders:
        raise LoadError(f"Nothing is stored at {root}")
    return StoredTable(
        spark,
        root,
        spark.read.option("recursiveFileLookup", True).parquet(folders[0]).schema,
    ).read()
