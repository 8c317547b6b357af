"""The registry storage interface used by loads, and its Parquet implementation."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import Any, NamedTuple, Protocol

from pyspark.sql import DataFrame, Observation, SparkSession

from idloom.errors import LoadError
from idloom.functions.frames import aggregate, aliased_columns
from idloom.schemas import REGISTRY
from idloom.sources.stored_table import PreCommitHook, StoredTable

# Subfolder of a job's output folder that holds its copy of the registry.
REGISTRY_COPY = "registry_copy"
NEXT_KEY = "coalesce(max(row_key), 0) + 1"
_SPLITS_PER_TASK = 16


def next_key(registry: DataFrame) -> int:
    """Return the maximum `row_key` plus one, or 1 for an empty registry."""
    return aggregate(registry, next_key=NEXT_KEY).first().next_key


def validate_row_keys(registry: DataFrame) -> None:
    """Raise LoadError if any `row_key` is null or duplicated."""
    key_counts = aggregate(registry, ["row_key"], n_rows="count(*)")
    if n_invalid := key_counts.filter("n_rows > 1 OR row_key IS NULL").count():
        raise LoadError(
            f"{n_invalid} row keys are missing or repeated, so this is not a registry"
        )


class LoadHistoryEntry(NamedTuple):
    """A load's run ID and the registry versions before and after it."""

    run_id: str
    before: int
    after: int


class RegistryStore(Protocol):
    """A registry backend whose namespaces can be read individually and replaced atomically."""

    spark: SparkSession

    def read(self, namespace_keys: Iterable[int] | None = None, /) -> DataFrame:
        """Read the given namespaces, or all namespaces by default."""

    def next_key(self) -> int:
        """Return the maximum `row_key` plus one."""

    def replace(
        self,
        rows: DataFrame,
        namespace_keys: Iterable[int],
        /,
        before_commit: Callable[[], None] | None = None,
    ) -> None:
        """Atomically replace the given namespaces with `rows`. Any failure leaves the registry unchanged."""

    def load(
        self,
        links: DataFrame,
        namespace_key: int,
        run_id: str,
        before_commit: Callable[[], None],
    ) -> None:
        """Replace one namespace with `links`, recording the run if the store tracks history."""


class StoredRegistry(StoredTable):
    """A Parquet-backed registry, partitioned by namespace so that a refresh writes only its own links."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root, REGISTRY, partition_by="namespace_key")

    @classmethod
    def create(cls, rows: DataFrame, root: str) -> StoredRegistry:
        """Write `rows` as the registry at `root` without a shuffle.

        Each task writes one file per namespace, so large tables are coalesced to several input splits per task.
        """
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        registry = cls(rows.sparkSession, root)
        registry.overwrite(
            rows.coalesce(
                max(2 * parallelism, rows.rdd.getNumPartitions() // _SPLITS_PER_TASK)
            )
        )
        return registry

    def next_key(self) -> int:
        """Return the maximum `row_key` plus one. Scan only if the maximum is unknown, e.g. after it was deleted."""
        cached_max = self._top_row()
        return cached_max[0] + 1 if cached_max else next_key(self.read())

    def replace(
        self,
        rows: DataFrame,
        partitions: Iterable[object],
        before_commit: PreCommitHook | None = None,
        **metadata: Any,
    ) -> None:
        """Drop the given namespaces and add `rows`, tracking the maximum key in the commit metadata."""
        dropped = set(map(str, partitions))
        previous_max = self._top_row()
        observation = Observation()

        def build_commit_metadata() -> dict[str, Any]:
            hook_metadata = (before_commit and before_commit()) or {}
            written_max = (
                None
                if observation.get["row_key"] is None
                else [observation.get["row_key"], observation.get["namespace_key"]]
            )
            if dropped.issuperset(self.partitions) or (
                written_max and previous_max and written_max >= previous_max
            ):
                current_max = written_max
            else:
                current_max = (
                    previous_max
                    if previous_max and str(previous_max[1]) not in dropped
                    else None
                )
            return hook_metadata | {
                "top_row": {"version": self.version + 1, "keys": current_max}
            }

        observed = rows.observe(
            observation,
            *aliased_columns(
                row_key="max(row_key)", namespace_key="max_by(namespace_key, row_key)"
            ),
        )
        super().replace(observed, dropped, build_commit_metadata, **metadata)

    def load(
        self,
        links: DataFrame,
        namespace_key: int,
        run_id: str,
        before_commit: Callable[[], None],
    ) -> None:
        """Replace one namespace and record its rollback metadata in the same commit."""
        last_load = self.last_load(namespace_key)
        target = [namespace_key]
        is_rerun = (
            last_load
            and last_load.run_id == run_id
            and self.at(last_load.after).folders(target) == self.folders(target)
        )
        history_entry = LoadHistoryEntry(
            run_id, last_load.before if is_rerun else self.version, self.version + 1
        )
        self.replace(
            links,
            target,
            before_commit,
            **{f"load_into_{namespace_key}": history_entry._asdict()},
        )

    def last_load(self, namespace_key: int) -> LoadHistoryEntry | None:
        """Return the latest load into a namespace, or None if it has never been loaded."""
        metadata = self.notes.get(f"load_into_{namespace_key}")
        return metadata and LoadHistoryEntry(**metadata)

    def _top_row(self) -> list[int] | None:
        """Return the maximum `row_key` and its `namespace_key`, if the latest commit recorded them."""
        metadata = self.notes.get("top_row", {})
        return metadata["keys"] if metadata.get("version") == self.version else None
