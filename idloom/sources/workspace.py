"""Materialize intermediate results to the cluster's shared storage, so they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession

from idloom.errors import LoadError
from idloom.functions.frames import aliased_columns
from idloom.sources.files import resolve_hadoop_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Metrics = dict[str, Any]

# Scratch folders owned by the innermost `own_scratch` block.
_owned_scratch_dirs: ContextVar[list[str]] = ContextVar("own_scratch")


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without one."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise LoadError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="idloom-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_dir(spark).rstrip('/')}/{purpose}-{uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows`, preserving partitioning and the row order within each partition."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize `rows` to a scratch table that is deleted when the application or an `own_scratch` block exits.

    Unlike a checkpoint, a Parquet table supports column pruning and gives the optimizer accurate
    size statistics, so a join broadcasts it only if it is actually small. For large text data, use a
    stronger `compression` codec than the session default.
    """
    return _write(rows, f"{_new_scratch_dir(rows.sparkSession)}/rows", {}, compression)[
        0
    ]


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like `materialize`, but also return the row count observed during the write."""
    table, metrics = materialize_with_metrics(rows, n_rows="count(*)")
    return table, metrics["n_rows"]


def materialize_with_metrics(
    rows: DataFrame, /, **measures: str
) -> tuple[DataFrame, Metrics]:
    """Like `materialize`, but also compute each `name="SQL aggregate"` metric during the write."""
    return _write(rows, f"{_new_scratch_dir(rows.sparkSession)}/rows", measures)


def materialize_bucketed(
    rows: DataFrame, key: str, compression: str | None = None
) -> DataFrame:
    """Like `materialize`, but bucket by `key` so that downstream joins and aggregations on it avoid a shuffle.

    Bucketing costs one shuffle, so it pays off with two or more such operations. The bucket count is the
    number of shuffle partitions or input splits, whichever is larger, capped at Spark's bucket limit.
    """
    spark = rows.sparkSession
    table_name = f"scratch_{uuid4().hex}"
    n_buckets = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), rows.rdd.getNumPartitions()
    )
    n_buckets = min(
        n_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    # Qualify the path, because the catalog resolves relative paths against the warehouse directory.
    fs, hadoop_path = resolve_hadoop_path(spark, f"{_new_scratch_dir(spark)}/rows")
    writer = rows.repartition(n_buckets, key).write.bucketBy(n_buckets, key)
    writer.saveAsTable(
        table_name,
        "parquet",
        path=fs.makeQualified(hadoop_path).toString(),
        compression=compression,
    )
    # Bucketing requires a catalog table. The files and the DataFrame remain valid after the table is dropped.
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


class AppendOnlyScratchTable:
    """A scratch table that each loop iteration appends to, without rewriting data or growing the query plan.

    `latest` is the most recently appended batch, and `n_latest` counts its rows where `count_column` is not null.
    """

    def __init__(self, initial_rows: DataFrame, count_column: str = "*") -> None:
        self._folder = _new_scratch_dir(initial_rows.sparkSession)
        self._counted = count_column
        self.add(initial_rows)

    def add(self, rows: DataFrame) -> None:
        self.latest, metrics = _write(
            rows, f"{self._folder}/{uuid4().hex}", {"n": f"count({self._counted})"}
        )
        self.n_latest = metrics["n"]

    def read(self) -> DataFrame:
        """Read all rows appended so far."""
        reader = self.latest.sparkSession.read.schema(self.latest.schema)
        return reader.option("recursiveFileLookup", True).parquet(self._folder)


@contextmanager
def own_scratch(spark: SparkSession) -> Iterator[None]:
    """Track the scratch tables created inside the block and delete them on exit."""
    folders: list[str] = []
    token = _owned_scratch_dirs.set(folders)
    try:
        yield
    finally:
        _owned_scratch_dirs.reset(token)
        for folder in folders:
            fs, hadoop_path = resolve_hadoop_path(spark, folder)
            fs.delete(hadoop_path, True)
            fs.cancelDeleteOnExit(hadoop_path)


def freeing_scratch(compute: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to materialize its result and then delete its intermediate scratch tables."""

    @wraps(compute)
    def wrapper(rows: DataFrame, *args: Any, **kwargs: Any) -> DataFrame:
        result_folder = _new_scratch_dir(rows.sparkSession)
        with own_scratch(rows.sparkSession):
            return _write(compute(rows, *args, **kwargs), f"{result_folder}/rows", {})[
                0
            ]

    return wrapper


@contextmanager
def staged(rows: DataFrame, /, **measures: str) -> Iterator[tuple[DataFrame, Metrics]]:
    """Like `materialize_with_metrics`, but delete the table when the block exits."""
    folder = new_temp_path(rows.sparkSession, "staged")
    fs, hadoop_path = resolve_hadoop_path(rows.sparkSession, folder)
    try:
        yield _write(rows, folder, measures)
    finally:
        fs.delete(hadoop_path, True)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup at the end of each query inside the block.

    Otherwise cleanup waits for garbage collection, so a job with several large steps needs disk
    space for all of their shuffle files at once.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def _new_scratch_dir(spark: SparkSession) -> str:
    folder = new_temp_path(spark, "scratch")
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    _owned_scratch_dirs.get([]).append(folder)
    return folder


def _write(
    rows: DataFrame,
    folder: str,
    measures: dict[str, str],
    compression: str | None = None,
) -> tuple[DataFrame, Metrics]:
    observation = Observation()
    observed = (
        rows.observe(observation, *aliased_columns(**measures)) if measures else rows
    )
    observed.write.parquet(folder, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder), (
        observation.get if measures else {}
    )
