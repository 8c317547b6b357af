"""Apply NumPy and Arrow functions to a DataFrame in size-bounded slices of text."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from idloom.llm.arrays import run_offsets

# Limit the text a task processes at once, since intermediate arrays use tens of bytes per input byte.
_SLICE_BYTES = 2**20
# Fixed overhead added to each row's text size, which also caps the number of rows per slice.
_ROW_BYTES = 512

Columns = Sequence[pa.Array | np.ndarray | list]


class WorkerCachedBroadcast:
    """A broadcast value that each Python worker deserialises once, even without this package installed."""

    def __init__(self, spark: SparkSession, value: Any) -> None:
        self._box = spark.sparkContext.broadcast({"packed": cloudpickle.dumps(value)})

    def get(self) -> Any:
        cache = self._box.value
        if "value" not in cache:
            cache["value"] = pickle.loads(cache["packed"])
        return cache["value"]


def with_arrow_columns(
    df: DataFrame, func: Callable[..., Columns], schema: str, *inputs: Column | str
) -> DataFrame:
    """Add the columns in `schema` without a shuffle, replacing existing columns with the same names.

    `func` receives one Arrow array per column in `inputs`. The first must be the text column.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for columns in _iter_slices(batch.flatten()):
                yield _to_record_batch(func(*columns), arrow_schema).to_struct_array()

    # Marked nondeterministic only so that a downstream filter does not make Spark evaluate it twice.
    udf = arrow_udf(process_batches, spark_schema).asNondeterministic()
    columns = [col(column) if isinstance(column, str) else column for column in inputs]
    input_struct = struct(
        *(column.alias(f"input_{i}") for i, column in enumerate(columns))
    )
    temp_column = unique_column_name(df, "annotations")
    annotated = df.withColumn(temp_column, udf(input_struct))
    return annotated.withColumns(
        {name: col(temp_column)[name] for name in spark_schema.names}
    ).drop(temp_column)


def flat_map_batches(
    df: DataFrame, func: Callable[..., Iterable[Columns]], schema: str
) -> DataFrame:
    """Flat-map batches with `func`, passing one Arrow array per column. The text column must be first."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in _iter_slices(batch.columns):
                for output_columns in func(*columns):
                    yield _to_record_batch(output_columns, arrow_schema)

    return df.mapInArrow(process_batches, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Apply `func` to batches of complete groups, sorted by their integer `keys`.

    Unlike `applyInArrow`, this avoids one Python call per group, which is costly with millions of
    small groups. The caller must ensure that group sizes are bounded.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_group(batches, keys):
            yield _to_record_batch(func(batch), arrow_schema)

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(process_batches, schema)
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def _iter_slices(columns: Sequence[pa.Array]) -> Iterator[list[pa.Array]]:
    length_func = (
        pc.list_value_length if pa.types.is_list(columns[0].type) else pc.binary_length
    )
    sizes = (
        length_func(columns[0]).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    for start, end in pairwise(run_offsets(np.cumsum(sizes) // _SLICE_BYTES)):
        yield [column[start:end] for column in columns]


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    pending_group: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending_group, batch])
        group_starts = run_offsets(*(batch[key].to_numpy() for key in keys))[:-1]
        slice_ids = group_starts * batch.nbytes // (len(batch) * _SLICE_BYTES)
        for start, end in pairwise(
            np.union1d(group_starts[run_offsets(slice_ids)[:-1]], group_starts[-1:])
        ):
            yield batch[start:end]
        pending_group = [batch[group_starts[-1] :]]
    yield from pending_group


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, arrow_schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
