"""Assigns consecutive row numbers in sort order without shuffling all rows to a single partition."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from idloom.functions.frames import aggregate, with_sql_columns, create_local_df
from idloom.sources.workspace import checkpoint


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[str],
    output_col: str,
    *,
    start: int = 1,
    within: Sequence[str] = (),
    total: str | None = None,
) -> DataFrame:
    """Add `output_col` with consecutive row numbers from `start`, sorted ascending by `order_by`.

    The rows are range-sorted and checkpointed, which keeps each row's position in its partition
    stable across retries. Only per-partition statistics are collected, to compute each
    partition's offset. The result preserves the sort order, so it can be written as is.

    `order_by` must uniquely identify each row. Numbering restarts for each group of the `within`
    columns, which must be non-null and low-cardinality (such as loads or days), though groups may be
    very large. If `total` is given, a column of that name holds the row count of each row's group.
    """
    sorted_df = df.orderBy(*within, *order_by)
    indexed = checkpoint(
        with_sql_columns(
            sorted_df,
            _slice="spark_partition_id()",
            _position="monotonically_increasing_id()",
        )
    )
    partition_stats = aggregate(
        indexed, ["_slice", *within], lowest="min(_position)", size="count(*)"
    ).collect()

    group_counts: Counter[tuple] = Counter()
    offsets = []
    for partition_id, *group_values, min_position, n_rows in sorted(
        partition_stats, key=lambda row: row.lowest
    ):
        group = tuple(group_values)
        offsets.append(
            (partition_id, group, start + group_counts[group] - min_position)
        )
        group_counts[group] += n_rows

    # One row per partition, plus at most one per group, regardless of the input size.
    offsets_df = create_local_df(
        df.sparkSession,
        [
            (partition_id, *group, offset, group_counts[group])
            for partition_id, group, offset in offsets
        ],
        f"{indexed.select('_slice', *within).schema.toDDL()}, _shift bigint, _total bigint",
    )
    output_exprs = [f"_position + _shift AS {output_col}"] + (
        [f"_total AS {total}"] if total else []
    )
    return indexed.join(broadcast(offsets_df), ["_slice", *within]).selectExpr(
        *df.columns, *output_exprs
    )
