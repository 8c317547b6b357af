"""Helpers for DataFrame operations shared by most operators."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType


def aliased_columns(**expressions: str) -> list[Column]:
    """Build aliased columns from `name="SQL expression"` pairs."""
    return [expr(f"{sql} AS {name}") for name, sql in expressions.items()]


def aggregate(
    rows: DataFrame, by: Sequence[str] = (), /, **aggregations: str
) -> DataFrame:
    """Group by the named columns and compute each `name="SQL aggregate"`."""
    return rows.groupBy(*by).agg(*aliased_columns(**aggregations))


def with_sql_columns(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace a column for each `name="SQL expression"`. All are evaluated against the input columns."""
    return rows.withColumns({name: expr(sql) for name, sql in expressions.items()})


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which has size statistics and needs no Python worker."""
    schema = StructType.fromDDL(ddl)
    rows = list(rows)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(columns), schema)
