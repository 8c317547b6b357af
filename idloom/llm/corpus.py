"""Shared helpers for reading, deduplicating, joining and sampling corpus tables."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    bit_xor,
    col,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from idloom.llm.batches import unique_column_name

_HASH_BUCKETS = 2**40


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from `data_dir` without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def table_fingerprint(spark: SparkSession, data_dir: str, name: str) -> int:
    """Hash the path, size and modification time of every file in a table, without reading file contents."""
    files_df = spark.read.load(
        f"{data_dir}/{name}.parquet", "binaryFile", recursiveFileLookup=True
    )
    return (
        files_df.agg(bit_xor(xxhash64("path", "length", "modificationTime"))).first()[0]
        or 0
    )


def as_text(name: str) -> Column:
    """Cast a column to string, so that an untyped, all-null column can also be treated as text."""
    return col(name).cast("string")


def deduplicate_by_id(df: DataFrame, id_column: str, content_column: str) -> DataFrame:
    """Keep the first row per ID, ordered by content with nulls last. All rows with a null ID are kept.

    The ID column is checked for duplicates first, so full rows are not shuffled when IDs are unique.
    """
    non_null_df = df.filter(col(id_column).isNotNull())
    if (
        non_null_df.groupBy(col(id_column).alias("id"))
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        return df
    sort_keys = asc_nulls_last(content_column), struct("*").cast("string")
    rank_column = unique_column_name(df, "place")
    ranked_df = non_null_df.withColumn(
        rank_column,
        row_number().over(Window.partitionBy(id_column).orderBy(*sort_keys)),
    )
    return (
        ranked_df.filter(col(rank_column) == 1)
        .drop(rank_column)
        .union(df.filter(col(id_column).isNull()))
    )


def left_join_by_id(df: DataFrame, id_column: str, right_df: DataFrame) -> DataFrame:
    """Left join `right_df` on its `id` column, replacing any columns of `df` with the same names.

    The right side grows with the corpus, so a sort-merge join is used even when it is small enough to broadcast.
    """
    join_key = unique_column_name(df, "owner")
    df = df.drop(*right_df.drop("id").columns)
    right_df = right_df.withColumnRenamed("id", join_key)
    return df.join(
        right_df.hint("merge"), col(id_column).cast("long") == col(join_key), "left"
    ).drop(join_key)


def hash_to_unit_interval(text: Column) -> Column:
    """Hash text to a deterministic, pseudo-random value in [0, 1)."""
    return pmod(xxhash64(text), lit(_HASH_BUCKETS)) / _HASH_BUCKETS


def sample_texts(df: DataFrame, text_column: str, sample_size: int) -> DataFrame:
    """Sample up to roughly `sample_size` distinct values as `text`. The result is independent of partitioning."""
    texts_df = df.select(as_text(text_column).alias("text")).filter("text IS NOT NULL")
    return texts_df.filter(
        hash_to_unit_interval(col("text")) < sample_size / max(df.count(), 1)
    ).distinct()
