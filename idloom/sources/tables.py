"""Readers for the input tables, each stored as a `NAME.parquet` file or folder under one data folder."""

from pyspark.sql import DataFrame, SparkSession

from idloom.schemas import TABLES

# Approximate input size of each micro-batch when processing a backlog.
BATCH_BYTES = 64 * 2**30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a batch DataFrame."""
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read an input table as a stream of existing and newly arriving files."""
    reader = spark.readStream.schema(TABLES[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # By default, Spark silently skips files more than a week older than the newest one.
    reader = reader.option("maxFileAge", "36500d")
    # The file stream source rejects a plain path to a single file, but accepts a glob that matches it.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
