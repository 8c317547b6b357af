"""Ingests raw files into the tables that the jobs read."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from idloom.errors import LoadError
from idloom.operators.numbering import add_row_numbers
from idloom.sources.text import WHOLE, read_lines, text_table


def read_bulk_files(spark: SparkSession, path: str) -> DataFrame:
    """Read bulk files as one row per line, numbered by file name and then by position in the file."""
    if text_table(spark, path).notes.get(WHOLE):
        raise LoadError(
            f"Some rows of {path} cannot stand on a line and lie beside it, so only their load can store them"
        )
    lines = read_lines(spark, path).selectExpr(
        "line",
        "_metadata.file_name",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS place_in_split",
    )
    numbered = add_row_numbers(
        lines, ["file_name", "split_start", "place_in_split"], "line_id"
    )
    return numbered.select("line_id", "file_name", "line")


def read_response_files(spark: SparkSession, path: str, run_date: date) -> DataFrame:
    """Read the XML files downloaded by one fetch as one row per response. `xml` is null for invalid UTF-8."""
    documents = spark.read.text(path, wholetext=True)
    # Spark silently skips empty files, so check for them to catch failed downloads.
    n_empty = len(documents.inputFiles()) - documents.count()
    if n_empty:
        raise LoadError(f"{n_empty} response files in {path} are empty")
    return documents.selectExpr(
        "xxhash64(_metadata.file_path) AS response_id",
        f"DATE '{run_date}' AS run_date",
        "_metadata.file_modification_time AS fetched_at",
        "try_validate_utf8(value) AS xml",
    )
