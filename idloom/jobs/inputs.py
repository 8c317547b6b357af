"""Shared helpers for reading job inputs from a directory of tables."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from idloom.operators.matching import classify_feed, filter_to_scope
from idloom.operators.names import NameBook, entity_type_ref, namespace
from idloom.settings import LoadSettings
from idloom.sources.registry import REGISTRY_COPY, StoredRegistry
from idloom.sources.tables import read_table
from idloom.sources.workspace import new_temp_path

log = logging.getLogger(__name__)


def read_name_tables(spark: SparkSession, data_dir: str) -> NameBook:
    """Return a resolver backed by the name lookup tables in `data_dir`."""
    return NameBook(partial(read_table, spark, data_dir))


def read_scope(spark: SparkSession, data_dir: str, settings: LoadSettings) -> DataFrame:
    """Read the registry rows that the load matches against."""
    keys = read_name_tables(spark, data_dir).keys(
        namespace(settings.source_name), entity_type_ref(settings.type_name)
    )
    return filter_to_scope(read_table(spark, data_dir, "registry"), *keys)


def read_markers(
    spark: SparkSession, data_dir: str, settings: LoadSettings
) -> DataFrame:
    """Read the registry rows of every entity type with the load's type name, across all namespaces."""
    marker_types = read_name_tables(spark, data_dir).all_keys(
        entity_type_ref(settings.type_name)
    )
    return read_table(spark, data_dir, "registry").filter(
        col("entity_type_key").isin(marker_types)
    )


def read_verdicts(
    spark: SparkSession, data_dir: str, settings: LoadSettings
) -> DataFrame:
    """Read the current feed and return the match verdict for each ID spelling."""
    return classify_feed(
        read_table(spark, data_dir, "feed"), read_scope(spark, data_dir, settings)
    )


def resolve_link_keys(
    spark: SparkSession, data_dir: str, settings: LoadSettings
) -> list[int]:
    """Look up the keys of the source namespace, the entity type and the target namespace."""
    return read_name_tables(spark, data_dir).keys(
        namespace(settings.source_name),
        entity_type_ref(settings.type_name),
        namespace(settings.target_name),
    )


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir`, or a new temporary path if it is not set."""
    resolved_dir = output_dir or new_temp_path(spark, "output")
    log.info("Writing to %s", resolved_dir)
    return resolved_dir


def copy_registry(
    spark: SparkSession, data_dir: str, output_dir: str
) -> StoredRegistry:
    """Create a copy of the input registry under `output_dir` for a job to modify."""
    return StoredRegistry.create(
        read_table(spark, data_dir, "registry"), f"{output_dir}/{REGISTRY_COPY}"
    )
