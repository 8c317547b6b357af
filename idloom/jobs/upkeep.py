"""Maintenance jobs that load, export, audit and repair the whole registry."""

from pyspark.sql import DataFrame, SparkSession

from idloom.functions.bulk_format import line_key
from idloom.functions.frames import with_sql_columns
from idloom.graph.duplicates import apply_merges, plan_merges
from idloom.jobs.inputs import (
    copy_registry,
    read_name_tables,
    resolve_output_dir,
    read_markers,
)
from idloom.operators import hygiene, links
from idloom.operators.bulk import validate_lines
from idloom.operators.numbering import add_row_numbers
from idloom.plans.maintenance import append_lines, drop_namespace, export_registry
from idloom.plans.run_log import run_log
from idloom.settings import DEFAULT_SETTINGS, LoadSettings
from idloom.sources.registry import REGISTRY_COPY
from idloom.sources.stored_table import publish
from idloom.sources.tables import read_table
from idloom.sources.workspace import materialize


def registry_append(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Append pending bulk lines, quarantine rejected ones, and return the updated registry.

    A line is rejected if it is malformed, or if its key already appears in the registry or in an
    earlier well-formed line. Namespace, type and user foreign keys are not validated.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    registry = copy_registry(spark, data_dir, output_dir)
    append_lines(read_table(spark, data_dir, "bulk_lines"), registry, output_dir)
    return registry.read()


def bulk_line_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first validation error for each bulk line that an append would reject.

    The `fault` is `field_count`; or `null_field`, `bad_integer` or `bad_date` for the first invalid
    field, identified by `field_no`; or, for a well-formed line, `key_exists` or `key_repeated`.
    """
    validated_lines = validate_lines(
        read_table(spark, data_dir, "bulk_lines"),
        read_table(spark, data_dir, "registry"),
    )
    return validated_lines.filter("fault IS NOT NULL").select(
        "line_id", "file_name", "fault", "field_no"
    )


def delete_namespace(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: LoadSettings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Delete the target namespace without reloading it, and return the updated registry.

    Deletes every namespace whose name matches exactly, along with its rows of all entity types. This
    is a no-op if none matches.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    registry = copy_registry(spark, data_dir, output_dir)
    with run_log(spark, output_dir):
        drop_namespace(
            registry, read_name_tables(spark, data_dir), settings.target_name
        )
    return registry.read()


def registry_export(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export the registry as bulk files that round-trip losslessly, and return the lines read back.

    The files are sorted by key. A row whose ID or prefix contains a tab, line break or backslash
    cannot be written and is quarantined.
    """
    files = export_registry(
        read_table(spark, data_dir, "registry"), resolve_output_dir(spark, output_dir)
    )
    return files.read().select(line_key().alias("row_key"), "line")


def split_ids(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Copy the registry with every ID's prefix and number recomputed, and return the rows that changed.

    The number is the ID's trailing ASCII digits, or null if there are none or too many. The prefix is
    the rest, which may be empty but is never null.
    """
    registry = read_table(spark, data_dir, "registry")
    publish(
        links.split_ids(registry),
        f"{resolve_output_dir(spark, output_dir)}/{REGISTRY_COPY}",
    )
    return hygiene.correct_id_splits(registry)


def assign_keys(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Copy the registry with contiguous keys in namespace and ID order, and return the old-to-new key mapping.

    Every refresh allocates new keys and leaves a gap, which this job reclaims. Rows with equal IDs
    keep their original order.
    """
    registry = read_table(spark, data_dir, "registry")
    numbered = add_row_numbers(
        registry, ["namespace_key", "ext_id", "row_key"], "new_key"
    )
    publish(
        with_sql_columns(numbered, row_key="new_key").drop("new_key"),
        f"{resolve_output_dir(spark, output_dir)}/{REGISTRY_COPY}",
    )
    return numbered.select("row_key", "new_key")


def registry_dedupe(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write a deduplicated copy of the registry, and return each removed key with its surviving key.

    Rows with the same entity, namespace and case-insensitive ID make a valid ID look ambiguous. The
    oldest preferred row is kept, or the oldest row if none is preferred.
    """
    registry = read_table(spark, data_dir, "registry")
    duplicates = materialize(hygiene.find_duplicate_rows(registry))
    deduplicated = registry.join(duplicates, "row_key", "left_anti")
    publish(deduplicated, f"{resolve_output_dir(spark, output_dir)}/{REGISTRY_COPY}")
    return duplicates


def merge_duplicate_markers(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: LoadSettings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Copy the registry with duplicate markers merged, and return the merge plan for their rows.

    Two markers are duplicates if they share at least two IDs and at least half of their combined IDs.
    Transitive duplicates merge into the group's smallest key. For each ID in a group, the oldest
    preferred row is kept, or the oldest if none is preferred, so the ID is no longer ambiguous.
    """
    merges = plan_merges(read_markers(spark, data_dir, settings))
    merged = apply_merges(read_table(spark, data_dir, "registry"), merges)
    publish(merged, f"{resolve_output_dir(spark, output_dir)}/{REGISTRY_COPY}")
    return merges


def registry_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the registry for unknown foreign keys, invalid flags and invalid audit columns.

    Returns one row per `row_key` and `problem`: `unknown_namespace`, `unknown_type`, `unknown_user`,
    `bad_flag` (neither 0 nor 1), `missing_audit` or `date_order` (modified before it was created).
    """
    tables = ("registry", "id_namespaces", "entity_types", "load_users")
    return hygiene.find_integrity_violations(
        *(read_table(spark, data_dir, table) for table in tables)
    )


def case_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs within a namespace that differ only by case, which matching cannot distinguish.

    Returns each collision with its sorted `spellings` and its row and entity counts.
    """
    return hygiene.find_case_collisions(read_table(spark, data_dir, "registry"))
