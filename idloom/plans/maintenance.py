"""Maintenance operations on a stored registry outside of a load: append, delete and export."""

import logging

from pyspark.sql import DataFrame, Observation

from idloom.functions.bulk_format import unwritable
from idloom.functions.frames import aliased_columns
from idloom.operators.bulk import validate_lines
from idloom.operators.names import NameBook, namespace
from idloom.sources.registry import StoredRegistry
from idloom.sources.stored_table import StoredTable, publish
from idloom.sources.text import write_bulk_file

log = logging.getLogger(__name__)

REJECTED = "refused"
EXPORT = "export"


def append_lines(lines: DataFrame, registry: StoredRegistry, output_dir: str) -> None:
    """Append valid bulk lines to the registry and write rejected lines to a separate table with the reason.

    Reloading the same lines appends nothing, because their keys already exist.
    """
    validated = validate_lines(lines, registry.read())
    observation = Observation()
    observed = validated.observe(
        observation,
        *aliased_columns(
            n_appended="count_if(fault IS NULL)", n_refused="count(fault)"
        ),
    )
    rejected = observed.filter("fault IS NOT NULL").selectExpr(
        "line_id", "file_name", "fault AS reason", "field_no", "line"
    )
    publish(rejected, f"{output_dir}/{REJECTED}")
    if observation.get["n_appended"]:
        # Rebalance to write a few evenly sized files, even when the namespaces are skewed.
        registry.append(
            validated.filter("fault IS NULL").hint("rebalance", "namespace_key")
        )
    log.info(
        "Appended %(n_appended)d rows and refused %(n_refused)d lines", observation.get
    )


def drop_namespace(registry: StoredRegistry, resolver: NameBook, name: str) -> int:
    """Delete the rows of every namespace with exactly this name and return the deleted row count."""
    keys = resolver.all_keys(namespace(name))
    n_deleted = registry.read(keys).count()
    if n_deleted:
        registry.drop(keys)
    log.info("Deleted %d rows of namespace %r", n_deleted, name)
    return n_deleted


def export_registry(registry: DataFrame, output_dir: str) -> StoredTable:
    """Export the registry as bulk files sorted by key. Rows the format cannot represent go to the rejected table."""
    is_unwritable = unwritable("ext_id", "id_prefix")
    publish(registry.filter(is_unwritable), f"{output_dir}/{REJECTED}")
    return write_bulk_file(
        registry.filter(f"NOT {is_unwritable}").orderBy("row_key"),
        f"{output_dir}/{EXPORT}",
    )
