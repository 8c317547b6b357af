"""Roll back a completed load using only the stored registry's commit history."""

import logging

from pyspark.sql import DataFrame

from idloom.errors import LoadError
from idloom.functions.frames import with_sql_columns, union_by_name
from idloom.sources.registry import StoredRegistry

log = logging.getLogger(__name__)


def rollback_load(registry: StoredRegistry, target_key: int) -> DataFrame:
    """Restore the target namespace to its state before its last load and return the changed rows.

    Each row's `action` is "removed" or "restored". Later changes to other namespaces are preserved. The
    rollback fails if the namespace has changed since the load, or if another namespace has reused a key
    that would be restored. Repeating the rollback is a no-op.
    """
    load = registry.last_load(target_key)
    if load is None:
        raise LoadError(f"{registry.root} has seen no load into this namespace")
    before = registry.at(load.before)
    after = registry.at(load.after)
    target = [target_key]
    if registry.folders(target) == before.folders(target):
        log.info("Run %s has been undone already", load.run_id)
        return label_changed_rows(registry.read([]), registry.read([]))
    if registry.folders(target) != after.folders(target):
        raise LoadError(
            f"The namespace has changed since run {load.run_id}, so that run cannot be undone"
        )
    other_namespaces = registry.read(set(registry.partitions) - {str(target_key)})
    if n_key_conflicts := other_namespaces.join(
        before.read(target), "row_key", "left_semi"
    ).count():
        raise LoadError(
            f"{n_key_conflicts} keys of the rows that run {load.run_id} deleted have been taken since"
        )
    registry.restore(load.before, target)
    log.info("Undid run %s", load.run_id)
    return label_changed_rows(after.read(target), before.read(target))


def label_changed_rows(removed: DataFrame, restored: DataFrame) -> DataFrame:
    """Union the removed and restored rows, labeling each with its `action`."""
    return union_by_name(
        with_sql_columns(removed, action="'removed'"),
        with_sql_columns(restored, action="'restored'"),
    )
