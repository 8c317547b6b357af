"""Detects registry data quality issues that cause loads to reject valid IDs."""

from pyspark.sql import DataFrame

from idloom.functions.frames import aggregate
from idloom.operators.links import split_ids
from idloom.operators.matching import add_match_key
from idloom.operators.names import with_name
from idloom.operators.profiling import with_names
from idloom.operators.skew import salted_join
from idloom.sources.workspace import materialize

# When deduplicating, keep the oldest preferred row, falling back to the oldest row.
SURVIVOR_ROW_KEY = "coalesce(min(if(is_preferred = 1, row_key, NULL)), min(row_key))"

# Maps each integrity violation to the SQL predicate that detects it.
_INTEGRITY_CHECKS = {
    "unknown_namespace": "namespace_name IS NULL",
    "unknown_type": "type_name IS NULL",
    "unknown_user": """(created_by IS NOT NULL AND user_name IS NULL)
                       OR (modified_by IS NOT NULL AND editor_name IS NULL)""",
    "bad_flag": "(is_private IN (0, 1) AND is_preferred IN (0, 1)) IS NOT TRUE",
    "missing_audit": "created_by IS NULL OR modified_by IS NULL OR created_on IS NULL OR modified_on IS NULL",
    "date_order": "modified_on < created_on",
}


def find_integrity_violations(
    registry: DataFrame,
    namespaces: DataFrame,
    entity_types: DataFrame,
    users: DataFrame,
) -> DataFrame:
    """Run all integrity checks in a single registry scan, returning one row per `row_key` and `problem`."""
    enriched = with_name(
        with_names(registry, namespaces, entity_types, users),
        "modified_by",
        users,
        "editor_name",
    )
    checks_sql = ", ".join(
        f"if({condition}, '{problem}', NULL)"
        for problem, condition in _INTEGRITY_CHECKS.items()
    )
    return enriched.selectExpr(
        "row_key", f"explode(array({checks_sql})) AS problem"
    ).filter("problem IS NOT NULL")


def correct_id_splits(registry: DataFrame) -> DataFrame:
    """Return the rows whose stored prefix or number is inconsistent with their ID, with corrected values."""
    stored = registry.selectExpr(
        "row_key", "ext_id", "id_prefix AS stored_prefix", "id_number AS stored_number"
    )
    mismatched = split_ids(stored).filter(
        "NOT (id_prefix <=> stored_prefix AND id_number <=> stored_number)"
    )
    return mismatched.drop("stored_prefix", "stored_number")


def find_duplicate_rows(registry: DataFrame) -> DataFrame:
    """Return the `row_key` of each duplicate row, with the surviving row's key as `kept_key`.

    Rows are duplicates if they assign the same ID to an entity within a namespace. The survivor is
    the oldest preferred row, falling back to the oldest row.
    """
    dedup_keys = ["namespace_key", "entity_type_key", "entity_key", "match_key"]
    registry_rows = add_match_key(registry)
    groups = aggregate(
        registry_rows, dedup_keys, n_rows="count(*)", kept_key=SURVIVOR_ROW_KEY
    )
    duplicates = salted_join(
        registry_rows.select("row_key", *dedup_keys),
        materialize(groups.filter("n_rows > 1")),
        dedup_keys,
    )
    return duplicates.filter("row_key <> kept_key").select("row_key", "kept_key")


def find_case_collisions(registry: DataFrame) -> DataFrame:
    """Return the IDs with multiple case variants (`spellings`) in a namespace, with row and entity counts."""
    registry_rows = add_match_key(registry)
    spellings = add_match_key(registry.select("namespace_key", "ext_id").distinct())
    spelling_counts = aggregate(
        spellings, ["namespace_key", "match_key"], n_spellings="count(*)"
    )
    collisions = salted_join(
        registry_rows.select(
            "row_key",
            "namespace_key",
            "match_key",
            "ext_id",
            "entity_type_key",
            "entity_key",
        ),
        materialize(spelling_counts.filter("n_spellings > 1")),
        ["namespace_key", "match_key"],
        "left_semi",
    )
    return aggregate(
        collisions,
        ["namespace_key", "match_key"],
        spellings="sort_array(collect_set(ext_id))",
        n_rows="count(*)",
        n_entities="count(DISTINCT entity_type_key, entity_key)",
    )
