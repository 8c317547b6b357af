"""Converts accepted matches to registry rows and compares them with existing links."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from idloom.functions.frames import aggregate, with_sql_columns, union_by_name
from idloom.functions.ids import id_number, id_prefix
from idloom.operators.matching import TOTALS
from idloom.operators.names import LoadKeys
from idloom.operators.numbering import add_row_numbers
from idloom.schemas import REGISTRY
from idloom.sources.registry import NEXT_KEY

# Every link is hidden from public lookups and marked as its entity's preferred ID.
LINK_FLAGS = {"is_private": "1", "is_preferred": "1"}


def split_ids(df: DataFrame) -> DataFrame:
    """Derive `id_prefix` and `id_number` from `ext_id`."""
    return df.withColumns({"id_prefix": id_prefix(), "id_number": id_number()})


def add_audit_columns(df: DataFrame, load_date: date) -> DataFrame:
    """Set the created and modified audit columns from `user_key` and `load_date`, then drop `user_key`."""
    user_col = col("user_key")
    date_col = lit(load_date)
    audit_cols = {
        "created_by": user_col,
        "modified_by": user_col,
        "created_on": date_col,
        "modified_on": date_col,
    }
    return df.withColumns(audit_cols).drop("user_key")


def build_link_records(matches: DataFrame, load_date: date) -> DataFrame:
    """Convert matches to the registry schema. The input must include row, namespace, type and user keys."""
    return with_sql_columns(
        add_audit_columns(split_ids(matches), load_date), **LINK_FLAGS
    ).selectExpr(*REGISTRY.names)


def build_links(
    accepted: DataFrame, keys: LoadKeys, first_key: int, load_date: date
) -> DataFrame:
    """Build one target row per accepted match, assigning consecutive keys from `first_key` in ID order."""
    numbered = add_row_numbers(
        accepted.select("ext_id", "entity_key"), ["ext_id"], "row_key", start=first_key
    )
    with_load_keys = with_sql_columns(
        numbered,
        namespace_key=f"{keys.target}L",
        entity_type_key=f"{keys.type}L",
        user_key=f"{keys.user}L",
    )
    return build_link_records(with_load_keys, load_date)


def summarize_load(
    match_results: DataFrame, registry: DataFrame, target_key: int
) -> DataFrame:
    """Return one row of control totals for a load: its discrepancies, inserts, deletes and first row key."""
    registry_rows = registry.selectExpr(
        "row_key", f"namespace_key = {target_key} AS is_link"
    )
    totals = aggregate(
        union_by_name(match_results, registry_rows),
        **TOTALS,
        n_old_links="count_if(is_link)",
        next_key=NEXT_KEY,
    )
    return totals.selectExpr(
        "n_feed",
        "n_unmatched",
        "n_ambiguous",
        "n_shared",
        "n_unmatched + n_ambiguous + n_shared AS n_discrepancies",
        "n_rejected",
        "n_links",
        "n_old_links",
        "next_key",
    )


def preview_changes(
    match_results: DataFrame, old_links: DataFrame, entity_type_key: int
) -> DataFrame:
    """Classify each ID's change in a refresh: `added`, `kept`, `moved`, or removed as `rejected` or `unlisted`."""
    old_link_stats = aggregate(
        old_links, ["ext_id"], n_old="count(*)", old_entity_key="min(entity_key)"
    )
    same_type_links = old_links.filter(f"entity_type_key = {entity_type_key}")
    existing_pairs = same_type_links.selectExpr(
        "ext_id", "entity_key", "true AS stands"
    ).distinct()
    joined = match_results.join(existing_pairs, ["ext_id", "entity_key"], "left").join(
        old_link_stats, "ext_id", "full"
    )
    return joined.filter("accepted OR n_old > 0").selectExpr(
        "ext_id",
        """CASE WHEN accepted IS NULL THEN 'unlisted'
                WHEN NOT accepted THEN 'rejected'
                WHEN n_old IS NULL THEN 'added'
                WHEN stands THEN 'kept'
                ELSE 'moved' END AS change""",
        "coalesce(n_old, 0) AS n_old",
        "old_entity_key",
        "entity_key AS new_entity_key",
    )
