"""Detect and merge duplicate entities."""

from pyspark.sql import DataFrame

from idloom.functions.frames import aggregate, with_sql_columns, union_by_name
from idloom.graph.components import find_connected_components
from idloom.operators.hygiene import SURVIVOR_ROW_KEY
from idloom.operators.matching import add_match_key
from idloom.operators.similarity import get_entity_id_pairs, find_similar_sets
from idloom.operators.skew import salted_join_with_counts, salted_join
from idloom.schemas import REGISTRY
from idloom.sources.workspace import freeing_scratch, materialize


@freeing_scratch
def plan_merges(rows: DataFrame) -> DataFrame:
    """Map each row of a duplicated entity to its `new_entity_key` and the surviving row for its ID (`kept_key`).

    Duplicate pairs come from `find_similar_sets` and are grouped transitively under the smallest entity key.
    """
    entity_mapping = find_connected_components(
        _find_duplicate_pairs(materialize(get_entity_id_pairs(rows)))
    ).toDF("entity_key", "new_entity_key")
    keyed_rows = add_match_key(rows).select(
        "row_key", "entity_key", "namespace_key", "match_key", "is_preferred"
    )
    remapped_rows = materialize(
        salted_join(keyed_rows, materialize(entity_mapping), ["entity_key"])
    )
    dedup_keys = ["new_entity_key", "namespace_key", "match_key"]
    merge_plan = salted_join(
        remapped_rows,
        aggregate(remapped_rows, dedup_keys, kept_key=SURVIVOR_ROW_KEY),
        dedup_keys,
    )
    return merge_plan.selectExpr(
        "row_key", "entity_key AS old_entity_key", "new_entity_key", "kept_key"
    )


def apply_merges(registry: DataFrame, merge_plan: DataFrame) -> DataFrame:
    """Return the registry with surviving rows reassigned to their canonical entity and duplicate rows dropped."""
    surviving_rows = registry.join(merge_plan, "row_key", "left").filter(
        "kept_key IS NULL OR kept_key = row_key"
    )
    return with_sql_columns(
        surviving_rows, entity_key="coalesce(new_entity_key, entity_key)"
    ).select(*REGISTRY.names)


def _find_duplicate_pairs(entity_id_pairs: DataFrame) -> DataFrame:
    """Return enough entity pairs to connect each group of duplicates.

    Entities with identical ID sets are linked to the one with the smallest key, and only that one enters
    the similarity join. This keeps the pair count linear rather than quadratic in the exact duplicates.
    """
    fingerprint_columns = ["size", "first_hash", "second_hash"]
    fingerprints = aggregate(
        entity_id_pairs,
        ["entity_key"],
        size="count(*)",
        first_hash="bit_xor(xxhash64(1, id))",
        second_hash="bit_xor(xxhash64(2, id))",
    )
    fingerprints = materialize(fingerprints.filter("size > 1"))
    duplicate_groups = aggregate(
        fingerprints,
        fingerprint_columns,
        first="min(entity_key)",
        n_entities="count(*)",
    ).filter("n_entities > 1")
    group_members = salted_join_with_counts(
        fingerprints, duplicate_groups, fingerprint_columns, "n_entities"
    )
    exact_duplicates = materialize(
        group_members.filter("entity_key <> first").select("entity_key", "first")
    )
    similar_pairs = find_similar_sets(
        entity_id_pairs,
        sizes=fingerprints.join(exact_duplicates, "entity_key", "left_anti").select(
            "entity_key", "size"
        ),
    )
    return union_by_name(
        exact_duplicates.toDF("a", "b"),
        similar_pairs.selectExpr("entity_a AS a", "entity_b AS b"),
    )
