"""Diagnostics and suggested fixes for curators reviewing a load's rejected IDs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from idloom.functions.frames import aggregate, union_by_name
from idloom.functions.ids import normalize_id
from idloom.operators.matching import (
    count_spellings,
    add_match_key,
    index_scope,
    classify_feed,
    classify_spellings,
)
from idloom.operators.names import with_name
from idloom.operators.skew import top_n_per_group, salted_join
from idloom.sources.workspace import materialize

# Delimiters between IDs concatenated on a single line.
_SEPARATOR_PATTERN = "[;,|]"


def get_conflict_details(
    feed: DataFrame, scope: DataFrame, users: DataFrame
) -> DataFrame:
    """Return each rejected spelling's matching scope rows, with the row's creator and its entity's row count."""
    scope_rows = materialize(
        scope.select("row_key", "match_key", "entity_key", "created_by", "created_on")
    )
    rejected = (
        classify_feed(feed, scope_rows)
        .filter("NOT accepted")
        .select("ext_id", "match_key")
    )
    # An entity's two smallest IDs are enough to find the smallest one other than the feed ID.
    smallest_ids = aggregate(
        top_n_per_group(
            scope_rows.select("entity_key", "match_key").distinct(),
            ["entity_key"],
            "match_key",
            keep=2,
        ),
        ["entity_key"],
        first_id="min(match_key)",
        second_id="min(if(place = 2, match_key, NULL))",
    )
    shared_entities = aggregate(
        scope_rows, ["entity_key"], entity_rows="count(*)"
    ).filter("entity_rows > 1")

    conflicts = salted_join(scope_rows, rejected, ["match_key"])
    details = salted_join(
        conflicts,
        shared_entities.join(smallest_ids, "entity_key"),
        ["entity_key"],
        "left",
        like=scope_rows,
    )
    return with_name(details, "created_by", users, "user_name").selectExpr(
        "ext_id",
        "row_key",
        "entity_key",
        "coalesce(entity_rows, 1) AS entity_rows",
        "if(first_id = match_key, second_id, first_id) AS other_id",
        "user_name",
        "created_on",
    )


def find_out_of_scope_matches(
    unmatched: DataFrame,
    registry: DataFrame,
    namespaces: DataFrame,
    entity_types: DataFrame,
) -> DataFrame:
    """Return the namespaces and entity types where the `unmatched` spellings exist in the registry."""
    registry_rows = add_match_key(registry).select(
        "row_key", "match_key", "namespace_key", "entity_type_key", "entity_key"
    )
    match_counts = aggregate(
        salted_join(
            registry_rows,
            materialize(unmatched.select("ext_id", "match_key")),
            ["match_key"],
        ),
        ["ext_id", "namespace_key", "entity_type_key"],
        n_rows="count(*)",
        n_entities="count(DISTINCT entity_key)",
    )
    enriched = with_name(match_counts, "namespace_key", namespaces, "namespace_name")
    return with_name(enriched, "entity_type_key", entity_types, "type_name").select(
        "ext_id",
        "namespace_key",
        "entity_type_key",
        "namespace_name",
        "type_name",
        "n_rows",
        "n_entities",
    )


def suggest_repairs(unmatched: DataFrame, scope: DataFrame) -> DataFrame:
    """Return the entity each `unmatched` spelling would match after normalizing IDs on both sides."""
    normalized_scope = aggregate(
        scope.withColumn("normal_form", normalize_id()).filter("normal_form <> ''"),
        ["normal_form"],
        n_entities="count(DISTINCT entity_key)",
        entity_key="min(entity_key)",
    )
    normalized_ids = materialize(
        unmatched.select("ext_id", normalize_id().alias("normal_form"))
    )
    return salted_join(
        normalized_ids, normalized_scope, ["normal_form"], "left"
    ).selectExpr(
        "ext_id",
        "normal_form",
        "coalesce(n_entities, 0) AS n_entities",
        "if(n_entities = 1, entity_key, NULL) AS entity_key",
    )


def diff_relaxed_matches(match_results: DataFrame, scope: DataFrame) -> DataFrame:
    """Return the spellings whose link would change if matching used only preferred rows and ignored duplicates."""
    preferred_index = index_scope(
        scope.filter("is_preferred = 1").select("match_key", "entity_key").distinct()
    )
    one_to_one = preferred_index.filter("n_matches = 1 AND NOT shares_entity")
    relaxed_matches = one_to_one.selectExpr(
        "match_key", "entity_key AS relaxed_entity_key"
    )
    changed = match_results.join(relaxed_matches, "match_key", "left").filter(
        "entity_key IS DISTINCT FROM relaxed_entity_key"
    )
    return changed.selectExpr(
        "ext_id", "entity_key AS strict_entity_key", "relaxed_entity_key"
    )


def compute_link_coverage(
    match_results: DataFrame,
    entity_type_rows: DataFrame,
    source_key: int,
    target_key: int,
) -> DataFrame:
    """Given the registry rows of a load's entity type, report whether each entity would be linked, or why not."""
    scope = add_match_key(
        entity_type_rows.filter(f"namespace_key = {source_key}")
    ).select("row_key", "match_key", "entity_key")
    link_counts = aggregate(match_results, ["match_key"], n_links="count_if(accepted)")
    matched = salted_join(scope, link_counts, ["match_key"]).select(
        "entity_key", "n_links"
    )
    entity_stats = aggregate(
        union_by_name(entity_type_rows.select("entity_key", "namespace_key"), matched),
        ["entity_key"],
        n_source_rows=f"count_if(namespace_key = {source_key})",
        n_links="sum(n_links)",
        had_link=f"count_if(namespace_key = {target_key}) > 0",
    )
    return entity_stats.selectExpr(
        "entity_key",
        """CASE WHEN n_links > 0 THEN 'linked'
                WHEN n_links = 0 THEN 'rejected'
                WHEN n_source_rows > 0 THEN 'not_in_feed'
                ELSE 'no_source_id' END AS status""",
        "n_source_rows",
        "coalesce(n_links, 0) AS n_links",
        "had_link",
    )


def translate_ids(
    accepted: DataFrame, entity_type_rows: DataFrame, namespace_keys: Mapping[str, int]
) -> DataFrame:
    """Add each entity's top-ranked public ID in other namespaces, one column per entry of `namespace_keys`.

    Preferred rows rank first, with ties broken by the oldest row key.
    """
    public_ids = entity_type_rows.filter("is_private = 0").filter(
        col("namespace_key").isin(*namespace_keys.values())
    )
    best_ids = top_n_per_group(
        public_ids, ["entity_key", "namespace_key"], "is_preferred <=> 1 DESC, row_key"
    )
    pivot_exprs = {
        name: f"min(if(namespace_key = {key}, ext_id, NULL))"
        for name, key in namespace_keys.items()
    }
    translated = accepted.join(
        aggregate(best_ids, ["entity_key"], **pivot_exprs), "entity_key", "left"
    )
    return translated.select("ext_id", "entity_key", *pivot_exprs)


def find_sole_blocking_rows(feed: DataFrame, scope: DataFrame) -> DataFrame:
    """Return the rejected spellings that would link to `entity_key` if the single row `blocking_key` were deleted."""
    conflicts = _find_competing_rows(scope, "match_key", "id_rival").join(
        _find_competing_rows(scope, "entity_key", "entity_rival"), "row_key"
    )
    # least and greatest skip nulls, so they are equal when there is exactly one distinct competing row.
    blocked = conflicts.filter(
        "least(id_rival, entity_rival) = greatest(id_rival, entity_rival)"
    )
    listed_once = count_spellings(feed).filter("n_feed = 1")
    return listed_once.join(blocked, "match_key").selectExpr(
        "ext_id", "entity_key", "coalesce(id_rival, entity_rival) AS blocking_key"
    )


def _find_competing_rows(scope: DataFrame, key_col: str, output_col: str) -> DataFrame:
    """Return the rows sharing `key_col` with at most one other row, with that row's key in `output_col`."""
    groups = aggregate(
        scope,
        [key_col],
        n_rows="count(*)",
        keys="array_distinct(array(min(row_key), max(row_key)))",
    )
    group_rows = groups.filter("n_rows <= 2").selectExpr(
        "*", "explode(keys) AS row_key"
    )
    return group_rows.selectExpr(
        key_col, "row_key", f"get(array_remove(keys, row_key), 0) AS {output_col}"
    )


def split_concatenated_ids(feed: DataFrame, scope: DataFrame) -> DataFrame:
    """Extract the IDs from delimited lines and classify each as if the feed had been split on the delimiters."""
    token_arrays = feed.selectExpr(f"split(ext_id, '{_SEPARATOR_PATTERN}') AS pieces")
    tokens = token_arrays.selectExpr("size(pieces) AS n_pieces", "pieces").selectExpr(
        "n_pieces", "explode(pieces) AS ext_id"
    )
    id_counts = aggregate(
        tokens, ["ext_id"], n_feed="count(*)", n_hidden="count_if(n_pieces > 1)"
    )
    match_results = classify_spellings(
        add_match_key(id_counts.filter("n_hidden > 0 AND ext_id <> ''")),
        index_scope(scope),
    )
    return match_results.select(
        "ext_id", "n_hidden", "n_feed", "n_matches", "accepted", "entity_key"
    )


def find_stale_links(
    links: DataFrame, scope: DataFrame, entity_type_key: int
) -> DataFrame:
    """Return the stored `links` that are no longer valid for the scope, each with its first `problem`."""
    link_rows = add_match_key(
        links.select("row_key", "ext_id", "entity_key", "entity_type_key")
    )
    scope_index = index_scope(scope).withColumnRenamed("entity_key", "matched_key")
    problem_sql = f"""CASE WHEN entity_type_key <> {entity_type_key} THEN 'other_type'
                       WHEN n_matches IS NULL THEN 'unmatched'
                       WHEN n_matches > 1 THEN 'ambiguous'
                       WHEN matched_key <> entity_key THEN 'moved'
                       WHEN shares_entity THEN 'shared' END AS problem"""
    checked = salted_join(link_rows, scope_index, ["match_key"], "left").selectExpr(
        "row_key", "ext_id", "entity_key", problem_sql
    )
    return checked.filter("problem IS NOT NULL")
