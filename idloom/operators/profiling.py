"""Exact profiling statistics for a registry's namespaces, entities and user activity."""

from pyspark.sql import DataFrame

from idloom.functions.frames import aggregate, union_by_name
from idloom.operators.matching import add_match_key
from idloom.operators.names import LoadKeys, with_name
from idloom.operators.skew import top_n_per_group
from idloom.sources.workspace import materialize


def with_names(
    registry: DataFrame,
    namespaces: DataFrame,
    entity_types: DataFrame,
    users: DataFrame,
) -> DataFrame:
    """Add `namespace_name`, `type_name` and the creator's `user_name`; unknown keys get a null name."""
    enriched = with_name(registry, "namespace_key", namespaces, "namespace_name")
    enriched = with_name(enriched, "entity_type_key", entity_types, "type_name")
    enriched = with_name(enriched, "created_by", users, "user_name")
    return enriched.selectExpr(
        *registry.columns, "namespace_name", "type_name", "user_name"
    )


def count_key_usage(registry: DataFrame, keys: LoadKeys) -> DataFrame:
    """Count the registry rows that reference each of a load's keys, returning `role`, `key` and `n_rows`."""
    role_cols = {
        "target": "namespace_key",
        "source": "namespace_key",
        "type": "entity_type_key",
        "user": "created_by",
    }
    role_structs = ", ".join(
        f"named_struct('role', '{role}', 'key', {key}L, 'n_rows', count_if({role_cols[role]} = {key}))"
        for role, key in keys._asdict().items()
    )
    return aggregate(registry, roles=f"array({role_structs})").selectExpr(
        "inline(roles)"
    )


def compute_namespace_cardinality(registry: DataFrame) -> DataFrame:
    """Measure how far the ID-to-entity mapping deviates from one-to-one, per namespace and entity type."""
    group_cols = ["namespace_key", "entity_type_key"]
    pair_counts = aggregate(
        add_match_key(registry),
        [*group_cols, "match_key", "entity_key"],
        pair_rows="count(*)",
    )
    # Attach each entity's counts to one of its IDs so that both sides can be aggregated without a join.
    entity_counts = aggregate(
        pair_counts,
        [*group_cols, "entity_key"],
        match_key="min(match_key)",
        entity_rows="sum(pair_rows)",
        entity_ids="count(*)",
    )
    id_counts = aggregate(
        union_by_name(pair_counts, entity_counts),
        [*group_cols, "match_key"],
        id_rows="sum(pair_rows)",
        id_entities="count(pair_rows)",
        n_carried="count(entity_rows)",
        n_single="count_if(entity_rows = 1)",
        entity_ids="max(entity_ids)",
    )
    return aggregate(
        id_counts,
        group_cols,
        n_rows="sum(id_rows)",
        n_ids="count(*)",
        n_entities="sum(n_carried)",
        n_pairs="sum(id_entities)",
        n_linkable="count_if(id_rows = 1 AND n_single = 1)",
        max_entities_per_id="max(id_entities)",
        max_ids_per_entity="max(entity_ids)",
    )


def compute_namespace_overlap(registry: DataFrame) -> DataFrame:
    """Compute the number and fraction of IDs shared by each pair of namespaces.

    IDs are first grouped by the set of namespaces they appear in, so namespace pairs are generated
    once per distinct set rather than once per ID.
    """
    id_namespaces = aggregate(
        add_match_key(registry),
        ["match_key"],
        homes="sort_array(collect_set(namespace_key))",
    )
    set_counts = materialize(aggregate(id_namespaces, ["homes"], n_ids="count(*)"))
    exploded = set_counts.selectExpr("*", "posexplode(homes) AS (at, namespace_a)")
    namespace_sizes = aggregate(exploded, ["namespace_a"], size_a="sum(n_ids)")
    pairs = exploded.selectExpr(
        "namespace_a",
        "explode(slice(homes, at + 2, size(homes))) AS namespace_b",
        "n_ids",
    )
    return (
        aggregate(pairs, ["namespace_a", "namespace_b"], n_shared="sum(n_ids)")
        .join(namespace_sizes, "namespace_a")
        .join(namespace_sizes.toDF("namespace_b", "size_b"), "namespace_b")
        .selectExpr(
            "namespace_a",
            "namespace_b",
            "n_shared",
            "n_shared / size_a AS share_of_a",
            "n_shared / size_b AS share_of_b",
        )
    )


def build_public_id_index(registry: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the public ID count and the first `top_n` public IDs per entity and namespace, preferred IDs first."""
    group_cols = ["entity_type_key", "entity_key", "namespace_key"]
    public_ids = aggregate(
        registry.filter("is_private = 0"),
        [*group_cols, "ext_id"],
        preferred="bool_or(is_preferred <=> 1)",
    )
    top_ids = aggregate(
        top_n_per_group(public_ids, group_cols, "preferred DESC, ext_id", keep=top_n),
        group_cols,
        top_ids="sort_array(collect_list(struct(place, ext_id))).ext_id",
    )
    return aggregate(public_ids, group_cols, n_ids="count(preferred)").join(
        top_ids, group_cols
    )


def count_monthly_activity(registry: DataFrame, users: DataFrame) -> DataFrame:
    """Count rows created and edited per user, namespace and month. Only edits after the creation date count."""
    events = registry.selectExpr(
        "namespace_key",
        """inline(array(
            named_struct('user_key', created_by, 'month', trunc(created_on, 'month'), 'is_edit', false),
            named_struct('user_key', modified_by,
                         'month', if(modified_on > created_on, trunc(modified_on, 'month'), NULL),
                         'is_edit', true)))""",
    )
    counts = aggregate(
        events.filter("user_key IS NOT NULL AND month IS NOT NULL"),
        ["user_key", "namespace_key", "month"],
        n_created="count_if(NOT is_edit)",
        n_edited="count_if(is_edit)",
    )
    enriched = with_name(counts, "user_key", users, "user_name")
    return enriched.select(
        "user_key", "namespace_key", "month", "user_name", "n_created", "n_edited"
    )
