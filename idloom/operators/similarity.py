"""Exact edit-distance and Jaccard similarity joins, implemented as equi-joins on selective signatures."""

from pyspark.sql import DataFrame

from idloom.functions.frames import aggregate, with_sql_columns
from idloom.operators.matching import add_match_key
from idloom.operators.skew import salted_join_with_counts, join_small_table, salted_join
from idloom.sources.workspace import materialize

# Signatures of a `match_key` at position `at`. Substitution and insertion put a single-character wildcard there.
_FULL_KEY_SIGNATURE = "xxhash64(match_key)"
_DELETION_SIGNATURE = (
    "xxhash64(concat(left(match_key, at), substring(match_key, at + 2)))"
)
_SUBSTITUTION_SIGNATURE = (
    "xxhash64(at, left(match_key, at), substring(match_key, at + 2))"
)
_INSERTION_SIGNATURE = "xxhash64(at, left(match_key, at), substring(match_key, at + 1))"


def find_one_edit_candidates(unmatched: DataFrame, scope: DataFrame) -> DataFrame:
    """Pair each `unmatched` spelling with every scope ID that is one insertion, deletion or substitution away.

    Two IDs share a signature only if they are one edit apart, so the join produces no more
    rows than the result needs, however similar the IDs are. Each signature carries a hash of
    its ID rather than the ID itself, which keeps the shuffle size linear in the ID length.
    """
    unmatched = materialize(
        unmatched.selectExpr("ext_id", "match_key", "xxhash64(match_key) AS typed_hash")
    )
    scope_ids = aggregate(scope, ["match_key"], n_entities="count(DISTINCT entity_key)")
    scope_ids = materialize(
        with_sql_columns(scope_ids, known_hash="xxhash64(match_key)")
    )

    unmatched_signatures = _explode_positions(unmatched, scope_ids).selectExpr(
        "typed_hash",
        f"explode(array({_DELETION_SIGNATURE}, {_SUBSTITUTION_SIGNATURE}, {_INSERTION_SIGNATURE})) AS signature",
    )
    scope_signatures = _explode_positions(scope_ids, unmatched).selectExpr(
        "known_hash",
        f"if(at < size, {_SUBSTITUTION_SIGNATURE}, {_FULL_KEY_SIGNATURE}) AS signature",
    )
    # Force a sort-merge join: Spark's size estimate ignores explode, so it might broadcast far too much data.
    pairs = (
        scope_signatures.hint("merge")
        .join(unmatched_signatures, "signature")
        .select("typed_hash", "known_hash")
        .distinct()
    )
    return (
        pairs.join(unmatched, "typed_hash")
        .join(scope_ids.withColumnRenamed("match_key", "candidate"), "known_hash")
        .filter("levenshtein(match_key, candidate, 1) = 1")
        .select("ext_id", "candidate", "n_entities")
    )


def _explode_positions(ids: DataFrame, other_ids: DataFrame) -> DataFrame:
    """Return one row per position `at` for each ID whose length is within one of an ID in `other_ids`."""
    lengths = other_ids.selectExpr("length(match_key) AS size").distinct()
    candidate_lengths = materialize(
        lengths.selectExpr("explode(array(size - 1, size, size + 1)) AS size")
    )
    filtered = join_small_table(
        with_sql_columns(ids, size="length(match_key)"),
        candidate_lengths,
        ["size"],
        "left_semi",
    )
    return with_sql_columns(filtered, at="explode(sequence(0, size))")


def get_entity_id_pairs(registry: DataFrame) -> DataFrame:
    """Return distinct (`entity_key`, `id`) pairs, where `id` is namespace-qualified and case-insensitive."""
    return (
        add_match_key(registry)
        .selectExpr("entity_key", "concat(namespace_key, ':', match_key) AS id")
        .distinct()
    )


def find_similar_entities(
    registry: DataFrame, threshold: float = 0.5, min_shared: int = 2
) -> DataFrame:
    """Run `find_similar_sets` on the entities in the given registry rows."""
    return find_similar_sets(
        materialize(get_entity_id_pairs(registry)), threshold, min_shared
    )


def find_similar_sets(
    entity_ids: DataFrame,
    threshold: float = 0.5,
    min_shared: int = 2,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Return all entity pairs with at least `min_shared` common IDs and a Jaccard `similarity` of at least `threshold`.

    `sizes` optionally gives the precomputed ID count, `size`, per `entity_key`. Only those entities are compared.
    """
    shared_ids = find_shared_ids(entity_ids)
    candidates = materialize(
        generate_candidate_pairs(entity_ids, shared_ids, threshold, min_shared, sizes)
    )
    candidate_ids = salted_join(
        shared_ids.select("entity_key", "id"),
        candidates,
        ["entity_key"],
        like=shared_ids,
    )
    intersection = candidate_ids.join(
        shared_ids.selectExpr("entity_key AS other_key", "id"), ["other_key", "id"]
    )
    overlap_counts = aggregate(
        intersection,
        ["entity_key", "other_key", "size", "other_size"],
        n_shared="count(*)",
    )
    return overlap_counts.selectExpr(
        "least(entity_key, other_key) AS entity_a",
        "greatest(entity_key, other_key) AS entity_b",
        "n_shared",
        "n_shared / (size + other_size - n_shared) AS similarity",
    ).filter(f"n_shared >= {min_shared} AND similarity >= {threshold}")


def find_shared_ids(entity_ids: DataFrame) -> DataFrame:
    """Return the rows whose ID belongs to multiple entities, with that entity count as `holders`."""
    id_counts = aggregate(entity_ids, ["id"], holders="count(*)").filter("holders > 1")
    return materialize(
        salted_join_with_counts(entity_ids, id_counts, ["id"], "holders")
    )


def generate_candidate_pairs(
    entity_ids: DataFrame,
    shared_ids: DataFrame,
    threshold: float,
    min_shared: int,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Return the entity pairs that share two of their rarest IDs, a superset of the similar pairs.

    This is prefix filtering with ID pairs as signatures (Wang et al., "Local similarity search for
    unstructured text", 2016). A frequent ID generates no candidates by itself, yet no ID is excluded.
    A large set would produce too many pairs, so its IDs are hashed into buckets (`id_class`) and paired
    within each: of any g + 1 shared IDs, two must fall into the same one of g buckets. When a single
    shared ID can be enough, no buckets are used and each ID is its own signature.
    """
    if sizes is None:
        sizes = aggregate(entity_ids, ["entity_key"], size="count(*)")
    slack = _compute_prefix_slack(shared_ids, sizes, threshold, min_shared)
    prefix_ids = salted_join(
        shared_ids, slack.filter("as_larger >= 0"), ["entity_key", "holders"]
    )
    buckets = aggregate(
        with_sql_columns(
            prefix_ids, id_class="pmod(xxhash64(id), greatest(n_classes, 1))"
        ),
        ["entity_key", "size", "n_classes", "id_class"],
        ids="collect_list(struct(xxhash64(id) AS hash, as_larger, as_smaller))",
    )
    id_pairs = buckets.selectExpr("*", "posexplode(ids) AS (at, a)").selectExpr(
        "*", "posexplode(ids) AS (other_at, b)"
    )
    # Both IDs must be in the prefix, and one must have enough slack to leave room for the other.
    in_prefix_sql = (
        "least(a.{0}, b.{0}) >= 0 AND greatest(a.{0}, b.{0}) >= sign(n_classes)".format
    )
    signatures = materialize(
        id_pairs.filter(
            f"if(n_classes = 0, at = other_at, at < other_at) AND {in_prefix_sql('as_larger')}"
        ).selectExpr(
            "xxhash64(n_classes, least(a.hash, b.hash), greatest(a.hash, b.hash)) AS signature",
            "entity_key",
            "size",
            f"{in_prefix_sql('as_smaller')} AS rarest",
        )
    )
    larger_set_signatures = signatures.selectExpr(
        "signature", "entity_key AS other_key", "size AS other_size"
    )
    return (
        salted_join(larger_set_signatures, signatures.filter("rarest"), ["signature"])
        .filter("size < other_size OR (size = other_size AND entity_key < other_key)")
        .filter(f"size >= {threshold} * other_size")
        .drop("signature", "rarest")
        .distinct()
    )


def _compute_prefix_slack(
    shared_ids: DataFrame, sizes: DataFrame, threshold: float, min_shared: int
) -> DataFrame:
    """Compute the slack per entity, `holders` and `n_classes`: the IDs to spare if such an ID is among the rarest shared.

    The rarest shared IDs must leave enough IDs of equal or higher frequency to reach the required overlap.
    The smaller set of a pair must share a larger fraction of its IDs, so it has less slack, and it determines
    the number of buckets. IDs are pre-aggregated by frequency (`holders`) to keep window partitions small.
    """

    def min_overlap_sql(ratio: str, size: str) -> str:
        return f"greatest({min_shared}, ceil({ratio} * {size} - 1e-9))"

    def bucket_exponent_sql(min_overlap: str) -> str:
        return f"if({min_overlap} > 1, greatest(length(bin({min_overlap})) - 3, 0), -1)"

    smaller_ratio = f"{2 * threshold / (1 + threshold)}D"
    larger_ratio = f"{threshold}D"
    min_overlap_smaller = min_overlap_sql(smaller_ratio, "size")
    min_overlap_larger = min_overlap_sql(larger_ratio, "size")
    frequency_counts = aggregate(
        shared_ids, ["entity_key", "holders"], n_ids="count(*)"
    )
    cumulative_counts = with_sql_columns(
        frequency_counts,
        n_left="sum(n_ids) OVER (PARTITION BY entity_key ORDER BY holders DESC)",
        n_shared="sum(n_ids) OVER (PARTITION BY entity_key)",
    )
    eligible = cumulative_counts.join(sizes, "entity_key").filter(
        f"n_shared >= {min_overlap_larger}"
    )
    max_exp = bucket_exponent_sql(min_overlap_smaller)
    min_exp = bucket_exponent_sql(min_overlap_sql(smaller_ratio, min_overlap_larger))
    bucket_options = with_sql_columns(
        eligible, way=f"explode(sequence({min_exp}, {max_exp}))"
    )
    bucket_options = with_sql_columns(
        bucket_options, n_classes="if(way < 0, 0, shiftleft(1L, way))"
    )
    can_be_smaller = f"way = {max_exp} AND n_shared >= {min_overlap_smaller}"
    return bucket_options.selectExpr(
        "entity_key",
        "holders",
        "size",
        "n_classes",
        f"n_left + n_classes - {min_overlap_larger} AS as_larger",
        f"if({can_be_smaller}, n_left + n_classes - {min_overlap_smaller}, -1) AS as_smaller",
    )
