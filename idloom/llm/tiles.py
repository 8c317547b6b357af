"""Splits skewed buckets in a near-duplicate search across tasks without losing candidate pairs."""

from pyspark.sql import DataFrame

from idloom.functions.frames import aggregate, with_sql_columns
from idloom.operators.skew import salted_join
from idloom.sources.workspace import materialize

TILE_PAIR_KEYS = ["bucket", "low_tile", "high_tile"]


def assign_tile_pairs(members: DataFrame, tile_weight: int) -> DataFrame:
    """Partition each bucket into tiles so that any two members of different families share exactly one tile pair.

    `members` has the columns `bucket`, `id`, `weight` and `family`; members of one family need no comparison.
    Bucket skew usually comes from a single very large family. That family's tiles are not paired with
    each other, so the cost is linear rather than quadratic in its size.

    Returns the `TILE_PAIR_KEYS` columns plus `id`, `family` and `tile`.
    """
    family_weights = aggregate(members, ["bucket", "family"], weight="sum(weight)")
    bucket_stats = aggregate(
        family_weights,
        ["bucket"],
        largest="max(struct(weight, family))",
        total="sum(weight)",
    )
    core_weight_sql = f"if(largest.weight > {tile_weight}, largest.weight, 0)"
    tile_plans = bucket_stats.filter("total > largest.weight").selectExpr(
        "bucket",
        f"if(largest.weight > {tile_weight}, largest.family, NULL) AS core",
        f"ceil({core_weight_sql} / {tile_weight}) AS n_core",
        f"ceil((total - {core_weight_sql}) / {tile_weight}) AS n_other",
    )
    tiled_members = with_sql_columns(
        salted_join(members, materialize(tile_plans), ["bucket"]),
        tile="if(family = core, n_other + pmod(xxhash64(bucket, id), n_core), pmod(xxhash64(bucket, id), n_other))",
        partner="explode(sequence(0L, n_other + if(family = core, 0, n_core) - 1))",
    )
    tile_pairs = with_sql_columns(
        tiled_members,
        low_tile="least(tile, partner)",
        high_tile="greatest(tile, partner)",
    )
    return tile_pairs.select(*TILE_PAIR_KEYS, "id", "family", "tile")
