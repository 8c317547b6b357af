"""Cheap estimates from Spark's mergeable sketches, which shuffle summaries instead of rows."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame

from idloom.functions.frames import (
    aggregate,
    with_sql_columns,
    create_local_df,
    union_by_name,
)
from idloom.operators.history import get_run_dates
from idloom.operators.matching import add_match_key
from idloom.sources.workspace import materialize

# 2**14 registers or entries give distinct counts a standard error of about 0.8%.
_SKETCH_LG_K = 14
# Tracking this many values keeps the frequency error within 0.03% of the total row count.
_MAX_ITEMS_TRACKED = 10_000
# Frequency sketches are merged in this many groups first, so no task has to merge them all.
_MERGE_GROUPS = 256
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def estimate_namespace_distinct_counts(registry: DataFrame) -> DataFrame:
    """Count rows and estimate distinct IDs and entities per namespace, plus a grand total with a null key."""
    # Values are hashed first because the sketches would skip an empty ID.
    sketches = aggregate(
        add_match_key(registry),
        ["namespace_key"],
        n_rows="count(*)",
        ids=f"hll_sketch_agg(xxhash64(match_key), {_SKETCH_LG_K})",
        entities=f"hll_sketch_agg(xxhash64(entity_type_key, entity_key), {_SKETCH_LG_K})",
    )
    grand_total = aggregate(
        sketches,
        n_rows="coalesce(sum(n_rows), 0)",
        ids="hll_union_agg(ids)",
        entities="hll_union_agg(entities)",
    )
    return union_by_name(sketches, grand_total).selectExpr(
        "namespace_key",
        "n_rows",
        "hll_sketch_estimate(ids) AS approx_ids",
        "hll_sketch_estimate(entities) AS approx_entities",
    )


def estimate_run_overlap(archive: DataFrame) -> DataFrame:
    """Estimate the ID union and intersection sizes for each pair of runs, using one theta sketch per run."""
    sketch_expr = f"theta_sketch_agg(xxhash64(match_key), {_SKETCH_LG_K})"
    sketches = materialize(
        aggregate(add_match_key(archive), ["run_date"], ids=sketch_expr)
    )
    run_pairs = create_local_df(
        archive.sparkSession,
        combinations(get_run_dates(sketches), 2),
        "run_a date, run_b date",
    )
    estimates = with_sql_columns(
        run_pairs.join(sketches.toDF("run_a", "ids_a"), "run_a").join(
            sketches.toDF("run_b", "ids_b"), "run_b"
        ),
        approx_union=f"theta_sketch_estimate(theta_union(ids_a, ids_b, {_SKETCH_LG_K}))",
        in_both="theta_sketch_estimate(theta_intersection(ids_a, ids_b))",
    )
    return estimates.selectExpr(
        "run_a",
        "run_b",
        "approx_union",
        "least(in_both, approx_union) AS approx_shared",
    )


def find_heavy_hitters(registry: DataFrame, min_fraction: float = 0.005) -> DataFrame:
    """Return the IDs and entities that appear in at least `min_fraction` of all rows, with estimated row counts.

    The cutoff is set 10% below `min_fraction` so that estimation error cannot cause false negatives.
    """
    cutoff = 0.9 * min_fraction
    values = add_match_key(registry).selectExpr(
        f"spark_partition_id() % {_MERGE_GROUPS} AS merge_group",
        "stack(2, 'id', match_key, 'entity', concat(entity_type_key, ':', entity_key)) AS (kind, value)",
    )
    sketches = aggregate(
        values,
        ["kind", "merge_group"],
        n_rows="count(*)",
        sketch=f"approx_top_k_accumulate(value, {_MAX_ITEMS_TRACKED})",
    )
    merged = aggregate(
        sketches,
        ["kind"],
        n_rows="sum(n_rows)",
        sketch=f"approx_top_k_combine(sketch, {_MAX_ITEMS_TRACKED})",
    )
    top_k = merged.selectExpr(
        "kind", "n_rows", f"inline(approx_top_k_estimate(sketch, {int(2 / cutoff)}))"
    )
    return top_k.filter(f"count >= {cutoff}D * n_rows").selectExpr(
        "kind", "item AS value", "count AS approx_rows"
    )


def estimate_fanout_quantiles(
    registry: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of rows per entity for each namespace, with the exact entity count and maximum fanout."""
    fractions = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    namespace_stats = aggregate(
        aggregate(
            registry,
            ["namespace_key", "entity_type_key", "entity_key"],
            fanout="count(*)",
        ),
        ["namespace_key"],
        fanouts=f"percentile_approx(fanout, array({fractions}), {_QUANTILE_ACCURACY})",
        n_entities="count(*)",
        max_fanout="max(fanout)",
    )
    return namespace_stats.selectExpr(
        "namespace_key",
        f"inline(arrays_zip(array({', '.join(map(str, percentiles))}), fanouts)) AS (percent, fanout)",
        "n_entities",
        "max_fanout",
    )
