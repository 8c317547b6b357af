"""Cluster near-duplicate embeddings by cosine similarity using a random-projection forest.

Each tree node splits its vectors with a random hyperplane and routes those near the plane to both
children (spill trees; Liu et al., 2004). Vectors in the same leaf are compared exactly. Hyperplanes
pass through the origin and are derived from the node ID, so no fitting is needed, any task can
recompute a vector's leaves, and the probability of missing a pair depends only on its angle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from math import acos, ceil, cos, erf, log, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from idloom.functions.frames import aggregate, with_sql_columns, union_by_name
from idloom.graph.components import label_local_components, find_connected_components
from idloom.llm.arrays import mix64, run_offsets
from idloom.llm.batches import Columns, flat_map_batches, map_groups
from idloom.llm.corpus import left_join_by_id, deduplicate_by_id
from idloom.llm.tiles import TILE_PAIR_KEYS, assign_tile_pairs
from idloom.operators.skew import salted_join
from idloom.sources.workspace import (
    freeing_scratch,
    materialize,
    materialize_with_count,
    releasing_shuffles,
)

# Size of the hyperplane pool shared by all nodes.
_N_PLANES = 512
# A node ID packs the vector dimension, tree index and path from the root. The last two use these bit widths.
_TREE_BITS, _PATH_BITS = 12, 34


@dataclass(frozen=True)
class Forest:
    """Spill trees of equal `depth`. A unit vector goes to both children if its projection is within `spill` of zero."""

    n_trees: int
    depth: int
    spill: float

    @classmethod
    def plan(
        cls,
        n_vectors: int,
        threshold: float,
        leaf_size: int,
        spill: float,
        miss_rate: float,
    ) -> "Forest":
        """Choose the depth to reach `leaf_size` and the tree count to meet `miss_rate` for pairs at `threshold`."""
        shrink_factor = 2 / (1 + erf(spill / sqrt(2)))
        depth = min(
            max(1, ceil(log(max(n_vectors, 1) / leaf_size, shrink_factor))),
            _PATH_BITS - 1,
        )
        angle = acos(threshold)
        angle_grid = (np.arange(1000) + 0.5) / 1000 * angle / 2
        split_probability = (
            angle / pi * np.exp(-0.5 * (spill / np.sin(angle_grid)) ** 2).mean()
        )
        tree_miss_rate = max(1 - (1 - split_probability) ** depth, 1e-12)
        return cls(ceil(log(miss_rate) / log(tree_miss_rate)), depth, spill)

    def leaves(
        self, unit_vectors: np.ndarray, planes: np.ndarray, n_trees: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (row indices, leaf IDs) for the leaves reached in the first `n_trees`. Leaf IDs increase by tree."""
        rows, leaves = [], []
        for tree in range(n_trees):
            root = ((unit_vectors.shape[1] << _TREE_BITS) + tree) << _PATH_BITS
            row_idx = np.arange(len(unit_vectors))
            path = np.ones(len(unit_vectors), np.int64)
            for _ in range(self.depth):
                # Sum row by row so that a vector's routing does not depend on its batch.
                projection = (
                    unit_vectors[row_idx] * planes[mix64(root + path) % _N_PLANES]
                ).sum(axis=1)
                left = projection <= self.spill
                right = projection >= -self.spill
                row_idx = np.append(row_idx[left], row_idx[right])
                path = np.append(2 * path[left], 2 * path[right] + 1)
            rows.append(row_idx)
            leaves.append(root + path)
        return np.concatenate(rows), np.concatenate(leaves)


def group_similar_vectors(
    rows: DataFrame,
    threshold: float = 0.9,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    leaf_size: int = 768,
    spill: float = 0.1,
    miss_rate: float = 1e-4,
) -> DataFrame:
    """Cluster vectors by linking pairs whose double-precision cosine similarity is at least `threshold`.

    Adds or replaces these columns: `n_links` (number of directly linked vectors), `component_id` (the
    smallest integer ID in the connected component) and `kept` (true for the vector with that ID).
    There are no false positives. A pair exactly at the threshold is missed with probability
    `miss_rate`, and more similar pairs far less often. Links are counted within each task, so the full
    edge list is never materialized. Oversized leaves are split across tasks, never truncated.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked,
    nor are vectors of different dimensions. Rows are deduplicated by ID first (see `deduplicate_by_id`).
    Rows with a null ID are kept and have no component. Empty input produces an empty result.
    """
    if not 0 < threshold < 1:
        raise ValueError("The threshold must lie between 0 and 1")
    rows = deduplicate_by_id(rows, id_column, vector_column)
    is_float32 = rows.select(vector_column).dtypes[0][1] == "array<float>"
    vector = (
        col(vector_column) if is_float32 else col(vector_column).cast("array<double>")
    )
    is_valid = "id IS NOT NULL AND exists(vector, x -> x <> 0) AND forall(vector, x -> abs(x) < double('inf'))"
    vectors = rows.select(
        vector.alias("vector"), col(id_column).cast("long").alias("id")
    ).filter(is_valid)
    with releasing_shuffles(rows.sparkSession):
        components_df = _find_similarity_components(
            vectors, threshold, leaf_size, spill, miss_rate
        )
    vector_id = col(id_column).cast("long")
    component_id = coalesce("component_id", vector_id)
    return left_join_by_id(rows, id_column, components_df).withColumns(
        {
            "n_links": coalesce("n_links", lit(0)),
            "component_id": component_id,
            "kept": component_id.eqNullSafe(vector_id),
        }
    )


@freeing_scratch
def _find_similarity_components(
    vectors: DataFrame, threshold: float, leaf_size: int, spill: float, miss_rate: float
) -> DataFrame:
    """Return `n_links` and `component_id` for each `id` with at least one link."""
    vectors, n_vectors = materialize_with_count(vectors)
    forest = Forest.plan(n_vectors, threshold, leaf_size, spill, miss_rate)
    assignments_df = materialize(
        flat_map_batches(
            vectors, partial(_route_to_leaves, forest), "bucket long, id long"
        )
    )

    cliques_df = materialize(
        _find_pivot_cliques(assignments_df, vectors, threshold, 2 * leaf_size)
    )
    members_df = with_sql_columns(
        assignments_df.join(cliques_df, "id", "left"),
        family="coalesce(family, id)",
        weight="1",
    )
    tile_pairs_df = assign_tile_pairs(members_df, 2 * leaf_size).join(vectors, "id")
    tile_links_df = map_groups(
        tile_pairs_df,
        TILE_PAIR_KEYS,
        partial(_compare_tile_pairs, forest, threshold),
        "id long, n_links long, family long",
    )
    clique_degrees_df = aggregate(cliques_df, ["family"], n_links="count(*) - 1")
    links_df = materialize(
        union_by_name(
            tile_links_df, salted_join(cliques_df, clique_degrees_df, ["family"])
        )
    )

    components_df = find_connected_components(
        links_df.selectExpr("id AS a", "family AS b")
    ).toDF("id", "component_id")
    return aggregate(links_df, ["id"], n_links="sum(n_links)").join(components_df, "id")


def _find_pivot_cliques(
    assignments_df: DataFrame, vectors: DataFrame, threshold: float, max_leaf_size: int
) -> DataFrame:
    """Assign a clique ID (`family`) to each vector within half the threshold angle of an oversized leaf's pivot.

    Every pair in a clique is guaranteed to meet the threshold, so large groups of duplicates are counted
    without pairwise comparisons. The pivot is a pseudo-random leaf member, so it likely belongs to such a group.
    """
    min_cosine = cos(acos(threshold) / 2) + 1e-9

    def filter_near_pivot(
        vectors: pa.Array, pivots: pa.Array, ids: pa.Array, clique_ids: pa.Array
    ) -> Iterator[Columns]:
        for indices in _group_by_dimension(vectors):
            near_indices = indices[
                (
                    _l2_normalise(vectors.take(indices))
                    * _l2_normalise(pivots.take(indices))
                ).sum(axis=1)
                >= min_cosine
            ]
            yield ids.take(near_indices), clique_ids.take(near_indices)

    leaves_df = aggregate(
        assignments_df, ["bucket"], n="count(*)", family="min_by(id, xxhash64(id))"
    )
    oversized_df = materialize(leaves_df.filter(f"n > {max_leaf_size}").drop("n"))
    candidates_df = materialize(
        salted_join(assignments_df, oversized_df, ["bucket"])
        .select("id", "family")
        .distinct()
    )
    pivots_df = vectors.selectExpr("id AS family", "vector AS centre").join(
        oversized_df, "family", "left_semi"
    )
    pairs_df = salted_join(
        candidates_df.join(vectors, "id"), pivots_df, ["family"], like=candidates_df
    )
    near_pivot_df = flat_map_batches(
        pairs_df.select("vector", "centre", "id", "family"),
        filter_near_pivot,
        "id long, family long",
    )
    return aggregate(near_pivot_df, ["id"], family="min_by(family, xxhash64(family))")


def _route_to_leaves(
    forest: Forest, vectors: pa.Array, ids: pa.Array
) -> Iterator[Columns]:
    for indices in _group_by_dimension(vectors):
        unit_vectors = _l2_normalise(vectors.take(indices))
        row_idx, leaf_ids = forest.leaves(
            unit_vectors, _random_hyperplanes(unit_vectors.shape[1]), forest.n_trees
        )
        yield leaf_ids, ids.take(indices[row_idx])


def _compare_tile_pairs(
    forest: Forest, threshold: float, members: pa.RecordBatch
) -> Columns:
    """For each tile pair, return the ID, new link count and local component ID of every vector with new links."""
    column_names = *TILE_PAIR_KEYS, "tile", "family", "id"
    leaf_ids, low_tile, high_tile, tile, clique_ids, ids = (
        members[name].to_numpy() for name in column_names
    )
    results = [np.empty((3, 0), np.int64)]
    for start, end in pairwise(run_offsets(leaf_ids, low_tile, high_tile)):
        group = slice(start, end)
        unit_vectors = _l2_normalise(members["vector"][group])
        low_idx, high_idx = (
            np.flatnonzero(tile[group] == side[start]) for side in (low_tile, high_tile)
        )
        a, b = np.nonzero(unit_vectors[low_idx] @ unit_vectors[high_idx].T >= threshold)
        a, b = low_idx[a], high_idx[b]
        is_candidate = (clique_ids[group][a] != clique_ids[group][b]) & (
            (a < b) | (low_tile[start] != high_tile[start])
        )
        if not is_candidate.any():
            continue
        a, b = a[is_candidate], b[is_candidate]
        is_new = ~_shares_earlier_leaf(forest, unit_vectors, a, b, leaf_ids[start])
        a, b = a[is_new], b[is_new]
        n_links = np.bincount(a, minlength=len(unit_vectors)) + np.bincount(
            b, minlength=len(unit_vectors)
        )
        results.append(
            np.stack(
                [
                    ids[group],
                    n_links,
                    ids[group][label_local_components(len(unit_vectors), a, b)],
                ]
            )[:, n_links > 0]
        )
    return list(np.concatenate(results, axis=1))


def _shares_earlier_leaf(
    forest: Forest, unit_vectors: np.ndarray, a: np.ndarray, b: np.ndarray, leaf_id: int
) -> np.ndarray:
    """Return a mask of the pairs that also share a leaf with a lower ID, where their link is counted instead."""
    is_paired = np.zeros(len(unit_vectors), bool)
    is_paired[a] = is_paired[b] = True
    tree = (leaf_id >> _PATH_BITS) - (unit_vectors.shape[1] << _TREE_BITS)
    row_idx, leaf_ids = forest.leaves(
        unit_vectors[is_paired], _random_hyperplanes(unit_vectors.shape[1]), tree + 1
    )
    row_idx = row_idx[leaf_ids < leaf_id]
    leaf_ids = leaf_ids[leaf_ids < leaf_id]
    order = np.argsort(leaf_ids)
    shares_leaf = np.zeros((is_paired.sum(),) * 2, bool)
    for leaf_rows in np.split(row_idx[order], run_offsets(leaf_ids[order])[1:-1]):
        if len(leaf_rows) > 1:
            shares_leaf[leaf_rows] |= (
                np.bincount(leaf_rows, minlength=len(shares_leaf)) > 0
            )
    compact_idx = np.cumsum(is_paired) - 1
    return shares_leaf[compact_idx[a], compact_idx[b]]


def _random_hyperplanes(dimension: int) -> np.ndarray:
    return np.random.default_rng(dimension).standard_normal((_N_PLANES, dimension))


def _group_by_dimension(vectors: pa.Array) -> list[np.ndarray]:
    dimensions = vectors.value_lengths().to_numpy()
    return [
        np.flatnonzero(dimensions == dimension) for dimension in np.unique(dimensions)
    ]


def _l2_normalise(vectors: pa.Array) -> np.ndarray:
    """L2-normalise vectors of equal dimension, rescaling them first to avoid overflow when squaring."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))
