"""Near-duplicate clustering with Order MinHash (Marcais et al., "Locality-sensitive hashing for the edit distance", 2019).

Each text is represented as a sequence of word shingles, labelled with their occurrence index. A sketch
holds the lowest-ranked shingles under a random permutation, in text order. Two sketches match only if
those shingles occur with the same multiplicity and order, so sketches approximate edit similarity
whereas plain MinHash approximates set similarity. Pairs that share a sketch are verified by alignment.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from math import ceil, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from idloom.functions.frames import aggregate, with_sql_columns
from idloom.graph.components import connected_components, find_connected_components
from idloom.llm.arrays import (
    counts_to_offsets,
    combine_hashes,
    to_list_array,
    mix64,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
)
from idloom.llm.batches import Columns, flat_map_batches, map_groups
from idloom.llm.corpus import as_text, left_join_by_id, deduplicate_by_id
from idloom.llm.tiles import TILE_PAIR_KEYS, assign_tile_pairs
from idloom.llm.units import Words
from idloom.operators.skew import salted_join
from idloom.sources.workspace import (
    freeing_scratch,
    materialize,
    materialize_with_metrics,
    releasing_shuffles,
)

# Comparing a tile builds a pairwise matrix of its texts, so each text counts as at least this many shingles.
_MIN_MEMBER_WEIGHT = 512
_POSITION_MASK = np.uint64(2**32 - 1)
_MAX_MATRIX_CELLS = 2**21
# Initial gap limit for banded alignment, and the factor it grows by on each retry.
_FIRST_GAPS, _WIDENING = 512, 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and recall settings for near-duplicate detection.

    Similarity is the fraction of matching positions in a gapped alignment of two sequences of
    `shingle_words`-word shingles. It equals their multiset Jaccard similarity if no shingles are
    reordered. `miss_rate` is the probability that a pair exactly at `threshold` shares no sketch.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    sketch_shingles: int = 4
    miss_rate: float = 1e-5

    def __post_init__(self) -> None:
        fractions_valid = 0 < self.threshold <= 1 and 0 < self.miss_rate < 1
        if not fractions_valid or min(self.shingle_words, self.sketch_shingles) < 1:
            raise ValueError(f"Out of range: {self}")

    @property
    def n_sketches(self) -> int:
        mismatch_probability = 1 - self.threshold**self.sketch_shingles
        return (
            ceil(log(self.miss_rate) / log(mismatch_probability))
            if mismatch_probability
            else 1
        )

    def matches_needed(self, n_shingles: np.ndarray) -> np.ndarray:
        """Return the number of aligned shingles needed to reach the threshold, given a pair's combined shingle count."""
        return np.ceil(
            n_shingles * self.threshold / (1 + self.threshold) - 1e-9
        ).astype(np.int64)


def group_near_copies(
    docs: DataFrame,
    resemblance: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    tile_shingles: int = 2**19,
) -> DataFrame:
    """Cluster near-duplicates, adding `class_id` (the cluster's smallest integer ID) and `kept` (true for that document).

    Existing columns of those names are overwritten. Words are split on ASCII whitespace and A-Z is lowercased.
    Each task compares at most two tiles of about `tile_shingles`; larger buckets are split, never truncated.

    Texts are processed in full, and a text shorter than a shingle becomes a single shingle. Null or
    blank texts never match. Rows that share an ID are treated as one document (see `deduplicate_by_id`);
    rows with a null ID are kept with a null `class_id`. Empty input produces an empty result.
    """
    docs = deduplicate_by_id(docs, id_column, text_column)
    texts = docs.select(
        as_text(text_column).alias("text"), col(id_column).cast("long").alias("id")
    ).dropna()
    with releasing_shuffles(docs.sparkSession):
        clustered = left_join_by_id(
            docs, id_column, _find_duplicate_classes(texts, resemblance, tile_shingles)
        )
    doc_id = col(id_column).cast("long")
    return clustered.withColumns(
        {"kept": col("class_id").isNull(), "class_id": coalesce("class_id", doc_id)}
    )


class Shingles(NamedTuple):
    """Shingles for a batch of texts. `hashes` encode the content, and `labels` also encode the occurrence index."""

    hashes: np.ndarray
    labels: np.ndarray
    bounds: np.ndarray


def build_shingles(texts: pa.Array, size: int) -> Shingles:
    words = Words(texts, lower=True)
    n_words = np.diff(words.bounds)
    n_shingles = np.maximum(n_words - size + 1, n_words > 0)
    offsets = counts_to_offsets(n_words + size)
    padded = np.zeros(offsets[-1] + size, np.uint64)
    padded[concat_ranges(offsets[:-1], n_words)] = words.hashes
    hashes = combine_hashes(
        [padded[shift : shift + offsets[-1]] for shift in range(size)]
    )[concat_ranges(offsets[:-1], n_shingles)]

    bounds = counts_to_offsets(n_shingles)
    per_text_hashes = hashes + np.repeat(mix64(np.arange(len(texts))), n_shingles)
    order = np.argsort(per_text_hashes, kind="stable")
    occurrence = np.empty(len(order), np.uint64)
    occurrence[order] = concat_ranges(0, np.diff(run_offsets(per_text_hashes[order])))
    return Shingles(hashes, mix64(hashes + occurrence), bounds)


def order_minhash(shingles: Shingles, n_sketches: int, size: int) -> np.ndarray:
    """Return one row of sketch hashes for each text with at least one shingle."""
    starts = shingles.bounds[:-1][np.diff(shingles.bounds) > 0]
    positions = np.arange(len(shingles.labels), dtype=np.uint64)
    sketches = []
    for multiplier in mix64(np.arange(1, n_sketches + 1)) | 1:
        ranks = shingles.labels * multiplier
        ranks &= ~_POSITION_MASK
        ranks |= positions
        min_positions = []
        for _ in range(size):
            min_positions.append(np.minimum.reduceat(ranks, starts) & _POSITION_MASK)
            ranks[min_positions[-1]] |= ~_POSITION_MASK
        sketches.append(
            combine_hashes(mix64(shingles.hashes[np.sort(min_positions, axis=0)]))
            + multiplier
        )
    return np.column_stack(sketches).view(np.int64)


def has_common_subsequence(
    a: np.ndarray, b: np.ndarray, needed: int, first_gaps: int = _FIRST_GAPS
) -> bool:
    """Return whether two sequences have a common subsequence of length `needed`.

    Such an alignment skips at most `len - needed` symbols per sequence, so only that diagonal band is
    computed. Symbols missing from the other sequence and any common prefix or suffix are stripped first.
    Near-duplicates align close to the diagonal, so narrow bands are tried before the full band.
    """
    a, b = a[_isin_sorted(a, b)], b[_isin_sorted(b, a)]
    for _ in range(2):
        n_equal = np.append(a[: len(b)] != b[: len(a)], True).argmax()
        a = a[n_equal:][::-1]
        b = b[n_equal:][::-1]
        needed = needed - n_equal
    if needed <= 0 or needed > min(len(a), len(b)):
        return needed <= 0
    a, b = sorted((a, b), key=len)
    gaps = first_gaps
    while gaps < len(a) - needed:
        if _aligns_within(a, b, needed, gaps):
            return True
        gaps *= _WIDENING
    return _aligns_within(a, b, needed, len(a) - needed)


def _aligns_within(short: np.ndarray, long: np.ndarray, needed: int, gaps: int) -> bool:
    """Return whether `needed` symbols align within a band that allows `gaps` skips in the shorter sequence."""
    lcs_lengths = np.zeros(len(long) + 1, np.int32)
    for i, symbol in enumerate(short):
        low = max(0, i - gaps)
        high = min(len(long), i + len(long) - len(short) + gaps + 1)
        band = np.maximum(
            lcs_lengths[low + 1 : high + 1],
            lcs_lengths[low:high] + (long[low:high] == symbol),
        )
        np.maximum.accumulate(band, out=lcs_lengths[low + 1 : high + 1])
        if not 0 < needed - lcs_lengths[high] < len(short) - i:
            break
    return bool(lcs_lengths[high] >= needed)


@freeing_scratch
def _find_duplicate_classes(
    texts: DataFrame, resemblance: SimilarityConfig, tile_shingles: int
) -> DataFrame:
    """Return `class_id` for every `id` except each cluster's smallest. Identical texts are deduplicated before the search."""
    with_digest = with_sql_columns(texts, digest="unhex(sha2(text, 256))")
    schema = "id long, digest binary, n_shingles long, sketches array<long>"
    sketches = materialize(
        flat_map_batches(with_digest, partial(_compute_sketches, resemblance), schema)
    )
    originals = materialize(aggregate(sketches, ["digest"], original="min(id)"))
    distinct = sketches.join(
        originals.selectExpr("original AS id").hint("merge"), "id", "left_semi"
    )
    clusters = find_connected_components(
        _find_near_duplicate_edges(distinct, texts, resemblance, tile_shingles)
    ).toDF("original", "smallest")
    members = salted_join(
        sketches.select("id", "digest"),
        originals.join(clusters, "original", "left"),
        ["digest"],
    )
    return members.selectExpr("id", "coalesce(smallest, original) AS class_id").filter(
        "id <> class_id"
    )


def _find_near_duplicate_edges(
    sketches: DataFrame,
    texts: DataFrame,
    resemblance: SimilarityConfig,
    tile_shingles: int,
) -> DataFrame:
    """Return enough edges to connect every near-duplicate pair that shares a sketch."""
    exploded = sketches.selectExpr(
        "explode(sketches) AS bucket",
        "id",
        f"greatest(n_shingles, {_MIN_MEMBER_WEIGHT}) AS weight",
    )
    buckets = aggregate(
        exploded,
        ["bucket"],
        n="count(*)",
        total="sum(weight)",
        roster="bit_xor(xxhash64(id))",
    )
    # Near-duplicates share many sketches, so deduplicate buckets that have identical members.
    buckets = aggregate(
        buckets.filter("n > 1"), ["roster", "total"], bucket="min(bucket)"
    )
    buckets, metrics = materialize_with_metrics(
        buckets.selectExpr("bucket", f"ceil(total / {tile_shingles}) AS n_tiles"),
        n_crowded="count_if(n_tiles > 1)",
    )
    members = materialize(salted_join(exploded, buckets, ["bucket"]))
    texts = materialize(
        texts.join(members.select("id").distinct().hint("merge"), "id", "left_semi")
    )

    def verify_candidates(tile_pairs: DataFrame) -> DataFrame:
        return map_groups(
            tile_pairs.join(texts.hint("merge"), "id"),
            TILE_PAIR_KEYS,
            partial(_link_tile_pairs, resemblance),
            "a long, b long",
        )

    tile_expr = "pmod(xxhash64(bucket, id), n_tiles)"
    edges = verify_candidates(
        with_sql_columns(
            members,
            low_tile=tile_expr,
            high_tile=tile_expr,
            tile=tile_expr,
            family="id",
        )
    )
    if not metrics["n_crowded"]:
        return edges

    # Each bucket partitions a large duplicate cluster differently, so edges within tiles have already
    # merged it into one component. Only members of different components need comparing across tiles.
    components = connected_components(edges).toDF("id", "family")
    multi_tile_members = members.filter("n_tiles > 1").drop("n_tiles")
    unmatchable_ids = _find_unmatchable_ids(
        texts.join(multi_tile_members, "id", "left_semi"), resemblance
    )
    candidates = multi_tile_members.join(unmatchable_ids, "id", "left_anti").join(
        components, "id", "left"
    )
    tile_pairs = assign_tile_pairs(
        materialize(with_sql_columns(candidates, family="coalesce(family, id)")),
        tile_shingles,
    )
    return verify_candidates(tile_pairs).union(components)


def _find_unmatchable_ids(texts: DataFrame, resemblance: SimilarityConfig) -> DataFrame:
    """Return the IDs of texts with too many unshared shingles to be a near-duplicate of any other text.

    Such texts inflate a bucket only because they contain a common passage.
    """

    def explode_labels(texts: pa.Array, ids: pa.Array) -> Iterator[Columns]:
        shingles = build_shingles(texts, resemblance.shingle_words)
        text_index = offsets_to_segment_ids(shingles.bounds)
        yield shingles.labels.view(np.int64), ids.take(text_index), np.diff(
            shingles.bounds
        )[text_index]

    occurrences = flat_map_batches(
        texts.select("text", "id"),
        explode_labels,
        "label long, id long, n_shingles long",
    )
    unshared = aggregate(
        occurrences, ["label"], n="count(*)", id="min(id)", n_shingles="min(n_shingles)"
    ).filter("n = 1")
    unshared_counts = aggregate(unshared, ["id", "n_shingles"], n_own="count(*)")
    return unshared_counts.filter(
        f"n_shingles - n_own + 1e-6 < {resemblance.threshold} * n_shingles"
    ).select("id")


def _compute_sketches(
    resemblance: SimilarityConfig, texts: pa.Array, ids: pa.Array, digests: pa.Array
) -> Iterator[Columns]:
    shingles = build_shingles(texts, resemblance.shingle_words)
    n_shingles = np.diff(shingles.bounds)
    non_empty = np.flatnonzero(n_shingles)
    sketches = order_minhash(
        shingles, resemblance.n_sketches, resemblance.sketch_shingles
    )
    sketch_lists = to_list_array(
        sketches.ravel(), np.arange(len(non_empty) + 1) * resemblance.n_sketches
    )
    yield ids.take(non_empty), digests.take(non_empty), n_shingles[
        non_empty
    ], sketch_lists


def _link_tile_pairs(resemblance: SimilarityConfig, members: pa.RecordBatch) -> Columns:
    """Align candidates within each tile pair and return edges from each component to the smallest connected component ID."""
    shingles = build_shingles(members["text"], resemblance.shingle_words)
    sequences = np.split(shingles.hashes, shingles.bounds[1:-1])
    n_shingles = np.diff(shingles.bounds)
    bucket, low_tile, high_tile, tile, component = (
        members[name].to_numpy() for name in (*TILE_PAIR_KEYS, "tile", "family")
    )
    merged = component.copy()
    for start, end in pairwise(run_offsets(bucket, low_tile, high_tile)):
        group = slice(start, end)
        min_matches = resemblance.matches_needed(
            n_shingles[group, None] + n_shingles[group]
        )
        is_candidate = np.triu(
            _count_shared_labels(shingles.labels, shingles.bounds[start : end + 1])
            >= min_matches,
            1,
        )
        if low_tile[start] != high_tile[start]:
            is_candidate &= tile[group, None] != tile[group]
        roots = merged[group]
        for a in np.flatnonzero(is_candidate.any(axis=1)):
            for b in np.flatnonzero(is_candidate[a] & (roots != roots[a])):
                if roots[a] != roots[b] and has_common_subsequence(
                    sequences[start + a], sequences[start + b], min_matches[a, b]
                ):
                    roots[roots == max(roots[a], roots[b])] = min(roots[a], roots[b])
    return component[component != merged], merged[component != merged]


def _count_shared_labels(labels: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Count the labelled shingles shared by each pair of texts, an upper bound on their alignment matches."""
    labels = labels[bounds[0] : bounds[-1]]
    n_texts = len(bounds) - 1
    order = np.argsort(labels)
    doc_freq = np.diff(run_offsets(labels[order]))
    text_index = offsets_to_segment_ids(bounds)[order][
        np.repeat(doc_freq > 1, doc_freq)
    ]
    block, column = np.divmod(
        offsets_to_segment_ids(counts_to_offsets(doc_freq[doc_freq > 1])),
        _MAX_MATRIX_CELLS // n_texts,
    )
    shared_counts = np.zeros((n_texts, n_texts))
    for start, end in pairwise(run_offsets(block)):
        incidence = np.zeros((n_texts, column[end - 1] + 1), np.float32)
        incidence[text_index[start:end], column[start:end]] = 1
        shared_counts += incidence @ incidence.T
    return shared_counts


def _isin_sorted(values: np.ndarray, lookup: np.ndarray) -> np.ndarray:
    lookup = np.sort(lookup)
    return lookup.take(np.searchsorted(lookup, values), mode="clip") == values
