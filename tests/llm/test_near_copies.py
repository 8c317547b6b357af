"""Test text and embedding near-duplicate detection against brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from idloom.functions.frames import create_local_df
from idloom.llm import jobs
from idloom.llm.embedding_dedup import Forest, group_similar_vectors
from idloom.llm.order_minhash import (
    _aligns_within,
    has_common_subsequence,
    group_near_copies,
    order_minhash,
    build_shingles,
)
from idloom.llm.tiles import TILE_PAIR_KEYS, assign_tile_pairs
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
    read_sample_column,
)


def lcs_length(a, b):
    """Return the longest common subsequence length, computing the full DP table column by column (Allison and Dix, 1986)."""
    position_masks, row = {}, 0
    for i, symbol in enumerate(a):
        position_masks[symbol] = position_masks.get(symbol, 0) | 1 << i
    for symbol in b:
        combined_mask = row | position_masks.get(symbol, 0)
        row = combined_mask & (combined_mask ^ (combined_mask - (row << 1 | 1)))
    return row.bit_count()


def label_components(node_ids, edges):
    components = {node_id: {node_id} for node_id in node_ids}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node_id: min(members) for node_id, members in components.items()}


def cluster_near_duplicates(texts):
    words = {
        doc_id: text.encode().lower().split()
        for doc_id, text in texts.items()
        if text and text.encode().split()
    }
    shingles = {
        doc_id: [hash(tuple(w[i : i + 5])) for i in range(max(1, len(w) - 4))]
        for doc_id, w in words.items()
    }
    shingle_sets = {doc_id: set(sequence) for doc_id, sequence in shingles.items()}

    def is_near_duplicate(a, b):
        if (
            shingle_sets[a].isdisjoint(shingle_sets[b])
            or not 0.79 < len(shingles[a]) / len(shingles[b]) < 1.26
        ):
            return False
        n_matches = lcs_length(shingles[a], shingles[b])
        return 5 * n_matches >= 4 * (len(shingles[a]) + len(shingles[b]) - n_matches)

    return label_components(
        texts, (pair for pair in combinations(shingles, 2) if is_near_duplicate(*pair))
    )


def apply_random_edits(text, n_edits, seed):
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        i = rng.randrange(len(words))
        words[i : i + rng.randrange(2)] = [
            f"new{rng.randrange(10**6)}"
        ] * rng.randrange(2)
    return " ".join(words)


def make_embeddings_df(spark, vectors, element_type="float"):
    return create_local_df(
        spark, list(enumerate(vectors)), f"vec_id long, embedding array<{element_type}>"
    ).repartition(3)


def compute_expected_vector_clusters(embeddings):
    unit_vectors = embeddings.astype(np.float64) / np.linalg.norm(
        embeddings.astype(np.float64), axis=1, keepdims=True
    )
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    components = label_components(range(len(embeddings)), zip(*np.nonzero(adjacency)))
    return {
        vec_id: (adjacency[vec_id].sum() - 1, component, vec_id == component)
        for vec_id, component in components.items()
    }


def test_band_widening_matches_exact_lcs():
    rng = np.random.default_rng(1)
    for _ in range(300):
        a = rng.integers(rng.integers(2, 60), size=rng.integers(20, 200))
        b = np.roll(a, rng.integers(len(a)))[rng.random(len(a)) < 0.9]
        expected_length = lcs_length(a.tolist(), b.tolist())
        assert [
            has_common_subsequence(a, b, expected_length + delta, first_gaps=1)
            for delta in (-3, 0, 1)
        ] == [True, True, False]


def test_long_rotated_sequence_aligns_in_narrow_band(monkeypatch):
    alignment_spy = Mock(wraps=_aligns_within)
    monkeypatch.setattr("idloom.llm.order_minhash._aligns_within", alignment_spy)
    sequence = np.arange(200_000)
    assert has_common_subsequence(sequence, np.roll(sequence, 300), 180_000)
    assert [call.args[-1] for call in alignment_spy.call_args_list] == [512]


def test_banded_alignment_matches_exact_lcs():
    rng = np.random.default_rng(0)
    for _ in range(1500):
        a, b = (
            rng.integers(rng.integers(1, 9), size=rng.integers(1, 25)) for _ in range(2)
        )
        expected_length = lcs_length(a.tolist(), b.tolist())
        assert has_common_subsequence(
            a, b, expected_length
        ) and not has_common_subsequence(a, b, expected_length + 1)


def test_sketches_are_sensitive_to_order_and_repetition():
    passages = [generate_text(seed, 40) for seed in range(12)]
    texts = [
        " ".join(variant)
        for variant in (
            passages,
            [apply_random_edits(" ".join(passages), 3, 0)],
            passages[::-1],
            passages * 3,
        )
    ]
    sketches = order_minhash(build_shingles(pa.array(texts), 5), 400, 4)
    _, edited_similarity, reordered_similarity, repeated_similarity = (
        sketches == sketches[0]
    ).mean(axis=1)
    assert (
        edited_similarity > 0.7
        and reordered_similarity < 0.1
        and repeated_similarity < 0.1
    )


@pytest.mark.parametrize("tile_shingles", [2**19, 3000])
def test_text_clusters_match_brute_force(spark, as_on_a_cluster, tile_shingles):
    edit_chain = [generate_text(1, 200)]
    for step in range(12):
        edit_chain.append(apply_random_edits(edit_chain[-1], 3, step))
    dense_cluster = [
        apply_random_edits(generate_text(2, 120), i % 7, i) for i in range(150)
    ]
    shared_prefix_texts = [
        f"{generate_text(3, 100)} {generate_text(100 + i // 2, 30)} {i}"
        for i in range(80)
    ]
    halves = generate_text(4, 100), generate_text(5, 100)
    texts = [
        *EDGE_CASE_TEXTS,
        *edit_chain,
        *dense_cluster,
        *shared_prefix_texts,
        " ".join(halves),
        " ".join(halves[::-1]),
        "X\n",
        *EDGE_CASE_TEXTS,
    ]
    random.Random(0).shuffle(texts)
    rows = collect_by_id(
        group_near_copies(make_documents_df(spark, texts), tile_shingles=tile_shingles)
    )
    assert {
        doc_id: row.class_id for doc_id, row in rows.items()
    } == cluster_near_duplicates(dict(enumerate(texts)))
    assert all(row.kept == (doc_id == row.class_id) for doc_id, row in rows.items())


def test_long_texts_are_compared_without_truncation(spark):
    prefix = generate_text(1, 100_000)
    texts = [
        f"{prefix} {generate_text(2, 100_000)}",
        f"{prefix} {generate_text(3, 100_000)}",
        apply_random_edits(f"{prefix} {generate_text(2, 100_000)}", 900, 0),
    ]
    assert [
        row.class_id
        for _, row in sorted(
            collect_by_id(group_near_copies(make_documents_df(spark, texts))).items()
        )
    ] == [0, 1, 0]


def test_sample_text_clusters_match_brute_force(spark, sample_dir):
    actual = {
        doc_id: row.class_id
        for doc_id, row in collect_by_id(
            jobs.near_copy_classes(spark, sample_dir)
        ).items()
    }
    assert actual == cluster_near_duplicates(
        read_sample_column(sample_dir, "documents", "text")
    )


def test_tiling_covers_cross_cluster_pairs_once_with_bounded_replication(spark):
    members_df = spark.range(5020).selectExpr(
        "0L AS bucket", "id", "1 AS weight", "if(id < 5000, 0, id) AS family"
    )
    rows_by_tile_pair = {}
    for row in assign_tile_pairs(members_df, 50).collect():
        rows_by_tile_pair.setdefault(
            tuple(row[name] for name in TILE_PAIR_KEYS), []
        ).append(row)
    pair_counts = Counter(
        frozenset((a.id, b.id))
        for (_, low_tile, high_tile), rows in rows_by_tile_pair.items()
        for a, b in combinations(rows, 2)
        if a.family != b.family and (low_tile == high_tile or a.tile != b.tile)
    )
    assert len(pair_counts) == 5000 * 20 + 190 and set(pair_counts.values()) == {1}
    assert (
        sum(map(len, rows_by_tile_pair.values())) < 7500
        and max(map(len, rows_by_tile_pair.values())) < 110
    )


@pytest.mark.parametrize("leaf_size", [768, 25])
def test_vector_clusters_match_brute_force(spark, as_on_a_cluster, leaf_size):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(200, 24))
    dense_cluster = centroids[0] + rng.normal(size=(300, 24)) * rng.choice(
        [0, 0.05, 0.3], size=(300, 1)
    )
    embeddings = np.vstack(
        [
            centroids,
            dense_cluster,
            np.repeat(centroids[1:60], 3, axis=0) + 0.35 * rng.normal(size=(177, 24)),
        ]
    )
    embeddings = rng.permutation(embeddings).astype(np.float32)
    rows = collect_by_id(
        group_similar_vectors(
            make_embeddings_df(spark, embeddings.tolist()),
            leaf_size=leaf_size,
            miss_rate=1e-7,
        ),
        "vec_id",
    )
    assert {
        vec_id: (row.n_links, row.component_id, row.kept)
        for vec_id, row in rows.items()
    } == compute_expected_vector_clusters(embeddings)


def test_deep_forest_recall_at_similarity_threshold():
    rng = np.random.default_rng(2)
    base_vectors, orthogonal_vectors = np.moveaxis(
        np.linalg.qr(rng.normal(size=(500, 64, 2)))[0], 2, 0
    )
    forest = Forest.plan(10**9, 0.9, 768, 0.1, 0.01)
    hyperplanes = rng.normal(size=(512, 64))
    base_leaves, rotated_leaves = (
        set(zip(*forest.leaves(unit_vectors, hyperplanes, forest.n_trees)))
        for unit_vectors in (
            base_vectors,
            0.9 * base_vectors + 0.19**0.5 * orthogonal_vectors,
        )
    )
    assert len({row for row, _ in base_leaves & rotated_leaves}) >= 0.97 * 500


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ] * 2
    valid_vectors = [[1e300, 1e300], [1e-300, 1e-300], [1.0, 1.0, 0.0], [-1.0, -1.0]]
    rows = collect_by_id(
        group_similar_vectors(
            make_embeddings_df(spark, invalid_vectors + valid_vectors, "double")
        ),
        "vec_id",
    )
    assert {
        vec_id: row.component_id
        for vec_id, row in rows.items()
        if row.n_links or not row.kept
    } == {12: 12, 13: 12}


def test_sample_vector_clusters_match_brute_force(spark, sample_dir):
    embeddings = np.array(
        [
            vector
            for _, vector in sorted(
                read_sample_column(sample_dir, "embeddings", "embedding").items()
            )
        ]
    )
    actual = collect_by_id(jobs.vector_components(spark, sample_dir), "vec_id")
    assert {
        vec_id: row[1:] for vec_id, row in actual.items()
    } == compute_expected_vector_clusters(embeddings)
