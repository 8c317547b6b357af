"""Tests that check the similarity joins against a brute-force comparison of all pairs."""

import random
from collections import Counter
from itertools import combinations, product

import pytest

from idloom.functions.frames import create_local_df
from idloom.graph.duplicates import plan_merges
from idloom.jobs import review, upkeep
from idloom.operators.similarity import (
    generate_candidate_pairs,
    get_entity_id_pairs,
    find_shared_ids,
    find_similar_entities,
)
from idloom.sources.stored_table import read_published
from idloom.sources.tables import read_table
from tests import brute_force
from tests.brute_force import group_by_key
from tests.support import (
    PROBE,
    SOURCE,
    make_df,
    registry_row,
    collect_multiset,
    write_tables,
)


def expected_similar_pairs(ids_by_entity, threshold=0.5, min_shared=2):
    overlaps = (
        (a, b, len(ids_by_entity[a] & ids_by_entity[b]))
        for a, b in combinations(sorted(ids_by_entity), 2)
    )
    scored_pairs = (
        (a, b, n, n / len(ids_by_entity[a] | ids_by_entity[b]))
        for a, b, n in overlaps
        if n >= min_shared
    )
    return Counter(pair for pair in scored_pairs if pair[3] >= threshold)


def test_ids_at_edit_distance_one_are_found_exactly_once(spark, tmp_path):
    words = [
        "".join(letters)
        for size in range(5)
        for letters in product("aδ\U0001f9ec", repeat=size)
    ]
    registry_ids = [*words[1::2], "z" * 3000]
    feed_ids = [word.upper() for word in words[::2]] + ["z" * 2999, "z" * 2998]
    registry = [
        registry_row(key, ext_id, key) for key, ext_id in enumerate(registry_ids)
    ]
    result_df = review.unmatched_near_ids(
        spark, write_tables(tmp_path, registry=registry, feed=zip(feed_ids * 2))
    )
    expected = [
        (a, b, 1)
        for a in feed_ids
        for b in registry_ids
        if brute_force.is_one_edit_apart(a.lower(), b)
    ]
    assert collect_multiset(result_df) == Counter(expected)


def test_duplicate_marker_candidates(spark, data_dir):
    marker_type_key = brute_force.lookup_key(data_dir, "entity_types", "Marker")
    ids_by_entity = group_by_key(
        (key, id_)
        for id_, (type_key, key) in brute_force.read_registry_pairs(data_dir)
        if type_key == marker_type_key
    )
    expected = expected_similar_pairs(ids_by_entity)
    assert expected
    assert (
        collect_multiset(review.duplicate_marker_candidates(spark, data_dir))
        == expected
    )


@pytest.mark.parametrize(
    ("threshold", "min_shared"), [(0.1, 1), (0.2, 2), (1 / 3, 1), (0.8, 3)]
)
def test_custom_thresholds_match_brute_force(spark, awkward_dir, threshold, min_shared):
    ids_by_entity = group_by_key(
        (key, id_) for id_, (_, key) in brute_force.read_registry_pairs(awkward_dir)
    )
    result_df = find_similar_entities(
        read_table(spark, awkward_dir, "registry"), threshold, min_shared
    )
    assert collect_multiset(result_df) == expected_similar_pairs(
        ids_by_entity, threshold, min_shared
    )


def test_placeholder_ids_count_toward_similarity_but_generate_no_candidates(spark):
    """Generating all candidate pairs for these 50,000 entities would not finish."""
    specific_ids_sql = "concat('a', if(id = 1, 0, id)), concat('b', id)"
    df = spark.range(50_000).selectExpr(
        "id AS entity_key",
        "1L AS namespace_key",
        f"explode(array('0', 'n/a', {specific_ids_sql})) AS ext_id",
    )
    assert collect_multiset(find_similar_entities(df)) == Counter([(0, 1, 3, 0.6)])


def test_frequent_ids_alone_generate_no_candidates(spark):
    """Every marker shares one ID with each of 198 others, and one in a hundred is duplicated."""
    markers_df = spark.range(10_100).selectExpr(
        "id AS entity_key", "if(id < 10000, id, (id - 10000) * 101) AS n"
    )
    ids_sql = "explode(array(concat('a', n % 100), concat('b', n div 100))) AS ext_id"
    df = markers_df.selectExpr("entity_key", "1L AS namespace_key", ids_sql)
    assert (
        generate_candidate_pairs(
            get_entity_id_pairs(df), find_shared_ids(get_entity_id_pairs(df)), 0.5, 2
        ).count()
        == 100
    )
    assert collect_multiset(find_similar_entities(df)) == Counter(
        (101 * n, 10_000 + n, 2, 1.0) for n in range(100)
    )


def test_finds_similar_pairs_among_large_sets_of_unequal_size(spark):
    rng = random.Random(0)
    ids_by_entity = {
        key: set(rng.sample(range(size + size // 3 + 1), size))
        for key, size in enumerate(range(1, 140))
    }
    rows = [
        registry_row(1000 * key + id_, str(id_), key)
        for key, ids in ids_by_entity.items()
        for id_ in ids
    ]
    assert collect_multiset(
        find_similar_entities(make_df(spark, "registry", rows))
    ) == expected_similar_pairs(ids_by_entity)


def test_transitive_duplicates_are_merged_in_registry_copy(spark, tmp_path, output_dir):
    id_entity_pairs = [
        (id_, entity)
        for entity, ids in {7: "ab", 5: "ABcd", 6: "cd", 8: "ax"}.items()
        for id_ in ids
    ]
    rows = [
        registry_row(key, *pair, is_preferred=int(key > 0))
        for key, pair in enumerate(id_entity_pairs)
    ]
    rows += [registry_row(20, "a", 7, SOURCE, PROBE)]
    merges_df = upkeep.merge_duplicate_markers(
        spark, write_tables(tmp_path / "tables", registry=rows), output_dir=output_dir
    )
    assert [row.kept_key for row in merges_df.orderBy("row_key").collect()] == [
        2,
        1,
        2,
        1,
        4,
        5,
        4,
        5,
    ]
    expected = [registry_row(1, "b", 5), rows[2], *rows[4:6], *rows[8:]]
    assert collect_multiset(
        read_published(spark, f"{output_dir}/registry_copy")
    ) == Counter(expected)


def test_plan_merges_scans_entity_id_pairs_three_times(spark, as_on_a_cluster, scans):
    """Expect one scan each to aggregate by entity, count entities per ID, and select the shared IDs."""
    id_entity_pairs = [
        (id_, entity)
        for entity, ids in {1: "ab", 2: "ab", 3: "abc", 4: "cd", 5: "a"}.items()
        for id_ in ids
    ]
    merges_df = plan_merges(
        make_df(
            spark,
            "registry",
            [registry_row(key, *pair) for key, pair in enumerate(id_entity_pairs)],
        )
    )
    assert collect_multiset(merges_df, "old_entity_key", "new_entity_key") == {
        (1, 1): 2,
        (2, 1): 2,
        (3, 1): 3,
    }
    assert scans["entity_key", "id"] == 3


def test_plan_merges_handles_nulls_and_duplicate_rows(spark):
    """A null ID counts toward the set size, but counts as shared only between identical sets."""
    ids_by_entity = {
        1: ["a", None],
        2: ["A", None],
        3: ["", "b"],
        4: ["", "b", "c", None],
        None: ["", "b"],
    }
    ids_by_entity |= {
        5: ["d", "e"],
        6: ["d", "e", "f", "g", None],
        7: ["h"],
        8: ["h"],
        9: ["a", "i", None],
    }
    rows = [
        (10 * (key or 0) + i, key, 1, id_, None)
        for key, ids in ids_by_entity.items()
        for i, id_ in enumerate(ids)
    ]
    schema = "row_key bigint, entity_key bigint, namespace_key bigint, ext_id string, is_preferred int"
    expected = [(10, 1, 1, 10), (20, 2, 1, 10), (30, 3, 3, 30), (31, 3, 3, 31)]
    expected += [(40, 4, 3, 30), (41, 4, 3, 31), (42, 4, 3, 42)]
    assert collect_multiset(
        plan_merges(create_local_df(spark, rows * 2, schema))
    ) == Counter(expected * 2)
    assert plan_merges(create_local_df(spark, [], schema)).isEmpty()


def test_merges_50000_duplicate_markers_without_enumerating_pairs(spark):
    columns = (
        "id AS row_key",
        "id div 2 AS entity_key",
        "1L AS namespace_key",
        "string(id % 2) AS ext_id",
    )
    merges_df = plan_merges(
        spark.range(100_000).selectExpr(*columns, "1 AS is_preferred")
    )
    assert collect_multiset(merges_df, "new_entity_key", "kept_key") == {
        (0, 0): 50_000,
        (0, 1): 50_000,
    }
