"""Tests for graph algorithms: agreement with brute-force results and pass counts on long chains."""

import random
from collections import Counter
from pathlib import Path

import pytest

from idloom.functions.frames import create_local_df
from idloom.graph.assignment import maximum_matching
from idloom.graph.components import EDGES_PER_BATCH, connected_components
from idloom.graph.elimination import resolve_by_elimination
from idloom.graph.nearest import nearest_markers
from idloom.jobs import tangles
from idloom.sources import workspace
from tests import brute_force
from tests.brute_force import entity_of, group_by_key
from tests.support import (
    MARKER,
    PROBE,
    SOURCE,
    make_df,
    read_rows,
    registry_row,
    collect_multiset,
)


def make_chain(prefix, first_entity, length):
    """Return the (ID, entity) edges of a path graph: the first ID has one entity, each later ID connects one more."""
    return {
        (f"{prefix}{n}", first_entity + offset)
        for n in range(length)
        for offset in (n - 1, n)
        if offset >= 0
    }


def make_random_pairs(seed, n_ids, n_entities, degrees):
    rng = random.Random(seed)
    return {
        (f"r{n}", entity)
        for n in range(n_ids)
        for entity in rng.sample(range(n_entities), rng.choice(degrees))
    }


def make_chain_graph(seed, n_junctions, n_chains):
    """Build variable-length chains between junction nodes, with loops, parallel chains, dead ends and a cycle."""
    rng = random.Random(seed)
    pairs = {(f"ring{n}", -1 - i % 5) for n in range(5) for i in (n, n + 1)}
    for chain_no in range(1, n_chains + 1):
        parity = rng.randrange(2)
        length = rng.choice([1, 1, 2, 2, 3, 4, 5, 8, 21])
        junction_offset = chain_no % 4 * n_junctions
        nodes = [
            junction_offset + rng.randrange(n_junctions),
            *range(1000 * chain_no, 1000 * chain_no + length),
        ]
        if rng.random() < 0.7:
            nodes[-1] = junction_offset + rng.randrange(n_junctions)
        for i in range(length):
            id_, entity = (
                nodes[i : i + 2] if (i + parity) % 2 else nodes[i : i + 2][::-1]
            )
            pairs.add((f"t{id_}", entity))
    return pairs


@pytest.fixture
def written(monkeypatch):
    """Record the directories of the scratch tables written during the test, one per pass."""
    paths, original_write = [], workspace._write
    monkeypatch.setattr(
        workspace,
        "_write",
        lambda df, path, *args: paths.append(path) or original_write(df, path, *args),
    )
    return paths


def partition_by_label(labels):
    return {
        frozenset(members)
        for members in group_by_key((label, node) for node, label in labels).values()
    }


def assert_maximum_matching(matching, pairs):
    assert set(matching) <= pairs
    max_size = brute_force.maximum_matching_size(pairs)
    assert (
        len(matching)
        == len({id_ for id_, _ in matching})
        == len({entity for _, entity in matching})
        == max_size
    )


@pytest.mark.parametrize("batch_edges", [EDGES_PER_BATCH, 60])
def test_connected_components_of_long_chains_stars_and_cycles(spark, batch_edges):
    node_ids = random.Random(0).sample(range(10**6), 1000)
    index_pairs = [(n, n + 1) for n in range(400)] + [(500, n) for n in range(501, 800)]
    index_pairs += [(800 + n, 800 + n // 5 * 5 + (n + 1) % 5) for n in range(100)] + [
        (950, 951),
        (951, 950),
    ]
    edges = [(node_ids[a], node_ids[b]) for a, b in index_pairs]
    labels = connected_components(
        create_local_df(spark, edges, "a bigint, b bigint"), batch_edges
    ).collect()
    expected = brute_force.find_connected_components(
        {(edge, node) for edge in edges for node in edge}
    )
    assert len(labels) == len(expected)
    assert partition_by_label(labels) == partition_by_label(expected.items())


def test_conflict_clusters(spark, data_dir):
    labels = brute_force.find_connected_components(
        brute_force.read_scope_pairs(data_dir)
    )
    case_variants = group_by_key(
        (row["ext_id"].lower(), row["ext_id"]) for row in read_rows(data_dir, "feed")
    )
    rows_by_component = group_by_key(
        (
            labels[row["entity_key"]],
            (row["row_key"], row["ext_id"].lower(), row["entity_key"]),
        )
        for row in brute_force.read_scope(data_dir)
    )
    expected = Counter()
    for rows in rows_by_component.values():
        keys, ids, entities = map(set, zip(*rows))
        if len(keys) > 1:
            expected[
                min(keys),
                len(keys),
                len(ids),
                len(entities),
                sum(len(case_variants[id_]) for id_ in ids),
            ] += 1
    assert collect_multiset(tangles.conflict_clusters(spark, data_dir)) == expected


def test_entity_clusters(spark, data_dir):
    labels = brute_force.find_connected_components(
        brute_force.read_registry_pairs(data_dir)
    )
    keys_by_label = group_by_key(
        (labels[entity_of(row)], row["row_key"])
        for row in read_rows(data_dir, "registry")
    )
    min_keys = {label: min(keys) for label, keys in keys_by_label.items()}
    sizes = Counter(labels.values())
    expected = Counter(
        (*entity, min_keys[label], sizes[label]) for entity, label in labels.items()
    )
    assert collect_multiset(tangles.entity_clusters(spark, data_dir)) == expected


def test_resolve_by_elimination(spark, data_dir):
    expected = brute_force.match_by_elimination(brute_force.read_scope_pairs(data_dir))
    assert collect_multiset(tangles.resolve_by_elimination(spark, data_dir)) == Counter(
        expected
    )


def test_elimination_propagates_through_chains_and_junctions(spark):
    unresolvable = {
        (f"stuck{n}", 900 + entity) for n in range(3) for entity in range(3)
    }
    pairs = (
        make_chain("long", 100, 300)
        | make_chain("short", 500, 4)
        | {("rival", 502), ("rival", 501)}
        | unresolvable
    )
    pairs |= make_chain_graph(1, 12, 160)
    scope_df = create_local_df(spark, pairs, "match_key string, entity_key bigint")
    assert collect_multiset(resolve_by_elimination(scope_df)) == Counter(
        brute_force.match_by_elimination(pairs)
    )


def test_nearest_marker(spark, data_dir):
    marker_type_key = brute_force.lookup_key(data_dir, "entity_types", "Marker")
    expected = brute_force.find_nearest_markers(
        brute_force.read_registry_pairs(data_dir), marker_type_key
    )
    assert collect_multiset(tangles.nearest_marker(spark, data_dir)) == Counter(
        expected
    )


def test_nearest_marker_breaks_ties_by_smallest_key(spark):
    probes = (
        make_chain("long", 300, 41)
        | {("end", 340)}
        | make_chain("short", 100, 3)
        | make_chain("adrift", 200, 7)
    )
    probes |= make_chain_graph(2, 8, 100)
    edges = [(id_, entity, PROBE) for id_, entity in sorted(probes)]
    edges += [(f"t{n}", 50 - n, MARKER) for n in (1, 2, 9, 17)]
    edges += [
        ("long0", 2**60 + 3, MARKER),
        ("end", 2**60 + 1, MARKER),
        ("short0", 0, MARKER),
    ]
    rows = [
        registry_row(key, id_, entity, SOURCE, type_key)
        for key, (id_, entity, type_key) in enumerate(edges)
    ]
    expected = brute_force.find_nearest_markers(
        {(id_, (type_key, entity)) for id_, entity, type_key in edges}, MARKER
    )
    assert (PROBE, 320, 21, 2**60 + 1) in expected
    assert collect_multiset(
        nearest_markers(make_df(spark, "registry", rows), [MARKER])
    ) == Counter(expected)


def test_long_branched_chain_converges_in_few_passes_and_cleans_up_scratch_tables(
    spark, written
):
    length = 60_000
    branches = {
        (f"side{n}", entity) for n in range(0, length, 3) for entity in (n, -1 - n)
    }
    pairs_df = create_local_df(
        spark, make_chain("", 0, length) | branches, "id string, entity bigint"
    )
    depths = {
        entity: entity + 1 if entity >= 0 else 1 - entity
        for _, entity in make_chain("", 0, length) | branches
    }

    resolved_df = resolve_by_elimination(pairs_df.toDF("match_key", "entity_key"))
    assert {row.entity_key: row.round_no for row in resolved_df.collect()} == depths

    probes_df = pairs_df.selectExpr(
        "id AS ext_id", "entity AS entity_key", f"{PROBE}L AS entity_type_key"
    )
    registry_df = probes_df.union(
        create_local_df(spark, [("0", 7, MARKER)], probes_df.schema.toDDL())
    )
    nearest_df = nearest_markers(
        registry_df.selectExpr("*", "xxhash64(*) AS row_key", "1L AS namespace_key"),
        [MARKER],
    )
    assert {
        row.entity_key: row.hops
        for row in nearest_df.filter("marker_key = 7").collect()
    } == depths

    matching = maximum_matching(pairs_df).collect()
    assert (
        len(matching)
        == len({id_ for id_, _ in matching})
        == len({entity for _, entity in matching})
        == len(depths)
    )
    assert len(written) < 150 and sum(Path(path).exists() for path in written) == 3


def test_nearest_marker_is_null_without_marker_type(spark):
    df = make_df(
        spark,
        "registry",
        [registry_row(1, "a", 1), registry_row(2, "A", 2, SOURCE, PROBE)],
    )
    assert collect_multiset(nearest_markers(df, [])) == Counter(
        [(MARKER, 1, None, None), (PROBE, 2, None, None)]
    )


def test_max_link_matching(spark, data_dir):
    feed_ids = {row["ext_id"].lower() for row in read_rows(data_dir, "feed")}
    pairs = {
        pair for pair in brute_force.read_scope_pairs(data_dir) if pair[0] in feed_ids
    }
    rows = tangles.max_link_matching(spark, data_dir).collect()
    matching = [
        (row.match_key, row.entity_key) for row in rows if row.entity_key is not None
    ]
    assert_maximum_matching(matching, pairs)
    expected = Counter(
        (id_, len(entities), len(matching))
        for id_, entities in group_by_key(pairs).items()
    )
    assert (
        Counter((row.match_key, row.n_candidates, row.n_assigned) for row in rows)
        == expected
    )


@pytest.mark.parametrize(
    "pairs",
    [
        make_random_pairs(1, 300, 300, [1, 2, 3, 4]),
        make_random_pairs(2, 300, 200, [2, 3]),
        {(f"ring{n}", i % 400) for n in range(400) for i in (n, n + 1)},
        make_random_pairs(3, 8, 8, [3])
        | {(f"ring{n}", 50 + i % 3) for n in range(3) for i in (n, n + 1)},
        make_chain_graph(3, 4, 70),
    ],
    ids=[
        "balanced",
        "too few entities",
        "nothing forced",
        "no chains",
        "chains between junctions",
    ],
)
def test_matching_is_maximum_when_greedy_is_suboptimal(spark, pairs):
    matching_df = maximum_matching(
        create_local_df(spark, sorted(pairs), "id string, entity bigint")
    )
    assert_maximum_matching([tuple(row) for row in matching_df.collect()], pairs)
