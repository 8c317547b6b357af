"""Tests that sketch-based estimates stay within their documented error bounds."""

from collections import Counter
from itertools import combinations
from pathlib import Path

from idloom.jobs import profiles
from idloom.operators import sketches
from idloom.plans.prescreen import screen_feed, write_scope_filter
from tests import brute_force
from tests.brute_force import entity_of, group_by_key
from tests.support import read_rows


def is_close(estimate, exact, scale=None):
    return abs(estimate - exact) <= max(2, 0.05 * (scale or exact))


def test_namespace_distincts(spark, data_dir):
    registry = read_rows(data_dir, "registry")
    estimates = profiles.approx_namespace_distincts(spark, data_dir).collect()
    assert Counter(row.namespace_key for row in estimates) == Counter(
        {None, *(r["namespace_key"] for r in registry)}
    )
    for estimate in estimates:
        rows = [
            row
            for row in registry
            if estimate.namespace_key in (None, row["namespace_key"])
        ]
        assert estimate.n_rows == len(rows)
        assert is_close(
            estimate.approx_ids, len({row["ext_id"].lower() for row in rows})
        )
        assert is_close(estimate.approx_entities, len(set(map(entity_of, rows))))


def test_run_overlap(spark, data_dir):
    ids = group_by_key(
        (row["run_date"], row["ext_id"].lower())
        for row in read_rows(data_dir, "feed_archive")
    )
    estimates = sorted(profiles.approx_run_overlap(spark, data_dir).collect())
    assert [row[:2] for row in estimates] == list(combinations(sorted(ids), 2))
    for a, b, union, overlap in estimates:
        assert is_close(union, len(ids[a] | ids[b]))
        assert (
            is_close(overlap, len(ids[a] & ids[b]), scale=len(ids[a] | ids[b]))
            and 0 <= overlap <= union
        )


def test_run_overlap_above_sketch_capacity(spark):
    archive_df = spark.range(400_000).selectExpr(
        "date_add(DATE '2024-01-01', int(id % 2)) AS run_date",
        "string(id DIV 2 + id % 2 * 50000) AS ext_id",
    )
    [estimate] = sketches.estimate_run_overlap(archive_df).collect()
    assert is_close(estimate.approx_union, 250_000) and is_close(
        estimate.approx_shared, 150_000
    )


def test_hot_keys(spark, data_dir):
    registry = read_rows(data_dir, "registry")
    exact_counts = Counter(("id", row["ext_id"].lower()) for row in registry)
    exact_counts += Counter(
        ("entity", "{}:{}".format(*entity_of(row))) for row in registry
    )
    estimates = {
        (kind, value): n
        for kind, value, n in profiles.approx_hot_keys(spark, data_dir).collect()
    }
    assert {
        key for key, n in exact_counts.items() if n >= 0.005 * len(registry)
    } <= estimates.keys()
    for key, estimate in estimates.items():
        assert exact_counts[key] >= 0.004 * len(registry) and abs(
            estimate - exact_counts[key]
        ) <= 0.001 * len(registry)


def test_hot_keys_at_threshold_when_cardinality_exceeds_sketch_capacity(spark):
    ext_id_expr = "CASE WHEN id % 200 = 0 THEN '' WHEN id % 252 = 1 THEN 'nearly' ELSE string(id) END AS ext_id"
    entity_exprs = ["1L AS entity_type_key", "greatest(id, 1999) AS entity_key"]
    registry_df = spark.range(0, 400_000, 1, 7).selectExpr(ext_id_expr, *entity_exprs)
    estimates = {
        (kind, value): n
        for kind, value, n in sketches.find_heavy_hitters(registry_df).collect()
    }
    assert estimates.keys() == {("id", ""), ("entity", "1:1999")}
    assert all(abs(n - 2000) <= 400 for n in estimates.values())


def test_fanout_quantiles(spark, data_dir):
    fanouts = Counter(
        (row["namespace_key"], entity_of(row))
        for row in read_rows(data_dir, "registry")
    )
    estimates = profiles.approx_fanout_quantiles(spark, data_dir).collect()
    assert Counter(row[:2] for row in estimates) == Counter(
        {(key, p) for key, _ in fanouts for p in (50, 90, 99)}
    )
    for namespace_key, percentile, fanout, n_entities, max_fanout in estimates:
        values = [n for (key, _), n in fanouts.items() if key == namespace_key]
        assert (n_entities, max_fanout) == (
            len(values),
            max(values),
        ) and fanout in values
        assert (
            100 * sum(value <= fanout for value in values)
            >= (percentile - 0.5) * n_entities
        )
        assert (
            100 * sum(value < fanout for value in values)
            <= (percentile + 0.5) * n_entities
        )


def test_prescreen_has_no_false_negatives(spark, data_dir):
    known_ids = {id_ for id_, _ in brute_force.read_scope_pairs(data_dir)}
    results = profiles.feed_prescreen(spark, data_dir).collect()
    assert Counter(row.ext_id for row in results) == Counter(
        {row["ext_id"] for row in read_rows(data_dir, "feed")}
    )
    assert all(
        row.maybe_known is True for row in results if row.ext_id.lower() in known_ids
    )
    false_positive_flags = [
        row.maybe_known for row in results if row.ext_id.lower() not in known_ids
    ]
    assert sum(false_positive_flags) <= max(3, 0.02 * len(false_positive_flags))


def test_scope_filter_is_compact_with_low_false_positive_rate(spark, output_dir):
    n_ids = 200_000
    write_scope_filter(
        spark.range(n_ids).selectExpr("string(id) AS match_key"), output_dir
    )
    assert (
        sum(
            file.stat().st_size
            for file in Path(output_dir).rglob("*")
            if file.is_file()
        )
        < 3 * n_ids
    )
    screened_df = screen_feed(
        spark.range(n_ids, 2 * n_ids).selectExpr("string(id) AS ext_id"), output_dir
    )
    assert screened_df.filter("maybe_known").count() < 0.002 * n_ids
