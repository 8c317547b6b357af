"""Tests for the operators that keep skewed keys and global ordering parallelized."""

import re
from collections import Counter

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import spark_partition_id

from idloom.functions.frames import create_local_df
from idloom.jobs import linking
from idloom.operators import bulk
from idloom.operators.numbering import add_row_numbers
from idloom.operators.skew import (
    salted_join_with_counts,
    join_small_table,
    top_n_per_group,
    prefilter_by_keys,
    replicate_rows,
    salted_join,
)
from idloom.sources.workspace import materialize, materialize_with_count
from tests.support import make_df, collect_multiset

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture
def skewed(spark, as_on_a_cluster, monkeypatch):
    """Return a DataFrame where half of the rows have the only hot key, 0, and some have a null key."""
    monkeypatch.setattr("idloom.operators.skew.HOT_ROWS", 500)
    return spark.range(4000).selectExpr(
        "id", "if(id % 2 = 0, 0, nullif(id % 101, 100)) AS key"
    )


def max_partition_share(df):
    partition_sizes = Counter(
        row[0] for row in df.select(spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, skewed, how):
    lookup_df = create_local_df(
        spark,
        [(0, "a"), (0, "b"), (1, "c"), (None, "d"), (999, "e")],
        "key bigint, value string",
    )
    assert collect_multiset(
        salted_join(skewed, lookup_df, ["key"], how)
    ) == collect_multiset(skewed.join(lookup_df, "key", how))


def test_salted_join_splits_hot_key_across_partitions(skewed):
    counts_df = skewed.groupBy("key").count()
    assert (
        max_partition_share(skewed.join(counts_df, "key").filter("count = 2020")) == 1
    )
    assert (
        max_partition_share(
            salted_join(skewed, counts_df, ["key"]).filter("count = 2020")
        )
        < 0.5
    )


def test_salted_join_with_counts_splits_hot_key_without_extra_scan(skewed, scans):
    df = materialize(skewed)
    counts_df = df.groupBy("key").count()
    joined_df = salted_join_with_counts(df, counts_df, ["key"], "count")
    assert scans["id", "key"] == 1
    assert collect_multiset(joined_df) == collect_multiset(df.join(counts_df, "key"))
    assert max_partition_share(joined_df.filter("count = 2020")) < 0.5
    assert salted_join_with_counts(
        df, counts_df.filter("count < 0"), ["key"], "count"
    ).isEmpty()


def test_salted_join_rejects_full_outer_join(skewed):
    with pytest.raises(ValueError, match="full"):
        salted_join(skewed, skewed, ["key"], "full")


def test_only_small_tables_are_broadcast(spark, configure, skewed):
    small_df, large_df = (spark.range(n).toDF("key") for n in (10, 10**9))
    assert "BroadcastExchange" in get_physical_plan(
        join_small_table(skewed, small_df, ["key"])
    )
    assert "BroadcastExchange" not in get_physical_plan(
        join_small_table(skewed, large_df, ["key"])
    )

    configure({"spark.sql.autoBroadcastJoinThreshold": "1MB"})
    assert collect_multiset(
        prefilter_by_keys(skewed, small_df, ["key"]), "id"
    ) == collect_multiset(skewed.filter("key < 10"), "id")
    assert prefilter_by_keys(skewed, large_df, ["key"]) is skewed


def test_task_retries_do_not_affect_counts_or_row_numbers(spark):
    def fail_at_end_of_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("simulated loss of an executor")

    flaky_df = spark.range(0, 1000, 1, 3).mapInArrow(
        fail_at_end_of_first_attempt, "id bigint"
    )
    materialized_df, row_count = materialize_with_count(flaky_df)
    assert row_count == materialized_df.count() == 1000
    assert collect_multiset(add_row_numbers(flaky_df, ["id"], "n")) == Counter(
        (n, n + 1) for n in range(1000)
    )


def test_top_n_per_group_applies_limit_before_shuffle(skewed):
    top_df = top_n_per_group(skewed, ["key"], "id DESC", keep=2)
    assert "Partial" in next(
        line
        for line in reversed(get_physical_plan(top_df).splitlines())
        if "WindowGroupLimit" in line
    )
    assert collect_multiset(top_df.filter("key = 0"), "id", "place") == Counter(
        [(3998, 1), (3996, 2)]
    )


def test_replicate_rows_emits_each_copy_once_across_partitions(spark):
    counts = {"none": 0, "one": 1, "block": 10, "more": 11, "hot": 1000}
    replicated_df = replicate_rows(
        create_local_df(spark, counts.items(), "name string, n bigint"), "n", block=10
    )
    assert collect_multiset(replicated_df) == Counter(
        (name, i + 1) for name, n in counts.items() for i in range(n)
    )
    assert max_partition_share(replicated_df) < 0.5


def test_replicate_rows_shuffles_only_blocks_after_the_first(spark):
    counts_df = spark.range(100).selectExpr("id + 1 AS n")
    _, shuffle_subplan = get_physical_plan(
        replicate_rows(counts_df, "n", block=10)
    ).split("Exchange")
    assert "> 10" in shuffle_subplan
    assert "Exchange" not in get_physical_plan(
        replicate_rows(counts_df, "n", block=100, most=100)
    )


def test_hot_key_detection_runs_once_per_table(spark, skewed, monkeypatch):
    lookup_df = spark.range(10).toDF("key")
    salted_join(skewed, lookup_df, ["key"])
    monkeypatch.delattr(type(skewed), "sample")
    assert "salt" in get_physical_plan(
        salted_join(skewed.filter("id > 5"), lookup_df, ["key"], like=skewed)
    )


def test_small_bulk_load_does_not_shuffle_registry_keys(spark, configure, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1MB"})
    plans = []
    monkeypatch.setattr(
        bulk,
        "materialize",
        lambda df: plans.append(get_physical_plan(df)) or materialize(df),
    )
    bulk.validate_lines(
        make_df(spark, "bulk_lines", [(1, "f", "x")]),
        spark.range(10**6).toDF("row_key"),
    )
    assert re.search(r"BroadcastHashJoin .*LeftSemi.*\n.*Range", plans[-1])


@pytest.mark.parametrize("partitions", [1, 4, 32])
def test_row_numbers_follow_code_point_order_for_any_partition_count(
    spark, configure, partitions
):
    configure({"spark.sql.shuffle.partitions": partitions})
    names = [str(n) for n in range(500)] + ["", " ", "X1", "abc", "￠", "\U0001f9ec"]
    numbered_df = add_row_numbers(
        create_local_df(spark, zip(names), "name string"), ["name"], "n", start=2**40
    )
    assert [(row.n, row.name) for row in numbered_df.collect()] == list(
        enumerate(sorted(names), 2**40)
    )
    assert "Window" not in get_physical_plan(numbered_df)


def test_row_numbers_restart_per_group_and_large_group_spans_partitions(spark):
    df = spark.range(1000).selectExpr("id", "if(id < 900, 'huge', 'small') AS name")
    numbered_df = add_row_numbers(df, ["id"], "n", within=["name"], total="size")
    expected = [
        (n, "huge", n + 1, 900) if n < 900 else (n, "small", n - 899, 100)
        for n in range(1000)
    ]
    assert collect_multiset(numbered_df) == Counter(expected)
    assert max_partition_share(numbered_df) < 0.5


def test_registry_scan_uses_predicate_pushdown_and_column_pruning(
    spark, configure, sample_dir
):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    scans = [
        line
        for line in get_physical_plan(
            linking.feed_outcomes(spark, sample_dir)
        ).splitlines()
        if "registry.p" in line
    ]
    assert scans
    for scan in scans:
        assert "EqualTo(namespace_key," in scan and "EqualTo(entity_type_key," in scan
        assert scan.endswith(
            "struct<ext_id:string,namespace_key:bigint,entity_key:bigint,entity_type_key:bigint>"
        )
