"""Tests for stored tables, text file ingestion and scratch storage."""

from collections import Counter
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from idloom.errors import ConcurrentWriteError, LoadError
from idloom.functions.frames import create_local_df
from idloom.plans.intake import read_bulk_files
from idloom.schemas import LONG, TEXT, schema
from idloom.sources.registry import StoredRegistry, next_key
from idloom.sources.stored_table import StoredTable, publish, read_published
from idloom.sources.workspace import materialize, get_shared_dir, staged
from tests.support import make_df, registry_row, collect_multiset

SCHEMA = schema(key=LONG, name=TEXT)
INITIAL_ROWS = [(1, "a"), (1, "b"), (-2, "c")]


def rows(spark, values):
    return create_local_df(spark, values, "key bigint, name string")


def reopen(table):
    return StoredTable(table.spark, table.root, SCHEMA, "key")


@pytest.fixture
def table(spark, output_dir):
    stored_table = StoredTable(spark, output_dir, SCHEMA, "key")
    stored_table.overwrite(rows(spark, INITIAL_ROWS), origin="test")
    return stored_table


def test_replace_does_not_rewrite_other_partitions(spark, table):
    original_dirs = table.folders([-2])
    table.replace(rows(spark, [(1, "new")]), [1])
    assert collect_multiset(reopen(table).read()) == Counter([(1, "new"), (-2, "c")])
    assert table.folders([-2]) == original_dirs
    assert table.notes == {"origin": "test"}


def test_append_and_drop(spark, table):
    table.append(rows(spark, [(1, "d"), (3, "e")]))
    assert collect_multiset(table.read_added()) == Counter([(1, "d"), (3, "e")])
    assert collect_multiset(table.read([1, 404]), "name") == Counter(
        [("a",), ("b",), ("d",)]
    )
    table.drop([1, 3, -2])
    assert reopen(table).read().collect() == []


def test_overwrite_preserves_reader_snapshots_and_earlier_versions(spark, table):
    snapshot_df = table.read()
    table.overwrite(rows(spark, [(5, "z")]))
    assert (
        collect_multiset(snapshot_df)
        == collect_multiset(table.at(1).read())
        == Counter(INITIAL_ROWS)
    )
    with pytest.raises(LoadError, match="no version 3"):
        table.at(3)


def test_failed_write_leaves_table_unchanged(spark, table):
    failing_df = spark.range(100).selectExpr(
        "1L AS key", "if(id < 99, 'x', raise_error('lost')) AS name"
    )
    with pytest.raises(PySparkException, match="lost"):
        table.replace(failing_df, [1])
    assert collect_multiset(reopen(table).read()) == Counter(INITIAL_ROWS)


def test_second_concurrent_writer_fails(spark, table):
    reopen(table).append(rows(spark, [(3, "first")]))
    with pytest.raises(ConcurrentWriteError):
        table.append(rows(spark, [(3, "second")]))
    assert collect_multiset(reopen(table).read([3])) == Counter([(3, "first")])


def test_unpartitioned_table_cannot_be_opened_as_partitioned(spark, output_dir):
    publish(rows(spark, INITIAL_ROWS), output_dir)
    with pytest.raises(LoadError, match="not partitioned by key"):
        StoredTable(spark, output_dir, SCHEMA, "key")


def test_next_key_is_stored_on_commit_and_recomputed_only_if_max_key_is_deleted(
    spark, output_dir, monkeypatch
):
    scans = []
    monkeypatch.setattr(
        "idloom.sources.registry.next_key", lambda df: scans.append(1) or next_key(df)
    )

    def run_operation(method_name, *args, keys=None):
        df_args = (
            []
            if keys is None
            else [
                make_df(
                    spark,
                    "registry",
                    [registry_row(key, "a", 1, key % 10) for key in keys],
                )
            ]
        )
        getattr(StoredRegistry(spark, output_dir), method_name)(*df_args, *args)
        return StoredRegistry(spark, output_dir).next_key(), len(scans)

    assert run_operation("overwrite", keys=[11, 52, 23]) == (53, 0)
    assert (
        run_operation("append", keys=[31])
        == run_operation("append", keys=[])
        == run_operation("replace", [3], keys=[43])
        == (53, 0)
    )
    assert run_operation("replace", [2], keys=[62]) == (63, 0)
    assert run_operation("replace", [2], keys=[12]) == (44, 1)
    assert run_operation("restore", 1) == (53, 2)
    assert run_operation("drop", [1, 2, 3]) == (1, 3)


def test_bulk_lines_are_numbered_in_source_order_across_files_and_splits(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": 200})
    lines_by_file = {
        "a.tsv": ["z", ""],
        "b.tsv": [f"line {n}" for n in range(100, 0, -1)],
    }
    for name, lines in lines_by_file.items():
        (tmp_path / name).write_text("".join(f"{line}\n" for line in lines))
    ordered_lines = [
        (name, line) for name, lines in lines_by_file.items() for line in lines
    ]
    assert collect_multiset(read_bulk_files(spark, str(tmp_path))) == Counter(
        (n, *line) for n, line in enumerate(ordered_lines, 1)
    )


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    [file_uri, *_] = materialize(spark.range(3)).inputFiles()
    assert urlparse(file_uri).path.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_staged_table_is_cleaned_up_on_exception(spark):
    with pytest.raises(KeyError), staged(spark.range(3), n="count(*)") as (
        staged_df,
        metrics,
    ):
        staging_dir = Path(urlparse(staged_df.inputFiles()[0]).path).parent
        assert staging_dir.exists() and metrics == {"n": 3}
        raise KeyError
    assert not staging_dir.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(LoadError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_column_names_with_special_characters_round_trip(spark, output_dir):
    column_names = ["a.b", "odd `name`"]
    publish(rows(spark, INITIAL_ROWS).toDF(*column_names), output_dir)
    stored_df = read_published(spark, output_dir)
    assert stored_df.columns == column_names and sorted(stored_df.collect()) == sorted(
        INITIAL_ROWS
    )
