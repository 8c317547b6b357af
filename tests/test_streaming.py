"""Tests that streaming jobs match the batch results regardless of arrival order, batching and restarts."""

import random
import shutil
from collections import Counter, defaultdict
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from idloom.cli import main
from idloom.errors import LoadError
from idloom.functions.frames import create_local_df
from idloom.jobs import streams
from idloom.jobs.sql import expected_sql
from idloom.schemas import LONG, REGISTRY, schema
from idloom.sources.merging import MergeRule
from idloom.sources.registry import StoredRegistry
from idloom.sources.stored_table import StoredTable, read_published
from idloom.sources.tables import stream_table
from idloom.streaming.feeds import FeedStaging
from idloom.streaming.follower import commit_batch
from tests import awkward, brute_force
from tests import worked_example as example
from tests.support import (
    OTHER,
    TARGET,
    add_file,
    as_bulk_line,
    assert_equals_sql,
    read_rows,
    registry_row,
    collect_multiset,
    write_tables,
)


@pytest.fixture
def deliver_roughly(spark, tmp_path, output_dir, monkeypatch):
    """Return a runner that feeds a job out-of-order input in two parts, crashing after each commit of the second."""

    def run(job, table_name):
        tables = awkward.generate_edge_case_tables(seed=2)
        rows = random.Random(0).sample(tables[table_name], len(tables[table_name]))
        data_dir = write_tables(tmp_path / "tables", **tables | {table_name: rows[::2]})
        job(spark, data_dir, output_dir=output_dir)
        add_file(data_dir, table_name, rows[1::2])

        original_replace = StoredTable.replace

        def replace_and_crash(*args, **kwargs):
            original_replace(*args, **kwargs)
            raise OSError("simulated crash")

        monkeypatch.setattr(StoredTable, "replace", replace_and_crash)
        for attempt in range(5):
            try:
                result_df = job(spark, data_dir, output_dir=output_dir)
            except StreamingQueryException as error:
                assert "simulated crash" in str(error)
            else:
                assert attempt > 0
                monkeypatch.setattr(StoredTable, "replace", original_replace)
                return result_df, data_dir
        pytest.fail("The job keeps redoing what it has committed")

    return run


@pytest.mark.parametrize(
    ("job", "table", "stored"),
    [
        (streams.stream_feed_staging, "feed_archive", "lines"),
        (streams.stream_feed_outcomes, "feed_archive", "outcomes"),
        (streams.stream_unmatched_rate, "feed_archive", "hours"),
        (streams.stream_source_changes, "bulk_lines", "links"),
    ],
)
def test_result_and_stored_table_match_batch_result(
    spark, deliver_roughly, configure, output_dir, job, table, stored
):
    configure({"spark.sql.session.timeZone": "Asia/Kathmandu"})
    result_df, data_dir = deliver_roughly(job, table)
    for df in (
        result_df,
        read_published(spark, f"{output_dir}/{stored}").drop("listed_at"),
    ):
        assert_equals_sql(df, expected_sql(job.__name__), data_dir)


def test_bulk_upsert(spark, deliver_roughly, tmp_path, output_dir):
    result_df, data_dir = deliver_roughly(streams.stream_bulk_upsert, "bulk_lines")
    assert (
        main(
            [
                "import",
                "--rows",
                f"{output_dir}/registry_copy",
                "--registry",
                f"{tmp_path}/imported",
            ],
            spark,
        )
        == 0
    )
    stored_dfs = (
        read_published(spark, root)
        for root in (f"{output_dir}/registry_copy", f"{tmp_path}/imported")
    )
    for df in (result_df, *stored_dfs):
        assert_equals_sql(df, expected_sql("stream_bulk_upsert"), data_dir)
    with pytest.raises(LoadError, match="not partitioned by namespace_key"):
        StoredRegistry(spark, f"{output_dir}/registry_copy")
    rejected_sql = f"SELECT line_id, fault AS reason FROM ({expected_sql('bulk_fields')}) WHERE fault IS NOT NULL"
    assert_equals_sql(
        read_published(spark, f"{output_dir}/refused").select("line_id", "reason"),
        rejected_sql,
        data_dir,
    )


def test_response_ids(spark, deliver_roughly, output_dir):
    result_df, data_dir = deliver_roughly(
        streams.stream_response_ids, "search_responses"
    )
    responses = brute_force.read_parsed_responses(data_dir)
    occurrences_by_key = defaultdict(list)
    for response in responses:
        for ext_id in [] if response["bad"] else response["ids"]:
            occurrences_by_key[response["run_date"], ext_id].append(
                (response["fetched_at"], response["response_id"])
            )
    expected = Counter(
        (*key, len(occurrences), len(set(occurrences)), min(occurrences)[0])
        for key, occurrences in occurrences_by_key.items()
    )
    for df in (result_df, read_published(spark, f"{output_dir}/ids")):
        assert (
            Counter(tuple(row.values()) for row in df.toArrow().to_pylist()) == expected
        )
    rejected = collect_multiset(
        read_published(spark, f"{output_dir}/refused"), "response_id", "reason"
    )
    assert rejected == Counter(
        (response["response_id"], response["status"])
        for response in responses
        if response["bad"]
    )


def test_link_refresh(deliver_roughly):
    result_df, data_dir = deliver_roughly(streams.stream_link_refresh, "feed_archive")
    latest_run_date = awkward.RUN_DATES[-1]
    expected = brute_force.find_accepted_matches_in_run(data_dir, latest_run_date)
    links = result_df.collect()
    assert Counter(link[:3] for link in links) == Counter(
        (*match, latest_run_date) for match in expected.items()
    )
    keys = {link.row_key for link in links}
    assert len(keys) == len(links) and min(keys) > max(
        row["row_key"] for row in read_rows(data_dir, "registry")
    )


def test_link_refresh_uses_latest_run_with_links(spark, tmp_path, output_dir):
    data_dir = write_tables(tmp_path / "tables", registry=example.REGISTRY)
    older_run = date(2024, 1, 3)
    newer_run = date(2024, 1, 10)

    def ingest_and_get_links(*lines):
        add_file(
            data_dir,
            "feed_archive",
            [(*line, None, datetime(2024, 1, 11)) for line in lines],
        )
        streams.stream_link_refresh(spark, data_dir, output_dir=output_dir)
        rows = StoredRegistry(spark, f"{output_dir}/registry_copy").read().collect()
        assert Counter(
            tuple(row) for row in rows if row.namespace_key != TARGET
        ) == Counter(example.RETAINED_ROWS)
        return {row.ext_id: row.row_key for row in rows if row.namespace_key == TARGET}

    assert ingest_and_get_links((1, newer_run, "100"), (2, older_run, "99")) == {
        "100": 51
    }
    # A late-arriving line for the older run has no effect.
    assert ingest_and_get_links((3, older_run, "x1")) == {"100": 51}
    # The newer run loses its only link, so fall back to the older run, including its late-arriving line.
    assert ingest_and_get_links((4, newer_run, "100")) == {"99": 52, "x1": 53}
    # No run has any links left, so the original links are restored.
    assert ingest_and_get_links((5, older_run, "99"), (6, older_run, "x1")) == {
        "100": 40,
        "200": 41,
        "888": 50,
    }
    assert ingest_and_get_links((7, newer_run, "99")) == {"99": 54}


def test_running_stream_ingests_new_files_and_supports_reads_by_run_date(
    spark, tmp_path, output_dir
):
    data_dir = write_tables(tmp_path / "tables")
    first_line, second_line = (
        (n, date(2024, 1, n), "", None, datetime(2024, 1, 9)) for n in (1, 2)
    )
    staging = FeedStaging(spark, output_dir)
    query = staging.start(
        stream_table(spark, data_dir, "feed_archive"), every="100 milliseconds"
    )
    try:
        for lines in ([first_line], [second_line, first_line]):
            add_file(data_dir, "feed_archive", lines)
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_multiset(staging.result(), "line_id") == Counter([(1,), (2,)])
    assert collect_multiset(
        staging.lines.read([date(2024, 1, 2)]), "line_id"
    ) == Counter([(2,)])


def test_source_changes_insert_update_and_delete_links(spark, tmp_path, output_dir):
    data_dir = write_tables(
        tmp_path / "tables", registry=example.REGISTRY, feed=zip(["100", "300", "900"])
    )

    def upsert_and_get_links(first_line_id, *rows):
        add_file(
            data_dir,
            "bulk_lines",
            [(n, "f", as_bulk_line(row)) for n, row in enumerate(rows, first_line_id)],
        )
        streams.stream_source_changes(spark, data_dir, output_dir=output_dir)
        return sorted(
            collect_multiset(read_published(spark, f"{output_dir}/links")).elements()
        )

    assert upsert_and_get_links(0, registry_row(60, "900", 60)) == [
        ("100", 1, 1),
        ("900", 60, 60),
    ]
    # One row moves to another entity, and the row that blocked 300 from linking goes out of scope.
    updated_links = upsert_and_get_links(
        10, registry_row(1, "100", 77), registry_row(7, "301", 6, OTHER)
    )
    assert updated_links == [("100", 77, 1), ("300", 6, 6), ("900", 60, 60)]
    # An entity gains a second ID, a row's external ID changes, and a stale row version is ignored.
    stale_row = registry_row(6, "x", 6, modified_on=None)
    assert upsert_and_get_links(
        20, registry_row(61, "x", 77), registry_row(60, "901", 60), stale_row
    ) == [("300", 6, 6)]


def test_source_changes_merge_registry_once_per_batch(
    spark, as_on_a_cluster, scans, tmp_path
):
    lines = [(0, "f", as_bulk_line(registry_row(60, "900", 60)))]
    data_dir = write_tables(
        tmp_path, registry=example.REGISTRY, feed=zip(["100", "900"]), bulk_lines=lines
    )
    assert collect_multiset(streams.stream_source_changes(spark, data_dir)) == Counter(
        [("100", 1, 1), ("900", 60, 60)]
    )
    # Original and upserted rows are scanned separately: two and three times per merge, respectively.
    initial_link_scans = 1
    affected_row_scans = 3
    scans_per_merge = 5
    assert (
        scans[*REGISTRY.names, "line_id", "origin"]
        == initial_link_scans + affected_row_scans + scans_per_merge
    )


def test_source_changes_handle_nulls_and_duplicate_rows(spark, tmp_path):
    null_id_row = (5, None, *registry_row(5, "x", 4)[2:])
    registry = [
        registry_row(1, "a", 1),
        *[registry_row(2, "b", 2)] * 2,
        registry_row(3, "c", None),
    ]
    registry += [
        registry_row(4, "d", 4),
        null_id_row,
        *[registry_row(6, "e", 6)] * 2,
        registry_row(7, "f", 7),
    ]
    # The null and empty lines are synthetic cases for this test.
    lines = [
        *[(0, "f", as_bulk_line(registry_row(6, "e", 66)))] * 2,
        (1, "f", None),
        (2, "f", ""),
    ]
    data_dir = write_tables(
        tmp_path, registry=registry, feed=zip([*"aAbcdeff", "", None]), bulk_lines=lines
    )
    assert collect_multiset(streams.stream_source_changes(spark, data_dir)) == Counter(
        [("a", 1, 1), ("A", 1, 1), ("e", 66, 6)]
    )


def test_stream_with_missing_checkpoint_fails_instead_of_skipping_input(
    spark, tmp_path, output_dir
):
    data_dir = write_tables(
        tmp_path / "tables",
        feed_archive=[(1, date(2024, 1, 1), "a", None, datetime(2024, 1, 1))],
    )
    streams.stream_feed_staging(spark, data_dir, output_dir=output_dir)
    copied_dir = shutil.copytree(
        output_dir, tmp_path / "moved", ignore=shutil.ignore_patterns("progress")
    )
    with pytest.raises(LoadError, match="progress .* is lost"):
        streams.stream_feed_staging(spark, data_dir, output_dir=str(copied_dir))


def test_compaction_limits_directories_per_partition_and_preserves_totals(
    spark, output_dir
):
    totals_table = StoredTable(
        spark,
        output_dir,
        schema(key=LONG, n=LONG),
        "key",
        rule=MergeRule(["key"], totals={"n": "sum(n)"}),
    )
    for batch_id in (0, 1, 1, 2, 3):
        batch_df = create_local_df(
            spark, [(0, 1), (1 + batch_id, 5)], "key bigint, n bigint"
        )
        commit_batch(totals_table, batch_id, lambda: batch_df, max_pieces=2)
        assert len(totals_table.folders([0])) <= 2
    assert collect_multiset(read_published(spark, output_dir)) == Counter(
        [(0, 4), (1, 5), (2, 5), (3, 5), (4, 5)]
    )
