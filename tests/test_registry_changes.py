"""Tests for the stored registry state after merges, configured loads, replays and maintenance jobs."""

from collections import Counter
from datetime import date

from idloom.jobs import refresh, upkeep
from idloom.jobs.inputs import copy_registry, read_name_tables
from idloom.operators.hygiene import correct_id_splits, find_duplicate_rows
from idloom.plans.maintenance import append_lines, drop_namespace
from idloom.plans.merge import merge_links
from idloom.settings import DEFAULT_SETTINGS
from idloom.sources.stored_table import read_published
from idloom.sources.tables import read_table
from tests import awkward, brute_force
from tests import worked_example as example
from tests.support import (
    LOADER_USER_KEY,
    NAME_TABLES,
    PROBE,
    TARGET,
    as_bulk_line,
    make_df,
    registry_row,
    collect_multiset,
    write_tables,
)


def read_stored_registry(spark, output_dir):
    return read_published(spark, f"{output_dir}/registry_copy")


def test_merge_modifies_only_changed_rows(spark, tmp_path, output_dir):
    load_date = date(2024, 1, 31)
    scope = [
        registry_row(key, ext_id, key)
        for key, ext_id in enumerate(["kept", "moved", "new"], 1)
    ]
    unchanged = registry_row(10, "kept", 1, TARGET)
    existing_links = [
        unchanged,
        registry_row(11, "moved", 9, TARGET),
        registry_row(12, "moved", 2, TARGET),
        registry_row(13, "NEW", 3, TARGET),
        registry_row(14, "new", 3, TARGET, PROBE),
    ]
    data_dir = write_tables(tmp_path / "tables", registry=scope + existing_links)
    registry = copy_registry(spark, data_dir, output_dir)
    name_tables = read_name_tables(spark, data_dir)

    def run_merge(*ids):
        links_df = merge_links(
            make_df(spark, "feed", zip(ids)), registry, name_tables, DEFAULT_SETTINGS
        )
        return {link.ext_id: link.action for link in links_df.collect()}

    assert run_merge("kept", "moved", "new") == {
        "kept": "kept",
        "moved": "updated",
        "new": "inserted",
    }
    audit = {"modified_by": LOADER_USER_KEY, "modified_on": load_date}
    updated = registry_row(11, "moved", 2, TARGET, **audit)
    inserted = registry_row(
        15,
        "new",
        3,
        TARGET,
        is_private=1,
        created_by=LOADER_USER_KEY,
        created_on=load_date,
        **audit,
    )
    assert collect_multiset(read_stored_registry(spark, output_dir)) == Counter(
        [*scope, unchanged, updated, inserted]
    )

    version = registry.version
    assert set(run_merge("kept", "moved", "new").values()) == {"kept"}
    assert run_merge("unknown") == {}
    assert registry.version == version

    run_merge("kept")
    assert collect_multiset(read_stored_registry(spark, output_dir)) == Counter(
        [*scope, unchanged]
    )


def test_multi_load_refresh_replaces_only_targets_of_successful_loads(
    spark, awkward_dir, output_dir
):
    links_df = refresh.multi_load_refresh(spark, awkward_dir, output_dir=output_dir)

    outcomes = (
        read_published(spark, f"{output_dir}/outcomes").orderBy("load_id").collect()
    )
    expected = (
        "superseded ok bad_source ok bad_target bad_type bad_user empty_feed no_links"
    )
    assert [row.outcome for row in outcomes] == expected.split()
    assert {
        row.load_id for row in read_published(spark, f"{output_dir}/findings").collect()
    } == {2, 4}
    is_target = f"namespace_key IN ({awkward.TARGET}, 4)"
    before_df = read_table(spark, awkward_dir, "registry")
    after_df = read_stored_registry(spark, output_dir)
    assert collect_multiset(after_df.filter(f"NOT {is_target}")) == collect_multiset(
        before_df.filter(f"NOT {is_target}")
    )
    assert collect_multiset(after_df.filter(is_target), "row_key") == collect_multiset(
        links_df, "row_key"
    )


def test_replay_stores_links_from_last_successful_run(spark, awkward_dir, output_dir):
    last_run = max(
        refresh.archive_replay(spark, awkward_dir, output_dir=output_dir).collect()
    )
    matches = sorted(
        brute_force.find_accepted_matches_in_run(awkward_dir, last_run.run_date).items()
    )

    links_df = read_stored_registry(spark, output_dir).filter(
        f"namespace_key = {awkward.TARGET}"
    )
    expected = [
        (key, *match, awkward.LOADER, last_run.run_date)
        for key, match in enumerate(matches, last_run.first_key)
    ]
    assert collect_multiset(
        links_df, "row_key", "ext_id", "entity_key", "created_by", "created_on"
    ) == Counter(expected)


def test_append_loads_or_rejects_every_line_and_is_idempotent(
    spark, awkward_dir, output_dir
):
    registry = copy_registry(spark, awkward_dir, output_dir)
    lines_df = read_table(spark, awkward_dir, "bulk_lines")
    n_before = registry.read().count()
    append_lines(lines_df, registry, output_dir)
    rejected_df = read_published(spark, f"{output_dir}/refused").filter(
        "reason IS NOT NULL AND file_name IS NOT NULL"
    )
    assert registry.read().count() - n_before + rejected_df.count() == lines_df.count()

    version = registry.version
    append_lines(lines_df, registry, output_dir)
    assert registry.version == version


def test_drop_namespace_deletes_all_and_only_exact_name_matches(
    spark, tmp_path, output_dir
):
    namespaces = [*NAME_TABLES["id_namespaces"], (21, "GEO"), (22, "geo")]
    case_variant = registry_row(61, "b", 1, 22)
    rows = [*example.REGISTRY, registry_row(60, "a", 1, 21), case_variant]
    data_dir = write_tables(
        tmp_path / "tables", registry=rows, id_namespaces=namespaces
    )
    registry = copy_registry(spark, data_dir, output_dir)
    name_tables = read_name_tables(spark, data_dir)
    assert [
        drop_namespace(registry, name_tables, name) for name in ("Absent", "GEO", "GEO")
    ] == [0, 4, 0]
    assert collect_multiset(read_stored_registry(spark, output_dir)) == Counter(
        [*example.RETAINED_ROWS, case_variant]
    )


def test_id_split_correction_is_idempotent(spark, awkward_dir, output_dir):
    upkeep.split_ids(spark, awkward_dir, output_dir=output_dir)
    before_df = read_table(spark, awkward_dir, "registry")
    after_df = read_stored_registry(spark, output_dir)
    assert correct_id_splits(after_df).collect() == []
    assert collect_multiset(
        after_df.drop("id_prefix", "id_number")
    ) == collect_multiset(before_df.drop("id_prefix", "id_number"))


def test_deduplication_is_idempotent(spark, awkward_dir, output_dir):
    removed_keys = {
        row.row_key
        for row in upkeep.registry_dedupe(
            spark, awkward_dir, output_dir=output_dir
        ).collect()
    }
    before_df = read_table(spark, awkward_dir, "registry")
    after_df = read_stored_registry(spark, output_dir)
    assert find_duplicate_rows(after_df).collect() == []
    assert collect_multiset(after_df) == Counter(
        row for row in collect_multiset(before_df) if row[0] not in removed_keys
    )


def test_assign_keys_stores_rows_with_new_keys(spark, awkward_dir, output_dir):
    key_map = dict(
        upkeep.assign_keys(spark, awkward_dir, output_dir=output_dir).collect()
    )
    original_rows = collect_multiset(read_table(spark, awkward_dir, "registry"))
    assert collect_multiset(read_stored_registry(spark, output_dir)) == Counter(
        (key_map[key], *rest) for key, *rest in original_rows
    )
