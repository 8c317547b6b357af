"""Tests for the link-loss threshold check, replayed over historical runs."""

from dataclasses import replace
from datetime import date, datetime

import pytest

from idloom.jobs import archive
from idloom.settings import DEFAULT_SETTINGS
from tests import brute_force
from tests.support import PROBE, TARGET, read_rows, registry_row, write_tables


def replay_brute_force(data_dir):
    target_namespace_key = brute_force.lookup_key(data_dir, "id_namespaces", "GEO")
    marker_type_key = brute_force.lookup_key(data_dir, "entity_types", "Marker")
    existing_rows = (
        row
        for row in read_rows(data_dir, "registry")
        if row["namespace_key"] == target_namespace_key
    )
    baseline = {(row["ext_id"], *brute_force.entity_of(row)) for row in existing_rows}
    for run_date in sorted(
        {row["run_date"] for row in read_rows(data_dir, "feed_archive")}
    ):
        links = {
            (ext_id, marker_type_key, entity)
            for ext_id, entity in brute_force.find_accepted_matches_in_run(
                data_dir, run_date
            ).items()
        }
        lost_share = len(baseline - links) / max(len(baseline), 1)
        outcome = "no_links" if not links else "shrunk" if lost_share > 0.25 else "ok"
        yield run_date, len(baseline), len(links), len(
            baseline - links
        ), lost_share, outcome
        baseline = links if outcome == "ok" else baseline


def test_outcomes_match_brute_force_replay(spark, data_dir):
    assert sorted(archive.feed_shrink_gate(spark, data_dir).collect()) == list(
        replay_brute_force(data_dir)
    )


def test_truncated_and_invalid_sample_runs_are_rejected(spark, sample_dir):
    outcomes = [
        row.outcome for row in archive.feed_shrink_gate(spark, sample_dir).collect()
    ]
    assert sorted(outcomes) == ["no_links", *["ok"] * 7, "shrunk"]


@pytest.mark.parametrize(
    ("allowed", "expected"),
    [
        (None, [(4, 1, "ok"), (5, 2, "shrunk"), (5, 5, "no_links"), (5, 1, "ok")]),
        (0.4, [(4, 1, "ok"), (5, 2, "ok"), (6, 6, "no_links"), (6, 3, "shrunk")]),
    ],
)
def test_rejected_run_does_not_update_baseline(spark, tmp_path, allowed, expected):
    registry = [registry_row(key, ext_id, key) for key, ext_id in enumerate("abcdefgh")]
    registry += [
        registry_row(10 + key, ext_id, key % 3, TARGET)
        for key, ext_id in enumerate("abca")
    ]
    registry += [registry_row(20, "a", 0, TARGET, PROBE)]
    feed_entries = [
        (date(2024, 1, day), ext_id)
        for day, ids in enumerate(["abcde", "abcfgh", "zaa", "abcd"], 1)
        for ext_id in ids
    ]
    lines = [
        (n, *entry, None, datetime(2024, 1, 9)) for n, entry in enumerate(feed_entries)
    ]
    data_dir = write_tables(tmp_path, registry=registry, feed_archive=lines + lines[:3])
    rows = sorted(
        archive.feed_shrink_gate(
            spark, data_dir, settings=replace(DEFAULT_SETTINGS, max_lost_share=allowed)
        ).collect()
    )
    assert [(row.n_standing, row.n_lost, row.outcome) for row in rows] == expected
