"""Tests for load outputs, stop conditions and restart behavior."""

from dataclasses import replace
from datetime import date, datetime

import pytest

from idloom.errors import LoadError
from idloom.jobs import linking, refresh
from tests import worked_example as example
from tests.support import TARGET, make_df, registry_row, write_tables

EDGE_CASE_IDS = ["\N{BYTE ORDER MARK}7", "100", "\N{BYTE ORDER MARK}8"]
EDGE_CASE_IDS += ["a\\b1", "a\tb", "\\N", "\\N5", "two\nlines", "return\r"]


@pytest.fixture
def feed(spark):
    return make_df(spark, "feed", zip(example.FEED))


@pytest.fixture
def odd_ids_dir(tmp_path):
    """Write a feed, search response and catalog with edge-case IDs that map one-to-one, plus one unmatched ID."""
    feed_ids = [*EDGE_CASE_IDS, "un\nknown"]
    escaped_ids = ("".join(f"&#{ord(char)};" for char in ext_id) for ext_id in feed_ids)
    xml = f"<R><Id>{'</Id><Id>'.join(escaped_ids)}</Id></R>"
    return write_tables(
        tmp_path / "tables",
        registry=[
            registry_row(key, ext_id, key) for key, ext_id in enumerate(EDGE_CASE_IDS)
        ],
        feed=zip(feed_ids),
        search_responses=[(1, date(2024, 1, 31), datetime(2024, 1, 31), xml)],
        gene_catalog=[
            (ext_id, "gene", "Mus musculus", ["gene_geoprofiles"])
            for ext_id in feed_ids
        ],
    )


def test_link_export_rejects_ids_unsafe_for_external_readers(spark, odd_ids_dir):
    with pytest.raises(LoadError, match="6 accepted IDs hold a tab"):
        linking.link_export(spark, odd_ids_dir)


def test_report_pads_by_character_count_without_truncating(spark, tmp_path):
    ids = ["", "%s", "x" * 40, "Δ", "\U0001f9ec"]
    report = (
        linking.discrepancy_report(spark, write_tables(tmp_path, feed=zip(ids)))
        .orderBy("line_no")
        .collect()
    )
    assert [row.line for row in report[5:-2]] == [
        f"{ext_id:15}  {example.UNMATCHED:75}" for ext_id in ids
    ]
