"""Tests for ID column expressions and the bulk format. The malformed lines are synthetic."""

import pytest

from idloom.functions import ids
from idloom.sources.tables import read_table
from tests.awkward import EDGE_CASE_IDS, UNWRITABLE_IDS
from tests.support import make_df, split_id


def evaluate(spark, values, *columns):
    rows = (
        make_df(spark, "feed", [(value,) for value in values])
        .select("ext_id", *columns)
        .collect()
    )
    return {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}


def test_match_key_applies_only_unicode_lowercasing(spark):
    values = [" X1 ", "007", "ΔΣ", "İ", "ẞ", "Ａ"]
    assert evaluate(spark, values, ids.match_key()) == {
        value: value.lower() for value in values
    }


def test_split_extracts_trailing_ascii_digits(spark):
    values = EDGE_CASE_IDS + UNWRITABLE_IDS
    assert evaluate(spark, values, ids.id_prefix(), ids.id_number()) == {
        value: split_id(value) for value in values
    }


def test_normalize_id_applies_each_step_once(spark):
    expected = {
        "\t GENE:0012.3\N{NO-BREAK SPACE}": "12",
        "gene:gene:1": "gene:1",
        "1.2.3": "1.2",
        "gene: 1": " 1",
        "0gene:1": "gene:1",
        "1.": "1.",
        "1.2\n": "1.2\n",
        "gene:.5": "",
        "000": "",
    }
    assert evaluate(spark, expected, ids.normalize_id()) == expected


def test_shape_and_stem(spark):
    expected = {
        "TX_0012.1": ("a_9.9", "TX"),
        "Δex7b": ("a9a", "Δex"),
        " 12": (" 9", ""),
        "": ("", ""),
    }
    assert evaluate(spark, expected, ids.id_shape(), ids.id_stem()) == expected
