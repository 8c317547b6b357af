"""Tests for parsing XML responses into IDs and ID lists. The malicious and malformed documents are synthetic."""

from collections import Counter, defaultdict
from datetime import date, datetime

from idloom.jobs import ingest, refresh
from idloom.sources.stored_table import read_published
from tests import brute_force
from tests.support import make_df, collect_multiset

DAY_1, DAY_2, DAY_3, DAY_4 = (date(2024, 1, day) for day in range(1, 5))


def responses(spark, documents):
    rows = [
        (response_id, run_date, datetime(2024, 1, 5), xml)
        for response_id, (run_date, xml) in enumerate(documents)
    ]
    return make_df(spark, "search_responses", rows)


def test_response_validation(spark, data_dir):
    expected = Counter(
        (
            r["response_id"],
            r["run_date"],
            r["status"],
            None if r["ids"] is None else len(r["ids"]),
            r["declared"],
        )
        for r in brute_force.read_parsed_responses(data_dir)
    )
    assert collect_multiset(ingest.response_validation(spark, data_dir)) == expected


def test_xml_extract_ids(spark, data_dir, output_dir):
    parsed = brute_force.read_parsed_responses(data_dir)
    expected = Counter(
        (r["response_id"], *entry)
        for r in parsed
        if not r["bad"]
        for entry in enumerate(r["ids"], 1)
    )
    assert (
        collect_multiset(ingest.xml_extract_ids(spark, data_dir, output_dir=output_dir))
        == expected
    )
    rejected = collect_multiset(
        read_published(spark, f"{output_dir}/refused"), "response_id", "reason"
    )
    assert rejected == Counter(
        (r["response_id"], r["status"]) for r in parsed if r["bad"]
    )


def get_valid_fetches(data_dir):
    parsed = brute_force.read_parsed_responses(data_dir)
    failed_run_dates = {response["run_date"] for response in parsed if response["bad"]}
    ids_by_run_date = defaultdict(list)
    for response in parsed:
        if response["run_date"] not in failed_run_dates:
            ids_by_run_date[response["run_date"]] += response["ids"]
    return ids_by_run_date
