"""Exhaustive tests of the three matching rules on small feeds and scopes, evaluated in a single query."""

from collections import Counter
from datetime import date, datetime
from itertools import combinations_with_replacement, product

from idloom.operators.history import classify_past_runs
from idloom.operators.matching import (
    accepted_matches,
    build_findings,
    add_match_key,
    classify_feed,
)
from idloom.settings import DEFAULT_SETTINGS
from idloom.sources.workspace import materialize
from tests.support import make_df, registry_row, collect_multiset

EARLY, LATE = date(2024, 1, 1), date(2024, 1, 8)


def enumerate_multisets(values, up_to):
    return [
        multiset
        for size in range(up_to + 1)
        for multiset in combinations_with_replacement(list(values), size)
    ]


def classify_brute_force(feed, scope):
    """Return (rule, ext_id) findings and (ext_id, entity) links by comparing every feed line with every scope row."""
    findings, links = [], []
    for ext_id, n_lines in Counter(feed).items():
        entities = [
            entity for id_, entity in scope if id_.lower() == ext_id.lower()
        ] * n_lines
        has_shared_entity = any(
            [other for _, other in scope].count(entity) > 1 for entity in entities
        )
        violated_rules = (
            [1] * n_lines * (not entities)
            + [2] * (len(entities) > 1)
            + [3] * has_shared_entity
        )
        findings += [(rule, ext_id) for rule in violated_rules]
        links += [] if violated_rules else [(ext_id, entities[0])]
    return findings, links


def test_classify_feed_matches_brute_force_on_all_small_inputs(spark):
    all_lines, all_rows, expected_findings, expected_links = [], [], [], []
    cases = product(
        enumerate_multisets("aAb", up_to=3),
        enumerate_multisets(list(product("aAb", (0, 1))), up_to=3),
    )
    for case_no, (feed, scope) in enumerate(cases):
        # Use distinct IDs and entities per case to keep the cases independent.
        lines = [f"{case_no}{ext_id}" for ext_id in feed]
        rows = [
            (f"{case_no}{ext_id}", 2 * case_no + entity) for ext_id, entity in scope
        ]
        findings, links = classify_brute_force(lines, rows)
        all_lines += lines
        all_rows += rows
        expected_findings += findings
        expected_links += links

    registry_df = make_df(
        spark, "registry", [registry_row(key, *row) for key, row in enumerate(all_rows)]
    )
    classified_df = materialize(
        classify_feed(
            make_df(spark, "feed", zip(all_lines)), add_match_key(registry_df)
        )
    )
    assert collect_multiset(
        build_findings(classified_df, DEFAULT_SETTINGS.wording), "rule_no", "ext_id"
    ) == Counter(expected_findings)
    assert collect_multiset(accepted_matches(classified_df)) == Counter(expected_links)


def test_classify_past_runs_matches_brute_force_on_all_small_inputs(spark):
    archive = []
    registry = []
    expected_findings = []
    expected_links = []
    for case_no, scope in enumerate(
        enumerate_multisets(list(product("ab", (0, 1), (None, EARLY, LATE))), up_to=4)
    ):
        rows = [
            (f"{case_no}{ext_id}", 2 * case_no + entity, created_on)
            for ext_id, entity, created_on in scope
        ]
        for ext_id, entity, created_on in rows:
            registry.append(
                registry_row(len(registry), ext_id, entity, created_on=created_on)
            )
        for day in (date(2023, 12, 31), EARLY, LATE):
            archive.append(
                (len(archive), day, f"{case_no}a", None, datetime(2024, 2, 1))
            )
            findings, links = classify_brute_force(
                [f"{case_no}a"], [row[:2] for row in rows if (row[2] or day) <= day]
            )
            expected_findings += [(day, *finding) for finding in findings]
            expected_links += [(day, *link) for link in links]

    scope = add_match_key(make_df(spark, "registry", registry))
    classified_df = materialize(
        classify_past_runs(make_df(spark, "feed_archive", archive), scope)
    )
    findings = build_findings(classified_df, DEFAULT_SETTINGS.wording, by=["run_date"])
    assert collect_multiset(findings, "run_date", "rule_no", "ext_id") == Counter(
        expected_findings
    )
    assert collect_multiset(
        classified_df.filter("accepted"), "run_date", "ext_id", "entity_key"
    ) == Counter(expected_links)
