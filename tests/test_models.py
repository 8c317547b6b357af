"""Tests for model performance on held-out data and for the absence of data leakage."""

from collections import Counter
from datetime import date, datetime, timedelta
from itertools import product
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from idloom.errors import LoadError
from idloom.jobs import learning
from idloom.models.anomalies import rank_anomalous_ids
from idloom.models.dropout import backtest_dropouts, forecast_dropouts
from idloom.models.namespaces import (
    extract_id_features,
    predict_namespaces,
    train_rules,
)
from idloom.operators.history import build_id_presence_bitmaps
from idloom.sources.stored_table import read_published
from idloom.sources.tables import read_table
from tests.brute_force import group_by_key
from tests.support import (
    OTHER,
    SOURCE,
    make_df,
    read_rows,
    registry_row,
    collect_multiset,
    write_tables,
)


def make_archive_df(spark, entries):
    return make_df(
        spark,
        "feed_archive",
        [(n, *entry, None, datetime(2024, 1, 1)) for n, entry in enumerate(entries)],
    )


def test_namespace_model_is_accurate_on_held_out_rows(spark, sample_dir):
    rows = learning.namespace_classifier(spark, sample_dir).collect()
    assert Counter(row.row_key for row in rows) == Counter(
        r["row_key"] for r in read_rows(sample_dir, "registry")
    )
    correct_flags = [
        row.predicted_key == row.namespace_key for row in rows if row.held_out
    ]
    assert sum(correct_flags) >= 0.85 * len(correct_flags)


def test_held_out_labels_do_not_leak_into_stored_model(spark, tmp_path, output_dir):
    registry = [
        registry_row(key, f"AB{key}", key, 404 if key % 5 == 0 else SOURCE)
        for key in range(-20, 20)
    ]
    registry += [registry_row(key, f"x-{key}", key, 404) for key in range(100, 600, 5)]
    registry += [registry_row(key, f"{key}_ps", key, OTHER) for key in range(21, 25)]
    result_df = learning.namespace_classifier(
        spark, write_tables(tmp_path, registry=registry), output_dir=output_dir
    )
    assert all(
        row.held_out == (row.namespace_key == 404) and row.predicted_key != 404
        for row in result_df.collect()
    )

    feed_df = make_df(spark, "feed", zip(["ab12345", "7_PS", "", "never ~ seen"]))
    scored_df = predict_namespaces(
        extract_id_features(feed_df),
        read_published(spark, f"{output_dir}/namespace_rules"),
    )
    expected = [
        ("ab12345", SOURCE),
        ("7_PS", OTHER),
        ("", SOURCE),
        ("never ~ seen", SOURCE),
    ]
    assert collect_multiset(scored_df, "ext_id", "predicted_key") == Counter(expected)


def test_predict_raises_on_untrained_model(spark):
    rules_df = train_rules(extract_id_features(make_df(spark, "registry", [])))
    with pytest.raises(LoadError, match="no rows"):
        predict_namespaces(
            extract_id_features(make_df(spark, "feed", [("1",)])), rules_df
        )


def test_unmatched_ids_are_routed_by_format(spark, tmp_path):
    registry = [registry_row(key, str(key), key) for key in range(10)]
    registry += [registry_row(key, f"MK:{key}", key, OTHER) for key in range(10, 15)]
    data_dir = write_tables(
        tmp_path, registry=registry, feed=zip(["1", "77", "mk:900", "mk:900"])
    )
    expected = [("77", 1, SOURCE, 1.0), ("mk:900", 2, OTHER, 1.0)]
    assert collect_multiset(learning.unmatched_routing(spark, data_dir)) == Counter(
        expected
    )


def test_backtest_scores_second_latest_run(spark, data_dir):
    runs = group_by_key(
        (row["run_date"], row["ext_id"].lower())
        for row in read_rows(data_dir, "feed_archive")
    )
    *_, scored_ids, latest_ids = (runs[run_date] for run_date in sorted(runs))
    rows = learning.feed_dropout_model(spark, data_dir).collect()
    assert Counter(row[:2] for row in rows) == Counter(
        (id_, id_ not in latest_ids) for id_ in scored_ids
    )
    assert all(0 <= row.risk <= 1 for row in rows)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_dropout_model_meets_auc_threshold(spark, sample_dir, scale):
    rows = learning.feed_dropout_model(
        spark, str(Path(sample_dir).with_name(scale))
    ).collect()
    dropped, retained = (
        Counter(row.risk for row in rows if row.dropped == label)
        for label in (True, False)
    )
    u_stat = sum(
        dropped[pos] * retained[neg] * ((pos > neg) + (pos == neg) / 2)
        for pos in dropped
        for neg in retained
    )
    assert u_stat >= 0.75 * dropped.total() * retained.total()


def test_forecast_uses_early_runs_of_growing_feed_and_downweights_truncated_run(spark):
    runs = [[f"id{n}" for n in range(int(400 * 1.5**week))] for week in range(7)]
    runs[4] = runs[4][:5]
    # These IDs are absent from the second run, which is under half the usual size. All but one later drop out for good.
    for id_, last_week in {"flaky": 6, "gone1": 2, "gone2": 2, "gone3": 5}.items():
        for week in (0, *range(2, last_week + 1)):
            runs[week].append(id_)
    entries = [
        (date(2024, 1, 1) + timedelta(weeks=week), id_)
        for week, ids in enumerate(runs)
        for id_ in ids
    ]
    risk_by_id = dict(forecast_dropouts(make_archive_df(spark, entries)).collect())
    assert risk_by_id["flaky"] > risk_by_id["id0"] == risk_by_id["id9"]


def test_risk_is_unaffected_by_latest_run_and_duplicate_rows(spark, sample_dir):
    archive_df = read_table(spark, sample_dir, "feed_archive")
    prior_runs_df = archive_df.filter(
        col("run_date") < archive_df.agg(F.max("run_date")).first()[0]
    )
    redelivered_df = prior_runs_df.union(prior_runs_df.filter("line_id % 3 = 0"))
    assert collect_multiset(forecast_dropouts(redelivered_df)) == collect_multiset(
        backtest_dropouts(archive_df), "match_key", "risk"
    )


def test_backtest_is_empty_with_only_two_runs(spark):
    assert (
        backtest_dropouts(
            make_archive_df(spark, [(date(2024, 1, 1), "a"), (date(2024, 1, 8), "a")])
        ).collect()
        == []
    )


def test_presence_bitmaps_span_years_of_runs(spark):
    run_dates = [date(2020, 1, 1) + timedelta(weeks=week) for week in range(130)]
    bitmaps = {"always": "1" * 130, "edges": "0" * 63 + "11" + "0" * 62 + "101"}
    entries = [
        (day, id_)
        for id_, bitmap in bitmaps.items()
        for day, bit in zip(run_dates, bitmap)
        if bit == "1"
    ]
    assert (
        dict(
            build_id_presence_bitmaps(
                make_archive_df(spark, entries), run_dates
            ).collect()
        )
        == bitmaps
    )


def test_injected_anomalies_rank_first(spark):
    anomalies = {"MK-100": "shape", "mk:100": "letters", "MK:1000000": "length"}
    ids = [f"MK:{n}" for n in range(100, 300)] + list(anomalies) + ["MK-100"] * 500
    registry = [registry_row(key, ext_id, key) for key, ext_id in enumerate(ids)]
    registry += [registry_row(-key, f"MK-{key}", key, OTHER) for key in range(100, 200)]
    feed_df = make_df(spark, "feed", zip(["MK:999", "MK:1234567", "MK:999 "]))

    ranked_rows = (
        rank_anomalous_ids(make_df(spark, "registry", registry), feed_df, SOURCE)
        .orderBy("rank")
        .collect()
    )

    registry_rows, feed_rows = (
        [row for row in ranked_rows if row.origin == origin]
        for origin in ("registry", "feed")
    )
    assert [row.rank for row in registry_rows] == list(range(1, 304))
    assert {
        row.ext_id: row.oddest
        for row in registry_rows[:3]
        if row.namespace_key == SOURCE
    } == anomalies
    assert [row.ext_id for row in feed_rows] == ["MK:999 ", "MK:1234567", "MK:999"]


def test_rare_patterns_are_not_anomalous_in_high_cardinality_namespace(spark):
    varied_ids = ["".join(letters) + "1" for letters in product("abcdef", repeat=3)]
    registry = [
        registry_row(key, ext_id, key, OTHER) for key, ext_id in enumerate(varied_ids)
    ]
    registry += [registry_row(-key, str(key), key) for key in range(10, 40)] + [
        registry_row(-1, "N/A", 1)
    ]
    ranked_df = rank_anomalous_ids(
        make_df(spark, "registry", registry), make_df(spark, "feed", []), SOURCE
    )
    assert collect_multiset(ranked_df.filter("score > 0"), "rank", "ext_id") == Counter(
        [(1, "N/A")]
    )
