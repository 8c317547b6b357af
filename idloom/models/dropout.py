"""Estimates the probability that an ID will be missing from the next feed.

IDs are grouped by features of their history: how often they dropped out before, whether they first
appeared late, and whether they just appeared or reappeared. An ID's risk is the historical dropout
rate of its group.

Absence from a truncated run is weak evidence of a dropout, so absences are weighted by run. A run's
weight is the probability that an absence from it is real.
"""

import logging
from statistics import median

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from idloom.functions.frames import aggregate, with_sql_columns, create_local_df
from idloom.operators.history import build_id_presence_bitmaps, get_run_dates
from idloom.operators.skew import join_small_table, salted_join
from idloom.sources.workspace import materialize

log = logging.getLogger(__name__)

# Features derived from the run `weights` and `past`, an ID's presence bitmap up to a run that contains it.
_RUN_WEIGHT_SUM = (
    "aggregate(slice(weights, {first}, {count}), 0D, (total, weight) -> total + weight)"
)
_ABSENCE_WEIGHTS = "zip_with(split(past, ''), weights, (listed, weight) -> if(listed = '0', weight, 0))"
_WEIGHT_BEFORE_FIRST_SEEN = _RUN_WEIGHT_SUM.format(
    first=1, count="instr(past, '1') - 1"
)
_LAST_GAP_LENGTH = "length(regexp_extract(past, '(0*)1$'))"
_N_MISSED = f"aggregate({_ABSENCE_WEIGHTS}, 0D, (total, weight) -> total + weight)"
_FEATURES = {
    "n_gaps": f"least(int(round({_N_MISSED} - {_WEIGHT_BEFORE_FIRST_SEEN})), regexp_count(past, '10'), 2)",
    "joined_late": f"{_WEIGHT_BEFORE_FIRST_SEEN} >= 0.5",
    "just_appeared": _RUN_WEIGHT_SUM.format(
        first=f"length(past) - {_LAST_GAP_LENGTH}", count=_LAST_GAP_LENGTH
    )
    + " >= 0.5",
}
# Runs at or below this absence rate get full weight, regardless of how complete other runs are.
_BASELINE_ABSENCE_RATE = 0.01
# Prior strength, in observations, for smoothing a group's rate towards that of all IDs with the same `steady` flag.
_PRIOR_CASES = 20


def backtest_dropouts(archive: DataFrame) -> DataFrame:
    """Return the second-latest run's IDs with their `risk` and whether the latest run `dropped` them.

    The latest run is held out and only supplies the `dropped` label, so the result measures predictive accuracy.
    """
    run_dates = get_run_dates(archive)
    if len(run_dates) < 3:
        return create_local_df(
            archive.sparkSession, [], "match_key string, dropped boolean, risk double"
        )
    scored = _score_dropout_risk(
        build_id_presence_bitmaps(archive, run_dates), n_known=len(run_dates) - 1
    )
    return scored.selectExpr("match_key", "endswith(record, '0') AS dropped", "risk")


def forecast_dropouts(archive: DataFrame) -> DataFrame:
    """Return the latest run's IDs with their `risk` of being absent from the next run."""
    run_dates = get_run_dates(archive)
    if len(run_dates) < 2:
        return create_local_df(
            archive.sparkSession, [], "match_key string, risk double"
        )
    return _score_dropout_risk(
        build_id_presence_bitmaps(archive, run_dates), n_known=len(run_dates)
    ).select("match_key", "risk")


def _score_dropout_risk(bitmaps: DataFrame, n_known: int) -> DataFrame:
    """Return the IDs in run `n_known` with a `risk` estimated from the first `n_known` runs."""
    known_bitmaps = materialize(
        with_sql_columns(bitmaps, past=f"left(record, {n_known})")
    )
    history_counts = materialize(
        aggregate(
            known_bitmaps.selectExpr("past AS history"), ["history"], n_ids="count(*)"
        )
    )
    history_runs = with_sql_columns(
        history_counts, run=f"explode(sequence(1, {n_known}))"
    )
    weights = _compute_run_weights(history_runs, n_known)
    log.info("The runs weigh %s", ", ".join(f"{weight:.2f}" for weight in weights))

    observations = with_sql_columns(
        history_runs, past="left(history, run)", next="substring(history, run + 1, 1)"
    ).filter("endswith(past, '1')")
    observations = materialize(
        with_sql_columns(observations.withColumn("weights", lit(weights)), **_FEATURES)
    )
    risks = join_small_table(
        observations.filter("next = ''"),
        materialize(_estimate_group_risks(observations)),
        list(_FEATURES),
    )
    return salted_join(
        known_bitmaps, materialize(risks.select("past", "risk")), ["past"]
    )


def _compute_run_weights(history_runs: DataFrame, n_runs: int) -> list[float]:
    """Return each run's weight: the median absence rate divided by the run's own rate, capped at 1.

    Rates only include IDs present in both an earlier and a later run, so all runs have equal weight
    if the feed only grows or shrinks.
    """
    interior_runs = history_runs.filter(
        "contains(left(history, run - 1), '1') AND contains(substring(history, run + 1), '1')"
    )
    n_absent_sql = "sum(if(substring(history, run, 1) = '0', n_ids, 0))"
    # Smooth the denominator so a single absence does not down-weight a small run.
    rate_sql = f"greatest({n_absent_sql} / (sum(n_ids) + {1 / _BASELINE_ABSENCE_RATE}D), {_BASELINE_ABSENCE_RATE}D)"
    rates = dict(aggregate(interior_runs, ["run"], rate=rate_sql).collect())
    median_rate = median(rates.values() or [_BASELINE_ABSENCE_RATE])
    return [
        min(1.0, median_rate / rates.get(run, median_rate))
        for run in range(1, n_runs + 1)
    ]


def _estimate_group_risks(observations: DataFrame) -> DataFrame:
    """Estimate the smoothed dropout `risk` of each observed feature group (at most twelve)."""
    weight_sql = "weights[run - 1] * CASE next WHEN '1' THEN 1 WHEN '0' THEN weights[run] ELSE 0 END"
    # Decimal sums are order-independent, which keeps the risks deterministic.
    group_counts = aggregate(
        with_sql_columns(
            observations,
            steady="n_gaps = 0 AND NOT joined_late",
            n=f"CAST(n_ids * {weight_sql} AS decimal(24, 6))",
        ),
        ["steady", *_FEATURES],
        n_cases="sum(n)",
        n_dropped="sum(if(next = '0', n, 0))",
    )
    prior_sql = "double(sum(n_dropped) OVER (PARTITION BY steady) + 1) / (sum(n_cases) OVER (PARTITION BY steady) + 2)"
    risk_sql = f"(n_dropped + {_PRIOR_CASES} * {prior_sql}) / (n_cases + {_PRIOR_CASES}) AS risk"
    return group_counts.selectExpr(*_FEATURES, risk_sql)
