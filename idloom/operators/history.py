"""Historical analysis of archived feeds. A *run* is the set of lines with the same `run_date`.

There is at most one run per day, so the list of runs stays small regardless of feed size.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit

from idloom.functions.frames import (
    aggregate,
    with_sql_columns,
    create_local_df,
    union_by_name,
)
from idloom.operators.matching import TOTALS, count_spellings, decide, add_match_key
from idloom.operators.skew import join_small_table, top_n_per_group
from idloom.sources.workspace import materialize_with_metrics

# Default for a null creation date: the row is treated as having always existed.
_MIN_DATE = "DATE '0001-01-01'"
# Sentinel run date that matches the current feed against the entire scope.
_MAX_DATE = "DATE '9999-12-31'"


def get_run_dates(df: DataFrame) -> list[date]:
    """Return the distinct `run_date` values in ascending order."""
    return sorted(row.run_date for row in df.select("run_date").distinct().collect())


def count_run_spellings(archive: DataFrame) -> DataFrame:
    """Count lines per run and spelling as `n_feed`, deduplicating redelivered lines."""
    return add_match_key(
        aggregate(archive, ["run_date", "ext_id"], n_feed="count(DISTINCT line_id)")
    )


def build_id_presence_bitmaps(archive: DataFrame, run_dates: list[date]) -> DataFrame:
    """Build a `record` bitmap per `match_key`, with one character per run: `1` if present, `0` if absent."""
    return build_presence_bitmaps(add_match_key(archive), ["match_key"], run_dates)


def build_presence_bitmaps(
    df: DataFrame, group_cols: Sequence[str], run_dates: list[date]
) -> DataFrame:
    """Build a `record` bitmap per group, with one character per run: `1` if present, `0` if absent."""
    indexed = df.withColumn(
        "run", array_position(lit(run_dates).cast("array<date>"), col("run_date"))
    )
    # Pack runs into 64-bit words so Spark can combine them in a hash aggregate.
    word_exprs = (
        f"reverse(lpad(bin(bit_or(if((run - 1) DIV 64 = {word_index}, shiftleft(1L, int(run - 1)), 0))), 64, '0'))"
        for word_index in range(len(run_dates) // 64 + 1)
    )
    return aggregate(
        indexed,
        group_cols,
        record=f"left(concat({', '.join(word_exprs)}), {len(run_dates)})",
    )


def build_scope_timeline(scope: DataFrame) -> DataFrame:
    """Return one row per `match_key` with the dates it became known, ambiguous and shared.

    Scopes are append-only, so these three dates determine the state as of any date without a
    snapshot per run. `entity_key` comes from the ID's oldest row.
    """
    scope_rows = scope.selectExpr(
        "match_key", "entity_key", f"coalesce(created_on, {_MIN_DATE}) AS since"
    )
    # An entity's oldest row becomes shared when the second is created; later rows are shared from creation.
    oldest_two = top_n_per_group(scope_rows, ["entity_key"], "since, match_key", keep=2)
    with_next_date = with_sql_columns(
        oldest_two,
        joined_on="lead(since) OVER (PARTITION BY entity_key ORDER BY since, match_key, place)",
    )
    # Union each entity's oldest row back in, marked by `place`, to avoid a join on the entity.
    daily_stats = aggregate(
        union_by_name(scope_rows, with_next_date.filter("place = 1")),
        ["match_key", "since"],
        n_rows="count_if(place IS NULL)",
        entity_key="min(entity_key)",
        shared_from="if(count_if(place IS NULL) > count(place), since, min(joined_on))",
    )
    # Each ID now has at most one row per day, so window partitions stay small even for placeholder IDs.
    return aggregate(
        with_sql_columns(
            daily_stats,
            n_so_far="sum(n_rows) OVER (PARTITION BY match_key ORDER BY since)",
        ),
        ["match_key"],
        known_from="min(since)",
        ambiguous_from="min(if(n_so_far > 1, since, NULL))",
        shared_from="min(shared_from)",
        entity_key="min_by(entity_key, since)",
    )


def classify_past_runs(archive: DataFrame, scope: DataFrame) -> DataFrame:
    """Classify each run's spellings against the scope as of the run date. `n_matches` is capped at 2."""
    return _classify_as_of_run(count_run_spellings(archive), scope)


def _classify_as_of_run(spellings: DataFrame, scope: DataFrame) -> DataFrame:
    matched = with_sql_columns(
        spellings.join(build_scope_timeline(scope), "match_key", "left"),
        n_matches="CASE WHEN ambiguous_from <= run_date THEN 2 WHEN known_from <= run_date THEN 1 END",
        shares_entity="shared_from <= run_date",
    )
    return decide(matched).drop("known_from", "ambiguous_from", "shared_from")


def compute_run_totals(match_history: DataFrame) -> DataFrame:
    """Compute the control totals for each run."""
    return aggregate(match_history, ["run_date"], **TOTALS).drop("n_rejected")


def build_link_periods(match_history: DataFrame) -> DataFrame:
    """Build the validity periods of each link between a spelling and an entity.

    A run with no accepted matches leaves existing links in place, so it does not close a period.
    """
    accepted, metrics = materialize_with_metrics(
        match_history.filter("accepted").select("run_date", "ext_id", "entity_key"),
        runs="array_join(collect_set(string(run_date)), ' ')",
    )
    run_dates = sorted(metrics["runs"].split())
    calendar = create_local_df(
        accepted.sparkSession,
        zip(range(len(run_dates)), run_dates, [*run_dates[1:], None]),
        "run int, run_date date, next_run date",
    )
    # Gaps and islands: run number minus row number is constant across consecutive runs.
    island_sql = (
        "run - row_number() OVER (PARTITION BY ext_id, entity_key ORDER BY run)"
    )
    periods = aggregate(
        with_sql_columns(
            join_small_table(accepted, calendar, ["run_date"]), series=island_sql
        ),
        ["ext_id", "entity_key", "series"],
        valid_from="min(run_date)",
        valid_to="max_by(next_run, run)",
        n_runs="int(count(*))",
    )
    return periods.select("ext_id", "valid_from", "valid_to", "entity_key", "n_runs")


def compute_rejection_ages(
    feed: DataFrame, archive: DataFrame, scope: DataFrame
) -> DataFrame:
    """Summarize the match history of each spelling rejected in the current feed."""
    spellings = union_by_name(
        count_run_spellings(archive),
        with_sql_columns(count_spellings(feed), run_date=_MAX_DATE, today="true"),
    )
    match_results = with_sql_columns(
        _classify_as_of_run(spellings, scope), was_accepted="if(today, NULL, accepted)"
    )
    # The results are already partitioned by match key, so including it in the grouping avoids a shuffle.
    rejection_stats = aggregate(
        match_results,
        ["match_key", "ext_id"],
        rejected_today="bool_or(today AND NOT accepted)",
        n_listed="int(count(was_accepted))",
        n_rejected="int(count_if(NOT was_accepted))",
        first_rejected="min(if(NOT was_accepted, run_date, NULL))",
        last_accepted="max(if(was_accepted, run_date, NULL))",
    )
    return rejection_stats.filter("rejected_today").drop("match_key", "rejected_today")


def diff_consecutive_runs(archive: DataFrame) -> DataFrame:
    """Return the IDs `added` or `dropped` between consecutive runs, with the date each was last seen."""
    run_dates = get_run_dates(archive)
    ids_with_absences = build_id_presence_bitmaps(archive, run_dates).filter(
        "contains(record, '0')"
    )
    transitions = with_sql_columns(
        ids_with_absences, run="explode(sequence(2, length(record)))"
    )
    changes = transitions.filter(
        "substring(record, run, 1) <> substring(record, run - 1, 1)"
    )
    with_recency = with_sql_columns(
        changes, runs_ago="nullif(instr(reverse(left(record, run - 1)), '1'), 0)"
    )
    return with_recency.withColumn(
        "runs", lit(run_dates).cast("array<date>")
    ).selectExpr(
        "element_at(runs, run) AS run_date",
        "match_key",
        "if(runs_ago = 1, 'dropped', 'added') AS change",
        "element_at(runs, run - runs_ago) AS last_listed",
    )
