"""Streaming jobs that stage feed lines and maintain match outcomes and hourly unmatched rates."""

from pyspark.sql import DataFrame, SparkSession

from idloom.functions.frames import with_sql_columns
from idloom.operators.history import get_run_dates
from idloom.operators.matching import (
    AMBIGUOUS,
    SHARED,
    UNMATCHED,
    count_spellings,
    add_match_key,
    index_scope,
    classify_spellings,
)
from idloom.operators.skew import prefilter_by_keys
from idloom.schemas import BOOLEAN, DATE, DOUBLE, LONG, TEXT, TIMESTAMP, schema
from idloom.sources.merging import MergeRule
from idloom.sources.stored_table import StoredTable
from idloom.sources.workspace import materialize
from idloom.streaming.follower import StreamingJob, commit_batch

_LINES_SCHEMA = schema(
    line_id=LONG, run_date=DATE, ext_id=TEXT, is_late=BOOLEAN, listed_at=TIMESTAMP
)
_OUTCOMES_SCHEMA = schema(
    run_date=DATE, ext_id=TEXT, n_feed=LONG, outcome=TEXT, entity_key=LONG
)
_HOURLY_SCHEMA = schema(
    hour_start=TIMESTAMP, n_lines=LONG, n_unmatched=LONG, unmatched_share=DOUBLE
)

# A spelling's count only increases, so the row with the highest count holds its latest outcome.
_LATEST_OUTCOME_RULE = MergeRule(["run_date", "ext_id"], "n_feed DESC")
_HOURLY_TOTALS_RULE = MergeRule(
    ["hour_start"],
    totals={
        "n_lines": "sum(n_lines)",
        "n_unmatched": "sum(n_unmatched)",
        "unmatched_share": "sum(n_unmatched) / sum(n_lines)",
    },
)

_IS_LATE = "received_at > listed_at + INTERVAL 1 HOUR"
# Truncate to the hour in epoch microseconds so the result is independent of the session time zone.
_UTC_HOUR = "timestamp_micros(unix_micros(listed_at) - pmod(unix_micros(listed_at), 3600000000))"


class FeedStaging(StreamingJob):
    """Stages deduplicated feed lines, partitioned by run date."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.lines = StoredTable(spark, f"{folder}/lines", _LINES_SCHEMA, "run_date")

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        """Append the lines that are not yet staged, making them available through `lines.read_added()`."""
        commit_batch(self.lines, batch_id, lambda: self._unseen(batch))

    def result(self) -> DataFrame:
        """Return the staged lines for all runs."""
        return self.lines.read().drop("listed_at")

    def _unseen(self, batch: DataFrame) -> DataFrame:
        lines = (
            with_sql_columns(batch, is_late=_IS_LATE)
            .select(*_LINES_SCHEMA.names)
            .distinct()
        )
        if self.lines.partitions:
            # A redelivered line is an exact duplicate, so only its own run's partition needs checking.
            existing = prefilter_by_keys(
                self.lines.read(get_run_dates(batch)), batch, ["line_id"]
            )
            lines = lines.join(existing, "line_id", "left_anti")
        return lines


class FeedOutcomes(StreamingJob):
    """Tracks the match outcome per run and spelling. A second line for an accepted ID makes it ambiguous."""

    def __init__(self, spark: SparkSession, folder: str, scope: DataFrame) -> None:
        super().__init__(spark, folder)
        self._staging = FeedStaging(spark, folder)
        self._index = materialize(index_scope(scope))
        self.outcomes = StoredTable(
            spark,
            f"{folder}/outcomes",
            _OUTCOMES_SCHEMA,
            "run_date",
            rule=_LATEST_OUTCOME_RULE,
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert the outcomes of spellings that have new lines."""
        self._staging.absorb(batch, batch_id)
        commit_batch(self.outcomes, batch_id, self._changed_outcomes)

    def result(self) -> DataFrame:
        """Return the current outcomes for all runs."""
        return self.outcomes.read()

    def _changed_outcomes(self) -> DataFrame:
        join_keys = ["run_date", "ext_id"]
        new_lines = add_match_key(self._staging.lines.read_added())
        existing = prefilter_by_keys(
            self.outcomes.read(self._staging.lines.added_partitions),
            new_lines,
            join_keys,
        )
        counts = count_spellings(new_lines, ["run_date"]).join(
            existing.selectExpr(*join_keys, "n_feed AS n_before"), join_keys, "left"
        )
        index = prefilter_by_keys(self._index, new_lines, ["match_key"])
        classified = classify_spellings(
            with_sql_columns(counts, n_feed="n_feed + coalesce(n_before, 0)"), index
        )
        outcome = f"""CASE WHEN {UNMATCHED} THEN 'unmatched'
                           WHEN {AMBIGUOUS} THEN 'ambiguous'
                           WHEN {SHARED} THEN 'shared'
                           ELSE 'accepted' END"""
        return with_sql_columns(classified, outcome=outcome)


class UnmatchedRate(StreamingJob):
    """Tracks the fraction of lines with unmatched IDs by the UTC hour in which they were sent."""

    def __init__(self, spark: SparkSession, folder: str, scope: DataFrame) -> None:
        super().__init__(spark, folder)
        self._staging = FeedStaging(spark, folder)
        self._known = materialize(
            scope.selectExpr("match_key", "true AS known").distinct()
        )
        self.hours = StoredTable(
            spark, f"{folder}/hours", _HOURLY_SCHEMA, rule=_HOURLY_TOTALS_RULE
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        """Add new lines to the hourly counts by event time, no matter how late they arrive."""
        self._staging.absorb(batch, batch_id)
        commit_batch(self.hours, batch_id, self._new_counts)

    def result(self) -> DataFrame:
        """Return the counts and `unmatched_share` for every hour so far."""
        return self.hours.read()

    def _new_counts(self) -> DataFrame:
        new_lines = with_sql_columns(
            self._staging.lines.read_added().filter("listed_at IS NOT NULL"),
            hour_start=_UTC_HOUR,
        )
        known_keys = prefilter_by_keys(
            self._known, add_match_key(new_lines), ["match_key"]
        )
        counts = count_spellings(new_lines, ["hour_start"]).join(
            known_keys, "match_key", "left"
        )
        return _HOURLY_TOTALS_RULE.merge(
            with_sql_columns(
                counts, n_lines="n_feed", n_unmatched="if(known, 0, n_feed)"
            )
        )
