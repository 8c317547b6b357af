"""Aggregates the IDs of each fetch from a stream of search responses."""

from pyspark.sql import DataFrame, SparkSession

from idloom.functions.frames import aggregate
from idloom.operators.responses import (
    IS_BAD,
    bad_responses,
    listed_ids,
    parse_responses,
)
from idloom.schemas import DATE, LONG, TEXT, TIMESTAMP, schema
from idloom.sources.merging import MergeRule
from idloom.sources.stored_table import StoredTable
from idloom.sources.workspace import staged
from idloom.streaming.follower import StreamingJob, commit_batch

_IDS_SCHEMA = schema(
    run_date=DATE,
    ext_id=TEXT,
    n_listed=LONG,
    n_responses=LONG,
    first_fetched_at=TIMESTAMP,
)
_REJECTED_SCHEMA = schema(response_id=LONG, run_date=DATE, reason=TEXT)

# Each response appears in only one batch, so distinct response counts can be summed across batches.
_ID_TOTALS_RULE = MergeRule(
    ["run_date", "ext_id"],
    totals={
        "n_listed": "sum(n_listed)",
        "n_responses": "sum(n_responses)",
        "first_fetched_at": "min(first_fetched_at)",
    },
)


class ResponseIds(StreamingJob):
    """Tracks the occurrence count, response count and earliest fetch time per fetch and ID."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.ids = StoredTable(
            spark, f"{folder}/ids", _IDS_SCHEMA, "run_date", rule=_ID_TOTALS_RULE
        )
        self.refused = StoredTable(spark, f"{folder}/refused", _REJECTED_SCHEMA)

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        """Count the IDs in valid responses and quarantine invalid responses."""
        with staged(parse_responses(batch), n_bad=f"count_if({IS_BAD})") as (
            parsed,
            metrics,
        ):
            if metrics["n_bad"]:
                commit_batch(self.refused, batch_id, lambda: bad_responses(parsed))
            commit_batch(self.ids, batch_id, lambda: _count_ids(parsed))

    def result(self) -> DataFrame:
        """Return the aggregated IDs for all fetches so far."""
        return self.ids.read()


def _count_ids(parsed: DataFrame) -> DataFrame:
    return aggregate(
        listed_ids(parsed),
        ["run_date", "ext_id"],
        n_listed="count(*)",
        n_responses="count(DISTINCT response_id)",
        first_fetched_at="min(fetched_at)",
    )
