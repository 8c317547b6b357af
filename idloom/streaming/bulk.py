"""Upsert incoming bulk files into a copy of the registry by key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from idloom.functions.bulk_format import parse_lines
from idloom.functions.frames import with_sql_columns
from idloom.schemas import INT, LONG, REGISTRY, TEXT, schema
from idloom.sources.merging import MergeRule
from idloom.sources.registry import REGISTRY_COPY
from idloom.sources.stored_table import StoredTable
from idloom.sources.workspace import staged
from idloom.streaming.follower import BEFORE_FIRST_BATCH, StreamingJob, commit_batch

# Each row stores its source `line_id` as a tiebreaker; it is null for original rows.
_VERSIONED_SCHEMA = StructType([*REGISTRY, *schema(line_id=LONG, origin=TEXT)])
_LATEST_VERSION_RULE = MergeRule(
    ["row_key"],
    "modified_on DESC NULLS LAST, line_id DESC NULLS LAST",
    hidden=["line_id", "origin"],
)
_REJECTED_SCHEMA = schema(
    line_id=LONG, file_name=TEXT, reason=TEXT, field_no=INT, line=TEXT
)
_ORIGINAL, _UPSERTED = "original", "upserted"


class BulkUpsert(StreamingJob):
    """Maintains the latest version of each registry row, initialized from `original` when `folder` is new.

    Updates are spread across all namespaces, so applying them in place would rewrite the whole
    registry on every micro-batch. Instead, upserted rows are written to a separate partition
    and merged on read, so readers get the latest version of each key.
    """

    def __init__(self, spark: SparkSession, folder: str, original: DataFrame) -> None:
        super().__init__(spark, folder)
        self.registry = StoredTable(
            spark,
            f"{folder}/{REGISTRY_COPY}",
            _VERSIONED_SCHEMA,
            "origin",
            rule=_LATEST_VERSION_RULE,
        )
        self.refused = StoredTable(spark, f"{folder}/refused", _REJECTED_SCHEMA)
        commit_batch(
            self.registry,
            BEFORE_FIRST_BATCH,
            lambda: with_sql_columns(
                original, line_id="bigint(NULL)", origin=f"'{_ORIGINAL}'"
            ),
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert the micro-batch's valid lines and write the invalid ones to the rejected table."""
        with staged(parse_lines(batch), n_refused="count(fault)") as (parsed, metrics):
            if metrics["n_refused"]:
                commit_batch(
                    self.refused,
                    batch_id,
                    lambda: with_sql_columns(
                        parsed.filter("fault IS NOT NULL"), reason="fault"
                    ),
                )
            valid = with_sql_columns(
                parsed.filter("fault IS NULL"), origin=f"'{_UPSERTED}'"
            )
            commit_batch(
                self.registry, batch_id, lambda: _LATEST_VERSION_RULE.merge(valid)
            )

    def result(self) -> DataFrame:
        """Return the registry with all upserts so far applied."""
        return self.registry.read()
