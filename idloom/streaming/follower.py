"""Shared logic for streaming jobs: query startup and exactly-once micro-batch commits."""

import json
from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from idloom.errors import LoadError
from idloom.sources import files
from idloom.sources.stored_table import StoredTable
from idloom.sources.workspace import own_scratch

# A partition is compacted once this many micro-batches have appended to it.
MAX_SEGMENTS = 32
BEFORE_FIRST_BATCH = -1


class StreamingJob(ABC):
    """A streaming job that stores its tables and checkpoint in `folder`. Reuse the folder to resume."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Spark may replay the last batch after a restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the currently stored result."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval `every` (e.g. `10 minutes`), or with `availableNow` if omitted."""
        self._check_progress()
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = stream.writeStream.foreachBatch(self._absorb_own).trigger(**trigger)
        return writer.option("checkpointLocation", f"{self.folder}/progress").start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(stream).awaitTermination()
        return self.result()

    def _absorb_own(self, batch: DataFrame, batch_id: int) -> None:
        self._check_progress()
        self.absorb(batch, batch_id)

    def _check_progress(self) -> None:
        """Fail if the checkpoint was lost or replaced: batch IDs would restart at 0 and look already committed."""
        checkpoint_metadata = files.read_text(
            self.spark, f"{self.folder}/progress/metadata"
        )
        query_id = checkpoint_metadata and json.loads(checkpoint_metadata)["id"]
        stored_query_id = files.read_text(self.spark, f"{self.folder}/query_id")
        if stored_query_id is None and query_id:
            files.create_text_atomically(
                self.spark, f"{self.folder}/query_id", query_id
            )
        elif stored_query_id != query_id:
            raise LoadError(
                f"The progress that belongs to the tables in {self.folder} is lost; start in a new folder"
            )


def commit_batch(
    table: StoredTable,
    batch_id: int,
    build_df: Callable[[], DataFrame],
    max_pieces: int = MAX_SEGMENTS,
) -> None:
    """Commit the batch's rows together with its ID, skipping batches that are already committed.

    Writes are append-only, so the cost of a batch does not grow with the table. If the table has a merge
    rule, the append acts as an upsert.
    """
    if "batch_id" in table.notes and table.notes["batch_id"] >= batch_id:
        return
    if to_compact := [
        partition
        for partition in table.partitions
        if len(table.folders([partition])) >= max_pieces
    ]:
        table.compact(to_compact)
    with own_scratch(table.spark):
        table.append(build_df(), batch_id=batch_id)
