"""Keeps the target namespace in sync with the latest feed's links as feeds arrive."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from idloom.operators.links import build_links
from idloom.operators.matching import (
    accepted_matches,
    count_spellings,
    index_scope,
    classify_spellings,
    filter_to_scope,
)
from idloom.operators.names import LoadKeys
from idloom.sources.registry import StoredRegistry
from idloom.sources.workspace import materialize, staged
from idloom.streaming.feeds import FeedStaging
from idloom.streaming.follower import StreamingJob

log = logging.getLogger(__name__)


class LinkRefresh(StreamingJob):
    """Publishes the links of the latest run that has any; late lines for older runs have no effect.

    New lines can also invalidate a run's last link. The job then falls back to an earlier run,
    or, if none has links, restores the links from before the stream started. The publish state is
    stored in the registry's own commit metadata, so the two stay consistent across restarts.
    """

    def __init__(
        self, spark: SparkSession, folder: str, registry: StoredRegistry, keys: LoadKeys
    ) -> None:
        super().__init__(spark, folder)
        self._registry = registry
        self._keys = keys
        self._note = f"followed_namespace_{keys.target}"
        self._staging = FeedStaging(spark, folder)
        self._index = materialize(
            index_scope(
                filter_to_scope(registry.read([keys.source]), keys.source, keys.type)
            )
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        """Stage the lines and refresh the namespace if they affect it."""
        self._staging.absorb(batch, batch_id)
        self._registry.refresh()
        state = self._state()
        if state.get("batch_id") == batch_id:
            return
        lines = self._staging.lines
        published_date = state.get("run_date", "")
        for run_date in reversed(lines.partitions):
            if run_date < published_date or run_date in lines.added_partitions:
                if self._publish(run_date, batch_id):
                    return
            elif run_date == published_date:
                return
        if published_date:
            log.warning("No run has a link any more; putting the earlier links back")
            self._commit(
                self._registry.at(state["base_version"]).read([self._keys.target]),
                "",
                batch_id,
                0,
            )

    def result(self) -> DataFrame:
        """Return the links published by this stream."""
        return self._registry.read(
            [self._keys.target] if self._state().get("run_date") else []
        )

    def _publish(self, run_date: str, batch_id: int) -> bool:
        """Publish the links of one run, or return False if it has none."""
        classified = classify_spellings(
            count_spellings(self._staging.lines.read([run_date])), self._index
        )
        with staged(accepted_matches(classified), n_links="count(*)") as (
            accepted,
            metrics,
        ):
            if not metrics["n_links"]:
                return False
            first_key = max(self._registry.next_key(), self._state().get("next_key", 0))
            links = build_links(
                accepted, self._keys, first_key, date.fromisoformat(run_date)
            )
        self._commit(links, run_date, batch_id, first_key + metrics["n_links"])
        log.info("Published %d links of the run of %s", metrics["n_links"], run_date)
        return True

    def _commit(
        self, links: DataFrame, run_date: str, batch_id: int, next_key: int
    ) -> None:
        state = self._state()
        new_state = {
            "folder": self.folder,
            "batch_id": batch_id,
            "run_date": run_date,
            "next_key": max(next_key, state.get("next_key", 0)),
            "base_version": state.get("base_version", self._registry.version),
        }
        self._registry.replace(links, [self._keys.target], **{self._note: new_state})

    def _state(self) -> dict:
        state = self._registry.notes.get(self._note, {})
        return state if state.get("folder") == self.folder else {}
