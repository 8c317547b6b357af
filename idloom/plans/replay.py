"""Backfill missed loads from the archived feeds."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from idloom.functions.frames import create_local_df
from idloom.operators.history import count_run_spellings, compute_run_totals
from idloom.operators.links import build_links
from idloom.operators.matching import (
    accepted_matches,
    index_scope,
    classify_spellings,
    filter_to_scope,
)
from idloom.operators.names import NameBook
from idloom.settings import LoadSettings
from idloom.sources.registry import RegistryStore
from idloom.sources.workspace import staged

log = logging.getLogger(__name__)

_RUN_SUMMARY_SCHEMA = "run_date date, n_feed bigint, n_links bigint, n_deleted bigint, first_key bigint, last_key bigint"


def replay_runs(
    archive: DataFrame,
    registry: RegistryStore,
    resolver: NameBook,
    settings: LoadSettings,
) -> DataFrame:
    """Update the registry as if every run had been loaded in date order, and return a summary per run.

    A run modifies only the target namespace, which is never used for matching. All runs can therefore
    be classified in one pass, each run's key range can be derived from the counts, and only the links
    of the last successful run need to be written.
    """
    keys = resolver.load_keys(settings)
    scope_index = index_scope(
        filter_to_scope(registry.read([keys.source]), keys.source, keys.type)
    )
    next_key = registry.next_key()
    n_current_links = registry.read([keys.target]).count()

    with staged(
        classify_spellings(count_run_spellings(archive), scope_index).drop("match_key")
    ) as (classified, _):
        run_summaries, last_load_date = [], None
        for run in sorted(
            compute_run_totals(classified)
            .select("run_date", "n_feed", "n_links")
            .collect()
        ):
            if run.n_links:
                run_summaries.append(
                    (*run, n_current_links, next_key, next_key + run.n_links - 1)
                )
                last_load_date, n_current_links, next_key = (
                    run.run_date,
                    run.n_links,
                    next_key + run.n_links,
                )
            else:
                log.warning(
                    "The run of %s has no ID that can be linked and changes nothing",
                    run.run_date,
                )
                run_summaries.append((*run, 0, None, None))
        if last_load_date:
            accepted = accepted_matches(
                classified.filter(col("run_date") == last_load_date)
            )
            registry.replace(
                build_links(accepted, keys, next_key - n_current_links, last_load_date),
                [keys.target],
            )
    return create_local_df(archive.sparkSession, run_summaries, _RUN_SUMMARY_SCHEMA)
