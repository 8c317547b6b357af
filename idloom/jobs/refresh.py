"""Jobs that run a load against a stored copy of the registry."""

import warnings
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from idloom.errors import LoadSkipped, LoadStopped, NothingToLoad
from idloom.functions.frames import union_by_name
from idloom.jobs.inputs import copy_registry, read_name_tables, resolve_output_dir
from idloom.plans.configured import ConfiguredLoads
from idloom.plans.load import Load, Step
from idloom.plans.merge import merge_links
from idloom.plans.replay import replay_runs
from idloom.plans.rollback import label_changed_rows, rollback_load
from idloom.settings import DEFAULT_SETTINGS, LoadSettings
from idloom.sources.registry import StoredRegistry
from idloom.sources.stored_table import publish
from idloom.sources.tables import read_table

_LOAD_INTERVAL = timedelta(weeks=1)


def refresh_namespace(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: LoadSettings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the load on the current feed and return the updated registry.

    The new links overwrite all existing rows in the target namespace, regardless of entity type. If
    the feed produces no links, this is logged and the registry is returned unchanged.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    registry = copy_registry(spark, data_dir, output_dir)
    with _warn_on_empty_load():
        Load(registry, read_name_tables(spark, data_dir), output_dir, settings).run(
            read_table(spark, data_dir, "feed")
        )
    return registry.read()


def full_load(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: LoadSettings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the load end to end from the latest valid fetch of XML responses, and return the stored links.

    The fetch is converted to an ID list, which produces the report, bulk file and links, all with the fetch
    date. If there is no valid fetch or no link, nothing is replaced and the result is empty.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    registry = copy_registry(spark, data_dir, output_dir)
    load = Load(registry, read_name_tables(spark, data_dir), output_dir, settings)
    links = registry.read([])
    with _warn_on_empty_load():
        links = load.run_from_responses(read_table(spark, data_dir, "search_responses"))
    return links.select("row_key", "ext_id", "entity_key", "created_by", "created_on")


def refresh_rerun(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: LoadSettings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the load, rerun it on its own output with a date one week later, and return each run's stored links.

    The second run overwrites the first run's links and files instead of appending to them, and continues
    the first run's key sequence.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    registry = copy_registry(spark, data_dir, output_dir)
    runs = []
    for run_no, load_date in enumerate(
        [settings.load_date, settings.load_date + _LOAD_INTERVAL], start=1
    ):
        load = Load(
            registry,
            read_name_tables(spark, data_dir),
            output_dir,
            replace(settings, load_date=load_date),
        )
        links = registry.read([])
        with _warn_on_empty_load():
            links = load.run(read_table(spark, data_dir, "feed"))
        runs.append(
            links.selectExpr(
                f"{run_no} AS run_no", "row_key", "ext_id", "entity_key", "created_on"
            )
        )
    return union_by_name(*runs)


def refresh_restart(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: LoadSettings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Simulate failure recovery: interrupt the load twice, resume from persisted state, and return the registry.

    The load is interrupted first after the bulk file is written, then partway through replacing the links.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    registry = copy_registry(spark, data_dir, output_dir)
    load = Load(registry, read_name_tables(spark, data_dir), output_dir, settings)
    for stop_after in (Step.BULK_WRITTEN, Step.REPLACING, None):
        registry = StoredRegistry(spark, registry.root)
        with suppress(LoadStopped), _warn_on_empty_load():
            replace(load, registry=registry, stop_after=stop_after).run(
                read_table(spark, data_dir, "feed")
            )
    return registry.read().select(
        "row_key", "ext_id", "namespace_key", "entity_key", "entity_type_key"
    )


def refresh_rollback(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: LoadSettings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Simulate a rollback: run the load to completion, revert it from persisted state, and return the changed rows.

    Each new link is `removed`, and each row that the load deleted is `restored`, including manually entered rows.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    resolver = read_name_tables(spark, data_dir)
    registry = copy_registry(spark, data_dir, output_dir)
    changed_rows = label_changed_rows(registry.read([]), registry.read([]))
    with _warn_on_empty_load():
        Load(registry, resolver, output_dir, settings).run(
            read_table(spark, data_dir, "feed")
        )
        changed_rows = rollback_load(
            StoredRegistry(spark, registry.root), resolver.load_keys(settings).target
        )
    return changed_rows.select(
        "row_key",
        "action",
        "ext_id",
        "entity_key",
        "entity_type_key",
        "created_by",
        "created_on",
    )


def refresh_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: LoadSettings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert the new links into the target namespace, preserving the keys and dates of retained links.

    Each link is returned with its `action`: `kept` unchanged, `updated` to another entity, or
    `inserted` with a new key. All other rows in the namespace are deleted.
    """
    registry = copy_registry(spark, data_dir, resolve_output_dir(spark, output_dir))
    links = merge_links(
        read_table(spark, data_dir, "feed"),
        registry,
        read_name_tables(spark, data_dir),
        settings,
    )
    return links.select(
        "row_key", "ext_id", "entity_key", "created_on", "modified_on", "action"
    )


def multi_load_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: LoadSettings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Run all configured loads from their catalog searches, skipping those that fail validation.

    Every load reads the same initial registry snapshot. If multiple valid loads share a target, only the
    last one runs. The links are returned with keys assigned by load and then by ID. Each load's outcome
    and findings are stored.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    registry = copy_registry(spark, data_dir, output_dir)
    loads = ConfiguredLoads(
        read_table(spark, data_dir, "load_settings"), read_name_tables(spark, data_dir)
    )
    catalog = read_table(spark, data_dir, "gene_catalog")
    links = loads.run(
        catalog, registry, output_dir, settings.load_date, settings.wording
    )
    return links.select(
        "row_key",
        "load_id",
        "ext_id",
        "namespace_key",
        "entity_key",
        "entity_type_key",
        "created_by",
    )


def archive_replay(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: LoadSettings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Replay the archived feeds in date order, and return a ledger of each run's inserts and deletes.

    Every run is matched against the whole scope. A run with no links is a no-op, has a null
    `first_key` and `last_key`, and does not block later runs.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    registry = copy_registry(spark, data_dir, output_dir)
    ledger = replay_runs(
        read_table(spark, data_dir, "feed_archive"),
        registry,
        read_name_tables(spark, data_dir),
        settings,
    )
    return publish(ledger, f"{output_dir}/ledger")


@contextmanager
def _warn_on_empty_load() -> Iterator[None]:
    """Convert `NothingToLoad` to a `LoadSkipped` warning, so the job still returns a result."""
    try:
        yield
    except NothingToLoad as exc:
        warnings.warn(LoadSkipped(exc), stacklevel=3)
