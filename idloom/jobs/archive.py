"""Jobs that analyse the archived feeds."""

from pyspark.sql import DataFrame, SparkSession

from idloom.jobs.inputs import resolve_link_keys, resolve_output_dir, read_scope
from idloom.operators.history import (
    classify_past_runs,
    build_link_periods,
    compute_rejection_ages,
    diff_consecutive_runs,
    compute_run_totals,
)
from idloom.operators.matching import filter_to_scope
from idloom.operators.shrinkage import gate_past_runs
from idloom.settings import DEFAULT_SETTINGS, LoadSettings
from idloom.sources.stored_table import publish
from idloom.sources.tables import read_table

_DEFAULT_MAX_LOST_SHARE = 0.25


def discrepancy_trend(
    spark: SparkSession, data_dir: str, *, settings: LoadSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count each past run's lines, findings and links.

    Each run is matched only against scope rows created on or before its date, or with a null creation date.
    """
    scope = read_scope(spark, data_dir, settings)
    return compute_run_totals(
        classify_past_runs(read_table(spark, data_dir, "feed_archive"), scope)
    )


def link_history(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: LoadSettings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write and return the validity periods of each link, rebuilding the history that a refresh discards.

    A period extends from the first run that linked the pair (`valid_from`) to the first that no longer did
    (`valid_to`, null for current links). Runs with no links are skipped, because the load would have
    aborted.
    """
    past_runs = classify_past_runs(
        read_table(spark, data_dir, "feed_archive"),
        read_scope(spark, data_dir, settings),
    )
    return publish(
        build_link_periods(past_runs),
        f"{resolve_output_dir(spark, output_dir)}/link_history",
    )


def discrepancy_aging(
    spark: SparkSession, data_dir: str, *, settings: LoadSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the past rejections of each currently rejected ID, to separate new from recurring rejections.

    Each spelling is returned with the number of runs that listed and rejected it, its first rejection and
    its last acceptance.
    """
    feed = read_table(spark, data_dir, "feed")
    archive = read_table(spark, data_dir, "feed_archive")
    return compute_rejection_ages(feed, archive, read_scope(spark, data_dir, settings))


def feed_run_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the IDs added to or removed from the feed between consecutive runs.

    Each `change` has the later run's date. `last_listed` is the latest earlier run containing the ID, so it
    is null for an ID added for the first time. Case and duplicates are ignored.
    """
    return diff_consecutive_runs(read_table(spark, data_dir, "feed_archive"))


def feed_shrink_gate(
    spark: SparkSession, data_dir: str, *, settings: LoadSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report which past runs would have been aborted for dropping too many existing links.

    The baseline starts as the target namespace's links, and runs are matched against the whole scope. A run's
    `outcome` is `no_links`, `shrunk` if its `lost_share` exceeds `settings.max_lost_share` (0.25 if
    unset), or `ok`. Only an `ok` run's links replace the baseline.
    """
    source, entity_type, target = resolve_link_keys(spark, data_dir, settings)
    archive = read_table(spark, data_dir, "feed_archive")
    registry = read_table(spark, data_dir, "registry")
    scope = filter_to_scope(registry, source, entity_type)
    existing_links = registry.filter(f"namespace_key = {target}")
    max_lost_share = (
        _DEFAULT_MAX_LOST_SHARE
        if settings.max_lost_share is None
        else settings.max_lost_share
    )
    return gate_past_runs(archive, scope, existing_links, entity_type, max_lost_share)
