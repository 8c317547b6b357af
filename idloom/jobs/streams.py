"""Streaming jobs that process all available input and return the stored result.

Rerunning a job with the same `output_dir` processes only the files added since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession

from idloom.jobs.inputs import (
    copy_registry,
    read_name_tables,
    resolve_output_dir,
    read_scope,
)
from idloom.operators.names import entity_type_ref, namespace
from idloom.settings import DEFAULT_SETTINGS, LoadSettings
from idloom.sources.registry import REGISTRY_COPY, StoredRegistry
from idloom.sources.tables import read_table, stream_table
from idloom.streaming.bulk import BulkUpsert
from idloom.streaming.feeds import FeedOutcomes, FeedStaging, UnmatchedRate
from idloom.streaming.links import LinkRefresh
from idloom.streaming.responses import ResponseIds
from idloom.streaming.source_changes import SourceChanges


def stream_response_ids(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Extract each fetch's IDs from incoming XML responses, quarantining invalid responses.

    Returns the occurrence count, response count and first-seen time for each ID in a fetch.
    """
    processor = ResponseIds(spark, resolve_output_dir(spark, output_dir))
    return processor.catch_up(stream_table(spark, data_dir, "search_responses"))


def stream_feed_staging(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Stage incoming feed lines, deduplicating within each run regardless of how late they arrive.

    `is_late` flags lines delayed by more than an hour, and is null if the send time is
    unknown.
    """
    processor = FeedStaging(spark, resolve_output_dir(spark, output_dir))
    return processor.catch_up(stream_table(spark, data_dir, "feed_archive"))


def stream_feed_outcomes(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: LoadSettings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally update the match outcome for each run and ID spelling as feed lines arrive.

    The `outcome` is `unmatched`, `ambiguous`, `shared` or `accepted`. A new line for an accepted ID
    revokes the acceptance; a redelivered line does not.
    """
    processor = FeedOutcomes(
        spark,
        resolve_output_dir(spark, output_dir),
        read_scope(spark, data_dir, settings),
    )
    return processor.catch_up(stream_table(spark, data_dir, "feed_archive"))


def stream_unmatched_rate(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: LoadSettings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Monitor the hourly rate of unmatched IDs to detect an incorrect feed before it is loaded.

    Each line is counted once, in the UTC hour of its send time. Lines with no send time are excluded.
    """
    processor = UnmatchedRate(
        spark,
        resolve_output_dir(spark, output_dir),
        read_scope(spark, data_dir, settings),
    )
    return processor.catch_up(stream_table(spark, data_dir, "feed_archive"))


def stream_link_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: LoadSettings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Keep the target namespace in sync with the latest feed's links as feed lines arrive.

    The latest feed is the most recent run with at least one link, so late-arriving lines from an older
    run never restore that run's links.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    keys = read_name_tables(spark, data_dir).load_keys(settings)
    registry = StoredRegistry(spark, f"{output_dir}/{REGISTRY_COPY}")
    if not registry.version:
        registry = copy_registry(spark, data_dir, output_dir)
    links = LinkRefresh(spark, output_dir, registry, keys).catch_up(
        stream_table(spark, data_dir, "feed_archive")
    )
    return links.select("ext_id", "entity_key", "created_on", "row_key")


def stream_bulk_upsert(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert incoming bulk lines into the registry by key, keeping the latest version of each row.

    Versions are ordered by `modified_on`, with null treated as oldest. Ties favour incoming lines over
    the stored row, and later lines over earlier ones. Malformed lines are quarantined.
    """
    processor = BulkUpsert(
        spark,
        resolve_output_dir(spark, output_dir),
        read_table(spark, data_dir, "registry"),
    )
    return processor.catch_up(stream_table(spark, data_dir, "bulk_lines"))


def stream_source_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: LoadSettings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Insert, update and delete the feed's links as incoming bulk lines change their source rows.

    Returns each accepted ID spelling with its entity and the `source_key` of its source row. Row
    versions are ranked as in `stream_bulk_upsert`, and a row can move into or out of scope.
    """
    keys = read_name_tables(spark, data_dir).keys(
        namespace(settings.source_name), entity_type_ref(settings.type_name)
    )
    feed = read_table(spark, data_dir, "feed")
    registry = read_table(spark, data_dir, "registry")
    processor = SourceChanges(
        spark, resolve_output_dir(spark, output_dir), feed, registry, *keys
    )
    return processor.catch_up(stream_table(spark, data_dir, "bulk_lines"))
