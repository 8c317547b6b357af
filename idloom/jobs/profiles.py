"""Jobs that profile the registry and the feeds with exact or approximate statistics."""

from pyspark.sql import DataFrame, SparkSession

from idloom.jobs.inputs import resolve_output_dir, read_scope
from idloom.operators import profiling, sketches
from idloom.plans.prescreen import screen_feed, write_scope_filter
from idloom.settings import DEFAULT_SETTINGS, LoadSettings
from idloom.sources.stored_table import publish
from idloom.sources.tables import read_table


def namespace_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how close each namespace is to one-to-one, to assess its suitability as a source.

    Counts are exact, case-insensitive and grouped by namespace and entity type. `n_linkable` counts the
    rows that share neither their ID nor their entity, which are the ones a load could link.
    """
    return profiling.compute_namespace_cardinality(
        read_table(spark, data_dir, "registry")
    )


def namespace_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the IDs shared by each pair of namespaces, which a misconfigured source would still match.

    Case is ignored. Each overlapping pair is listed once, with the overlap as a fraction of each side's IDs.
    """
    return profiling.compute_namespace_overlap(read_table(spark, data_dir, "registry"))


def entity_id_index(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write and return the public lookup table: each entity's ID count and first five IDs per namespace.

    Only rows with `is_private` 0 are public. IDs are sorted preferred first, then lexicographically.
    """
    index = profiling.build_public_id_index(read_table(spark, data_dir, "registry"))
    return publish(index, f"{resolve_output_dir(spark, output_dir)}/id_index")


def registry_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that each user created and edited, by namespace and month.

    A row counts as edited only if it was modified on a later day than it was created. Events with a null
    user or date are excluded.
    """
    registry = read_table(spark, data_dir, "registry")
    return profiling.count_monthly_activity(
        registry, read_table(spark, data_dir, "load_users")
    )


def approx_namespace_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct ID and entity counts for each namespace and for the whole registry.

    The row with a null key is the registry total. Row counts are exact, and the estimation error is well
    under 5%.
    """
    return sketches.estimate_namespace_distinct_counts(
        read_table(spark, data_dir, "registry")
    )


def approx_run_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the pairwise overlap of archived feeds, to detect drift and truncated or incorrect feeds.

    The errors in the estimated union and intersection sizes are each well under 5% of the union size.
    """
    return sketches.estimate_run_overlap(read_table(spark, data_dir, "feed_archive"))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys, such as placeholder IDs and catch-all entities, that occur in at least 0.5% of registry rows.

    An `id` is lowercased and an `entity` is formatted as `type:key`. Values under 0.4% are never reported,
    and the count error is at most 0.1% of all rows.
    """
    return sketches.find_heavy_hitters(read_table(spark, data_dir, "registry"))


def approx_fanout_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the row count per entity in each namespace.

    The 50th, 90th and 99th percentiles are observed values with a rank error under 0.5 percentage points.
    """
    return sketches.estimate_fanout_quantiles(read_table(spark, data_dir, "registry"))


def feed_prescreen(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: LoadSettings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write a compact membership filter of the scope's IDs, and use it alone to flag definitely unmatched feed IDs.

    `maybe_known` is true for every ID in the scope, with a false positive rate of about 0.1%.
    """
    filter_path = f"{resolve_output_dir(spark, output_dir)}/summary"
    write_scope_filter(read_scope(spark, data_dir, settings), filter_path)
    return screen_feed(read_table(spark, data_dir, "feed"), filter_path)
