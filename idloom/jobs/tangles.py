"""Graph jobs over registry rows connected by shared IDs and shared entities."""

from pyspark.sql import DataFrame, SparkSession

from idloom.graph import clusters, elimination
from idloom.graph.assignment import find_maximum_matching
from idloom.graph.nearest import nearest_markers
from idloom.jobs.inputs import read_name_tables, read_scope
from idloom.operators.names import entity_type_ref
from idloom.settings import DEFAULT_SETTINGS, LoadSettings
from idloom.sources.tables import read_table


def conflict_clusters(
    spark: SparkSession, data_dir: str, *, settings: LoadSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Group conflicting IDs and markers into connected components that a curator can resolve independently.

    In-scope rows are connected if they share an ID or a marker, directly or transitively. Each
    multi-row cluster is identified by its smallest row key; `n_blocked` counts the feed ID spellings
    it blocks.
    """
    return clusters.conflict_clusters(
        read_table(spark, data_dir, "feed"), read_scope(spark, data_dir, settings)
    )


def entity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group entities of all types into connected components by shared ID.

    Two entities are connected if they have the same ID in the same namespace. Returns every entity
    with its cluster's smallest row key and size.
    """
    return clusters.entity_clusters(read_table(spark, data_dir, "registry"))


def resolve_by_elimination(
    spark: SparkSession, data_dir: str, *, settings: LoadSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Assign markers to IDs iteratively, eliminating each assigned marker from the other IDs' candidates.

    An ID is assigned its only remaining candidate unless that marker is also another ID's only
    candidate. `round_no` is the iteration in which the assignment was made.
    """
    return elimination.resolve_by_elimination(read_scope(spark, data_dir, settings))


def nearest_marker(
    spark: SparkSession, data_dir: str, *, settings: LoadSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find the nearest marker reachable through shared IDs for every probe, sequence and other entity.

    `hops` is the path length, where an edge joins entities with the same ID in the same namespace.
    Ties are broken by smallest marker key, and both columns are null if no marker is reachable.
    """
    marker_type_keys = read_name_tables(spark, data_dir).all_keys(
        entity_type_ref(settings.type_name)
    )
    return nearest_markers(read_table(spark, data_dir, "registry"), marker_type_keys)


def max_link_matching(
    spark: SparkSession, data_dir: str, *, settings: LoadSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find a maximum bipartite matching of feed IDs to markers, an upper bound on what curation could recover.

    Returns every matched feed ID with its assigned marker, if any. `n_assigned` is the size of the
    matching; other matchings of the same size may exist.
    """
    return find_maximum_matching(
        read_table(spark, data_dir, "feed"), read_scope(spark, data_dir, settings)
    )
