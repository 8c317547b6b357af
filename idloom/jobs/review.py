"""Jobs that help curators diagnose and fix rejected IDs."""

from pyspark.sql import DataFrame, SparkSession

from idloom.jobs.inputs import (
    resolve_link_keys,
    read_name_tables,
    read_markers,
    read_scope,
)
from idloom.operators import curation
from idloom.operators.matching import (
    accepted_matches,
    classify_feed,
    filter_to_scope,
    find_unmatched_spellings,
)
from idloom.operators.names import entity_type_ref, namespace
from idloom.operators.similarity import find_one_edit_candidates, find_similar_entities
from idloom.settings import DEFAULT_SETTINGS, LoadSettings
from idloom.sources.tables import read_table

# Maps each translation output column to the namespace that populates it.
TRANSLATION_NAMESPACES = {
    "register_id": "Marker Register",
    "model_id": "Gene Model",
    "protein_id": "Protein Store",
}


def conflict_evidence(
    spark: SparkSession, data_dir: str, *, settings: LoadSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the registry rows matching each ambiguous or shared ID, with who created them and when.

    There is one row per rejected spelling and matching scope row. `entity_rows` counts that
    entity's scope rows, and `other_id` is the smallest of its other IDs.
    """
    feed = read_table(spark, data_dir, "feed")
    users = read_table(spark, data_dir, "load_users")
    return curation.get_conflict_details(
        feed, read_scope(spark, data_dir, settings), users
    )


def unmatched_elsewhere(
    spark: SparkSession, data_dir: str, *, settings: LoadSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find the other namespaces and entity types under which unmatched feed IDs are registered.

    Such an ID was most likely misclassified or sent in the wrong feed. IDs absent from the whole registry
    are excluded.
    """
    unmatched = find_unmatched_spellings(
        read_table(spark, data_dir, "feed"), read_scope(spark, data_dir, settings)
    )
    tables = ("registry", "id_namespaces", "entity_types")
    return curation.find_out_of_scope_matches(
        unmatched, *(read_table(spark, data_dir, table) for table in tables)
    )


def unmatched_repair(
    spark: SparkSession, data_dir: str, *, settings: LoadSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Suggest an entity for unmatched IDs that differ only by padding, a label, a version or zeros.

    Every unmatched spelling is listed with its `normal_form` and the number of entities that share it
    (`n_entities`). `entity_key` is set only if there is exactly one.
    """
    scope = read_scope(spark, data_dir, settings)
    return curation.suggest_repairs(
        find_unmatched_spellings(read_table(spark, data_dir, "feed"), scope), scope
    )


def unmatched_near_ids(
    spark: SparkSession, data_dir: str, *, settings: LoadSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find all registered IDs at Levenshtein distance 1 from an unmatched feed ID.

    An edit is one character insertion, deletion or substitution; a transposition counts as two. Case is ignored.
    """
    scope = read_scope(spark, data_dir, settings)
    return find_one_edit_candidates(
        find_unmatched_spellings(read_table(spark, data_dir, "feed"), scope), scope
    )


def run_together_ids(
    spark: SparkSession, data_dir: str, *, settings: LoadSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Split comma- or semicolon-delimited feed lines into IDs, and report which of them would link.

    A load reports such a line as one unmatched ID, so the links of all IDs on it are silently lost.
    """
    return curation.split_concatenated_ids(
        read_table(spark, data_dir, "feed"), read_scope(spark, data_dir, settings)
    )


def sole_blockers(
    spark: SparkSession, data_dir: str, *, settings: LoadSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the rejected IDs that are blocked by a single registry row, along with that row.

    These are the easiest to fix: `blocking_key` identifies the only other row of the ID or of the entity,
    and without it the ID would link to `entity_key`.
    """
    return curation.find_sole_blocking_rows(
        read_table(spark, data_dir, "feed"), read_scope(spark, data_dir, settings)
    )


def stale_links(
    spark: SparkSession, data_dir: str, *, settings: LoadSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find the stored links invalidated by changes to the source namespace since the last load.

    The `problem` is `other_type`, `unmatched`, `ambiguous`, `moved` to another entity, or `shared`. The
    feed is not used.
    """
    source, marker_type, target = resolve_link_keys(spark, data_dir, settings)
    registry = read_table(spark, data_dir, "registry")
    links = registry.filter(f"namespace_key = {target}")
    return curation.find_stale_links(
        links, filter_to_scope(registry, source, marker_type), marker_type
    )


def reconcile_preferred(
    spark: SparkSession, data_dir: str, *, settings: LoadSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the links that would be gained or lost by ignoring duplicates and non-preferred rows.

    Only spellings whose entity differs between strict and relaxed matching are listed; null means no link.
    """
    scope = read_scope(spark, data_dir, settings)
    return curation.diff_relaxed_matches(
        classify_feed(read_table(spark, data_dir, "feed"), scope), scope
    )


def marker_link_coverage(
    spark: SparkSession, data_dir: str, *, settings: LoadSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report whether the load would link each marker and, if not, why.

    The `status` is `linked`, `rejected`, `not_in_feed` or `no_source_id`. Together with `had_link`, it
    identifies the markers that are about to lose their link.
    """
    source, marker_type, target = resolve_link_keys(spark, data_dir, settings)
    markers = read_table(spark, data_dir, "registry").filter(
        f"entity_type_key = {marker_type}"
    )
    verdicts = classify_feed(
        read_table(spark, data_dir, "feed"),
        filter_to_scope(markers, source, marker_type),
    )
    return curation.compute_link_coverage(verdicts, markers, source, target)


def id_translation(
    spark: SparkSession, data_dir: str, *, settings: LoadSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Translate the accepted feed IDs, through their markers, into public IDs of other namespaces.

    If a marker has several IDs in a namespace, use the oldest preferred one, falling back to the oldest.
    """
    source, marker_type, *translation_keys = read_name_tables(spark, data_dir).keys(
        namespace(settings.source_name),
        entity_type_ref(settings.type_name),
        *map(namespace, TRANSLATION_NAMESPACES.values()),
    )
    markers = read_table(spark, data_dir, "registry").filter(
        f"entity_type_key = {marker_type}"
    )
    verdicts = classify_feed(
        read_table(spark, data_dir, "feed"),
        filter_to_scope(markers, source, marker_type),
    )
    return curation.translate_ids(
        accepted_matches(verdicts),
        markers,
        dict(zip(TRANSLATION_NAMESPACES, translation_keys)),
    )


def duplicate_marker_candidates(
    spark: SparkSession, data_dir: str, *, settings: LoadSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find likely duplicate markers: pairs with at least two shared IDs and a Jaccard similarity of at least 0.5.

    IDs are compared per namespace, ignoring case. All such pairs are found, and their `similarity` is
    exact.
    """
    return find_similar_entities(read_markers(spark, data_dir, settings))
