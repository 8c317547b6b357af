"""Jobs that reconcile the current feed against the registry without modifying the registry."""

from pyspark.sql import DataFrame, SparkSession

from idloom.errors import LoadError
from idloom.functions.bulk_format import line_key
from idloom.jobs.inputs import (
    resolve_link_keys,
    read_name_tables,
    resolve_output_dir,
    read_scope,
    read_verdicts,
)
from idloom.operators import matching
from idloom.operators.links import preview_changes, summarize_load
from idloom.operators.numbering import add_row_numbers
from idloom.operators.report import LINE_ORDER
from idloom.plans.configured import ConfiguredLoads
from idloom.plans.reconciliation import BULK_FILE, REPORT, reconciled
from idloom.plans.run_log import run_log
from idloom.settings import DEFAULT_SETTINGS, LoadSettings
from idloom.sources.registry import next_key
from idloom.sources.tables import read_table
from idloom.sources.text import write_bulk_file, write_lines


def reconcile(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: LoadSettings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the discrepancy report, then export and return a new link for each ID that maps one-to-one.

    Links are complete registry rows in the target namespace, spelled as in the feed, with keys starting after
    the registry's maximum key. The report is written first, so it exists even if there are no links.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    keys = read_name_tables(spark, data_dir).load_keys(settings)
    registry = read_table(spark, data_dir, "registry")
    scope = matching.filter_to_scope(registry, keys.source, keys.type)
    with run_log(spark, output_dir), reconciled(
        read_table(spark, data_dir, "feed"), scope, settings
    ) as result:
        result.write_report(output_dir)
        links = result.links(keys, next_key(registry))
        write_bulk_file(links, f"{output_dir}/{BULK_FILE}", settings.bulk_date_format)
    return links


def discrepancy_report(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: LoadSettings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the curators' fixed-width report of the IDs that cannot be linked, and return its lines.

    The report has five header lines, the findings sorted by rule and ID, and a total. It is written
    even if there are no findings.
    """
    with reconciled(
        read_table(spark, data_dir, "feed"),
        read_scope(spark, data_dir, settings),
        settings,
    ) as result:
        lines = add_row_numbers(result.report_lines(), LINE_ORDER, "line_no").select(
            "line_no", "line"
        )
    write_lines(lines, f"{resolve_output_dir(spark, output_dir)}/{REPORT}")
    return lines


def link_export(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: LoadSettings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the new links as a bulk file in key order, and return the lines read back from it.

    Each line has the registry's 13 columns, tab-delimited. The format does not support escaping, so an
    accepted ID containing a tab, line break or backslash fails the job.
    """
    keys = read_name_tables(spark, data_dir).load_keys(settings)
    registry = read_table(spark, data_dir, "registry")
    first_key = next_key(registry)
    scope = matching.filter_to_scope(registry, keys.source, keys.type)
    with reconciled(read_table(spark, data_dir, "feed"), scope, settings) as result:
        if n_unwritable := result.totals["n_unwritable"]:
            raise LoadError(
                f"{n_unwritable} accepted IDs hold a tab, line break or backslash"
            )
        links = result.links(keys, first_key)
    bulk_file = write_bulk_file(
        links,
        f"{resolve_output_dir(spark, output_dir)}/{BULK_FILE}",
        settings.bulk_date_format,
    )
    return bulk_file.read().select(
        (line_key() - first_key + 1).alias("line_no"), "line"
    )


def match_ids(
    spark: SparkSession, data_dir: str, *, settings: LoadSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """List every entity that each feed spelling matches, before any rule is applied.

    `n_pairs` is the spelling's feed line count times the entity's matching row count. The pairs are never
    materialized, because their number would grow quadratically for a placeholder ID.
    """
    return matching.build_match_pairs(
        read_table(spark, data_dir, "feed"), read_scope(spark, data_dir, settings)
    )


def discrepancies(
    spark: SparkSession, data_dir: str, *, settings: LoadSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the findings as a table: unmatched IDs (1), ambiguous IDs (2) and IDs that share an entity (3).

    Unmatched IDs are listed once per feed line, the others once per spelling. A spelling can violate both
    rules 2 and 3.
    """
    return matching.build_findings(
        read_verdicts(spark, data_dir, settings), settings.wording
    ).drop("copy_no")


def feed_outcomes(
    spark: SparkSession, data_dir: str, *, settings: LoadSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the match verdict for each feed spelling, with the counts that determine it.

    A spelling is `accepted`, and has an `entity_key`, if it appears on one line (`n_feed`), matches one
    scope row (`n_matches`) and that row's entity has no other scope row (`shares_entity`).
    """
    verdicts = read_verdicts(spark, data_dir, settings)
    return verdicts.select(
        "ext_id", "n_feed", "n_matches", "shares_entity", "accepted", "entity_key"
    )


def multi_id_entities(
    spark: SparkSession, data_dir: str, *, settings: LoadSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find entities with multiple source rows, and count the feed spellings each blocks from linking.

    `n_rows` greater than `n_ids` indicates duplicate rows, and `n_blocked` helps prioritize fixes.
    """
    return matching.find_multi_id_entities(
        read_table(spark, data_dir, "feed"), read_scope(spark, data_dir, settings)
    )


def load_summary(
    spark: SparkSession, data_dir: str, *, settings: LoadSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute a load's control totals as a dry run: findings, links, rows to delete and next key.

    `n_discrepancies` counts findings, as the report does, and `n_rejected` counts the rejected spellings.
    """
    source, entity_type, target = resolve_link_keys(spark, data_dir, settings)
    registry = read_table(spark, data_dir, "registry")
    scope = matching.filter_to_scope(registry, source, entity_type)
    return summarize_load(
        matching.classify_feed(read_table(spark, data_dir, "feed"), scope),
        registry,
        target,
    )


def refresh_preview(
    spark: SparkSession, data_dir: str, *, settings: LoadSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Preview which links a refresh would add, keep, move and delete.

    There is one row per exact ID that is linked now or would be. A deleted link is marked `rejected` if
    its ID is still in the feed, and `unlisted` otherwise.
    """
    source, entity_type, target = resolve_link_keys(spark, data_dir, settings)
    registry = read_table(spark, data_dir, "registry")
    scope = matching.filter_to_scope(registry, source, entity_type)
    verdicts = matching.classify_feed(read_table(spark, data_dir, "feed"), scope)
    return preview_changes(
        verdicts, registry.filter(f"namespace_key = {target}"), entity_type
    )


def load_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each configured load would run, or which validation check it would fail first.

    A load's feed is its uncapped catalog search. The checks are, in order, `empty_feed`, `bad_target`,
    `bad_source`, `bad_type`, `bad_user` and `no_links`. `n_links` is null for a load that fails before
    matching.
    """
    loads = ConfiguredLoads(
        read_table(spark, data_dir, "load_settings"), read_name_tables(spark, data_dir)
    )
    return loads.check(
        read_table(spark, data_dir, "gene_catalog"),
        read_table(spark, data_dir, "registry"),
    )
