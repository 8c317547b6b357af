"""Individual load steps exposed as jobs, for inspecting intermediate results."""

from pyspark.sql import DataFrame, SparkSession

from idloom.functions.frames import aggregate, with_sql_columns
from idloom.jobs.inputs import (
    read_name_tables,
    resolve_output_dir,
    read_scope,
    read_verdicts,
)
from idloom.operators import links, matching, profiling
from idloom.operators.numbering import add_row_numbers
from idloom.operators.report import FINDING_ORDER, format_findings
from idloom.operators.skew import replicate_rows
from idloom.plans.reconciliation import ID_LIST
from idloom.settings import DEFAULT_SETTINGS, LoadSettings
from idloom.sources import registry as stored
from idloom.sources.tables import read_table
from idloom.sources.text import read_id_list, write_id_list


def id_list_sink(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the feed as an ID list, one ID per line, and return the IDs read back from it."""
    path = f"{resolve_output_dir(spark, output_dir)}/{ID_LIST}"
    write_id_list(read_table(spark, data_dir, "feed"), path)
    return read_id_list(spark, path)


def registry_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every registry row enriched with its namespace, entity type and author names."""
    tables = ("registry", "id_namespaces", "entity_types", "load_users")
    return profiling.with_names(
        *(read_table(spark, data_dir, table) for table in tables)
    )


def lookup_keys(
    spark: SparkSession, data_dir: str, *, settings: LoadSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Resolve the load's four configured names to keys and count the registry rows that use each key."""
    keys = read_name_tables(spark, data_dir).load_keys(settings)
    return profiling.count_key_usage(read_table(spark, data_dir, "registry"), keys)


def next_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row key that would be assigned to the first new link."""
    return aggregate(read_table(spark, data_dir, "registry"), next_key=stored.NEXT_KEY)


def scope_registry(
    spark: SparkSession, data_dir: str, *, settings: LoadSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the in-scope registry rows that the feed is matched against."""
    return read_scope(spark, data_dir, settings).select(
        "row_key", "ext_id", "entity_key"
    )


def fold_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed line with its lowercase match key."""
    return matching.add_match_key(read_table(spark, data_dir, "feed"))


def unmatched_ids(
    spark: SparkSession, data_dir: str, *, settings: LoadSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the feed lines that match no in-scope row, including duplicates."""
    return replicate_rows(
        read_verdicts(spark, data_dir, settings).filter(matching.UNMATCHED), "n_feed"
    ).select("ext_id")


def ambiguous_ids(
    spark: SparkSession, data_dir: str, *, settings: LoadSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the matched ID spellings that occur in multiple feed lines or multiple in-scope rows."""
    return (
        read_verdicts(spark, data_dir, settings)
        .filter(matching.AMBIGUOUS)
        .select("ext_id")
    )


def shared_entity_ids(
    spark: SparkSession, data_dir: str, *, settings: LoadSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the ID spellings that match an entity with multiple in-scope rows."""
    return (
        read_verdicts(spark, data_dir, settings)
        .filter(matching.SHARED)
        .select("ext_id")
    )


def rejected_ids(
    spark: SparkSession, data_dir: str, *, settings: LoadSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the distinct ID spellings that violate any matching rule."""
    return (
        read_verdicts(spark, data_dir, settings).filter("NOT accepted").select("ext_id")
    )


def accepted_matches(
    spark: SparkSession, data_dir: str, *, settings: LoadSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the ID spellings that pass all matching rules, each with its entity."""
    return matching.accepted_matches(read_verdicts(spark, data_dir, settings))


def order_ids(
    spark: SparkSession, data_dir: str, *, settings: LoadSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Number the findings in report order: by rule, then lexicographically by ID."""
    findings = matching.build_findings(
        read_verdicts(spark, data_dir, settings), settings.wording
    )
    return add_row_numbers(findings.drop("reason"), FINDING_ORDER, "pos").select(
        "pos", "rule_no", "ext_id"
    )


def format_lines(
    spark: SparkSession, data_dir: str, *, settings: LoadSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each finding with its fixed-width report line."""
    findings = matching.build_findings(
        read_verdicts(spark, data_dir, settings), settings.wording
    )
    return format_findings(findings).select("rule_no", "ext_id", "line")


def stamp_audit(
    spark: SparkSession, data_dir: str, *, settings: LoadSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each accepted match with the user and date audit columns for its link."""
    keys = read_name_tables(spark, data_dir).load_keys(settings)
    matches = accepted_matches(spark, data_dir, settings=settings)
    return links.add_audit_columns(
        with_sql_columns(matches, user_key=f"{keys.user}L"), settings.load_date
    )


def link_records(
    spark: SparkSession, data_dir: str, *, settings: LoadSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the registry rows that a load would add, without writing a report or a bulk file."""
    keys = read_name_tables(spark, data_dir).load_keys(settings)
    first_key = stored.next_key(read_table(spark, data_dir, "registry"))
    return links.build_links(
        accepted_matches(spark, data_dir, settings=settings),
        keys,
        first_key,
        settings.load_date,
    )
