"""Jobs that build and validate feeds from search responses and the catalog."""

from pyspark.sql import DataFrame, SparkSession

from idloom.jobs.inputs import resolve_output_dir
from idloom.operators.catalog import (
    audit_feed,
    cap_hits,
    search_catalog,
    search_for_loads,
)
from idloom.operators.responses import bad_responses, listed_ids, parse_responses
from idloom.plans.fetch import publish_id_lists
from idloom.plans.maintenance import REJECTED
from idloom.plans.reconciliation import ID_LIST
from idloom.settings import DEFAULT_SETTINGS, LoadSettings
from idloom.sources.stored_table import publish
from idloom.sources.tables import read_table
from idloom.sources.text import write_id_list
from idloom.sources.workspace import materialize


def fetch_id_list(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write each fetch's XML responses as the ID list that a load reads, and return the numbered lines.

    Lines are numbered per `run_date`, by response and then in document order; duplicates are kept. A fetch
    with an invalid response, a multiline ID or no IDs is reported, and no list is written for it.
    """
    return publish_id_lists(
        read_table(spark, data_dir, "search_responses"),
        resolve_output_dir(spark, output_dir),
    )


def xml_extract_ids(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Extract the IDs from each valid response in document order, and quarantine invalid responses.

    An ID is the first text node of an `Id` element at any depth, decoded but not trimmed. A response is
    invalid if it is missing, is malformed or has an `Id` without text; other responses are unaffected.
    """
    parsed = materialize(
        parse_responses(read_table(spark, data_dir, "search_responses"))
    )
    publish(
        bad_responses(parsed), f"{resolve_output_dir(spark, output_dir)}/{REJECTED}"
    )
    return listed_ids(parsed).select("response_id", "pos", "ext_id")


def response_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each response is corrupt, empty or truncated.

    The `status` is the first that applies of `missing`, `malformed`, `empty_id`, `truncated` (the
    `declared` hit count exceeds `n_ids`), `no_ids` and `ok`.
    """
    parsed = parse_responses(read_table(spark, data_dir, "search_responses"))
    return parsed.select("response_id", "run_date", "status", "n_ids", "declared")


def catalog_search(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: LoadSettings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the load's search on the catalog, write the hits as an ID list and return them.

    Database, organism and tag must match exactly. Hits are neither capped nor deduplicated. A hit containing
    a line break cannot be written as one line, so it is stored intact alongside the list.
    """
    hits = search_catalog(read_table(spark, data_dir, "gene_catalog"), settings.search)
    write_id_list(hits, f"{resolve_output_dir(spark, output_dir)}/{ID_LIST}")
    return hits


def cap_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Limit each configured load to its first `max_rows` hits, and flag truncated results.

    Hits are numbered by `pos` in lexicographic ID order. `n_hits` is the count before the cap, and
    `truncated` shows whether any hits were dropped. A load without `max_rows` keeps all hits.
    """
    loads = read_table(spark, data_dir, "load_settings").select(
        "load_id", "db", "organism", "tag", "max_rows"
    )
    return cap_hits(
        search_for_loads(read_table(spark, data_dir, "gene_catalog"), loads)
    )


def feed_catalog_audit(
    spark: SparkSession, data_dir: str, *, settings: LoadSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare the feed with the catalog to find missing and stale IDs.

    A hit missing from the feed is `not_in_feed`. A feed ID that is not a hit is `not_in_catalog`,
    `other_organism` or `not_tagged`, according to the first search filter it fails. Case is ignored.
    """
    return audit_feed(
        read_table(spark, data_dir, "feed"),
        read_table(spark, data_dir, "gene_catalog"),
        settings.search,
    )
