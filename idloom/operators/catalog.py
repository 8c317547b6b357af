"""Queries the gene catalog, the upstream source of feeds."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, col

from idloom.functions.frames import aggregate, union_by_name
from idloom.operators.matching import add_match_key
from idloom.operators.numbering import add_row_numbers
from idloom.operators.skew import join_small_table, replicate_rows
from idloom.settings import CatalogSearch


def search_catalog(catalog: DataFrame, search: CatalogSearch) -> DataFrame:
    """Return a feed with one `ext_id` per catalog row matching `search`. All comparisons are exact."""
    condition = (
        (col("db") == search.db)
        & (col("organism") == search.organism)
        & array_contains("tags", search.tag)
    )
    return catalog.filter(condition).select("ext_id")


def search_for_loads(catalog: DataFrame, loads: DataFrame) -> DataFrame:
    """Return the rows matching each load's `db`, `organism` and `tag` in a single catalog scan."""
    hits = join_small_table(catalog, loads, ["db", "organism"]).filter(
        "array_contains(tags, tag)"
    )
    return hits.drop("db", "organism", "tags", "tag")


def cap_hits(hits: DataFrame) -> DataFrame:
    """Limit each load to its first `max_rows` hits in ID order and flag truncated results."""
    # Count and re-expand duplicate IDs so that `copy_no` can break ties in the sort.
    hit_counts = aggregate(hits, ["load_id", "max_rows", "ext_id"], times="count(*)")
    numbered = add_row_numbers(
        replicate_rows(hit_counts, "times"),
        ["ext_id", "copy_no"],
        "pos",
        within=["load_id"],
        total="n_hits",
    )
    capped = numbered.filter("max_rows IS NULL OR pos <= max_rows")
    return capped.selectExpr(
        "load_id",
        "pos",
        "ext_id",
        "n_hits",
        "coalesce(n_hits > max_rows, false) AS truncated",
    )


def audit_feed(feed: DataFrame, catalog: DataFrame, search: CatalogSearch) -> DataFrame:
    """Return the IDs found in either the feed or the search results but not both, with the likely `problem`."""
    db_rows = catalog.filter(col("db") == search.db).select(
        "ext_id",
        (col("organism") == search.organism).alias("of_organism"),
        array_contains("tags", search.tag).alias("tagged"),
    )
    id_counts = aggregate(
        add_match_key(
            union_by_name(feed.selectExpr("ext_id", "true AS listed"), db_rows)
        ),
        ["match_key"],
        n_feed="count(listed)",
        n_in_db="count_if(listed IS NULL)",
        n_of_organism="count_if(of_organism)",
        n_hits="count_if(of_organism AND tagged)",
    )
    return id_counts.filter("(n_feed > 0) <> (n_hits > 0)").selectExpr(
        "match_key",
        """CASE WHEN n_hits > 0 THEN 'not_in_feed'
                WHEN n_in_db = 0 THEN 'not_in_catalog'
                WHEN n_of_organism = 0 THEN 'other_organism'
                ELSE 'not_tagged' END AS problem""",
        "n_feed",
        "n_hits",
    )
