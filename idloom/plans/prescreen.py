"""Prescreen feeds against a stored Bloom filter of registry IDs when the registry is unavailable."""

from pyspark.sql import DataFrame

from idloom.errors import LoadError
from idloom.operators.matching import add_match_key
from idloom.operators.membership import (
    FILTER_SCHEMA,
    compute_block_count,
    build_bloom_filter,
    probe_bloom_filter,
)
from idloom.sources.stored_table import StoredTable


def write_scope_filter(scope: DataFrame, root: str) -> None:
    """Write a Bloom filter of the scope's IDs (under 3 bytes per row), overwriting any existing one."""
    n_blocks = compute_block_count(scope.count())
    StoredTable(scope.sparkSession, root, FILTER_SCHEMA).overwrite(
        build_bloom_filter(scope, n_blocks), n_blocks=n_blocks
    )


def screen_feed(feed: DataFrame, root: str) -> DataFrame:
    """Flag each distinct `ext_id` with `maybe_known`, which has no false negatives and very few false positives."""
    filter_table = StoredTable(feed.sparkSession, root, FILTER_SCHEMA)
    if not filter_table.version:
        raise LoadError(f"There is no summary at {root}")
    distinct_ids = add_match_key(feed.select("ext_id").distinct())
    return probe_bloom_filter(
        distinct_ids, filter_table.read(), filter_table.notes["n_blocks"]
    ).drop("match_key")
