"""Matches a feed against the registry and decides which IDs can be linked.

The *scope* is the subset of the registry that a load matches against. A *spelling* is a raw,
case-sensitive feed ID: matching is case-insensitive, but each spelling gets its own match result.

Both sides are aggregated before the join, so an ID that appears on millions of feed lines and
millions of registry rows still joins one-to-one.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import get, lit

from idloom.functions.frames import aggregate, with_sql_columns, union_by_name
from idloom.functions.ids import match_key
from idloom.operators.skew import replicate_rows, salted_join
from idloom.settings import ReportWording

# The three rejection rules, as SQL predicates on a match result. An ID can violate the last two at once.
UNMATCHED = "n_matches = 0"
AMBIGUOUS = "n_matches > 0 AND greatest(n_feed, n_matches) > 1"
SHARED = "shares_entity"

# The control totals of a feed, as aggregates over its match results.
TOTALS = {
    "n_feed": "coalesce(sum(n_feed), 0)",
    "n_unmatched": f"coalesce(sum(if({UNMATCHED}, n_feed, 0)), 0)",
    "n_ambiguous": f"count_if({AMBIGUOUS})",
    "n_shared": f"count_if({SHARED})",
    "n_rejected": "count_if(NOT accepted)",
    "n_links": "count_if(accepted)",
}


def add_match_key(df: DataFrame) -> DataFrame:
    """Add a `match_key` column derived from `ext_id`."""
    return df.withColumn("match_key", match_key())


def filter_to_scope(
    registry: DataFrame, namespace_key: int, entity_type_key: int
) -> DataFrame:
    """Filter the registry to one namespace and entity type, regardless of flags, and add match keys."""
    return add_match_key(
        registry.filter(
            f"namespace_key = {namespace_key} AND entity_type_key = {entity_type_key}"
        )
    )


def count_spellings(feed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per spelling, with its `match_key` and feed line count `n_feed`."""
    return add_match_key(aggregate(feed, [*by, "ext_id"], n_feed="count(*)"))


def count_spellings_per_id(feed: DataFrame) -> DataFrame:
    """Count the distinct spellings of each `match_key` in the feed as `n_spellings`."""
    return aggregate(count_spellings(feed), ["match_key"], n_spellings="count(*)")


def find_unmatched_spellings(feed: DataFrame, scope: DataFrame) -> DataFrame:
    """Return the spellings that match no scope row."""
    return count_spellings(feed).join(
        scope.select("match_key").distinct(), "match_key", "left_anti"
    )


def index_scope(scope: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate the scope to one row per `match_key`, with `n_matches`, `shares_entity` and an `entity_key`.

    Joining each row to its entity's row count would send all rows of a catch-all entity to one task.
    Instead, each single-row entity emits a marker row (`vouches`) for its ID. An ID with more scope
    rows than markers belongs to an entity that has other rows.
    """
    entity_counts = aggregate(
        scope, [*by, "entity_key"], n_rows="count(*)", match_key="min(match_key)"
    )
    scope_with_markers = union_by_name(
        scope.selectExpr(*by, "match_key", "entity_key", "false AS vouches"),
        entity_counts.filter("n_rows = 1").selectExpr(
            *by, "match_key", "entity_key", "true AS vouches"
        ),
    )
    return aggregate(
        scope_with_markers,
        [*by, "match_key"],
        n_matches="count_if(NOT vouches)",
        shares_entity="count_if(NOT vouches) > count_if(vouches)",
        entity_key="min(entity_key)",
    )


def decide(matched: DataFrame) -> DataFrame:
    """Add `accepted` to spellings joined with the scope index, and null out `entity_key` for rejected ones."""
    filled = with_sql_columns(
        matched,
        n_matches="coalesce(n_matches, 0)",
        shares_entity="coalesce(shares_entity, false)",
    )
    classified = with_sql_columns(
        filled, accepted=f"NOT ({UNMATCHED} OR {AMBIGUOUS} OR {SHARED})"
    )
    return with_sql_columns(classified, entity_key="if(accepted, entity_key, NULL)")


def classify_spellings(
    spelling_counts: DataFrame, scope_index: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the match result for each spelling; `by` lists the extra join keys that identify its scope."""
    return decide(spelling_counts.join(scope_index, [*by, "match_key"], "left"))


def classify_feed(feed: DataFrame, scope: DataFrame) -> DataFrame:
    """Return the match result for each spelling in a feed."""
    return classify_spellings(count_spellings(feed), index_scope(scope))


def accepted_matches(match_results: DataFrame) -> DataFrame:
    """Return the accepted spellings with their entity keys."""
    return match_results.filter("accepted").select("ext_id", "entity_key")


def build_findings(
    match_results: DataFrame,
    wording: ReportWording,
    by: Sequence[str] = (),
    max_lines: int | None = None,
) -> DataFrame:
    """Return one row per rule violation: `rule_no`, `ext_id`, `reason`, and a `copy_no` to number duplicates.

    An unmatched ID is reported once per feed line; the other rules report each spelling once.
    `max_lines` is the maximum line count of any unmatched spelling, if known.
    """
    counts_expr = (
        f"array(if({UNMATCHED}, n_feed, 0), if({AMBIGUOUS}, 1, 0), if({SHARED}, 1, 0))"
    )
    violations = match_results.filter("NOT accepted").selectExpr(
        *by, "ext_id", f"posexplode({counts_expr}) AS (rule, times)"
    )
    reason = get(lit([wording.unmatched, wording.ambiguous, wording.shared]), "rule")
    findings = replicate_rows(violations, "times", most=max_lines).withColumn(
        "reason", reason
    )
    return findings.selectExpr(
        *by, "rule + 1 AS rule_no", "ext_id", "reason", "copy_no"
    )


def build_match_pairs(feed: DataFrame, scope: DataFrame) -> DataFrame:
    """Return each matching spelling and entity, with `n_pairs` counting their (feed line, scope row) pairs."""
    matched = salted_join(
        scope.select("row_key", "match_key", "entity_key"),
        count_spellings(feed),
        ["match_key"],
    )
    return aggregate(matched, ["ext_id", "entity_key"], n_pairs="sum(n_feed)")


def find_multi_id_entities(feed: DataFrame, scope: DataFrame) -> DataFrame:
    """Return entities with multiple scope rows, with `n_rows`, `n_ids` and `n_blocked` (blocked feed spellings)."""
    scope_rows = scope.select("row_key", "match_key", "entity_key")
    joined = salted_join(
        scope_rows, count_spellings_per_id(feed), ["match_key"], "left"
    )
    pair_counts = aggregate(
        joined,
        ["entity_key", "match_key"],
        n_rows="count(*)",
        n_spellings="max(n_spellings)",
    )
    entity_counts = aggregate(
        pair_counts,
        ["entity_key"],
        n_rows="sum(n_rows)",
        n_ids="count(*)",
        n_blocked="coalesce(sum(n_spellings), 0)",
    )
    return entity_counts.filter("n_rows > 1")
