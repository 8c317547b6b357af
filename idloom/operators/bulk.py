"""Validates bulk file lines for format errors and key conflicts."""

from pyspark.sql import DataFrame

from idloom.functions.bulk_format import parse_lines
from idloom.functions.frames import aggregate, with_sql_columns
from idloom.operators.skew import prefilter_by_keys, salted_join
from idloom.sources.workspace import materialize


def validate_lines(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Return each line with its parsed columns and first error in `fault`, which is null if it can be appended.

    A well-formed line is rejected as `key_exists` if its key is already in the registry, or as
    `key_repeated` if a well-formed line with a lower `line_id` has the same key.
    """
    parsed = materialize(parse_lines(lines))
    incoming_keys = aggregate(
        parsed.filter("fault IS NULL"),
        ["row_key"],
        first_line="min(line_id)",
        n_lines="count(*)",
    )
    existing_keys = prefilter_by_keys(
        registry.selectExpr("row_key", "true AS taken"), parsed, ["row_key"]
    )
    conflicting_keys = materialize(
        incoming_keys.join(existing_keys, "row_key", "left").filter(
            "taken OR n_lines > 1"
        )
    )
    fault_sql = "coalesce(fault, CASE WHEN taken THEN 'key_exists' WHEN line_id > first_line THEN 'key_repeated' END)"
    return with_sql_columns(
        salted_join(parsed, conflicting_keys, ["row_key"], "left"), fault=fault_sql
    ).selectExpr(*parsed.columns)
