"""Merge-on-read rules that reduce the rows from successive commits to one current row per key."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from idloom.functions.frames import aggregate, with_sql_columns, union_by_name


@dataclass(frozen=True)
class MergeRule:
    """Merges rows by key, using the SQL aggregates in `totals` or else the first row in SQL order `newest_first`.

    A current row that fails the `live` predicate is a tombstone, and `hidden` columns are internal to the rule.
    The rule is serializable, so it is stored with its table and applied by every reader.
    """

    key: list[str]
    newest_first: str | None = None
    totals: dict[str, str] = field(default_factory=dict)
    live: str = "true"
    hidden: list[str] = field(default_factory=list)

    def merge(self, rows: DataFrame) -> DataFrame:
        """Aggregate or deduplicate `rows` to one row per key."""
        if self.totals:
            return aggregate(rows, self.key, **self.totals)
        row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(self.key)} ORDER BY {self.newest_first})"
        return (
            with_sql_columns(rows, place=row_number_expr)
            .filter("place = 1")
            .drop("place")
        )

    def upsert(self, base: DataFrame, changes: DataFrame) -> DataFrame:
        """Upsert `changes` into `base`, which must have one row per key. Only the affected keys are merged."""
        affected_rows = union_by_name(
            base.join(changes, self.key, "left_semi"), changes
        )
        return union_by_name(
            base.join(changes, self.key, "left_anti"), self.merge(affected_rows)
        ).select(*base.columns)

    def shown(self, merged: DataFrame) -> DataFrame:
        """Filter out tombstones and drop the hidden columns."""
        return merged.filter(self.live).drop(*self.hidden)
