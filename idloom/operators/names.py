"""Resolves configured namespace, entity type and user names to their keys."""

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from idloom.errors import LoadError, NameLookupError
from idloom.functions.frames import union_by_name
from idloom.operators.skew import join_small_table
from idloom.schemas import TABLES
from idloom.settings import LoadSettings


class NameRef(NamedTuple):
    """A name and the lookup table expected to contain it."""

    table: str
    text: str


def namespace(text: str) -> NameRef:
    """Return a reference to a namespace by name."""
    return NameRef("id_namespaces", text)


def entity_type_ref(text: str) -> NameRef:
    """Return a reference to an entity type by name."""
    return NameRef("entity_types", text)


def user(text: str) -> NameRef:
    """Return a reference to a user by name."""
    return NameRef("load_users", text)


class LoadKeys(NamedTuple):
    """The resolved keys for a load's four names, in validation order."""

    target: int
    source: int
    type: int
    user: int


def get_load_name_refs(settings: LoadSettings) -> list[NameRef]:
    """Return a load's four name references in `LoadKeys` field order."""
    return [
        namespace(settings.target_name),
        namespace(settings.source_name),
        entity_type_ref(settings.type_name),
        user(settings.user_name),
    ]


def with_name(
    df: DataFrame, key_col: str, lookup: DataFrame, name_col: str
) -> DataFrame:
    """Add `name_col` by joining `lookup` on `key_col`; unknown keys get a null name."""
    return join_small_table(df, lookup.toDF(key_col, name_col), [key_col], "left")


class NameBook:
    """Resolves names against the three small lookup tables, which `read_table` reads by table name."""

    def __init__(self, read_table: Callable[[str], DataFrame]) -> None:
        self._read_table = read_table

    def find(self, refs: Iterable[NameRef]) -> dict[NameRef, list[int]]:
        """Fetch all keys for each name in one Spark job. Matching is case- and whitespace-sensitive."""
        keys_by_ref: dict[NameRef, list[int]] = {ref: [] for ref in refs}
        tables = sorted({ref.table for ref in keys_by_ref})
        matches = [
            self._matches(
                table, [ref.text for ref in keys_by_ref if ref.table == table]
            )
            for table in tables
        ]
        for table, text, key in union_by_name(*matches).collect() if matches else []:
            # A database may ignore case or trailing spaces when it applies the pushed-down filter.
            if NameRef(table, text) in keys_by_ref:
                keys_by_ref[NameRef(table, text)].append(key)
        return keys_by_ref

    def all_keys(self, ref: NameRef) -> list[int]:
        """Return all keys for one name; there may be zero or more."""
        return self.find([ref])[ref]

    def keys(self, *refs: NameRef) -> list[int]:
        """Return the key for each name; raise `NameLookupError` if a name is missing or duplicated in its table."""
        keys_by_ref = self.find(refs)
        for ref, keys in keys_by_ref.items():
            if len(keys) != 1:
                raise NameLookupError(
                    f"{ref.table} has {len(keys)} rows named {ref.text!r}, not exactly one"
                )
        return [keys_by_ref[ref][0] for ref in refs]

    def load_keys(self, settings: LoadSettings) -> LoadKeys:
        """Resolve a load's four names to their keys."""
        if settings.source_name == settings.target_name:
            raise LoadError(
                f"A load into {settings.target_name!r} would replace the rows that it matches against"
            )
        return LoadKeys(*self.keys(*get_load_name_refs(settings)))

    def _matches(self, table: str, names: list[str]) -> DataFrame:
        key_col = TABLES[table].names[0]
        matched = self._read_table(table).filter(col("name").isin(names))
        return matched.selectExpr(
            f"'{table}' AS name_table", "name", f"{key_col} AS key"
        )
