"""Validates and runs all loads in a settings table as one batch.

The catalog and the registry are each read once for all loads, and loads with the same source and
type share one scope index.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from idloom.functions.frames import aggregate, with_sql_columns, create_local_df
from idloom.operators.catalog import search_for_loads
from idloom.operators.links import build_link_records
from idloom.operators.matching import (
    count_spellings,
    build_findings,
    add_match_key,
    index_scope,
    classify_spellings,
)
from idloom.operators.names import LoadKeys, NameBook, get_load_name_refs
from idloom.operators.numbering import add_row_numbers
from idloom.operators.skew import join_small_table
from idloom.settings import LoadSettings, ReportWording
from idloom.sources.registry import RegistryStore
from idloom.sources.stored_table import publish
from idloom.sources.workspace import materialize

log = logging.getLogger(__name__)

FINDINGS = "findings"
OUTCOMES = "outcomes"

_SCOPE_KEYS = ["namespace_key", "entity_type_key"]
_RESOLVED_SCHEMA = """load_id bigint, db string, organism string, tag string, name_fault string,
               target_key bigint, namespace_key bigint, entity_type_key bigint, user_key bigint"""


class ConfiguredLoads:
    """The loads in a settings table, with their names resolved to keys. An invalid name fails only its own load.

    The table is configuration with one row per load, so it is collected to the driver.
    """

    def __init__(self, load_settings: DataFrame, names: NameBook) -> None:
        rows = load_settings.collect()
        refs_per_load = [
            get_load_name_refs(
                LoadSettings(r.source_name, r.target_name, r.type_name, r.user_name)
            )
            for r in rows
        ]
        keys_by_ref = names.find(ref for refs in refs_per_load for ref in refs)
        self._keys: dict[int, LoadKeys] = {}
        resolved = []
        for row, refs in zip(rows, refs_per_load):
            errors = [
                f"bad_{role}"
                for role, ref in zip(LoadKeys._fields, refs)
                if len(keys_by_ref[ref]) != 1
            ]
            if not errors:
                self._keys[row.load_id] = LoadKeys(
                    *(keys_by_ref[ref][0] for ref in refs)
                )
            keys = self._keys.get(row.load_id, [None] * len(refs))
            resolved.append(
                (
                    row.load_id,
                    row.db,
                    row.organism,
                    row.tag,
                    next(iter(errors), None),
                    *keys,
                )
            )
        self._loads = create_local_df(
            load_settings.sparkSession, resolved, _RESOLVED_SCHEMA
        )
        self._sources = sorted({keys.source for keys in self._keys.values()})

    def check(self, catalog: DataFrame, registry: DataFrame) -> DataFrame:
        """Return each load's `outcome` (`ok` or its first failed validation), with `n_feed` and `n_links`."""
        return self._gates(self._judge(catalog, registry)).drop("target_key")

    def run(
        self,
        catalog: DataFrame,
        registry: RegistryStore,
        output_dir: str,
        load_date: date,
        wording: ReportWording,
    ) -> DataFrame:
        """Overwrite the target namespaces of all valid loads in one step; return the links with their `load_id`.

        If several valid loads share a target, the highest `load_id` runs and the others are marked `superseded`.
        """
        match_results = materialize(self._judge(catalog, registry.read(self._sources)))
        last_valid_id = (
            "max(if(outcome = 'ok', load_id, NULL)) OVER (PARTITION BY target_key)"
        )
        outcomes = with_sql_columns(
            self._gates(match_results),
            outcome=f"if(outcome = 'ok' AND load_id < {last_valid_id}, 'superseded', outcome)",
        )
        active_load_ids = []
        for load in publish(outcomes, f"{output_dir}/{OUTCOMES}").collect():
            if load.outcome == "ok":
                active_load_ids.append(load.load_id)
            else:
                log.warning("Load %d is skipped: %s", load.load_id, load.outcome)

        is_active = col("load_id").isin(active_load_ids)
        match_results = match_results.filter(is_active)
        loads = self._loads.filter(is_active)
        publish(
            build_findings(match_results, wording, by=["load_id"]).drop("copy_no"),
            f"{output_dir}/{FINDINGS}",
        )
        load_keys = loads.selectExpr(
            "load_id", "target_key AS namespace_key", "entity_type_key", "user_key"
        )
        target_keys = [self._keys[load_id].target for load_id in active_load_ids]
        if active_load_ids:
            accepted = match_results.filter("accepted").select(
                "load_id", "ext_id", "entity_key"
            )
            numbered = add_row_numbers(
                accepted, ["load_id", "ext_id"], "row_key", start=registry.next_key()
            )
            registry.replace(
                build_link_records(
                    join_small_table(numbered, load_keys, ["load_id"]), load_date
                ),
                target_keys,
            )
        return join_small_table(
            registry.read(target_keys),
            load_keys.select("load_id", "namespace_key"),
            ["namespace_key"],
        )

    def _judge(self, catalog: DataFrame, registry: DataFrame) -> DataFrame:
        hits = search_for_loads(
            catalog,
            self._loads.select("load_id", "db", "organism", "tag", *_SCOPE_KEYS),
        )
        source_rows = registry.filter(col("namespace_key").isin(self._sources))
        scopes = add_match_key(
            join_small_table(source_rows, self._loads, _SCOPE_KEYS, "left_semi")
        )
        return classify_spellings(
            count_spellings(hits, ["load_id", *_SCOPE_KEYS]),
            index_scope(scopes, _SCOPE_KEYS),
            _SCOPE_KEYS,
        )

    def _gates(self, match_results: DataFrame) -> DataFrame:
        counts = aggregate(
            match_results,
            ["load_id"],
            n_feed="sum(n_feed)",
            n_links="count_if(accepted)",
        )
        return self._loads.join(counts, "load_id", "left").selectExpr(
            "load_id",
            """CASE WHEN n_feed IS NULL THEN 'empty_feed'
                    WHEN name_fault IS NOT NULL THEN name_fault
                    WHEN n_links = 0 THEN 'no_links'
                    ELSE 'ok' END AS outcome""",
            "coalesce(n_feed, 0) AS n_feed",
            "if(name_fault IS NULL, n_links, NULL) AS n_links",
            "target_key",
        )
