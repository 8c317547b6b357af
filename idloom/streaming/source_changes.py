"""Incrementally updates a feed's links between loads as bulk files change the underlying registry rows."""

from pyspark.sql import DataFrame, SparkSession

from idloom.functions.frames import aggregate, with_sql_columns, union_by_name
from idloom.operators.matching import count_spellings, filter_to_scope
from idloom.operators.skew import prefilter_by_keys, salted_join
from idloom.schemas import LONG, TEXT, schema
from idloom.sources.merging import MergeRule
from idloom.sources.stored_table import StoredTable
from idloom.sources.workspace import materialize
from idloom.streaming.bulk import BulkUpsert
from idloom.streaming.follower import BEFORE_FIRST_BATCH, StreamingJob, commit_batch

_SPELLINGS_SCHEMA = schema(ext_id=TEXT, match_key=TEXT)
_LINKS_SCHEMA = schema(ext_id=TEXT, entity_key=LONG, source_key=LONG, batch_id=LONG)
_LATEST_LINK_RULE = MergeRule(
    ["ext_id"], "batch_id DESC", live="source_key IS NOT NULL", hidden=["batch_id"]
)


class SourceChanges(StreamingJob):
    """Maintains a link for each accepted spelling, with the `source_key` of the scope row it matched.

    `feed` and `registry` are read only when `folder` is new. After that, each batch re-evaluates only
    the IDs it may have affected, and writes only the links it inserts, updates or deletes.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        feed: DataFrame,
        registry: DataFrame,
        source_key: int,
        type_key: int,
    ) -> None:
        super().__init__(spark, folder)
        self._keys = source_key, type_key
        self._upsert = BulkUpsert(spark, folder, registry)
        self._spellings = StoredTable(spark, f"{folder}/spellings", _SPELLINGS_SCHEMA)
        self.links = StoredTable(
            spark, f"{folder}/links", _LINKS_SCHEMA, rule=_LATEST_LINK_RULE
        )
        commit_batch(
            self._spellings,
            BEFORE_FIRST_BATCH,
            lambda: count_spellings(feed).filter("n_feed = 1"),
        )
        commit_batch(
            self.links,
            BEFORE_FIRST_BATCH,
            lambda: self._changed_links(BEFORE_FIRST_BATCH),
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert the valid lines into the registry copy and update the links to match."""
        self._upsert.absorb(batch, batch_id)
        commit_batch(self.links, batch_id, lambda: self._changed_links(batch_id))

    def result(self) -> DataFrame:
        """Return the current links."""
        return self.links.read()

    def _scope(self, df: DataFrame) -> DataFrame:
        return filter_to_scope(df, *self._keys).select(
            "row_key", "match_key", "entity_key"
        )

    def _affected_spellings(self, scope: DataFrame) -> DataFrame:
        """Return spellings that match an upserted row's ID or any ID of its entity, before or after the upsert."""
        registry = self._upsert.registry
        upserted = registry.read_added()
        replaced = self._scope(registry.at(registry.version - 1).read()).join(
            upserted, "row_key", "left_semi"
        )
        changed = materialize(union_by_name(self._scope(upserted), replaced))
        entity_keys = changed.select("entity_key").distinct()
        entity_rows = salted_join(scope, entity_keys, ["entity_key"], "left_semi")
        match_keys = union_by_name(changed, entity_rows).select("match_key").distinct()
        return materialize(self._spellings.read().join(match_keys, "match_key"))

    def _changed_links(self, batch_id: int) -> DataFrame:
        # The registry merges all row versions on every read, so materialize it once for the steps below.
        scope = materialize(self._scope(self._upsert.registry.read()))
        spellings = (
            self._spellings.read()
            if batch_id == BEFORE_FIRST_BATCH
            else self._affected_spellings(scope)
        )
        new_links = materialize(_judge(spellings, scope))
        old_links = prefilter_by_keys(self.links.read(), new_links, ["ext_id"]).toDF(
            "ext_id", "old_entity_key", "old_source_key"
        )
        is_unchanged = "entity_key <=> old_entity_key AND source_key <=> old_source_key"
        return with_sql_columns(
            new_links.join(old_links, "ext_id", "left").filter(f"NOT ({is_unchanged})"),
            batch_id=f"{batch_id}L",
        )


def _judge(spellings: DataFrame, scope: DataFrame) -> DataFrame:
    """Return each spelling with the `entity_key` and `source_key` of its one-to-one scope match, or nulls if none."""
    matched_rows = salted_join(
        scope, spellings.select("match_key").distinct(), ["match_key"], "left_semi"
    )
    id_counts = aggregate(
        matched_rows,
        ["match_key"],
        n_rows="count(*)",
        entity_key="min(entity_key)",
        source_key="min(row_key)",
    )
    unique_ids = materialize(id_counts.filter("n_rows = 1").drop("n_rows"))
    entity_rows = salted_join(
        scope, unique_ids.select("entity_key").distinct(), ["entity_key"], "left_semi"
    )
    single_row_entities = aggregate(
        entity_rows, ["entity_key"], n_rows="count(*)", source_key="min(row_key)"
    ).filter("n_rows = 1")
    return spellings.join(
        unique_ids.join(single_row_entities, "source_key", "left_semi"),
        "match_key",
        "left",
    ).drop("match_key")
