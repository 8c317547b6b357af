"""Incremental refresh that applies only the differences, so retained links keep their keys and dates."""

import logging

from pyspark.sql import DataFrame

from idloom.functions.frames import with_sql_columns, union_by_name
from idloom.operators.links import build_links
from idloom.operators.matching import accepted_matches, classify_feed, filter_to_scope
from idloom.operators.names import NameBook
from idloom.operators.skew import top_n_per_group
from idloom.schemas import REGISTRY
from idloom.settings import LoadSettings
from idloom.sources.registry import RegistryStore
from idloom.sources.workspace import materialize_with_metrics

log = logging.getLogger(__name__)

_ACTION = "CASE WHEN row_key IS NULL THEN 'inserted' WHEN entity_key = matched_key THEN 'kept' ELSE 'updated' END"


def merge_links(
    feed: DataFrame, registry: RegistryStore, resolver: NameBook, settings: LoadSettings
) -> DataFrame:
    """Sync the target namespace with the feed's links and return them with an `action` column.

    If an ID has multiple existing links, the oldest is retained. Nothing is written if no ID is accepted
    or nothing has changed.
    """
    keys = resolver.load_keys(settings)
    scope = filter_to_scope(registry.read([keys.source]), keys.source, keys.type)
    accepted = accepted_matches(classify_feed(feed, scope)).withColumnRenamed(
        "entity_key", "matched_key"
    )
    existing_links = registry.read([keys.target])
    deduplicated_links = top_n_per_group(
        existing_links.filter(f"entity_type_key = {keys.type}"), ["ext_id"], "row_key"
    )
    merge_plan, action_counts = materialize_with_metrics(
        with_sql_columns(
            accepted.join(deduplicated_links, "ext_id", "left"),
            action=_ACTION,
            entity_key="matched_key",
        ),
        **{
            action: f"count_if(action = '{action}')"
            for action in ("kept", "updated", "inserted")
        },
    )

    retained = with_sql_columns(
        merge_plan.filter("action <> 'inserted'"),
        modified_by=f"if(action = 'updated', {keys.user}L, modified_by)",
        modified_on=f"if(action = 'updated', DATE '{settings.load_date}', modified_on)",
    )
    inserted = build_links(
        merge_plan.filter("action = 'inserted'"),
        keys,
        registry.next_key(),
        settings.load_date,
    )
    merged = union_by_name(
        retained, with_sql_columns(inserted, action="'inserted'")
    ).selectExpr(*REGISTRY.names, "action")

    if not any(action_counts.values()):
        log.warning("No ID of the feed can be linked; the old links stay")
    elif (
        action_counts["updated"]
        or action_counts["inserted"]
        or existing_links.count() > action_counts["kept"]
    ):
        registry.replace(merged.drop("action"), [keys.target])
    log.info(
        "Links kept: %(kept)d, updated: %(updated)d, inserted: %(inserted)d",
        action_counts,
    )
    return merged
