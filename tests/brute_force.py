"""Brute-force reference implementations in plain Python for results that SQL cannot express."""

import re
from collections import Counter, defaultdict
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from tests.support import read_rows


def lookup_key(data_dir, table, name):
    [key] = [
        next(iter(row.values()))
        for row in read_rows(data_dir, table)
        if row["name"] == name
    ]
    return key


def read_scope(data_dir):
    scope_keys = lookup_key(data_dir, "id_namespaces", "Entrez Gene"), lookup_key(
        data_dir, "entity_types", "Marker"
    )
    return [
        row
        for row in read_rows(data_dir, "registry")
        if (row["namespace_key"], row["entity_type_key"]) == scope_keys
    ]


def read_scope_pairs(data_dir):
    return {(row["ext_id"].lower(), row["entity_key"]) for row in read_scope(data_dir)}


def read_registry_pairs(data_dir):
    return {
        (get_namespaced_id(row), entity_of(row))
        for row in read_rows(data_dir, "registry")
    }


def get_namespaced_id(row):
    return row["namespace_key"], row["ext_id"].lower()


def entity_of(row):
    return row["entity_type_key"], row["entity_key"]


def group_by_key(pairs):
    groups = defaultdict(set)
    for key, value in pairs:
        groups[key].add(value)
    return groups


def find_accepted_matches(feed, scope):
    """Return the entity key for each spelling that has a one-to-one match."""
    id_counts = Counter(row["ext_id"].lower() for row in scope)
    entity_counts = Counter(row["entity_key"] for row in scope)
    entity_by_id = {row["ext_id"].lower(): row["entity_key"] for row in scope}
    return {
        ext_id: entity_by_id[ext_id.lower()]
        for ext_id, n_feed in Counter(feed).items()
        if n_feed == id_counts[ext_id.lower()] == 1
        and entity_counts[entity_by_id[ext_id.lower()]] == 1
    }


def find_accepted_matches_in_run(data_dir, run_date):
    lines = {
        r["line_id"]: r["ext_id"]
        for r in read_rows(data_dir, "feed_archive")
        if r["run_date"] == run_date
    }
    return find_accepted_matches(lines.values(), read_scope(data_dir))


def read_parsed_responses(data_dir):
    """Return the responses sorted by ID, each with its `ids`, `declared` count, `status` and `bad` flag."""
    responses = sorted(
        read_rows(data_dir, "search_responses"), key=lambda row: row["response_id"]
    )
    return [response | _parse(response["xml"]) for response in responses]


def _parse(xml):
    try:
        document = minidom.parseString(xml or "")
    except ExpatError:
        return {
            "ids": None,
            "declared": None,
            "status": "missing" if xml is None else "malformed",
            "bad": True,
        }
    ids = [_first_text(element) for element in document.getElementsByTagName("Id")]
    counts = [
        _first_text(node)
        for node in document.documentElement.childNodes
        if node.nodeName == "Count"
    ]
    declared = (
        int(counts[0]) if counts and re.fullmatch("[0-9]{1,18}", counts[0]) else None
    )
    checks = {
        "empty_id": "" in ids,
        "truncated": (declared or 0) > len(ids),
        "no_ids": not ids,
        "ok": True,
    }
    return {
        "ids": ids,
        "declared": declared,
        "status": next(filter(checks.get, checks)),
        "bad": "" in ids,
    }


def _first_text(element):
    text = ""
    for node in element.childNodes:
        if node.nodeType in (node.TEXT_NODE, node.CDATA_SECTION_NODE):
            text += node.data
        elif text:
            break
    return text


def find_connected_components(pairs):
    """Map each entity to the representative of its connected component, using union-find."""
    parent = {entity: entity for _, entity in pairs}

    def find_root(entity):
        while parent[entity] != entity:
            parent[entity] = parent[parent[entity]]
            entity = parent[entity]
        return entity

    for entities in group_by_key(pairs).values():
        first, *others = entities
        for other in others:
            parent[find_root(other)] = find_root(first)
    return {entity: find_root(entity) for entity in parent}


def match_by_elimination(pairs):
    matches, round_no = [], 1
    while ids_by_entity := group_by_key(
        (min(entities), id_)
        for id_, entities in group_by_key(pairs).items()
        if len(entities) == 1
    ):
        matches += [
            (min(ids), entity, round_no)
            for entity, ids in ids_by_entity.items()
            if len(ids) == 1
        ]
        pairs = {(id_, entity) for id_, entity in pairs if entity not in ids_by_entity}
        round_no += 1
    return matches


def find_nearest_markers(pairs, marker_type):
    """Find the nearest marker with a separate breadth-first search from each non-marker entity."""
    entities_by_id = group_by_key(pairs)
    ids_by_entity = group_by_key((entity, id_) for id_, entity in pairs)

    def search_from(start):
        visited, frontier, hops = {start}, {start}, 0
        while frontier:
            if markers := [
                key for entity_type, key in frontier if entity_type == marker_type
            ]:
                return hops, min(markers)
            ids = set().union(*(ids_by_entity[entity] for entity in frontier))
            frontier, hops = (
                set().union(*(entities_by_id[id_] for id_ in ids)) - visited,
                hops + 1,
            )
            visited |= frontier
        return None, None

    return [
        (*entity, *search_from(entity))
        for entity in ids_by_entity
        if entity[0] != marker_type
    ]


def maximum_matching_size(pairs):
    candidates, id_by_entity = group_by_key(pairs), {}

    def try_augment(id_, visited):
        for entity in candidates[id_]:
            if entity not in visited:
                visited.add(entity)
                if entity not in id_by_entity or try_augment(
                    id_by_entity[entity], visited
                ):
                    id_by_entity[entity] = id_
                    return True
        return False

    return sum(try_augment(id_, set()) for id_ in list(candidates))


def is_one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    shorter, longer = sorted((a, b), key=len)
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )
