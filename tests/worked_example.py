"""A feed and a registry small enough to reconcile by hand, with one test case per rule."""

from datetime import date

from tests.support import LOADER_USER_KEY, MARKER, OTHER, PROBE, TARGET, registry_row

FEED = "100 99 abc007 200 300 400 500 500 600 700 800 X1 x1 NODIGIT 900 900".split() + [
    " 100"
]

RETAINED_ROWS = [
    registry_row(1, "100", 1),
    registry_row(2, "99", 2),
    registry_row(3, "AbC007", 3),
    # One ID mapped to two entities.
    registry_row(4, "200", 4),
    registry_row(5, "200", 5),
    # One entity with two IDs, only one of which is in the feed.
    registry_row(6, "300", 6),
    registry_row(7, "301", 6),
    # One ID mapped to two entities, one of which has a second ID.
    registry_row(8, "400", 7),
    registry_row(9, "400", 8),
    registry_row(10, "401", 8),
    # Valid in the registry, but duplicated in the feed.
    registry_row(11, "500", 9),
    # Out of scope.
    registry_row(12, "600", 10, OTHER),
    registry_row(13, "700", 11, entity_type_key=PROBE),
    registry_row(18, "555", 1, OTHER),
    # A duplicate ID-to-entity mapping.
    registry_row(14, "800", 12),
    registry_row(15, "800", 12),
    registry_row(16, "x1", 13),
    registry_row(17, "NODIGIT", 14),
]
OLD_LINKS = [
    registry_row(40, "100", 1, TARGET),
    registry_row(41, "200", 4, TARGET),
    registry_row(50, "888", 99, TARGET, PROBE),
]
REGISTRY = RETAINED_ROWS + OLD_LINKS

UNMATCHED = "EntrezGene ID not associated with a marker"
AMBIGUOUS = "EntrezGene ID associated with multiple markers"
SHARED = "EntrezGene ID associated with a marker that has multiple EG associations"
FINDINGS = {
    UNMATCHED: [" 100", "600", "700", "900", "900"],
    AMBIGUOUS: ["200", "400", "500", "800"],
    SHARED: ["300", "400", "800"],
}


def links(first_key=51, load_date=date(2024, 1, 31)):
    matches = [
        ("100", "", 100, 1),
        ("99", "", 99, 2),
        ("NODIGIT", "NODIGIT", None, 14),
        ("X1", "X", 1, 13),
        ("abc007", "abc", 7, 3),
        ("x1", "x", 1, 13),
    ]
    return [
        (
            row_key,
            ext_id,
            prefix,
            number,
            TARGET,
            entity_key,
            MARKER,
            1,
            1,
            LOADER_USER_KEY,
            LOADER_USER_KEY,
            load_date,
            load_date,
        )
        for row_key, (ext_id, prefix, number, entity_key) in enumerate(
            matches, first_key
        )
    ]
