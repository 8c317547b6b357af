"""Generates small test tables full of edge cases. All IDs, names and malformed strings are synthetic."""

import random
from datetime import date, datetime, time, timedelta, timezone
from xml.sax.saxutils import escape

from tests.support import as_bulk_line, registry_row

# All keys differ from their usual values, and some are negative or too large for a float to represent exactly.
SOURCE = -3
TARGET = 2**40
MARKER = 0
PROBE = -1
LOADER = 2**33
NAMESPACES = [
    (SOURCE, "Entrez Gene"),
    (TARGET, "GEO"),
    (1, "geo"),
    (2, "GEO "),
    (3, "Marker Register"),
    (4, "Gene Model"),
    (5, "Protein Store"),
    (6, "Twice"),
    (7, "Twice"),
]
TYPES = [(MARKER, "Marker"), (PROBE, "Probe"), (5, "marker")]
USERS = [(LOADER, "Xref Load"), (1, "Twin"), (2, "Twin"), (3, "it's me")]
EDGE_CASE_IDS = [
    "",
    " ",
    "0",
    "00",
    "007",
    "7",
    "7 ",
    "\N{NO-BREAK SPACE}7",
    "7.1",
    "7.1.2",
    "gene:7",
    "Gene:gene:7",
    "gene:.5",
    "NULL",
    "a&b<c",
    "it's",
    '"1,5"',
    "%s",
    "１２",
    "12",
    "Δx1",
    "δx1",
    "Öl",
    "öl",
    "\U0001f9ec1",
    "￠1",
    "ab",
    "ba",
    "9" * 22,
    "0" * 21 + "5",
    "x9223372036854775807",
    "x9223372036854775808",
    "-5",
    "long" * 500,
    "long" * 500 + "1",
]
UNWRITABLE_IDS = ["tab\there", "back\\slash", "\\N", "two\nlines5\n", "return\r"]
RUN_DATES = [date(2023, 12, 27) + timedelta(weeks=week) for week in range(5)]
DAYS = [
    None,
    date(2009, 5, 31),
    date(2009, 6, 1),
    *RUN_DATES,
    RUN_DATES[2] + timedelta(days=1),
    date(2024, 1, 30),
]
BAD_FIELDS = [
    "\\N",
    "",
    " 1",
    "1 ",
    "+1",
    "1.0",
    "None",
    "２",
    "-",
    "-0",
    "2147483648",
    "9223372036854775808",
    "2023-02-29",
    "2024-02-29",
    "2024-1-05",
    "0000-01-01",
    "2024-01-05 ",
    "2024-01-05T00",
    "1500-03-01",
    "1\n",
]


def generate_edge_case_tables(seed):
    rng = random.Random(seed)
    ids = EDGE_CASE_IDS + [
        f"{rng.choice(['', '', 'Gm', 'gm', 'X'])}{rng.randrange(400)}"
        for _ in range(260)
    ]
    registry = _registry(rng, ids)
    return {
        "id_namespaces": NAMESPACES,
        "entity_types": TYPES,
        "load_users": USERS,
        "registry": registry,
        "feed": [(ext_id,) for ext_id in _generate_feed(rng, ids)],
        "feed_archive": _generate_archive(rng, ids),
        "search_responses": _generate_responses(rng, ids),
        "gene_catalog": _generate_catalog(rng, ids),
        "bulk_lines": _generate_bulk_lines(rng, registry),
        "load_settings": [
            (
                1,
                "Entrez Gene",
                "GEO",
                "Marker",
                "Xref Load",
                "gene",
                "Mus musculus",
                "gene_geoprofiles",
                40,
            ),
            (
                2,
                "Entrez Gene",
                "GEO",
                "Marker",
                "it's me",
                "gene",
                "Mus musculus",
                "other",
                None,
            ),
            (
                3,
                "Absent",
                "GEO",
                "Marker",
                "Xref Load",
                "gene",
                "Mus musculus",
                "other",
                0,
            ),
            (
                4,
                "GEO",
                "Gene Model",
                "Probe",
                "Xref Load",
                "gene",
                "Mus musculus",
                "gene_geoprofiles",
                -1,
            ),
            (
                5,
                "Absent",
                "Twice",
                "Marker",
                "Xref Load",
                "protein",
                "Mus musculus",
                "other",
                10**6,
            ),
            (
                6,
                "Entrez Gene",
                "geo",
                "MARKER",
                "Twin",
                "gene",
                "Mus musculus",
                "other",
                1,
            ),
            (
                7,
                "Entrez Gene",
                "geo",
                "Marker",
                "Twin",
                "gene",
                "Mus musculus",
                "other",
                1,
            ),
            (
                8,
                "Absent",
                "geo",
                "Marker",
                "Xref Load",
                "gene",
                "Mus musculus",
                "unused",
                5,
            ),
            (
                9,
                "GEO ",
                "geo",
                "marker",
                "Xref Load",
                "gene",
                "Mus musculus",
                "other",
                5,
            ),
        ],
    }


def _registry(rng, ids):
    entities = [2**60 + n for n in range(200)] + list(range(-20, 20))
    entries = [
        (ext_id, rng.choice(entities), SOURCE, MARKER)
        for ext_id in rng.sample(ids, 190)
    ]
    entries += [("0", entity, SOURCE, MARKER) for entity in rng.sample(entities, 15)]
    entries += [
        (ext_id, entities[0], rng.choice([SOURCE, 3]), MARKER)
        for ext_id in rng.sample(ids, 20)
    ]
    entries += [
        (f"chain{n // 2}", 500 + (n - 1) // 2, SOURCE, MARKER) for n in range(1, 16)
    ]
    entries += [
        (f"ring{n // 2}", 600 + (n + 1) // 2 % 4, SOURCE, MARKER) for n in range(8)
    ]
    entries += [
        (ext_id, entity, TARGET, entity_type)
        for ext_id, entity, _, entity_type in rng.choices(entries, k=90)
    ]
    for ext_id in rng.choices(ids[:120], k=420) + UNWRITABLE_IDS:
        entity_type = rng.choice([MARKER, MARKER, PROBE, PROBE, PROBE, 99])
        entries.append(
            (
                ext_id,
                rng.choice(entities[:110]),
                rng.choice([TARGET, 1, 3, 3, 4, 5, 999]),
                entity_type,
            )
        )
    entries += [
        (rng.choice([ext_id, ext_id.upper()]), *rest)
        for ext_id, *rest in rng.choices(entries, k=40)
    ]
    to_duplicate = [row for row in entries if row[1] in entities[3:12]]
    entries += [
        (ext_id, -entity, *rest)
        for ext_id, entity, *rest in to_duplicate
        if ext_id > "2"
    ]

    rows = []
    for row_key, (ext_id, *rest) in zip(
        rng.sample(range(2**55, 2**55 + 5000), len(entries)), entries
    ):
        overrides = {
            column: rng.choice([0, 0, 0, 1, 1, None, 2])
            for column in ("is_private", "is_preferred")
        }
        overrides |= {
            column: rng.choice([LOADER, 1, 2, 404, None])
            for column in ("created_by", "modified_by")
        }
        overrides |= {
            column: rng.choice(DAYS) for column in ("created_on", "modified_on")
        }
        overrides |= rng.choice(
            [{}] * 8 + [{"id_prefix": None}, {"id_prefix": "\\"}, {"id_number": None}]
        )
        rows.append(registry_row(row_key, ext_id, *rest, **overrides))
    return rows


def _generate_feed(rng, ids):
    feed_ids = rng.sample(ids, 220) + [
        f"{prefix}{n}" for prefix in ("chain", "ring") for n in range(8)
    ]
    return (
        feed_ids
        + [ext_id.upper() for ext_id in rng.choices(feed_ids, k=25)]
        + ["0"] * 20
        + ["\t12", "nowhere"] * 2
    )


def _generate_archive(rng, ids):
    lines = []
    for run_date in RUN_DATES:
        start = datetime.combine(run_date, time(23), timezone.utc)
        for ext_id in (
            ["wrong1", "wrong2"]
            if run_date == RUN_DATES[1]
            else _generate_feed(rng, ids)
        ):
            sent_at = start + timedelta(
                minutes=30 * rng.randrange(5), microseconds=rng.choice([0, -1])
            )
            delay = rng.choice(
                [
                    timedelta(0),
                    timedelta(hours=1),
                    timedelta(hours=1, microseconds=1),
                    timedelta(10),
                ]
            )
            lines.append(
                (
                    len(lines),
                    run_date,
                    ext_id,
                    rng.choice([sent_at] * 9 + [None]),
                    sent_at + delay,
                )
            )
    return rng.sample(lines + rng.choices(lines, k=80), len(lines) + 80)


def _generate_responses(rng, ids):
    documents = []
    for run_date in RUN_DATES[:3]:
        feed_ids = _generate_feed(rng, ids)
        for offset in range(0, len(feed_ids), 30):
            body = "".join(
                f"<Id>{escape(ext_id)}</Id>"
                for ext_id in feed_ids[offset : offset + 30]
                if ext_id
            )
            documents.append(
                (
                    run_date,
                    f"<R><Count>{rng.choice([30, '3x', ''])}</Count><L>{body}</L></R>",
                )
            )
    documents += [
        (
            RUN_DATES[0],
            '<!DOCTYPE R SYSTEM "absent.dtd"><R><Id a="1">1<!-- <Id>2</Id> -->3</Id><id>4</id></R>',
        ),
        (RUN_DATES[1], "<R><G><Count>9</Count><Id><![CDATA[<5>]]>&#54;</Id></G></R>"),
        (RUN_DATES[2], None),
        (RUN_DATES[2], "<R><Id>1</Id><Id"),
        (RUN_DATES[3], "<R><Count>2</Count><Id>1</Id><Id/></R>"),
        (date(2023, 1, 1), "<R><Id>1&#10;2</Id></R>"),
        (date(2023, 1, 2), "<R><Count>0</Count></R>"),
    ]
    base_time = datetime(2024, 1, 1, tzinfo=timezone.utc)
    response_ids = rng.sample(range(-50, 50), len(documents))
    return [
        (n, day, base_time + timedelta(hours=rng.randrange(99)), xml)
        for n, (day, xml) in zip(response_ids, documents)
    ]


def _generate_catalog(rng, ids):
    base_tags = ["gene_geoprofiles", "other"]
    tags = [
        base_tags,
        base_tags,
        base_tags * 2,
        [None, *base_tags],
        ["Gene_GeoProfiles"],
        [None],
        [],
        None,
    ]
    dbs = ["gene"] * 8 + ["Gene", "protein", None]
    organisms = ["Mus musculus"] * 8 + ["Mus musculus ", None]
    return [
        (ext_id, rng.choice(dbs), rng.choice(organisms), rng.choice(tags))
        for ext_id in _generate_feed(rng, ids)
    ]


def _generate_bulk_lines(rng, registry):
    lines = ["", "\t" * 12, "row_key\text_id"]
    for _ in range(320):
        row_key = rng.choice([rng.choice(registry[:40])[0], rng.randrange(-5, 60)])
        fields = as_bulk_line((row_key, *rng.choice(registry)[1:])).split("\t")
        for _ in range(rng.choice([0, 0, 1, 2])):
            fields[rng.randrange(13)] = rng.choice(BAD_FIELDS)
        lines.append("\t".join(fields) + rng.choice([""] * 30 + ["\t", "\r"]))
    return [
        (n, f"file{n % 3}.tsv", line)
        for n, line in zip(rng.sample(range(-99, 999), len(lines)), lines)
    ]
