"""Generate small random tables from edge-case values.

All data, including the deliberately corrupted files, is synthetic test data.
"""

import json
import random
from datetime import date, timedelta

from tests.support import parse_utc

NAMES = [
    *["Café Olé"] * 6,
    *[
        "CAFÉ OLÉ ",
        "Cafe Ole",
        "Cafe\u0301 Ole\u0301",
        "\tcafé olé\u00a0",
        "Bär & Bar™",
    ],
    *[
        "a|b",
        "a",
        "ﬁsh №1",
        "100% _pie_",
        'The "Quoted", \\ Inn',
        "麵館🍜",
        "two\r\nlines",
        "nan",
    ],
    *["NA", "#1 Grill", "\u0301", " ", "", None],
]
ADDRESSES = [
    *["1 King St"] * 5,
    "１ King St",
    " 1 KING ST",
    "b|c",
    "c",
    "2 Bay",
    " ",
    "",
    None,
]
DATES = [
    *["2025-08-01", " 2025-08-01 ", "8/1/2025", "2025/8/1", "2025-08-01T09:00"],
    *[
        "2025-07-31T23:30:00-04:00",
        "2025-08-02T01:00:00.250+05:30",
        "2025-08-29",
        "2025-08-30",
    ],
    *[
        "2024-08-29",
        "2024-08-29T12:00:00",
        "2024-08-29 11:59:59.999999",
        "2024-08-28T12:00Z",
    ],
    *[
        "2024-08-01",
        "2023-08-29T12:00:00Z",
        "2023-08-10",
        "2022-09-01",
        "2021-09-01",
        "2/29/2024",
    ],
    *[
        "2025-05-05",
        "2025-01-01",
        "2024-12-31",
        "1969-12-31T23:00",
        "1678-01-01",
        "2261-12-31",
    ],
    *[
        "1677-12-31",
        "2025-02-30",
        "2025-08-01T24:00",
        "2025-08-01Z",
        "2025-8-1",
        "12:30:00",
    ],
    *[
        "2025-08-01 15:00Z",
        "2025-08-01T10:00+18:01",
        "2025-08-01\n",
        "２０２５-08-01",
        "",
        None,
    ],
]
DELIVERIES = [
    *["2022-03-01 06:00", "2024-08-30 06:00", "2025-07-29 12:00", "2025-08-02 06:00"],
    *["2025-08-27 12:00", "2025-08-28 06:00", "2025-08-29 12:00:01"],
]
OUTCOMES = [
    *["Pass"] * 8,
    *[
        "Closed",
        "Fail",
        " conditional pass ",
        "Closed, conditional",
        "Failed to pass",
        "Cond.",
    ],
    *["Health hazard", " non évalué ", "OTHER", "", None],
]
DETAILS = [
    "Dirty floor",
    'said "no", twice',
    "a\rb",
    "a\nb",
    "ends with \\",
    " ",
    "NA",
    "",
    None,
]
COUNTS = [
    *["0"] * 8,
    "1",
    "2.0",
    "-1.9",
    "1e1",
    " 2 ",
    ".5",
    "1e15",
    "NaN",
    "1d",
    "",
    None,
]
POINTS = [
    *[("43.65", "-79.38")] * 3,
    *[
        ("43.650", "-79.3800"),
        ("43.6512", "-79.38"),
        ("43.6524", "-79.38"),
        ("43.654", "-79.381"),
    ],
    *[
        ("10", "179.9996"),
        ("10", "-179.9996"),
        ("89.9995", "10"),
        ("89.9995", "-170"),
        ("0", "0"),
    ],
    *[
        ("-0.0", "1e-4"),
        ("-179.38", "43.65"),
        ("43,65", "-79.38"),
        (None, "-79.38"),
        ("inf", "1"),
    ],
]
SEARCHES = [
    *[
        "c",
        "CA",
        "caf",
        "café",
        "Cafe O",
        "cafe ole",
        "olé ",
        "e",
        " ",
        "1 king st",
        "|",
        "e|1",
    ],
    *[
        "%",
        "_",
        ".*",
        "™",
        "tm",
        "🍜",
        "\u0301",
        "",
        None,
        "cafe oel",
        "kafe olee",
        "afe olx",
        "zz",
    ],
    *["zzz", "fish no1", "麵館🍜🍜", "two\r\nlinez", "x" * 400],
]
HEADERS = [
    ["Name", "Address", "Date", "Status"],
    [
        "Status",
        " Premise Name ",
        "name",
        "Address1",
        "Inspection Date/Time",
        "Lat",
        "LON",
        "Code",
    ],
    [
        "Permit",
        "Shop",
        "Address",
        "Date",
        "Outcome",
        "Critical",
        "Details",
        "Fine ($)",
        "",
    ],
    [
        "name",
        "address",
        "inspection_date",
        "result",
        "Establishment Name",
        "Outcome",
        "Details",
    ],
    ["name", "address", "name", "inspection_date", "Result", "code", "Code"],
    ["Shop", "Address", "Date"],
]


def tables(seed):
    """Generate rows for every warehouse table."""
    rng = random.Random(seed)
    return {
        "inspection_feed": _make_feed(rng),
        "stored_days": _make_stored_days(),
        "feed_sources": _make_sources(),
        "feed_files": [_make_feed_file(rng, file_id) for file_id in range(-5, 145)],
        "published_files": [
            {"file_id": -n, "file_text": _make_csv_file(rng)} for n in range(80)
        ],
        "venue_documents": [
            {"document_id": n, "document_text": _make_venue_document(rng)}
            for n in range(80)
        ],
        "search_requests": _make_requests(rng, 200, "typed_at", q=SEARCHES),
        "history_requests": _make_requests(
            rng, 80, "clicked_at", place_name=NAMES, place_address=ADDRESSES
        ),
    }


def _make_feed(rng):
    rows = []
    for _ in range(500):
        latitude, longitude = rng.choice(POINTS)
        rows.append(
            {
                "establishment_id": rng.choice(
                    [None] * 20 + ["", "007", "7", "8", "9", " "]
                ),
                "establishment_name": rng.choice(NAMES),
                "establishment_address": rng.choice(ADDRESSES),
                "inspection_date": rng.choice(DATES),
                "outcome": rng.choice(OUTCOMES),
                "infraction_details": rng.choice(DETAILS),
                "action": rng.choice(["Notice", "", None]),
                "severity": rng.choice(["Minor", " crucial ", "NA", "", None]),
                "infraction_code": rng.choice(
                    ["T01", "t01", "007", "A,B", " ", "", None]
                ),
                "critical_infractions": rng.choice(COUNTS),
                "noncritical_infractions": rng.choice(COUNTS),
                "latitude": latitude,
                "longitude": longitude,
            }
        )
    rows += rng.choices(rows[:60], k=80)
    for row in rng.choices(rows[:120], k=160):
        changes = {
            "outcome": rng.choice(OUTCOMES),
            "infraction_code": rng.choice("ABC"),
        }
        rows.append(row | changes)
    sequence_numbers = rng.sample(range(-(2**61), 2**61), len(rows))
    return [
        row | {"src_seq": src_seq, "delivered_at": parse_utc(rng.choice(DELIVERIES))}
        for row, src_seq in zip(rows, sequence_numbers)
    ]


def _make_stored_days():
    days = [date(2020, 3, 1), date(2024, 8, 29), date(2025, 8, 1), date(2202, 1, 1)]
    return [
        {
            "premise_id": premise,
            "name": "Café Olé",
            "address": "1 King St",
            "inspection_date": day,
        }
        for premise in ("37fd3feb5574e41d", "37FD3FEB5574E41D", "")
        for day in days
    ]


def _make_sources():
    settings = [
        (None, None, None),
        ("CSV", 1, {"id": "permit", "name": "shop", "result": "Outcome", "lat": ""}),
        ("GeoJSON", -1, {"name": "shop", "violation": "shop"}),
        ("geojson", 2**31 - 1, {"id": "critical"}),
        (" csv", 0, None),
        ("", 0, None),
    ]
    return [
        {
            "source_id": source_id,
            "source_url": f"landing/{source_id}/",
            "feed_format": feed_format,
            "window_years": years,
            "field_map": field_map,
        }
        for source_id, (feed_format, years, field_map) in enumerate(settings)
    ]


def _make_feed_file(rng, file_id):
    source_id = rng.choice([0, 0, 0, 1, 1, 1, 2, 2, 2, 3, 3, 3, 4, 5, 99])
    return {
        "file_id": file_id,
        "source_id": source_id,
        "file_name": "feed",
        "landed_at": parse_utc(rng.choice(DELIVERIES)),
        "file_text": (
            _make_geojson_file(rng) if source_id in (2, 3) else _make_csv_file(rng)
        ),
    }


def _make_cell(rng, header):
    pools = {
        "name": NAMES,
        "shop": NAMES,
        "addr": ADDRESSES,
        "date": DATES,
        "crit": COUNTS,
    }
    pools |= {"lat": COUNTS, "lon": COUNTS, "status": OUTCOMES, "outcome": OUTCOMES}
    return rng.choice(
        next((pools[word] for word in pools if word in header.lower()), DETAILS)
    )


def _maybe_corrupt(rng, text, *replacements):
    """Return ``text`` 75% of the time, otherwise a truncated, null, empty or replacement value."""
    if rng.random() < 0.75:
        return text
    return rng.choice([text[: rng.randrange(len(text))], None, "", *replacements])


def _make_csv_file(rng):
    def format_cell(cell):
        cell = cell or ""
        needs_quotes = "," in cell or "\n" in cell or rng.random() < 0.2
        return '"' + cell.replace('"', '""') + '"' if needs_quotes else cell

    headers = rng.choice(HEADERS)
    lines = [headers]
    for _ in range(rng.randrange(7)):
        cells = [_make_cell(rng, header) for header in headers]
        lines.append(
            rng.choices([cells, cells[:2], [], cells + ["x"]], [30, 3, 3, 1])[0]
        )
    line_end = rng.choice(["\n", "\r\n"])
    text = line_end.join(",".join(map(format_cell, line)) for line in lines)
    text = (
        rng.choice(["", "", "\ufeff", "\ufeff\n"]) + text + rng.choice(["", line_end])
    )
    return _maybe_corrupt(
        rng, text, text + '\n"a"b,c', text + '\nb,"a""', text + '\n""', "\ufeff\r\n"
    )


def _make_geojson_file(rng):
    geometries = [
        *(
            {"type": "Point", "coordinates": c}
            for c in ([1.5, 2.0], [1e-05, 3, 9], [7], [], None)
        ),
        *(
            {"type": "Polygon", "coordinates": [[[0, 0]]]},
            {"type": "point"},
            "Point",
            [],
            None,
        ),
    ]
    extras = [
        {},
        {},
        {},
        {"_lon": "9"},
        {"n": 12345678.25, "b": True, "list": [1.0, "a 1,"]},
    ]
    headers = rng.choice(HEADERS)
    features = []
    for _ in range(rng.randrange(6)):
        properties = {
            header: _make_cell(rng, header) for header in headers if rng.random() < 0.9
        }
        properties = rng.choices(
            [properties | rng.choice(extras), None, "x"], [12, 1, 1]
        )[0]
        features.append({"geometry": rng.choice(geometries), "properties": properties})
    text = json.dumps({"features": features}, ensure_ascii=rng.random() < 0.5)
    shapes = [
        "{}",
        "[]",
        "null",
        '{"features": null}',
        '{"features": {}}',
        '{"features": [{}, 1]}',
    ]
    return _maybe_corrupt(
        rng, text, text + " x", f"{text},{text}", text.replace('"', "'"), *shapes
    )


def _make_venue_document(rng):
    def fuzz(value):
        if rng.random() < 0.04:
            return rng.choice(
                [None, "5", "{}", 2.0, 2.5, 1e30, True, [], {}, "feature"]
            )
        if isinstance(value, dict):
            return {
                key: fuzz(item) for key, item in value.items() if rng.random() > 0.04
            }
        return [fuzz(item) for item in value] if isinstance(value, list) else value

    text_fields = (
        "premise_id",
        "name",
        "address",
        "latest_result",
        "latest_date",
        "bucket",
    )
    counts = dict.fromkeys(("closed", "conditional", "critical", "noncritical"), 1)
    properties = dict.fromkeys(text_fields, "x") | {"score": 250, "counts_12mo": counts}
    features = [
        {"type": "Feature", "geometry": None, "properties": properties}
    ] * rng.randrange(5)
    text = json.dumps(fuzz({"type": "FeatureCollection", "features": features}))
    return _maybe_corrupt(
        rng, text, text + "]", "[]", '{"type": 1, ' + text[1:], '{"Type": NaN}'
    )


def _make_requests(rng, num_requests, time_column, **pools):
    starts = [
        parse_utc(text)
        for text in ("2024-08-29 12:00", "2025-08-02 06:00", "2025-08-27 10:00")
    ]
    rows = [
        {
            "request_id": request_id,
            "visitor_id": rng.choice([1, 1, 2, 3, -4, None]),
            time_column: rng.choice(starts)
            + timedelta(
                minutes=10 * rng.randrange(-2, 20), microseconds=rng.choice([0, 0, 1])
            ),
            **{column: rng.choice(pool) for column, pool in pools.items()},
        }
        for request_id in rng.sample(range(-1000, 1000), num_requests)
    ]
    return rows + rng.choices(rows, k=num_requests // 4)
