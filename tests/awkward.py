"""Generate a small dataset in which nearly every value is an edge case.

All data is synthetic, including the malformed JSON, phone numbers and websites.
"""

import json
import math
import random
from datetime import timedelta
from pathlib import Path

from tests.support import START_TIME, append_rows, response

_IDS = [None, "", " ", "A", "a", "a ", "é", "🍺", "￠", *(f"b{n}" for n in range(50))]
_RAW_FIELD_VALUES = {
    "name": [
        *(
            None,
            "",
            "  ",
            "Kiln",
            " Weißbräu ",
            "Ǽsir’s “Øl” — Łódź",
            "Café",
            "Ζυθοποιία Βελμάρ",
        ),
        *(
            'say "hi", \\ bye',
            "two\nlines\r\n",
            "\ttab",
            "🍺 Hop",
            "x" * 3000,
            "null",
            "#1",
        ),
    ],
    "brewery_type": [
        None,
        "",
        "micro",
        " MICRO ",
        "closed",
        "Enclosed",
        "CAFÉ",
        "nano",
        "micro\t",
    ],
    "address_1": [None, "", "1 Mühlweg", " "],
    "address_2": [None, None, "", "Unit 2"],
    "address_3": [None, None, "Rear"],
    "city": [None, "", " ", "Ford", "FORD ", "Førd", "́", "Mill"],
    "state_province": [None, "North"],
    "postal_code": [None, "", "01234", "AB1 2cd", "٣٤", "1234-5"],
    "country": [None, "", " ", "Vale", "VÂLE ", "Nova Dravenia", "Vale", "Vale"],
    "longitude": [None, "", "0", "10.50", "-179.9", "1e1", "Infinity", " 11 ", "12,5"],
    "latitude": [None, " ", "0", "-0.0", "+50", "50.5", "NaN", "n/a", "500", ".5"],
    "phone": [None] * 40
    + ["1111111", "123456", *(f"+1 (555) 01{n:02d}" for n in range(20))],
    "website_url": [None] * 60
    + ["http://", " HTTPS://WWW.a.example// ", "a.example", "www.b"],
    "state": [
        None,
        "",
        "North",
        "NÖRTH",
        "01",
        "1",
        "Alder/Overwick",
        "50%41",
        "a=b",
        "Ζ",
        "{x}*",
    ],
}
_SILVER_FIELD_VALUES = {
    "name": [
        "",
        " ",
        "aaa",
        "aaaa",
        "Hop Kiln",
        "hop kilns",
        "HOP KILN",
        "🍺op Kiln",
        'a,"b"\\\n',
    ],
    "brewery_type": ["micro", "micro", "closed", "", "café", "bar"],
    "active_status": ["true", "true", "true", "false", "TRUE"],
    "address": ["", "1 Mühlweg, "],
    "city": [None, "", "ford", "ford", "ford", "mill"],
    "state": [
        None,
        "",
        "north",
        "north",
        "north",
        "01",
        "1",
        "alder/overwick",
        "50%41",
    ],
    "postal_code": _RAW_FIELD_VALUES["postal_code"],
    "country": [None, "", "vale", "vale", "vale", "nova dravenia"],
}
_COORDINATES = [
    (50.0, 10.0),
    (50.0, 10.0),
    (-40.0, 180.0),
    (-40.0, -180.0),
    (90.0, 0.0),
    (0.0, 0.0),
]
_INVALID_PAGE_BODIES = [
    *(
        None,
        "",
        "<html>",
        "{}",
        '{"id": "a"}',
        "[1]",
        "[null]",
        "[[]]",
        '[{"id": "a"}',
        "[{}] x",
    ),
    *(
        "[{'id': 'a'}]",
        '[{"id": "a"} {}]',
        '[{"id": 01}]',
        '[{"id": "a\nb"}]',
        "[{}],[{}]",
    ),
]


def write_edge_case_tables(data_dir: Path, seed: int = 0) -> None:
    """Write every input table to ``data_dir``, splitting large tables across multiple files."""
    rng = random.Random(seed)
    hour_offsets = {
        "breweries_c": 0,
        "breweries_a": 20,
        "breweries_b": 20,
        "breweries_empty": 21,
        "breweries_x/y %41": 22,
        "breweries_é": 100,
        "breweries_d": 120,
        "Breweries_z": 200,
    }
    listing = [
        {
            "object_key": k,
            "last_modified": START_TIME + timedelta(hours=hour_offsets[k]),
        }
        for k in hour_offsets
    ]
    append_rows(data_dir, "bronze_objects", listing)

    object_keys = [key for key in hour_offsets if key != "breweries_empty"] + [
        "breweries_unfinished"
    ]
    baseline_records = {
        brewery_id: _make_raw_record(rng) | {"id": brewery_id} for brewery_id in _IDS
    }
    records = [
        {"seq": seq, "object_key": rng.choice(object_keys)}
        | (
            baseline_records[rng.choice(_IDS)]
            if rng.random() < 0.6
            else _make_raw_record(rng)
        )
        for seq in rng.sample(range(-300, 300), 600)
    ]
    responses = _make_responses(rng)
    for part in range(3):
        append_rows(data_dir, "bronze_records", records[part::3])
        append_rows(data_dir, "api_pages", responses[part::3])

    silver_ids = [*_IDS[1:], *(f"s{n}" for n in range(150))]
    append_rows(
        data_dir, "silver_breweries", (_make_silver_row(rng, key) for key in silver_ids)
    )
    append_rows(data_dir, "known_places", _make_places())
    append_rows(
        data_dir,
        "documents",
        ({"doc_id": n, "text": t} for n, t in enumerate(_RAW_FIELD_VALUES["name"])),
    )
    reviews = (
        {
            "review_id": n,
            "id_a": rng.choice([*silver_ids[:9], "gone"]),
            "id_b": rng.choice(silver_ids[:9]),
            "same_brewery": rng.choice([None, True, False]),
            "reviewed_at": START_TIME + timedelta(days=rng.randrange(3)),
        }
        for n in range(80)
    )
    append_rows(data_dir, "match_reviews", reviews)


def _make_raw_record(rng: random.Random) -> dict:
    return {"id": rng.choice(_IDS)} | {
        name: rng.choice(_RAW_FIELD_VALUES[name]) for name in _RAW_FIELD_VALUES
    }


def _make_silver_row(rng: random.Random, brewery_id: str) -> dict:
    latitude, longitude = (
        rng.choice([value] * 3 + [value + rng.gauss(0, 0.01)] * 9 + [None, math.nan])
        for value in rng.choice(_COORDINATES)
    )
    row = {
        name: rng.choice(_SILVER_FIELD_VALUES[name]) for name in _SILVER_FIELD_VALUES
    }
    return row | {"id": brewery_id, "latitude": latitude, "longitude": longitude}


def _make_places() -> list[dict]:
    bbox_columns = ("min_latitude", "max_latitude", "min_longitude", "max_longitude")
    places = [
        ("vale", "north", 50, 51, 10, 11, ["99999", None]),
        ("vale", "north", -41, -39, 179, 180, ["AA9 9AA"]),
        ("vale", "01", 50, 51, 10, 11, []),
        ("vale", "1", None, 51, 10, 11, [None]),
        ("vale", "50%41", 60, 40, 10, 11, None),
        ("nova dravenia", "north", -900, 900, -900, 900, ["9999-9"]),
    ]
    return [
        {"place_id": -index}
        | dict(zip(("country", "state", *bbox_columns, "postal_masks"), place))
        for index, place in enumerate(places)
    ]


def _make_page_body(rng: random.Random) -> str:
    extra_fields = [
        {},
        {"tags": ["}, {", {"id": "inner"}]},
        {"ID": 1, 'é"': True},
        {"postal_code": 7},
    ]
    records = [
        {
            name: value
            for name, value in _make_raw_record(rng).items()
            if rng.random() < 0.95
        }
        | rng.choice(extra_fields)
        for _ in range(rng.randrange(1, 6))
    ]
    json_options = {"indent": rng.choice([None, 2]), "ensure_ascii": rng.random() < 0.5}
    return json.dumps(records + rng.choice([[], [{}]]), **json_options)


def _make_responses(rng: random.Random) -> list[dict]:
    """Build responses for finished, unfinished and empty crawls, and one crawl per invalid body."""
    attempts = [(1, page, _make_page_body(rng), 200) for page in range(1, 30, 2)]
    attempts += [
        (1, 3, None, None),
        (1, 3, _make_page_body(rng), 200),
        (1, 20, " [\n] ", 200),
        (1, 22, "", 500),
    ]
    attempts += [
        (2, 1, "[]", 200),
        (3, 1, "[]", 500),
        (3, 2, _make_page_body(rng), 200),
    ]
    for crawl_id, body in enumerate(_INVALID_PAGE_BODIES, start=10):
        attempts += [(crawl_id, 1, _make_page_body(rng), 200), (crawl_id, 2, body, 200)]
    rows = [
        response(
            n,
            crawl_id,
            page,
            body,
            status=status,
            elapsed_ms=rng.choice([None, 5, 900]),
        )
        for n, (crawl_id, page, body, status) in enumerate(attempts)
    ]
    same_timestamp = {"fetched_at": START_TIME + timedelta(minutes=5)}
    rows += [
        response(100 + n, 4 + n % 2, n, _make_page_body(rng), **same_timestamp)
        for n in range(40)
    ]
    return rng.sample(rows + rows[::4], len(rows + rows[::4]))
