"""Synthetic source tables covering edge cases that are rare in real data.

Low-cardinality columns produce many ties, duplicates and shared names. The data includes nulls in
every nullable column, empty strings, non-finite and sub-gram values, and strings whose code point
order differs from their UTF-16 order.
"""

import math
import random
from datetime import datetime, timedelta, timezone

from airtally.schemas import RECORD_FIELDS
from tests.builders import HEADER

SECTIONS = ["1", "1", "1", "10", "2 - Notes - old"]
CODES = ["101", "101", "102", "103", "104", "", "101 "]
SUBSTANCES = ["0330", "0330", "0337", "330", "0301", "cd", "ND "]
NAMES = ["SO2", "SO2", "so2", "Ёж", "Аз", "Ａ", "\U0001f600", 'a; "b"', " ", "", None]
REGIONS = [f"Region {number}" for number in range(20)] + [
    "Ё",
    "Ａ",
    "\U0001f600",
    "",
    None,
]
DISTRICTS = [f"District {number}" for number in range(22)] + ["", None, None]
FORMATIONS = ["Alpha", "Beta", "alpha", None]
TERRITORIES = (
    [f"{number:03d}" for number in range(60)] + ["000"] * 30 + ["0", "", None, None]
)
YEARS = [2012, 2015, 2016, 2017, 2018, 2020, 2021, 2021, 999, None]
VALUES = [
    0.1,
    0.2,
    0.3,
    0.7,
    1.0,
    1.0,
    7.0,
    0.125,
    1.015,
    0.545,
    10.0,
    100.0,
    2500.000001,
]
EDGE_CASE_VALUES = [
    0.0,
    -0.0,
    -3.5,
    1e-9,
    0.004,
    123456789.125,
    math.inf,
    -math.inf,
    math.nan,
]
VALUE_TEXTS = [
    "1,5",
    "1.50",
    "15e-1",
    "0",
    "-0",
    "-2",
    " 7 ",
    "+.5",
    "5,",
    "0,1",
    "0,2",
    "0,3",
]
SUPPRESSED_VALUE_TEXTS = ["9999999999", "9,999999999E9"]
INVALID_NUMBER_TEXTS = [
    "",
    " ",
    "1 234,5",
    "1,2,3",
    "12d",
    "inf",
    "NaN",
    "1e999",
    "0x10",
    "\t1",
    "1\n",
    "٣",
]
YEAR_TEXTS = [
    "2020",
    "2020.0",
    " 2021",
    "2021.9",
    "2022",
    "2017",
    "2.015e3",
    "2018,0",
    "1e12",
]


def tables(seed: int) -> dict[str, list]:
    """Generate the rows of every source table, keyed by table name."""
    rng = random.Random(seed)
    records = [_generate_record(rng, junk=True) for _ in range(1500)]
    record_numbers = rng.sample(range(2**33, 2**33 + 10_000), len(records))
    return {
        "emission_records": [
            row | {"record_no": number} for row, number in zip(records, record_numbers)
        ],
        "emission_lines": _generate_lines(rng),
        "late_records": _generate_late_records(rng),
        "stored_emissions": [_generate_fact(rng) for _ in range(3000)],
        "stored_indicators": _distinct(
            [("103", None), ("999", "Unused"), ("", "No code")]
            + [(rng.choice(CODES[:3]), rng.choice(NAMES)) for _ in range(7)]
        ),
        "stored_substances": [
            ("0337", "Shared"),
            ("330", "Shared"),
            ("9", "Unused"),
            ("8", None),
        ]
        + [("0330", rng.choice(NAMES)) for _ in range(8)]
        + [("cd", rng.choice(NAMES)) for _ in range(2)],
        "stored_locations": _generate_locations(rng),
        "report_selections": [_generate_selection(rng, number) for number in range(40)],
    }


def _distinct(rows: list[tuple]) -> list[tuple]:
    return list(dict.fromkeys(rows))


def _keys(rng: random.Random) -> dict:
    pools = {
        "section": SECTIONS,
        "code": CODES,
        "substance": SUBSTANCES,
        "oktmo_code": TERRITORIES,
    }
    return {name: rng.choice(pool) for name, pool in pools.items()}


def _generate_fact(rng: random.Random) -> dict:
    value = rng.choice(EDGE_CASE_VALUES if rng.random() < 0.1 else VALUES)
    return _keys(rng) | {"year": rng.choice(YEARS), "value": value}


def _generate_record(rng: random.Random, junk: bool) -> dict:
    edge_case_texts = SUPPRESSED_VALUE_TEXTS + (INVALID_NUMBER_TEXTS if junk else [])
    row = _keys(rng) | {
        "indicator": rng.choice(NAMES),
        "unit": rng.choice(["t"] * 30 + ["kg", None]),
        "source_type": rng.choice(NAMES),
        "emission_type": None,
        "location_level": rng.choice(["local"] * 30 + ["district", None]),
        "region": rng.choice(REGIONS),
        "municipal_district": rng.choice(DISTRICTS[-4:]),
        "municipal_formation": rng.choice(FORMATIONS),
        "year": rng.choice([*YEAR_TEXTS, None]),
        "value": rng.choice(edge_case_texts if rng.random() < 0.1 else VALUE_TEXTS),
    }
    if rng.random() < 0.5:
        row |= {
            "region": "Region 1",
            "municipal_district": None,
            "municipal_formation": "Alpha",
        }
    if rng.random() < 0.1:
        row["substance"] = rng.choice(["CD", "ND", "new"])
    if rng.random() < 0.1:
        row[rng.choice(RECORD_FIELDS)] = None
    return row


def _generate_late_records(rng: random.Random) -> list[dict]:
    midnight = datetime(2025, 3, 1, tzinfo=timezone.utc)
    timestamps = [
        midnight + timedelta(microseconds=offset) for offset in (-1, 0, 1, 10**11)
    ] + [None]
    records = [
        _generate_record(rng, junk=True)
        | {
            "record_id": number,
            "delivery_id": number // 10,
            "filed_at": rng.choice(timestamps),
        }
        for number in range(600)
    ]
    records += rng.choices(records, k=200)
    rng.shuffle(records)
    return records


def _generate_lines(rng: random.Random) -> list[dict]:
    def format_field(text: str | None) -> str:
        text = rng.choice(["", "NA", "#N/A N/A", "null"]) if text is None else text
        must_quote = ";" in text or '"' in text
        return (
            '"' + text.replace('"', '""') + '"'
            if must_quote or rng.random() < 0.1
            else text
        )

    def generate_data_line() -> str:
        row = _generate_record(rng, junk=False)
        fields = [format_field(row[name]) for name in RECORD_FIELDS]
        malformed = [
            fields[:5],
            fields[:13],
            [*fields, ""],
            [*fields, "x"],
            [""],
            ["  "],
        ]
        return ";".join(rng.choice(malformed) if rng.random() < 0.1 else fields)

    headers = {
        "b.csv": HEADER,
        "a.csv.1": "\ufeffshort;header",
        "a.csv": "",
        "Я + 1%.csv": HEADER,
    }
    rows = [
        (name, text)
        for name, header in headers.items()
        for text in (header, *(generate_data_line() for _ in range(200)))
    ]
    rows.append(("only a header.csv", HEADER))
    numbered = [
        {"line_no": 3 * index, "file_name": name, "line_text": text}
        for index, (name, text) in enumerate(rows)
    ]
    rng.shuffle(numbered)
    return numbered


def _generate_locations(rng: random.Random) -> list[tuple]:
    places = [
        (rng.choice(FORMATIONS), rng.choice(DISTRICTS), rng.choice(REGIONS))
        for _ in range(60)
    ]
    codes = (
        TERRITORIES[:55] + rng.choices(TERRITORIES[:55], k=30) + ["000", "", None, None]
    )
    return _distinct([(code, *rng.choice(places)) for code in codes])


def _generate_selection(rng: random.Random, selection_id: int) -> dict:
    def generate_filter(pool: list, max_size: int) -> list | None:
        return rng.choice(
            [None, [], rng.choices([*pool, None], k=rng.randint(1, max_size))]
        )

    return {
        "selection_id": selection_id,
        "section": rng.choice([*SECTIONS, "2", "", None]),
        "years": rng.choice([generate_filter(YEARS, 2), rng.choices(YEARS, k=4)]),
        "level": rng.choice(["region", "region", "municipal_district", "Region"]),
        "regions": generate_filter(REGIONS, 8),
        "substances": generate_filter(SUBSTANCES, 3),
        "codes": generate_filter(CODES, 2),
    }
