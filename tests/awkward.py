"""Generate a small test warehouse with a high rate of edge cases. All data is synthetic."""

from __future__ import annotations

import datetime as dt
import math
import random
from dataclasses import dataclass
from decimal import Decimal
from pathlib import Path

from tallyport.plans.warehouse import CONTACT_SCHEMA
from tests.support import (
    EVENTS_SCHEMA,
    LINES_SCHEMA,
    LISTING_SCHEMA,
    REQUESTS_SCHEMA,
    to_line_rows,
    make_s3_event_record,
    write_parquet,
)

ACCOUNTS_SCHEMA = """
    account_id bigint, given_name string, family_name string, company string, city string, country string,
    phone string, email string, tier string, age int, balance double, is_active boolean, signup_date date,
    last_login timestamp_ntz, fax string, notes string
"""
READINGS_SCHEMA = """
    reading_id bigint, load_date date, read_at timestamp_ntz, site string, meter_id bigint,
    serial_no decimal(21,0), energy_kwh double, voltage double, current_amps double, temperature double,
    frequency_hz double, gain_db double, retries int, phases int, spare double, alarm string, estimated boolean
"""

# CSV literals, keyed by the narrowest type that fits every value in the list.
LITERALS_BY_TYPE = {
    "int": ["7", "007", "+7", "0", "-0", "-12", "3", "2147483647", "-2147483648"],
    "bigint": ["2147483648", "-9223372036854775808", "0009223372036854775807", "5"],
    "decimal": ["9223372036854775808", "9" * 38, "0" * 40 + "1", "1"],
    "double": [
        "1.50",
        "1.5",
        "15e-1",
        ".5",
        "2.",
        "-0.0",
        "0",
        "2.45",
        "1e-70",
        "NaN",
        "Inf",
        "-Inf",
        "9" * 39,
    ],
    "date": ["2024-02-29", "2025-01-01", "1582-10-10"],
    "timestamp": [
        "2025-03-09",
        "2025-03-09 00:00:00.000",
        "2025-03-09T02:30:00",
        "2025-03-09 02:30:00.50",
    ],
    "boolean": ["true", "TRUE", "False"],
    "string": [
        "NA",
        "7",
        " ",
        "a,b",
        'say "hi"',
        "é",
        "e\u0301",
        "\U0001f600",
        "\uffee",
        "2025-02-30",
        "x" * 300,
    ],
}
HEADER_NAMES = [
    "id",
    "ID",
    "geo.lat",
    "count",
    "was_null",
    None,
    " padded ",
    "a,b",
    "Größe",
    "value",
]
TEXTS = [
    None,
    "",
    " ",
    "N/A",
    " n/a\t",
    "-",
    "Oslo",
    "oslo ",
    "OS  LO",
    "os lo",
    "Ünï",
    "\U0001f600",
    "\uffee",
]
NUMBERS = [
    None,
    0.0,
    -0.0,
    1.0,
    1.25,
    2.45,
    2.5,
    3.0,
    -40.0,
    900.5,
    math.nan,
    math.inf,
    -math.inf,
]
# Two synthetic strings whose XXH64 hashes collide under two different seeds.
HASH_COLLISION_PAIR = (
    "L0i00E01" + "x" * 24 + "0000N0p0" + "x" * 24,
    "0c0KX0ha" + "x" * 24 + "00000Q0t" + "x" * 24,
)

START = dt.datetime(2025, 3, 8, 2, 30)


@dataclass(frozen=True)
class Upload:
    header: list[str | None]
    records: list[list[str | None]]

    @property
    def names(self) -> list[str]:
        lowercase_names = [name and name.lower() for name in self.header]
        return [
            (
                f"_c{i}"
                if name is None
                else f"{name}{i}" if lowercase_names.count(name.lower()) > 1 else name
            )
            for i, name in enumerate(self.header)
        ]

    @property
    def fitted_records(self) -> list[list[str | None]]:
        width = len(self.header)
        return [(fields + [None] * width)[:width] for fields in self.records]

    @property
    def text(self) -> str:
        lines = [line(fields) for fields in (self.header, *self.records) if fields]
        return "\n".join(["", *lines[:3], "  ", *lines[3:]])


def line(fields: list[str | None]) -> str:
    def format_field(field: str | None) -> str:
        field = field or ""
        needs_quotes = (
            "," in field or '"' in field or len(fields) == 1 and not field.strip()
        )
        return '"' + field.replace('"', '\\"') + '"' if needs_quotes else field

    return ",".join(map(format_field, fields))


def generate_uploads(rng: random.Random, count: int) -> dict[int, Upload]:
    files = {1: Upload([], []), 2: Upload(["only", "a header"], [])}
    for file_id in range(3, count + 1):
        width = rng.randint(1, 5)
        pools = [
            rng.sample(LITERALS_BY_TYPE[data_type], 3) + [None]
            for data_type in rng.choices(list(LITERALS_BY_TYPE), k=width + 1)
        ]
        pools[0] = rng.choice(
            [
                pools[0],
                [*map(str, range(9)), "250", "NA"],
                [*map(str, range(9)), "-80.25"],
            ]
        )
        lengths = rng.choices(
            [width, width + 1, max(width - 1, 1)],
            [8, 1, 1],
            k=rng.choice([1, 2, 9, 40]),
        )
        new_upload = Upload(
            rng.choices(HEADER_NAMES, k=width),
            [[*map(rng.choice, pools[:n])] for n in lengths],
        )
        existing = files[rng.randint(2, file_id - 1)]
        reversed_copy = Upload(existing.header, existing.records[::-1])
        overlapping = Upload(
            existing.header, existing.records[3:] + existing.records[-2:]
        )
        files[file_id] = rng.choices(
            [new_upload, existing, reversed_copy, overlapping], [6, 1, 1, 2]
        )[0]
    return files


def generate_readings(rng: random.Random, count: int) -> list[tuple]:
    def random_date() -> dt.date:
        return START.date() + dt.timedelta(rng.choice([0, 1, 2, 3, 9, 10, 30]))

    def random_measurement() -> float | None:
        return (
            rng.choice(NUMBERS)
            if rng.random() < 0.3
            else round(rng.lognormvariate(0, 1), 2)
        )

    rows = [
        (
            rng.choice([None, *range(count)]),
            random_date(),
            rng.choice(
                [None, dt.datetime(1970, 1, 1), START, START + dt.timedelta(3, 0, 1)]
            ),
            rng.choice([None, "", "North", "North", "north"]),
            rng.choice([None, 1, 1, 1, 2, 3, 2**40]),
            rng.choice([None, Decimal(10**20), Decimal(10**20 + 1)]),
            *(random_measurement() for _ in range(5)),
            rng.choice([None, math.nan]),
            rng.choice([None, 0, 0, 0, 0, 0, 4]),
            3,
            None,
            rng.choice(TEXTS),
            rng.choice([None, True, False]),
        )
        for _ in range(count)
    ]
    resent_rows = [
        (row[0], random_date(), *row[2:]) for row in rng.choices(rows, k=count // 5)
    ]
    return rng.sample(
        all_rows := rows + resent_rows + rows[:1] * (count // 2), len(all_rows)
    )


def generate_accounts(rng: random.Random, count: int) -> list[tuple]:
    rows = [
        (
            rng.choice([None, -1, 2**62, *range(count)]),
            *rng.choices(TEXTS, k=5),
            rng.choice(
                [
                    None,
                    "12-34",
                    f"(555) 010-{rng.randrange(90):04}",
                    f"555010{rng.randrange(90):04}",
                ]
            ),
            rng.choice(
                [
                    None,
                    "none",
                    f" U{rng.randrange(90)}@x.test",
                    f"u{rng.randrange(90)}@x.test",
                ]
            ),
            rng.choice(TEXTS),
            rng.choice([None, -1, 30, 31, 999]),
            rng.choice(NUMBERS),
            rng.choice([None, True, False]),
            rng.choice([None, dt.date(1970, 1, 1), START.date()]),
            rng.choice([None, START, START + dt.timedelta(microseconds=120)]),
            None,
            rng.choice([None, "two\nlines", "y" * 64, "y" * 5000, "y" * 4999 + "z"]),
        )
        for _ in range(count)
    ]
    return rows + rows[:5] + [(*row[:-1], "edited") for row in rows[:9]]


def write_warehouse(folder: Path, seed: int) -> Path:
    rng = random.Random(seed)

    def random_timestamp() -> dt.datetime:
        return START + dt.timedelta(
            days=rng.randrange(5), microseconds=rng.choice([0, 0, 1_900_000])
        )

    def random_location() -> tuple[str, str]:
        keys = [
            "a/x.csv",
            "a/x.csv",
            "a/y [1].csv",
            "a/ü%20+.csv",
            "top.csv",
            "b/z.CSV",
            "b/_h.csv",
            "b/",
        ]
        return rng.choice(["main", "lab"]), rng.choice(
            [*keys, f"c/{rng.randrange(9)}.csv"]
        )

    files = generate_uploads(rng, 50)
    # Add a file with deliberately malformed quoting and a multiline record.
    csv_texts = {file_id: file.text for file_id, file in files.items()} | {
        51: 'a,b\n1,"x\n\ny ""z"""\n2,"open\n3,4'
    }
    events = [
        (
            i,
            random_timestamp(),
            (
                rng.choice([None, [], [None], [make_s3_event_record(None, "k.csv")]])
                if i % 9 == 0
                else records
            ),
        )
        for i in range(60)
        if (
            records := [
                make_s3_event_record(*random_location())
                for _ in range(rng.randint(1, 3))
            ]
        )
    ]
    value_pools = [
        LITERALS_BY_TYPE[data_type] * 9 + [None, "NA", "2147483648"]
        for data_type in CONTACT_SCHEMA.values()
    ]
    contacts = [
        line([*map(rng.choice, value_pools)][: rng.choice([12, 13, 13, 13])])
        for _ in range(60)
    ]
    tables = {
        "file_lines": (to_line_rows(csv_texts), LINES_SCHEMA),
        "landed_files": (
            [
                (i, *random_location(), rng.choice([0, 1, 9, 9, 9]), random_timestamp())
                for i in range(60)
            ],
            LISTING_SCHEMA,
        ),
        "arrival_events": (events + events[:7], EVENTS_SCHEMA),
        "run_requests": (
            [
                (f"run-{i}", "s3://" + "/".join(random_location()), random_timestamp())
                for i in range(25)
            ],
            REQUESTS_SCHEMA,
        ),
        "file_reviews": (
            [
                (
                    i,
                    rng.randrange(60),
                    random_timestamp(),
                    rng.choice([None, True, False]),
                )
                for i in range(60)
            ],
            "review_id bigint, file_id bigint, reviewed_at timestamp_ntz, rejected boolean",
        ),
        "bulk_csv": (
            enumerate([" ", "header", *contacts, ""]),
            "line_no bigint, line_text string",
        ),
        "account_export": (generate_accounts(rng, 120), ACCOUNTS_SCHEMA),
        "meter_export": (generate_readings(rng, 300), READINGS_SCHEMA),
        "survey_export": (
            [(i // 2, rng.choice(NUMBERS), rng.choice(TEXTS), None) for i in range(40)],
            "response_id bigint, amount_001 double, choice_001 string, flag_001 boolean",
        ),
    }
    for table, (rows, schema) in tables.items():
        write_parquet(folder / f"{table}.parquet", rows, schema)
    return folder
