"""Edge-case tables that respect key constraints: mostly collisions, malformed values, nulls and boundary values.

All data is synthetic and deliberately corrupted for testing.
"""

import csv
import io
import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from starcellar.schemas import (
    FEED_COLUMNS,
    MEASURES,
    PACKAGING_COLUMNS,
    PRICE_COLUMNS,
    SALE_COLUMNS,
)
from tests.support.tables import (
    make_date_row,
    make_fact,
    make_item_version,
    make_line,
    make_store_version,
    make_vendor_version,
)

HIGH_WATER_MARK = datetime(2023, 3, 12, 2, 30)
DAYS = [
    date(2021, 12, 31) + timedelta(days)
    for days in (0, 1, 27, 28, 55, 56, 57, 112, 365, 366, 400, 700)
]
NUMBERS = [
    "0",
    "1",
    "-2",
    " 3 ",
    "5.",
    ".5",
    "+7",
    "1.2e1",
    "0.125",
    "1.015",
    "2.675",
    "9.5",
    "9.50",
    "0.001",
]
JUNK = [
    "",
    " ",
    "NaN",
    "inf",
    "7d",
    "0x1F",
    "1e999",
    "1,204.50",
    "$9",
    "１２",
    "12\n",
    "\t4",
    "1-2",
    "-",
    "1.2.3",
    "e",
]
TEXTS = [
    "",
    " ",
    "Unknown",
    " unknown",
    "NA",
    "ÉCLAIR",
    "éclair ",
    'A "B", C',
    "C:\\",
    "😀",
    "\uff5e",
]
TEXTS += ["TWO\nLINES", "TWO\r\nLINES", "TWO\rLINES"]
VARIANTS = {
    "date": [
        *(
            "1/5/2024",
            "2024-01-05",
            "2024-01-05T10:00",
            "2024-01-05 x\ny",
            " 2/29/2024 ",
            "12/31/2021",
            "1/1/1500",
        ),
        *(
            "2/29/2023",
            "13/1/2024",
            "2024-1-5",
            "1/5/24",
            "2024-01-05Z",
            "1/5/2024\n",
            "1/1/0000",
            "2024",
            "pending",
        ),
    ],
    "store": [
        "2",
        "2.0",
        " 3",
        "3.9",
        "4",
        "5",
        "6",
        "9",
        "-1",
        "-0.5",
        "1e1",
        "S-1",
        "9223372036854775808",
    ],
    "itemno": ["21", "21.0", " 22", "22.0.0", "23", "25", "", "x20", "20-1", "é"],
    "vendor_no": ["31", "31.0", " 32 ", "33", "Unknown", ".0"],
    **dict.fromkeys(PACKAGING_COLUMNS + PRICE_COLUMNS, NUMBERS + JUNK),
    **dict.fromkeys(
        SALE_COLUMNS, [*NUMBERS, *JUNK, "99999999.99", "99999999.996", "-1e8", "1e19"]
    ),
}


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate edge-case rows for every input table."""
    rng = random.Random(seed)
    return {
        "staging_sales": _random_staged_rows(rng),
        "sales_fact": _random_facts(rng),
        "date_dim": [make_date_row(day) for day in DAYS[:-1] + DAYS[:3]],
        "upload_events": _random_events(rng),
        **_random_dimensions(rng),
        **_random_landing_tables(rng),
    }


def _random_line(rng: random.Random) -> dict:
    invoice_line = rng.choice(
        ["INV-20300000001", f"INV-{rng.randrange(12)}00{rng.randrange(6)}"] * 9 + ["ab"]
    )
    line = make_line(rng.choice([invoice_line, f"INV-{rng.randrange(9999)}"]))
    is_void = rng.random() < 0.03
    for name in FEED_COLUMNS:
        if is_void and name in PACKAGING_COLUMNS + PRICE_COLUMNS + SALE_COLUMNS:
            line[name] = "0"
        elif rng.random() < 0.015:
            line[name] = None
        elif rng.random() < (
            0.6 if name in ("store", "itemno", "vendor_no", "date") else 0.1
        ):
            line[name] = rng.choice(VARIANTS.get(name, TEXTS))
    return line


def _random_staged_rows(rng: random.Random) -> list[dict]:
    lines = [_random_line(rng) for _ in range(500)]
    lines += rng.choices(lines[:20], k=30)
    lines += [
        make_line(
            store=str(store), name=f"N{store // 2}", address=f"{(store + 1) // 2}"
        )
        for store in range(40, 60)
    ]
    lines += [
        make_line(name=None, state_bottle_cost=price)
        for price in ("99999999.994", "99999999.996", "-1e8", "1e308")
    ]
    timestamps = [
        HIGH_WATER_MARK - timedelta(1),
        HIGH_WATER_MARK,
        HIGH_WATER_MARK + timedelta(microseconds=1),
        *(datetime(2024, 1, d) for d in (2, 3, 31)),
    ]
    return [
        line
        | {
            "source_row": source_row,
            "file_name": f"{rng.choice('aBé')}.csv",
            "processed_timestamp": timestamp,
        }
        for line, source_row, timestamp in zip(
            lines,
            rng.sample(range(-(10**15), 10**15), len(lines)),
            rng.choices(timestamps, k=len(lines)),
            strict=True,
        )
    ]


def _random_facts(rng: random.Random) -> list[dict]:
    amounts = [
        None,
        *map(Decimal, ("-1", "0", "-30", "1.5", "15", "15", "48.49", "180", "999.99")),
    ]
    return [
        make_fact(
            sales_key,
            rng.choice(
                [f"INV-{rng.randrange(12)}00{rng.randrange(6)}"] * 9
                + ["ab", "", "INV-20300000001"]
            ),
            **{
                name: rng.choice(amounts)
                for name in MEASURES
                if name != "total_bottles_sold"
            },
            total_bottles_sold=rng.choice(
                [None, -1, 0, 1, 1, 1, 2, 2, 2, 3, 40, 41, 148490]
            ),
            store=rng.choice([1, 1, 1, 1, 2, 2, 3, 9, 77, -1]),
            date_key=rng.choice([-1, *(int(f"{day:%Y%m%d}") for day in DAYS)]),
            store_key=rng.randrange(-1, 22),
            item_key=rng.randrange(-1, 32),
            vendor_key=rng.randrange(-1, 12),
            processed_timestamp=rng.choice(
                [None, HIGH_WATER_MARK, datetime(2022, 5, 1, 23, 59)]
            ),
        )
        for sales_key in rng.sample(range(-1000, 10**12), 700)
    ]


def _random_dimensions(rng: random.Random) -> dict[str, list[dict]]:
    def corrupt_version(version: dict, **choices: list) -> dict:
        validity = {
            "start_date": rng.choice(DAYS),
            "end_date": rng.choice([None] * 8 + DAYS),
            "is_active": rng.choice([True, True, False, None]),
        }
        return (
            version
            | validity
            | {
                name: rng.choice(values)
                for name, values in choices.items()
                if rng.random() < 0.2
            }
        )

    texts = [None] * 4 + TEXTS
    prices = [None, Decimal(-1), Decimal(9), Decimal("9.5")]
    stores = [
        corrupt_version(
            make_store_version(key, rng.choice([1, 1, 2, 3, 4, 5, 8, -1])),
            city=texts,
            county=texts,
        )
        for key in range(20)
    ]
    items = [
        corrupt_version(
            make_item_version(
                key,
                rng.choice(
                    ["20"] * 3
                    + ["21", "21.0", "22", "23", "24", "", "é", "😀", "\uff5e"]
                ),
            ),
            im_desc=[None],
            category_name=texts,
            pack=[None],
            state_bottle_retail=prices,
        )
        for key in range(30)
    ]
    vendors = [
        corrupt_version(
            make_vendor_version(key, rng.choice(["30", "31", "34", "Unknown"])),
            vendor_name=texts,
        )
        for key in range(6)
    ]
    duplicate_vendors = [
        make_vendor_version(key, str(29 + key // 2)) for key in range(6, 10)
    ]
    return {
        "store_dim": stores,
        "item_dim": items,
        "vendor_dim": vendors + duplicate_vendors,
    }


def _random_landing_tables(rng: random.Random) -> dict[str, list[dict]]:
    def to_csv_record(fields: list) -> str:
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    layouts = {
        "a.csv": FEED_COLUMNS,
        "late/a.csv": FEED_COLUMNS[::-1],
        "month end [1] 50%+é.csv": ("note, free", *FEED_COLUMNS, "route"),
        "narrow.csv": ("Store", "date", " itemno"),
        "B.CSV": FEED_COLUMNS,
    }
    headers = {name: to_csv_record(list(columns)) for name, columns in layouts.items()}
    headers |= {"empty.csv": None, "header only.csv": ",".join(FEED_COLUMNS)}
    records = []
    for record_no in rng.sample(range(-100, 10**9), 300):
        name = rng.choice([*layouts, "empty.csv", "unlisted.csv"])
        line = _random_line(rng)
        fields = [line.get(column, "x") for column in layouts.get(name, FEED_COLUMNS)]
        full_record = to_csv_record(fields)
        text = rng.choice(
            [full_record] * 12
            + [
                to_csv_record(fields[:2]),
                to_csv_record([*fields, "a,b"]),
                "",
                "  ",
                '""',
                ",",
            ]
        )
        records.append({"record_no": record_no, "file_name": name, "csv_text": text})
    return {
        "landing_files": [
            {"file_name": name, "uploaded_at": HIGH_WATER_MARK, "header": text}
            for name, text in headers.items()
        ],
        "landing_records": records,
        "processed_files": [
            {"file_name": name}
            for name in ("a.csv", "a.csv", "B.csv", "gone.csv", "B.CSV")
        ],
    }


def _random_events(rng: random.Random) -> list[dict]:
    def make_payload() -> str | None:
        data = {
            "bucket": rng.choice(
                ["feed-landing"] * 6 + ["Feed-Landing", "feed-landing ", None]
            ),
            "name": rng.choice(["a.csv"] * 3 + ["A.csv", 'é "q".csv', "", None]),
        }
        text = json.dumps({"data": data}, ensure_ascii=rng.random() < 0.5)
        malformed = [
            None,
            "",
            "null",
            text[:-1],
            text + " x",
            text + "}",
            text.replace('"', "'"),
        ]
        malformed += [f"[{text}]", '{"data": 5}']
        return rng.choice([text] * 20 + [f" {text}\n", *malformed])

    start = datetime(2024, 3, 10, 1, 30)
    events = [
        {
            "event_id": event_id,
            "event_time": start
            + timedelta(
                seconds=30 * rng.randrange(160), microseconds=rng.choice([0, 0, 1])
            ),
            "payload": make_payload(),
        }
        for event_id in range(-5, 300)
    ]
    return rng.sample(events + events[:60], len(events) + 60)
