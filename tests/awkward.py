"""A small test dataset covering the edge cases that the schemas allow.

All values are synthetic: nulls, NaNs, ties, duplicates, inconsistent spellings, dates on both sides
of every cutoff, and one hot key of each kind that accounts for about a third of its table.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from liftgauge.facilities.register import INTEGER_COLUMNS, COLUMN_MAPPING, TEXT_COLUMNS
from liftgauge.sources.tables import SCHEMAS

NAN = float("nan")
NBSP = "\N{NO-BREAK SPACE}"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
# Composed (NFC) and decomposed (NFD) forms of the same word, which must remain distinct values.
UNICODE_VARIANTS = [
    "Caf\N{LATIN SMALL LETTER E WITH ACUTE}",
    "Cafe\N{COMBINING ACUTE ACCENT}",
]

BLANKS = [
    None,
    "",
    " ",
    NBSP,
    "NA",
    " n/a ",
    "#N/A",
    "NULL",
    "none",
    "-",
    "--",
    "NaN",
    "\t",
]
TEXTS = [
    *UNICODE_VARIANTS,
    "a,b",
    'say "hi"',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    " padded ",
    "007",
]
AMOUNTS = [
    "$1,300.50",
    "15 %",
    "1_200",
    "1e2",
    "100",
    "100.0",
    "100.01",
    "0.01",
    "0",
    "-0",
    " 7 ",
    ".5",
    "5.",
    "inf",
    "-Infinity",
    "1e999",
    "10000",
    "-3",
    f"{NBSP}200",
]
NOT_NUMBERS = ["15d", "0x1A", "1 200", "1__0", "1e", "(8.00)", "twelve", "$"]
RATINGS = [
    None,
    "",
    "Not Available",
    " Not Available",
    "1",
    "2",
    "3",
    "4",
    "5",
    "+04",
    "4.0",
    "4e0",
    "50e-1",
    "3.5",
    "4d",
    "9",
    "-1",
    f"{WIDE_SPACE}5\t",
    "inf",
    "nan",
]
HEADER = "date,channel,segment,spend,impressions,clicks,conversions,revenue"

EXTRA_SCHEMAS = {
    "facility_file": ", ".join(
        ["line_no bigint", *(f"{name} string" for name in COLUMN_MAPPING)]
    ),
    "orders": "o_orderkey bigint, o_totalprice double, o_orderdate timestamp_ntz",
    "lineitem": "l_orderkey bigint, l_quantity double, l_returnflag string",
    "events": (
        "event_id bigint, value double, props string, user_id bigint, ts timestamp_ntz, "
        "event_type string"
    ),
    "documents": "doc_id bigint, text string",
}


def write_test_tables(data_dir: Path, *, empty: bool = False) -> str:
    """Write each table as Parquet part files. If ``empty`` is set, write only the schemas."""
    for name, records in tables().items():
        schema = to_arrow_schema(StructType.fromDDL({**SCHEMAS, **EXTRA_SCHEMAS}[name]))
        (data_dir / f"{name}.parquet").mkdir()
        for part in range(1 if empty else 3):
            part_records = [] if empty else records[part::3]
            row_dicts = [
                dict(zip(schema.names, record, strict=True)) for record in part_records
            ]
            path = data_dir / f"{name}.parquet" / f"part-{part}.parquet"
            pq.write_table(pa.Table.from_pylist(row_dicts, schema), path)
    return str(data_dir)


def tables() -> dict[str, list[tuple]]:
    """Generate the rows of every table deterministically from a fixed seed."""
    rng = random.Random(7)
    return {
        "video_export": _generate_videos(rng),
        **_generate_email_tables(rng),
        "facility_file": _generate_facility_register(rng),
        "campaign_rows": _generate_ad_lines(rng),
        "campaign_files": _generate_landed_files(rng),
        **_generate_exports(rng),
        **_generate_warehouse_tables(rng),
        "rule_files": [
            (
                "plain",
                '{"price": {"min": 0.01, "max": 100}, "quantity": {"max": 4, "by": "x"}}',
            ),
            (
                "crossed",
                '{"discount_pct": {"min": 50, "max": 20}, "Price": {"min": null}}',
            ),
            ("unbounded", '{"price": {}}'),
            ("empty", "{}"),
            ("absent", None),
            ("broken", '{"price": {"min": 1'),
            ("quoted", '{"price": {"min": "1"}}'),
        ],
        "sql_files": [
            ("email/1.sql", "SELECT source FROM subscribers"),
            ("channel/1.sql", "SELECT period FROM videos"),
        ],
    }


def _with_duplicates(rng: random.Random, records: list[tuple]) -> list[tuple]:
    """Duplicate a few rows once, and the first row many times to create skew."""
    all_records = records + rng.sample(records, 8) + [records[0]] * (len(records) // 2)
    rng.shuffle(all_records)
    return all_records


def _with_line_numbers(records: list[tuple]) -> list[tuple]:
    return [(3 * index + 2, *record) for index, record in enumerate(records)]


def _generate_videos(rng: random.Random) -> list[tuple]:
    choice = rng.choice
    dates = [str(date(2025, 6, 1) + timedelta(rng.randrange(240))) for _ in range(40)]
    dates += [
        "2025-09-30 23:59:59",
        "2025-10-01",
        "2025-10-01T00:00",
        "2025-11-011",
        None,
        "",
    ]
    dates += [" 2025-10-01", "2025-02-30", "2025-1-1", "soon", "0000-00-00"]
    records = [("Hot", "2025-08-15", 2000, 3.25, 60, 40.0, 1)] + [
        (
            choice([*TEXTS, None, "", "None", "NA"]),
            choice(dates),
            choice(
                [None, 0, -5, 900_000, *(rng.randrange(1, 9000) for _ in range(30))]
            ),
            choice(
                [None, NAN, 100.0, 0.0, *(rng.randrange(900) / 100 for _ in range(20))]
            ),
            choice([None, 0, rng.randrange(500)]),
            choice([None, NAN, 140.0, rng.random() * 90]),
            choice([None, -2, rng.randrange(9)]),
        )
        for _ in range(260)
    ]
    return _with_duplicates(rng, records)


def _generate_email_tables(rng: random.Random) -> dict[str, list[tuple]]:
    choice = rng.choice
    cutoffs = [datetime(2025, 9, 4), datetime(2025, 12, 3), datetime(2026, 3, 3)]
    dates = [
        cutoff.date() + timedelta(offset)
        for cutoff in cutoffs
        for offset in (-40, -1, 0, 29)
    ]
    times = [
        cutoff - timedelta(microseconds=offset)
        for cutoff in cutoffs
        for offset in (0, 1)
    ]
    # The last timestamp falls in the gap when clocks move forward for daylight saving time.
    times += [
        None,
        None,
        datetime(2025, 7, 1),
        datetime(2026, 9, 1),
        datetime(2026, 3, 8, 2, 30),
    ]
    sources = ["Organic"] * 4 + ["organic", "Event", "Event ", "", *UNICODE_VARIANTS]
    statuses = ["active", "inactive", "Active", ""]

    def make_engagement(engagement_id: int) -> tuple:
        send_id, subscriber_id = (
            choice([1, rng.randrange(n), rng.randrange(n)]) for n in (14, 260)
        )
        flags = (int(rng.random() < 0.4), int(rng.random() < 0.15))
        return (
            engagement_id,
            send_id,
            subscriber_id,
            *flags,
            choice(times),
            choice(times),
        )

    updates = [
        (
            i,
            datetime(2026, 6, choice([1, 2, 3])),
            *make_engagement(choice([5, rng.randrange(800, 1000)])),
        )
        for i in range(120)
    ]
    return {
        "subscribers": [
            (
                subscriber_id,
                f"p{subscriber_id % 200}@list.example",
                choice([date(2024, 1, 31), *dates]),
                choice(sources),
                choice(statuses),
            )
            for subscriber_id in range(240)
        ],
        "sends": [
            (
                send_id,
                send_id % 3,
                choice(["Sale", "sale", "Sale ", "News"]),
                choice(dates),
                choice(["All List", "Lapsed", "Organic", "Event", ""]),
            )
            for send_id in [*range(12), 99]
        ],
        "engagement": [make_engagement(engagement_id) for engagement_id in range(900)],
        "engagement_updates": _with_duplicates(rng, updates),
    }


def _generate_facility_register(rng: random.Random) -> list[tuple]:
    choice = rng.choice
    missing = [None, "", "Not Available", " ", "Not Available "]
    column_values = {
        "state": ["QA", " QA", "qa", "NA", f"ZB{NBSP}", *missing],
        "hospital_type": ["General Acute", "Rural Access\n", "general acute", *missing],
    }
    records = [
        (
            choice(
                [
                    "0001",
                    f" {rng.randrange(90):04}",
                    f"{rng.randrange(90):04}",
                    choice(missing),
                ]
            ),
            *(
                choice(column_values.get(name, TEXTS + missing))
                for name in list(TEXT_COLUMNS)[1:]
            ),
            *(choice(RATINGS) for _ in INTEGER_COLUMNS),
        )
        for _ in range(400)
    ]
    return _with_line_numbers(records)


def _generate_ad_lines(rng: random.Random) -> list[tuple]:
    choice = rng.choice
    dates = [
        None,
        date(2024, 12, 31),
        date(2025, 1, 1),
        date(2025, 6, 30),
        date(2025, 7, 1),
    ]

    def make_amount() -> float | None:
        return choice(
            [None, NAN, 0.0, *(rng.randrange(-2000, 90_000) / 100 for _ in range(5))]
        )

    records = [
        (
            choice(dates),
            choice(["Email", "email", "Social", "", None]),
            choice(["VIP", "New", None]),
            make_amount(),
            *(choice([None, 0, -1, rng.randrange(200)]) for _ in range(3)),
            make_amount(),
        )
        for _ in range(200)
    ]
    # As doubles, these spends would not sum exactly to zero and to the revenue, respectively.
    refunded = [
        (date(2025, 3, 3), "Off", "VIP", spend, 1, 1, 0, 0.0)
        for spend in (0.1, 0.2, -0.3)
    ]
    break_even = [
        (date(2025, 4, 4), "Even", "New", spend, 1, 0, 1, 0.15) for spend in (0.1, 0.2)
    ]
    return _with_duplicates(rng, records) + refunded + break_even


def _generate_landed_files(rng: random.Random) -> list[tuple]:
    def make_csv_rows(count: int) -> str:
        return "".join(
            f"2025-01-{day + 1:02},Email,VIP,{rng.randrange(999) / 10},10,5,1,9.5\n"
            for day in range(count)
        )

    contents = [
        f"{HEADER}\n{make_csv_rows(20)}",
        f"{BOM}\n\n{HEADER}\n\n{make_csv_rows(3)}\n".replace("\n", "\r\n"),
        '"revenue",note,date,channel,segment,spend,impressions,clicks,conversions\n'
        '1e2,"a,""b""\r\nc",2025-02-30," Email ",N/A,$41.20,12d,4.0,3.5\ninf,,2025-02-03 10:00',
        f"{HEADER}\n{make_csv_rows(19)}2025-02-01,Email\n",
        f"{HEADER}\n{make_csv_rows(9)}2025-02-01,Email,VIP,tbd,10,5,1,9.5\n",
        f"{HEADER}\n{make_csv_rows(8)}" + "2025-02-01,Email,VIP,1,1,1,1,1\n" * 2,
        f"{HEADER}\n{make_csv_rows(25)}2025-02-01,NA,,1,1,1,1\n2025-02-01,null,N/A,1,1,1,1,\n",
        f"{HEADER}\n{make_csv_rows(2)}1,2,3,4,5,6,7,8,\n",
        f'{HEADER}\n{make_csv_rows(2)}2025-02-01,"Email\n',
        f'{HEADER}\n2025-02-01,"Email"x,VIP\n',
        f"{HEADER},date\n{make_csv_rows(2)}",
        f"{HEADER.replace('spend', 'Spend').replace(',clicks', '')}\n",
        f'"date,channel\n{make_csv_rows(1)}',
        'only\n \n""\n7\n',
        f"{HEADER}\n",
        f"{BOM}\r\n",
        "",
    ]
    landed_at = datetime(2025, 7, 1)
    return [
        (file_id, "same.csv", landed_at, text)
        for file_id, text in enumerate(contents * 2)
    ]


def _generate_exports(rng: random.Random) -> dict[str, list[tuple]]:
    choice = rng.choice

    def make_id(prefix: str, cardinality: int) -> str | None:
        value = f"{prefix}{rng.randrange(cardinality)}"
        return choice([value] * 6 + [value.lower(), f"{value}{NBSP}", choice(BLANKS)])

    def make_amount() -> str | None:
        clean_amounts = [str(rng.randrange(1, 100)) for _ in range(14)]
        return choice(
            [
                *clean_amounts,
                *rng.sample(AMOUNTS, 4),
                choice(NOT_NUMBERS),
                choice(BLANKS),
            ]
        )

    customers = [
        (
            make_id("K", 300),
            choice(TEXTS),
            make_id("Mail", 300),
            choice(BLANKS + ["555"]),
            choice(TEXTS + BLANKS),
            "2024-01-01",
        )
        for _ in range(200)
    ]
    orders = [("R0", "K1", "5", "1", "0")] + [
        (
            make_id("R", 900),
            make_id("K", 400),
            make_amount(),
            make_amount(),
            make_amount(),
        )
        for _ in range(300)
    ]
    return {
        "customer_export": _with_line_numbers(_with_duplicates(rng, customers)),
        "order_export": _with_line_numbers(_with_duplicates(rng, orders)),
    }


def _generate_warehouse_tables(rng: random.Random) -> dict[str, list[tuple]]:
    long_text = "word " * 40
    times = [
        None,
        *(datetime(2025, 3, 9) + timedelta(minutes=20 * step) for step in range(40)),
    ]
    return {
        "orders": [(key, key / 4, datetime(2020, 1, 1)) for key in range(30)],
        "lineitem": [(1, rng.choice([NAN, None, 0.0, -0.0]), "A") for _ in range(30)],
        "events": [
            (
                key // 2,
                rng.choice([1.5, 20.0, -3.0, None, NAN, float("inf")]),
                "oops" if key == 3 else str(key),
                rng.choice([1, 1, 1, 2, 3, key, None]),
                rng.choice(times),
                rng.choice(
                    ["purchase", "Purchase", "view", "view", "click", "click", "", None]
                ),
            )
            for key in range(300)
        ],
        "documents": [(1, long_text + suffix) for suffix in "aab"]
        + [(key, "x") for key in range(2, 30)],
    }
