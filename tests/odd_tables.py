"""Small tables of edge-case rows. All values, including the corrupted text, are synthetic test data."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from feedgate.sources.tables import SCHEMAS
from tests.support import create_arrow_table

TEXTS = [
    None,
    "",
    " ",
    "  ",
    "\t",
    "Ann",
    "ann",
    " Ann ",
    "ÄNN",
    "NULL",
    "\\N",
    "a|b",
    'q"q',
    '"',
    '""',
    "a,b",
    "\\",
    "ends\\",
    "two\nlines",
    "cr\rlf\r\n",
    "\n",
    "#hash",
    "\xa0",
    "🌱",
    "\ufeffmark",
    "long " * 2000,
]
NUMBERS = [
    None,
    "",
    " ",
    "42",
    "-3.5",
    "007",
    "+1",
    ".5",
    "5.",
    "1e3",
    " 7 ",
    "12\n",
    "NaN",
    "nan",
    "Infinity",
    "-inf",
    "1e999",
    "abc",
    "1,000",
    "1.2.3",
    "-",
    "４２",
    "0",
    "-0",
    "120",
    "121",
    "2147483647",
    "2147483648",
    "-2147483648",
    "1e7",
]
DAYS = [
    None,
    "",
    "2023-02-28",
    "2023-02-29",
    "2024-02-29",
    "0000-01-01",
    "0001-01-01",
    "2023-2-3",
    " 2023-02-28",
    "soon",
]
FIELDS = [
    "",
    '""',
    "Ann",
    '"a,b"',
    '"q\\"q"',
    '"back\\\\"',
    '"x"y',
    'x"y',
    " 7 ",
    "007",
    "+7",
    "-0",
    "12",
    "1e3",
    "a|b",
    "\\N",
    "true",
    "2023-02-28",
    "2023-02-28 23:59:59",
    "9" * 20,
    "\tpad\t",
    "é🌱",
    '"open',
    "\\",
    '" "',
    "a\rb",
]
HEADERS = [
    "Name,Age,Address",
    "Name,Age,Address",
    "Name,Age,Address",
    '"Name","Age","Address"',
    "\ufeffName,Age,Address",
    "Age,Name,Address",
    "name,AGE, Address",
    "Name,Age",
    "Name,Age,Address,",
    "Name,Age,Name",
    "Name;Age;Address",
    "Name,Age,Address,Note",
    "007,x,y",
    "\ufeff",
    "Name",
]
FILE_NAMES = [
    "a.csv",
    "a.csv.gz",
    "a.csv.csv",
    "DATA.CSV",
    "README",
    ".x",
    "x.",
    "",
    "..",
    "é (1)+.csv",
    "_u",
    "k=v%20[1].csv",
]
FOLDERS = ["s3://in/north/", "s3://in/south/", "s3://in/v1.2/", "s3://in/unruled/", ""]
REQUESTED_RULES = [
    '{"Name": ["not_null", "column_count", "not_null"], "Age": ["is_numeric", "min_row_count"]}',
    '{"Age": ["not_null"], "Age": ["is_numeric"], "Nope": ["not_null", "column_count"]}',
    ' {"Name" : [ "NOT_NULL", "mandatory_values" ], "": ["min_row_count"], "\\u0041ge": ["not_null"]} ',
    '{"Name": []}',
    "{}",
    "",
    None,
    "[]",
    "null",
    '{"Name": "not_null"}',
    '{"Name": [1]}',
    '{"Name": [null]}',
    '{"Name": null}',
    "{'Name': ['not_null']}",
    '{"Name": ["not_null"],}',
    '{"Name": ["not_null"]',
    '{"Name": ["not_null"]} x',
]
START = datetime(2023, 3, 1)


def generate_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    files, lines = _generate_landing_tables(rng)
    return {
        "contacts": _generate_contacts(rng),
        "accounts": _generate_accounts(rng),
        "csv_files": files,
        "csv_lines": lines,
        "file_reviews": [
            (file_id, rng.choice([True, False, None]))
            for file_id in range(5, len(files) + 5)
        ],
        "dataset_configs": _build_rule_entries(),
        "validation_requests": _generate_requests(rng, [path for _, path, _ in files]),
        "object_events": _generate_events(rng),
    }


def write(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table in ``SCHEMAS`` as Parquet. Tables missing from ``tables`` are written with no rows."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def _generate_contacts(rng: random.Random) -> list[tuple]:
    rows = []
    for batch_id in range(120):
        dataset = rng.choice(["north", "north", "North", "é x+y", "_hidden"])
        landed_at = START + timedelta(
            days=rng.randrange(0, 190, 3), hours=rng.choice([0, 5, 23])
        )
        is_dirty = rng.random() < 0.6
        for _ in range(rng.choice([1, 2, 3, 20])):
            updated_at = rng.choice(
                [
                    None,
                    *(landed_at - timedelta(hours=hours) for hours in (-30, 1, 48, 49)),
                ]
            )
            rows.append(
                (
                    len(rows) * 3 - 40,
                    dataset,
                    batch_id % 100,
                    landed_at + timedelta(microseconds=rng.choice([0, 0, 1])),
                    updated_at,
                    rng.choice(
                        [
                            None,
                            "",
                            " 001",
                            "1",
                            "000",
                            "000",
                            *(f"{i:03d}" for i in range(20)),
                        ]
                    ),
                    rng.choice(TEXTS) if is_dirty else "Ann",
                    rng.choice(NUMBERS) if is_dirty else str(rng.randrange(20, 60)),
                    rng.choice(TEXTS),
                    rng.choice(NUMBERS),
                    rng.choice(DAYS),
                )
            )
    duplicate_rows = [(10_000 + index, *row[1:]) for index, row in enumerate(rows[:40])]
    redelivered_rows = [
        (20_000 - index, row[1], 500 + row[2], *row[3:])
        for index, row in enumerate(rows[:120])
    ]
    return rows + duplicate_rows + redelivered_rows


def _generate_accounts(rng: random.Random) -> list[tuple]:
    ids = [-(2**63), -5, *range(1, 90), 4_000_000_000, 2**63 - 1]
    dates = [
        None,
        date(1969, 12, 27),
        date(1999, 7, 31),
        date(2023, 8, 24),
        date(2023, 9, 2),
        date(2024, 1, 2),
        date(2024, 2, 29),
    ]
    timestamps = [
        None,
        datetime(2023, 6, 30, 23, 59, 59, 999999),
        datetime(2023, 7, 1),
        datetime(2023, 8, 31, 12),
        datetime(2023, 9, 1),
    ]
    return [
        (
            account_id,
            {0: "", 1: " x "}.get(index, f"{index:03d}"),
            rng.choice(TEXTS),
            rng.choice([None, 0, -1, 999]),
            rng.choice(TEXTS),
            rng.choice([None, "", "west", "WEST"]),
            rng.choice(
                [None, Decimal("0.00"), Decimal("-0.01"), Decimal("999999999999.99")]
            ),
            rng.choice([None, 0.1 + 0.2, 1e7, 1e-300]),
            rng.choice([None, True, True, False]),
            rng.choice(dates),
            rng.choice(timestamps),
            rng.choice(TEXTS),
        )
        for index, account_id in enumerate(ids)
    ]


def _generate_landing_tables(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    paths = [folder + name for folder in FOLDERS for name in FILE_NAMES]
    files, lines, contents = [], [], [[]]
    for file_id, path in enumerate(paths):
        delay = timedelta(
            days=rng.choice([0, 1, 150]), seconds=rng.choice([0, 0.5, 61])
        )
        files.append((file_id, path, START + delay))
        content = (
            _generate_csv_lines(rng)
            if rng.random() < 0.7
            else rng.choice(contents[-3:])
        )
        contents.append(content)
        if rng.random() < 0.15:
            content = content[:1] + content[:0:-1]
        padded_lines = [
            line
            for text in content
            for line in [rng.choice(["", "  "])] * (rng.random() < 0.15) + [text]
        ]
        lines += [(file_id, line_no, text) for line_no, text in enumerate(padded_lines)]
    lines += [(999, 0, "Name,Age"), (999, 1, "unlisted,1")]
    rng.shuffle(lines)
    return files, lines


def _generate_csv_lines(rng: random.Random) -> list[str]:
    if rng.random() < 0.1:
        return rng.choice([[], [" "]])
    header = rng.choice(HEADERS)
    value_pools = [rng.sample(FIELDS, rng.choice([1, 2, 8])) for _ in range(5)]
    records = [
        ",".join(
            rng.choice(pool) for pool in value_pools[: rng.choice([1, 3, 3, 3, 3, 5])]
        )
        for _ in range(rng.choice([0, 1, 2, 5, 6, 14]))
    ]
    return [header, *records, *[header] * (rng.random() < 0.2)]


def _build_rule_entries() -> list[tuple]:
    north, south, dotted = FOLDERS[:3]
    return [
        (
            1,
            "north",
            north,
            2,
            ["Name", "Age", "Address"],
            ["Name", None, "Name"],
            ["Age"],
        ),
        (2, "north", south, 1, None, None, None),
        (
            3,
            "North",
            north,
            10_000,
            ["Zip", None, "Name", "Town", "Zip"],
            ["Address"],
            ["Height"],
        ),
        (4, "south", south, -1, [], ["Name", "Age"], ["Age", "Name"]),
        (5, "dotted", dotted, None, [None], [], None),
        (6, "loose", dotted, 6, None, ["name"], ["Age"]),
        (7, "pathless", None, 1, ["Name"], None, None),
        (8, "blank", "", 1, ["Name"], None, None),
        (9, "retired", "s3://in/retired/", 1, ["Name"], ["Name"], None),
        (10, None, north, 1, ["Name"], None, None),
        (11, "unruled", south, None, None, None, None),
    ]


def _generate_requests(rng: random.Random, paths: list[str]) -> list[tuple]:
    rows = [
        (
            request_id,
            START,
            rng.choice([*paths, None, "s3://in/unlisted.csv"]),
            rng.choice(REQUESTED_RULES[:3] * 8 + REQUESTED_RULES),
            rng.choice(["s3://out/a"] * 12 + ["", None]),
            rng.choice(["3", " +3 ", "4", "9" * 30] * 4 + ["three", "3.0", "", None]),
        )
        for request_id in range(250)
    ]
    return rows + rows[:10]


def _generate_events(rng: random.Random) -> list[tuple]:
    export_paths = [
        f"s3://outbound.invalid/feeds/{folder}/{name}"
        for folder in ("a", "a/b", "c", "d", "e", "f")
        for name in (
            "part-0.csv",
            "part-1.csv",
            "_SUCCESS",
            "feed.csv",
            "feed.csv",
            "Feed.csv",
        )
    ]
    date_stamps = (
        "20230831",
        "20230801",
        "20230731",
        "20230230",
        "00000101",
        "2023083",
        "00010101",
    )
    archive_paths = [
        f"s3://archive/v1.{series}_{stamp}{ext}"
        for series in ("x/a", "x/")
        for stamp in date_stamps
        for ext in ("", ".csv")
    ]
    rows = []
    for event_id in rng.sample(range(-50, 5000), 700):
        paths = rng.choice([export_paths, export_paths, archive_paths, ["", "loop"]])
        operation = rng.choice(["put", "copy", "copy", "copy", "delete", "touch"])
        event_time = START + timedelta(
            seconds=rng.randrange(0, 6000, 300), microseconds=rng.choice([0, 0, 1])
        )
        source_path = rng.choice([*paths, None]) if operation == "copy" else None
        path = rng.choice(paths)
        size = rng.choice([None, 0, 9])
        rows.append(
            (
                event_id,
                event_time,
                event_time + timedelta(days=1),
                operation,
                path,
                source_path,
                size,
            )
        )
    copy_chain = [
        (
            6000 + hop,
            START,
            START,
            "copy" if hop else "put",
            f"relay/{hop}",
            f"relay/{hop - 1}" if hop else None,
            1,
        )
        for hop in range(70)
    ]
    return rows + copy_chain + rows[:30]
