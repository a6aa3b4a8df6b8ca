"""Builders for small test datasets. All names, records and data errors are synthetic."""

import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from peerlake import defaults
from peerlake.schema import CATALOG_FILES, SCHEMAS, STORED_TABLES, Field, FieldKind

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
}


def _arrow_table(ddl: str, rows: list[tuple]) -> pa.Table:
    columns = [column.split() for column in ddl.split(", ")]
    schema = pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in columns])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def frame(spark: SparkSession, ddl: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from rows, using Arrow to avoid starting Python workers."""
    return spark.createDataFrame(_arrow_table(ddl, rows))


def write_file(path: Path, table: str, rows: list[tuple]) -> None:
    """Write rows as one Parquet file with a table's declared schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_arrow_table(SCHEMAS[table], rows), path)


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write all tables to ``folder`` as Parquet. Omitted tables are empty."""
    for name in SCHEMAS:
        write_file(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def write_delivery(
    folder: Path, files: dict[str, list[str]], line_end: str = "\n"
) -> str:
    """Write each list of lines to ``<name>.csv`` with a placeholder header."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        text = "".join(line + line_end for line in ["any;header", *lines])
        (folder / f"{name}.csv").write_bytes(text.encode())
    return str(folder)


def with_ids(rows) -> list[tuple]:
    """Prepend a sequential ID to each row, starting at 1."""
    return [(row_id, *row) for row_id, row in enumerate(rows, start=1)]


def to_seconds(hours: int, minutes: int = 0, seconds: int = 0) -> int:
    return hours * 3600 + minutes * 60 + seconds


def march(day: int) -> date:
    return date(2024, 3, day)


def small_school() -> dict[str, list[tuple]]:
    """Build a dataset of five peers and nine checks, small enough to verify each report by hand."""
    attempts = with_ids(
        [
            ("ann", "C1", march(1), "bob", 9, "Success", "Success", 100),
            ("ann", "C2", march(1), "bob", 10, "Success", None, 160),
            ("bob", "C1", march(1), "ann", 11, "Success", None, 79),
            ("bob", "C2", march(2), "cat", 9, "Success", "Failure", None),
            ("bob", "C2", march(3), "cat", 9, "Success", "Success", 200),
            ("cat", "C1", march(3), "dan", 10, "Failure", None, None),
            ("bob", "SQL1", march(3), "dan", 11, "Success", None, 400),
            ("ann", "C1", march(4), "bob", 9, "Success", None, 90),
            ("dan", "C1", date(2024, 7, 15), "ann", 9, None, None, None),
        ]
    )
    p2p, autograder, xp = [], [], []
    for (
        check_id,
        _,
        _,
        _,
        checker,
        hour,
        p2p_state,
        grader_state,
        xp_amount,
    ) in attempts:
        p2p.append((check_id, checker, "Start", to_seconds(hour)))
        if p2p_state:
            p2p.append((check_id, checker, p2p_state, to_seconds(hour, 30)))
        if grader_state:
            autograder += [
                (check_id, "Start", to_seconds(hour, 31)),
                (check_id, grader_state, to_seconds(hour, 32)),
            ]
        if xp_amount:
            xp.append((check_id, xp_amount))
    transfers = [("bob", "ann", 3), ("ann", "bob", 1), ("cat", "bob", 2)]
    transfers += [("dan", "cat", 1), ("dan", "bob", 1), ("ann", "dan", 1)]
    recommendations = [
        ("bob", "eve"),
        ("cat", "eve"),
        ("dan", "cat"),
        ("bob", "ann"),
        ("ann", "dan"),
    ]
    return {
        "peers": [
            ("ann", date(2000, 3, 1)),
            ("bob", date(1999, 3, 2)),
            ("cat", date(2000, 2, 29)),
            ("dan", date(2001, 7, 15)),
            ("eve", date(1998, 12, 31)),
        ],
        "tasks": [
            ("C1", None, 100),
            ("C2", "C1", 200),
            ("CPP1", "C2", 300),
            ("SQL1", "C2", 400),
        ],
        "checks": [attempt[:4] for attempt in attempts],
        "p2p": with_ids(p2p),
        "autograder": with_ids(autograder),
        "xp": with_ids(xp),
        "transferred_points": with_ids(transfers),
        "friends": with_ids([("ann", "bob"), ("cat", "ann"), ("ann", "dan")]),
        "recommendations": with_ids([*recommendations, ("eve", None)]),
        "time_tracking": with_ids(
            [
                ("ann", march(1), to_seconds(8), 1),
                ("ann", march(1), to_seconds(18), 2),
                ("bob", march(1), to_seconds(9), 1),
                ("bob", march(1), to_seconds(12), 2),
                ("bob", march(1), to_seconds(13), 1),
                ("bob", march(1), to_seconds(19), 2),
                ("cat", march(1), to_seconds(12), 1),
                ("ann", march(2), to_seconds(11, 59, 59), 1),
                ("ann", march(2), to_seconds(15), 2),
            ]
        ),
    }


EDGE_CASE_NAMES = [
    "hub",
    "Hub",
    "hub ",
    "",
    "None",
    "NULL",
    'a"b',
    "a;b",
    "a,b\\",
    "#c",
    "ｚ",
    "🦉",
    "a|b",
]
MAX_INT = 2**31 - 1

_NAMES = EDGE_CASE_NAMES + [f"p{number}" for number in range(25)]
_TASKS = [
    (defaults.FIRST_TASK, "None", 100),
    (defaults.SECOND_TASK, defaults.FIRST_TASK, 100),
    (defaults.THIRD_TASK, defaults.SECOND_TASK, 100),
    (defaults.HELP_TASK, "N9_retired", MAX_INT),
    ("None", None, 0),
    ("n1 loop", "n1 loop", 5),
    ("É1", "X2", 100),
    ("X2", "É1", -5),
]
_TITLES = [title for title, _, _ in _TASKS]
_DAYS = [
    boundary + timedelta(offset)
    for boundary in (
        date(2024, 2, 29),
        defaults.TRAINING_CUTOFF,
        date(2024, 11, 16),
        defaults.LEDGER_SETTLED_BEFORE,
        defaults.LEAVERS_AS_OF,
    )
    for offset in (-1, 0, 1)
]
_TIMES = [0, 1, 899, 900, 3600, 3601, 32399, 32400, 43199, 43200, 86399]

# Deliberately malformed values, and valid edge cases, for each field type.
_BROKEN_QUOTING = ['a"b', '"open', '"a"b"', '"a" ']
_EDGE_CASE_FIELDS = {
    FieldKind.TEXT: [
        *_BROKEN_QUOTING,
        " ",
        "None",
        '"None"',
        '""""',
        "start",
        "\\",
        "a\r",
    ],
    FieldKind.INT: [
        "0",
        "-1",
        "+2",
        "01",
        " 1",
        "1.0",
        "1e3",
        "٣",
        str(MAX_INT + 1),
        "3",
    ],
    FieldKind.BIGINT: [
        "007",
        "+7",
        "-0",
        "7 ",
        "0" * 30 + "9",
        str(2**63),
        str(-(2**63)),
        "-",
        "0x1",
    ],
    FieldKind.DATE: [
        "2023-02-29",
        "29.02.2024",
        "0000-01-01",
        "01.01.0001",
        "10.10.1582",
        "2024-1-1",
    ],
    FieldKind.TIME: [
        "24:00",
        "23:59:59.999",
        "9:00",
        "10:60",
        "10:00:60",
        "10:00.5",
        "10:00:00.",
    ],
}


class EdgeCaseSchool:
    """Dense random tables with ties, nulls, orphaned keys, extremes and one hot key per column."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, options):
        """Pick a random option, skewed so the first is chosen at least a third of the time."""
        return (
            options[0] if self.random.random() < 1 / 3 else self.random.choice(options)
        )

    def rows(self, count: int, *columns) -> list[tuple]:
        """Generate unordered rows with unique IDs, including negatives and IDs beyond 32 bits."""
        ids = self.random.sample(
            [*range(-20, count), *range(2**40, 2**40 + count)], count
        )
        return [(row_id, *map(self.pick, columns)) for row_id in ids]

    def tables(self) -> dict[str, list[tuple]]:
        names = [*_NAMES, "stranger"]
        titles = [*_TITLES[:4] * 3, *_TITLES, "N9_retired"]
        rotated_names = names[1:] + names[:1]
        days = [defaults.ATTENDANCE_DAY, *_DAYS]
        states = [
            "Success",
            "Start",
            "Start",
            "Start",
            "Start",
            "Success",
            "Failure",
            None,
        ]
        checks = self.rows(300, names, titles, days)
        max_check_id = max(checks)[0]
        check_ids = [check[0] for check in checks] + list(
            range(max_check_id + 1, max_check_id + 30)
        )
        transfers = self.rows(150, names, rotated_names, [2, 1, 4, 3, None, MAX_INT])
        recommendations = self.rows(80, names, [*rotated_names, None])
        return {
            "peers": [
                (name, self.pick(days)) for name in [*_NAMES, "two\nlines", 'cr\r\n"lf']
            ],
            "tasks": _TASKS,
            "checks": checks,
            "p2p": self.rows(900, check_ids, rotated_names, states, _TIMES),
            "autograder": self.rows(150, check_ids, states, _TIMES),
            "xp": self.rows(700, check_ids, [80, 79, 100, 101, 0, -3, MAX_INT]),
            "transferred_points": [row for row in transfers if row[1] != row[2]],
            "friends": self.rows(70, names, rotated_names),
            "recommendations": [row for row in recommendations if row[1] != row[2]],
            "time_tracking": self.rows(1200, names, days, _TIMES, [1, 2, 2, 2]),
            "review_calls": self.calls(days),
            "csv_lines": self.csv_lines(check_ids),
        }

    def calls(self, days: list[date]) -> list[tuple]:
        calls = self.rows(
            600,
            ["p2p", "p2p", "autograder", "autograder", "P2P"],
            [*_NAMES[:6], None, "stranger"],
            [*_NAMES[1:6], "hub", None],
            [*_TITLES[:4], None, "N9_retired"],
            ["Start", "Success", "Success", "Success", "Failure", "start", None],
            days,
            [*_TIMES, -1, 86400, None],
        )
        return calls + calls[:50] + calls[:1] * 200

    def field_text(self, field: Field, check_ids: list[int], error_rate: float) -> str:
        if self.random.random() < error_rate:
            return self.random.choice(["", '""', *_EDGE_CASE_FIELDS[field.kind]])
        unknown_keys = ["new1", "new2", "new3"] if error_rate else []
        new_key = str(self.random.randrange(10**6, 10**9))
        choices = {
            "id": [new_key, *(map(str, range(5000, 5008)) if error_rate else [])],
            "nickname": [new_key, *unknown_keys],
            "title": [new_key, *unknown_keys],
            "peers": _NAMES[:4] + unknown_keys,
            "tasks": _TITLES + unknown_keys,
            "checks": [
                *map(str, check_ids[:5]),
                *(map(str, range(5000, 5008)) if error_rate else []),
            ],
            "checked_peer": _NAMES[3 if error_rate else 4 :],
            "recommended_peer": _NAMES[3 if error_rate else 4 :],
            "specific_name": ["f1", "f2", "f3", "f4", new_key],
            "routine_schema": ["public"] * 4 + ["Public"],
            "routine_type": ["FUNCTION"] * 3 + ["PROCEDURE"],
            "returns_set": ["f"] * 4 + ["t"],
            "definition": ['DROP TRIGGER "t";' * 1500, "drop trigger", "DROP  TRIGGER"],
            "parameter_mode": ["IN", "OUT", "INOUT"],
            "ordinal": ["1", "2", "10", "3"],
            FieldKind.TEXT: ["Start", "Success"],
            FieldKind.INT: ["1", "2"],
            FieldKind.DATE: ["2025-01-02", "03.04.2025"],
            FieldKind.TIME: ["00:00", "17:50:01"],
        }
        text = self.pick(choices.get(field.name) or choices[field.parent or field.kind])
        skip_quoting = text and not set(text) & set('";') and self.random.random() < 0.8
        return text if skip_quoting else '"' + text.replace('"', '""') + '"'

    def csv_lines(self, check_ids: list[int]) -> list[tuple]:
        """Generate shuffled CSV lines for one clean, one incomplete and two dirty deliveries."""
        lines = [(9, "notes.txt", 1, "no table file at all")]
        for delivery_id, error_rate in {1: 0, 2: 0, 3: 0.05, 2**35: 0.2}.items():
            for spec in (*STORED_TABLES.values(), *CATALOG_FILES.values()):
                if (delivery_id, spec.name) == (2, "xp"):
                    continue
                file_lines = ["header"]
                for _ in range(0 if (delivery_id, spec.name) == (1, "friends") else 25):
                    fields = (
                        self.field_text(field, check_ids, error_rate)
                        for field in spec.fields
                    )
                    text = ";".join(fields)
                    bad_lines = [
                        "",
                        text + ";",
                        text[:-3],
                        text.replace(";", ","),
                        file_lines[-1],
                    ]
                    is_corrupt = self.random.random() < error_rate
                    file_lines.append(
                        self.random.choice(bad_lines) if is_corrupt else text
                    )
                lines += [
                    (delivery_id, spec.file_name, *line)
                    for line in enumerate(file_lines, start=1)
                ]
        self.random.shuffle(lines)
        return with_ids(lines)
