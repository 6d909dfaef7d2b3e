"""Generate a small synthetic source directory covering a wide range of edge cases.

Values are sampled from short lists, so ties, duplicates and boundary values are common. Keys are
skewed: the first id of each entity type receives a third of all references.
"""

from __future__ import annotations

import csv
import io
import random
from datetime import timedelta
from pathlib import Path

from caretally.schema import SOURCES, Source
from tests.support import FIRST_CHANGE_TIME, DEFAULT_VALUES, write_sources

ROW_COUNTS = {"C": 40, "W": 12, "F": 12, "A": 120, "V": 900, "K": 900, "X": 300}

DAYS = [
    "2023-12-31",
    "2024-01-01",
    "2024-01-31",
    "2024-02-29",
    "2024-03-01",
    "2024-04-01",
    "2024-09-30",
    "2024-11-16",
    "2024-12-16",
    "2024-12-30",
    "2025-01-05",
    "2025-01-15",
    "2025-02-03",
]

# (common values, rare values), looked up by column name with a fallback to data type.
CHOICES = {
    "visit_status": (
        ["Completed", "Completed", "Cancelled", "Missed"],
        ["completed", ""],
    ),
    "claim_status": (
        ["Approved", "Approved", "Rejected", "Pending Review"],
        ["Rejected ", ""],
    ),
    "exception_status": (["Open", "In Progress", "Resolved"], ["resolved", ""]),
    "priority": (["High", "Medium", "Low"], ["Urgent, very much so", "high"]),
    "funding_type": (
        ["Provincial", "Federal", "Municipal", "Private Insurance"],
        ["Unknown", ""],
    ),
    "funder_name": (
        ["Norvane Care Fund", "Brightvarn Mutual", "Élandre", "Zeta"],
        ["", "洛"],
    ),
    "city": (
        ["Torvalwick", "Brennawick", "Ostrel Landing", "Évran", "a"],
        ["", "😀", "\uffee"],
    ),
    "service_type": (
        ["Wound Dressing", "Foot Care"],
        ["wound dressing", "", "a/b=c", "E\u0301"],
    ),
    "string": (
        ["one", "two", "three", "four"],
        ["", " ", "NA", 'a,"b"\\', "x\r\ny\n", "é" * 300],
    ),
    "date": (DAYS, ["1900-02-28", "2099-12-31"]),
    "boolean": ([True, False, False], [True]),
    "int": ([-1, 0, 1, 2, 5, 6, 15, 16], [100, 101, -400, 2_000_000]),
    "decimal(5,1)": (
        ["0.0", "1.5", "1.8", "2.0", "8.0", "16.0"],
        ["-1.0", "0.1", "9999.9"],
    ),
    "decimal(6,2)": (["45.05", "50.00"], ["-40.00", "0.00", "9999.99"]),
    "decimal(10,1)": (["10.0", "20.0"], ["-10.0", "0.0", "999999999.9"]),
    "decimal(10,2)": (
        ["90.00", "100.00", "200.00", "500.01"],
        ["-1.00", "0.00", "99999999.99"],
    ),
    "decimal(12,2)": (["100", "1000", "16000"], ["-5", "0", "0.01", "9999999999.99"]),
}

# Malformed values injected into the raw CSV files.
BAD_FIELDS = "2024-02-30|31/07/2024|2024-1-5|2,5|$88.00|1e3|3.0|2.45| 1|Y".split("|")


def write_edge_case_sources(directory: Path, seed: int) -> str:
    rng = random.Random(seed)
    tables, files = {}, {}
    for source in SOURCES:
        row_count = ROW_COUNTS[DEFAULT_VALUES[source.key][0]]
        row_numbers = rng.sample(range(1, 3 * row_count), row_count)
        rows = [_generate_row(rng, source) for _ in range(row_count)]
        rows[-3:] = rows[:3]
        tables[source.name] = [
            {**row, "row_no": n} for row, n in zip(rows, row_numbers)
        ]
        if source.feed:
            tables[source.feed] = _generate_feed(rng, source, row_count // 3)
        for office in range(0 if source.name == "funders" else 6):
            files[f"office_{office}/{source.name}.csv"] = _generate_file_lines(
                rng, source, office
            )
    return write_sources(directory, files, **tables)


def _generate_row(rng: random.Random, source: Source) -> dict:
    return {name: _generate_value(rng, name, source) for name in source.columns}


def _generate_value(rng: random.Random, column: str, source: Source):
    draw = rng.random()
    if draw < 0.04:
        return None
    if column.endswith("_id"):
        prefix = DEFAULT_VALUES[column][0]
        if draw < 0.06:
            return rng.choice(["", f"{prefix.lower()}1", f"{prefix}1 "])
        is_hot_key = draw < (0.15 if column == source.key else 0.4)
        return f"{prefix}{1 if is_hot_key else rng.randint(1, ROW_COUNTS[prefix] // 2)}"
    common_values, rare_values = CHOICES.get(column) or CHOICES[source.columns[column]]
    return rng.choice(rare_values if draw < 0.14 else common_values)


def _generate_feed(rng: random.Random, source: Source, change_count: int) -> list[dict]:
    changes = [
        {
            **_generate_row(rng, source),
            "change_no": change_no,
            "changed_at": FIRST_CHANGE_TIME
            + timedelta(
                days=rng.choice([0, 1, 20, 30, 31]), microseconds=rng.randint(-1, 1)
            ),
        }
        for change_no in range(change_count)
    ]
    changes += rng.sample(changes, change_count // 5)
    rng.shuffle(changes)
    return changes


def _generate_file_lines(
    rng: random.Random, source: Source, office: int
) -> list[str | None]:
    """Generate the CSV lines for one office.

    Office 1 has reordered and extra columns, 2 and 3 have missing columns, 4 has a null header,
    and 5 has no data rows.
    """
    header = list(source.columns)
    if office == 1:
        header = rng.sample(header, len(header)) + ["office note", "", source.key]
    elif office == 2:
        header = source.required_columns
    elif office == 3:
        header = [source.key.upper(), *header[1:-1]]

    lines = [None if office == 4 else _format_csv_line(header, quote_all=office == 1)]
    for _ in range(0 if office == 5 else 40):
        row = _generate_row(rng, source)
        fields = [row.get(name) for name in header]
        fields = [rng.choice(BAD_FIELDS) if rng.random() < 0.08 else f for f in fields]
        fields = rng.choices([fields, fields[:-1], fields + [None], []], [20, 1, 1, 1])[
            0
        ]
        lines.append(_format_csv_line(fields, quote_all=rng.random() < 0.2))
    return lines


def _format_csv_line(fields: list, quote_all: bool) -> str:
    buffer = io.StringIO()
    quoting = csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
    csv.writer(buffer, lineterminator="", quoting=quoting).writerow(fields)
    return buffer.getvalue().replace("\r", " ").replace("\n", " ")
