"""Builds empty and edge-case copies of the tables. All corruption here is synthetic, for testing only."""

import csv
import io
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

QUOTED_LINE_TABLES = ("device_lines", "listing_lines")
PLAIN_LINE_TABLES = (
    "passenger_lines",
    "passenger_keys",
    "stock_lines",
    "word_count_lines",
)
TYPED_TABLES = ("devices", "device_reports", "listings", "documents")
TABLES = QUOTED_LINE_TABLES + PLAIN_LINE_TABLES + TYPED_TABLES

_BLANKS = [
    "",
    " ",
    "  ",
    "-",
    "--",
    "---",
    "\t",
    "\u3000",
    "\xa0-\xa0",
    "\x85",
    "\x1f",
    "\u200b",
]
_INTEGERS = [
    "0",
    "1",
    "-0",
    "+7",
    "007",
    " 1\xa0",
    "\x011",
    "2147483648",
    "-2147483649",
    "\u0663",
    "1_000",
]
_LARGE = ["9223372036854775808", "1e39", "1e400", "1e-400"]
_NUMBERS = [
    "4.0",
    "5.",
    ".5",
    ".",
    "1e3",
    "1E+2",
    "1e",
    "NaN",
    "Infinity",
    "0x1F",
    "3d",
    "1,200",
]
_QUANTITIES = [
    "36.4 in",
    "5. in",
    "1e2 gal",
    "36  in",
    "36 in in",
    "7 RPM\n",
    "7\xa0in",
    "TRUE",
    "fal\u017fe",
]
_MEASURES = [
    "1 hp @ 2",
    '"1,0" hp @ x',
    " hp @ ",
    ", hp @ ,",
    "1 hp @ 2 hp @ 3",
    "3 in lb-ft @  4 RPM",
]
_TEXTS = [
    '"',
    '""',
    'a "b", c',
    "a\\",
    "\\N",
    "%N",
    "%09",
    "a\tb",
    "a\nb",
    "a\r\nb",
    "a\rb",
    "#a",
    "a|b",
    "a.b`c",
]
_WORDS = [
    "null",
    "zzz_others",
    "OFF",
    "Off",
    "male",
    "\xe9",
    "e\u0301",
    "\uffff",
    "\U0001f697",
    "['a', '', 'b",
]
EDGE_CASE_TEXTS = (
    _BLANKS + _INTEGERS + _LARGE + _NUMBERS + _QUANTITIES + _MEASURES + _TEXTS + _WORDS
)

_EDGE_CASE_VALUES = {
    pa.string(): [None, *EDGE_CASE_TEXTS],
    pa.int64(): [None, -1, 0, 2, 2**40],
    pa.float32(): [None, 0.0, -0.0, float("nan"), float("inf"), float("-inf")],
}
_NON_NULLABLE_COLUMNS = {"received_at", "crawl_date", "doc_id"}


def write_empty_tables(source_dir: str, target_dir: Path) -> str:
    for name in TABLES:
        pq.write_table(
            pq.read_table(f"{source_dir}/{name}.parquet").slice(0, 0),
            target_dir / f"{name}.parquet",
        )
    return str(target_dir)


def write_edge_case_tables(source_dir: str, target_dir: Path) -> str:
    """Corrupt random cells, make a third of the rows duplicates of one row, and shuffle them across three files."""
    rng = random.Random(5)
    for name in TABLES:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        source_rows = table.to_pylist()
        rows = [
            _corrupt_row(name, dict(row), table.schema, rng) for row in source_rows * 2
        ]
        rows += [dict(source_rows[2]) for _ in source_rows]
        rng.shuffle(rows)
        for index, row in enumerate(rows):
            if "line_id" in row:
                row["line_id"] = 2**62 + 3 * index
            elif name == "documents":
                row["doc_id"] = index
        if name == "devices":
            _make_keys_unique(rows, "machine_identifier")
        rng.shuffle(rows)
        table_dir = target_dir / f"{name}.parquet"
        table_dir.mkdir()
        for part in range(3):
            pq.write_table(
                pa.Table.from_pylist(rows[part::3], table.schema),
                table_dir / f"part-{part}.parquet",
            )
    return str(target_dir)


def _corrupt_row(name: str, row: dict, schema: pa.Schema, rng: random.Random) -> dict:
    if name not in TYPED_TABLES:
        return row | {"line": _corrupt_line(name, row["line"], rng)}
    for field in schema:
        is_protected = field.name in _NON_NULLABLE_COLUMNS or (name, field.name) == (
            "devices",
            "machine_identifier",
        )
        if not is_protected and rng.random() < (
            0.3 if name in ("listings", "documents") else 0.03
        ):
            row[field.name] = rng.choice(_EDGE_CASE_VALUES.get(field.type, [None]))
    return row


def _corrupt_line(name: str, line: str, rng: random.Random) -> str:
    sep = " " if name == "word_count_lines" else ","
    is_quoted = name in QUOTED_LINE_TABLES
    fields = next(csv.reader([line]), []) if is_quoted else line.split(sep)
    fields = [
        (
            rng.choice(EDGE_CASE_TEXTS)
            if rng.random() < (0.04 if is_quoted else 0.15)
            else cell
        )
        for cell in fields
    ]
    line = _format_csv_line(fields, rng) if is_quoted else sep.join(fields)
    truncated_after_quote = line[: line.rfind(',"') + 2]
    malformed = [
        line[: rng.randrange(len(line) + 1)],
        truncated_after_quote,
        line + sep,
        f"\u2003{line}\t",
        "\xa0",
    ]
    return rng.choice(malformed) if rng.random() < 0.2 else line


def _format_csv_line(fields: list[str], rng: random.Random) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])).writerow(
        fields
    )
    return buffer.getvalue().removesuffix("\r\n")


def _make_keys_unique(rows: list[dict], key: str) -> None:
    seen = set()
    for index, row in enumerate(rows):
        if row[key] in seen:
            row[key] += f"-{index}"
        seen.add(row[key])
