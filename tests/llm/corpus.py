"""Synthetic documents for tests."""

import random
import re

from tablesieve.sources.readers import create_local_dataframe

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "row",
    "kept",
    "size",
    "n_words",
    "group",
    "draw",
    "count",
    "range",
    "_salt",
    "_range",
    "a.b",
)


def prose(seed, n_words: int) -> str:
    """Generate seeded random text in which repeated word 5-grams are extremely unlikely."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopé", k=rng.randint(2, 10)))
        for _ in range(n_words)
    )


def replace_words(text: str, *positions: int) -> str:
    """Replace the words at the given 0-based positions with placeholders."""
    return " ".join(
        f"edit{i}" if i in positions else word for i, word in enumerate(text.split(" "))
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def table(spark, rows, schema: str = DOCUMENT_SCHEMA, partitions: int = 3):
    """Create a DataFrame, padding short rows with nulls and adding extra columns with conflicting names."""
    n_columns = len(schema.split(","))
    df = create_local_dataframe(
        spark, [(*row, *[None] * (n_columns - len(row))) for row in rows], schema
    )
    return df.selectExpr(
        "*", *[f"'extra' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES]
    ).repartition(partitions)


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\n\x0b\x0c\r "),
    (903, "x" * 100_000),
    (904, prose("long", 30_000), "en", "big"),
    (905, "same " * 3000, None, "big"),
    (906, "\x00   😀 İ ß　Σ"),
    (None, prose("no id", 60)),
    (None, prose("no id either", 60), "en", "small"),
    (907, prose("repeated row", 60), "en", "small"),
    (907, prose("repeated row", 60), "en", "small"),
    (908, prose("one id", 60), "en", "small"),
    (908, "two texts", "en", "small"),
]
