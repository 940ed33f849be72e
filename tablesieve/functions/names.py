"""Helpers for using column names and literals in SQL expressions.

Every ``Column`` method makes a JVM call. Expressions repeated across 80 columns or 400 levels are
therefore built as SQL strings, which need only one call. These helpers handle the quoting.
"""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier so that dots are not parsed as field access."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Return a SQL string literal. Text with special characters is hex-encoded so parser settings cannot alter it."""
    return (
        f"'{text}'"
        if re.fullmatch(r"[\w .,:/-]*", text)
        else f"string(X'{text.encode().hex()}')"
    )


def is_in_sql(name: str, values: Iterable[str]) -> str:
    """Build a SQL predicate that checks whether the column, cast to string, is in ``values``."""
    values_sql = ", ".join(map(literal, values))
    return f"string({quoted(name)}) IN ({values_sql})" if values_sql else "false"


def column(name: str) -> Column:
    """Return the top-level column with exactly this name."""
    return F.expr(quoted(name))


def string_array_literal(values: Iterable[str | None]) -> Column:
    """Build an ``array<string>`` literal from ``values``."""
    values_sql = ", ".join(
        "NULL" if value is None else literal(value) for value in values
    )
    return F.expr(f"cast(array({values_sql}) AS array<string>)")


def name_at(names: Iterable[str], index_col: str) -> Column:
    """Look up a name by the 0-based index in ``index_col``, so shuffles can carry indices instead of names."""
    # Keep the result non-nullable, or a downstream join would push its null check down to every scanned value.
    return F.coalesce(F.get(string_array_literal(names), index_col), F.lit(""))


def position_in(names: Iterable[str], name: str) -> Column:
    """Return the 1-based position in ``names`` of the value in column ``name``."""
    return F.array_position(string_array_literal(names), column(name)).cast("int")


def make_names_unique(names: Iterable[str]) -> list[str]:
    """Append underscores until each name is non-empty and unique, ignoring case as Spark does."""
    unique_names: dict[str, str] = {}
    for name in names:
        while not name or name.lower() in unique_names:
            name += "_"
        unique_names[name.lower()] = name
    return list(unique_names.values())
