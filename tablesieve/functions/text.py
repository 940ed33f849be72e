"""Column expressions for stripping and splitting raw text and counting lines."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablesieve.functions.names import is_in_sql, quoted

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    " \t\n\v\f\r\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Strings that represent a missing value in crawled data.
PLACEHOLDERS = ("", " ", "-", "--")


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's ``trim`` only removes ASCII spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def is_blank(text: Column) -> Column:
    """Check whether the text is null, empty or only whitespace."""
    return text.isNull() | ~text.rlike(r"\P{IsWhite_Space}")


def is_missing_sql(name: str, placeholders: Sequence[str] = PLACEHOLDERS) -> str:
    """Build a SQL predicate that checks whether the column is null or exactly matches a placeholder."""
    return f"({quoted(name)} IS NULL OR {is_in_sql(name, placeholders)})"


def split_plain(line: Column, sep: str = ",") -> Column:
    """Split a line on every ``sep``, keeping empty fields and treating quotes as ordinary characters."""
    return F.split(line, re.escape(sep))


def split_quoted(line: Column, sep: str = ",") -> Column:
    """Split a quoted CSV line into a variable-length array of fields.

    A field that starts with a double quote ends at its closing quote, or at the end of a truncated
    line. Quotes inside it are escaped by doubling. Unlike ``from_csv``, this distinguishes empty
    fields from missing ones, which is needed to validate the field count.
    """
    if len(sep) != 1 or sep == '"':
        raise ValueError(
            f"the separator must be one character other than a quote, not {sep!r}"
        )
    escaped_sep = re.escape(sep)
    # The possessive quantifier keeps Java's regex engine from recursing on fields with thousands of quotes.
    field_pattern = rf'{escaped_sep}"?+((?<=")[^"]*(?:""[^"]*)*+|[^{escaped_sep}]*)'
    fields = F.regexp_extract_all(F.concat(F.lit(sep), line), F.lit(field_pattern), 1)
    return (
        F.when(~line.contains('"'), split_plain(line, sep))
        .when(~line.contains('""'), fields)
        .otherwise(
            F.transform(fields, lambda field: F.replace(field, F.lit('""'), F.lit('"')))
        )
    )


def concat_columns(
    names: Sequence[str], sep: str, null_replacement: str = ""
) -> Column:
    """Concatenate columns without escaping. Unlike ``concat_ws``, this replaces nulls instead of skipping them."""
    columns_sql = ", ".join(f"string({quoted(name)})" for name in names)
    return F.array_join(
        F.expr(f"array({columns_sql})").cast("array<string>"), sep, null_replacement
    )


def line_count(text: Column) -> Column:
    """Count lines terminated by LF, CR or CRLF, including an unterminated final line."""
    terminator_count = F.when(
        text.contains("\r"), F.regexp_count(text, F.lit("\r\n?|\n"))
    ).otherwise(F.size(F.split(text, "\n")) - 1)
    is_unterminated = ~(text.endswith("\n") | text.endswith("\r"))
    return F.when(text != "", terminator_count + is_unterminated.cast("int")).otherwise(
        0
    )
