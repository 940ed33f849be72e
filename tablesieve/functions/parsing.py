"""Strict parsers for numbers, flags and compound measures in string columns.

Spark's casts accept ``NaN``, ``3d`` and hexadecimal floats, and reject numbers padded with a
non-breaking space. These parsers validate the format first and return null for invalid input.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablesieve.functions.arithmetic import finite_or_null
from tablesieve.functions.text import split_plain, strip

_INTEGER = r"[+-]?[0-9]+"
_NUMBER = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"

INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
FLOATING_TYPES = ("float", "double")


def _full_match_pattern(pattern: str) -> str:
    return rf"\A\p{{IsWhite_Space}}*{pattern}\p{{IsWhite_Space}}*\z"


def _unit_suffix_pattern(units: Sequence[str]) -> str:
    return f"(?<=[0-9]) (?:{'|'.join(map(re.escape, units))})"


def to_number(text: Column, dtype: str = "double", units: Sequence[str] = ()) -> Column:
    """Parse a string as the numeric type ``dtype``, returning null if it is invalid or out of range.

    Surrounding whitespace is ignored, as is a suffix from ``units`` that follows a digit and one space.
    Integer types accept only an optional sign and ASCII digits, so ``4.0`` is not a valid integer.
    """
    if dtype not in INTEGER_TYPES + FLOATING_TYPES:
        raise ValueError(f"cannot read text as {dtype!r}")
    number_re = _INTEGER if dtype in INTEGER_TYPES else _NUMBER
    pattern = _full_match_pattern(
        f"({number_re})(?:{_unit_suffix_pattern(units)})?"
        if units
        else f"({number_re})"
    )
    # Most values are unpadded and can be cast directly, which is much cheaper than regex extraction.
    number_text = F.substring_index(text, " ", 1) if units else text
    value = F.when(
        text.rlike(pattern),
        F.coalesce(
            number_text.try_cast(dtype),
            F.regexp_extract(text, pattern, 1).try_cast(dtype),
        ),
    )
    return value if dtype in INTEGER_TYPES else finite_or_null(value)


def cast_field(text: Column, dtype: str) -> Column:
    """Cast a CSV field to ``dtype``, returning null if it is empty or invalid. Strings are not stripped."""
    return F.when(text != "", text) if dtype == "string" else to_number(text, dtype)


def to_flag(text: Column) -> Column:
    """Parse ``true`` as 1, ``false`` as 0 and anything else as null, ignoring ASCII case and surrounding whitespace."""
    return F.when(text.rlike(_full_match_pattern("(?i:false)")), 0).when(
        text.rlike(_full_match_pattern("(?i:true)")), 1
    )


def strip_unit(text: Column, units: Sequence[str]) -> Column:
    """Remove a unit suffix that follows a digit and one space, so ``35.1 in`` becomes ``35.1``."""
    return (
        F.regexp_replace(text, _unit_suffix_pattern(units) + r"\z", "")
        if units
        else text
    )


def split_measure_parts(text: Column, sep: str) -> Column:
    """The pieces of a compound measure such as ``163 hp @ 6,150 RPM``, without commas and quotes."""
    return split_plain(F.regexp_replace(strip(text), '[",]', ""), sep)
