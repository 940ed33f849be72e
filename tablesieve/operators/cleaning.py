"""Parse string columns into numeric columns. All steps are row-wise and support batch and streaming input."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesieve.functions.names import column, is_in_sql, quoted, make_names_unique
from tablesieve.functions.parsing import (
    split_measure_parts,
    to_flag,
    to_number,
    strip_unit,
)
from tablesieve.functions.text import PLACEHOLDERS, strip
from tablesieve.functions.wide import ColumnTransform, replace_columns


class MeasureSpec(NamedTuple):
    """The separator and output columns for splitting a string that holds two numbers."""

    sep: str
    into: Sequence[str]


@dataclass(frozen=True)
class CleaningSpec:
    """Parsing and encoding rules for string columns. Unlisted columns are dropped."""

    quantities: Sequence[str] = ()
    units: Sequence[str] = ()
    flags: Sequence[str] = ()
    measures: Mapping[str, MeasureSpec] = field(default_factory=dict)
    dummies: Mapping[str, Sequence[str]] = field(default_factory=dict)


def trim_cells(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Trim leading and trailing Unicode whitespace in ``cols`` (all string columns by default)."""
    return _transform_columns(df, cols, strip)


def nullify_missing(
    df: DataFrame,
    cols: Sequence[str] | None = None,
    placeholders: Sequence[str] = PLACEHOLDERS,
) -> DataFrame:
    """Replace values that exactly match a placeholder with null."""
    exprs = {
        name: f"if({is_in_sql(name, placeholders)}, NULL, {quoted(name)})"
        for name in _resolve_columns(df, cols)
    }
    return replace_columns(df, exprs)


def normalize_cells(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Trim whitespace, then replace placeholders with null. This operation is idempotent."""
    return nullify_missing(trim_cells(df, cols), cols)


def strip_units(df: DataFrame, cols: Sequence[str], units: Sequence[str]) -> DataFrame:
    """Remove a unit suffix that follows a digit and a single space. Values remain strings."""
    return _transform_columns(df, cols, lambda col: strip_unit(col, units))


def cast_numeric(
    df: DataFrame, cols: Sequence[str], dtype: str = "double", units: Sequence[str] = ()
) -> DataFrame:
    """Parse values as numbers with an optional suffix from ``units``. Invalid values become null."""
    return _transform_columns(df, cols, lambda col: to_number(col, dtype, units))


def encode_booleans(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Encode ``true`` as 1 and ``false`` as 0, ignoring case. Other values become null."""
    return _transform_columns(df, cols, to_flag)


def has_measure(col: str, measure: MeasureSpec) -> Column:
    """Return a non-null predicate that checks whether the value splits into exactly two parts."""
    return F.array_size(split_measure_parts(column(col), measure.sep)).eqNullSafe(2)


def split_measure(
    df: DataFrame, col: str, measure: MeasureSpec, units: Sequence[str] = ()
) -> DataFrame:
    """Add a measure's two numeric columns. Both are null unless the value has exactly two parts."""
    parts = F.col("_pieces")
    part_exprs = {
        name: F.when(F.size(parts) == 2, F.get(parts, i))
        for i, name in enumerate(measure.into)
    }
    split_df = df.withColumn(
        "_pieces", split_measure_parts(column(col), measure.sep)
    ).withColumns(part_exprs)
    return cast_numeric(split_df.drop("_pieces"), measure.into, units=units)


def dummy_names(prefix: str, levels: Sequence[str]) -> list[str]:
    """Return the dummy column names for ``levels``, followed by the catch-all name for other values."""
    suffixes = (
        re.sub(r"\W+", "_", level.lower()).strip("_") for level in ("others", *levels)
    )
    others_col, *level_cols = make_names_unique(
        f"{prefix}_{suffix}" for suffix in suffixes
    )
    return [*level_cols, others_col]


def dummy_encode(
    df: DataFrame, col: str, levels: Sequence[str], prefix: str | None = None
) -> DataFrame:
    """Add a 0/1 column per level and one for all other values. Missing values are encoded as all zeros."""
    conditions = [
        *(is_in_sql(col, [level]) for level in levels),
        f"NOT {is_in_sql(col, [*levels, *PLACEHOLDERS])}",
    ]
    dummies = zip(conditions, dummy_names(prefix or col, levels), strict=True)
    return df.selectExpr(
        "*",
        *[f"if({condition}, 1, 0) AS {quoted(name)}" for condition, name in dummies],
    )


def clean_cells(
    df: DataFrame,
    spec: CleaningSpec,
    keep: Sequence[str] = (),
    require_measures: bool = True,
) -> DataFrame:
    """Apply a ``CleaningSpec``, by default dropping rows where any measure does not split into two parts.

    The output has the ``keep`` columns, then the quantities and flags in input order, the measure
    parts, and the dummy columns.
    """
    output_cols = [
        *keep,
        *(name for name in df.columns if name in (*spec.quantities, *spec.flags)),
    ]
    df = df.selectExpr(*map(quoted, [*output_cols, *spec.measures, *spec.dummies]))
    for name, measure in spec.measures.items():
        if require_measures:
            df = df.where(has_measure(name, measure))
    df = trim_cells(df, list(spec.dummies))
    for name, measure in spec.measures.items():
        df = split_measure(df, name, measure, spec.units)
        output_cols += measure.into
    for name, levels in spec.dummies.items():
        df = dummy_encode(df, name, levels)
        output_cols += dummy_names(name, levels)
    df = cast_numeric(
        encode_booleans(df, spec.flags), spec.quantities, units=spec.units
    )
    return df.selectExpr(*map(quoted, output_cols))


def _resolve_columns(df: DataFrame, cols: Sequence[str] | None) -> Sequence[str]:
    return (
        [name for name, dtype in df.dtypes if dtype == "string"]
        if cols is None
        else cols
    )


def _transform_columns(
    df: DataFrame, cols: Sequence[str] | None, transform: ColumnTransform
) -> DataFrame:
    return df.withColumns(
        {name: transform(column(name)) for name in _resolve_columns(df, cols)}
    )
