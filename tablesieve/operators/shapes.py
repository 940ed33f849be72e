"""Detect value formats in string columns and recommend cleaning actions.

Patterns are matched against each column's distinct values rather than every row.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesieve.functions.arithmetic import exact_fraction_of
from tablesieve.functions.names import position_in
from tablesieve.functions.parsing import to_flag, to_number
from tablesieve.operators.cleaning import (
    CleaningSpec,
    MeasureSpec,
    normalize_cells,
    strip_units,
)
from tablesieve.operators.levels import merge_level_tables, value_counts
from tablesieve.operators.redundancy import compute_column_dependencies
from tablesieve.operators.screening import (
    DEFAULT_THRESHOLDS,
    ScreeningThresholds,
    compute_screening_statistics,
)
from tablesieve.sources.scratch import checkpoint

# Match a number with a unit (e.g. "36.4 in"), and two numbers separated by a unit and "@", respectively.
_WITH_UNIT_PATTERN = r"\A[+-]?[0-9.]*[0-9] ([\p{L}%][\p{L}/-]{0,15})\z"
_COMPOUND_PATTERN = (
    r'\A[0-9.,"]+( [\p{L}/-]{1,16} @ )[0-9][0-9.,]*(?: (\p{L}{1,16}))?\z'
)

# Values enclosed in brackets or braces are treated as collections.
_COLLECTION_PATTERN = r"(?s)\A(\[.*\]|\{.*\})\z"


def count_normalized_levels(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Return the level table after trimming values and replacing placeholders with null."""
    return merge_level_tables(normalize_cells(value_counts(df, cols), ["level_value"]))


def count_cell_shapes(
    df: DataFrame, cols: Sequence[str], units: Sequence[str], separators: Sequence[str]
) -> DataFrame:
    """Count each column's trimmed values by ``shape``.

    The shape is the first match among ``missing``, ``number``, ``flag``, ``unit_<unit>`` for each of
    ``units``, ``measure`` (contains one of ``separators``) and ``text``.
    """
    value = F.col("level_value")
    shape_rules = [
        ("missing", value.isNull()),
        ("number", to_number(value).isNotNull()),
        ("flag", to_flag(value).isNotNull()),
        *(
            (f"unit_{unit.lower()}", to_number(value, units=[unit]).isNotNull())
            for unit in units
        ),
        *(("measure", value.contains(separator)) for separator in separators),
    ]
    shape = F.coalesce(
        *[F.when(condition, name) for name, condition in shape_rules], F.lit("text")
    )
    return (
        normalize_cells(value_counts(df, cols), ["level_value"])
        .groupBy("column_name", shape.alias("shape"))
        .agg(F.sum("row_count").alias("cell_count"))
    )


def find_unparseable_numbers(
    df: DataFrame, cols: Sequence[str], units: Sequence[str]
) -> DataFrame:
    """Count non-missing values that fail numeric parsing, grouped by ``pattern`` with an ``example`` of each.

    A pattern is the value with any known unit removed and each run of digits replaced by 9, e.g. ``9 cm``.
    """
    levels_df = normalize_cells(value_counts(df, cols), ["level_value"])
    levels_df = strip_units(
        levels_df.withColumn("bare", F.col("level_value")), ["bare"], units
    )
    is_unparseable = (
        F.isnotnull("level_value")
        & to_number(F.col("level_value"), units=units).isNull()
    )
    return (
        # Reference row_count to prevent predicate pushdown below the aggregation, which would parse every input value.
        levels_df.where(F.col("row_count") * is_unparseable.cast("int") > 0)
        .groupBy(
            "column_name", F.regexp_replace("bare", "[0-9]+", "9").alias("pattern")
        )
        .agg(
            F.sum("row_count").alias("cell_count"),
            F.min("level_value").alias("example"),
        )
    )


def recommend_cleaning(
    df: DataFrame,
    cols: Sequence[str],
    codes: Collection[str] = (),
    thresholds: ScreeningThresholds = DEFAULT_THRESHOLDS,
    min_format_share: float = 0.9,
    min_level_share: float = 0.01,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Recommend a cleaning ``action`` for each string column, with its ``reason`` and parameters.

    Sparse columns are dropped. If at least ``min_format_share`` of a column's non-missing values share
    a format, it is a ``quantity`` (with a ``unit``), a ``flag`` or a ``measure`` (with a ``separator``).
    Units and separators are inferred from the data. Other columns, and numeric code columns listed in
    ``codes``, are screened as categoricals. Those that pass get ``dummies`` for the ``levels`` that reach
    ``min_level_share``, unless their values are lists, those levels' ``coverage`` of the non-missing values
    is below ``min_coverage``, or they are redundant with an earlier column (reported in ``same_as``).
    """
    levels_df = checkpoint(count_normalized_levels(df, cols))
    non_null_df = levels_df.where(F.isnotnull("level_value"))
    stats_df = compute_screening_statistics(levels_df).withColumn(
        "verdict", thresholds.verdict()
    )
    formats_df = (
        non_null_df.groupBy(
            "column_name", _classify_cell_format(F.col("level_value")).alias("form")
        )
        .agg(F.sum("row_count").alias("cells"))
        .groupBy("column_name")
        .agg(
            F.max_by("form", F.struct("cells", "form")).alias("form"),
            (F.max("cells") / F.sum("cells")).alias("fit"),
            F.sum("cells").alias("filled_cells"),
        )
    )
    # At most 1 / min_level_share levels per column pass the filter, so the collected lists are bounded.
    total_rows = stats_df.agg(F.max("row_count")).scalar()
    frequent_levels_df = (
        non_null_df.where(
            F.col("row_count") >= exact_fraction_of(total_rows, min_level_share)
        )
        .groupBy("column_name")
        .agg(
            F.sort_array(F.collect_list(F.struct(-F.col("row_count"), "level_value")))[
                "level_value"
            ].alias("common"),
            F.sum("row_count").alias("common_cells"),
        )
    )

    # A column whose only frequent level is null passes screening but has no levels to encode.
    has_no_frequent_levels = (F.col("verdict") == "kept") & F.isnull("common")
    verdict = F.when(has_no_frequent_levels, "diffuse").otherwise(F.col("verdict"))
    kind = F.col("form.kind")
    is_code = F.col("column_name").isin(*codes)
    is_parseable = (
        (verdict != "sparse")
        & ~kind.isin("text", "list")
        & (F.col("fit") >= min_format_share)
        & ~is_code
    )
    coverage = F.col("common_cells") / F.col("filled_cells")
    reason = (
        F.when(is_parseable, "uniform_cells")
        .when(verdict != "kept", verdict)
        .when(kind == "list", "list_cells")
        .when(coverage < min_coverage, "low_coverage")
        .otherwise("common_levels")
    )
    action = (
        F.when(is_parseable, kind)
        .when(reason == "common_levels", "dummies")
        .otherwise("drop")
    )
    recommendations_df = (
        stats_df.join(formats_df, "column_name", "left")
        .join(frequent_levels_df, "column_name", "left")
        .select(
            position_in(cols, "column_name").alias("column_position"),
            "column_name",
            action.alias("action"),
            reason.alias("reason"),
            F.col("null_ratio").alias("missing_ratio"),
            "level_count",
            F.when(is_parseable, F.col("fit")).alias("fitting_share"),
            F.when(is_parseable, F.col("form.unit")).alias("unit"),
            F.when(is_parseable, F.col("form.separator")).alias("separator"),
            F.when(action == "dummies", F.col("common")).alias("levels"),
            F.when(reason.isin("common_levels", "low_coverage"), coverage).alias(
                "coverage"
            ),
        )
    )
    return _drop_redundant_dummies(checkpoint(recommendations_df), df)


def _drop_redundant_dummies(recommendations_df: DataFrame, df: DataFrame) -> DataFrame:
    """Change the action to ``drop`` for each ``dummies`` column that is redundant with an earlier one."""
    dummies_df = recommendations_df.where(F.col("action") == "dummies").select(
        "column_position", "column_name"
    )
    dummy_cols = [name for _, name in sorted(dummies_df.collect())]
    position_a = position_in(dummy_cols, "column_a")
    position_b = position_in(dummy_cols, "column_b")
    redundant_df = (
        compute_column_dependencies(normalize_cells(df, dummy_cols), dummy_cols)
        .where(F.col("redundant") & (position_b < position_a))
        .groupBy(F.col("column_a").alias("column_name"))
        .agg(F.min_by("column_b", position_b).alias("same_as"))
    )
    overrides = {"action": "drop", "reason": "redundant", "levels": None}
    override_exprs = {
        name: F.when(F.isnull("same_as"), F.col(name)).otherwise(value)
        for name, value in overrides.items()
    }
    return (
        recommendations_df.join(redundant_df, "column_name", "left")
        .withColumns(override_exprs)
        .select(*recommendations_df.columns, "same_as")
    )


def spec_from_recommendations(recommendations_df: DataFrame) -> CleaningSpec:
    """Build a ``CleaningSpec`` for ``clean_cells`` from recommendations with one row per column."""
    rows = sorted(recommendations_df.collect(), key=lambda row: row.column_position)
    return CleaningSpec(
        quantities=[row.column_name for row in rows if row.action == "quantity"],
        units=sorted({row.unit for row in rows if row.unit}),
        flags=[row.column_name for row in rows if row.action == "flag"],
        measures={
            row.column_name: MeasureSpec(
                row.separator, (f"{row.column_name}_value", f"{row.column_name}_at")
            )
            for row in rows
            if row.action == "measure"
        },
        dummies={
            row.column_name: row.levels for row in rows if row.action == "dummies"
        },
    )


def _classify_cell_format(cell: Column) -> Column:
    def build_format(
        kind: str, unit: Column | None = None, separator: Column | None = None
    ) -> Column:
        fields = {"kind": kind, "unit": unit, "separator": separator}
        return F.struct(
            *[F.lit(value).cast("string").alias(name) for name, value in fields.items()]
        )

    trailing_unit = F.regexp_extract(cell, _COMPOUND_PATTERN, 2)
    return (
        F.when(to_number(cell).isNotNull(), build_format("quantity"))
        .when(
            cell.rlike(_WITH_UNIT_PATTERN),
            build_format("quantity", F.regexp_extract(cell, _WITH_UNIT_PATTERN, 1)),
        )
        .when(to_flag(cell).isNotNull(), build_format("flag"))
        .when(
            cell.rlike(_COMPOUND_PATTERN),
            build_format(
                "measure",
                F.when(trailing_unit != "", trailing_unit),
                F.regexp_extract(cell, _COMPOUND_PATTERN, 1),
            ),
        )
        .when(cell.rlike(_COLLECTION_PATTERN), build_format("list"))
        .otherwise(build_format("text"))
    )
