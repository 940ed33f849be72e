"""Bulk column transforms that keep query plans fast to build and small enough to compile."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesieve.functions.names import quoted

ColumnTransform = Callable[[Column], Column]


def replace_columns(df: DataFrame, replacements: Mapping[str, str]) -> DataFrame:
    """Replace the named columns with SQL expressions in a single projection."""
    if missing_cols := replacements.keys() - set(df.columns):
        raise ValueError(f"the table has no columns {sorted(missing_cols)}")
    return df.selectExpr(
        *[
            (
                f"{replacements[name]} AS {quoted(name)}"
                if name in replacements
                else quoted(name)
            )
            for name in df.columns
        ]
    )


def transform_column_groups(
    df: DataFrame, *groups: tuple[Sequence[str], ColumnTransform]
) -> DataFrame:
    """Apply an expensive transform to each group of same-typed columns, replacing the originals.

    Each transform is mapped over an array of the group's values, so it appears only once in the plan.
    The arrays pass through ``explode`` to stop predicate pushdown from duplicating the transform expressions.
    """
    arrays, replacements = [], {}
    for cols, transform in groups:
        if cols:
            array_name = f"group_{len(arrays)}"
            arrays.append(
                F.transform(
                    F.expr(f"array({', '.join(map(quoted, cols))})"), transform
                ).alias(array_name)
            )
            replacements |= {
                name: f"_mapped.{array_name}[{index}]"
                for index, name in enumerate(cols)
            }
    if not arrays:
        return df
    mapped_df = df.withColumn("_mapped", F.explode(F.array(F.struct(*arrays))))
    return replace_columns(mapped_df, replacements).drop("_mapped")
