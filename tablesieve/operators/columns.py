"""Select columns by position or role, and filter out incomplete rows."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesieve.functions.names import quoted, make_names_unique
from tablesieve.functions.parsing import FLOATING_TYPES


@dataclass(frozen=True)
class Roles:
    """The modelling role of each column, independent of its data type."""

    categorical: Sequence[str]
    numeric: Sequence[str]
    label: str

    @classmethod
    def by_type(cls, df: DataFrame, label: str) -> "Roles":
        """Infer roles from a cleaned table's schema: string features are categorical, the rest numeric."""
        feature_dtypes = [(name, dtype) for name, dtype in df.dtypes if name != label]
        return cls(
            tuple(name for name, dtype in feature_dtypes if dtype == "string"),
            tuple(name for name, dtype in feature_dtypes if dtype != "string"),
            label,
        )

    @property
    def features(self) -> tuple[str, ...]:
        return (*self.categorical, *self.numeric)

    def without(self, excluded_cols: Collection[str]) -> "Roles":
        """Return a copy without the given features. The label is never dropped."""
        return Roles(
            tuple(name for name in self.categorical if name not in excluded_cols),
            tuple(name for name in self.numeric if name not in excluded_cols),
            self.label,
        )


def select_positions(df: DataFrame, positions: Sequence[int]) -> DataFrame:
    """Select columns by 1-based position. A position beyond the last column yields a null column."""
    _validate_positions(positions)
    names_by_position = dict(enumerate(df.columns, 1))
    selected_df = df.selectExpr(
        *[
            quoted(names_by_position[p]) if p in names_by_position else "string(NULL)"
            for p in positions
        ]
    )
    return selected_df.toDF(
        *make_names_unique(names_by_position.get(p, f"column_{p}") for p in positions)
    )


def drop_positions(df: DataFrame, positions: Collection[int]) -> DataFrame:
    """Drop columns by 1-based position, preserving the order of the rest."""
    _validate_positions(positions)
    return df.select(
        *[quoted(name) for p, name in enumerate(df.columns, 1) if p not in positions]
    )


def select_features(df: DataFrame, roles: Roles, keep: Sequence[str] = ()) -> DataFrame:
    """Select the ``keep`` columns, the categorical and numeric features, and the label if present."""
    label_cols = [roles.label] if roles.label in df.columns else []
    return df.selectExpr(*map(quoted, [*keep, *roles.features, *label_cols]))


def drop_incomplete_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN in any of ``cols`` (all columns by default)."""
    cols = df.columns if cols is None else cols
    return df.na.drop("any", subset=list(map(quoted, cols))) if cols else df


def all_finite(df: DataFrame, cols: Sequence[str]) -> Column:
    """Return a predicate that none of the numeric columns is null, NaN or infinite. It never evaluates to null."""
    dtypes = dict(df.dtypes)
    conditions = [f"{quoted(name)} IS NOT NULL" for name in cols]
    # Spark orders NaN above infinity, so this comparison also rejects NaN.
    conditions += [
        f"abs({quoted(name)}) < double('inf')"
        for name in cols
        if dtypes[name] in FLOATING_TYPES
    ]
    return F.expr(" AND ".join(conditions) or "true")


def _validate_positions(positions: Collection[int]) -> None:
    if any(position < 1 for position in positions):
        raise ValueError(f"column positions count from 1, got {list(positions)}")
