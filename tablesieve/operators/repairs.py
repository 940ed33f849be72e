"""Rule-based value repairs: fill nulls that have a known meaning and standardise variant spellings."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesieve.functions.names import column

Synonyms = Mapping[str, Sequence[str]]


@dataclass(frozen=True)
class RepairRules:
    """Per-column null fill values and mappings from canonical labels to their variants.

    Matching is exact, including case and whitespace. Repairs are idempotent.
    """

    fills: Mapping[str, str | int | float] = field(default_factory=dict)
    synonyms: Mapping[str, Synonyms] = field(default_factory=dict)

    def __post_init__(self) -> None:
        for name, variants_by_label in self.synonyms.items():
            for label, variants in variants_by_label.items():
                if conflicts := (variants_by_label.keys() - {label}) & set(variants):
                    raise ValueError(
                        f"{name}: {sorted(conflicts)} cannot be both labels and variants"
                    )

    @property
    def columns(self) -> list[str]:
        return list({**self.fills, **self.synonyms})

    def repaired(self, name: str, value: Column, dtype: str) -> Column:
        """Apply the repair rules for column ``name`` to ``value``, an expression of type ``dtype``."""
        if name in self.fills:
            value = F.coalesce(value, F.lit(self.fills[name]).cast(dtype))
        recode_exprs = [
            F.when(value.isin(*variants), label)
            for label, variants in self.synonyms.get(name, {}).items()
        ]
        return F.coalesce(*recode_exprs, value)

    def transform(self, df: DataFrame) -> DataFrame:
        """Apply the repair rules, skipping columns that are not in ``df``."""
        types = dict(df.dtypes)
        return df.withColumns(
            {
                name: self.repaired(name, column(name), types[name])
                for name in self.columns
                if name in types
            }
        )


def fill_nulls(
    df: DataFrame, fill_values: Mapping[str, str | int | float]
) -> DataFrame:
    """Replace nulls in each specified column with its fill value."""
    return RepairRules(fills=fill_values).transform(df)


def recode_values(df: DataFrame, col: str, synonyms: Synonyms) -> DataFrame:
    """Map variant spellings to their canonical label, leaving other values and nulls unchanged."""
    return RepairRules(synonyms={col: synonyms}).transform(df)
