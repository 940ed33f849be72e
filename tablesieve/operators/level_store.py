"""A persistent level table, updated incrementally from daily deliveries."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesieve.operators.levels import value_counts
from tablesieve.sources.keyed_table import KeyedTable

# The delivery day is counted as an extra column. Its levels track which days have been merged,
# and are committed in the same write as the counts.
_DELIVERY_DAY_COL = "_delivery_day"


class LevelStore:
    """The cumulative level table of all merged deliveries, with each level's ``first_day`` and ``last_day``.

    A delivery is all rows for one calendar day. Merges are idempotent, order-independent and atomic:
    an interrupted merge leaves the store unchanged. A day's counts cannot be rolled back, so
    redelivering a merged day with a different row count raises an error.
    """

    def __init__(self, spark: SparkSession, path: str, cols: Sequence[str]):
        self._table = KeyedTable(spark, path, ["column_name", "level_value"])
        self._cols = tuple(cols)

    def read(self) -> DataFrame:
        """Return the level table of all merged deliveries."""
        return self._table.read().where(F.col("column_name") != _DELIVERY_DAY_COL)

    def merged_days(self) -> dict[date, int]:
        """Return the row count for each merged day, in date order."""
        if not self._table.exists():
            return {}
        day_counts_df = (
            self._table.read()
            .where(F.col("column_name") == _DELIVERY_DAY_COL)
            .select("first_day", "row_count")
        )
        return dict(sorted(day_counts_df.collect()))

    def merge(self, df: DataFrame, delivery_day: Column) -> None:
        """Count the levels in deliveries that have not been merged yet, and upsert the updated totals."""
        merged_counts = self.merged_days()
        df = df.withColumn(_DELIVERY_DAY_COL, delivery_day)
        is_merged = F.col(_DELIVERY_DAY_COL).isin(list(merged_counts))
        for merged_day, row_count in (
            df.where(is_merged).groupBy(_DELIVERY_DAY_COL).count().collect()
        ):
            if row_count != merged_counts[merged_day]:
                raise ValueError(
                    f"{merged_day} was merged with {merged_counts[merged_day]} rows, but now has {row_count}"
                )
        new_rows_df = df.where(~is_merged)
        date_range_aggs = {
            "first_day": F.min(_DELIVERY_DAY_COL),
            "last_day": F.max(_DELIVERY_DAY_COL),
        }
        levels = value_counts(
            new_rows_df, [*self._cols, _DELIVERY_DAY_COL], measures=date_range_aggs
        )
        if self._table.exists():
            join_condition = F.expr(
                "new.column_name = old.column_name AND new.level_value <=> old.level_value"
            )
            levels = (
                levels.alias("new")
                .join(self._table.read().alias("old"), join_condition, "left")
                .selectExpr(
                    "new.column_name",
                    "new.level_value",
                    "new.row_count + coalesce(old.row_count, 0) AS row_count",
                    "least(new.first_day, old.first_day) AS first_day",
                    "greatest(new.last_day, old.last_day) AS last_day",
                )
            )
        self._table.upsert(levels)
