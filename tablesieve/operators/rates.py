"""Positive rates of a binary (0/1) target: overall, per level, and per pair of levels."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, count, groupby

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from tablesieve.functions.names import column, name_at, quoted, make_names_unique
from tablesieve.operators.levels import value_counts
from tablesieve.sources.scratch import checkpoint

ColumnPair = tuple[str, str]

_GRID_SALT_BUCKETS = 64


def class_balance(df: DataFrame, target: str) -> DataFrame:
    """Return the ``row_count`` and ``class_share`` of each target class."""
    return with_class_share(
        df.groupBy(quoted(target)).agg(F.count("*").alias("row_count"))
    )


def with_class_share(class_counts_df: DataFrame) -> DataFrame:
    """Add ``class_share``, each ``row_count`` as a fraction of the total."""
    return class_counts_df.withColumn(
        "class_share",
        F.col("row_count") / class_counts_df.agg(F.sum("row_count")).scalar(),
    )


def compute_target_rate(df: DataFrame, by: Sequence[str], target: str) -> DataFrame:
    """Return a level table with the target mean as ``rate``, grouping by each ``by`` column separately."""
    return value_counts(df, by, measures={"rate": F.avg(quoted(target))})


def rank_by_rate_spread(rates_df: DataFrame) -> DataFrame:
    """Rank columns by the difference between the highest and lowest ``rate`` of their levels.

    Ties between levels go to the first in sort order. Columns with equal spreads share a rank.
    """
    rate = F.col("rate")
    spreads_df = rates_df.groupBy("column_name").agg(
        F.min_by("level_value", F.struct(rate, "level_value")).alias("lowest_level"),
        F.min_by("level_value", F.struct(-rate, "level_value")).alias("highest_level"),
        (F.max(rate) - F.min(rate)).alias("rate_spread"),
    )
    # An unpartitioned window is safe here because there is only one row per column.
    return spreads_df.withColumn(
        "spread_rank", F.rank().over(Window.orderBy(F.desc("rate_spread")))
    )


@dataclass(frozen=True)
class Crosstabs:
    """Two-way target rate tables for (row column, pivot column) pairs, computed in a single scan."""

    cells: DataFrame
    pairs: Sequence[ColumnPair]

    @classmethod
    def count(
        cls, df: DataFrame, pairs: Sequence[ColumnPair], target: str
    ) -> "Crosstabs":
        """Aggregate the non-empty cells of each pair. Pair a column with itself to get its ``one_way`` rates."""
        pairs = list(dict.fromkeys(map(tuple, pairs)))
        level_structs = [
            F.struct(
                F.lit(index).alias("pair"),
                column(row_col).cast("string").alias("row_level"),
                column(pivot_col).cast("string").alias("pivot_level"),
            )
            for index, (row_col, pivot_col) in enumerate(pairs)
        ]
        cells_df = checkpoint(
            df.select(F.inline(F.array(*level_structs)), column(target).alias("target"))
            .groupBy("pair", "row_level", "pivot_level")
            .agg(F.count("*").alias("row_count"), F.avg("target").alias("rate"))
        )
        return cls(cells_df, pairs)

    def one_way(self, cols: Sequence[str]) -> DataFrame:
        """Return the equivalent of ``compute_target_rate`` for columns that were paired with themselves."""
        column_name = name_at([row_col for row_col, _ in self.pairs], "pair").alias(
            "column_name"
        )
        cells_df = self._cells_of([(col, col) for col in cols])
        return cells_df.select(
            column_name, F.col("row_level").alias("level_value"), "row_count", "rate"
        )

    def wide(self, row_col: str, pivot_col: str, fill: float | None = 0.0) -> DataFrame:
        """Return one pair's rates in wide format: one row per row level and one column per pivot level."""
        wide_df, *overflow_dfs = self.wide_tables([(row_col, pivot_col)], fill).values()
        if overflow_dfs:
            raise ValueError(
                f"{pivot_col} has more levels than spark.sql.pivotMaxValues; use wide_tables or long"
            )
        return wide_df

    def wide_tables(
        self, pairs: Sequence[ColumnPair] | None = None, fill: float | None = 0.0
    ) -> dict[str, DataFrame]:
        """Return wide tables for ``pairs`` (all by default), keyed by ``<row column>_by_<pivot column>``.

        Levels beyond ``spark.sql.pivotMaxValues`` overflow into additional tables suffixed ``_2``, ``_3`` and so on.
        """
        batches_by_pair: dict[ColumnPair, list[Sequence]] = {
            pair: [()] for pair in (self.pairs if pairs is None else pairs)
        }
        max_pivot_values = int(
            self.cells.sparkSession.conf.get("spark.sql.pivotMaxValues")
        )
        for index, levels in groupby(
            self._pivot_levels(list(batches_by_pair), max_pivot_values),
            key=lambda row: row.pair,
        ):
            batches_by_pair[self.pairs[index]] = list(
                batched((row.pivot_level for row in levels), max_pivot_values)
            )
        tables = {}
        for (row_col, pivot_col), batches in batches_by_pair.items():
            cells_df = self._cells_of([(row_col, pivot_col)])
            for batch_number, levels in enumerate(batches, 1):
                wide_df = pivot_target_rate(
                    cells_df, "row_level", "pivot_level", "rate", levels, fill
                )
                name = f"{row_col}_by_{pivot_col}" + (
                    f"_{batch_number}" if batch_number > 1 else ""
                )
                tables[name] = wide_df.toDF(
                    *make_names_unique([row_col, *wide_df.columns[1:]])
                )
        return tables

    def long(self, fill: float | None = 0.0) -> DataFrame:
        """Return all crosstabs with one row per cell, including empty cells. Supports any number of levels."""
        row_cols, pivot_cols = zip(*self.pairs, strict=True)
        row_levels_df, pivot_levels_df = (
            self.cells.select("pair", level_col).distinct()
            for level_col in ("row_level", "pivot_level")
        )
        # Salt the row levels to distribute each pair's Cartesian product across multiple tasks.
        grid_df = (
            row_levels_df.withColumn(
                "_lane", F.pmod(F.hash("row_level"), _GRID_SALT_BUCKETS)
            )
            .join(
                pivot_levels_df.withColumn(
                    "_lane", F.explode(F.lit(list(range(_GRID_SALT_BUCKETS))))
                ),
                ["pair", "_lane"],
            )
            .drop("_lane")
        )
        return (
            self.cells.unionByName(grid_df, allowMissingColumns=True)
            .groupBy("pair", "row_level", "pivot_level")
            .agg(F.max("row_count").alias("row_count"), F.max("rate").alias("rate"))
            .select(
                name_at(row_cols, "pair").alias("row_column"),
                name_at(pivot_cols, "pair").alias("pivot_column"),
                "row_level",
                "pivot_level",
                F.zeroifnull("row_count").alias("row_count"),
                F.coalesce("rate", F.lit(fill)).alias("rate"),
            )
        )

    def _cells_of(self, pairs: Sequence[ColumnPair]) -> DataFrame:
        return self.cells.where(
            F.col("pair").isin([self.pairs.index(pair) for pair in pairs])
        )

    def _pivot_levels(
        self, pairs: Sequence[ColumnPair], batch_size: int
    ) -> Iterator[Row]:
        """Yield the sorted pivot levels used as column names in the wide tables."""
        levels_df = (
            self._cells_of(pairs)
            .select("pair", "pivot_level")
            .distinct()
            .orderBy("pair", "pivot_level")
        )
        for offset in count(0, batch_size):
            yield from (rows := levels_df.offset(offset).take(batch_size))
            if len(rows) < batch_size:
                return


def pivot_target_rate(
    df: DataFrame,
    row_col: str,
    pivot_col: str,
    target: str,
    values: Sequence[str | None] | None = None,
    fill: float | None = 0.0,
) -> DataFrame:
    """Pivot the target mean by two columns cast to string, with one output column per entry in ``values``.

    If omitted, ``values`` is inferred from the data. Empty cells are set to ``fill``; pass None to
    distinguish them from a rate of zero.
    """
    if values is None:
        return Crosstabs.count(df, [(row_col, pivot_col)], target).wide(
            row_col, pivot_col, fill
        )
    row_level = column(row_col).cast("string")
    pivot_level = column(pivot_col).cast("string")
    # Avoid DataFrame.pivot, which produces ambiguous column names when levels differ only in case.
    rate_exprs = [
        F.coalesce(
            F.avg(F.when(pivot_level.eqNullSafe(value), column(target))), F.lit(fill)
        )
        for value in values
    ]
    wide_df = (
        df.groupBy(row_level).agg(*rate_exprs)
        if rate_exprs
        else df.select(row_level).distinct()
    )
    return wide_df.toDF(
        *make_names_unique(
            [row_col, *("null" if value is None else value for value in values)]
        )
    )
