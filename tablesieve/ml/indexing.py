"""Distributed indexing for categorical columns of any cardinality."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesieve.functions.names import column, name_at, quoted
from tablesieve.operators.joins import ROW_OVERHEAD_BYTES, lookup
from tablesieve.operators.levels import melt, value_counts
from tablesieve.operators.ordering import add_row_numbers


@dataclass(frozen=True)
class CategoryIndex:
    """A zero-based index of each column's non-null levels, ordered by descending count, then string value.

    Unlike MLlib's ``StringIndexer``, it keeps the levels in a distributed ``table``: the level counts
    plus ``level_index``. ``sizes`` holds each column's cardinality, and ``level_bytes`` its levels' estimated size.
    """

    table: DataFrame
    sizes: Mapping[str, int]
    level_bytes: Mapping[str, int]

    @classmethod
    def fit(cls, df: DataFrame, cols: Sequence[str]) -> "CategoryIndex":
        """Build an index of the levels found in ``cols``."""
        return cls.from_levels(value_counts(df, cols), cols)

    @classmethod
    def from_levels(cls, levels_df: DataFrame, cols: Sequence[str]) -> "CategoryIndex":
        """Build an index from level counts by assigning global row numbers and subtracting per-column offsets."""
        name = F.col("column_name")
        level = F.col("level_value")
        numbered_df = add_row_numbers(
            levels_df.where(level.isNotNull()),
            [name, F.desc("row_count"), level],
            "_place",
        )
        row_bytes = F.octet_length(F.concat(name, level)) + ROW_OVERHEAD_BYTES
        column_stats = (
            numbered_df.groupBy(name)
            .agg(
                F.min("_place").alias("start"),
                F.count("*").alias("size"),
                F.sum(row_bytes).alias("bytes"),
            )
            .collect()
        )
        offsets = [
            F.when(name == stats.column_name, stats.start) for stats in column_stats
        ]
        index = (F.col("_place") - F.coalesce(*offsets, F.lit(0))).cast("int")
        return cls(
            numbered_df.withColumn("level_index", index).drop("_place"),
            dict.fromkeys(cols, 0)
            | {stats.column_name: stats.size for stats in column_stats},
            dict.fromkeys(cols, 0)
            | {stats.column_name: stats.bytes for stats in column_stats},
        )

    def transform(self, df: DataFrame, suffix: str = "_index") -> DataFrame:
        """Add ``<column><suffix>`` for each column. Null and unseen values map to one extra index at the end."""
        result_df = df
        for name, num_levels in self.sizes.items():
            join_key = column(name).cast("string").alias("_level")
            lookup_df = self.table.where(F.col("column_name") == name).selectExpr(
                "level_value AS _level", "level_index AS _level_index"
            )
            keyed_df = result_df.select("*", join_key)
            joined_df = lookup(
                keyed_df,
                lookup_df,
                ["_level"],
                "left",
                self.level_bytes[name],
                df.select(join_key),
            )
            index = F.coalesce("_level_index", F.lit(num_levels)).alias(name + suffix)
            result_df = joined_df.select(*map(quoted, result_df.columns), index)
        return result_df

    def one_hot(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return sparse one-hot vectors in long format, with one row per input row and indexed column.

        Each vector has ``vector_size`` slots, one per known level. ``hot_slot`` is the index set to 1,
        or null for the all-zero vector of a null or unseen value.
        """
        cols = list(self.sizes)
        melted_df = melt(df, cols).select(
            *map(quoted, keep),
            name_at(cols, "_index").alias("column_name"),
            F.col("_value").alias("level_value"),
            F.get(F.lit(list(self.sizes.values())), "_index").alias("vector_size"),
        )
        lookup_df = self.table.select(
            "column_name", "level_value", F.col("level_index").alias("hot_slot")
        )
        encoded_df = lookup(
            melted_df,
            lookup_df,
            ["column_name", "level_value"],
            table_bytes=sum(self.level_bytes.values()),
        )
        return encoded_df.select(
            *map(quoted, keep), "column_name", "vector_size", "hot_slot"
        )


def index_categories(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Fit a ``CategoryIndex`` on ``cols`` and apply it to the same DataFrame."""
    return CategoryIndex.fit(df, cols).transform(df)
