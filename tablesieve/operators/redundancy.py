"""Detect redundant columns, such as an ID and its corresponding name."""

from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablesieve.functions.arithmetic import exact_fraction_of
from tablesieve.functions.names import column, name_at
from tablesieve.sources.readers import create_local_dataframe

MIN_DEPENDENCY_STRENGTH = 0.85


def compute_column_dependencies(
    df: DataFrame, cols: Sequence[str], min_strength: float = MIN_DEPENDENCY_STRENGTH
) -> DataFrame:
    """Measure how well ``column_a`` predicts ``column_b`` for every ordered pair, in a single scan.

    ``shared_rows`` counts rows where both are non-null. Of these, ``baseline_rows`` match b's overall mode
    and ``explained_rows`` match b's mode for their value of a. ``strength`` is the proportional reduction
    in prediction error (Goodman and Kruskal's lambda). A pair is ``redundant`` if it reaches
    ``min_strength`` in both directions.
    """
    values_array = F.array(*[column(name).cast("string") for name in cols]).cast(
        "array<string>"
    )
    joint_counts_df = (
        # Exploding the array by name would make Spark infer a filter whose constraints grow exponentially with column count.
        df.select(
            values_array.alias("cells"),
            F.posexplode(values_array).alias("a", "value_a"),
        )
        .where(F.isnotnull("value_a"))
        .selectExpr("a", "value_a", "posexplode(slice(cells, 1, a)) AS (b, value_b)")
        .where(F.isnotnull("value_b"))
        .groupBy("a", "b", "value_a", "value_b")
        .count()
    )
    value_stats_df = (
        joint_counts_df.selectExpr(
            "count", "stack(2, a, b, value_a, b, a, value_b) AS (a, b, value)"
        )
        .groupBy("a", "b", "value")
        .agg(F.sum("count").alias("rows"), F.max("count").alias("explained"))
        .drop("value")
    )
    zero_count_rows = [(a, b, 0, 0) for a, b in permutations(range(len(cols)), 2)]
    pair_stats_df = (
        value_stats_df.union(
            create_local_dataframe(
                df.sparkSession,
                zero_count_rows,
                "a int, b int, rows bigint, explained bigint",
            )
        )
        .groupBy("a", "b")
        .agg(F.sum("rows"), F.sum("explained"), F.max("rows"))
        .toDF("a", "b", "shared_rows", "explained_rows", "top_a")
    )

    # Each window partition contains (a, b) and (b, a), each with the mode frequency of its first column.
    pair_window = Window.partitionBy(F.least("a", "b"), F.greatest("a", "b"))
    pair_stats_df = pair_stats_df.withColumn(
        "baseline_rows", F.sum("top_a").over(pair_window) - F.col("top_a")
    )
    error_reduction, baseline_errors = (
        F.col(name) - F.col("baseline_rows")
        for name in ("explained_rows", "shared_rows")
    )
    return pair_stats_df.select(
        name_at(cols, "a").alias("column_a"),
        name_at(cols, "b").alias("column_b"),
        "shared_rows",
        "baseline_rows",
        "explained_rows",
        F.try_divide(error_reduction, baseline_errors).alias("strength"),
        F.bool_and(
            (baseline_errors > 0)
            & (error_reduction >= exact_fraction_of(baseline_errors, min_strength))
        )
        .over(pair_window)
        .alias("redundant"),
    )
