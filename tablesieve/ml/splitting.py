"""Split rows into train and test subsets."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesieve.functions.names import column

SEED = 11
TRAIN_SHARE = 0.6


def is_train(
    key_col: str | None = None, train_ratio: float = TRAIN_SHARE, seed: int = SEED
) -> Column:
    """Return a predicate that selects a row for the train subset with probability ``train_ratio``.

    With ``key_col``, the split uses an MD5 hash of the seed and key. It is deterministic across clusters
    and partitionings, and rows with the same key go to the same subset. Otherwise, rows are sampled
    independently, which is reproducible only if the input partitioning is unchanged.
    """
    if not 0 < train_ratio < 1:
        raise ValueError(f"train_share must lie between 0 and 1, got {train_ratio}")
    if key_col is None:
        return F.rand(seed) < train_ratio
    hash_threshold = f"{min(math.ceil(train_ratio * 2**32), 2**32 - 1):08x}"
    return (
        F.md5(F.concat_ws(":", F.lit(str(seed)), column(key_col).cast("string")))
        < hash_threshold
    )


def assign_subsets(
    df: DataFrame,
    key_col: str | None = None,
    train_ratio: float = TRAIN_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Add a ``subset`` column set to ``train`` or ``test`` according to ``is_train``."""
    return df.withColumn(
        "subset",
        F.when(is_train(key_col, train_ratio, seed), "train").otherwise("test"),
    )


def train_test_split(
    df: DataFrame,
    key_col: str | None = None,
    train_ratio: float = TRAIN_SHARE,
    seed: int = SEED,
) -> tuple[DataFrame, DataFrame]:
    """Split the rows into train and test DataFrames."""
    assigned_df = assign_subsets(df, key_col, train_ratio, seed)
    return subset(assigned_df, "train").drop("subset"), subset(
        assigned_df, "test"
    ).drop("subset")


def subset(df: DataFrame, name: str) -> DataFrame:
    """Filter to the named subset, as assigned by ``assign_subsets``."""
    return df.where(F.col("subset") == name)
