"""Categorical feature selection by mutual information with the label."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def mutual_information(levels_df: DataFrame) -> DataFrame:
    """Compute each column's mutual information with a 0/1 label, in ``bits``, from level counts with ``positives``.

    This is the label entropy minus the conditional entropy given the level, so it needs only one aggregation.
    """
    row_count = F.col("row_count")
    positives = F.col("positives")
    total_gain = _total_entropy_bits(F.sum(row_count), F.sum(positives)) - F.sum(
        _total_entropy_bits(row_count, positives)
    )
    return levels_df.groupBy("column_name").agg(
        (total_gain / F.sum(row_count)).alias("bits")
    )


def rank_by_mutual_information(levels_df: DataFrame, decimals: int = 9) -> list[str]:
    """Rank columns by descending ``mutual_information``, rounded to ``decimals`` places, breaking ties by name."""
    scores_df = mutual_information(levels_df).select(
        -F.round("bits", decimals), "column_name"
    )
    return [name for _, name in sorted(scores_df.collect())]


def _total_entropy_bits(row_count: Column, positives: Column) -> Column:
    """Return the label entropy in bits times the row count. ``log2(0)`` is null, so an empty class contributes 0."""
    positive_bits, negative_bits = (
        F.zeroifnull(-count * F.log2(count / row_count))
        for count in (positives, row_count - positives)
    )
    return positive_bits + negative_bits
