"""Evaluation metrics for binary (0/1) classification, computed in a single aggregation pass."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesieve.functions.arithmetic import ratio_or_zero
from tablesieve.functions.names import column, quoted


def evaluate(
    scored_df: DataFrame,
    label_col: str,
    by: Sequence[str] = (),
    prediction_col: str = "prediction",
) -> DataFrame:
    """Compute confusion matrix counts and metrics, overall or grouped by the ``by`` columns.

    The weighted metrics weight each class by its support, so weighted recall always equals
    accuracy. Use ``positive_recall`` for the recall of the positive class.
    """
    actual = column(label_col)
    predicted = column(prediction_col)
    outcomes = {"tp": (1, 1), "fp": (0, 1), "tn": (0, 0), "fn": (1, 0)}
    counts_df = scored_df.groupBy(*map(quoted, by)).agg(
        *[
            F.count_if((actual == a) & (predicted == p)).alias(name)
            for name, (a, p) in outcomes.items()
        ]
    )
    tp, fp, tn, fn = map(F.col, outcomes)
    positives, negatives = tp + fn, tn + fp
    row_count = positives + negatives

    def weighted_average(positive_metric: Column, negative_metric: Column) -> Column:
        return ratio_or_zero(
            positive_metric * positives + negative_metric * negatives, row_count
        )

    accuracy = ratio_or_zero(tp + tn, row_count)
    return counts_df.withColumns(
        {
            "row_count": row_count,
            "positives": positives,
            "accuracy": accuracy,
            "weighted_precision": weighted_average(
                ratio_or_zero(tp, tp + fp), ratio_or_zero(tn, tn + fn)
            ),
            "weighted_recall": accuracy,
            "weighted_f1": weighted_average(
                ratio_or_zero(2 * tp, 2 * tp + fp + fn),
                ratio_or_zero(2 * tn, 2 * tn + fp + fn),
            ),
            "positive_recall": ratio_or_zero(tp, positives),
        }
    )


def threshold_curve(
    scored_df: DataFrame,
    label_col: str,
    threshold_pcts: Sequence[int] = range(0, 101, 5),
) -> DataFrame:
    """Compute true and false positives, recall and precision at each inclusive ``probability`` threshold."""
    is_positive = f"{quoted(label_col)} = 1"
    is_negative = f"{quoted(label_col)} = 0"

    def build_point_sql(threshold_pct: int) -> str:
        meets_threshold = f"probability >= {threshold_pct} / 100"
        return f"struct({threshold_pct}, count_if({meets_threshold} AND {is_positive}), count_if({meets_threshold} AND {is_negative}))"

    return (
        scored_df.selectExpr(
            f"count_if({is_positive}) AS positives",
            f"count_if({is_negative}) AS negatives",
            f"array({', '.join(map(build_point_sql, threshold_pcts))}) AS points",
        )
        .selectExpr(
            "positives", "negatives", "inline(points) AS (threshold_pct, tp, fp)"
        )
        .selectExpr(
            "threshold_pct",
            "positives",
            "negatives",
            "tp",
            "fp",
            "try_divide(tp, positives) AS positive_recall",
            "try_divide(tp, tp + fp) AS positive_precision",
        )
    )
