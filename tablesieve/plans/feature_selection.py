"""Feature selection job: measure how a detector performs with only the top-ranked categorical features."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesieve.datasets.telemetry import MODEL_ROLES
from tablesieve.ml.experiment import Experiment
from tablesieve.ml.selection import rank_by_mutual_information
from tablesieve.ml.splitting import subset
from tablesieve.plans.detection import ModelInput
from tablesieve.session import run_concurrently


def compare_feature_counts(
    devices: DataFrame, keep_counts: Sequence[int], kind: str = "logistic"
) -> DataFrame:
    """Return test metrics per count for a model using all numeric and the top ``keep_count`` categorical features.

    Ranking and fitting use only the training rows. The result is empty if there are no training or no test rows.
    """
    model_input = ModelInput.fit(devices)
    ranking = rank_by_mutual_information(model_input.train_levels)

    def run_trial(keep_count: int) -> DataFrame:
        selected_cols = ranking[:keep_count]
        encoder = model_input.encoder.only(selected_cols)
        with Experiment.on(
            model_input.table, MODEL_ROLES, encoder=encoder
        ) as experiment:
            test_metrics = subset(
                experiment.metrics(experiment.training.fit(kind)), "test"
            )
        metadata = {
            "keep_count": keep_count,
            "selected_columns": "|".join(selected_cols),
            "slot_count": encoder.size,
        }
        test_metrics = test_metrics.where(F.lit(experiment.training.row_count > 0))
        return test_metrics.select(
            *[F.lit(value).alias(name) for name, value in metadata.items()], "*"
        )

    trials = [partial(run_trial, keep_count) for keep_count in keep_counts]
    return reduce(DataFrame.union, run_concurrently(devices.sparkSession, *trials))
