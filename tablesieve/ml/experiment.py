"""Train models on the ``train`` subset of a DataFrame and evaluate them on both subsets."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesieve.functions.names import name_at
from tablesieve.ml.classifiers import (
    MODEL_KINDS,
    TARGET_COLUMN,
    Classifier,
    TrainingSet,
    validate_model_kind,
    encode_rows,
    is_trainable,
    predicted_class,
)
from tablesieve.ml.encoding import FeatureEncoder
from tablesieve.ml.evaluation import evaluate
from tablesieve.ml.splitting import assign_subsets, subset
from tablesieve.operators.columns import Roles
from tablesieve.session import run_concurrently
from tablesieve.sources.scratch import checkpoint


@dataclass(frozen=True)
class Experiment:
    """An encoded train/test split whose training rows are cached for the duration of a ``with`` block.

    Its methods return checkpointed DataFrames, which need no recomputation after the block exits.
    """

    training: TrainingSet
    test_rows: DataFrame

    @classmethod
    @contextmanager
    def on(
        cls,
        df: DataFrame,
        roles: Roles,
        keep: Sequence[str] = (),
        encoder: FeatureEncoder | None = None,
    ) -> Iterator["Experiment"]:
        """Create an experiment from the trainable rows of a DataFrame with a ``subset`` column.

        The ``keep`` columns pass through. If no ``encoder`` is given, one is fitted on the training rows.
        """
        df = df.where(is_trainable(df, roles))
        encoder = encoder or FeatureEncoder.fit(subset(df, "train"), roles)
        passthrough_cols = [*keep, "subset", roles.label]
        train_df, test_df = (
            encode_rows(subset(df, name), encoder, roles.label, passthrough_cols)
            for name in ("train", "test")
        )
        with TrainingSet.of(encoder, train_df) as training:
            yield cls(training, test_df)

    @property
    def rows(self) -> DataFrame:
        """The encoded rows of both subsets."""
        return self.training.rows.union(self.test_rows)

    def predictions(self, classifier: Classifier) -> DataFrame:
        """Return each row's passthrough columns, subset, label, ``probability`` and ``prediction``."""
        return _predict(classifier, self.rows)

    def examples(self, classifier: Classifier, num_rows: int) -> DataFrame:
        """Return ``predictions`` for up to ``num_rows`` rows of each subset."""
        return _predict(
            classifier,
            self.training.rows.limit(num_rows).union(self.test_rows.limit(num_rows)),
        )

    def metrics(self, *classifiers: Classifier) -> DataFrame:
        """Compute metrics for each ``model_kind`` and subset in a single pass over the data."""
        scored_df, predictions = self.rows, []
        for index, classifier in enumerate(classifiers):
            scored_df = classifier.score(scored_df, f"_probability_{index}")
            predictions.append(predicted_class(F.col(f"_probability_{index}")))
        scored_df = scored_df.select(
            "subset",
            TARGET_COLUMN,
            F.posexplode(F.array(*predictions)).alias("_index", "prediction"),
        )
        model_kind = name_at(
            [classifier.kind for classifier in classifiers], "_index"
        ).alias("model_kind")
        return checkpoint(
            evaluate(scored_df, TARGET_COLUMN, by=["_index", "subset"])
            .select(model_kind, "*")
            .drop("_index")
        )

    def compare_models(self, model_kinds: Sequence[str] = MODEL_KINDS) -> DataFrame:
        """Fit the given model kinds concurrently and return their ``metrics``."""
        fit_tasks = [
            partial(self.training.fit, model_kind) for model_kind in model_kinds
        ]
        return self.metrics(*run_concurrently(self.rows.sparkSession, *fit_tasks))


def _predict(classifier: Classifier, df: DataFrame) -> DataFrame:
    scored_df = classifier.score(df, "probability").drop(TARGET_COLUMN, "features")
    return checkpoint(
        scored_df.withColumn("prediction", predicted_class(F.col("probability")))
    )


def train_and_evaluate(
    df: DataFrame, roles: Roles, model_kind: str = "tree", key_col: str | None = None
) -> DataFrame:
    """Split a DataFrame by ``key_col`` or at random, fit one model, and return its metrics per subset."""
    validate_model_kind(model_kind)
    with Experiment.on(assign_subsets(df, key_col), roles) as experiment:
        return experiment.metrics(experiment.training.fit(model_kind))
