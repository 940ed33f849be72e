"""Train and apply binary classifiers."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesieve.functions.names import column, quoted
from tablesieve.ml.encoding import FeatureEncoder
from tablesieve.ml.splitting import SEED
from tablesieve.ml.spreading import repartition_if_oversized
from tablesieve.operators.columns import Roles, all_finite
from tablesieve.sources.filesystem import Location
from tablesieve.sources.scratch import cached


class _RepartitionMixin:
    """Mixin that applies ``repartition_if_oversized`` to an MLlib tree estimator's input before fitting."""

    def _fit(self, dataset: DataFrame) -> Model:
        col_params = [
            param
            for param in (self.featuresCol, self.labelCol, self.weightCol)
            if self.isDefined(param)
        ]
        input_df = dataset.select(
            *[
                quoted(name)
                for name in dict.fromkeys(map(self.getOrDefault, col_params))
                if name
            ]
        )
        n_features = input_df.schema[0].metadata.get("ml_attr", {}).get("num_attrs")
        return super()._fit(
            repartition_if_oversized(
                input_df, n_features or sum(len(row[0]) for row in input_df.take(1))
            )
        )


class _RepartitioningTree(_RepartitionMixin, DecisionTreeClassifier):
    """A decision tree that repartitions oversized input partitions before fitting."""


class _RepartitioningForest(_RepartitionMixin, RandomForestClassifier):
    """A random forest that repartitions oversized input partitions before fitting."""


_REPARTITIONING_ESTIMATORS = {
    DecisionTreeClassifier: _RepartitioningTree,
    RandomForestClassifier: _RepartitioningForest,
}


class _ModelSpec(NamedTuple):
    estimator: type
    model: type
    defaults: dict


_TREE_DEFAULTS = {"impurity": "gini", "maxDepth": 5, "maxBins": 32, "seed": SEED}
_MODEL_SPECS = {
    "logistic": _ModelSpec(
        LogisticRegression, LogisticRegressionModel, {"maxIter": 10, "regParam": 0.01}
    ),
    "tree": _ModelSpec(
        DecisionTreeClassifier, DecisionTreeClassificationModel, _TREE_DEFAULTS
    ),
    "forest": _ModelSpec(
        RandomForestClassifier,
        RandomForestClassificationModel,
        {**_TREE_DEFAULTS, "numTrees": 10},
    ),
}
MODEL_KINDS = tuple(_MODEL_SPECS)

# The label column passed to MLlib. Declaring its two classes in the metadata saves a pass over the data.
TARGET_COLUMN = "_target"
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


def validate_model_kind(kind: str) -> None:
    """Raise for an unknown model kind."""
    if kind not in MODEL_KINDS:
        raise ValueError(
            f"unknown model kind {kind!r}; choose from {', '.join(MODEL_KINDS)}"
        )


def create_estimator(kind: str, *, spread: bool = True, **params) -> Estimator:
    """Create the MLlib estimator for one of ``MODEL_KINDS``, with ``TARGET_COLUMN`` as its label.

    ``params`` override the defaults. Trees and forests repartition oversized input partitions before
    fitting; pass ``spread=False`` if the caller has already done so.
    """
    validate_model_kind(kind)
    base_cls = _MODEL_SPECS[kind].estimator
    estimator_cls = (
        _REPARTITIONING_ESTIMATORS.get(base_cls, base_cls) if spread else base_cls
    )
    return estimator_cls(labelCol=TARGET_COLUMN, **_MODEL_SPECS[kind].defaults | params)


def is_trainable(df: DataFrame, roles: Roles) -> Column:
    """Return a predicate for rows whose label is 0 or 1 and whose numeric features are all finite."""
    return column(roles.label).isin(0, 1) & all_finite(df, roles.numeric)


@dataclass(frozen=True)
class Classifier:
    """A fitted model and the feature encoder that it was trained with.

    If the training data has a single class or no features, ``model`` is None and every row is scored
    with ``base_rate``, the mean training label.
    """

    kind: str
    encoder: FeatureEncoder
    model: Model | None
    base_rate: float

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the ``probability`` of class 1 and a ``prediction``, which is 1 if the probability exceeds 0.5.

        Both are null for rows with a non-finite numeric feature.
        """
        scored_df = self.score(self.encoder.transform(df), "probability")
        probability = F.when(all_finite(df, self.encoder.numeric), F.col("probability"))
        scored_df = scored_df.drop("features").withColumn("probability", probability)
        return scored_df.withColumn("prediction", predicted_class(F.col("probability")))

    def score(self, encoded_df: DataFrame, output_col: str) -> DataFrame:
        """Add the probability of class 1 to a DataFrame that already has a ``features`` column."""
        if self.model is None:
            return encoded_df.withColumn(output_col, F.lit(self.base_rate))
        probabilities = vector_to_array(F.col("_chances"))
        return (
            self.model.transform(encoded_df)
            .withColumn(output_col, probabilities[1])
            .drop("_chances")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save to a new directory. The metadata is written last, so a partial save cannot be loaded."""
        directory = Location(spark, path)
        if self.model is not None:
            self.model.save((directory / "model").url)
        self.encoder.save(spark, (directory / "encoder").url)
        metadata = {
            "kind": self.kind,
            "has_model": self.model is not None,
            "base_rate": self.base_rate,
        }
        (directory / "classifier.json").write_json(metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Classifier":
        """Load a classifier written by ``save``."""
        directory = Location(spark, path)
        metadata = (directory / "classifier.json").read_json()
        model = (
            _MODEL_SPECS[metadata["kind"]].model.load((directory / "model").url)
            if metadata["has_model"]
            else None
        )
        return cls(
            metadata["kind"],
            FeatureEncoder.load(spark, (directory / "encoder").url),
            model,
            metadata["base_rate"],
        )


@dataclass(frozen=True)
class TrainingSet:
    """Cached training data from ``encode_rows``, reusable across fits."""

    encoder: FeatureEncoder
    rows: DataFrame
    row_count: int
    positives: int

    @classmethod
    @contextmanager
    def of(
        cls, encoder: FeatureEncoder, encoded_df: DataFrame
    ) -> Iterator["TrainingSet"]:
        """Cache the data for a ``with`` block, repartitioning first if its partitions are too large to train on."""
        with cached(repartition_if_oversized(encoded_df, encoder.size)) as cached_df:
            yield cls.counted(encoder, cached_df)

    @classmethod
    def counted(cls, encoder: FeatureEncoder, encoded_df: DataFrame) -> "TrainingSet":
        """Build a training set by counting rows and positive labels, which also materialises the cache."""
        return cls(
            encoder,
            encoded_df,
            *encoded_df.agg(
                F.count("*"), F.count_if(F.col(TARGET_COLUMN) == 1)
            ).first(),
        )

    def where(self, condition: Column) -> "TrainingSet":
        """Return the subset that matches ``condition``, with the same encoder."""
        return self.counted(self.encoder, self.rows.where(condition))

    def fit(self, kind: str, **params) -> Classifier:
        """Fit one of ``MODEL_KINDS``. ``params`` are passed to the MLlib estimator and override the defaults."""
        validate_model_kind(kind)
        model = None
        if 0 < self.positives < self.row_count and self.encoder.size:
            model = create_estimator(kind, spread=False, **params).fit(self.rows)
            model.setRawPredictionCol("").setPredictionCol("").setProbabilityCol(
                "_chances"
            )
        return Classifier(
            kind,
            self.encoder,
            model,
            self.positives / self.row_count if self.row_count else 0.5,
        )


def encode_rows(
    df: DataFrame, encoder: FeatureEncoder, label_col: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Encode the label and features for a ``TrainingSet``, passing through the ``keep`` columns."""
    return encoder.transform(df).select(
        *map(quoted, keep), as_target(label_col), "features"
    )


def as_target(label_col: str) -> Column:
    """Cast the 0/1 label to double and alias it as ``TARGET_COLUMN``."""
    return (
        column(label_col)
        .cast("double")
        .alias(TARGET_COLUMN, metadata=_BINARY_LABEL_METADATA)
    )


def fit_classifier(
    train_df: DataFrame,
    roles: Roles,
    kind: str,
    encoder: FeatureEncoder | None = None,
    **params,
) -> Classifier:
    """Fit a ``logistic``, ``tree`` or ``forest`` model on the trainable rows of ``train_df``.

    If no ``encoder`` is given, one is fitted on the same rows.
    """
    validate_model_kind(kind)
    train_df = train_df.where(is_trainable(train_df, roles))
    encoder = encoder or FeatureEncoder.fit(train_df, roles)
    with TrainingSet.of(
        encoder, encode_rows(train_df, encoder, roles.label)
    ) as training_set:
        return training_set.fit(kind, **params)


def predicted_class(probability: Column) -> Column:
    """Return 1 where the probability exceeds 0.5, else 0."""
    return (probability > 0.5).cast("int")
