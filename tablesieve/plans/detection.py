"""Feature preparation for typed telemetry, and the malware detector that scores new reports."""

from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesieve.datasets.telemetry import (
    KEY,
    LABEL,
    MODEL_CATEGORICAL_COLUMNS,
    MODEL_ROLES,
    NUMERIC_COLUMNS,
    REPAIRS,
)
from tablesieve.functions.names import quoted
from tablesieve.ml.classifiers import (
    Classifier,
    validate_model_kind,
    fit_classifier,
    is_trainable,
)
from tablesieve.ml.encoding import FeatureEncoder
from tablesieve.ml.experiment import Experiment
from tablesieve.ml.indexing import CategoryIndex
from tablesieve.ml.splitting import assign_subsets, is_train, subset
from tablesieve.operators.cleaner import TableCleaner
from tablesieve.operators.collapsing import LevelCollapser, collapse_level_table
from tablesieve.operators.columns import Roles, select_features
from tablesieve.operators.levels import value_counts
from tablesieve.session import run_concurrently
from tablesieve.sources.scratch import checkpoint

_REPORT_ID_COLUMNS = (KEY, "received_at", "smart_screen")


def filter_complete_devices(devices: DataFrame) -> DataFrame:
    """Keep devices whose label is 0 or 1 and whose eight numeric features are all finite."""
    return devices.where(is_trainable(devices, MODEL_ROLES))


def model_table(devices: DataFrame) -> DataFrame:
    """Return the key, repaired and collapsed categorical features, numeric features and label of complete devices.

    Levels are retained based on their counts before repair, across all devices including incomplete ones.
    """
    return _prepare_devices(
        devices, TableCleaner.fit_unscreened(devices, MODEL_ROLES, REPAIRS)
    )


def select_model_columns(
    devices: DataFrame, categorical_cols: Sequence[str]
) -> DataFrame:
    """Build the model table with only the given categorical columns, so that only their levels are counted."""
    roles = Roles(categorical_cols, NUMERIC_COLUMNS, LABEL)
    return _prepare_devices(
        devices, TableCleaner.fit_unscreened(devices, roles, REPAIRS)
    )


def compute_level_rates(devices: DataFrame) -> DataFrame:
    """Compute the detection ``rate`` of each level in the model table, without building that table."""
    is_complete = is_trainable(devices, MODEL_ROLES)
    levels = _count_raw_levels(
        devices, complete=is_complete, detections=is_complete & (F.col(LABEL) == 1)
    )
    return (
        collapse_level_table(levels, REPAIRS)
        .where("complete > 0")
        .selectExpr(
            "column_name",
            "level_value",
            "complete AS row_count",
            "detections / complete AS rate",
        )
    )


def fit_train_level_index(devices: DataFrame) -> CategoryIndex:
    """Fit a category index on the model table's training rows, without building that table."""
    return CategoryIndex.from_levels(
        _collapse_train_levels(_count_raw_levels_with_train(devices)),
        MODEL_CATEGORICAL_COLUMNS,
    )


@dataclass(frozen=True)
class ModelInput:
    """The model ``table`` with its train/test split, its cleaner, and the training set's encoder and level counts."""

    table: DataFrame
    cleaner: TableCleaner
    encoder: FeatureEncoder
    train_levels: DataFrame

    @classmethod
    def fit(cls, devices: DataFrame) -> "ModelInput":
        """Fit the level collapser and the feature encoder in a single scan of ``devices``."""
        levels = _count_raw_levels_with_train(devices)
        collapser, encoder = run_concurrently(
            devices.sparkSession,
            lambda: LevelCollapser.from_levels(levels, MODEL_CATEGORICAL_COLUMNS),
            lambda: FeatureEncoder.from_levels(
                _collapse_train_levels(levels), MODEL_ROLES
            ),
        )
        cleaner = TableCleaner(MODEL_ROLES, REPAIRS, collapser)
        return cls(
            assign_subsets(_prepare_devices(devices, cleaner), KEY),
            cleaner,
            encoder,
            _collapse_train_levels(levels),
        )

    def experiment(
        self, train_only: bool = False
    ) -> AbstractContextManager[Experiment]:
        """Create an experiment on the table. Set ``train_only`` to skip test rows when only the model is needed."""
        table = subset(self.table, "train") if train_only else self.table
        return Experiment.on(table, MODEL_ROLES, [KEY], self.encoder)


@dataclass(frozen=True)
class Detector:
    """Everything needed to score raw telemetry: repair rules, retained levels, feature encoding and the model."""

    cleaner: TableCleaner
    classifier: Classifier

    @classmethod
    def fit(cls, devices: DataFrame, kind: str) -> "Detector":
        """Fit a detector on the model table's training rows."""
        validate_model_kind(kind)
        model_input = ModelInput.fit(devices)
        train_df = subset(model_input.table, "train")
        return cls(
            model_input.cleaner,
            fit_classifier(train_df, MODEL_ROLES, kind, model_input.encoder),
        )

    def score(
        self, reports: DataFrame, keep: Sequence[str] = _REPORT_ID_COLUMNS
    ) -> DataFrame:
        """Return the ``keep`` columns unchanged, followed by ``scored``, ``probability`` and ``prediction``.

        Reports with a non-finite numeric feature are retained but not scored.
        """
        inputs = reports.select(
            F.struct(*map(quoted, keep)).alias("_kept"), *self.cleaner.roles.features
        )
        scored = self.classifier.predict(self.cleaner.prepare(inputs))
        return scored.select(
            "_kept.*",
            F.isnotnull("probability").alias("scored"),
            "probability",
            "prediction",
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the detector to a new directory."""
        self.cleaner.save(spark, f"{path}/cleaner")
        self.classifier.save(spark, f"{path}/classifier")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Detector":
        """Load a detector written by ``save``. The training data is not required."""
        return cls(
            TableCleaner.load(spark, f"{path}/cleaner"),
            Classifier.load(spark, f"{path}/classifier"),
        )


def _prepare_devices(devices: DataFrame, cleaner: TableCleaner) -> DataFrame:
    return cleaner.prepare(
        select_features(filter_complete_devices(devices), cleaner.roles, keep=[KEY])
    )


def _count_raw_levels(devices: DataFrame, **conditions: Column) -> DataFrame:
    """Count rows per level of the model's categorical columns, with an additional count for each condition."""
    count_exprs = {name: F.count_if(name) for name in conditions}
    return checkpoint(
        value_counts(
            devices.withColumns(conditions),
            MODEL_CATEGORICAL_COLUMNS,
            measures=count_exprs,
        )
    )


def _count_raw_levels_with_train(devices: DataFrame) -> DataFrame:
    is_train_row = is_trainable(devices, MODEL_ROLES) & is_train(KEY)
    return _count_raw_levels(
        devices, train=is_train_row, positives=is_train_row & (F.col(LABEL) == 1)
    )


def _collapse_train_levels(raw_levels: DataFrame) -> DataFrame:
    collapsed = collapse_level_table(raw_levels, REPAIRS).where("train > 0")
    return collapsed.selectExpr(
        "column_name", "level_value", "train AS row_count", "positives"
    )
