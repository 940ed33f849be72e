"""Modelling job: explore a cleaned telemetry table, then train and evaluate a classifier on it."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesieve.datasets.telemetry import LABEL, MONITORED_PAIRS, MONITORED_SETTINGS
from tablesieve.ml.classifiers import validate_model_kind, is_trainable
from tablesieve.ml.experiment import Experiment
from tablesieve.ml.splitting import assign_subsets
from tablesieve.operators.columns import Roles
from tablesieve.operators.rates import Crosstabs, with_class_share
from tablesieve.session import run_concurrently
from tablesieve.sources.readers import read_parquet
from tablesieve.sources.writers import write_parquet

Report = dict[str, DataFrame]

_EXAMPLE_ROWS = 5


def run_modelling(
    spark: SparkSession,
    cleaned_path: str,
    kind: str,
    output_path: str,
    key: str | None = None,
) -> Report:
    """Write a report on the cleaned table and a classifier of the given ``kind``, and return its tables by name.

    The tables are ``class_balance``, ``detection_rates``, a wide crosstab for each monitored column pair,
    ``scored_examples`` and ``metrics``. Rates are omitted for columns dropped during cleaning. The
    train/test split is based on the ``key`` column if given, and is random otherwise.
    """
    validate_model_kind(kind)
    cleaned = read_parquet(spark, cleaned_path)
    roles = Roles.by_type(cleaned, LABEL).without([key])
    trainable_df = cleaned.where(is_trainable(cleaned, roles))
    exploration_report, model_report = run_concurrently(
        spark,
        lambda: save_report(
            spark, _build_exploration_report(trainable_df), output_path
        ),
        lambda: save_report(
            spark,
            _build_model_report(assign_subsets(trainable_df, key), roles, kind),
            output_path,
        ),
    )
    return exploration_report | model_report


def save_report(spark: SparkSession, report: Report, output_path: str) -> Report:
    """Write each report table to a subdirectory named after it, and return the tables read back from storage."""
    writes = (
        partial(write_parquet, df, f"{output_path}/{name}", replace=True)
        for name, df in report.items()
    )
    return dict(zip(report, run_concurrently(spark, *writes), strict=True))


def _build_exploration_report(df: DataFrame) -> Report:
    """Compute the class balance and all detection rates from a single aggregation."""
    settings = [name for name in MONITORED_SETTINGS if name in df.columns]
    pairs = [pair for pair in MONITORED_PAIRS if set(pair) <= set(df.columns)]
    crosstabs = Crosstabs.count(
        df, [*pairs, *((name, name) for name in (LABEL, *settings))], LABEL
    )
    label = F.col("level_value").cast(df.schema[LABEL].dataType).alias(LABEL)
    return {
        "class_balance": with_class_share(
            crosstabs.one_way([LABEL]).select(label, "row_count")
        ),
        "detection_rates": crosstabs.one_way(settings),
        **crosstabs.wide_tables(pairs),
    }


def _build_model_report(df: DataFrame, roles: Roles, kind: str) -> Report:
    with Experiment.on(df, roles) as experiment:
        classifier = experiment.training.fit(kind)
        examples, metrics = run_concurrently(
            df.sparkSession,
            lambda: experiment.examples(classifier, _EXAMPLE_ROWS),
            lambda: experiment.metrics(classifier).drop("model_kind"),
        )
    return {
        "scored_examples": examples,
        "metrics": metrics.withColumn("feature_count", F.lit(len(roles.features))),
    }
