"""A detector implemented as a single ``pyspark.ml`` pipeline, from raw telemetry to decision tree scores."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesieve.datasets.telemetry import KEY, LABEL, REPAIRS, ROLES
from tablesieve.functions.text import concat_columns
from tablesieve.ml.classifiers import as_target, create_estimator, predicted_class
from tablesieve.ml.splitting import assign_subsets, subset
from tablesieve.ml.stages import Cleaner, Encoder
from tablesieve.operators.profiling import describe_table
from tablesieve.plans.detection import filter_complete_devices
from tablesieve.sources.readers import create_local_dataframe
from tablesieve.sources.writers import write_parquet

_SCORES_SCHEMA = (
    f"{KEY} string, subset string, {LABEL} bigint, joined_levels string, "
    "vector_size int, probability double, prediction int"
)


def build_detection_pipeline(kind: str = "tree") -> Pipeline:
    """Build a pipeline that screens, repairs, collapses and encodes features, then predicts the ``as_target`` label."""
    return Pipeline(
        stages=[Cleaner(ROLES, REPAIRS), Encoder(ROLES), create_estimator(kind)]
    )


def run_staged_model(devices: DataFrame, output_path: str) -> DataFrame:
    """Fit the pipeline on complete training devices, save it, and score all complete devices with the reloaded model.

    Writes the input ``schema`` and fitted ``model`` to ``output_path``. Skips fitting and scoring without training rows.
    """
    write_parquet(describe_table(devices), f"{output_path}/schema")
    complete_df = assign_subsets(filter_complete_devices(devices), KEY)
    train_df = subset(complete_df, "train")
    if train_df.isEmpty():
        return create_local_dataframe(devices.sparkSession, [], _SCORES_SCHEMA)
    build_detection_pipeline().fit(train_df.select("*", as_target(LABEL))).save(
        f"{output_path}/model"
    )
    return score_devices(PipelineModel.load(f"{output_path}/model"), complete_df)


def score_devices(model: PipelineModel, devices: DataFrame) -> DataFrame:
    """Score raw devices that have a ``subset`` column, returning their cleaned levels, vector size and prediction."""
    cleaner, encoder = (stage.fitted for stage in model.stages[:2])
    # The key is also a feature, so copy it to preserve the original value through the pipeline.
    scored = model.transform(devices.withColumn("_id", F.col(KEY)))
    probability = vector_to_array(F.col("probability"))[1]
    return scored.select(
        F.col("_id").alias(KEY),
        "subset",
        LABEL,
        concat_columns(cleaner.roles.categorical, "|").alias("joined_levels"),
        F.lit(encoder.size).alias("vector_size"),
        probability.alias("probability"),
    ).withColumn("prediction", predicted_class(F.col("probability")))
