"""Tests for the Cleaner and Encoder stages in Spark ML pipelines and cross-validation."""

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder

from tablesieve.ml.classifiers import as_target, fit_classifier, create_estimator
from tablesieve.ml.stages import Cleaner, Encoder
from tablesieve.operators.cleaner import TableCleaner
from tablesieve.operators.columns import Roles
from tablesieve.operators.repairs import RepairRules
from tablesieve.plans.detection import Detector
from tests.helpers import assert_same_rows, collect_sorted_rows

ROLES = Roles(["serial", "kind"], ["size"], "label")
REPAIRS = RepairRules(synonyms={"kind": {"0": ["4"]}})


@pytest.fixture(scope="module")
def raw(spark):
    return spark.range(600).selectExpr(
        "id",
        "string(id) AS serial",
        "string(id % 5) AS kind",
        "double(id % 7) AS size",
        "int(id % 5 % 4 = 0) AS label",
    )


def test_reloaded_pipeline_matches_detector_scores(raw, tmp_path):
    Pipeline(
        stages=[Cleaner(ROLES, REPAIRS), Encoder(ROLES), create_estimator("logistic")]
    ).save(f"{tmp_path}/unfitted")
    Pipeline.load(f"{tmp_path}/unfitted").fit(raw.select("*", as_target("label"))).save(
        f"{tmp_path}/fitted"
    )
    model = PipelineModel.load(f"{tmp_path}/fitted")
    scored_df = model.transform(raw.drop("label"))
    assert model.stages[1].fitted.slot_names == [
        "size",
        "kind=0",
        "kind=1",
        "kind=2",
        "kind=3",
    ]

    cleaner = TableCleaner.fit(raw, ROLES, REPAIRS)
    detector = Detector(
        cleaner, fit_classifier(cleaner.transform(raw), cleaner.roles, "logistic")
    )
    expected = collect_sorted_rows(
        detector.score(raw, keep=["id"]).select("id", "probability")
    )
    assert_same_rows(
        collect_sorted_rows(
            scored_df.select("id", vector_to_array(scored_df.probability)[1])
        ),
        expected,
    )


def test_cross_validation_tunes_screening_threshold(raw):
    cleaner = Cleaner(ROLES)
    pipeline = Pipeline(
        stages=[cleaner, Encoder(ROLES), DecisionTreeClassifier(maxDepth=2)]
    )
    grid = ParamGridBuilder().addGrid(cleaner.minShare, [0.5, 0.05]).build()
    evaluator = MulticlassClassificationEvaluator(metricName="accuracy")
    validator = CrossValidator(
        estimator=pipeline,
        estimatorParamMaps=grid,
        evaluator=evaluator,
        numFolds=2,
        seed=1,
    )
    cv_model = validator.fit(raw)
    assert cv_model.avgMetrics[0] < 0.7 and cv_model.avgMetrics[1] == 1
    assert cv_model.bestModel.stages[0].fitted.screening.dropped == {
        "serial": "id_like"
    }
