"""Unit tests for the ML components, using small tables with known expected results."""

import math

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.pipeline import Pipeline
from pyspark.sql import functions as F

from tablesieve.ml import evaluation, inspection, splitting, tuning
from tablesieve.ml.classifiers import (
    MODEL_KINDS,
    TARGET_COLUMN,
    Classifier,
    fit_classifier,
    predicted_class,
)
from tablesieve.ml.encoding import FeatureEncoder
from tablesieve.ml.experiment import Experiment, train_and_evaluate
from tablesieve.ml.indexing import CategoryIndex, index_categories
from tablesieve.operators.columns import Roles
from tests.helpers import collect_sorted_rows, table, values_of

ROLES = Roles(["kind", "noise"], ["size"], "label")


@pytest.fixture(scope="module")
def planted(spark):
    """Return synthetic data labelled 1 when kind is 0 or size is at least 20, with about 10% of labels flipped."""
    features_df = spark.range(3000).selectExpr(
        "id",
        "string(id % 4) AS kind",
        "string(abs(hash(id, 1)) % 5) AS noise",
        "double(abs(hash(id)) % 30) AS size",
    )
    return features_df.selectExpr(
        "*", "int((kind = '0' OR size >= 20) <> (abs(hash(id, 2)) % 10 = 0)) AS label"
    )


@pytest.mark.parametrize("key", ["id", None])
def test_splits_are_disjoint_complete_and_near_target_ratio(spark, key):
    train_ids, test_ids = map(
        values_of, splitting.train_test_split(spark.range(5000), key)
    )
    assert (
        sorted(train_ids + test_ids) == list(range(5000))
        and abs(len(train_ids) - 3000) < 150
    )


def test_keyed_split_is_independent_of_partitioning(spark):
    df = spark.range(500)
    assert collect_sorted_rows(
        splitting.assign_subsets(df.repartition(7), "id")
    ) == collect_sorted_rows(splitting.assign_subsets(df, "id"))


def test_levels_are_indexed_by_frequency_then_lexicographically(spark, join_strategy):
    index = CategoryIndex.fit(
        table(spark, "x string", *"ccbba", None, None, None), ["x"]
    )
    test_df = table(spark, "x string", *"bcaz", None)
    assert collect_sorted_rows(index.transform(test_df)) == [
        (None, 3),
        ("a", 2),
        ("b", 0),
        ("c", 1),
        ("z", 3),
    ]
    one_hot_df = index.one_hot(test_df, keep=["x"]).drop("column_name")
    assert collect_sorted_rows(one_hot_df) == [
        (None, 3, None),
        ("a", 3, 2),
        ("b", 3, 0),
        ("c", 3, 1),
        ("z", 3, None),
    ]


def test_tied_integer_levels_are_ordered_as_strings(spark):
    assert collect_sorted_rows(
        index_categories(table(spark, "x int", 9, 10), ["x"])
    ) == [(9, 1), (10, 0)]


def test_feature_vectors_match_mllib_pipeline(spark):
    schema = "kind string, noise string, size double"
    train_df = table(
        spark,
        schema,
        ("c", "y", 1.5),
        ("c", "x", 0.0),
        ("b", "x", -2.0),
        ("b", "x", 3.0),
        ("a", None, 4.0),
    )
    df = train_df.union(table(spark, schema, ("z", "x", 0.0), (None, "?", 7.0)))
    stages = [
        StringIndexer(
            inputCols=["kind", "noise"], outputCols=["k", "n"], handleInvalid="keep"
        ),
        OneHotEncoder(inputCols=["k", "n"], outputCols=["kv", "nv"]),
        VectorAssembler(inputCols=["size", "kv", "nv"], outputCol="expected"),
    ]
    encoder = FeatureEncoder.fit(train_df, ROLES)
    encoded = encoder.one_hot_encode(
        encoder.transform(Pipeline(stages=stages).fit(train_df).transform(df))
    ).collect()
    assert encoder.slot_names == [
        "size",
        "kind=b",
        "kind=c",
        "kind=a",
        "noise=x",
        "noise=y",
    ]
    assert (
        all(
            row.features == row.expected and row.kind_one_hot == row.kv
            for row in encoded
        )
        and len(encoded) == 7
    )


def test_empty_string_is_a_level_but_null_is_not(spark):
    df = table(spark, "x string", "", None)
    encoded_df = FeatureEncoder.fit(df, Roles(["x"], [], "label")).transform(df)
    assert [list(vector) for vector in values_of(encoded_df, "features")] == [
        [1.0],
        [0.0],
    ]


def test_large_vocabulary_stays_distributed_and_encodes_correctly(spark, tmp_path):
    train_df = spark.range(270_002).selectExpr(
        "lpad(least(id, 269999), 6, '0') AS kind", "id % 2 AS noise", "7 AS size"
    )
    FeatureEncoder.fit(train_df, ROLES).save(spark, str(tmp_path))
    encoder = FeatureEncoder.load(spark, str(tmp_path))
    assert (encoder.size, list(encoder.inline)) == (270_003, ["noise"])
    test_df = table(
        spark,
        "kind string, noise int, size int",
        ("000000", 1, 7),
        ("269999", 0, 7),
        ("new", None, 7),
    )
    encoded = sorted(encoder.transform(test_df).collect())
    assert [row.features.indices.tolist() for row in encoded] == [
        [0, 2, 270_002],
        [0, 1, 270_001],
        [0],
    ]
    assert list(encoded[0].asDict()) == [*test_df.columns, "features"]


def test_stored_and_inline_vocabularies_encode_identically(planted, monkeypatch):
    inline_encoder = FeatureEncoder.fit(planted, ROLES)
    monkeypatch.setattr("tablesieve.ml.encoding.INLINE_BYTES", 0)
    stored_encoder = FeatureEncoder.fit(planted, ROLES)
    assert (
        not stored_encoder.inline
        and stored_encoder.slot_names == inline_encoder.slot_names
    )
    assert collect_sorted_rows(
        stored_encoder.only(["noise"]).transform(planted)
    ) == collect_sorted_rows(inline_encoder.only(["noise"]).transform(planted))


def test_metrics_match_mllib_evaluator(spark):
    outcomes = [(1.0, 1.0)] * 2 + [(1.0, 0.0)] * 2 + [(0.0, 0.0)] * 5 + [(0.0, 1.0)]
    df = table(spark, "label double, prediction double", *outcomes)
    metrics = evaluation.evaluate(df, "label").first()
    assert (
        metrics.tp,
        metrics.fp,
        metrics.tn,
        metrics.fn,
        metrics.positive_recall,
    ) == (2, 1, 5, 2, 0.5)
    mllib_names = {
        "weighted_precision": "weightedPrecision",
        "weighted_recall": "weightedRecall",
        "weighted_f1": "f1",
    }
    for name, mllib_name in (mllib_names | {"accuracy": "accuracy"}).items():
        assert metrics[name] == pytest.approx(
            MulticlassClassificationEvaluator(metricName=mllib_name).evaluate(df)
        )


def test_threshold_curve_uses_inclusive_thresholds(spark):
    scored_df = table(
        spark, "label int, probability double", (1, 0.35), (0, 0.35), (1, 0.0)
    )
    assert collect_sorted_rows(
        evaluation.threshold_curve(scored_df, "label", [0, 35, 40])
    ) == [
        (0, 2, 1, 2, 1, 1.0, 2 / 3),
        (35, 2, 1, 1, 1, 0.5, 0.5),
        (40, 2, 1, 0, 0, 0.0, None),
    ]


@pytest.mark.parametrize("kind", MODEL_KINDS)
def test_reloaded_model_predicts_synthetic_labels(spark, planted, kind, tmp_path):
    train_df, test_df = splitting.train_test_split(planted, "id")
    fit_classifier(train_df, ROLES, kind).save(spark, str(tmp_path))
    classifier = Classifier.load(spark, str(tmp_path))
    assert (
        evaluation.evaluate(classifier.predict(test_df), "label").first().accuracy > 0.8
    )

    sizes = [1.0, None, math.nan, math.inf]
    edge_case_df = table(
        spark,
        "kind string, noise string, size double",
        *[("unseen", None, size) for size in sizes],
    )
    assert [
        row.prediction is None for row in classifier.predict(edge_case_df).collect()
    ] == [False, True, True, True]


def test_train_and_evaluate_rejects_unknown_model_kind(planted):
    with pytest.raises(ValueError, match="unknown model kind"):
        train_and_evaluate(planted, ROLES, "svm")


@pytest.mark.parametrize(
    ("condition", "chance"), [("label = 1", 1.0), ("label = 0", 0.0), ("false", 0.5)]
)
def test_predicts_base_rate_for_single_class_or_empty_training_set(
    planted, condition, chance
):
    classifier = fit_classifier(planted.where(condition), ROLES, "tree")
    assert set(values_of(classifier.predict(planted), "probability")) == {chance}


def test_no_data_leakage_from_test_set(planted):
    split_df = splitting.assign_subsets(planted, "id")
    perturbed_df = split_df.withColumns(
        {
            "label": F.expr("if(subset = 'test', 1 - label, label)"),
            "noise": F.expr("if(subset = 'test', 'only in test', noise)"),
        }
    )
    results = []
    for df in (split_df, perturbed_df):
        with Experiment.on(df, ROLES, keep=["id"]) as experiment:
            scored_df = experiment.predictions(experiment.training.fit("forest"))
        results.append(
            (
                experiment.training.encoder,
                collect_sorted_rows(splitting.subset(scored_df, "train")),
            )
        )
        assert not experiment.training.rows.is_cached
    assert results[0] == results[1]


def test_random_split_is_stable_after_unpersist(planted):
    with Experiment.on(
        splitting.assign_subsets(planted), ROLES, keep=["id"]
    ) as experiment:
        tree = experiment.training.fit("tree")
        predictions_before = collect_sorted_rows(experiment.predictions(tree))
        experiment.training.rows.unpersist(blocking=True)
        assert collect_sorted_rows(experiment.predictions(tree)) == predictions_before


def test_train_and_evaluate_reports_both_subsets(planted):
    metrics = {
        row.subset: row for row in train_and_evaluate(planted, ROLES, "tree").collect()
    }
    assert (
        metrics["train"].row_count + metrics["test"].row_count == 3000
        and metrics["test"].accuracy > 0.85
    )


def test_depth_accuracies_from_single_tree_match_separately_fitted_trees(planted):
    holdout = F.col("id") % 3 == 0
    with Experiment.on(
        splitting.assign_subsets(planted, "id"), ROLES, keep=["id"]
    ) as experiment:
        training = experiment.training
        for depth, accuracy in tuning.depth_accuracies(
            training, holdout, [1, 2, 5, 8]
        ).items():
            scored_df = (
                training.where(~holdout)
                .fit("tree", maxDepth=depth)
                .score(training.rows.where(holdout), "p")
            )
            scored_df = scored_df.withColumn("prediction", predicted_class(F.col("p")))
            assert accuracy == pytest.approx(
                evaluation.evaluate(scored_df, TARGET_COLUMN).first().accuracy
            )


def test_column_importances_rank_predictive_columns_above_noise(spark, planted):
    ranking = inspection.column_importances(
        spark, fit_classifier(planted, ROLES, "forest")
    ).collect()
    assert {row.column_name: row.slot_count for row in ranking} == {
        "size": 1,
        "kind": 4,
        "noise": 5,
    }
    assert ranking[-1].column_name == "noise" and sum(
        row.importance for row in ranking
    ) == pytest.approx(1)
