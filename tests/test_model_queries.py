"""Tests for the model training queries, using held-out accuracy and NumPy reference implementations."""

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
import pytest

from tablesieve.datasets.telemetry import (
    KEY,
    LABEL,
    MODEL_CATEGORICAL_COLUMNS,
    NUMERIC_COLUMNS,
)
from tablesieve.plans.detection import Detector
from tablesieve.queries import (
    devices_sql,
    listings,
    models,
    models_sql,
    reports,
    streams,
    telemetry,
    telemetry_sql,
)
from tablesieve.queries.tables import load_table
from tests.helpers import run_sql

MODEL_QUERIES = [
    models.logistic_predictions,
    models.tree_predictions,
    models.forest_predictions,
    models.compare_models,
    models.tune_tree,
    models.recall_threshold_curve,
    models.logistic_coefficients,
    models.tree_nodes,
    models.forest_feature_importance,
    models.detection_explore_and_model,
    models.detection_staged_model,
    models.detection_select_features,
    reports.reports_score,
    streams.stream_reports_score,
    listings.listings_accident_model,
    telemetry.telemetry_clean_and_model,
]

# These queries read raw line tables, which only have enough training rows at the largest scale.
LINE_QUERIES = MODEL_QUERIES[-2:]


def sql_to_pandas(sql: str, data_dir: str) -> pd.DataFrame:
    columns, rows = run_sql(sql, data_dir)
    return pd.DataFrame(rows, columns=columns)


def majority_class_fraction(labels) -> float:
    return max(np.mean(labels), 1 - np.mean(labels))


@pytest.fixture(scope="module")
def result(spark, small_dir, large_dir, odd_dir, empty_dir):
    """Yield a lookup for query results on regular, edge-case or empty tables. Models are fitted in a thread pool."""

    def run_query(query, tables):
        default_dir = large_dir if query in LINE_QUERIES else small_dir
        return query(
            spark, {"ordinary": default_dir, "odd": odd_dir, "empty": empty_dir}[tables]
        ).toPandas()

    pool = ThreadPoolExecutor(4)
    cases = [
        (query, tables)
        for tables in ("ordinary", "odd", "empty")
        for query in MODEL_QUERIES
    ]
    futures = {case: pool.submit(run_query, *case) for case in cases}
    yield lambda query, tables="ordinary": futures[query, tables].result()
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def devices(small_dir) -> pd.DataFrame:
    """Return the model table with each device's train/test assignment, computed by the reference SQL."""
    subsets = sql_to_pandas(models_sql.DEVICES_TRAIN_TEST_SPLIT, small_dir)[
        [KEY, "subset"]
    ]
    return (
        sql_to_pandas(devices_sql.DEVICES_MODEL_TABLE, small_dir)
        .merge(subsets)
        .set_index(KEY)
        .sort_index()
    )


@pytest.fixture(scope="module")
def train(devices) -> tuple[pd.DataFrame, np.ndarray]:
    """Return the training features, with categoricals one-hot encoded, and their labels."""
    train_df = devices[devices.subset == "train"]
    dummies = pd.get_dummies(train_df[list(MODEL_CATEGORICAL_COLUMNS)], prefix_sep="=")
    return (
        train_df[list(NUMERIC_COLUMNS)].join(dummies).astype(float),
        train_df[LABEL].to_numpy(),
    )


@pytest.fixture(scope="module")
def baseline(devices) -> float:
    return majority_class_fraction(devices[devices.subset == "test"][LABEL])


@pytest.mark.parametrize(
    ("query", "margin"),
    [
        (models.logistic_predictions, 0.1),
        (models.tree_predictions, 0.08),
        (models.forest_predictions, 0.06),
        (models.detection_staged_model, 0.08),
    ],
)
def test_predictions_beat_majority_class_baseline(
    result, devices, baseline, query, margin
):
    scored_df = result(query).set_index(KEY).sort_index()
    assert scored_df[["subset", LABEL]].equals(devices[["subset", LABEL]])
    assert (
        scored_df.probability.between(0, 1).all()
        and (scored_df.prediction == (scored_df.probability > 0.5)).all()
    )
    test_df = scored_df[scored_df.subset == "test"]
    assert (test_df.prediction == test_df[LABEL]).mean() >= baseline + margin


@pytest.mark.parametrize(
    "query", [models.tree_predictions, models.detection_staged_model]
)
def test_tree_probabilities_equal_mean_training_label_per_leaf(result, query):
    scored_df = result(query)
    label_means = (
        scored_df[scored_df.subset == "train"].groupby("probability")[LABEL].mean()
    )
    assert scored_df.probability.nunique() <= 32 and np.allclose(
        label_means.index, label_means
    )


def test_compared_models_use_same_train_test_split(result, devices, baseline):
    metrics = result(models.compare_models)
    assert len(metrics.groupby(["model_kind", "subset"])) == len(metrics) == 6
    for row in metrics.itertuples():
        labels = devices[devices.subset == row.subset][LABEL]
        assert row.tp + row.fp + row.tn + row.fn == row.row_count == len(labels)
        assert row.tp + row.fn == row.positives == labels.sum()
        assert (
            row.weighted_recall == (row.tp + row.tn) / row.row_count >= baseline + 0.06
        )


def test_features_are_selected_by_mutual_information(result, devices, baseline):
    train_df, test_df = (devices[devices.subset == name] for name in ("train", "test"))

    def compute_mutual_information(name):
        joint = pd.crosstab(train_df[name], train_df[LABEL], normalize=True).to_numpy()
        marginal_product = np.outer(joint.sum(axis=1), joint.sum(axis=0))
        return (
            joint[joint > 0] * np.log2(joint[joint > 0] / marginal_product[joint > 0])
        ).sum()

    ranking = sorted(
        MODEL_CATEGORICAL_COLUMNS,
        key=lambda name: (-round(compute_mutual_information(name), 9), name),
    )
    trials = result(models.detection_select_features)
    assert sorted(trials.keep_count) == [5, 10, 20, 34]
    for row in trials.itertuples():
        selected = ranking[: row.keep_count]
        assert (row.selected_columns, row.slot_count) == (
            "|".join(selected),
            8 + train_df[selected].nunique().sum(),
        )
        assert (row.test_rows, row.positives) == (len(test_df), test_df[LABEL].sum())
        assert row.test_accuracy == (row.tp + row.tn) / row.test_rows >= baseline + 0.1


def test_tuning_evaluates_only_best_depth_on_test_set(result, devices, baseline):
    trials = result(models.tune_tree).set_index("max_depth").sort_index()
    best = trials.cv_accuracy.idxmax()
    assert list(trials.index) == [3, 5, 8] and list(trials.index[trials.chosen]) == [
        best
    ]
    assert (
        list(trials.test_accuracy.dropna().index) == [best]
        and trials.test_accuracy[best] >= baseline + 0.08
    )
    assert set(trials.train_rows + trials.test_rows) == {len(devices)}


def test_threshold_curve_counts_match_logistic_predictions(result):
    test_df = result(models.logistic_predictions).query("subset == 'test'")
    curve = result(models.recall_threshold_curve).set_index("threshold_pct")
    assert sorted(curve.index) == list(range(0, 101, 5))
    for threshold_pct, point in curve.iterrows():
        flagged_labels = test_df[test_df.probability >= threshold_pct / 100][LABEL]
        assert (point.tp, point.fp) == (
            flagged_labels.sum(),
            len(flagged_labels) - flagged_labels.sum(),
        )
    assert curve.positive_recall[50] >= curve.fp[50] / curve.negatives[50] + 0.25


def test_logistic_loss_matches_newton_method_optimum(result, train):
    features, labels = train
    coef_df = result(models.logistic_coefficients).set_index("feature_name")
    assert sorted(coef_df.index) == sorted([*features.columns, "intercept"])
    feature_stds = features.std()
    assert np.allclose(coef_df.feature_std[features.columns], feature_stds)

    design = np.column_stack([features / feature_stds, np.ones(len(labels))])
    penalty = np.append(np.full(len(feature_stds), 0.01), 0)

    def objective(weights):
        log_odds = design @ weights
        return (
            np.mean(np.logaddexp(0, log_odds) - labels * log_odds)
            + penalty @ weights**2 / 2
        )

    newton_weights = np.zeros(design.shape[1])
    for _ in range(10):
        probs = 1 / (1 + np.exp(-design @ newton_weights))
        hessian = (design.T * (probs * (1 - probs))) @ design / len(labels) + np.diag(
            penalty
        )
        newton_weights -= np.linalg.solve(
            hessian,
            design.T @ (probs - labels) / len(labels) + penalty * newton_weights,
        )
    fitted_weights = np.append(
        coef_df.coefficient[features.columns] * feature_stds,
        coef_df.coefficient["intercept"],
    )
    assert (
        objective(newton_weights)
        <= objective(fitted_weights)
        <= objective(newton_weights) * 1.0001
    )


def test_tree_split_rules_reproduce_node_counts(result, train):
    features, labels = train
    node_masks = {1: np.ones(len(labels), bool)}
    for node in result(models.tree_nodes).sort_values("node_id").itertuples():
        mask = node_masks.pop(node.node_id)
        assert (node.train_rows, node.positives) == (
            mask.sum(),
            labels[mask].sum(),
        ) and 0 < node.node_id < 64
        if node.feature_name is not None:
            left_mask = features[node.feature_name].to_numpy() <= node.threshold
            node_masks |= {
                2 * node.node_id: mask & left_mask,
                2 * node.node_id + 1: mask & ~left_mask,
            }
    assert not node_masks


def test_root_split_impurity_does_not_exceed_best_one_hot_split(result, train):
    features, labels = train

    def compute_impurity(left_mask):
        return sum(
            mask.sum() * labels[mask].var()
            for mask in (left_mask, ~left_mask)
            if mask.any()
        )

    root = result(models.tree_nodes).set_index("node_id").loc[1]
    min_impurity = min(
        compute_impurity(features[name].to_numpy() == 0)
        for name in features.columns
        if "=" in name
    )
    assert (
        compute_impurity(features[root.feature_name].to_numpy() <= root.threshold)
        <= min_impurity + 1e-9
    )


def test_forest_assigns_high_importance_to_security_settings(result, train):
    ranking = result(models.forest_feature_importance).set_index("column_name")
    assert len(ranking) == 42 and ranking.slot_count.sum() == train[0].shape[1]
    assert ranking.importance.min() >= 0 and ranking.importance.sum() == pytest.approx(
        1
    )
    assert (
        ranking.importance[
            ["smart_screen", "av_products_installed", "av_product_states_identifier"]
        ].sum()
        >= 0.3
    )


def test_modelling_job_evaluates_saved_model_table(result, devices, baseline):
    metrics = result(models.detection_explore_and_model).set_index("subset")
    assert metrics.row_count.to_dict() == devices.subset.value_counts().to_dict()
    assert (metrics.positive_recall == metrics.tp / metrics.positives).all()
    assert metrics.weighted_recall["test"] >= baseline + 0.08


@pytest.mark.parametrize("query", [reports.reports_score, streams.stream_reports_score])
class TestReportScores:
    @pytest.mark.parametrize("tables", ["ordinary", "odd"])
    def test_returns_all_reports_and_scores_those_with_finite_features(
        self, result, small_dir, odd_dir, query, tables
    ):
        output = result(query, tables)
        source = sql_to_pandas(
            "SELECT * FROM device_reports", odd_dir if tables == "odd" else small_dir
        )
        source["scored"] = np.isfinite(source[list(NUMERIC_COLUMNS)].astype(float)).all(
            axis=1
        )
        actual, expected = (
            df[[KEY, "received_at", "smart_screen", "scored"]].astype(str)
            for df in (output, source)
        )
        assert sorted(actual.values.tolist()) == sorted(expected.values.tolist())
        assert output.probability.notna().equals(
            output.scored
        ) and output.prediction.notna().equals(output.scored)

    def test_unprotected_machines_score_higher(self, result, query):
        scored_df = result(query)
        is_unprotected = scored_df.smart_screen == "NotConfigured"
        assert (
            scored_df.probability[is_unprotected].mean()
            >= scored_df.probability[~is_unprotected].mean() + 0.2
        )


def test_report_and_device_scores_match_for_same_features(spark, result, small_dir):
    devices_df = load_table(spark, small_dir, "devices")
    report_scores = (
        Detector.fit(devices_df, "logistic")
        .score(devices_df, keep=[KEY])
        .toPandas()
        .set_index(KEY)
    )
    device_scores = result(models.logistic_predictions).set_index(KEY)
    assert np.allclose(
        report_scores.probability[device_scores.index],
        device_scores.probability,
        rtol=1e-9,
    )


def test_accident_model_meets_minimum_auc_on_test_set(result):
    scored_df = result(listings.listings_accident_model)
    test_df = scored_df[scored_df.subset == "test"]
    positives = test_df.has_accidents.sum()
    rank_sum = test_df.probability.rank()[test_df.has_accidents == 1].sum()
    roc_auc = (rank_sum - positives * (positives + 1) / 2) / (
        positives * (len(test_df) - positives)
    )
    assert scored_df.line_id.is_unique and roc_auc >= 0.72


def test_raw_telemetry_pipeline_end_to_end(result, large_dir):
    labels = sql_to_pandas(
        f"SELECT {LABEL} FROM ({telemetry_sql.TELEMETRY_CLEAN}) WHERE {LABEL} IN (0, 1)",
        large_dir,
    )[LABEL]
    metrics = result(telemetry.telemetry_clean_and_model).set_index("subset")
    assert set(metrics.total_rows) == {metrics.row_count.sum()} == {len(labels)}
    assert (
        set(metrics.total_positives)
        == {(metrics.tp + metrics.fn).sum()}
        == {labels.sum()}
    )
    assert (
        abs(metrics.row_count["train"] - 0.6 * len(labels)) <= 2.5 * len(labels) ** 0.5
    )
    test = metrics.loc["test"]
    assert (
        test.weighted_recall
        >= max(test.tp + test.fn, test.tn + test.fp) / test.row_count + 0.08
    )


@pytest.mark.parametrize(
    "query",
    [models.logistic_predictions, models.tree_predictions, models.forest_predictions],
)
def test_scores_exactly_the_complete_devices_in_edge_case_tables(
    result, odd_dir, query
):
    scored_df = result(query, "odd")
    assert sorted(scored_df[KEY]) == sorted(
        sql_to_pandas(devices_sql.DEVICES_MODEL_TABLE, odd_dir)[KEY]
    )
    assert scored_df.probability.between(0, 1).all()


@pytest.mark.parametrize("query", MODEL_QUERIES)
def test_output_columns_are_unchanged_for_edge_case_and_empty_tables(result, query):
    assert (
        list(result(query, "odd").columns)
        == list(result(query, "empty").columns)
        == list(result(query).columns)
    )
    assert not result(query, "odd").empty
