"""Test the two-model uplift estimator, its base learners and feature importance."""

import math
import re
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql.functions import col, spark_partition_id

from liftwright.errors import EmptyArmError
from liftwright.models import baselines, importance
from liftwright.models.baselines import build_ridge_logistic
from liftwright.models.boosting import SCORING_CONFIG, SCREENING_CONFIG, fit_boosted
from liftwright.models.two_model import TwoModelUplift, UpliftEvaluator
from liftwright.operators.arms import ARM_FLAGS
from liftwright.plans.campaign_data import CampaignData
from liftwright.sources.storage import create_small_dataframe
from tests.support import assert_same_table, collect_by_key, collect_sorted_rows

MODEL_FEATURE_NAMES = ("gender_M", "age", "first_issue_year", "purch_sum_max")
FAST_SCORING = replace(SCORING_CONFIG, n_estimators=6)


@pytest.fixture(scope="module")
def folds(spark, campaign_dir):
    return CampaignData.read(
        spark, campaign_dir, MODEL_FEATURE_NAMES, folds=True
    ).labelled


def test_preset_configs_set_classifier_params(spark):
    def get_params(classifier):
        names = (
            "maxIter",
            "stepSize",
            "maxDepth",
            "minInstancesPerNode",
            "subsamplingRate",
            "featureSubsetStrategy",
        )
        return [classifier.getOrDefault(name) for name in (*names, "maxBins", "seed")]

    assert get_params(SCORING_CONFIG.classifier()) == [
        200,
        0.03,
        4,
        3,
        0.8,
        "0.8",
        416,
        42,
    ]
    assert get_params(SCREENING_CONFIG.classifier()) == [
        100,
        0.1,
        5,
        20,
        1.0,
        "1.0",
        255,
        42,
    ]


def test_partition_count_per_arm_is_configurable(folds):
    class PartitionCounter(baselines.SegmentRateEstimator):
        def _fit(self, dataset):
            return dataset.select(spark_partition_id()).distinct().count()

    assert TwoModelUplift(PartitionCounter(), MODEL_FEATURE_NAMES, tasks=5).fit(
        folds
    ).arms == {"treated": 5, "control": 5}


def test_segment_rates_are_unchanged_above_broadcast_limit(
    folds, monkeypatch, many_ranges
):
    estimator = TwoModelUplift(baselines.SegmentRateEstimator(), ["age"])
    expected_df = estimator.fit(folds).transform(folds)
    monkeypatch.setattr(baselines, "_MAX_BROADCAST_SEGMENTS", 50)
    model = estimator.fit(folds)
    assert all(
        0 < arm_model.large.count() <= 50 and arm_model.small.count()
        for arm_model in model.arms.values()
    )
    assert_same_table(model.transform(folds), expected_df)


@pytest.mark.parametrize("arm", ARM_FLAGS)
def test_fit_with_empty_arm_raises(folds, arm):
    with pytest.raises(EmptyArmError, match=arm):
        fit_boosted(
            folds.filter(col("treatment_flg") != ARM_FLAGS[arm]),
            MODEL_FEATURE_NAMES,
            FAST_SCORING,
        )


def test_model_without_features_predicts_constant_probability_per_arm(folds):
    assert (
        fit_boosted(folds, [], FAST_SCORING)
        .transform(folds)
        .select("p_treated", "p_control")
        .distinct()
        .count()
        == 1
    )


def test_logistic_model_on_single_class_arm_predicts_that_class(folds):
    single_class_df = folds.withColumn("target", col("treatment_flg"))
    scores_df = (
        TwoModelUplift(build_ridge_logistic(), MODEL_FEATURE_NAMES)
        .fit(single_class_df)
        .transform(folds)
    )
    assert collect_sorted_rows(
        scores_df.select("p_treated", "p_control", "uplift").distinct()
    ) == [(1.0, 0.0, 1.0)]


def test_mllib_can_tune_base_learner_for_uplift(folds):
    tree = DecisionTreeClassifier()
    param_grid = ParamGridBuilder().addGrid(tree.maxDepth, [0, 1]).build()
    grid_search = TrainValidationSplit(
        estimator=TwoModelUplift(tree, ["age"]),
        estimatorParamMaps=param_grid,
        evaluator=UpliftEvaluator(),
        seed=1,
    )
    assert grid_search.fit(folds).bestModel.arms["treated"].depth == 1


def test_single_tree_gain_matches_mllib_importance(spark, folds):
    model = fit_boosted(
        folds, MODEL_FEATURE_NAMES, replace(FAST_SCORING, n_estimators=1)
    )
    ranked = collect_by_key(
        importance.rank_by_gain(importance.compute_feature_importance(spark, model)),
        "arm",
        "feature",
    )
    for arm, ensemble in model.arms.items():
        weights = [ranked[arm, name].weight for name in MODEL_FEATURE_NAMES]
        assert weights == pytest.approx(ensemble.featureImportances.toArray())
        assert math.fsum(weights) == pytest.approx(1)
    assert ranked["treated", "age"]["rank"] == 1


def test_model_without_splits_has_zero_importance(spark, folds):
    model = fit_boosted(
        folds, ["first_issue_year"], replace(FAST_SCORING, n_estimators=2)
    )
    ranked_df = importance.rank_by_gain(
        importance.compute_feature_importance(spark, model)
    )
    assert collect_sorted_rows(ranked_df) == [
        ("control", "first_issue_year", 0.0, 1),
        ("treated", "first_issue_year", 0.0, 1),
    ]


@pytest.fixture
def usage(spark):
    splits = {"treated": {"x": 3, "y": 0, "z": 0}, "control": {"x": 0, "y": 1, "z": 0}}
    rows = [
        (arm, name, count)
        for arm, counts in splits.items()
        for name, count in counts.items()
    ]
    return create_small_dataframe(
        spark, rows, "arm string, feature string, splits long"
    )


def test_feature_is_selected_if_used_by_either_arm(usage):
    assert collect_sorted_rows(importance.flag_used_features(usage)) == [
        ("x", 3, 0, True),
        ("y", 0, 1, True),
        ("z", 0, 0, False),
    ]


def test_feature_in_both_top_and_bottom_is_listed_twice(usage):
    extremes_df = (
        importance.top_and_bottom_features(usage, count=2)
        .filter("arm = 'control'")
        .drop("arm")
    )
    assert collect_sorted_rows(extremes_df) == [
        (1, "most", "y", 1),
        (2, "least", "x", 0),
        (2, "most", "x", 0),
        (3, "least", "z", 0),
    ]
