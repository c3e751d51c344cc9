"""Test the training jobs on a synthetic campaign with a known treatment effect. Most tests need only a few trees."""

import csv
import math
from dataclasses import replace

import numpy as np
import pytest

from liftwright.errors import UnknownClientError
from liftwright.features.catalog import ALL_FEATURES
from liftwright.models.boosting import SCORING_CONFIG, SCREENING_CONFIG
from liftwright.models.two_model import load_models
from liftwright.plans import features, selection, targeting
from liftwright.streaming.campaign import stream_score_clients
from tests.samples import make_campaign_tables
from tests.support import (
    collect_by_key,
    collect_sorted_rows,
    write_tables,
)

FAST_SCORING = replace(SCORING_CONFIG, n_estimators=4)
FAST_SCREENING = replace(SCREENING_CONFIG, n_estimators=3)
STAMP = "2019-03-26-09"
METRIC_COLUMNS = ("k_treated", "k_control", "treated_rate", "control_rate", "score")

TABLES = make_campaign_tables()
CARDHOLDER_IDS = {row[0] for row in TABLES["cardholders"]}
TEST_CLIENT_IDS = {client_id for (client_id,) in TABLES["uplift_test"]}


def approx_metrics(row):
    return pytest.approx([row[name] for name in METRIC_COLUMNS])


def test_feature_importance_reports_are_consistent(spark, campaign_dir, tmp_path):
    splits = collect_by_key(
        selection.split_importance(spark, campaign_dir, settings=FAST_SCREENING),
        "arm",
        "feature",
    )
    assert len(splits) == 198
    for arm in ("treated", "control"):
        ranked_features = sorted(
            ALL_FEATURES, key=lambda name: (-splits[arm, name].splits, name)
        )
        assert [splits[arm, name]["rank"] for name in ranked_features] == list(
            range(1, 100)
        )

    extremes_df = selection.importance_extremes(
        spark, campaign_dir, settings=FAST_SCREENING
    )
    sides = {
        **dict.fromkeys(range(1, 16), "most"),
        **dict.fromkeys(range(85, 100), "least"),
    }
    expected = [
        (arm, rank, sides[rank], name, count)
        for arm, name, count, _, rank in splits.values()
        if rank in sides
    ]
    assert collect_sorted_rows(extremes_df) == sorted(expected)

    union_df = selection.used_features_union(
        spark, campaign_dir, output_dir=str(tmp_path), settings=FAST_SCREENING
    )
    used_features = sorted({(row.feature,) for row in splits.values() if row.splits})
    assert (
        collect_sorted_rows(union_df.filter("kept").select("feature")) == used_features
    )
    assert (
        collect_sorted_rows(spark.read.parquet(str(tmp_path / "kept_features")))
        == used_features
    )

    gains = collect_by_key(
        selection.gain_importance(spark, campaign_dir, settings=FAST_SCREENING),
        "arm",
        "feature",
    )
    assert gains["treated", "age"]["rank"] == 1
    assert all((gains[key].weight > 0) == (splits[key].splits > 0) for key in splits)


def test_selection_refits_on_used_features_only(spark, campaign_dir, tmp_path):
    scores_df = selection.select_and_refit(
        spark, campaign_dir, output_dir=str(tmp_path), settings=FAST_SCREENING
    )
    scores = collect_by_key(scores_df, "client_id")
    selected_features = load_models(spark, str(tmp_path), STAMP).feature_names
    assert "age" in selected_features and "first_issue_year" not in selected_features
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / f"kept_features_{STAMP}"))
    ) == [(name,) for name in selected_features]
    assert (
        spark.read.parquet(str(tmp_path / f"importance_extremes_{STAMP}")).count() == 60
    )
    ((n_features, valid_score),) = {
        (row.n_features, row.valid_score) for row in scores.values()
    }
    assert n_features == len(selected_features) and valid_score > 0.55
    assert set(scores) == TEST_CLIENT_IDS


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (features.training_matrix, "uplift_train"),
        (targeting.uplift_by_feature, "uplift_train"),
        (selection.split_importance, "uplift_train"),
        (stream_score_clients, "uplift_train"),
        (selection.select_and_refit, "uplift_test"),
    ],
)
def test_client_missing_from_cardholders_raises(spark, tmp_path, job, table):
    data_dir = write_tables(
        tmp_path,
        **{**TABLES, table: [*TABLES[table], {"client_id": "C0001", "target": 1}]},
    )
    with pytest.raises(UnknownClientError, match=f"1 client.*{table}.*'C0001'"):
        job(spark, data_dir)
