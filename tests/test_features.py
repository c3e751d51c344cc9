"""Test feature values against hand-computed results."""

import math
from datetime import datetime

import pytest

from liftwright.features.card import MISSING_EPOCH, build_card_features
from liftwright.features.catalog import (
    ALL_FEATURES,
    CALENDAR_FEATURES,
    CARD_FEATURES,
    SELECTED_FEATURES,
)
from liftwright.features.table import client_features
from liftwright.plans.features import training_matrix
from tests.support import collect_by_key, make_input_dataframe

OLD = datetime(2019, 2, 17, 23, 59, 59)
MIDNIGHT = datetime(2019, 2, 18)
FIELDS = (
    "client_id transaction_id transaction_datetime store_id product_id "
    "product_quantity purchase_sum regular_points_spent trn_sum_from_red"
).split()
LINES = [
    ("a", "t1", OLD, "s1", "p1", 2.0, 100.0, -5.0, None),
    ("a", "t1", OLD, "s1", "p2", 1.0, 100.0, -5.0, math.nan),
    ("a", "t2", MIDNIGHT, "s2", "p1", 8.0, 1000.0, 0.0, 30.0),
    ("b", "t3", OLD, "s1", "p3", None, 0.2, 0.0, None),
    ("keyless", None, None, None, None, 5.0, 50.0, 0.0, None),
    ("noisy", "t4", OLD, "s1", "p1", 0.1, 1.0, 0.0, None),
    ("noisy", "t4", OLD, "s1", "p1", 0.2, 1.0, 0.0, None),
    ("noisy", "t5", OLD, "s1", "p1", 0.3, 1.0, 0.0, None),
    ("stranger", "t6", OLD, "s1", "p1", 1.0, 1.0, 0.0, None),
]


def build(spark, feature_names=ALL_FEATURES, **options):
    cardholders = make_input_dataframe(
        spark,
        "cardholders",
        [{"client_id": c} for c in ("a", "b", "absent", "keyless", "noisy")],
    )
    purchases = make_input_dataframe(
        spark, "purchases", [dict(zip(FIELDS, line)) for line in LINES]
    )
    return collect_by_key(
        client_features(cardholders, purchases, feature_names, **options), "client_id"
    )


@pytest.fixture(scope="module")
def table(spark):
    return build(spark)


def get_family_values(row, family):
    return [row[family + suffix] for suffix in ("", "_max", "_min", "_std")]


def test_catalog_has_99_features_with_53_selected():
    assert len(set(ALL_FEATURES)) == len(ALL_FEATURES) == 99
    assert (
        len(set(SELECTED_FEATURES) & set(ALL_FEATURES)) == len(SELECTED_FEATURES) == 53
    )


@pytest.mark.parametrize(
    ("name", "of_a", "of_b"),
    [
        ("count_all_purschases", 3, 1),
        ("count_all_stores", 2, 1),
        ("lovely_prod_count", 2, 1),
        ("last_count_all_purschases", 1, None),
        ("last_lovely_prod_count", 1, None),
    ],
)
def test_count_features(table, name, of_a, of_b):
    assert (table["a"][name], table["b"][name]) == (of_a, of_b)


@pytest.mark.parametrize(
    ("name", "of_a", "of_b"),
    [
        pytest.param(
            "purch_sum",
            [6, 6, 4, 6],
            [-1, -1, -1, 0],
            id="the logarithm follows the statistic",
        ),
        pytest.param(
            "product_quant",
            [1, 2, 1, 1],
            [0, 0, 0, 0],
            id="missing quantities add up to zero",
        ),
        pytest.param(
            "reg_spent",
            [-2, 0, -5, 3],
            [0, 0, 0, 0],
            id="points count once and truncate toward zero",
        ),
        pytest.param(
            "trn_sum_from_red",
            [3, 3, 3, 0],
            [0, 0, 0, 0],
            id="a transaction without a value drops out",
        ),
        pytest.param(
            "last_product_quant",
            [2, 2, 2, 0],
            [None] * 4,
            id="old transactions add no recent zeros",
        ),
    ],
)
def test_feature_family_statistics(table, name, of_a, of_b):
    assert (
        get_family_values(table["a"], name),
        get_family_values(table["b"], name),
    ) == (of_a, of_b)


def test_stddev_ignores_floating_point_summation_error(table):
    assert get_family_values(table["noisy"], "product_quant") == [-1, -1, -1, 0]


def test_line_with_null_keys_is_counted_but_not_grouped(table):
    non_null_features = {
        name for name in ALL_FEATURES if table["keyless"][name] is not None
    } - set(CARD_FEATURES)
    assert {name: table["keyless"][name] for name in non_null_features} == {
        "count_all_purschases": 1,
        "count_all_stores": 0,
    }


def test_feature_table_contains_exactly_the_cardholders(table):
    assert set(table) == {"a", "b", "absent", "keyless", "noisy"}
    assert all(
        table["absent"][name] is None
        for name in ALL_FEATURES
        if name not in CARD_FEATURES
    )


@pytest.mark.parametrize(
    "names",
    [["last_count_all_stores"], ["lovely_prod_count", "product_uni_std", "age"]],
)
def test_feature_subset_matches_full_table(spark, table, names):
    subset = build(spark, names)
    assert {c: list(subset[c][1:]) for c in subset} == {
        c: [table[c][name] for name in names] for c in table
    }


def test_cutoff_controls_recent_window(spark):
    assert build(spark, ["last_count_all_purschases"], cutoff=OLD)["a"][1] == 3


def test_unknown_feature_raises(spark):
    with pytest.raises(ValueError, match="shoe_size"):
        build(spark, ["age", "shoe_size"])


@pytest.mark.usefixtures("daylight_saving_zone")
def test_card_features_with_null_redeem_date(spark):
    cardholder_df = make_input_dataframe(
        spark, "cardholders", [("a", MIDNIGHT, None, None, "m")]
    )
    row = build_card_features(cardholder_df).first()
    assert [row[name] for name in CARD_FEATURES] == [
        0,
        0,
        0,
        0,
        1550448000,
        MISSING_EPOCH,
        MISSING_EPOCH - 1550448000,
    ]
    assert [row[name] for name in CALENDAR_FEATURES] == [18, 2, 2019, None, None, None]
    no_sentinel_row = build_card_features(cardholder_df, missing_epoch=None).first()
    assert (no_sentinel_row.first_redeem_time, no_sentinel_row.issue_redeem_delay) == (
        0,
        0,
    )


def test_saved_training_matrix_vectors_match_feature_columns(
    spark, awkward_dir, tmp_path
):
    training_matrix(spark, awkward_dir, output_dir=str(tmp_path))
    rows = spark.read.parquet(str(tmp_path / "training_matrix")).collect()
    assert rows and all(
        list(row.features) == [row[name] for name in SELECTED_FEATURES] for row in rows
    )
