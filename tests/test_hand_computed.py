"""Test the data quality and summary jobs against hand-computed results on small inputs."""

import math

import pytest
from pyspark.sql.functions import col

from liftwright.functions.numeric import truncate
from liftwright.plans import inspection, purchases
from liftwright.sources.storage import create_small_dataframe
from tests.support import (
    MULTI_PARTITION_SETTINGS,
    collect_by_key,
    collect_sorted_rows,
    session_settings,
    write_tables,
)


@pytest.fixture(scope="module")
def tiny_dir(tmp_path_factory) -> str:
    ages = {"a": 20, "b": 40, "c": 50, "d": 70, "e": None}
    columns = ("client_id", "transaction_id", "store_id", "product_id", "purchase_sum")
    lines = [
        ("a", "t1", "s1", "p1", 10.0),
        ("a", "t1", "s1", "p1", 30.0),
        ("a", "t2", "s1", "p9", 50.0),
        ("a", "t2", None, None, math.nan),
        ("z", "t2", "s2", "p8", 50.0),
        ("b", "t3", "s1", "p1", None),
    ]
    return write_tables(
        tmp_path_factory.mktemp("tiny"),
        cardholders=[
            {"client_id": client_id, "age": age} for client_id, age in ages.items()
        ],
        purchases=[dict(zip(columns, line)) for line in lines],
        products=[{"product_id": "p1"}],
        uplift_train=[("a", 1, 1), ("b", 1, 0), ("c", 0, 1), ("d", 0, 0)],
        uplift_test=[("d",), ("e",)],
    )


def test_arm_balance(spark, tiny_dir):
    age_stats = collect_by_key(inspection.arm_balance(spark, tiny_dir), "feature")[
        "age"
    ]
    assert age_stats[1:] == pytest.approx(
        (2, 2, 30, 60, 200**0.5, 200**0.5, -30 / 200**0.5, -30 / 200**0.5, False)
    )


def test_audience_shift_treats_null_age_as_zero(spark, tiny_dir):
    age_stats = collect_by_key(inspection.audience_shift(spark, tiny_dir), "feature")[
        "age"
    ]
    audience_var, labelled_var = 2450, 1300 / 3
    shifts = (
        -10 / (audience_var / 2 + labelled_var / 2) ** 0.5,
        -10 / (audience_var / 2 + labelled_var / 4) ** 0.5,
    )
    assert age_stats[1:] == pytest.approx(
        (2, 4, 35, 45, audience_var**0.5, labelled_var**0.5, *shifts, False)
    )


@pytest.mark.parametrize(
    "layout", [{}, MULTI_PARTITION_SETTINGS], ids=["one partition", "seven partitions"]
)
def test_constant_features_have_zero_stddev_and_are_flagged_when_means_differ(
    spark, new_audience_dir, layout
):
    with session_settings(spark, layout):
        balance = collect_by_key(
            inspection.arm_balance(spark, new_audience_dir), "feature"
        )
        shift = collect_by_key(
            inspection.audience_shift(spark, new_audience_dir), "feature"
        )
    for feature in ("first_issue_year", "first_issue_time"):
        assert balance[feature][5:] == (0, 0, None, None, False)
        assert shift[feature][5:] == (0, 0, None, None, True)


def test_input_key_check(spark, tiny_dir):
    assert collect_sorted_rows(inspection.input_key_check(spark, tiny_dir)) == [
        ("client_without_purchases", 5, 3, "c", False),
        ("purchase_client_unknown", 3, 1, "z", False),
        ("purchase_product_unknown", 3, 2, "p8", False),
        ("test_unknown", 2, 0, None, False),
        ("train_in_test", 4, 1, "d", False),
        ("train_unknown", 4, 0, None, False),
    ]


def test_transaction_conflicts(spark, tiny_dir):
    conflicts = collect_sorted_rows(inspection.transaction_conflicts(spark, tiny_dir))
    assert conflicts == [("t1", "purchase_sum", 2, 2, 1), ("t2", "store_id", 2, 3, 2)]


def test_client_measure_summary(spark, tiny_dir):
    assert collect_sorted_rows(purchases.client_measure_summary(spark, tiny_dir)) == [
        ("a", "purchase_sum", 2, 35, 50, 20, pytest.approx(450**0.5)),
        ("z", "purchase_sum", 1, 50, 50, 50, None),
    ]


def test_truncate_clamps_overflow_and_maps_null_and_nan_to_zero(spark):
    df = create_small_dataframe(
        spark,
        [(value,) for value in (-1e30, -2.9, 2.9, 1e30, math.nan, None)],
        "value double",
    )
    truncated = [number for (number,) in df.select(truncate(col("value"))).collect()]
    assert truncated == [-(2**63), -2, 2, 2**63 - 1, 0, 0]
