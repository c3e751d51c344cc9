"""Test the Qini curve against hand-computed values and across multiple range partitions."""

import math
import random

import numpy as np
import pytest

from liftwright.operators.qini import compute_qini_points
from liftwright.sources.storage import create_small_dataframe


def collect_qini_points(spark, clients):
    scored_df = create_small_dataframe(
        spark, clients, "rating double, treatment_flg int, target int"
    )
    return sorted(
        compute_qini_points(scored_df, "rating").collect(),
        key=lambda point: point.share,
    )


def test_curve_matches_hand_computed_values(spark):
    clients = [
        (5.0, 1, 1),
        (2.0, 1, 1),
        (2.0, 0, 0),
        (0.0, 0, 1),
        (-0.0, 1, 0),
        (None, 0, 1),
        (math.nan, 0, 0),
    ]
    points = collect_qini_points(
        spark, [*clients, (None, 1, 0), (9.0, None, 1), (9.0, 2, 1)]
    )
    area = (0 + 1) / 2 / 8 + (1 + 2) / 8 + (2 + 0.5) / 8 + (0.5 + 0) / 2 * 3 / 8
    assert points == [
        (5.0, 1, 0, 1, 0, 1 / 8, 1.0, area),
        (2.0, 2, 1, 2, 0, 3 / 8, 2.0, area),
        (0.0, 3, 2, 2, 1, 5 / 8, 0.5, area),
        (None, 4, 4, 2, 2, 1.0, 0.0, area),
    ]


def test_constant_score_has_zero_area_and_empty_arms_yield_no_points(spark):
    assert [
        point.qini_area
        for point in collect_qini_points(
            spark, [(1.0, 1, 1), (1.0, 0, 1), (1.0, 0, 0), (1.0, 0, 0)]
        )
    ] == [0]
    assert collect_qini_points(spark, [(1.0, None, 1)]) == []


@pytest.mark.usefixtures("many_ranges")
def test_totals_and_area_accumulate_across_range_partitions(spark):
    rng = random.Random(3)
    clients = [
        (float(max(rng.randrange(300), 100)), rng.randrange(2), rng.randrange(2))
        for _ in range(900)
    ]
    points = collect_qini_points(spark, clients)
    for point in points:
        arm_targets = [
            [
                target
                for score, flag, target in clients
                if score >= point.score and flag == arm
            ]
            for arm in (1, 0)
        ]
        assert point[1:5] == (*map(len, arm_targets), *map(sum, arm_targets))
    shares, gains = zip((0, 0), *[(point.share, point.qini) for point in points])
    assert points[0].qini_area == pytest.approx(
        np.trapezoid(gains, shares) - gains[-1] / 2
    )
