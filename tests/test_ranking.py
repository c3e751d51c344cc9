"""Test distributed ranking, top-N selection and uplift metrics against plain Python sorts."""

import math
import random

import pytest
from pyspark.sql.functions import desc_nulls_last

from liftwright.operators.arms import with_fold
from liftwright.operators.ranking import (
    get_first_n_rows,
    select_top_fraction,
    with_rank,
)
from liftwright.sources.storage import create_small_dataframe
from tests.support import make_input_dataframe, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("many_ranges")

SCORED_SCHEMA = "client_id string, score double, treatment_flg int, target int"


def test_ranks_are_consecutive_across_range_partitions_with_skewed_values(spark):
    rng = random.Random(0)
    rows = [
        (rng.choice("xxy"), rng.choice([0] * 6 + [None, 1, 2]), key)
        for key in range(500)
    ]
    ranked_df = with_rank(
        create_small_dataframe(spark, rows, "g string, v int, k int"),
        [desc_nulls_last("v"), "k"],
        by=["g"],
    )
    expected = []
    for group in "xy":
        group_rows = sorted(
            (row for row in rows if row[0] == group),
            key=lambda r: (r[1] is None, -(r[1] or 0), r[2]),
        )
        expected += [
            (*row, rank, len(group_rows))
            for rank, row in enumerate(group_rows, start=1)
        ]
    assert set(collect_sorted_rows(ranked_df)) == set(expected)


def test_top_fraction_outside_unit_interval_raises(spark):
    with pytest.raises(ValueError, match="30"):
        select_top_fraction(spark.range(3), ["id"], 30)


@pytest.mark.parametrize("leading", [["k"], ["k", "v"]])
@pytest.mark.parametrize("limit", [1, 40, 150, 900, 5000])
def test_first_n_rows_handles_duplicates_and_nulls(spark, limit, leading):
    rng = random.Random(limit)
    rows = [
        (rng.choice([None, 1, 2]), rng.choice([None, *range(60)])) for _ in range(2000)
    ] + [(1, 3)] * 1000
    sorted_rows = sorted(
        rows, key=lambda row: [(value is None, value or 0) for value in row[::-1]]
    )
    result_df = get_first_n_rows(
        create_small_dataframe(spark, rows, "v int, k int"), leading, limit
    )
    assert collect_sorted_rows(result_df) == [
        (position, *row) for position, row in enumerate(sorted_rows[:limit], start=1)
    ]


@pytest.mark.parametrize(("size", "n_valid"), [(0, 0), (1, 1), (10, 3), (11, 4)])
def test_holdout_split_has_exact_size(spark, size, n_valid):
    rows = with_fold(
        make_input_dataframe(
            spark, "uplift_train", [(str(key), None, 0) for key in range(size)]
        )
    ).collect()
    assert (
        sorted(row.fold for row in rows)
        == ["learn"] * (size - n_valid) + ["valid"] * n_valid
    )
