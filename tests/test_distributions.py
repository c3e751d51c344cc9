"""Tests for summary statistics, histograms and density curves."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from liftwright.operators.distributions import (
    Distributions,
    binned_density,
    value_counts,
)
from liftwright.plans import exploration, exploration_sql
from liftwright.sources.storage import create_small_dataframe
from tests.support import assert_same_table, collect_sorted_rows, run_sql


def test_handles_constant_single_value_and_empty_series(spark):
    rows = [(0.1, 7.0, None), (0.1, None, math.nan), (0.1, math.inf, None)]
    df = create_small_dataframe(spark, rows, "c double, s double, e double")
    series = {"constant": col("c"), "single": col("s"), "empty": col("e")}
    distributions = Distributions(value_counts(df, series))
    assert collect_sorted_rows(distributions.summary()) == [
        ("constant", 3, 0.1, 0.1, 0.1, 0.1, 0.0, 0.0, 1),
        ("single", 1, 7.0, 7.0, 7.0, 7.0, None, None, 1),
    ]
    assert collect_sorted_rows(distributions.histogram()) == [
        ("constant", 0, 0.1, 0.0, 3, None),
        ("single", 0, 7.0, 0.0, 1, None),
    ]
    assert distributions.density().isEmpty() and binned_density(df, series).isEmpty()


@pytest.mark.usefixtures("many_ranges")
def test_series_with_large_mean_and_small_variance_matches_numpy(spark):
    values = np.random.default_rng(0).normal(1e9, 1, 3000).round(2)
    distributions = Distributions(
        value_counts(
            create_small_dataframe(spark, zip(values), "v double"), {"v": col("v")}
        )
    )
    summary = distributions.summary().first()
    assert [summary.q1, summary.q3] == pytest.approx(
        np.percentile(values, [25, 75]), rel=0, abs=1e-6
    )
    assert summary.std == pytest.approx(values.std(ddof=1))
    assert summary.bins == len(np.histogram_bin_edges(values, "fd")) - 1
    curve = distributions.density().orderBy("point").toPandas()
    assert np.trapezoid(curve.density, curve.x) == pytest.approx(1, abs=1e-3)


def test_report_outputs_match_individual_jobs(spark, awkward_dir, tmp_path):
    summary_df = exploration.exploration_report(
        spark, awkward_dir, output_dir=str(tmp_path)
    )
    histograms_df, densities_df, frequency_df = (
        spark.read.parquet(str(tmp_path / name))
        for name in ("histograms", "densities", "express_points")
    )
    is_line_measure = col("series").isin(*exploration.LINE_MEASURES)
    assert_same_table(
        histograms_df.where(is_line_measure),
        run_sql(exploration_sql.MEASURE_HISTOGRAMS, awkward_dir),
    )
    assert_same_table(
        densities_df.where(is_line_measure),
        run_sql(exploration_sql.MEASURE_DENSITIES, awkward_dir),
    )
    assert_same_table(
        frequency_df, run_sql(exploration_sql.EXPRESS_POINTS_FREQUENCY, awkward_dir)
    )
    assert collect_sorted_rows(
        histograms_df.groupBy("series").sum("n_values")
    ) == collect_sorted_rows(summary_df.select("series", "n"))
    assert densities_df.count() == 800
