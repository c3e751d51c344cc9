"""Summary statistics, histograms and kernel density estimates for distribution plots.

A fixed set of named series is processed together. Values are first aggregated to counts per
distinct value, so a very frequent value such as "0 points" takes only one row. Only tables with
one row per series are collected or broadcast.
"""

import math
from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    posexplode,
    rint,
    sequence,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from liftwright.functions.numeric import finite, snap_to_zero
from liftwright.operators.ranking import find_rows_at_positions
from liftwright.operators.reshaping import aggregate_to_rows
from liftwright.sources.storage import materialize, create_small_dataframe

MAX_BINS = 50

# Number of grid points per density curve, and how many bandwidths it extends past the min and max.
CURVE_POINTS = 100
CURVE_MARGIN = 3

# Densities below this threshold are reported as 0.
DENSITY_FLOOR = 1e-15

_QUARTILES = {"q1": 0.25, "q3": 0.75}
_CELLS_PER_BANDWIDTH = 64


def value_counts(df: DataFrame, series: Mapping[str, Column]) -> DataFrame:
    """Return ``series``, ``value`` and ``count`` for the distinct finite values of each named expression."""
    return _with_series_names(
        _unpivot_series(df, series).groupBy("index", "value").count(), series
    )


class Distributions:
    """Computes exact per-series statistics from a ``value_counts`` result, which is materialised once."""

    def __init__(self, counts_df: DataFrame):
        self.counts = materialize(counts_df)

    def summary(self) -> DataFrame:
        """Return the count, range, quartiles, standard deviation, bandwidth and bin count per non-empty series."""
        stats_df = self._binning.join(
            self._spread.select("series", "std", "bandwidth"), "series"
        )
        return stats_df.select(
            "series",
            "n",
            "min_value",
            "q1",
            "q3",
            "max_value",
            "std",
            "bandwidth",
            "bins",
        )

    def histogram(self) -> DataFrame:
        """Return equal-width bins, including empty ones. A constant series has one bin with a null density."""
        min_value = col("min_value")
        n_bins = col("bins")
        value_range = col("max_value") - min_value
        bin_index = least(
            floor(try_divide((col("value") - min_value) * n_bins, value_range)),
            n_bins - 1,
        )
        binned_df = self.counts.join(broadcast(self._binning), "series").withColumn(
            "bin", bin_index.cast("int")
        )
        empty_bins_df = self._binning.withColumns(
            {"bin": explode(sequence(lit(0), n_bins - 1)), "count": lit(0)}
        )
        bin_width = value_range / n_bins
        return (
            binned_df.unionByName(empty_bins_df, allowMissingColumns=True)
            .groupBy("series", "bin", "n", "min_value", bin_width.alias("width"))
            .agg(F.sum("count").alias("n_values"))
            .select(
                "series",
                "bin",
                (min_value + col("bin") * col("width")).alias("lower_edge"),
                "width",
                "n_values",
                try_divide("n_values", col("n") * col("width")).alias("density"),
            )
        )

    def density(self) -> DataFrame:
        """Return the Gaussian kernel density curve of every series with at least two distinct values."""
        return _density_curves(self.counts, self._spread)

    @cached_property
    def _binning(self) -> DataFrame:
        """Range, interpolated quartiles and Freedman-Diaconis bin count of each series.

        Spark's exact ``percentile`` pulls all distinct values into one task. A range-partitioned
        sort keeps them distributed, and only the values at six positions are read.
        """

        def get_positions(size: Column) -> dict[str, Column]:
            quartile_positions = {
                name: (size - 1) * quantile for name, quantile in _QUARTILES.items()
            }
            return {
                "min_value": lit(0),
                "max_value": size - 1,
                **{
                    f"{name}_below": floor(position)
                    for name, position in quartile_positions.items()
                },
                **{
                    f"{name}_above": ceil(position)
                    for name, position in quartile_positions.items()
                },
            }

        def contains_any_position(start: Column, end: Column, size: Column) -> Column:
            return greatest(
                *[
                    position.between(start, end - 1)
                    for position in get_positions(size).values()
                ]
            )

        def interpolate_quartile(name: str) -> Column:
            lower = col(f"{name}_below")
            upper = col(f"{name}_above")
            return (
                lower + (col("n") - 1) * _QUARTILES[name] % 1 * (upper - lower)
            ).alias(name)

        order_statistics = [
            F.max(
                when(position.between(col("start"), col("end") - 1), col("value"))
            ).alias(name)
            for name, position in get_positions(col("group_size")).items()
        ]
        quartiles_df = (
            find_rows_at_positions(
                self.counts, ["value"], contains_any_position, by=["series"]
            )
            .groupBy("series", col("group_size").alias("n"))
            .agg(*order_statistics)
            .select(
                "series",
                "n",
                "min_value",
                "max_value",
                *map(interpolate_quartile, _QUARTILES),
            )
        )
        value_range = col("max_value") - col("min_value")
        ideal_width = 2 * (col("q3") - col("q1")) / F.pow("n", 1 / 3)
        uncapped_bins = (
            when(value_range == 0, 1)
            .when(ideal_width == 0, floor(sqrt("n")))
            .otherwise(value_range / ideal_width)
        )
        return _materialise_series_stats(
            quartiles_df.withColumn(
                "bins", ceil(least(uncapped_bins, lit(MAX_BINS))).cast("int")
            )
        )

    @cached_property
    def _spread(self) -> DataFrame:
        """Range, sample standard deviation and bandwidth. Uses two passes to avoid catastrophic cancellation."""
        value, count = col("value"), col("count")
        ranges_df = self.counts.groupBy("series").agg(
            F.sum(count).alias("n"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            when(F.count("*") == 1, F.min(value))
            .otherwise(F.sum(value * count) / F.sum(count))
            .alias("mean"),
        )
        sum_of_squares = F.sum(count * F.pow(value - col("mean"), 2))
        stats_df = (
            self.counts.join(broadcast(ranges_df), "series")
            .groupBy("series", "n", "min_value", "max_value")
            .agg(sqrt(try_divide(sum_of_squares, col("n") - 1)).alias("std"))
        )
        return _materialise_series_stats(_with_bandwidth(stats_df))


def binned_density(df: DataFrame, series: Mapping[str, Column]) -> DataFrame:
    """Approximate density curves for plotting, using two scans with minimal shuffling.

    Values are binned into cells 1/64 of a bandwidth wide and replaced by the cell mean. This
    cancels the first-order error, and the remaining error is well under 1% of the curve's peak.
    """

    def build_series_stats(name: str) -> Column:
        value = finite(series[name].cast("double"))
        return struct(
            lit(name).alias("series"),
            F.count(value).alias("n"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            stddev_samp(value).alias("std"),
        )

    stats_df = _materialise_series_stats(
        _with_bandwidth(aggregate_to_rows(df, *map(build_series_stats, series)))
    )
    bandwidths = dict(stats_df.select("series", "bandwidth").collect())
    cell_widths = lit(
        [(bandwidths[name] or 1.0) / _CELLS_PER_BANDWIDTH for name in series]
    )
    cells_df = (
        _unpivot_series(df, series)
        .groupBy("index", rint(col("value") / cell_widths[col("index")]))
        .agg(avg("value").alias("value"), F.count("*").alias("count"))
    )
    return _density_curves(_with_series_names(cells_df, series), stats_df)


def _density_curves(counts_df: DataFrame, stats_df: DataFrame) -> DataFrame:
    """Sum Gaussian kernels on a grid, evaluating each kernel only at the points within its cutoff radius."""
    bandwidth = col("bandwidth")
    value = col("value")
    point = col("point")
    first_x = col("min_value") - CURVE_MARGIN * bandwidth
    step = (col("max_value") + CURVE_MARGIN * bandwidth - first_x) / (CURVE_POINTS - 1)
    # Beyond this radius, all kernels combined contribute less than one ULP of the smallest reported density.
    cutoff_radius = bandwidth * sqrt(
        greatest(-2 * log(bandwidth * math.ulp(DENSITY_FLOOR)), lit(0.0))
    )
    grids_df = stats_df.filter(col("min_value") < col("max_value")).select(
        "series",
        "n",
        "bandwidth",
        first_x.alias("first_x"),
        step.alias("step"),
        cutoff_radius.alias("reach"),
    )

    x = col("first_x") + point * col("step")
    first_point = greatest(
        ceil((value - col("reach") - col("first_x")) / col("step")), lit(0)
    )
    last_point = least(
        floor((value + col("reach") - col("first_x")) / col("step")),
        lit(CURVE_POINTS - 1),
    )
    scaled_distance = (x - value) / bandwidth
    kernel_sums_df = (
        counts_df.join(broadcast(grids_df), "series")
        .withColumn(
            "point",
            explode(
                when(
                    first_point <= last_point,
                    sequence(first_point.cast("int"), last_point.cast("int")),
                )
            ),
        )
        .groupBy("series", "point")
        .agg(
            F.sum(col("count") * exp(-0.5 * scaled_distance * scaled_distance)).alias(
                "kernels"
            )
        )
    )
    density = coalesce("kernels", lit(0.0)) / (
        col("n") * bandwidth * math.sqrt(2 * math.pi)
    )
    return (
        grids_df.withColumn("point", explode(sequence(lit(0), lit(CURVE_POINTS - 1))))
        .join(kernel_sums_df, ["series", "point"], "left")
        .select(
            "series",
            "point",
            x.alias("x"),
            "bandwidth",
            snap_to_zero(density, DENSITY_FLOOR).alias("density"),
        )
    )


def _with_bandwidth(stats_df: DataFrame) -> DataFrame:
    """Add the kernel ``bandwidth`` using Scott's rule."""
    return stats_df.withColumn("bandwidth", col("std") * F.pow("n", -1 / 5))


def _unpivot_series(df: DataFrame, series: Mapping[str, Column]) -> DataFrame:
    values = array(*[finite(value.cast("double")) for value in series.values()])
    return df.select(posexplode(values).alias("index", "value")).filter(
        col("value").isNotNull()
    )


def _with_series_names(counts_df: DataFrame, series: Mapping[str, Column]) -> DataFrame:
    return counts_df.select(
        lit(list(series))[col("index")].alias("series"), "value", "count"
    )


def _materialise_series_stats(stats_df: DataFrame) -> DataFrame:
    return create_small_dataframe(
        stats_df.sparkSession, stats_df.collect(), stats_df.schema
    )
