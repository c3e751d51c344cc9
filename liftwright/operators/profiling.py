"""Column profiling with exact counts, plus sketch-based approximations for very large inputs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnull,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    least,
    lit,
    posexplode,
    sqrt,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType

from liftwright.functions.numeric import finite, spread
from liftwright.operators.ranking import with_rank
from liftwright.operators.reshaping import aggregate_to_rows, pad_indices
from liftwright.operators.rollups import filter_not_null
from liftwright.sources.schemas import columns_of_type


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's position and its exact row, null and distinct counts.

    All columns are profiled in one scan and one shuffle. Columns of the same type are unpivoted into
    one value column, which keeps the shuffled rows narrow and avoids casting numbers to strings.
    """
    types = list(dict.fromkeys(field.dataType for field in df.schema))
    value_columns = [f"slot_{index}" for index in range(len(types))]

    def to_typed_struct(name: str) -> Column:
        column_type = df.schema[name].dataType
        values = [
            col(name) if dtype == column_type else lit(None).cast(dtype)
            for dtype in types
        ]
        return struct(
            *[value.alias(column) for value, column in zip(values, value_columns)]
        )

    unpivoted = df.select(
        posexplode(array(*map(to_typed_struct, df.columns))).alias("index", "cell")
    )
    counts = (
        unpivoted.select("index", "cell.*").groupBy("index", *value_columns).count()
    )
    is_null = least(lit(True), *[isnull(column) for column in value_columns])
    row_count = coalesce("count", lit(0))
    return (
        pad_indices(counts, "index", len(df.columns))
        .groupBy(
            lit(df.columns)[col("index")].alias("column_name"),
            (col("index") + 1).alias("position"),
        )
        .agg(
            F.sum(row_count).alias("n_rows"),
            F.sum(when(is_null, row_count).otherwise(0)).alias("n_missing"),
            count_if(~is_null).alias("n_distinct"),
        )
    )


def count_positive_values(
    df: DataFrame, column: str, weight_column: str | None = None
) -> DataFrame:
    """Count the lines (``n_lines``) for each finite positive value and rank by descending frequency.

    For pre-aggregated input, ``weight_column`` names the column that holds each row's line count.
    """
    value = col(column)
    n_lines = F.sum(weight_column) if weight_column else count("*")
    counts = (
        df.filter((value > 0) & finite(value).isNotNull())
        .groupBy(column)
        .agg(n_lines.alias("n_lines"))
    )
    return with_rank(counts, [desc("n_lines"), column]).drop("group_size")


def compare_groups(
    df: DataFrame, features: Mapping[str, Column], groups: Mapping[str, Column]
) -> DataFrame:
    """Compare two named groups of rows on each ``feature``, in a single pass without a sort.

    Returns each group's count, mean and standard deviation. ``standardised_difference`` is the first
    mean minus the second, divided by the pooled standard deviation; ``z_score`` divides by the standard
    error instead. Both are null when a feature is constant in both groups. In that case,
    ``constants_differ`` flags unequal constants, which is the largest possible shift.
    """
    value = col("value")
    stats = {"n": count, "mean": avg, "std": spread, "least": F.min}
    unpivoted = df.select(
        *[condition.alias(group) for group, condition in groups.items()],
        posexplode(array(*features.values())).alias("index", "value"),
    )
    moments = (
        pad_indices(unpivoted, "index", len(features))
        .groupBy("index")
        .agg(
            *[
                agg_fn(when(col(g), value)).alias(f"{stat}_{g}")
                for stat, agg_fn in stats.items()
                for g in groups
            ]
        )
    )
    (n_a, n_b), (mean_a, mean_b), (std_a, std_b), (min_a, min_b) = (
        [col(f"{stat}_{group}") for group in groups] for stat in stats
    )
    pooled_std = sqrt((std_a**2 + std_b**2) / 2)
    standard_error = sqrt(try_divide(std_a**2, n_a) + try_divide(std_b**2, n_b))
    return moments.select(
        lit(list(features))[col("index")].alias("feature"),
        *(n_a, n_b, mean_a, mean_b, std_a, std_b),
        try_divide(mean_a - mean_b, pooled_std).alias("standardised_difference"),
        try_divide(mean_a - mean_b, standard_error).alias("z_score"),
        ((pooled_std == 0) & (min_a != min_b))
        .eqNullSafe(True)
        .alias("constants_differ"),
    )


def estimate_string_cardinality(df: DataFrame) -> DataFrame:
    """Return each string column's exact ``n_values`` and its ``n_distinct``, estimated to within about 1%."""

    def build_cardinality_struct(name: str) -> Column:
        n_distinct = _estimate_distinct_count(name, lg_entries=14)
        return struct(
            lit(name).alias("column_name"),
            count(name).alias("n_values"),
            n_distinct.alias("n_distinct"),
        )

    return aggregate_to_rows(
        df, *map(build_cardinality_struct, columns_of_type(df.schema, StringType))
    )


def estimate_distinct_by_key(
    df: DataFrame, key: str, columns_by_alias: Mapping[str, str]
) -> DataFrame:
    """Return the exact ``n_lines`` and approximate distinct counts of several columns for each non-null key.

    ``columns_by_alias`` maps each output name to the column to count. All estimates share one shuffle.
    """
    estimates = [
        _estimate_distinct_count(column, lg_entries=11).alias(name)
        for name, column in columns_by_alias.items()
    ]
    return (
        filter_not_null(df, key)
        .groupBy(key)
        .agg(count("*").alias("n_lines"), *estimates)
    )


def estimate_percentiles(
    df: DataFrame, measures: Sequence[str], percentiles: Sequence[int] = (25, 50, 75)
) -> DataFrame:
    """Estimate percentiles of each measure's finite values using a KLL sketch with about 0.02% rank error."""
    ranks = lit([percentile / 100 for percentile in percentiles])

    def build_percentile_struct(name: str) -> Column:
        value = finite(col(name))
        sketch = kll_sketch_agg_double(value, 2**14)
        quantiles = when(
            count(value) > 0, kll_sketch_get_quantile_double(sketch, ranks)
        )
        return struct(
            lit(name).alias("measure"),
            count(value).alias("n"),
            quantiles.alias("values"),
        )

    return (
        aggregate_to_rows(df, *map(build_percentile_struct, measures))
        .select("measure", "n", posexplode("values").alias("index", "value"))
        .select(
            "measure", lit(list(percentiles))[col("index")].alias("pct"), "n", "value"
        )
    )


def _estimate_distinct_count(column: str, lg_entries: int) -> Column:
    """Estimate a distinct count with a theta sketch, which is exact up to ``2**lg_entries`` values and fixed-size beyond.

    Values are hashed first because the sketch ignores empty strings.
    """
    hashed = when(col(column).isNotNull(), xxhash64(column))
    return theta_sketch_estimate(theta_sketch_agg(hashed, lg_entries))
