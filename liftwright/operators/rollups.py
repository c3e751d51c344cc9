"""Rollups of purchase lines by transaction, store and product.

Every step is a plain aggregate with partial aggregation before the shuffle, so skew towards one client or
transaction is safe. Distinct counts deduplicate before the shuffle for the same reason.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    inline,
    lit,
    size,
    stddev_samp,
    struct,
    when,
)

from liftwright.functions.dates import RECENT_CUTOFF, is_recent
from liftwright.functions.numeric import snap_to_zero
from liftwright.operators.cleaning import replace_non_finite_with_null
from liftwright.operators.ranking import get_first_row_per_group
from liftwright.sources.schemas import POINTS_COLUMNS

TRANSACTION_KEY = ("client_id", "transaction_id")
LINE_COUNTERS = ("n_lines", "recent_lines")

# A transaction's total and points are repeated on each of its lines, so they are averaged rather than summed.
AVERAGED_MEASURES = (
    "purchase_sum",
    *POINTS_COLUMNS,
    "trn_sum_from_iss",
    "trn_sum_from_red",
)
TRANSACTION_MEASURES = (*AVERAGED_MEASURES, "product_quantity")

STATISTICS = {"mean": avg, "max": F.max, "min": F.min, "std": stddev_samp}


def prepare_client_lines(
    purchases: DataFrame, cutoff: datetime = RECENT_CUTOFF
) -> DataFrame:
    """Drop lines with a null ``client_id``, replace non-finite measures with null and add two line counters.

    ``n_lines`` is always 1. ``recent_lines`` is 1 for a line dated at or after the cutoff and 0 otherwise.
    """
    counters = {
        "n_lines": lit(1),
        "recent_lines": when(is_recent(cutoff), 1).otherwise(0),
    }
    return replace_non_finite_with_null(
        filter_not_null(purchases, "client_id")
    ).withColumns(counters)


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all given columns are non-null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    for name in columns:
        df = df.filter(col(name).isNotNull())
    return df


def sum_line_counters() -> list[Column]:
    """Return aggregate expressions that sum each line counter."""
    return [F.sum(name).alias(name) for name in LINE_COUNTERS]


def count_lines(lines: DataFrame, *keys: str) -> DataFrame:
    """Sum both line counters by client and ``keys``, from individual lines or finer-grained counts."""
    return lines.groupBy("client_id", *keys).agg(*sum_line_counters())


def count_products(product_lines: DataFrame, key: str) -> DataFrame:
    """Roll up product-level line counts to line and distinct product counts per client and ``key``."""
    recent_products = count(when(col("recent_lines") > 0, col("product_id")))
    return product_lines.groupBy("client_id", key).agg(
        *sum_line_counters(),
        count("product_id").alias("n_products"),
        recent_products.alias("recent_products"),
    )


def count_distinct_via_set(column: Column) -> Column:
    """Return an exact distinct count that needs no extra shuffle and works in streaming aggregations.

    It holds a set per group, so use it only for columns of bounded cardinality, such as products and stores.
    """
    return size(collect_set(column)).cast("long")


def aggregate_transaction_measure(measure: str, only: Column | None = None) -> Column:
    """Aggregate a measure over a transaction's lines, optionally filtered by the ``only`` condition.

    Amounts and points are averaged. Quantities are summed, treating null as 0. ``n_products`` counts distinct products.
    """
    if measure == "n_products":
        condition = lit(True) if only is None else only
        return when(
            bool_or(condition),
            count_distinct_via_set(when(condition, col("product_id"))),
        )
    is_additive = measure not in AVERAGED_MEASURES
    value = coalesce(col(measure), lit(0)) if is_additive else col(measure)
    if only is not None:
        value = when(only, value)
    return F.sum(value) if is_additive else avg(value)


def aggregate_transactions(purchases: DataFrame) -> DataFrame:
    """Return one row per client and transaction with its line count, measures and distinct product count."""
    lines = filter_not_null(prepare_client_lines(purchases), "transaction_id")
    return lines.groupBy(*TRANSACTION_KEY).agg(
        F.sum("n_lines").alias("n_lines"),
        *[
            snap_to_zero(aggregate_transaction_measure(name)).alias(name)
            for name in TRANSACTION_MEASURES
        ],
        aggregate_transaction_measure("n_products").alias("n_products"),
    )


def count_products_per_store(purchases: DataFrame) -> DataFrame:
    """Count the distinct products that each client bought in each store."""
    lines = filter_not_null(prepare_client_lines(purchases), "store_id")
    counts = count_products(count_lines(lines, "store_id", "product_id"), "store_id")
    return counts.select("client_id", "store_id", "n_products")


def count_lines_per_product(
    purchases: DataFrame, cutoff: datetime = RECENT_CUTOFF
) -> DataFrame:
    """Count purchase lines per client and product, both in total and since the cutoff."""
    return count_lines(
        filter_not_null(prepare_client_lines(purchases, cutoff), "product_id"),
        "product_id",
    )


def get_favourite_products(product_lines: DataFrame) -> DataFrame:
    """Return each client's product with the highest ``n_lines``, breaking ties by the smallest product ID."""
    counts = product_lines.select("client_id", "product_id", "n_lines")
    return get_first_row_per_group(
        counts, ["client_id"], [desc("n_lines"), "product_id"]
    )


def summarise_measures(
    purchases: DataFrame, measures: Sequence[str] = AVERAGED_MEASURES
) -> DataFrame:
    """Compute the count, mean, max, min and standard deviation across transactions, per client and measure."""

    def build_summary_struct(measure: str) -> Column:
        statistics = [
            snap_to_zero(agg_fn(measure)).alias(f"{name}_value")
            for name, agg_fn in STATISTICS.items()
        ]
        return struct(
            lit(measure).alias("measure"),
            count(measure).alias("n_transactions"),
            *statistics,
        )

    return (
        filter_not_null(prepare_client_lines(purchases), "transaction_id")
        .groupBy(*TRANSACTION_KEY)
        .agg(*[aggregate_transaction_measure(name).alias(name) for name in measures])
        .groupBy("client_id")
        .agg(array(*map(build_summary_struct, measures)).alias("summaries"))
        .select("client_id", inline("summaries"))
        .filter(col("n_transactions") > 0)
    )
