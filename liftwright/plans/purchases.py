"""Jobs that filter and aggregate purchase lines, keeping measures in their original units."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from liftwright.functions.dates import RECENT_CUTOFF, is_recent
from liftwright.operators.cleaning import replace_nan_with_null
from liftwright.operators.profiling import estimate_distinct_by_key
from liftwright.operators.rollups import (
    get_favourite_products,
    count_lines_per_product,
    summarise_measures,
    count_products_per_store,
    aggregate_transactions,
)
from liftwright.sources.storage import read_table


def recent_lines(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = RECENT_CUTOFF
) -> DataFrame:
    """Return purchase lines dated at or after the cutoff, the input to all recent-window features."""
    return replace_nan_with_null(
        read_table(spark, data_dir, "purchases").filter(is_recent(cutoff))
    )


def transaction_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate to one row per transaction, deduplicating the totals and points repeated on each line."""
    return aggregate_transactions(read_table(spark, data_dir, "purchases"))


def store_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct products per client and store."""
    return count_products_per_store(read_table(spark, data_dir, "purchases"))


def product_frequency(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = RECENT_CUTOFF
) -> DataFrame:
    """Count purchase lines per client and product, in total and since the cutoff."""
    return count_lines_per_product(read_table(spark, data_dir, "purchases"), cutoff)


def top_product_per_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each client's most frequently purchased product."""
    return get_favourite_products(
        count_lines_per_product(read_table(spark, data_dir, "purchases"))
    )


def client_measure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise transaction amounts and points per client, without log scaling or truncation."""
    return summarise_measures(read_table(spark, data_dir, "purchases"))


def approx_client_variety(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct store, product and transaction counts per client with a single shuffle."""
    columns_by_alias = {
        "n_stores": "store_id",
        "n_products": "product_id",
        "n_transactions": "transaction_id",
    }
    return estimate_distinct_by_key(
        read_table(spark, data_dir, "purchases"), "client_id", columns_by_alias
    )
