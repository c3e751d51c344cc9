"""Jobs that ingest CSV files and raw CSV feeds into typed tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from liftwright.operators.profiling import profile_columns
from liftwright.operators.reshaping import union_with_label
from liftwright.sources.csv_files import read_csv_inputs
from liftwright.sources.feeds import check_cardholders, check_purchases, infer_types
from liftwright.sources.schemas import PURCHASES_SCHEMA
from liftwright.sources.storage import (
    resolve_output_dir,
    read_table,
    store,
    write_tables_concurrently,
)


def load_csv_inputs(
    spark: SparkSession,
    input_dir: str,
    *,
    output_dir: str | None = None,
    schemas: Mapping[str, str] | None = None,
    line_breaks: Mapping[str, bool] | None = None,
) -> DataFrame:
    """Write the five CSV inputs as typed tables and return their column profiles.

    The output directory can then be used as the ``data_dir`` of downstream jobs.
    """
    inputs = read_csv_inputs(spark, input_dir, schemas, line_breaks)
    tables = write_tables_concurrently(
        inputs, resolve_output_dir(spark, output_dir, "inputs")
    )
    return union_with_label(
        {name: profile_columns(df) for name, df in tables.items()}, "table_name"
    )


def csv_scan_keyed(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the latest valid cardholder feed record for each client and quarantine invalid records."""
    base_dir = resolve_output_dir(spark, output_dir, "cardholder-feed")
    with check_cardholders(
        read_table(spark, data_dir, "cardholder_feed")
    ).cached() as feed:
        store(feed.rejected(), f"{base_dir}/rejected_cardholder_lines")
        return store(feed.latest(), f"{base_dir}/delivered_cardholders")


def csv_scan_facts(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write all valid purchase feed records to a typed table and quarantine invalid records."""
    base_dir = resolve_output_dir(spark, output_dir, "purchase-feed")
    with check_purchases(read_table(spark, data_dir, "purchase_feed")).cached() as feed:
        store(feed.rejected(), f"{base_dir}/rejected_purchase_lines")
        return store(feed.good().drop("file_name"), f"{base_dir}/delivered_purchases")


def csv_rejected_lines(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid records from both feeds with rejection reasons so they can be fixed upstream."""
    validators = {
        "cardholder_feed": check_cardholders,
        "purchase_feed": check_purchases,
    }
    rejected = {
        name: validate(read_table(spark, data_dir, name)).rejected()
        for name, validate in validators.items()
    }
    return store(
        union_with_label(rejected, "feed"),
        f"{resolve_output_dir(spark, output_dir, 'rejected')}/quarantine",
    )


def csv_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the purchase feed's column types from a full scan and report the value counts per type."""
    return infer_types(read_table(spark, data_dir, "purchase_feed"), PURCHASES_SCHEMA)
