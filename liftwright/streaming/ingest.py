"""Streaming ingestion of the purchase feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from liftwright.sources.batched_tables import AppendOnlyTable
from liftwright.sources.feeds import check_purchases
from liftwright.sources.schemas import DELIVERED_PURCHASES_SCHEMA, REJECTED_LINES_SCHEMA
from liftwright.sources.storage import resolve_output_dir
from liftwright.streaming.runner import read_stream, run_stream


def stream_purchase_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append valid purchase lines to a typed table and rejected lines to a quarantine table, exactly once.

    Returns a per-file ingestion report, computed from the stored tables so that it reflects what was written.
    """
    job_dir = f"{resolve_output_dir(spark, output_dir, 'stream')}/purchase_ingest"
    purchases = AppendOnlyTable(
        spark, f"{job_dir}/purchases", DELIVERED_PURCHASES_SCHEMA
    )
    quarantine = AppendOnlyTable(spark, f"{job_dir}/quarantine", REJECTED_LINES_SCHEMA)
    line_counts = AppendOnlyTable(
        spark, f"{job_dir}/received", StructType.fromDDL("file_name string, count long")
    )

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        with check_purchases(batch_df).cached() as checked_feed:
            purchases.append(checked_feed.good(), batch_id)
            quarantine.append(checked_feed.rejected(), batch_id)
        line_counts.append(batch_df.groupBy("file_name").count(), batch_id)

    run_stream(
        read_stream(spark, data_dir, "purchase_feed"),
        ingest_batch,
        job_dir,
        every,
        mode="append",
    )
    return _build_ingest_report(line_counts.read(), purchases.read(), quarantine.read())


def _build_ingest_report(
    line_counts: DataFrame, purchases: DataFrame, quarantine: DataFrame
) -> DataFrame:
    time_bounds = [
        F.min("transaction_datetime").alias("first_time"),
        F.max("transaction_datetime").alias("last_time"),
    ]
    n_skipped = col("n_lines") - col("n_stored") - col("n_rejected")
    return (
        line_counts.groupBy("file_name")
        .agg(F.sum("count").alias("n_lines"))
        .join(
            purchases.groupBy("file_name").agg(
                count("*").alias("n_stored"), *time_bounds
            ),
            "file_name",
            "left",
        )
        .join(
            quarantine.groupBy("file_name").agg(count("*").alias("n_rejected")),
            "file_name",
            "left",
        )
        .fillna(0, ["n_stored", "n_rejected"])
        .select(
            "file_name",
            "n_lines",
            "n_stored",
            "n_rejected",
            n_skipped.alias("n_skipped"),
            "first_time",
            "last_time",
        )
    )
