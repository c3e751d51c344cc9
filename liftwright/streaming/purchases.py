"""Streaming aggregations of purchase lines at the transaction and client level."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from liftwright.features.catalog import (
    FAVOURITE_COUNT,
    LINE_COUNT,
    MEASURE_FAMILIES,
    STORE_COUNT,
)
from liftwright.features.shopping import (
    WINDOW_LINE_COUNT_COLUMNS,
    basket_features,
    compute_basket_values,
)
from liftwright.functions.dates import RECENT_CUTOFF
from liftwright.operators.rollups import (
    TRANSACTION_KEY,
    prepare_client_lines,
    count_distinct_via_set,
    get_favourite_products,
    count_lines_per_product,
    aggregate_transactions,
)
from liftwright.sources.batched_tables import KeyedTable
from liftwright.sources.storage import (
    cached,
    resolve_output_dir,
    record_or_validate_settings,
)
from liftwright.streaming.runner import apply_once, read_stream, run_stream


def stream_transaction_rollup(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Aggregate purchase lines into transactions, updating stored transactions when late lines arrive.

    The state has one row per transaction, with its sums and the set of its products.
    """
    job_dir = f"{resolve_output_dir(spark, output_dir, 'stream')}/transactions"
    updates = aggregate_transactions(read_stream(spark, data_dir, "purchases"))
    table = KeyedTable(spark, f"{job_dir}/table", updates.schema, TRANSACTION_KEY)
    run_stream(updates, partial(apply_once, table), job_dir, every)
    return table.read()


def stream_client_activity(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    every: str | None = None,
    cutoff: datetime = RECENT_CUTOFF,
) -> DataFrame:
    """Maintain exact line and distinct store counts per client, both all-time and since the cutoff.

    The state has one row per client, with the set of visited stores in each window.
    """
    job_dir = f"{resolve_output_dir(spark, output_dir, 'stream')}/client_activity"
    record_or_validate_settings(spark, job_dir, cutoff=cutoff)
    lines = prepare_client_lines(read_stream(spark, data_dir, "purchases"), cutoff)
    agg_exprs = []
    for window, count_col in WINDOW_LINE_COUNT_COLUMNS.items():
        is_active = F.sum(count_col) > 0
        visited_store = when(col(count_col) > 0, col("store_id"))
        agg_exprs.append(when(is_active, F.sum(count_col)).alias(window + LINE_COUNT))
        agg_exprs.append(
            when(is_active, count_distinct_via_set(visited_store)).alias(
                window + STORE_COUNT
            )
        )
    updates = lines.groupBy("client_id").agg(*agg_exprs)

    table = KeyedTable(spark, f"{job_dir}/table", updates.schema, ["client_id"])
    run_stream(updates, partial(apply_once, table), job_dir, every)
    return table.read()


def stream_top_product(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain each client's most frequently purchased product.

    Counts never decrease, so only the top product among those updated in a micro-batch can
    replace the stored top product.
    """
    job_dir = f"{resolve_output_dir(spark, output_dir, 'stream')}/top_product"
    updates = count_lines_per_product(read_stream(spark, data_dir, "purchases")).drop(
        "recent_lines"
    )
    table = KeyedTable(spark, f"{job_dir}/table", updates.schema, ["client_id"])

    def upsert_top_products(product_counts: DataFrame, batch_id: int) -> None:
        count_diff = col("n_lines") - coalesce("leader_lines", lit(0))
        is_new_top = (count_diff > 0) | (
            (count_diff == 0) & (col("product_id") < col("leader"))
        )
        with cached(get_favourite_products(product_counts)) as candidates:
            current_top = table.read(touched_by=candidates).toDF(
                "client_id", "leader", "leader_lines"
            )
            apply_once(
                table,
                candidates.join(current_top, "client_id", "left").filter(is_new_top),
                batch_id,
            )

    run_stream(updates, upsert_top_products, job_dir, every)
    return table.read().withColumnRenamed("n_lines", FAVOURITE_COUNT)


def stream_basket_value(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    every: str | None = None,
    cutoff: datetime = RECENT_CUTOFF,
) -> DataFrame:
    """Maintain each client's transaction-total features, allowing for late updates to the totals.

    A late line can change a client's largest transaction, so the stream stores a table of
    transaction totals and recomputes features from it for the clients affected by each micro-batch.
    """
    job_dir = f"{resolve_output_dir(spark, output_dir, 'stream')}/basket_value"
    record_or_validate_settings(spark, job_dir, cutoff=cutoff)
    measures = ["purchase_sum"]
    compute_features = partial(
        basket_features,
        measures=measures,
        wanted=MEASURE_FAMILIES["purchase_sum"].features,
    )
    updates = compute_basket_values(
        prepare_client_lines(read_stream(spark, data_dir, "purchases"), cutoff),
        measures,
    )
    baskets = KeyedTable(spark, f"{job_dir}/baskets", updates.schema, TRANSACTION_KEY)
    feature_table = KeyedTable(
        spark,
        f"{job_dir}/table",
        compute_features(baskets.read()).schema,
        ["client_id"],
    )

    def upsert_basket_features(batch_df: DataFrame, batch_id: int) -> None:
        apply_once(baskets, batch_df, batch_id)
        feature_table.upsert(
            compute_features(baskets.read(touched_by=baskets.changed_in(batch_id))),
            batch_id,
        )

    run_stream(updates, upsert_basket_features, job_dir, every)
    return feature_table.read()
