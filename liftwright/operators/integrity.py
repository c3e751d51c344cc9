"""Data integrity checks for the assumptions that features and models make about the inputs."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
)

from liftwright.errors import UnknownClientError
from liftwright.operators.cleaning import replace_non_finite_with_null
from liftwright.operators.filters import bloom_semi_join
from liftwright.operators.reshaping import aggregate_to_rows, union_with_label
from liftwright.operators.rollups import filter_not_null
from liftwright.sources.schemas import POINTS_COLUMNS

# Columns that should have the same value on every line of a transaction.
RECEIPT_COLUMNS = ("purchase_sum", "store_id", *POINTS_COLUMNS)


def require_cardholders(
    clients: DataFrame, cardholders: DataFrame, source: str
) -> None:
    """Raise ``UnknownClientError`` if any client is not a cardholder, since a join would silently drop it."""
    unmatched_df = clients.join(cardholders, "client_id", "left_anti")
    count, example = unmatched_df.agg(F.count("*"), F.min("client_id")).first()
    if count:
        raise UnknownClientError(
            f"{count} client(s) of {source} are not cardholders, such as {example!r}."
        )


def check_key_integrity(inputs: Mapping[str, DataFrame]) -> DataFrame:
    """Run six integrity checks on the client and product ids across the five input tables.

    One aggregation per key builds a bitmask of the tables containing each id. Every check is a count over those masks.
    """
    table_bits = {name: 1 << index for index, name in enumerate(inputs)}

    def build_membership_masks(key: str, *tables: str) -> DataFrame:
        ids_by_table = {
            t: filter_not_null(inputs[t], key).select(
                col(key).alias("id"), lit(table_bits[t]).alias("bit")
            )
            for t in tables
        }
        return (
            union_with_label(ids_by_table, "table_name")
            .groupBy("id")
            .agg(bit_or("bit").alias("holders"))
        )

    def in_table(table: str) -> Column:
        return col("holders").bitwiseAND(table_bits[table]) != 0

    def build_check(
        name: str, table: str, condition: Column, blocking: bool = False
    ) -> Column:
        is_violation = in_table(table) & condition
        return struct(
            lit(name).alias("check_name"),
            count_if(in_table(table)).alias("n_checked"),
            count_if(is_violation).alias("n_found"),
            F.min(when(is_violation, col("id"))).alias("first_id"),
            ((count_if(is_violation) > 0) & lit(blocking)).alias("blocking"),
        )

    client_checks_df = aggregate_to_rows(
        build_membership_masks(
            "client_id", "cardholders", "purchases", "uplift_train", "uplift_test"
        ),
        build_check(
            "train_unknown", "uplift_train", ~in_table("cardholders"), blocking=True
        ),
        build_check(
            "test_unknown", "uplift_test", ~in_table("cardholders"), blocking=True
        ),
        build_check("train_in_test", "uplift_train", in_table("uplift_test")),
        build_check("purchase_client_unknown", "purchases", ~in_table("cardholders")),
        build_check("client_without_purchases", "cardholders", ~in_table("purchases")),
    )
    product_checks_df = aggregate_to_rows(
        build_membership_masks("product_id", "purchases", "products"),
        build_check("purchase_product_unknown", "purchases", ~in_table("products")),
    )
    return client_checks_df.unionByName(product_checks_df)


def find_conflicting_transactions(purchases_df: DataFrame) -> DataFrame:
    """Return one row per transaction and receipt column whose values differ across the transaction's lines.

    Partial aggregation collapses a consistent transaction to one variant before the first shuffle.
    Distinct values are counted only for the few transactions with multiple variants.
    """
    lines_df = replace_non_finite_with_null(
        filter_not_null(purchases_df, "transaction_id")
    )
    variants_df = lines_df.groupBy("transaction_id", "client_id", *RECEIPT_COLUMNS).agg(
        F.count("*").alias("n_lines")
    )
    has_multiple_variants = F.max("n_lines") < F.sum("n_lines")
    candidates_df = (
        variants_df.groupBy("transaction_id")
        .agg(has_multiple_variants.alias("varies"))
        .filter("varies")
    )
    distinct_counts = [
        count_distinct(name).alias(name) for name in ("client_id", *RECEIPT_COLUMNS)
    ]
    counts_df = (
        bloom_semi_join(variants_df, candidates_df, "transaction_id")
        .groupBy("transaction_id")
        .agg(F.sum("n_lines").alias("n_lines"), *distinct_counts)
    )
    return (
        counts_df.unpivot(
            ["transaction_id", "n_lines", "client_id"],
            list(RECEIPT_COLUMNS),
            "column_name",
            "n_values",
        )
        .filter(col("n_values") > 1)
        .select(
            "transaction_id",
            "column_name",
            "n_values",
            "n_lines",
            col("client_id").alias("n_clients"),
        )
    )
