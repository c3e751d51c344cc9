"""Jobs that profile the input tables and run data quality checks before a pipeline run."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from liftwright.features.table import filled
from liftwright.functions.dates import RECENT_CUTOFF
from liftwright.operators.arms import ARM_FLAGS, in_arm
from liftwright.operators.cleaning import replace_nan_with_null
from liftwright.operators.integrity import (
    find_conflicting_transactions,
    check_key_integrity,
)
from liftwright.operators.narrowing import compute_numeric_ranges
from liftwright.operators.profiling import compare_groups, estimate_string_cardinality
from liftwright.operators.ranking import get_first_n_rows
from liftwright.operators.reshaping import union_with_label
from liftwright.plans.campaign_data import CampaignData
from liftwright.sources.schemas import INPUT_SCHEMAS
from liftwright.sources.storage import read_table, read_tables


def table_preview(spark: SparkSession, data_dir: str, *, limit: int = 5) -> DataFrame:
    """Return the earliest purchase lines with the full table's row and column counts."""
    purchases = read_table(spark, data_dir, "purchases")
    return get_first_n_rows(
        replace_nan_with_null(purchases), ["transaction_datetime"], limit
    ).withColumns(
        {
            "position": col("position").cast("int"),
            "n_rows": lit(purchases.count()).cast("long"),
            "n_columns": lit(len(purchases.columns)),
        }
    )


def exploration_slice(
    spark: SparkSession, data_dir: str, *, limit: int = 200_000
) -> DataFrame:
    """Return a deterministic subset of purchase lines, ordered by client to keep purchase histories together."""
    purchases = replace_nan_with_null(read_table(spark, data_dir, "purchases"))
    return get_first_n_rows(
        purchases, ["client_id", "transaction_id", "transaction_datetime"], limit
    )


def input_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity of client and product IDs. A blocking violation would fail a run."""
    return check_key_integrity(read_tables(spark, data_dir, *INPUT_SCHEMAS))


def transaction_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions whose lines have conflicting total, store or points values."""
    return find_conflicting_transactions(read_table(spark, data_dir, "purchases"))


def arm_balance(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = RECENT_CUTOFF
) -> DataFrame:
    """Check covariate balance between arms on the 53 features. Uplift estimates require random assignment."""
    data = CampaignData.read(spark, data_dir, cutoff=cutoff)
    return compare_groups(
        data.labelled,
        {name: filled(name) for name in data.names},
        {arm: in_arm(arm) for arm in ARM_FLAGS},
    )


def audience_shift(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = RECENT_CUTOFF
) -> DataFrame:
    """Measure covariate shift between the scoring audience and labelled clients to assess model generalisation."""
    data = CampaignData.read(spark, data_dir, cutoff=cutoff, audience=True)
    group_dfs = {
        "audience": data.audience,
        "labelled": data.labelled.select(*data.audience.columns),
    }
    group_filters = {group: col("group") == group for group in group_dfs}
    return compare_groups(
        union_with_label(group_dfs, "group"),
        {name: filled(name) for name in data.names},
        group_filters,
    )


def column_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum and maximum of every numeric input column."""
    tables = read_tables(
        spark, data_dir, "cardholders", "purchases", "products", "uplift_train"
    )
    return union_with_label(
        {name: compute_numeric_ranges(df) for name, df in tables.items()}, "table_name"
    )


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each string column's cardinality, which is its dictionary size when dictionary-encoded."""
    tables = read_tables(spark, data_dir, "cardholders", "purchases", "products")
    return union_with_label(
        {name: estimate_string_cardinality(df) for name, df in tables.items()},
        "table_name",
    )
