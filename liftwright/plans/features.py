"""Jobs that build client features. Each returns one row per cardholder unless stated otherwise.

Features prefixed with ``last_`` use only purchase lines dated at or after the cutoff. A feature family holds the
mean, ``_max``, ``_min`` and ``_std`` of one per-transaction or per-store measure, truncated to integers.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from liftwright.features.card import build_card_features
from liftwright.features.catalog import (
    ACTIVITY_FEATURES,
    ALL_FEATURES,
    FAVOURITE_FEATURES,
    SELECTED_FEATURES,
    MEASURE_FAMILIES,
    STORE_VARIETY,
    get_feature_names,
)
from liftwright.features.table import client_features, assemble_features
from liftwright.functions.dates import RECENT_CUTOFF
from liftwright.operators.integrity import require_cardholders
from liftwright.sources.schemas import POINTS_COLUMNS
from liftwright.sources.storage import resolve_output_dir, read_table, store


def feature_table(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = RECENT_CUTOFF
) -> DataFrame:
    """Build the 53 features that the scoring job uses."""
    return _features(spark, data_dir, SELECTED_FEATURES, cutoff)


def feature_table_full(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = RECENT_CUTOFF
) -> DataFrame:
    """Build all 99 candidate features for feature selection."""
    return _features(spark, data_dir, ALL_FEATURES, cutoff)


def client_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 13 features that need no purchase data: gender, age, and first issue and redemption dates."""
    return build_card_features(read_table(spark, data_dir, "cardholders"))


def activity_features(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = RECENT_CUTOFF
) -> DataFrame:
    """Count purchase lines and distinct stores per client."""
    return _features(spark, data_dir, ACTIVITY_FEATURES, cutoff)


def basket_value_features(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = RECENT_CUTOFF
) -> DataFrame:
    """Compute log-scaled summary statistics of transaction totals."""
    return _features(spark, data_dir, MEASURE_FAMILIES["purchase_sum"].features, cutoff)


def basket_unit_features(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = RECENT_CUTOFF
) -> DataFrame:
    """Compute log-scaled summary statistics of units purchased per transaction."""
    return _features(
        spark, data_dir, MEASURE_FAMILIES["product_quantity"].features, cutoff
    )


def basket_variety_features(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = RECENT_CUTOFF
) -> DataFrame:
    """Compute log-scaled summary statistics of the distinct product count per transaction."""
    return _features(spark, data_dir, MEASURE_FAMILIES["n_products"].features, cutoff)


def store_variety_features(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = RECENT_CUTOFF
) -> DataFrame:
    """Compute log-scaled summary statistics of the distinct product count per store."""
    return _features(spark, data_dir, STORE_VARIETY.features, cutoff)


def points_features(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = RECENT_CUTOFF
) -> DataFrame:
    """Compute summary statistics of regular and express points earned and spent per transaction."""
    return _features(
        spark,
        data_dir,
        get_feature_names(*(MEASURE_FAMILIES[name] for name in POINTS_COLUMNS)),
        cutoff,
    )


def line_amount_features(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = RECENT_CUTOFF
) -> DataFrame:
    """Compute log-scaled summary statistics of the mean line amounts on which points were issued and redeemed."""
    names = get_feature_names(
        MEASURE_FAMILIES["trn_sum_from_iss"], MEASURE_FAMILIES["trn_sum_from_red"]
    )
    return _features(spark, data_dir, names, cutoff)


def favourite_product_features(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = RECENT_CUTOFF
) -> DataFrame:
    """Count the purchase lines for each client's most frequently purchased product."""
    return _features(spark, data_dir, FAVOURITE_FEATURES, cutoff)


def training_matrix(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    cutoff: datetime = RECENT_CUTOFF,
) -> DataFrame:
    """Write one row per labelled client, with the treatment flag, target and 53 features as non-null doubles.

    The output table also includes the features assembled into an MLlib vector, in column order.
    """
    labels = read_table(spark, data_dir, "uplift_train")
    require_cardholders(
        labels, read_table(spark, data_dir, "cardholders"), "uplift_train"
    )
    matrix = assemble_features(
        labels.join(feature_table(spark, data_dir, cutoff=cutoff), "client_id"),
        SELECTED_FEATURES,
    )
    return store(
        matrix, f"{resolve_output_dir(spark, output_dir, 'matrix')}/training_matrix"
    ).drop("features")


def _features(
    spark: SparkSession, data_dir: str, names: Sequence[str], cutoff: datetime
) -> DataFrame:
    cardholders = read_table(spark, data_dir, "cardholders")
    purchases = read_table(spark, data_dir, "purchases")
    return client_features(cardholders, purchases, names, cutoff)
