"""Jobs that evaluate rule-based targeting as a baseline for the uplift models."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from liftwright.features.table import filled
from liftwright.functions.dates import RECENT_CUTOFF, is_recent
from liftwright.functions.numeric import finite
from liftwright.operators.arms import response_per_arm
from liftwright.operators.qini import compute_qini_points
from liftwright.operators.ranking import with_rank
from liftwright.operators.uplift import (
    CONTACT_RATE,
    best_first,
    top_of_each_arm,
    uplift_above_cutoffs,
    uplift_at_rates,
    uplift_curve,
    uplift_of_scores,
)
from liftwright.plans.campaign_data import CampaignData
from liftwright.sources.storage import read_table


def arm_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size and response rate of the treatment and control arms."""
    return response_per_arm(read_table(spark, data_dir, "uplift_train"))


def rank_by_score(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = RECENT_CUTOFF
) -> DataFrame:
    """Assign each cardholder an exact global rank by recent purchase line count."""
    scored = _with_recent_activity(spark, data_dir, "cardholders", cutoff).select(
        "client_id", "score"
    )
    return with_rank(scored, best_first("score")).drop("group_size")


def top_fraction_per_arm(
    spark: SparkSession,
    data_dir: str,
    *,
    rate: float = CONTACT_RATE,
    cutoff: datetime = RECENT_CUTOFF
) -> DataFrame:
    """Select the top ``rate`` fraction of each arm by recent purchase line count."""
    return top_of_each_arm(
        _with_recent_activity(spark, data_dir, "uplift_train", cutoff), "score", rate
    )


def uplift_at_k(
    spark: SparkSession,
    data_dir: str,
    *,
    rate: float = CONTACT_RATE,
    cutoff: datetime = RECENT_CUTOFF
) -> DataFrame:
    """Compute uplift@k for clients ranked by recent purchase line count."""
    return uplift_at_rates(
        _with_recent_activity(spark, data_dir, "uplift_train", cutoff), "score", [rate]
    ).drop("rate")


def uplift_by_rate(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = RECENT_CUTOFF
) -> DataFrame:
    """Compute uplift at contact rates from 5% to 100% for campaign sizing, ranking by recent purchase line count."""
    return uplift_curve(
        _with_recent_activity(spark, data_dir, "uplift_train", cutoff), "score"
    )


def uplift_by_feature(
    spark: SparkSession,
    data_dir: str,
    *,
    rate: float = CONTACT_RATE,
    cutoff: datetime = RECENT_CUTOFF
) -> DataFrame:
    """Evaluate each of the 53 features as a standalone targeting score, in descending and ascending order."""
    data = CampaignData.read(spark, data_dir, cutoff=cutoff)
    signs = {"high": 1, "low": -1}
    scores = {
        (name, direction): filled(name) * sign
        for name in data.names
        for direction, sign in signs.items()
    }
    feature_col, direction_col = (
        lit(list(labels))[col("score_index")] for labels in zip(*scores)
    )
    metrics = uplift_of_scores(data.labelled, list(scores.values()), rate)
    return metrics.select(
        feature_col.alias("feature"), direction_col.alias("direction"), "*"
    ).drop("score_index")


def approx_uplift_at_k(
    spark: SparkSession, data_dir: str, *, rate: float = CONTACT_RATE
) -> DataFrame:
    """Estimate uplift@k for clients scored by maximum transaction total, without computing exact ranks."""
    return uplift_above_cutoffs(_with_largest_receipt(spark, data_dir), "score", rate)


def qini_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Qini curve and its area above the random baseline, ranking by maximum transaction total."""
    return compute_qini_points(_with_largest_receipt(spark, data_dir), "score")


def _with_largest_receipt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled clients with their maximum finite transaction total as ``score`` (0 if there is none)."""
    purchases = read_table(spark, data_dir, "purchases")
    max_totals = purchases.groupBy("client_id").agg(
        F.max(finite(col("purchase_sum"))).alias("score")
    )
    return (
        read_table(spark, data_dir, "uplift_train")
        .join(max_totals, "client_id", "left")
        .fillna({"score": 0.0})
    )


def _with_recent_activity(
    spark: SparkSession, data_dir: str, table: str, cutoff: datetime
) -> DataFrame:
    """Return ``table`` with each client's count of recent purchase lines as ``score`` (null if there are none)."""
    recent_purchases = read_table(spark, data_dir, "purchases").filter(
        is_recent(cutoff)
    )
    line_counts = recent_purchases.groupBy("client_id").agg(count("*").alias("score"))
    return read_table(spark, data_dir, table).join(line_counts, "client_id", "left")
