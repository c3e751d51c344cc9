"""Feature importance for the gradient-boosted models. These tables have at most one row per arm and feature."""

from functools import partial

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, row_number, try_divide, when

from liftwright.models.two_model import UpliftModel
from liftwright.operators.arms import ARM_FLAGS
from liftwright.operators.reshaping import union_with_label, pad_indices
from liftwright.session import run_concurrently
from liftwright.sources.storage import resolve_output_dir

# Number of features reported at the top and at the bottom of each arm's ranking.
TOP_BOTTOM_COUNT = 15


def compute_feature_importance(spark: SparkSession, model: UpliftModel) -> DataFrame:
    """Return the number of ``splits`` and their total ``gain`` per ``arm`` and ``feature``.

    Each split's gain is weighted by its row count and its tree's weight, which gives the split's
    first-order contribution to the loss reduction. MLlib's built-in importances ignore the tree
    weights, so they overrate the late trees that mostly fit noise.
    """
    output_dir = resolve_output_dir(spark, None, "tree-nodes")
    read_jobs = {
        arm: partial(_read_split_nodes, spark, model.arms[arm], f"{output_dir}/{arm}")
        for arm in ARM_FLAGS
    }
    names = list(model.feature_names)
    nodes_by_arm = {
        arm: pad_indices(df, "index", len(names))
        for arm, df in run_concurrently(spark, read_jobs).items()
    }
    return (
        union_with_label(nodes_by_arm, "arm")
        .groupBy("arm", lit(names)[col("index")].alias("feature"))
        .agg(
            F.count("gain").alias("splits"),
            coalesce(F.sum("gain"), lit(0.0)).alias("gain"),
        )
    )


def rank_by_splits(importance_df: DataFrame) -> DataFrame:
    """Rank each arm's features by split count."""
    total_splits = F.sum("splits").over(Window.partitionBy("arm"))
    return importance_df.select(
        "arm",
        "feature",
        "splits",
        total_splits.alias("total_splits"),
        _rank_by("splits"),
    )


def rank_by_gain(importance_df: DataFrame) -> DataFrame:
    """Rank each arm's features by their share of its total gain. All shares are 0 if the model has no splits."""
    gain_share = try_divide("gain", F.sum("gain").over(Window.partitionBy("arm")))
    return importance_df.select(
        "arm", "feature", coalesce(gain_share, lit(0.0)).alias("weight")
    ).select("*", _rank_by("weight"))


def top_and_bottom_features(
    importance_df: DataFrame, count: int = TOP_BOTTOM_COUNT
) -> DataFrame:
    """Return each arm's most and least used features. The two lists can overlap if there are few features."""
    ranked_df = importance_df.select(
        "*",
        _rank_by("splits"),
        F.count("*").over(Window.partitionBy("arm")).alias("n_features"),
    )
    side_filters = {
        "most": col("rank") <= count,
        "least": col("rank") > col("n_features") - count,
    }
    selected_df = union_with_label(
        {side: ranked_df.filter(condition) for side, condition in side_filters.items()},
        "side",
    )
    return selected_df.select("arm", "rank", "side", "feature", "splits")


def flag_used_features(importance_df: DataFrame) -> DataFrame:
    """Return each feature's split count per arm, with ``kept`` set if either arm uses the feature."""
    split_counts = [
        F.sum(when(col("arm") == arm, col("splits"))).alias(f"{arm}_splits")
        for arm in ARM_FLAGS
    ]
    return importance_df.groupBy("feature").agg(
        *split_counts, (F.sum("splits") > 0).alias("kept")
    )


def _rank_by(metric: str) -> Column:
    return (
        row_number()
        .over(Window.partitionBy("arm").orderBy(desc(metric), "feature"))
        .alias("rank")
    )


def _read_split_nodes(
    spark: SparkSession, ensemble: GBTClassificationModel, path: str
) -> DataFrame:
    """Save the model to ``path`` and read each split's feature ``index`` and weighted ``gain`` from its node data."""
    ensemble.save(path)
    nodes_df = (
        spark.read.parquet(f"{path}/data")
        .select("treeID", "nodeData.*")
        .filter(col("leftChild") >= 0)
    )
    weighted_gain = (
        col("gain") * col("rawCount") * lit(ensemble.treeWeights)[col("treeID")]
    )
    return nodes_df.select(
        col("split.featureIndex").alias("index"), weighted_gain.alias("gain")
    )
