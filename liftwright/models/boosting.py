"""Gradient-boosted trees as the base learner for each arm."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise, product

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    col,
    exp,
    lit,
    posexplode,
    transform,
)

from liftwright.models.two_model import (
    TwoModelUplift,
    UpliftModel,
    prepare_training_data,
)
from liftwright.operators.arms import ARM_FLAGS, in_arm, in_fold
from liftwright.session import run_concurrently
from liftwright.sources.storage import materialize, create_small_dataframe


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters for gradient-boosted trees with log-loss. ``tasks`` is passed to ``TwoModelUplift``."""

    n_estimators: int = 100
    learning_rate: float = 0.1
    max_depth: int = 5
    min_data_in_leaf: int = 20
    row_share: float = 1.0
    feature_share: float = 1.0
    max_bins: int = 255
    seed: int = 42
    tasks: int = 0

    def classifier(self) -> GBTClassifier:
        """Build the MLlib classifier, which subsamples rows per tree and features per node."""
        return GBTClassifier(
            lossType="logistic",
            maxIter=self.n_estimators,
            stepSize=self.learning_rate,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_data_in_leaf,
            subsamplingRate=self.row_share,
            featureSubsetStrategy=str(float(self.feature_share)),
            maxBins=self.max_bins,
            seed=self.seed,
        )


# Tuned hyperparameters for the scoring job, and general-purpose defaults for feature screening.
SCORING_CONFIG = Boosting(
    n_estimators=200,
    learning_rate=0.03,
    max_depth=4,
    min_data_in_leaf=3,
    row_share=0.8,
    feature_share=0.8,
    max_bins=416,
)
SCREENING_CONFIG = Boosting()


def fit_boosted(
    training_data: DataFrame, feature_names: Sequence[str], config: Boosting
) -> UpliftModel:
    """Fit the two-model scorer with boosted trees on the named features."""
    return TwoModelUplift(config.classifier(), feature_names, config.tasks).fit(
        training_data
    )


def truncate_ensembles(model: UpliftModel, n_trees: int) -> UpliftModel:
    """Return a model with each arm's ensemble truncated to its first ``n_trees`` trees.

    A tree depends only on the trees before it, so this is equivalent to stopping training after ``n_trees``.
    """
    return UpliftModel(
        {
            arm: _slice_ensemble(ensemble, 0, n_trees)
            for arm, ensemble in model.arms.items()
        },
        model.feature_names,
    )


def predict_staged_uplifts(
    model: UpliftModel, clients: DataFrame, tree_counts: Sequence[int]
) -> DataFrame:
    """Replace the ``features`` vector with ``uplifts``, the predicted uplift at each tree count.

    Equivalent to scoring with ``truncate_ensembles`` for each count, but the trees between consecutive counts
    are evaluated only once, as a block, and the block margins are summed.
    """
    block_ends = sorted(set(tree_counts))
    scored = clients
    for arm, (start, end) in product(ARM_FLAGS, pairwise([0, *block_ends])):
        block = (
            _slice_ensemble(model.arms[arm], start, end)
            .setProbabilityCol("")
            .setPredictionCol("")
        )
        scored = block.setRawPredictionCol(f"{arm}_{end}").transform(scored)

    def predict_probability(arm: str, n_blocks: Column) -> Column:
        # MLlib's margin is half the log-odds.
        return 1 / (
            1
            + exp(
                -2
                * aggregate(F.slice(arm, 1, n_blocks), lit(0.0), lambda acc, x: acc + x)
            )
        )

    passthrough_cols = [name for name in clients.columns if name != "features"]
    margins = [
        array(*[vector_to_array(f"{arm}_{end}")[1] for end in block_ends]).alias(arm)
        for arm in ARM_FLAGS
    ]
    block_counts = lit([block_ends.index(count) + 1 for count in tree_counts])
    uplifts = transform(
        block_counts,
        lambda n_blocks: predict_probability("treated", n_blocks)
        - predict_probability("control", n_blocks),
    )
    return materialize(scored.select(*passthrough_cols, *margins)).select(
        *passthrough_cols, uplifts.alias("uplifts")
    )


def _slice_ensemble(
    ensemble: GBTClassificationModel, start: int, end: int
) -> GBTClassificationModel:
    if not 1 <= end <= ensemble.getNumTrees:
        raise ValueError(
            f"The model has {ensemble.getNumTrees} trees, so it cannot be cut to {end}."
        )
    # MLlib's constructor from trees and weights is public, but has no Python wrapper.
    java_model_class = (
        SparkSession.active()._jvm.org.apache.spark.ml.classification.GBTClassificationModel
    )
    trees = ensemble._java_obj.trees()
    weights = ensemble._java_obj.treeWeights()
    return GBTClassificationModel(
        java_model_class(
            f"{ensemble.uid}_{start}_{end}", trees[start:end], weights[start:end]
        )
    )


def compute_loss_curves(model: UpliftModel, folds: DataFrame) -> DataFrame:
    """Compute each arm model's mean log-loss per boosting iteration, on that arm's clients in both folds."""

    def evaluate_fold(arm: str, fold: str) -> tuple[int, list[float | None]]:
        fold_data = prepare_training_data(
            folds.filter(in_arm(arm) & in_fold(fold)), model.feature_names
        )
        n_rows = fold_data.count()
        if not n_rows:
            return 0, [None] * model.arms[arm].getNumTrees
        # MLlib's boosting loss is twice the log-loss.
        return n_rows, [
            loss / 2 for loss in model.arms[arm].evaluateEachIteration(fold_data)
        ]

    spark = folds.sparkSession
    results = run_concurrently(
        spark,
        {
            (a, f): partial(evaluate_fold, a, f)
            for a in ARM_FLAGS
            for f in ("learn", "valid")
        },
    )
    curves = create_small_dataframe(
        spark,
        [(arm, *results[arm, "learn"], *results[arm, "valid"]) for arm in ARM_FLAGS],
        "arm string, n_learn long, learn_loss array<double>, n_valid long, valid_loss array<double>",
    )
    iterations = curves.select(
        "*", posexplode(arrays_zip("learn_loss", "valid_loss")).alias("index", "losses")
    )
    n_clients = col("n_learn") + col("n_valid")
    return iterations.select(
        "arm",
        (col("index") + 1).alias("n_trees"),
        n_clients.alias("n_clients"),
        "n_learn",
        "n_valid",
        "losses.*",
    )
