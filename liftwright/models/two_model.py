"""The two-model uplift scorer, or T-learner (Künzel et al., 2019).

Two independent classifiers predict the purchase probability, one for the treated arm and one for
the control arm. A client's uplift is the difference between the two probabilities.
"""

import math
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.ml import Estimator, Model, PipelineModel, Transformer
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from liftwright.errors import EmptyArmError
from liftwright.features.table import feature_vector
from liftwright.operators.arms import ARM_FLAGS, in_arm
from liftwright.operators.uplift import CONTACT_RATE, uplift_at_rates
from liftwright.session import run_concurrently
from liftwright.sources.storage import (
    exists,
    materialize,
    create_small_dataframe,
    staged,
    store,
)

SCORE_COLUMNS = ("p_treated", "p_control", "uplift")

_MAX_ROWS_PER_TASK = 1_000_000


class UpliftModel(Model):
    """Holds one fitted classifier per arm. ``transform`` adds ``p_treated``, ``p_control`` and ``uplift``."""

    def __init__(self, arms: Mapping[str, Transformer], feature_names: Sequence[str]):
        super().__init__()
        self.arms = dict(arms)
        self.feature_names = tuple(feature_names)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        df = dataset.withColumn("features", feature_vector(self.feature_names))
        purchase_probability = vector_to_array("probability")[1]
        for arm in ARM_FLAGS:
            df = (
                self.arms[arm]
                .transform(df)
                .select(*df.columns, purchase_probability.alias(f"p_{arm}"))
            )
        scored_df = df.withColumn("uplift", col("p_treated") - col("p_control"))
        return scored_df.select(*dataset.columns, *SCORE_COLUMNS)


class TwoModelUplift(Estimator):
    """Fits a copy of ``learner`` on each arm of a DataFrame with ``client_id``, ``treatment_flg`` and ``target``.

    The learner is any MLlib estimator that reads ``features`` and ``label`` and whose model adds
    ``probability``. Missing feature values are treated as 0.

    ``tasks`` is the number of training partitions per arm; 0 derives it from the arm's row count. Learners sample
    rows per partition, so a model is reproducible given the same clients and the same ``tasks``.
    """

    def __init__(
        self, learner: Estimator, feature_names: Sequence[str], tasks: int = 0
    ):
        super().__init__()
        self.learner = learner
        self.feature_names = tuple(feature_names)
        self.tasks = tasks

    def copy(self, extra: dict | None = None) -> "TwoModelUplift":
        """Return a copy, forwarding the param map to the learner so that MLlib's tuning tools can tune it."""
        return TwoModelUplift(self.learner.copy(extra), self.feature_names, self.tasks)

    def _fit(self, dataset: DataFrame) -> UpliftModel:
        row_counts = (
            dataset.agg(*[count_if(in_arm(arm)).alias(arm) for arm in ARM_FLAGS])
            .first()
            .asDict()
        )
        for arm, row_count in row_counts.items():
            if not row_count:
                raise EmptyArmError(f"The {arm} arm has no rows to learn from.")

        def fit_arm(arm: str, learner: Estimator) -> Transformer:
            # MLlib samples by row position within a partition. Repartition and sort by client so
            # that the same clients produce the same model regardless of the input file layout.
            arm_df = dataset.filter(in_arm(arm)).repartition(
                self.tasks or _training_partition_count(row_counts[arm]), "client_id"
            )
            return learner.fit(
                materialize(
                    prepare_training_data(
                        arm_df.sortWithinPartitions("client_id"), self.feature_names
                    )
                )
            )

        fit_jobs = {
            arm: partial(fit_arm, arm, self.learner.copy()) for arm in ARM_FLAGS
        }
        return UpliftModel(
            run_concurrently(dataset.sparkSession, fit_jobs), self.feature_names
        )


class UpliftEvaluator(Evaluator):
    """MLlib evaluator for uplift at k, ranked by the ``uplift`` column. Returns NaN if an arm's top k is empty."""

    def __init__(self, rate: float = CONTACT_RATE):
        super().__init__()
        self.rate = rate

    def _evaluate(self, dataset: DataFrame) -> float:
        score = uplift_at_rates(dataset, "uplift", [self.rate]).first()["uplift"]
        return math.nan if score is None else score


def prepare_training_data(
    labelled_df: DataFrame, feature_names: Sequence[str]
) -> DataFrame:
    """Convert labelled clients to the ``features`` and ``label`` columns that MLlib expects."""
    label = col("target").cast("double")
    return labelled_df.select(
        feature_vector(feature_names).alias("features"), label.alias("label")
    )


def save_models(
    spark: SparkSession, model: UpliftModel, model_dir: str, version: str
) -> None:
    """Save ``model_treated_<version>``, ``model_control_<version>`` and ``feature_order_<version>``, all or none."""
    feature_order_df = create_small_dataframe(
        spark, [(list(model.feature_names),)], "features array<string>"
    )
    with staged(spark, model_dir) as staging_dir:
        paths = {arm: _model_path(staging_dir, arm, version) for arm in ARM_FLAGS}
        write_jobs = {
            arm: partial(PipelineModel([model.arms[arm]]).save, path)
            for arm, path in paths.items()
        }
        run_concurrently(
            spark,
            {
                **write_jobs,
                "order": partial(
                    store, feature_order_df, _feature_order_path(staging_dir, version)
                ),
            },
        )


def load_models(spark: SparkSession, model_dir: str, version: str) -> UpliftModel:
    """Load an uplift model written by ``save_models``, for any MLlib classifier type."""
    load_jobs = {
        arm: partial(PipelineModel.load, _model_path(model_dir, arm, version))
        for arm in ARM_FLAGS
    }
    arm_models = {
        arm: pipeline.stages[0]
        for arm, pipeline in run_concurrently(spark, load_jobs).items()
    }
    return UpliftModel(arm_models, load_feature_order(spark, model_dir, version))


def load_feature_order(spark: SparkSession, model_dir: str, version: str) -> list[str]:
    """Load the feature names of the saved models, in feature vector order."""
    return spark.read.parquet(_feature_order_path(model_dir, version)).first()[
        "features"
    ]


def has_models(spark: SparkSession, model_dir: str, version: str) -> bool:
    """Return whether all outputs of ``save_models`` exist."""
    paths = [
        _feature_order_path(model_dir, version),
        *(_model_path(model_dir, arm, version) for arm in ARM_FLAGS),
    ]
    return all(exists(spark, path) for path in paths)


def _model_path(model_dir: str, arm: str, version: str) -> str:
    return f"{model_dir}/model_{arm}_{version}"


def _feature_order_path(model_dir: str, version: str) -> str:
    return f"{model_dir}/feature_order_{version}"


def _training_partition_count(n_rows: int) -> int:
    """Choose the number of partitions for iterative training.

    In each iteration a task scans its rows and then sends fixed-size statistics. The square root
    balances the two costs, and the cap on rows per task keeps each partition within memory.
    """
    return max(
        2, math.ceil(math.sqrt(n_rows) / 50), math.ceil(n_rows / _MAX_ROWS_PER_TASK)
    )
