"""Baseline learners to compare boosted trees against: segment averages and logistic regression."""

from collections.abc import Sequence

from pyspark.ml import Estimator, Model, Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import DCT
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    stddev_pop,
    when,
    xxhash64,
)

from liftwright.features.table import filled
from liftwright.functions.numeric import spread
from liftwright.sources.storage import materialize

_MAX_BROADCAST_SEGMENTS = 100_000


class SegmentRateModel(Model):
    """Predicts the purchase rate of a client's segment, or the overall rate for an unseen segment.

    Rates of the ``large`` segments are broadcast, and those of any ``small`` segments use a shuffle join.
    Clients already matched to a large segment are salted in that join to avoid skew.
    """

    def __init__(self, large: DataFrame, small: DataFrame | None, overall_rate: float):
        super().__init__()
        self.large = large
        self.small = small
        self.overall_rate = overall_rate

    def _transform(self, dataset: DataFrame) -> DataFrame:
        joined = dataset.join(broadcast(self.large), "features", "left")
        rate_cols = ["segment_rate"]
        if self.small is not None:
            salt = when(col("segment_rate").isNull(), 0).otherwise(
                xxhash64("client_id")
            )
            small_segments = self.small.toDF("features", "small_rate").withColumn(
                "salt", lit(0).cast("long")
            )
            joined = joined.withColumn("salt", salt).join(
                materialize(small_segments), ["features", "salt"], "left"
            )
            rate_cols.append("small_rate")
        rate = coalesce(*rate_cols, lit(self.overall_rate))
        return joined.select(
            *dataset.columns,
            array_to_vector(array(1 - rate, rate)).alias("probability"),
        )


class SegmentRateEstimator(Estimator):
    """Learns the mean label of each segment, where a segment is one distinct feature vector."""

    def _fit(self, dataset: DataFrame) -> SegmentRateModel:
        segments = materialize(
            dataset.groupBy("features").agg(
                F.sum("label").alias("buyers"), count("*").alias("n")
            )
        )
        n_clients, min_size, overall_rate = segments.agg(
            F.sum("n"), F.min("n"), F.sum("buyers") / F.sum("n")
        ).first()
        size_threshold = n_clients / _MAX_BROADCAST_SEGMENTS
        large, small = (
            segments.filter(condition).select(
                "features", (col("buyers") / col("n")).alias("segment_rate")
            )
            for condition in (col("n") >= size_threshold, col("n") < size_threshold)
        )
        return SegmentRateModel(
            large, small if min_size < size_threshold else None, overall_rate
        )


def build_ridge_logistic(l2_penalty: float = 0.005) -> Pipeline:
    """Build a pipeline that minimises mean log-loss plus ``l2_penalty * sum(weights ** 2)`` to convergence.

    MLlib's solver rescales each feature by its standard deviation in the training data. When an outlier in
    the other arm has set a feature's scale, the penalty becomes ill-conditioned and convergence is very slow.
    The discrete cosine transform is a rotation, so it preserves the optimum while evening out the variances.
    """
    rotation = DCT(inputCol="features", outputCol="rotated")
    classifier = LogisticRegression(
        featuresCol="rotated",
        regParam=2 * l2_penalty,
        standardization=False,
        tol=1e-11,
        maxIter=500,
    )
    return Pipeline(stages=[rotation, classifier])


def z_score_columns(population: DataFrame, names: Sequence[str]) -> dict[str, Column]:
    """Return expressions that centre each imputed feature and divide it by its population standard deviation.

    A feature that is constant in ``population`` becomes 0. ``StandardScaler`` is unsuitable here
    because it divides by the sample standard deviation.
    """
    features = map(filled, names)
    moments = population.agg(
        *[array(avg(feature), spread(feature, stddev_pop)) for feature in features]
    ).first()
    return {
        name: (filled(name) - mean) / std if std else lit(0.0)
        for name, (mean, std) in zip(names, moments)
    }
