"""Persisted scores, updated incrementally from a feature store."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, zeroifnull

from liftwright.features.stored import IncrementalFeatureStore
from liftwright.models.two_model import SCORE_COLUMNS, UpliftModel
from liftwright.sources.batched_tables import AppendOnlyTable, KeyedTable


class IncrementalScoreStore:
    """Stores one model's scores for all clients in a feature store.

    Each feature batch produces a score batch with the same number, so only the clients updated in that batch are
    rescored and an interrupted run can resume. The features and scores of the initial load (batch 0) are stored
    separately as the baseline.
    """

    def __init__(
        self, features: IncrementalFeatureStore, model: UpliftModel, folder: str
    ):
        self._features, self._model = features, model
        scored_df = model.transform(features.read())
        spark = scored_df.sparkSession
        schema = scored_df.select("client_id", *SCORE_COLUMNS).schema
        self._baseline = AppendOnlyTable(spark, f"{folder}/baseline", scored_df.schema)
        self._scores = KeyedTable(spark, f"{folder}/clients", schema, ["client_id"])
        if self._scores.next_batch() == 0:
            self._baseline.append(model.transform(features.changed_in(0)), batch=0)
            self._scores.upsert(self._baseline.read(), batch=0)
        self.catch_up()

    def catch_up(self) -> None:
        """Score all feature batches that have not been scored yet."""
        for batch in range(self._scores.next_batch(), self._features.next_batch()):
            self._scores.upsert(
                self._model.transform(self._features.changed_in(batch)), batch
            )

    def read(self) -> DataFrame:
        """Return the treated and control probabilities and the uplift for every client."""
        return self._scores.read()

    def against_baseline(self) -> DataFrame:
        """Return the current features and scores, with ``uplift_before`` and whether any feature has ``changed``.

        Null and 0 compare as equal because the model treats them the same. New clients are flagged as changed and
        have a null ``uplift_before``.
        """
        feature_struct = struct(
            *[zeroifnull(name).alias(name) for name in self._model.feature_names]
        )
        baseline_df = self._baseline.read().withColumnRenamed("uplift", "uplift_before")
        return (
            self._features.read()
            .join(self.read(), "client_id")
            .join(
                baseline_df.select(
                    "client_id", "uplift_before", feature_struct.alias("before")
                ),
                "client_id",
                "left",
            )
            .withColumn("changed", ~feature_struct.eqNullSafe(col("before")))
            .drop("before")
        )
