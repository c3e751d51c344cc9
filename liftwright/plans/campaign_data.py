"""Datasets shared by the modelling jobs."""

from collections.abc import Collection, Mapping, Sequence
from contextlib import ExitStack
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from liftwright.features.catalog import SELECTED_FEATURES
from liftwright.features.shopping import required_line_columns
from liftwright.features.table import client_features
from liftwright.functions.dates import RECENT_CUTOFF
from liftwright.operators.arms import LABEL_COLUMNS, with_fold
from liftwright.operators.filters import bloom_semi_join
from liftwright.operators.gathered_products import NARROW_ROW_CONF
from liftwright.operators.integrity import require_cardholders
from liftwright.session import default_settings, run_concurrently
from liftwright.sources.storage import cached, materialize, read_tables

# Timestamp used in output names when a job is given no run time.
DEFAULT_RUN_TIME = datetime(2019, 3, 26, 9, 41)


class CampaignData:
    """Client features, computed once and exposed as three DataFrames.

    ``features`` contains every cardholder. ``labelled`` contains the past campaign's clients with their treatment
    flag and target, plus their holdout ``fold`` if ``folds`` is set, which requires a sort. ``audience`` contains
    the clients to score, if ``uplift_test`` is among the inputs. If a labelled or test client is not a
    cardholder, the constructor fails before reading any purchase lines.

    ``labelled_only`` drops unlabelled clients. A client's features depend only on that client's lines, so the
    other clients' lines do not need to be aggregated or shuffled.
    """

    def __init__(
        self,
        inputs: Mapping[str, DataFrame],
        names: Sequence[str] = SELECTED_FEATURES,
        cutoff: datetime = RECENT_CUTOFF,
        folds: bool = False,
        labelled_only: bool = False,
    ):
        cardholders = inputs["cardholders"]
        labels = inputs["uplift_train"].select(*LABEL_COLUMNS)
        sources = [
            source for source in ("uplift_train", "uplift_test") if source in inputs
        ]
        steps = {
            source: partial(require_cardholders, inputs[source], cardholders, source)
            for source in sources
        }
        steps["labels"] = lambda: with_fold(labels) if folds else labels
        results = run_concurrently(cardholders.sparkSession, steps)
        purchases = (
            bloom_semi_join(inputs["purchases"], labels, "client_id")
            if labelled_only
            else inputs["purchases"]
        )
        features = client_features(cardholders, purchases, names, cutoff)

        # Join the labels in the same plan that builds the features to avoid reshuffling the wide rows.
        flagged_labels = results["labels"].withColumn("is_labelled", lit(True))
        audience_flags = inputs.get("uplift_test", labels.limit(0)).select(
            "client_id", lit(True).alias("to_score")
        )
        with_labels = features.join(
            flagged_labels, "client_id", "inner" if labelled_only else "left"
        )
        with default_settings(cardholders.sparkSession, NARROW_ROW_CONF):
            clients = materialize(with_labels.join(audience_flags, "client_id", "left"))

        self.names = tuple(names)
        self.features = clients.select("client_id", *names)
        self.labelled = clients.filter("is_labelled").select(
            *results["labels"].columns, *names
        )
        self.audience = clients.filter("to_score").select("client_id", *names)

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        data_dir: str,
        names: Sequence[str] = SELECTED_FEATURES,
        cutoff: datetime = RECENT_CUTOFF,
        audience: bool = False,
        folds: bool = False,
    ) -> "CampaignData":
        """Build from the Parquet inputs. ``uplift_test`` is read only if ``audience`` is set."""
        tables = [
            "cardholders",
            "purchases",
            "uplift_train",
            *(["uplift_test"] if audience else []),
        ]
        return cls(read_tables(spark, data_dir, *tables), names, cutoff, folds)

    @classmethod
    def read_folds(
        cls,
        spark: SparkSession,
        data_dir: str,
        names: Sequence[str] = SELECTED_FEATURES,
        cutoff: datetime = RECENT_CUTOFF,
    ) -> DataFrame:
        """Return ``labelled`` with fold assignments, for jobs that score only labelled clients."""
        inputs = read_tables(
            spark, data_dir, "cardholders", "purchases", "uplift_train"
        )
        return cls(inputs, names, cutoff, folds=True, labelled_only=True).labelled

    @classmethod
    def from_csv(
        cls, inputs: Mapping[str, DataFrame], names: Sequence[str], cutoff: datetime
    ) -> "CampaignData":
        """Build from CSV inputs, with folds. Inputs are temporarily cached to avoid reparsing them for each grain."""
        pruned_inputs = {
            **inputs,
            "purchases": _select_with_forced_parsing(
                inputs["purchases"], required_line_columns(names)
            ),
        }
        with ExitStack() as stack:
            cached_inputs = {
                name: stack.enter_context(cached(df))
                for name, df in pruned_inputs.items()
            }
            return cls(cached_inputs, names, cutoff, folds=True)


def _select_with_forced_parsing(lines: DataFrame, kept: Collection[str]) -> DataFrame:
    """Select the ``kept`` columns plus a hash of the rest, so Spark still parses them and fails on malformed values."""
    unused_columns = [name for name in lines.columns if name not in kept]
    return (
        lines.withColumn("_others", F.hash(*unused_columns)).drop(*unused_columns)
        if unused_columns
        else lines
    )
