"""Build the feature table and assemble it into feature vectors for classifiers."""

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, lit

from liftwright.features.card import build_card_features
from liftwright.features.catalog import ALL_FEATURES, SELECTED_FEATURES
from liftwright.features.shopping import build_feature_blocks
from liftwright.functions.dates import RECENT_CUTOFF
from liftwright.operators.rollups import prepare_client_lines


def client_features(
    cardholders: DataFrame,
    purchases: DataFrame,
    names: Sequence[str] = SELECTED_FEATURES,
    cutoff: datetime = RECENT_CUTOFF,
) -> DataFrame:
    """Return one row per cardholder with the requested features, in the given order.

    Purchase lines are aggregated to one row per client before joining. Requesting a store variety feature
    triggers an eager count of lines per client, to detect skewed clients that are too large for one task.
    """
    return join_feature_blocks(
        cardholders,
        build_feature_blocks(prepare_client_lines(purchases, cutoff), set(names)),
        names,
    )


def join_feature_blocks(
    cardholders: DataFrame, blocks: Iterable[DataFrame], names: Sequence[str]
) -> DataFrame:
    """Left-join per-client shopping feature blocks onto the card features and select the requested columns."""
    validate_feature_names(names)
    features = build_card_features(cardholders)
    for block in blocks:
        features = features.join(block, "client_id", "left")
    return features.select("client_id", *names)


def validate_feature_names(names: Sequence[str]) -> None:
    """Raise ``ValueError`` if any feature name is unknown or duplicated."""
    if unknown := [name for name in names if name not in ALL_FEATURES]:
        raise ValueError(f"Unknown features: {', '.join(unknown)}.")
    if duplicates := sorted({name for name in names if names.count(name) > 1}):
        raise ValueError(f"Repeated features: {', '.join(duplicates)}.")


def read_feature_list(spark: SparkSession, path: str) -> list[str]:
    """Read a list of feature names from a text file or Parquet table.

    Order is preserved for ``.txt`` files (comma- or whitespace-separated) and for lists saved with models.
    Feature selection output is unordered, so it is sorted to keep models reproducible.
    """
    if path.endswith(".txt"):
        files = spark.read.text(path, wholetext=True).collect()
        return [name for (text,) in files for name in text.replace(",", " ").split()]
    df = spark.read.parquet(path)
    if "features" in df.columns:
        return df.first()["features"]
    return sorted(row["feature"] for row in df.collect())


def filled(name: str) -> Column:
    """Cast a feature to double and fill nulls with 0 for use as model input."""
    return coalesce(col(name).cast("double"), lit(0.0))


def feature_vector(names: Sequence[str]) -> Column:
    """Build a vector of null-filled features. Use a constant if ``names`` is empty, as MLlib needs at least one."""
    return array_to_vector(array(*[filled(name) for name in names] or [lit(0.0)]))


def assemble_features(clients: DataFrame, names: Sequence[str]) -> DataFrame:
    """Replace the named columns with null-filled doubles and assemble them into a ``features`` vector column."""
    return clients.withColumns(
        {**{name: filled(name) for name in names}, "features": feature_vector(names)}
    )
