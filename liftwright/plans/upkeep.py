"""Incremental jobs that update stored tables from daily files. Rerun with the same output directory to resume."""

from datetime import datetime
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from liftwright.features.catalog import SELECTED_FEATURES, LINE_COUNT
from liftwright.features.stored import CardholderFeatureStore, IncrementalFeatureStore
from liftwright.functions.dates import RECENT_CUTOFF, format_run_timestamp
from liftwright.models.boosting import SCORING_CONFIG, Boosting, fit_boosted
from liftwright.models.stored import IncrementalScoreStore
from liftwright.models.two_model import (
    has_models,
    load_models,
    save_models,
    load_feature_order,
)
from liftwright.operators.arms import LABEL_COLUMNS
from liftwright.operators.integrity import require_cardholders
from liftwright.operators.ranking import with_rank
from liftwright.plans.campaign_data import DEFAULT_RUN_TIME
from liftwright.sources.register import CardholderRegister
from liftwright.sources.storage import (
    materialize,
    resolve_output_dir,
    record_or_validate_settings,
    read_table,
    read_tables,
)

_REPORTED_FEATURES = ("age", LINE_COUNT)


def cardholder_upsert(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert the cardholder feed into the stored register and return the register."""
    register_dir = f"{resolve_output_dir(spark, output_dir, 'register')}/register"
    register = CardholderRegister(
        read_table(spark, data_dir, "cardholders"), register_dir
    )
    register.merge(read_table(spark, data_dir, "cardholder_feed"))
    return register.read()


def feature_table_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    cutoff: datetime = RECENT_CUTOFF,
    batches: int = 2,
) -> DataFrame:
    """Incrementally refresh the stored 53-feature table from the purchase feed and return it.

    Files are applied in name order, split into ``batches`` batches. More batches commit progress more often,
    but each costs one scan of the stored sums. ``purchases`` is read only by the first run in a directory.
    """
    table_dir = f"{resolve_output_dir(spark, output_dir, 'features')}/feature_table"
    cardholders = read_table(spark, data_dir, "cardholders")
    purchases = read_table(spark, data_dir, "purchases")
    feature_store = IncrementalFeatureStore(
        cardholders, purchases, table_dir, cutoff=cutoff
    )
    for batch_df in _split_into_batches(
        read_table(spark, data_dir, "purchase_feed"), batches
    ):
        feature_store.apply(batch_df)
    return feature_store.read()


def daily_rescore(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    model_dir: str | None = None,
    stamp: str = format_run_timestamp(DEFAULT_RUN_TIME),
    cutoff: datetime = RECENT_CUTOFF,
    settings: Boosting = SCORING_CONFIG,
    batches: int = 2,
) -> DataFrame:
    """Ingest both feeds and update the stored register, features and scores, including new cardholders.

    Scoring uses the models saved under ``stamp`` in ``model_dir``. If ``model_dir`` is unset, the first run in a
    directory fits and saves a model pair on the baseline tables, before any feed data. Feeds never trigger a refit.

    Returns every registered client's ``status``, age, line count, ``uplift``, baseline ``uplift_before``, and
    whether its features have ``changed`` since the baseline. See ``feature_table_refresh`` for ``batches``.
    """
    job_dir = f"{resolve_output_dir(spark, output_dir, 'daily')}/daily_scores"
    cardholders = read_table(spark, data_dir, "cardholders")
    purchases = read_table(spark, data_dir, "purchases")
    record_or_validate_settings(
        spark, job_dir, model_dir=model_dir, stamp=stamp, settings=settings
    )
    labels = None
    if model_dir is None and not has_models(spark, job_dir, stamp):
        labels = read_table(spark, data_dir, "uplift_train").select(*LABEL_COLUMNS)
        require_cardholders(labels, cardholders, "uplift_train")

    model_features = (
        load_feature_order(spark, model_dir, stamp) if model_dir else SELECTED_FEATURES
    )
    feature_names = list(dict.fromkeys([*model_features, *_REPORTED_FEATURES]))
    feature_store = CardholderFeatureStore(
        cardholders, purchases, job_dir, feature_names, cutoff
    )
    if labels is not None:
        train_df = materialize(labels.join(feature_store.changed_in(0), "client_id"))
        save_models(
            spark, fit_boosted(train_df, model_features, settings), job_dir, stamp
        )

    score_store = IncrementalScoreStore(
        feature_store,
        load_models(spark, model_dir or job_dir, stamp),
        f"{job_dir}/scores",
    )
    feeds = read_tables(spark, data_dir, "cardholder_feed", "purchase_feed")
    empty_feed = feeds["purchase_feed"].limit(0)
    for batch_pair in zip_longest(
        *[_split_into_batches(feed, batches) for feed in feeds.values()],
        fillvalue=empty_feed,
    ):
        feature_store.apply_both(*batch_pair)
        score_store.catch_up()
    clients = (
        feature_store.register.read()
        .select("client_id", "status")
        .join(score_store.against_baseline(), "client_id")
    )
    return clients.select(
        "client_id", "status", *_REPORTED_FEATURES, "changed", "uplift_before", "uplift"
    )


def _split_into_batches(feed: DataFrame, batches: int) -> list[DataFrame]:
    """Split a feed into at most ``batches`` batches of whole files, in name order and with similar file counts."""
    if batches < 1:
        raise ValueError(f"Files cannot be applied in {batches} batches.")
    ranked_files = with_rank(feed.select("file_name").distinct(), ["file_name"])
    batch_index = floor((col("rank") - 1) * batches / col("group_size"))
    batch_bounds = (
        ranked_files.groupBy(batch_index)
        .agg(F.min("file_name"), F.max("file_name"))
        .collect()
    )
    return [
        feed.filter(col("file_name").between(first, last))
        for _, first, last in sorted(batch_bounds)
    ]
