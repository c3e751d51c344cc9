"""Streaming jobs for a live campaign: tracking outcomes and scoring incoming clients."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from liftwright.features.card import gender_group
from liftwright.functions.dates import RECENT_CUTOFF, format_run_timestamp
from liftwright.models.boosting import SCORING_CONFIG, Boosting, fit_boosted
from liftwright.models.two_model import (
    SCORE_COLUMNS,
    UpliftModel,
    load_models,
    save_models,
)
from liftwright.operators.arms import response_per_group
from liftwright.operators.filters import bloom_semi_join
from liftwright.operators.integrity import require_cardholders
from liftwright.plans.campaign_data import DEFAULT_RUN_TIME, CampaignData
from liftwright.sources.batched_tables import AppendOnlyTable, KeyedTable
from liftwright.sources.storage import (
    cached,
    list_committed_tables,
    resolve_output_dir,
    read_table,
    store,
)
from liftwright.streaming.runner import apply_once, read_stream, run_stream


def stream_arm_response(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain treatment and control purchase rates, and the uplift, by gender as outcomes arrive."""
    job_dir = f"{resolve_output_dir(spark, output_dir, 'stream')}/arm_response"
    genders = read_table(spark, data_dir, "cardholders").select("client_id", "gender")
    outcomes = read_stream(spark, data_dir, "uplift_train").join(
        genders, "client_id", "left"
    )
    updates = response_per_group(outcomes, gender_group().alias("gender_group"))
    table = KeyedTable(spark, f"{job_dir}/table", updates.schema, ["gender_group"])
    run_stream(updates, partial(apply_once, table), job_dir, every)
    return table.read()


def stream_score_clients(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    every: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    cutoff: datetime = RECENT_CUTOFF,
    settings: Boosting = SCORING_CONFIG,
) -> DataFrame:
    """Score clients with saved models as they arrive in ``uplift_test``, and append the scores.

    The first run in a directory fits the models and saves them with the features. Later runs reuse
    them regardless of ``run_time``, so all scores in the directory come from the same model pair.
    """
    job_dir = f"{resolve_output_dir(spark, output_dir, 'stream')}/client_scores"
    stamps = [
        name.removeprefix("features_")
        for name in list_committed_tables(spark, job_dir)
        if name.startswith("features_")
    ]
    stamp = stamps[0] if stamps else format_run_timestamp(run_time)
    if not stamps:
        data = CampaignData.read(spark, data_dir, cutoff=cutoff)
        save_models(
            spark, fit_boosted(data.labelled, data.names, settings), job_dir, stamp
        )
        store(data.features, f"{job_dir}/features_{stamp}")
    model = load_models(spark, job_dir, stamp)
    features = spark.read.parquet(f"{job_dir}/features_{stamp}")
    return score_requests(
        read_stream(spark, data_dir, "uplift_test"), model, features, job_dir, every
    )


def score_requests(
    requests: DataFrame,
    model: UpliftModel,
    features: DataFrame,
    folder: str,
    every: str | None = None,
) -> DataFrame:
    """Score a stream of client IDs and append the results to ``<folder>/scores``. Fails on an unknown client."""

    def score_clients(clients: DataFrame) -> DataFrame:
        return model.transform(clients).select("client_id", *SCORE_COLUMNS)

    scores_table = AppendOnlyTable(
        features.sparkSession, f"{folder}/scores", score_clients(features).schema
    )

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(bloom_semi_join(features, batch_df, "client_id")) as batch_features:
            require_cardholders(batch_df, batch_features, "the scoring requests")
            scores_table.append(
                score_clients(
                    batch_df.select("client_id").join(batch_features, "client_id")
                ),
                batch_id,
            )

    run_stream(requests, score_batch, folder, every, mode="append")
    return scores_table.read()
