"""Feature selection jobs: fit boosted trees on the training fold with all 99 features and keep those used in splits."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from liftwright.features.catalog import ALL_FEATURES
from liftwright.features.table import read_feature_list
from liftwright.functions.dates import RECENT_CUTOFF, format_run_timestamp
from liftwright.models.boosting import SCREENING_CONFIG, Boosting
from liftwright.models.importance import (
    top_and_bottom_features,
    compute_feature_importance,
    rank_by_gain,
    rank_by_splits,
    flag_used_features,
)
from liftwright.models.validation import fit_learn_fold, validate
from liftwright.plans.campaign_data import DEFAULT_RUN_TIME, CampaignData
from liftwright.plans.scoring import fit_and_hand_over
from liftwright.session import run_concurrently
from liftwright.sources.csv_files import SCORE_PREFIX
from liftwright.sources.storage import resolve_output_dir, store

log = logging.getLogger(__name__)


def split_importance(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = RECENT_CUTOFF,
    settings: Boosting = SCREENING_CONFIG,
) -> DataFrame:
    """Rank the features in each arm's model by split count."""
    return rank_by_splits(
        _screen(_read_candidate_features(spark, data_dir, cutoff), settings)
    )


def gain_importance(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = RECENT_CUTOFF,
    settings: Boosting = SCREENING_CONFIG,
) -> DataFrame:
    """Rank the features in each arm's model by their share of total gain (loss reduction)."""
    return rank_by_gain(
        _screen(_read_candidate_features(spark, data_dir, cutoff), settings)
    )


def importance_extremes(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = RECENT_CUTOFF,
    settings: Boosting = SCREENING_CONFIG,
) -> DataFrame:
    """List the 15 most and 15 least used features in each arm's model."""
    return top_and_bottom_features(
        _screen(_read_candidate_features(spark, data_dir, cutoff), settings)
    )


def used_features_union(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    cutoff: datetime = RECENT_CUTOFF,
    settings: Boosting = SCREENING_CONFIG,
) -> DataFrame:
    """Flag the features that either arm's model splits on and write the selected feature list."""
    feature_usage = flag_used_features(
        _screen(_read_candidate_features(spark, data_dir, cutoff), settings)
    )
    _write_selected_features(
        feature_usage,
        f"{resolve_output_dir(spark, output_dir, 'selection')}/kept_features",
    )
    return feature_usage


def select_and_refit(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    prefix: str = SCORE_PREFIX,
    cutoff: datetime = RECENT_CUTOFF,
    settings: Boosting = SCREENING_CONFIG,
) -> DataFrame:
    """Run feature selection, then validate, refit, score and save using only the selected features.

    In addition to the score file and models, the output directory contains the selected feature names,
    each arm's most and least used features, and the holdout report.
    """
    data = CampaignData.read(
        spark, data_dir, ALL_FEATURES, cutoff, audience=True, folds=True
    )
    base_dir = resolve_output_dir(spark, output_dir, "selection")
    timestamp = format_run_timestamp(run_time)
    importance = _screen(data.labelled, settings)
    selected_features = _write_selected_features(
        flag_used_features(importance), f"{base_dir}/kept_features_{timestamp}"
    )
    jobs = {
        "report": lambda: store(
            validate(data.labelled, selected_features, settings),
            f"{base_dir}/holdout_{timestamp}",
        ),
        "scores": lambda: fit_and_hand_over(
            data.labelled,
            data.audience,
            selected_features,
            settings,
            base_dir,
            run_time,
            prefix,
        ),
        "extremes": lambda: store(
            top_and_bottom_features(importance),
            f"{base_dir}/importance_extremes_{timestamp}",
        ),
    }
    results = run_concurrently(spark, jobs)
    validation_score = lit(results["report"].first()["score"]).cast("double")
    return results["scores"].select(
        "client_id",
        "uplift",
        lit(len(selected_features)).alias("n_features"),
        validation_score.alias("valid_score"),
    )


def _read_candidate_features(
    spark: SparkSession, data_dir: str, cutoff: datetime
) -> DataFrame:
    return CampaignData.read_folds(spark, data_dir, ALL_FEATURES, cutoff)


def _screen(folds: DataFrame, settings: Boosting) -> DataFrame:
    return compute_feature_importance(
        folds.sparkSession, fit_learn_fold(folds, ALL_FEATURES, settings)
    )


def _write_selected_features(feature_usage: DataFrame, path: str) -> list[str]:
    store(feature_usage.filter("kept").select("feature"), path)
    selected_features = read_feature_list(feature_usage.sparkSession, path)
    log.info(
        "Kept %d features: %s", len(selected_features), ", ".join(selected_features)
    )
    return selected_features
