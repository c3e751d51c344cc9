"""Experiment job that runs a custom feature list and model configuration from CSV inputs to the score file."""

import logging
from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from liftwright.features.catalog import SELECTED_FEATURES
from liftwright.features.table import validate_feature_names
from liftwright.functions.dates import RECENT_CUTOFF, format_run_timestamp
from liftwright.models.boosting import SCREENING_CONFIG, Boosting
from liftwright.models.two_model import load_feature_order
from liftwright.models.validation import grid_trials, run_trials, sweep_report
from liftwright.plans.campaign_data import CampaignData
from liftwright.plans.scoring import fit_and_hand_over
from liftwright.plans.validation import SETTING_GRID
from liftwright.session import run_concurrently
from liftwright.sources.csv_files import (
    SCORE_PREFIX,
    read_csv_inputs,
    read_scores,
    score_path,
)
from liftwright.sources.storage import resolve_output_dir, staged, store

log = logging.getLogger(__name__)

_ANY_CATALOGUE = {"products": "product_id string"}


def run_experiment(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    run_time: datetime,
    *,
    features: Sequence[str] = SELECTED_FEATURES,
    settings: Boosting = SCREENING_CONFIG,
    grid: Mapping[str, Sequence[float]] = SETTING_GRID,
    prefix: str = SCORE_PREFIX,
    cutoff: datetime = RECENT_CUTOFF,
    schemas: Mapping[str, str] | None = None,
    line_breaks: Mapping[str, bool] | None = None,
) -> DataFrame:
    """Run holdout validation, a hyperparameter sweep and scoring with the given features, settings and grid.

    Writes the score file, both models, their feature order, the holdout report and the sweep to ``output_dir``, tagged
    with the run timestamp. The sweep is informational: the saved models use ``settings`` and are refitted on each full arm.
    Completed trials are persisted in ``trials``, so a resumed or extended experiment fits only the missing ones.

    Returns the scores read back from the file, with the holdout score as ``valid_score``, the saved models'
    ``feature_list`` and the score file's ``output_name``. The product catalogue requires only ``product_id``.
    An unknown feature or hyperparameter fails the job before any input is read.
    """
    validate_feature_names(features)
    trials = grid_trials(settings, grid)
    timestamp = format_run_timestamp(run_time)
    folder = resolve_output_dir(spark, output_dir, "experiment")
    inputs = read_csv_inputs(
        spark, input_dir, {**_ANY_CATALOGUE, **(schemas or {})}, line_breaks
    )
    products = inputs.pop("products")
    data = CampaignData.from_csv(inputs, features, cutoff)

    def evaluate(staging_dir: str) -> float | None:
        reports = run_trials(
            data.labelled, data.names, {settings, *trials.values()}, f"{folder}/trials"
        )
        sweep = store(
            sweep_report(trials, reports), f"{staging_dir}/parameter_sweep_{timestamp}"
        )
        for param, value, score in (
            sweep.select("param", "value", "score").sort("param", "value").collect()
        ):
            log.info("Holdout score with %s = %g: %s", param, value, score)
        return store(reports[settings], f"{staging_dir}/holdout_{timestamp}").first()[
            "score"
        ]

    def fit_and_export(staging_dir: str) -> None:
        products.write.format("noop").mode("append").save()
        fit_and_hand_over(
            data.labelled,
            data.audience,
            data.names,
            settings,
            staging_dir,
            run_time,
            prefix,
        )

    with staged(spark, folder) as staging_dir:
        valid_score = run_concurrently(
            spark,
            {step: partial(step, staging_dir) for step in (evaluate, fit_and_export)},
        )[evaluate]
    path = score_path(folder, run_time, prefix)
    return read_scores(spark, path).withColumns(
        {
            "valid_score": lit(valid_score).cast("double"),
            "feature_list": lit(",".join(load_feature_order(spark, folder, timestamp))),
            "output_name": lit(path.removeprefix(f"{folder}/")),
        }
    )
