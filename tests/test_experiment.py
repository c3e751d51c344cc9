"""Tests for the experiment job, which combines the validation, sweep and scoring jobs."""

from dataclasses import replace
from datetime import datetime

import pytest
from pyarrow import csv
from liftwright.errors import UnknownClientError
from liftwright.features.catalog import (
    ACTIVITY_FEATURES,
    FAVOURITE_FEATURES,
    MEASURE_FAMILIES,
    STORE_VARIETY,
)
from liftwright.features.shopping import required_line_columns
from liftwright.features.table import client_features
from liftwright.plans import campaign_data
from liftwright.plans.experiment import run_experiment
from tests.samples import make_campaign_tables
from tests.support import make_arrow_table, make_input_dataframe

FEATURES = ["purch_sum", "age", "gender_F"]
RUN_TIME = datetime(2020, 1, 2, 3)
STAMP = "2020-01-02-03"


def write_csv_inputs(folder, tables) -> str:
    for name in ("cardholders", "purchases", "uplift_train", "uplift_test"):
        csv.write_csv(make_arrow_table(name, tables[name]), folder / f"{name}.csv")
    (folder / "products.csv").write_text(
        "colour,product_id,list_price\nred,p,on request\n"
    )
    return str(folder)


@pytest.mark.parametrize(
    ("choice", "complaint"),
    [
        ({"features": ["age", "shoe_size"]}, "Unknown features: shoe_size"),
        ({"features": ["age", "age"]}, "Repeated features: age"),
        ({"grid": {"depth": [3]}}, "Unknown learner settings: depth"),
        ({"grid": {"max_depth": []}}, "at least one value"),
    ],
)
def test_invalid_options_raise_before_reading_inputs(
    spark, tmp_path, choice, complaint
):
    with pytest.raises(ValueError, match=complaint):
        run_experiment(
            spark, str(tmp_path / "absent"), str(tmp_path), RUN_TIME, **choice
        )


@pytest.mark.parametrize(
    ("table", "row"),
    [("uplift_train", ("stranger", 1, 1)), ("uplift_test", ("stranger",))],
)
def test_client_missing_from_cardholders_raises(spark, tmp_path, table, row):
    tables = make_campaign_tables(50)
    tables[table].append(row)
    with pytest.raises(UnknownClientError, match=table):
        run_experiment(
            spark,
            write_csv_inputs(tmp_path, tables),
            str(tmp_path / "out"),
            RUN_TIME,
            features=FEATURES,
        )


def test_unused_column_is_validated_but_not_cached(spark, tmp_path, monkeypatch):
    data_dir = write_csv_inputs(tmp_path, make_campaign_tables(50))
    original_cached = campaign_data.cached
    cached_columns = set()
    with open(tmp_path / "purchases.csv", "a") as csv_file:
        # Append a synthetic line with a non-numeric value in the last amount column.
        csv_file.write(",,,,,,,,,,,,plenty\n")

    def spy_cached(df):
        cached_columns.update(df.columns)
        return original_cached(df)

    monkeypatch.setattr(campaign_data, "cached", spy_cached)
    with pytest.raises(Exception, match="trn_sum_from_red in .* is no double: plenty"):
        run_experiment(
            spark, data_dir, str(tmp_path / "out"), RUN_TIME, features=FEATURES
        )
    assert "purchase_sum" in cached_columns and not cached_columns & {
        "product_id",
        "store_id",
        "trn_sum_from_red",
    }


def test_each_feature_family_builds_from_only_its_required_columns(spark):
    cardholders_df = make_input_dataframe(spark, "cardholders", [])
    purchases_df = make_input_dataframe(spark, "purchases", [])
    families = [
        family.features for family in (*MEASURE_FAMILIES.values(), STORE_VARIETY)
    ]
    for feature_names in (["age"], ACTIVITY_FEATURES, FAVOURITE_FEATURES, *families):
        features_df = client_features(
            cardholders_df,
            purchases_df.select(*required_line_columns(feature_names)),
            feature_names,
        )
        assert features_df.columns == ["client_id", *feature_names]
