"""Tests for the tables shared by the modelling jobs."""

import pytest

from liftwright.features.catalog import ALL_FEATURES
from liftwright.plans import campaign_data, selection
from liftwright.plans.campaign_data import CampaignData
from tests.samples import make_campaign_tables
from tests.support import assert_same_table, collect_sorted_rows, write_tables


def test_screening_aggregates_purchases_of_labelled_clients_only(
    spark, tmp_path, monkeypatch
):
    tables = make_campaign_tables(50)
    original_client_features = campaign_data.client_features
    seen_client_ids = []
    data_dir = write_tables(tmp_path, **tables)
    labelled_ids = {row[0] for row in tables["uplift_train"]}
    expected_df = CampaignData.read(spark, data_dir, ALL_FEATURES, folds=True).labelled

    def spy_client_features(cardholders, purchases, *args):
        seen_client_ids.extend(
            client_id
            for (client_id,) in collect_sorted_rows(purchases.select("client_id"))
        )
        return original_client_features(cardholders, purchases, *args)

    monkeypatch.setattr(campaign_data, "client_features", spy_client_features)
    monkeypatch.setattr(selection, "_screen", lambda df, _: df)
    monkeypatch.setattr(selection, "rank_by_gain", lambda df: df)
    folds_df = selection.gain_importance(spark, data_dir)
    assert seen_client_ids == sorted(
        line["client_id"]
        for line in tables["purchases"]
        if line["client_id"] in labelled_ids
    )
    assert 0 < len(seen_client_ids) < len(tables["purchases"])
    assert_same_table(folds_df, expected_df)
