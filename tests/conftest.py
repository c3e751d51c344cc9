"""Shared fixtures for the Spark session and input data directories."""

import os
from datetime import datetime

import pytest

from liftwright.session import create_local_session
from tests.samples import make_edge_case_tables, make_campaign_tables
from tests.support import (
    DST_TIMEZONE_SETTINGS,
    MULTI_PARTITION_SETTINGS,
    session_settings,
    write_tables,
)


@pytest.fixture(scope="session")
def spark():
    session = create_local_session()
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """The smallest generated sample of the grocery chain's tables."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """A sample with enough labelled clients for a model to detect the treatment effect."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def campaign_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("campaign"), **make_campaign_tables())


@pytest.fixture(scope="session")
def new_audience_dir(tmp_path_factory) -> str:
    """A campaign with one card issue date for all labelled clients and a different one for the audience."""
    tables = make_campaign_tables()
    audience_ids = {client_id for (client_id,) in tables["uplift_test"]}
    tables["cardholders"] = [
        (
            client_id,
            datetime(2019, 3, 5) if client_id in audience_ids else issued_at,
            *rest,
        )
        for client_id, issued_at, *rest in tables["cardholders"]
    ]
    return write_tables(tmp_path_factory.mktemp("new_audience"), **tables)


@pytest.fixture(scope="session")
def quiet_dir(tmp_path_factory) -> str:
    """A dataset with cardholders and labels, but no purchases, products or deliveries."""
    tables = {
        name: make_edge_case_tables()[name]
        for name in ("cardholders", "uplift_train", "uplift_test")
    }
    return write_tables(tmp_path_factory.mktemp("quiet"), **tables)


@pytest.fixture
def many_ranges(spark):
    with session_settings(spark, MULTI_PARTITION_SETTINGS):
        yield


@pytest.fixture
def daylight_saving_zone(spark):
    with session_settings(spark, DST_TIMEZONE_SETTINGS):
        yield
