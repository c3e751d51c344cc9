"""Test that each job expressible in SQL matches its reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from liftwright.plans import (
    compaction,
    compaction_sql,
    exploration,
    exploration_sql,
    features,
    features_sql,
    inspection,
    inspection_sql,
    loading,
    loading_sql,
    purchases,
    purchases_sql,
    targeting,
    targeting_sql,
    upkeep,
    upkeep_sql,
)
from liftwright.streaming import campaign as campaign_streams
from liftwright.streaming import ingest, results_sql
from liftwright.streaming import purchases as purchase_streams
from tests.support import (
    DST_TIMEZONE_SETTINGS,
    MULTI_PARTITION_SETTINGS,
    assert_same_table,
    run_sql,
    session_settings,
)

SQL_MODULES = {
    compaction: compaction_sql,
    exploration: exploration_sql,
    features: features_sql,
    inspection: inspection_sql,
    loading: loading_sql,
    purchases: purchases_sql,
    targeting: targeting_sql,
    upkeep: upkeep_sql,
    campaign_streams: results_sql,
    ingest: results_sql,
    purchase_streams: results_sql,
}

# Each job's reference query is the constant with the same name in uppercase.
JOBS = {
    name: (job, getattr(sql_module, name.upper()))
    for module, sql_module in SQL_MODULES.items()
    for name, job in vars(module).items()
    if getattr(job, "__module__", None) == module.__name__
    and name[0] != "_"
    and hasattr(sql_module, name.upper())
}

# Map each input directory fixture to the Spark session settings used to run the jobs on it.
CASES = {
    "sample_dir": {},
    "awkward_dir": MULTI_PARTITION_SETTINGS | DST_TIMEZONE_SETTINGS,
    "quiet_dir": {},
}


@pytest.fixture(scope="module", params=CASES)
def outcomes(request, spark):
    """Return the input directory and a future for each selected job. Jobs run concurrently to save time."""
    data_dir = request.getfixturevalue(request.param)
    job_names = {
        item.callspec.params["job"]
        for item in request.session.items
        if "outcomes" in item.fixturenames
    }
    with session_settings(spark, CASES[request.param]), ThreadPoolExecutor(6) as pool:
        futures = {
            name: pool.submit(lambda job: job(spark, data_dir).toArrow(), JOBS[name][0])
            for name in job_names
        }
    return data_dir, futures


@pytest.mark.parametrize("job", JOBS)
def test_job_matches_reference_sql(outcomes, job):
    data_dir, futures = outcomes
    assert_same_table(futures[job].result(), run_sql(JOBS[job][1], data_dir))
