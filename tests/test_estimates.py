"""Tests that sketch-based estimates stay within their documented error bounds."""

import random

import numpy as np
import pytest

from liftwright.plans import (
    exploration,
    exploration_sql,
    inspection,
    purchases,
    targeting,
)
from liftwright.sources.schemas import PURCHASE_MEASURES
from tests.samples import make_edge_case_tables
from tests.support import collect_by_key, run_sql, write_tables


@pytest.fixture(scope="module")
def busy_dir(tmp_path_factory):
    """Write the edge-case tables plus enough distinct values to force every sketch to approximate."""
    rng = random.Random(3)
    tables = make_edge_case_tables()
    tables["uplift_train"] += [
        (f"b{i}", i % 2, rng.choice([0, 1])) for i in range(25_000)
    ]
    tables["purchases"] += [
        {
            "client_id": "a" if i % 3 == 0 else f"b{i % 24_000}",
            "transaction_id": f"t{i}",
            "product_id": f"p{i % 9_001}",
            "purchase_sum": rng.lognormvariate(5, 1),
            "trn_sum_from_iss": rng.paretovariate(1.1),
            "regular_points_spent": -5000.0 if i == 0 else 0.0,
        }
        for i in range(60_000)
    ]
    return write_tables(tmp_path_factory.mktemp("busy"), **tables)


def test_approx_client_variety_is_within_tolerance(spark, busy_dir):
    estimates = collect_by_key(
        purchases.approx_client_variety(spark, busy_dir), "client_id"
    )
    sql = """SELECT client_id, count(*) n_lines, count(DISTINCT store_id) n_stores,
             count(DISTINCT product_id) n_products, count(DISTINCT transaction_id) n_transactions
             FROM purchases WHERE client_id IS NOT NULL GROUP BY client_id"""
    exact_rows = run_sql(sql, busy_dir).to_pylist()
    assert len(estimates) == len(exact_rows)
    for exact in exact_rows:
        row = estimates[exact["client_id"]]
        assert row.n_lines == exact["n_lines"]
        assert all(
            abs(row[name] - exact[name]) <= 0.1 * exact[name]
            for name in row.__fields__[2:]
        )


def test_approx_column_cardinality_is_within_tolerance(spark, busy_dir):
    rows = inspection.approx_column_cardinality(spark, busy_dir).collect()
    assert len(rows) == 10
    for table, column, n_values, n_distinct in rows:
        (exact,) = run_sql(
            f"SELECT count({column}) n, count(DISTINCT {column}) d FROM {table}",
            busy_dir,
        ).to_pylist()
        assert (n_values, n_distinct) == (
            exact["n"],
            pytest.approx(exact["d"], rel=0.05),
        )


def test_approx_measure_quartiles_are_within_tolerance(spark, busy_dir):
    rows = collect_by_key(
        exploration.approx_measure_quartiles(spark, busy_dir), "measure", "pct"
    )
    assert len(rows) == 24
    for measure in PURCHASE_MEASURES:
        values = run_sql(
            f"SELECT {measure} FROM purchases WHERE isfinite({measure})", busy_dir
        )[0].to_numpy()
        for pct in (25, 50, 75):
            _, _, n, value = rows[measure, pct]
            assert n == len(values) and value in values
            assert (values < value).sum() <= (pct / 100 + 0.001) * n + 1
            assert (values <= value).sum() >= (pct / 100 - 0.001) * n - 1


def test_approx_measure_densities_are_within_tolerance(spark, busy_dir):
    index_columns = ["series", "point"]
    estimates = (
        exploration.approx_measure_densities(spark, busy_dir)
        .toPandas()
        .set_index(index_columns)
        .sort_index()
    )
    exact = (
        run_sql(exploration_sql.MEASURE_DENSITIES, busy_dir)
        .to_pandas()
        .set_index(index_columns)
        .sort_index()
    )
    np.testing.assert_allclose(
        estimates[["x", "bandwidth"]], exact[["x", "bandwidth"]], rtol=1e-9
    )
    assert (
        (estimates.density - exact.density).abs()
        <= 0.01 * exact.density.groupby("series").transform("max")
    ).all()


def test_approx_uplift_at_k_uses_cutoff_within_tolerance(spark, busy_dir):
    sql = """SELECT treatment_flg, target, coalesce(max(purchase_sum) FILTER (isfinite(purchase_sum)), 0) AS score
             FROM uplift_train LEFT JOIN purchases USING (client_id) GROUP BY client_id, 1, 2"""
    clients = run_sql(sql, busy_dir).to_pandas()
    rows = collect_by_key(targeting.approx_uplift_at_k(spark, busy_dir), "arm")
    for arm, flag in {"treated": 1, "control": 0}.items():
        row = rows[arm]
        arm_clients = clients[clients.treatment_flg == flag]
        selected = arm_clients[arm_clients.score >= row.cutoff]
        assert row.n_clients == len(arm_clients) and row.cutoff in set(
            arm_clients.score
        )
        assert (arm_clients.score > row.cutoff).sum() <= 0.31 * len(
            arm_clients
        ) and len(selected) >= 0.29 * len(arm_clients)
        assert (row.n_selected, row.response_rate) == (
            len(selected),
            pytest.approx(selected.target.mean()),
        )
        assert (
            row.uplift == rows["treated"].response_rate - rows["control"].response_rate
        )


@pytest.mark.parametrize(
    "job",
    [
        purchases.approx_client_variety,
        exploration.approx_measure_quartiles,
        exploration.approx_measure_densities,
    ],
)
def test_empty_purchases_return_no_estimates(spark, quiet_dir, job):
    assert job(spark, quiet_dir).isEmpty()
