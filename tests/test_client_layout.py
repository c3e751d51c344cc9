"""Tests for product features computed from purchase lines partitioned by client."""

import random
import re
from datetime import datetime

import pytest
from pyspark.sql.functions import count_distinct, spark_partition_id

from liftwright.features.catalog import (
    ACTIVITY_FEATURES,
    ALL_FEATURES,
    FAVOURITE_FEATURES,
    STORE_VARIETY,
)
from liftwright.features.shopping import build_feature_blocks
from liftwright.features.stored import IncrementalFeatureStore
from liftwright.features.table import client_features
from liftwright.operators import client_layout
from liftwright.operators.client_layout import ClientLayout
from liftwright.operators.gathered_products import summarise_colocated_products
from liftwright.operators.rollups import prepare_client_lines
from liftwright.plans import features_sql, upkeep, upkeep_sql
from liftwright.sources.batched_tables import KeyedTable
from liftwright.sources.storage import read_table, read_tables, create_small_dataframe
from tests.support import (
    assert_same_table,
    collect_sorted_rows,
    run_sql,
    session_settings,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("many_ranges")


@pytest.fixture(scope="module")
def shop_dir(tmp_path_factory):
    """Write synthetic purchases with duplicates and nulls in every key. One client has a third of the rows."""
    choice = random.Random(1).choice
    client_ids = [f"c{i}" for i in range(40)]
    lines = [
        {
            "client_id": "till" if i % 3 == 0 else choice([*client_ids, None]),
            "transaction_id": choice(["t1", "t2", "t3", None]),
            "transaction_datetime": choice(
                [datetime(2019, 1, 1), datetime(2019, 3, 1), None]
            ),
            "store_id": choice(["s1", "s2", None]),
            "product_id": choice(["p1", "p2", "p3", "p4", None]),
        }
        for i in range(1200)
    ]
    cardholders = [
        {"client_id": client_id} for client_id in (*client_ids, "till", "absent")
    ]
    return write_tables(
        tmp_path_factory.mktemp("shop"), cardholders=cardholders, purchases=lines
    )


def test_all_product_features_share_one_shuffle(spark, shop_dir, capsys):
    lines_df = prepare_client_lines(read_table(spark, shop_dir, "purchases"))
    for block in build_feature_blocks(
        lines_df, {*STORE_VARIETY.features, *ACTIVITY_FEATURES, *FAVOURITE_FEATURES}
    ):
        block.explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_full_feature_plan_uses_hash_aggregation_without_collect_set(
    spark, shop_dir, capsys
):
    for block in build_feature_blocks(
        prepare_client_lines(read_table(spark, shop_dir, "purchases")), ALL_FEATURES
    ):
        block.explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and not re.search(
        "ObjectHashAggregate|SortAggregate|collect_set", plan
    )


def test_products_are_counted_without_window_sort_or_explode(spark, shop_dir, capsys):
    for block in build_feature_blocks(
        prepare_client_lines(read_table(spark, shop_dir, "purchases")), ALL_FEATURES
    ):
        block.explain()
    assert not re.search("Window|Sort|Generate", capsys.readouterr().out)


def test_client_summary_spans_arrow_batches_and_does_not_count_nulls_as_ids(spark):
    rows = [
        ("a", "s1", "p1", 2),
        ("b", None, None, 4),
        ("a", "s1", "p2", 1),
        ("a", "s1", "p1", 1),
        ("c", "s1", "p1", 0),
        ("a", "s2", "p1", 1),
        ("a", "s2", "p3", 0),
        ("a", "s3", None, 9),
        ("a", None, "p1", 1),
        ("", "", "", 1),
    ]
    lines_df = create_small_dataframe(
        spark, rows, "client_id string, store_id string, product_id string, n long"
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        for n_partitions in (1, 16):
            assert collect_sorted_rows(
                summarise_colocated_products(
                    lines_df.repartition(n_partitions, "client_id"), ["store_id"], ["n"]
                )
            ) == [
                ("", 1, 1, 1, 1.0, 1, 1, None),
                ("a", 15, 5, 3, 1.0, 2, 0, 1.0),
                ("b", 4, 0, 0, None, None, None, None),
                ("c", 0, 0, 0, None, None, None, None),
            ]


def test_only_large_clients_are_split_across_partitions(spark, shop_dir):
    lines_df = prepare_client_lines(read_table(spark, shop_dir, "purchases"))
    partitioned_df = (
        ClientLayout(16, ("till",))
        .dealt(lines_df, "product_id")
        .withColumn("task", spark_partition_id())
    )
    partition_counts = dict(
        partitioned_df.groupBy("client_id").agg(count_distinct("task")).collect()
    )
    assert partition_counts.pop("till") > 1 and set(partition_counts.values()) == {1}
    assert partitioned_df.count() == lines_df.count()


@pytest.mark.parametrize(("limit", "n_large"), [(1000, 0), (100, 1), (0, 41)])
def test_features_are_independent_of_large_client_threshold(
    spark, shop_dir, monkeypatch, limit, n_large
):
    monkeypatch.setattr(client_layout, "LARGE_CLIENT_LINES", limit)
    cardholders_df, purchases_df = read_tables(
        spark, shop_dir, "cardholders", "purchases"
    ).values()
    assert (
        len(ClientLayout.measure(prepare_client_lines(purchases_df)).large) == n_large
    )
    features_df = client_features(cardholders_df, purchases_df, ALL_FEATURES)
    assert_same_table(features_df, run_sql(features_sql.FEATURE_TABLE_FULL, shop_dir))


def test_large_client_is_excluded_from_colocated_lines(spark, shop_dir, monkeypatch):
    monkeypatch.setattr(client_layout, "LARGE_CLIENT_LINES", 100)
    lines_df = prepare_client_lines(read_table(spark, shop_dir, "purchases"))
    layout = ClientLayout.measure(lines_df)
    assert layout.gathered(lines_df).filter("client_id = 'till'").isEmpty()
    assert (
        layout.scattered(lines_df).count()
        == 400
        == lines_df.count() - layout.gathered(lines_df).count()
    )


def test_refresh_matches_reference_sql_with_large_clients(
    spark, awkward_dir, tmp_path, monkeypatch
):
    lines_df = prepare_client_lines(read_table(spark, awkward_dir, "purchases"))
    line_counts = sorted(
        count for _, count in lines_df.groupBy("client_id").count().collect()
    )
    monkeypatch.setattr(
        client_layout, "LARGE_CLIENT_LINES", line_counts[len(line_counts) // 2]
    )
    assert 0 < len(ClientLayout.measure(lines_df).large) < len(line_counts)
    refreshed_df = upkeep.feature_table_refresh(
        spark, awkward_dir, output_dir=str(tmp_path)
    )
    assert_same_table(
        refreshed_df, run_sql(upkeep_sql.FEATURE_TABLE_REFRESH, awkward_dir)
    )


def test_arrow_batch_byte_limit_is_disabled_only_during_feature_store_writes(
    spark, shop_dir, tmp_path, monkeypatch
):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    observed_limits = []
    monkeypatch.setattr(
        KeyedTable,
        "upsert",
        lambda *_, **__: observed_limits.append(spark.conf.get(config_key, None)),
    )
    IncrementalFeatureStore(
        *read_tables(spark, shop_dir, "cardholders", "purchases").values(),
        str(tmp_path),
    )
    assert observed_limits == [str(2**31 - 1)]
    assert spark.conf.get(config_key, None) is None
