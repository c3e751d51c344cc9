"""Test the physical plan properties that let jobs scale to large inputs."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id, when

from liftwright.operators.encoding import build_dictionaries, encode
from liftwright.operators.ranking import with_rank
from liftwright.plans import (
    compaction,
    exploration,
    features,
    inspection,
    purchases,
    targeting,
)
from liftwright.sources.feeds import check_purchases
from liftwright.sources.storage import materialize, read_table

pytestmark = pytest.mark.usefixtures("many_ranges")


@pytest.fixture
def plan_of(spark, capsys, monkeypatch):
    """Provide a function that runs a DataFrame and returns its executed plan plus those of the test's checkpoints."""
    plans, dataframe_cls = [], type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def capture_plan(df: DataFrame) -> None:
        df.explain()
        plans.append(capsys.readouterr().out.split("== Initial Plan ==")[0])

    def checkpoint_and_capture_plan(df: DataFrame) -> DataFrame:
        checkpointed_df = original_checkpoint(df)
        capture_plan(df)
        return checkpointed_df

    def get_executed_plan(df: DataFrame) -> str:
        df.collect()
        capture_plan(df)
        return "\n".join(plans)

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_and_capture_plan)
    return get_executed_plan


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share a hot key and another third have a null key."""
    key = when(col("id") % 3 == 0, "hot").when(
        col("id") % 3 == 1, col("id").cast("string")
    )
    return spark.range(0, 9000, numPartitions=64).select("id", key.alias("key"))


def largest_partition_fraction(df: DataFrame) -> float:
    sizes = [
        size
        for _, size in materialize(df).groupBy(spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def test_feature_table_limits_purchase_scans_shuffles_and_joins(
    spark, sample_dir, plan_of
):
    plan = plan_of(features.feature_table_full(spark, sample_dir))
    assert len(re.findall(r"FileScan parquet \[[^\]]*transaction_datetime", plan)) <= 2
    assert len(re.findall(r"- Exchange hashpartitioning", plan)) <= 8
    assert plan.count("SortMergeJoin") <= 3


def test_single_feature_family_prunes_unused_columns(spark, sample_dir, plan_of):
    scans = re.findall(
        r"FileScan parquet \[([^\]]*)\]",
        plan_of(features.basket_value_features(spark, sample_dir)),
    )
    columns = sorted(re.sub(r"#\d+", "", scan) for scan in scans)
    assert columns == [
        "client_id",
        "client_id,transaction_id,transaction_datetime,purchase_sum",
    ]


def test_cutoff_filter_is_pushed_down_to_parquet_scan(spark, sample_dir, plan_of):
    assert "GreaterThanOrEqual(transaction_datetime" in plan_of(
        purchases.recent_lines(spark, sample_dir)
    )


def test_top_product_per_client_uses_partial_window_group_limit(
    spark, sample_dir, plan_of
):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        plan_of(purchases.top_product_per_client(spark, sample_dir)),
    )


def test_feed_lines_are_split_once_without_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(
        check_purchases(read_table(spark, sample_dir, "purchase_feed")).good()
    )
    assert plan.count("split(line_text") == 1 and "Exchange" not in plan


@pytest.mark.parametrize(
    "job",
    [
        compaction.dictionary_encode,
        exploration.measure_densities,
        inspection.exploration_slice,
        inspection.transaction_conflicts,
        targeting.uplift_by_feature,
        targeting.uplift_by_rate,
    ],
)
def test_no_cross_join_python_udf_or_single_partition_sort(
    spark, sample_dir, plan_of, job
):
    plan = plan_of(job(spark, sample_dir))
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)
    assert not re.search(
        r"Sort \[.*\n.*ShuffleQueryStage.*\n.*Exchange SinglePartition", plan
    )


def test_labels_are_not_sorted_when_folds_are_unused(spark, sample_dir, plan_of):
    assert "rangepartitioning" not in plan_of(inspection.arm_balance(spark, sample_dir))


def test_ranking_distributes_tied_keys_across_partitions(skewed):
    assert largest_partition_fraction(with_rank(skewed, ["key", "id"])) < 0.25


def test_dictionary_join_avoids_skew_on_hot_and_null_keys(skewed):
    keys_df = skewed.select("key")
    encoded_df = encode(
        keys_df,
        materialize(build_dictionaries(keys_df, ["key"])),
        ["key"],
        broadcast_bytes=1000,
    )
    assert largest_partition_fraction(encoded_df) < 0.25
