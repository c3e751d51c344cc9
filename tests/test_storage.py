"""Test table storage and the Bloom filter that restricts tables to changed keys."""

import random
import shutil
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when
from pyspark.sql.types import StructType

from liftwright.operators.filters import bloom_semi_join
from liftwright.sources.batched_tables import AppendOnlyTable, KeyedTable
from liftwright.sources.storage import (
    resolve_output_dir,
    get_checkpoint_dir,
    create_small_dataframe,
    store,
)
from tests.support import collect_sorted_rows

KEY_VALUE_SCHEMA = "k int, v int"


def test_default_output_dirs_are_unique_logged_and_under_checkpoint_dir(spark, caplog):
    first_dir, second_dir = (resolve_output_dir(spark, None, "trial") for _ in range(2))
    assert first_dir != second_dir and first_dir.startswith(get_checkpoint_dir(spark))
    assert first_dir in caplog.text and second_dir in caplog.text


def test_cluster_without_checkpoint_dir_raises():
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(fake_spark)


def test_overwrite_backs_up_previous_table(spark, tmp_path):
    store(spark.range(2), str(tmp_path / "t"))
    assert store(spark.range(5), str(tmp_path / "t")).count() == 5
    (backup_dir,) = (tmp_path / "_replaced").iterdir()
    assert spark.read.parquet(str(backup_dir)).count() == 2


def test_failed_write_preserves_existing_table(spark, tmp_path):
    store(spark.range(2), str(tmp_path / "t"))
    with pytest.raises(PySparkException, match="stopped"):
        store(
            spark.range(9).select(raise_error("stopped").cast("long")),
            str(tmp_path / "t"),
        )
    assert spark.read.parquet(str(tmp_path / "t")).count() == 2


def test_batch_append_is_atomic_and_idempotent(spark, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path), StructType.fromDDL("id long"))
    with pytest.raises(PySparkException, match="stopped"):
        table.append(
            spark.range(9).select(
                when(col("id") < 8, 1).otherwise(raise_error("stopped")).alias("id")
            ),
            0,
        )
    assert table.batches() == [] and table.read().isEmpty()
    table.append(spark.range(2), 0)
    table.append(spark.range(7), 0)
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]


@pytest.mark.usefixtures("many_ranges")
def test_keyed_table_keeps_latest_value_per_key_across_compactions(spark, tmp_path):
    rng, expected = random.Random(0), {}
    for batch_id in range(12):
        table = KeyedTable(
            spark,
            str(tmp_path),
            StructType.fromDDL(KEY_VALUE_SCHEMA),
            ["k"],
            max_pending=4,
        )
        changes = {
            key: rng.choice([None, batch_id])
            for key in rng.sample(range(15), rng.randrange(6))
        }
        expected |= changes
        table.upsert(
            create_small_dataframe(spark, changes.items(), KEY_VALUE_SCHEMA), batch_id
        )
        table.upsert(
            create_small_dataframe(spark, [(99, 99)], KEY_VALUE_SCHEMA), batch_id
        )
        assert collect_sorted_rows(table.changed_in(batch_id)) == sorted(
            changes.items()
        )
        assert collect_sorted_rows(
            table.read().join(table.read(), "k", "left_semi")
        ) == sorted(expected.items())
    table.compact()
    assert {path.name for path in (tmp_path / "snapshots").iterdir()} == {
        "batch=4",
        "batch=9",
        "batch=11",
    }
    for superseded_dir in table.superseded():
        shutil.rmtree(superseded_dir)
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "snapshots")).select("k", "v")
    ) == sorted(expected.items())
    assert (
        collect_sorted_rows(table.read()) == sorted(expected.items())
        and table.next_batch() == 12
    )


def test_unchanged_buckets_are_not_rewritten_or_read(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        StructType.fromDDL(KEY_VALUE_SCHEMA),
        ["k"],
        max_pending=2,
        buckets=8,
    )
    table.upsert(
        create_small_dataframe(
            spark, [(key, 0) for key in range(200)], KEY_VALUE_SCHEMA
        )
    )
    for batch_id in range(1, 13):
        table.upsert(create_small_dataframe(spark, [(7, batch_id)], KEY_VALUE_SCHEMA))
    bucket_counts = [
        len(list((tmp_path / "snapshots" / f"batch={batch_id}").glob("key_bucket=*")))
        for batch_id in (2, 5, 8, 11)
    ]
    assert bucket_counts == [8, 1, 1, 1]
    pruned_df = table.read(touched_by=table.changed_in(12))
    assert (
        collect_sorted_rows(pruned_df) == [(7, 12)]
        and sum("snapshots" in file for file in pruned_df.inputFiles()) == 1
    )
    assert table.read().count() == 200


@pytest.mark.parametrize(("words", "most_strays"), [(2**20, 2), (32, 270), (1, 2700)])
def test_bloom_semi_join_has_no_false_negatives_and_keeps_all_rows_per_key(
    spark, words, most_strays
):
    df = spark.range(9000).select((col("id") % 3000).cast("string").alias("k"))
    keys_df = spark.range(300).select(col("id").cast("string").alias("k"))
    counts_by_key = dict(
        bloom_semi_join(df, keys_df, "k", words).groupBy("k").count().collect()
    )
    assert {str(key) for key in range(300)} <= set(counts_by_key) and set(
        counts_by_key.values()
    ) == {3}
    assert len(counts_by_key) <= 300 + most_strays
