"""Tests for dictionary encoding and type narrowing."""

import math

import pytest

from liftwright.operators.encoding import build_dictionaries, decode, encode
from liftwright.operators.narrowing import infer_narrowest_types
from liftwright.plans import compaction
from liftwright.sources.schemas import PURCHASE_ID_COLUMNS
from liftwright.sources.storage import materialize, read_table, create_small_dataframe
from tests.support import assert_same_table


@pytest.mark.usefixtures("many_ranges")
@pytest.mark.parametrize(
    "broadcast_bytes", [0, 200], ids=["nothing broadcast", "frequent values broadcast"]
)
def test_encoding_is_unchanged_when_dictionaries_exceed_broadcast_limit(
    spark, awkward_dir, broadcast_bytes
):
    ids_df = read_table(spark, awkward_dir, "purchases").select(*PURCHASE_ID_COLUMNS)
    dictionaries_df = materialize(build_dictionaries(ids_df, PURCHASE_ID_COLUMNS))
    encoded_df = materialize(
        encode(ids_df, dictionaries_df, PURCHASE_ID_COLUMNS, broadcast_bytes)
    )
    assert_same_table(encoded_df, encode(ids_df, dictionaries_df, PURCHASE_ID_COLUMNS))
    assert_same_table(
        decode(encoded_df, dictionaries_df, PURCHASE_ID_COLUMNS, broadcast_bytes),
        ids_df,
    )


def test_stored_dictionaries_restore_every_id(spark, awkward_dir, tmp_path):
    compaction.compact_purchases(spark, awkward_dir, output_dir=str(tmp_path))
    lossless_columns = [*PURCHASE_ID_COLUMNS, "transaction_datetime"]
    restored_df = compaction.restore_purchases(spark, str(tmp_path))
    assert_same_table(
        restored_df.select(lossless_columns),
        read_table(spark, awkward_dir, "purchases").select(lossless_columns),
    )


@pytest.mark.parametrize(
    ("declared", "values", "expected"),
    [
        ("int", [-127, 126, None], "tinyint"),
        ("int", [0, 127], "smallint"),
        ("int", [-128, 0], "smallint"),
        ("bigint", [0, 32767], "int"),
        ("int", [2**31 - 1], "bigint"),
        ("bigint", [2**63 - 1], "bigint"),
        ("int", [None], "int"),
        ("double", [0.1, math.nan, 3e38], "float"),
        ("double", [3.4028234663852886e38], "double"),
        ("double", [-math.inf, 1.0], "double"),
        ("double", [math.nan], "double"),
        ("string", [None], "category"),
        ("boolean", [True], "boolean"),
    ],
)
def test_type_narrowing_uses_exclusive_bounds(spark, declared, values, expected):
    assert infer_narrowest_types(
        create_small_dataframe(spark, zip(values), f"x {declared}")
    ) == {"x": expected}


def test_type_narrowing_preserves_rows_and_nulls(spark, awkward_dir, tmp_path):
    compaction.narrow_types(spark, awkward_dir, output_dir=str(tmp_path))
    narrowed_df, dictionaries_df = (
        spark.read.parquet(f"{tmp_path}/cardholders/{subdir}")
        for subdir in ("table", "dictionaries")
    )
    assert [dtype for _, dtype in narrowed_df.dtypes] == [
        "tinyint",
        "timestamp_ntz",
        "timestamp_ntz",
        "smallint",
        "tinyint",
    ]
    original_df = read_table(spark, awkward_dir, "cardholders")
    assert_same_table(
        decode(narrowed_df, dictionaries_df, ["client_id", "gender"]).to(
            original_df.schema
        ),
        original_df,
    )
