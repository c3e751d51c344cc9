"""Jobs that reduce the inputs' storage size through downcasting and dictionary encoding."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from liftwright.functions.numeric import to_float32
from liftwright.operators.encoding import build_dictionaries, decode, encode
from liftwright.operators.narrowing import infer_narrowest_types, write_downcast_table
from liftwright.session import run_concurrently
from liftwright.sources.schemas import (
    INPUT_SCHEMAS,
    PURCHASE_ID_COLUMNS,
    PURCHASE_MEASURES,
)
from liftwright.sources.storage import (
    resolve_output_dir,
    read_table,
    read_tables,
    create_small_dataframe,
    store,
)

# Sentinel code for a null ID in the compact purchase table.
NULL_CODE = -1

_CODE_COLUMNS = {
    name: name.removesuffix("_id") + "_code" for name in PURCHASE_ID_COLUMNS
}


def narrow_types(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write each input downcast to the narrowest types that fit its values, and return the type mapping."""
    folder = resolve_output_dir(spark, output_dir, "narrowed")
    tables = read_tables(spark, data_dir, *INPUT_SCHEMAS)

    def downcast_table(name: str) -> dict[str, str]:
        types = infer_narrowest_types(tables[name])
        write_downcast_table(tables[name], types, f"{folder}/{name}")
        return types

    target_types = run_concurrently(
        spark, {name: partial(downcast_table, name) for name in tables}
    )
    rows = [
        (name, column, dtype, target_types[name][column])
        for name in tables
        for column, dtype in tables[name].dtypes
    ]
    return create_small_dataframe(
        spark,
        rows,
        "table_name string, column_name string, from_type string, to_type string",
    )


def dictionary_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sorted encoding dictionaries for the four ID columns of the purchase lines."""
    return build_dictionaries(
        read_table(spark, data_dir, "purchases"), PURCHASE_ID_COLUMNS
    )


def compact_purchases(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the purchase lines with dictionary-encoded IDs and float32 measures, along with the dictionaries."""
    folder = resolve_output_dir(spark, output_dir, "compact")
    purchases = read_table(spark, data_dir, "purchases")
    dictionaries = store(
        build_dictionaries(purchases, PURCHASE_ID_COLUMNS),
        f"{folder}/dictionaries",
        ["column_name"],
    )
    downcast_df = purchases.withColumns(
        {name: to_float32(col(name)) for name in PURCHASE_MEASURES}
    )
    encoded_df = encode(downcast_df, dictionaries, PURCHASE_ID_COLUMNS).fillna(
        NULL_CODE, PURCHASE_ID_COLUMNS
    )
    return store(
        encoded_df.withColumnsRenamed(_CODE_COLUMNS), f"{folder}/compact_purchases"
    )


def restore_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of ``compact_purchases`` and decode the IDs back to strings."""
    encoded_df = spark.read.parquet(f"{folder}/compact_purchases")
    renamed_df = encoded_df.withColumnsRenamed(
        {code_column: name for name, code_column in _CODE_COLUMNS.items()}
    )
    return decode(
        renamed_df, spark.read.parquet(f"{folder}/dictionaries"), PURCHASE_ID_COLUMNS
    )
