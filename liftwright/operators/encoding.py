"""Dictionary encoding of string columns as dense, order-preserving integer codes, at any cardinality."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    lit,
    octet_length,
    posexplode,
    spark_partition_id,
    when,
    xxhash64,
)

from liftwright.operators.ranking import with_rank

# Maximum broadcast size for one dictionary, or for its hot keys if the whole dictionary does not fit.
BROADCAST_BYTES = 32 * 2**20
_ENTRY_OVERHEAD_BYTES = 40


def build_dictionaries(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``column_name``, ``value``, ``code`` and ``n_rows`` for every distinct non-null value.

    A code is the value's zero-based rank within its column, in code-point order. All columns share one scan.
    """
    counts_df = (
        df.select(posexplode(array(*columns)).alias("index", "value"))
        .filter(col("value").isNotNull())
        .groupBy("index", "value")
        .agg(count("*").alias("n_rows"))
    )
    return with_rank(counts_df, ["value"], by=["index"]).select(
        lit(list(columns))[col("index")].alias("column_name"),
        "value",
        (col("rank") - 1).alias("code"),
        "n_rows",
    )


def encode(
    df: DataFrame,
    dictionaries_df: DataFrame,
    columns: Sequence[str],
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Replace the strings in the given columns with their codes. Null and unknown strings map to null."""
    return _apply_dictionaries(
        df, dictionaries_df, columns, {"value": "_from", "code": "_to"}, broadcast_bytes
    )


def decode(
    df: DataFrame,
    dictionaries_df: DataFrame,
    columns: Sequence[str],
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Replace the codes in the given columns with their strings. Null and unknown codes map to null."""
    return _apply_dictionaries(
        df, dictionaries_df, columns, {"code": "_from", "value": "_to"}, broadcast_bytes
    )


def _apply_dictionaries(
    df: DataFrame,
    dictionaries_df: DataFrame,
    columns: Sequence[str],
    renames: Mapping[str, str],
    broadcast_bytes: int,
) -> DataFrame:
    """Look up each column with a broadcast join if its dictionary fits the limit, otherwise a skew-aware join."""
    sized_df = dictionaries_df.withColumn(
        "bytes", octet_length("value") + _ENTRY_OVERHEAD_BYTES
    )
    totals = (
        sized_df.groupBy("column_name").agg(F.sum("bytes"), F.sum("n_rows")).collect()
    )
    column_stats = {name: (size_bytes, n_rows) for name, size_bytes, n_rows in totals}
    for column in sorted(columns, key=lambda name: column_stats.get(name, (0, 0))):
        lookup_df = sized_df.filter(col("column_name") == column).withColumnsRenamed(
            dict(renames)
        )
        size_bytes, n_rows = column_stats.get(column, (0, 0))
        if size_bytes <= broadcast_bytes:
            df = _join_dictionary(df, col(column), broadcast(lookup_df), into=column)
        else:
            # A key is hot if its share of the rows is at least its share of the byte limit, so all hot keys fit.
            hot_keys_df = lookup_df.filter(
                col("n_rows") / n_rows * broadcast_bytes >= col("bytes")
            )
            df = _lookup_skewed(df, column, lookup_df, hot_keys_df)
    return df


def _lookup_skewed(
    df: DataFrame, column: str, lookup_df: DataFrame, hot_keys_df: DataFrame
) -> DataFrame:
    """Resolve null and hot keys without a shuffle, then salt their rows in the join with the full dictionary.

    The salt depends on a row's content and partition but not on row order, so a retried task sends
    every row to the same partition. Accidental matches on the salt are ignored.
    """
    join_key = col(column)
    df = _join_dictionary(df, join_key, broadcast(hot_keys_df), into="_frequent")
    is_resolved = join_key.isNull() | col("_frequent").isNotNull()
    salt = xxhash64(spark_partition_id(), *df.columns).cast(
        lookup_df.schema["_from"].dataType
    )
    df = df.withColumn("_probe", when(is_resolved, salt).otherwise(join_key))
    df = _join_dictionary(df, col("_probe"), lookup_df, into="_rare")
    mapped_value = when(is_resolved, col("_frequent")).otherwise(col("_rare"))
    return df.withColumn(column, mapped_value).drop("_frequent", "_probe", "_rare")


def _join_dictionary(
    df: DataFrame, join_key: Column, lookup_df: DataFrame, into: str
) -> DataFrame:
    joined_df = df.join(
        lookup_df.select("_from", "_to"), join_key == col("_from"), "left"
    )
    return joined_df.withColumn(into, col("_to")).drop("_from", "_to")
