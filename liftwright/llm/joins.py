"""Join helpers that handle skewed keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from liftwright.llm.checkpoints import checkpoint

# Salting distributes the rows of one key across up to this many tasks.
NUM_SALT_BUCKETS = 1024


def row_key() -> Column:
    """Build a composite key of id and text hash, which distinguishes documents with a null or duplicate ``doc_id``."""
    return struct(
        col("doc_id").cast("long").alias("id"), xxhash64("text").alias("text_hash")
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``row_key`` and ``text`` of each document."""
    return docs.select(
        row_key().alias("row_key"), col("text").cast("string").alias("text")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_on_row_key(docs: DataFrame, annotations: DataFrame) -> DataFrame:
    """Left join annotations, at most one per ``row_key``, to the documents. Unmatched documents get nulls."""
    join_key = unique_column_name(docs, "row_key")
    annotations = checkpoint(annotations.withColumnRenamed("row_key", join_key))
    annotations = annotations.hint(
        "broadcast" if fits_broadcast(annotations) else "merge"
    )
    return (
        docs.drop(*annotations.columns)
        .withColumn(join_key, row_key())
        .join(annotations, join_key, "left")
        .drop(join_key)
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Measure a stored table against the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    return measure_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def measure_size_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of a materialized DataFrame in bytes."""
    return df.agg(F.sum(_value_size_bytes(struct("*"), df.schema))).first()[0] or 0


def skew_aware_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, spread: str, how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may be skewed on ``join_key``, to a materialized lookup table with few rows per key.

    A lookup table too large to broadcast is joined on the key and a salt hashed from the ``spread`` column.
    Each lookup row is replicated only for the salt values that occur with its key in ``df``.
    """
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), join_key, how)
    salted_df, salt_col = _add_salt(df, spread)
    salts_by_key = salted_df.groupBy(join_key).agg(
        collect_set(salt_col).alias(salt_col)
    )
    return _join_salted(
        salted_df,
        salts_by_key.join(lookup_df.hint("merge"), join_key),
        join_key,
        salt_col,
        how,
    )


def with_group_aggregates(
    df: DataFrame,
    group_key: str,
    spread: str,
    *aggregates: Column,
    having: Column | None = None
) -> DataFrame:
    """Add per-``group_key`` aggregates to each row, like a window function but without sending a whole group to one task.

    If ``having`` is given, return only the rows of groups whose aggregates satisfy it.
    """
    salted_df, salt_col = _add_salt(df, spread)
    groups = salted_df.groupBy(group_key).agg(
        *aggregates, collect_set(salt_col).alias(salt_col)
    )
    return _join_salted(
        salted_df,
        groups if having is None else groups.filter(having),
        group_key,
        salt_col,
        "inner",
    )


def _add_salt(df: DataFrame, spread: str) -> tuple[DataFrame, str]:
    salt_col = unique_column_name(df, "_salt")
    return (
        df.withColumn(
            salt_col, pmod(xxhash64(spread), lit(NUM_SALT_BUCKETS)).cast("short")
        ),
        salt_col,
    )


def _join_salted(
    salted_df: DataFrame, lookup_df: DataFrame, join_key: str, salt_col: str, how: str
) -> DataFrame:
    replicated_df = lookup_df.withColumn(salt_col, explode(salt_col))
    return salted_df.join(replicated_df.hint("merge"), [join_key, salt_col], how).drop(
        salt_col
    )


def _value_size_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the number of bytes a value occupies in a row."""
    if isinstance(data_type, StructType):
        return sum(
            _value_size_bytes(value[field.name], field.dataType) for field in data_type
        )
    slot_bytes = lit(8).cast("long")
    if isinstance(data_type, ArrayType):
        return coalesce(
            aggregate(
                value,
                slot_bytes,
                lambda acc, x: acc + _value_size_bytes(x, data_type.elementType),
            ),
            slot_bytes,
        )
    return (
        slot_bytes + zeroifnull(octet_length(value))
        if isinstance(data_type, StringType | BinaryType)
        else slot_bytes
    )
