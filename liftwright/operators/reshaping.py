"""Reshaping helpers for reports that have a fixed set of rows, even on sparse or empty input."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit


def union_with_label(dfs: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union DataFrames with the same schema, prepending a column that holds each one's name."""
    labelled_dfs = [
        df.select(lit(name).alias(label_column), "*") for name, df in dfs.items()
    ]
    return reduce(DataFrame.unionByName, labelled_dfs)


def aggregate_to_rows(df: DataFrame, *agg_structs: Column) -> DataFrame:
    """Evaluate structs of aggregates in a single pass and return one row per struct, even on empty input."""
    return df.agg(array(*agg_structs).alias("rows")).select(inline("rows"))


def pad_indices(df: DataFrame, index_column: str, size: int) -> DataFrame:
    """Append an otherwise null row for each index below ``size``, so that every index appears after grouping."""
    indices = df.sparkSession.range(0, size, numPartitions=1).select(
        col("id").cast("int").alias(index_column)
    )
    return df.unionByName(indices, allowMissingColumns=True)
