"""Compute numeric column ranges and downcast columns to the narrowest types that fit."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, struct
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    LongType,
    StringType,
)

from liftwright.functions.numeric import FLOAT32_MAX, nan_to_null
from liftwright.operators.encoding import build_dictionaries, encode
from liftwright.operators.reshaping import aggregate_to_rows
from liftwright.sources.schemas import columns_of_type
from liftwright.sources.storage import store

# Type name for dictionary-encoded string columns.
CATEGORY = "category"

_INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}


def compute_numeric_ranges(df: DataFrame) -> DataFrame:
    """Return ``column_name``, ``min_value`` and ``max_value`` for every numeric column, in a single pass.

    Null and NaN are ignored, but infinities are included.
    """
    range_structs = [
        struct(
            lit(name).alias("column_name"),
            min_value.cast("double").alias("min_value"),
            max_value.cast("double").alias("max_value"),
        )
        for name, (min_value, max_value) in _min_max_aggregates(df).items()
    ]
    return aggregate_to_rows(df, *range_structs)


def infer_narrowest_types(df: DataFrame) -> dict[str, str]:
    """Infer the narrowest storage type for each column.

    A numeric type qualifies if the column's range lies strictly within its bounds. Doubles are
    downcast based on range alone, so they can lose precision.
    """
    min_max_exprs = [
        array(*pair).alias(name) for name, pair in _min_max_aggregates(df).items()
    ]
    ranges = df.agg(*min_max_exprs).first().asDict() if min_max_exprs else {}
    return {
        field.name: _select_narrowest_type(
            field.dataType, *ranges.get(field.name, (None, None))
        )
        for field in df.schema
    }


def write_downcast_table(
    df: DataFrame, column_types: Mapping[str, str], output_dir: str
) -> DataFrame:
    """Write ``df`` with the given types to ``<output_dir>/table``, alongside its ``dictionaries``.

    Each categorical column is encoded with the narrowest integer type that fits its dictionary size.
    """
    categorical_cols = [
        name for name, dtype in column_types.items() if dtype == CATEGORY
    ]
    downcast_df = df.withColumns(
        {
            name: col(name).cast(dtype)
            for name, dtype in column_types.items()
            if dtype != CATEGORY
        }
    )
    if categorical_cols:
        dictionaries_df = store(
            build_dictionaries(df, categorical_cols),
            f"{output_dir}/dictionaries",
            ["column_name"],
        )
        cardinalities = dict(dictionaries_df.groupBy("column_name").count().collect())
        code_casts = {
            name: col(name).cast(
                _select_narrowest_type(LongType(), 0, cardinalities.get(name, 0))
            )
            for name in categorical_cols
        }
        downcast_df = encode(
            downcast_df, dictionaries_df, categorical_cols
        ).withColumns(code_casts)
    return store(downcast_df, f"{output_dir}/table")


def _min_max_aggregates(df: DataFrame) -> dict[str, tuple[Column, Column]]:
    numeric_cols = columns_of_type(df.schema, IntegralType, FloatType, DoubleType)
    values = {name: nan_to_null(col(name)) for name in numeric_cols}
    return {name: (F.min(value), F.max(value)) for name, value in values.items()}


def _select_narrowest_type(
    data_type: DataType, min_value: float | None, max_value: float | None
) -> str:
    if isinstance(data_type, StringType):
        return CATEGORY
    if min_value is None:
        return data_type.simpleString()
    if isinstance(data_type, IntegralType):
        type_bounds = {
            name: (-(2 ** (bits - 1)), 2 ** (bits - 1) - 1)
            for name, bits in _INTEGER_BITS.items()
        }
    else:
        type_bounds = {"float": (-FLOAT32_MAX, FLOAT32_MAX)}
    candidate_types = (
        name
        for name, (lower, upper) in type_bounds.items()
        if lower < min_value and max_value < upper
    )
    return next(candidate_types, data_type.simpleString())
