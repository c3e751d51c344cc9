"""Replace NaN and infinite values across all floating-point columns of a DataFrame."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DoubleType, FloatType

from liftwright.functions.numeric import finite, nan_to_null
from liftwright.sources.schemas import columns_of_type


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_cols = columns_of_type(df.schema, DoubleType, FloatType)
    return df.withColumns({name: nan_to_null(col(name)) for name in float_cols})


def replace_non_finite_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null in every floating-point column, so that aggregates skip them."""
    float_cols = columns_of_type(df.schema, DoubleType, FloatType)
    return df.withColumns({name: finite(col(name)) for name in float_cols})
