"""Line-by-line parsing and schema validation of raw CSV feeds.

A feed is a table of ``line_id`` (increasing in delivery order), ``file_name`` and ``line_text``.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    desc,
    explode,
    get,
    lit,
    posexplode,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructType

from liftwright.functions.csv_fields import (
    INTEGER,
    NUMBER,
    matches,
    null_if_missing,
    parse_field,
    split_record,
)
from liftwright.operators.ranking import get_first_row_per_group
from liftwright.operators.reshaping import pad_indices
from liftwright.sources.schemas import (
    CARDHOLDERS_SCHEMA,
    PURCHASES_SCHEMA,
    REJECTED_LINES_SCHEMA,
)

MALFORMED_RECORD_REASON = "shape"


class CheckedFeed:
    """A validated feed, split into typed valid records and rejected lines.

    Blank and header lines are skipped. Malformed records (invalid quoting or the wrong field count)
    are rejected with reason ``shape``. Otherwise the reason is the first column that fails
    validation, because of a value that is invalid for its type or a null ``key``.
    """

    def __init__(self, feed: DataFrame, schema: StructType, key: str | None = None):
        self._names, self._key = schema.names, key
        raw_cols = {
            name: get("fields", index) for index, name in enumerate(schema.names)
        }
        typed_df = _parse_records(feed, schema).withColumns(
            {f.name: parse_field(raw_cols[f.name], f.dataType) for f in schema}
        )

        reason = when(~_has_expected_field_count(schema), MALFORMED_RECORD_REASON)
        for field in schema:
            if field.name == key:
                reason = reason.when(col(key).isNull(), key)
            elif not isinstance(field.dataType, StringType):
                reason = reason.when(
                    col(field.name).isNull() & raw_cols[field.name].isNotNull(),
                    field.name,
                )

        checked_df = typed_df.select(
            "line_id",
            "file_name",
            "line_text",
            *schema.names,
            _evaluate_once(reason).alias("reason"),
        )
        self._lines = checked_df.withColumn(
            "line_text", when(col("reason").isNotNull(), col("line_text"))
        )

    def good(self) -> DataFrame:
        """Return ``line_id``, ``file_name`` and the typed fields of each valid record."""
        return self._lines.filter(col("reason").isNull()).select(
            "line_id", "file_name", *self._names
        )

    def latest(self) -> DataFrame:
        """Return the typed fields and ``line_id`` of the latest valid record for each key."""
        return get_first_row_per_group(
            self.good().select(*self._names, "line_id"), [self._key], [desc("line_id")]
        )

    def rejected(self) -> DataFrame:
        """Return ``line_id``, ``file_name``, ``reason`` and the raw text of each rejected line."""
        return self._lines.filter(col("reason").isNotNull()).select(
            *REJECTED_LINES_SCHEMA.names
        )

    @contextmanager
    def cached(self) -> Iterator["CheckedFeed"]:
        """Cache the validated lines so that validation runs only once for all writes inside the block."""
        self._lines.persist()
        try:
            yield self
        finally:
            self._lines.unpersist()


def check_cardholders(feed: DataFrame) -> CheckedFeed:
    """Validate a cardholder feed, requiring a non-null ``client_id``."""
    return CheckedFeed(feed, CARDHOLDERS_SCHEMA, key="client_id")


def check_purchases(feed: DataFrame) -> CheckedFeed:
    """Validate a purchase feed, in which all fields are nullable."""
    return CheckedFeed(feed, PURCHASES_SCHEMA)


def infer_types(feed: DataFrame, schema: StructType) -> DataFrame:
    """Count the null, integer, decimal and text values per column, and infer a type that fits them all.

    Only the column names and order of ``schema`` are used. Malformed records are excluded.
    """
    records = _parse_records(feed, schema).filter(_has_expected_field_count(schema))
    fields = records.select(posexplode("fields").alias("index", "field"))
    field = col("field")
    count_cols = ("n_null", "n_integer", "n_decimal", "n_text")
    type_index = (
        when(field.isNull(), count_cols.index("n_null"))
        .when(matches(field, INTEGER), count_cols.index("n_integer"))
        .when(matches(field, NUMBER), count_cols.index("n_decimal"))
        .otherwise(count_cols.index("n_text"))
    )
    type_counts = fields.groupBy("index", type_index.alias("kind")).count()
    pivoted_counts = (
        pad_indices(type_counts, "index", len(schema))
        .groupBy("index")
        .agg(
            *[
                F.sum(when(col("kind") == i, col("count")).otherwise(0)).alias(c)
                for i, c in enumerate(count_cols)
            ]
        )
    )
    only_integers = (col("n_integer") > 0) & (col("n_null") + col("n_decimal") == 0)
    return pivoted_counts.select(
        lit(schema.names)[col("index")].alias("column_name"),
        (col("index") + 1).alias("position"),
        *count_cols,
        when(col("n_text") > 0, "string")
        .when(only_integers, "bigint")
        .otherwise("double")
        .alias("inferred_type"),
    )


def _parse_records(feed: DataFrame, schema: StructType) -> DataFrame:
    """Drop blank and header lines, and split the rest into a ``fields`` array of nullable strings."""
    line = col("line_text")
    fields = transform(split_record(line), null_if_missing)
    return feed.filter(~line.isin("", ",".join(schema.names))).withColumn(
        "fields", _evaluate_once(fields)
    )


def _has_expected_field_count(schema: StructType) -> Column:
    return array_size("fields").eqNullSafe(len(schema))


def _evaluate_once(expr: Column) -> Column:
    """Wrap an expression in a generator so that downstream filters reuse its result instead of recomputing it."""
    return explode(array(expr))
