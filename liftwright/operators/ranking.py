"""Exact distributed ranking that avoids sorting a whole group in one task.

A ranking window partitioned by the two campaign arms would sort all clients in two tasks. Instead, rows
are evenly range-partitioned, numbered within each partition, and offset by the sizes of the preceding
partitions. The sorted rows are checkpointed so that executor loss cannot change partition boundaries.

The ``by`` columns must identify a fixed set of non-null groups, such as arms, series or column names.
This limits the offsets table to one row per partition plus one per group, and only that table is
collected and broadcast.
"""

from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
)

from liftwright.sources.storage import materialize, create_small_dataframe

Order = Sequence[Column | str]

# ``get_first_n_rows`` picks its sampling fraction so that this many sampled rows represent twice the limit.
_SAMPLE_ROWS = 64


def with_rank(df: DataFrame, order_by: Order, by: Sequence[str] = ()) -> DataFrame:
    """Add each row's consecutive, 1-based ``rank`` within its group, and the ``group_size``.

    End ``order_by`` with a unique key so that ranks are deterministic and ties can be split across partitions.
    """
    sorted_df = _range_partition_and_sort(df, order_by, by)
    offsets = _compute_partition_offsets(sorted_df, by, count("*"))
    rank = col("_offset") + col("_row") - col("_first_row") + 1
    return sorted_df.join(broadcast(offsets), ["_range", *by]).select(
        *df.columns, rank.alias("rank"), "group_size"
    )


def select_top_fraction(
    df: DataFrame, order_by: Order, fraction: float, by: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``floor(fraction * n)`` of each group's ``n`` rows, with their ``rank``."""
    ranked = with_rank(df, order_by, by)
    return ranked.filter(
        col("rank") <= fraction_to_row_count(col("group_size"), fraction)
    ).drop("group_size")


def fraction_to_row_count(size: Column, fraction: float) -> Column:
    """Convert a fraction to a row count as ``floor(size * fraction)``, multiplying in double precision."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"A rate lies between 0 and 1, not at {fraction}.")
    return floor(size * float(fraction))


def find_rows_at_positions(
    counts_df: DataFrame,
    order_by: Order,
    wanted: Callable[[Column, Column, Column], Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Find the rows that cover given sort positions, where each row represents ``count`` items.

    A row covers the 0-based positions from ``start`` (inclusive) to ``end`` (exclusive).
    The predicate ``wanted(start, end, group_size)`` tests whether an interval contains a target position.
    It is first used to prune whole partitions, so running totals are computed only in those that match.
    """
    sorted_df = _range_partition_and_sort(counts_df, order_by, by)
    offset = col("_offset")
    size = col("group_size")
    offsets = _compute_partition_offsets(sorted_df, by, F.sum("count")).filter(
        wanted(offset, offset + col("_weight"), size)
    )
    running_window = (
        Window.partitionBy("_range", *by)
        .orderBy("_row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        sorted_df.join(broadcast(offsets), ["_range", *by])
        .withColumn("end", offset + F.sum("count").over(running_window))
        .select(
            *counts_df.columns,
            (col("end") - col("count")).alias("start"),
            "end",
            "group_size",
        )
        .filter(wanted(col("start"), col("end"), size))
    )


def with_running_totals(
    df: DataFrame, order_by: Order, count_columns: Sequence[str]
) -> DataFrame:
    """Add an inclusive cumulative sum, ``running_<name>``, for each of ``count_columns``, which must be non-null."""
    sorted_df = _range_partition_and_sort(df, order_by, ())
    partition_sums = sorted_df.groupBy("_range").agg(
        *[F.sum(name).alias(f"_before_{name}") for name in count_columns]
    )
    offset_rows, prefix_sums = [], [0] * len(count_columns)
    for partition_id, *sums in sorted(partition_sums.collect()):
        offset_rows.append((partition_id, *prefix_sums))
        prefix_sums = [
            prefix_sum + subtotal for prefix_sum, subtotal in zip(prefix_sums, sums)
        ]
    offsets = create_small_dataframe(
        df.sparkSession, offset_rows, partition_sums.schema
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy("_row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = [
        (col(f"_before_{name}") + F.sum(name).over(running_window)).alias(
            f"running_{name}"
        )
        for name in count_columns
    ]
    return sorted_df.join(broadcast(offsets), "_range").select(*df.columns, *totals)


def get_first_n_rows(
    df: DataFrame, sort_columns: Sequence[str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows with their 1-based ``position``, regardless of storage order.

    Rows are ordered by ``sort_columns`` and then by all other columns, ascending with nulls last.
    A plain sort with a large limit sends that many rows from every partition to one task. To avoid this,
    the input is prefiltered to a few times the limit and duplicate rows are aggregated into counts.
    """
    columns = [
        *sort_columns,
        *(name for name in df.columns if name not in sort_columns),
    ]
    order_by = [asc_nulls_last(name) for name in columns]
    candidates = (
        df.orderBy(*order_by).limit(limit)
        if limit <= _SAMPLE_ROWS
        else _prefilter_top_n(df, sort_columns, limit)
    )
    intervals = find_rows_at_positions(
        candidates.groupBy(*columns).count(),
        order_by,
        lambda start, _end, _size: start < limit,
    )
    positions = sequence(col("start") + 1, least("end", lit(limit)))
    return intervals.select(explode(positions).alias("position"), *df.columns)


def get_first_row_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order
) -> DataFrame:
    """Return the first row of each group. Supports any number of groups.

    Spark keeps only each task's top row per group before the shuffle, so skewed keys are safe.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")


def _prefilter_top_n(
    df: DataFrame, sort_columns: Sequence[str], limit: int
) -> DataFrame:
    """Drop rows that cannot be in the first ``limit``, using a sampled upper bound verified by a count.

    The bound covers all sort columns, so it stays selective when the first is skewed. Its values are
    collected as strings to avoid time zone conversion of timestamps.
    """
    sample = df.select(*sort_columns).sample(_SAMPLE_ROWS / (2 * limit), seed=0)
    sample_head = sample.orderBy(*map(asc_nulls_last, sort_columns)).limit(_SAMPLE_ROWS)
    sample_rows = sample_head.select(
        *[col(name).cast("string") for name in sort_columns]
    ).collect()
    if len(sample_rows) < _SAMPLE_ROWS:
        return df
    within_bound = lit(True)
    for name in reversed(sort_columns):
        value = col(name)
        bound_str = sample_rows[-1][name]
        bound = lit(bound_str).cast(df.schema[name].dataType)
        below_bound = value.isNotNull() if bound_str is None else value < bound
        within_bound = below_bound | (value.eqNullSafe(bound) & within_bound)
    candidates = df.filter(within_bound)
    return candidates if candidates.count() >= limit else df


def _range_partition_and_sort(
    df: DataFrame, order_by: Order, by: Sequence[str]
) -> DataFrame:
    id_columns = {"_range": spark_partition_id(), "_row": monotonically_increasing_id()}
    return materialize(df.orderBy(*by, *order_by).withColumns(id_columns))


def _compute_partition_offsets(
    sorted_df: DataFrame, by: Sequence[str], weight: Column
) -> DataFrame:
    """Compute each group's weight per partition, its offset from preceding partitions, and its total weight."""
    partition_stats = sorted_df.groupBy(*by, "_range").agg(
        weight.alias("_weight"), F.min("_row").alias("_first_row")
    )
    totals: Counter = Counter()
    offset_rows = []
    for row in sorted(partition_stats.collect(), key=lambda row: row["_range"]):
        group = row[: len(by)]
        offset_rows.append((group, (*row, totals[group])))
        totals[group] += row["_weight"]
    schema = partition_stats.schema[:].add("_offset", "long").add("group_size", "long")
    return create_small_dataframe(
        sorted_df.sparkSession,
        [(*row, totals[group]) for group, row in offset_rows],
        schema,
    )
