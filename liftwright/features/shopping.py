"""The 86 features derived from purchase lines.

Lines are aggregated once per grain (transaction, store, product), computing both windows in the same pass.
Each grain is then rolled up to a feature block with one row per client. Features are null when a client
has no groups in a window, and zero when the groups contain no valid values.
"""

from collections import defaultdict
from collections.abc import Collection, Iterator, Mapping, Sequence
from functools import partial, reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    flatten,
    get,
    log,
    nullifzero,
    size,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from liftwright.features.catalog import (
    ACTIVITY_FEATURES,
    ALL_HISTORY,
    FAVOURITE_COUNT,
    FAVOURITE_FEATURES,
    LINE_COUNT,
    MEASURE_FAMILIES,
    RECENT,
    STATISTIC_SUFFIXES,
    STORE_COUNT,
    STORE_VARIETY,
    FeatureFamily,
)
from liftwright.functions.numeric import round_float_noise, truncate
from liftwright.operators.client_layout import ClientLayout
from liftwright.operators.filters import bloom_semi_join, bloom_anti_join
from liftwright.operators.gathered_products import summarise_colocated_products
from liftwright.operators.rollups import (
    AVERAGED_MEASURES,
    LINE_COUNTERS,
    STATISTICS,
    TRANSACTION_KEY,
    TRANSACTION_MEASURES,
    count_lines,
    count_products,
    filter_not_null,
    sum_line_counters,
    aggregate_transaction_measure,
)

# The column holding a group's line count for each window.
WINDOW_LINE_COUNT_COLUMNS = {ALL_HISTORY: "n_lines", RECENT: "recent_lines"}

# Feature family for the distinct product count, by grouping key.
_VARIETY_FAMILIES = {
    "store_id": STORE_VARIETY,
    "transaction_id": MEASURE_FAMILIES["n_products"],
}


def build_feature_blocks(
    lines: DataFrame, wanted: Collection[str]
) -> Iterator[DataFrame]:
    """Yield per-client DataFrames that together cover the requested features, skipping unneeded grains."""
    measures = _required_measures(wanted)
    if not _any_requested(STORE_VARIETY.features, wanted):
        if measures:
            yield basket_features(
                compute_basket_values(lines, measures), measures, wanted
            )
        yield from _build_count_blocks(lines, wanted)
        return

    # Count distinct products per transaction along with those per store. Collecting a product set alongside
    # the amounts would force Spark to sort the full rows instead of aggregating them as they are read.
    layout = ClientLayout.measure(lines)
    if amounts := [measure for measure in measures if measure in TRANSACTION_MEASURES]:
        # Shuffle the per-transaction values, which are much smaller than the partial aggregation buffers.
        yield basket_features(
            layout.dealt(compute_basket_values(lines, amounts), "transaction_id"),
            amounts,
            wanted,
        )
    keys = [
        key
        for key, family in _VARIETY_FAMILIES.items()
        if _any_requested(family.features, wanted)
    ]
    yield _build_product_features(lines, layout, keys, wanted)


def required_line_columns(wanted: Collection[str]) -> set[str]:
    """Return the purchase line columns needed to compute the requested features."""
    columns = {"client_id", "transaction_datetime"}
    for measure in _required_measures(wanted):
        columns |= {
            "transaction_id",
            measure if measure in TRANSACTION_MEASURES else "product_id",
        }
    for column, features in {
        "store_id": ACTIVITY_FEATURES,
        "product_id": FAVOURITE_FEATURES,
    }.items():
        if _any_requested((*features, *STORE_VARIETY.features), wanted):
            columns.add(column)
    return columns


def build_blocks_from_sums(
    baskets: DataFrame,
    products: DataFrame,
    wanted: Collection[str],
    updated_transactions: DataFrame | None,
) -> Iterator[DataFrame]:
    """Yield feature blocks from ``basket_sums`` and ``product_sums`` computed over any batching of the lines.

    ``updated_transactions`` must include every ``transaction_id`` that spans batches. Pass None for a single batch.
    """
    if measures := _required_measures(wanted):
        yield basket_features(
            _merge_basket_sums(baskets, updated_transactions, measures),
            measures,
            wanted,
        )
    if _any_requested(STORE_VARIETY.features, wanted):
        yield _build_product_features(
            products, ClientLayout.measure(products), ["store_id"], wanted
        )
    else:
        yield from _build_count_blocks(products, wanted)


def basket_sums(lines: DataFrame) -> DataFrame:
    """Compute mergeable partial aggregates (sums, counts and product sets) per transaction and window."""
    aggs = []
    for window, count_col in WINDOW_LINE_COUNT_COLUMNS.items():
        when_in_window = partial(when, col(count_col) > 0)
        aggs += [
            F.sum(when_in_window(col(name))).alias(f"{window}sum_{name}")
            for name in TRANSACTION_MEASURES
        ]
        aggs += [
            count(when_in_window(col(name))).alias(f"{window}count_{name}")
            for name in AVERAGED_MEASURES
        ]
        aggs.append(
            collect_set(when_in_window(col("product_id"))).alias(f"{window}products")
        )
    return (
        filter_not_null(lines, "transaction_id")
        .groupBy(*TRANSACTION_KEY)
        .agg(*sum_line_counters(), *aggs)
    )


def product_sums(lines: DataFrame) -> DataFrame:
    """Count lines per client, store and product. The counts are additive across batches."""
    return count_lines(lines, "store_id", "product_id")


def _merge_basket_sums(
    sums: DataFrame, updated_transactions: DataFrame | None, measures: Sequence[str]
) -> DataFrame:
    """Merge ``basket_sums`` output into per-transaction values, shuffling only the ``updated_transactions``."""

    def merge_column(name: str) -> Column:
        return (
            array_distinct(flatten(collect_list(name)))
            if name.endswith("products")
            else F.sum(name)
        )

    def finalise_measure(measure: str, window: str) -> Column:
        if measure == "n_products":
            return size(f"{window}products")
        total = col(f"{window}sum_{measure}")
        if measure in AVERAGED_MEASURES:
            return try_divide(total, col(f"{window}count_{measure}"))
        return zeroifnull(total)

    values = [
        when(col(count_col) > 0, finalise_measure(measure, window)).alias(
            window + MEASURE_FAMILIES[measure].name
        )
        for measure in measures
        for window, count_col in WINDOW_LINE_COUNT_COLUMNS.items()
    ]
    if updated_transactions is not None:
        aggs = [
            merge_column(name).alias(name)
            for name in sums.columns
            if name not in TRANSACTION_KEY
        ]
        merged = (
            bloom_semi_join(sums, updated_transactions, "transaction_id")
            .groupBy(*TRANSACTION_KEY)
            .agg(*aggs)
        )
        sums = bloom_anti_join(
            sums, updated_transactions, "transaction_id"
        ).unionByName(merged)
    return sums.select(*TRANSACTION_KEY, *WINDOW_LINE_COUNT_COLUMNS.values(), *values)


def _any_requested(features: Sequence[str], wanted: Collection[str]) -> bool:
    return any(name in wanted for name in features)


def _required_measures(wanted: Collection[str]) -> list[str]:
    return [
        measure
        for measure, family in MEASURE_FAMILIES.items()
        if _any_requested(family.features, wanted)
    ]


def _build_count_blocks(
    lines: DataFrame, wanted: Collection[str]
) -> Iterator[DataFrame]:
    if _any_requested(ACTIVITY_FEATURES, wanted):
        yield count_lines(lines, "store_id").groupBy("client_id").agg(
            *_activity_aggregates()
        )
    if _any_requested(FAVOURITE_FEATURES, wanted):
        yield _build_favourite_features(lines)


def _build_product_features(
    lines: DataFrame, layout: ClientLayout, keys: Sequence[str], wanted: Collection[str]
) -> DataFrame:
    """Build variety (by ``keys``), activity and favourite-product features, in one shuffle for non-skewed clients."""
    with_favourite = _any_requested(FAVOURITE_FEATURES, wanted)
    summaries = summarise_colocated_products(
        layout.gathered(lines), keys, LINE_COUNTERS
    )
    block = _build_features_from_summaries(summaries, keys, wanted, with_favourite)
    if not layout.large:
        return block

    # Pre-aggregate the skewed clients' lines into counts so that all groupings share one scan.
    counts = count_lines(layout.scattered(lines), *keys, "product_id")
    skewed_blocks = [_build_favourite_features(counts)] if with_favourite else []
    for key in keys:
        groups = _compute_variety_values(
            count_products(count_lines(counts, key, "product_id"), key), key
        )
        skewed_blocks.append(
            _summarise(
                groups,
                {key: [_VARIETY_FAMILIES[key]]},
                wanted,
                *(_activity_aggregates() if key == "store_id" else []),
            )
        )
    skewed_client_features = reduce(
        lambda left, right: left.join(right, "client_id"), skewed_blocks
    )
    # Repartition these few rows to drop their key partitioning: Spark 4.1 can misplan a join on a union
    # whose inputs are all partitioned by the join key.
    return block.unionByName(skewed_client_features.repartition(1))


def _build_features_from_summaries(
    summaries: DataFrame,
    keys: Sequence[str],
    wanted: Collection[str],
    with_favourite: bool,
) -> DataFrame:
    """Build product features from the output of ``summarise_colocated_products``."""
    arrays, features = {}, {}
    for window, count_col in WINDOW_LINE_COUNT_COLUMNS.items():
        features[window + LINE_COUNT] = nullifzero(count_col)
        features[window + STORE_COUNT] = when(
            col(count_col) > 0, zeroifnull(f"store_id_{count_col}_count")
        )
        if with_favourite:
            features[window + FAVOURITE_COUNT] = nullifzero(f"top_{count_col}")
        for key in keys:
            array_col = f"{key}_{count_col}"
            statistics = {
                name: col(f"{array_col}_{statistic}").cast("double")
                for statistic, suffix in STATISTIC_SUFFIXES.items()
                if (name := window + _VARIETY_FAMILIES[key].name + suffix) in wanted
            }
            if statistics:
                transformed = transform(
                    array(*statistics.values()), _truncate_log_statistic
                )
                arrays[array_col] = when(col(f"{array_col}_count") > 0, transformed)
                features |= {
                    name: get(array_col, index) for index, name in enumerate(statistics)
                }
    return (
        summaries.withColumns(arrays)
        .withColumns(features)
        .select("client_id", *features)
    )


def _build_favourite_features(lines: DataFrame) -> DataFrame:
    return (
        count_lines(lines, "product_id")
        .groupBy("client_id")
        .agg(*_favourite_aggregates())
    )


def compute_basket_values(lines: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Aggregate the measures per transaction for both windows, naming each column after its feature family."""
    window_filters = {ALL_HISTORY: None, RECENT: col("recent_lines") > 0}
    aggs = [
        aggregate_transaction_measure(measure, condition).alias(
            window + MEASURE_FAMILIES[measure].name
        )
        for measure in measures
        for window, condition in window_filters.items()
    ]
    return (
        filter_not_null(lines, "transaction_id")
        .groupBy(*TRANSACTION_KEY)
        .agg(*sum_line_counters(), *aggs)
    )


def basket_features(
    baskets: DataFrame, measures: Sequence[str], wanted: Collection[str]
) -> DataFrame:
    """Roll up the output of ``compute_basket_values`` into the requested per-client features."""
    return _summarise(
        baskets,
        {"transaction_id": [MEASURE_FAMILIES[measure] for measure in measures]},
        wanted,
    )


def _compute_variety_values(groups: DataFrame, key: str) -> DataFrame:
    """Add each group's distinct product count per window, null if outside the window. Line counts are preserved."""
    count_cols = {ALL_HISTORY: "n_products", RECENT: "recent_products"}
    values = {
        window
        + _VARIETY_FAMILIES[key].name: when(_in_window(key, window), col(count_col))
        for window, count_col in count_cols.items()
    }
    return groups.withColumns(values)


def _in_window(key: str, window: str) -> Column:
    return col(key).isNotNull() & (col(WINDOW_LINE_COUNT_COLUMNS[window]) > 0)


def _summarise(
    groups: DataFrame,
    families: Mapping[str, Sequence[FeatureFamily]],
    wanted: Collection[str],
    *extra_aggs: Column,
) -> DataFrame:
    """Compute the requested per-client statistics for each grouping key's families, plus any ``extra_aggs``.

    Statistics with the same post-processing are transformed as one array. A separate expression per
    feature would make the generated method too large for the JVM to compile.
    """
    grouped_stats = defaultdict(dict)
    for key in families:
        for window, family, (statistic, suffix) in product(
            WINDOW_LINE_COUNT_COLUMNS, families[key], STATISTIC_SUFFIXES.items()
        ):
            if (name := window + family.name + suffix) in wanted:
                grouped_stats[key, window, family.logged][name] = STATISTICS[statistic](
                    window + family.name
                )

    arrays, features = {}, {}
    for (key, window, log_scaled), statistics in grouped_stats.items():
        array_col = f"_statistics_{len(arrays)}"
        transformed = transform(
            array(*statistics.values()),
            _truncate_log_statistic if log_scaled else _truncate_statistic,
        )
        arrays[array_col] = when(bool_or(_in_window(key, window)), transformed).alias(
            array_col
        )
        features |= {
            name: get(array_col, index) for index, name in enumerate(statistics)
        }
    return (
        groups.groupBy("client_id")
        .agg(*arrays.values(), *extra_aggs)
        .withColumns(features)
        .drop(*arrays)
    )


def _truncate_statistic(statistic: Column) -> Column:
    return truncate(round_float_noise(statistic))


def _truncate_log_statistic(statistic: Column) -> Column:
    return truncate(log(round_float_noise(statistic)))


def _activity_aggregates() -> Iterator[Column]:
    for window, count_col in WINDOW_LINE_COUNT_COLUMNS.items():
        total = F.sum(count_col)
        is_active = total > 0
        yield when(is_active, total).alias(window + LINE_COUNT)
        yield when(is_active, count_if(_in_window("store_id", window))).alias(
            window + STORE_COUNT
        )


def _favourite_aggregates() -> Iterator[Column]:
    for window, count_col in WINDOW_LINE_COUNT_COLUMNS.items():
        yield F.max(when(_in_window("product_id", window), col(count_col))).alias(
            window + FAVOURITE_COUNT
        )
