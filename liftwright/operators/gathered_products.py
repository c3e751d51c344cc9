"""Per-client product counts for lines that are already partitioned by client.

Grouping by client and product yields almost one group per line, which makes Spark's windows and row-wise aggregates
expensive. Instead, each task dictionary-encodes its ids once and runs vectorised aggregations on the codes. This loads
the whole partition into memory, and ``ClientLayout`` bounds the partition size.
"""

import sys
from collections.abc import Iterator, Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# With any other limit, Spark recomputes the byte size of an Arrow batch after every row, which costs more than writing
# a row of ids. The row limit per batch still applies.
NARROW_ROW_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1)}

_STATISTICS = ("count", "mean", "max", "min", "std")


def summarise_colocated_products(
    lines_df: DataFrame, keys: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    """Aggregate raw or pre-aggregated lines to one row per client. The input must be partitioned by client.

    Each column in ``count_cols`` is summed, and ``top_<count_col>`` is its largest per-product sum, or 0. Distinct
    products are counted per value of each column in ``keys``, over the lines where the count column is positive.
    ``<key>_<count_col>_<statistic>`` holds the ``count``, ``mean``, ``max``, ``min`` and sample ``std`` of those
    distinct counts. Nulls do not count as products or key values.
    """
    schema = StructType().add("client_id", lines_df.schema["client_id"].dataType)
    for name in [*count_cols, *(f"top_{count_col}" for count_col in count_cols)]:
        schema.add(name, "long")
    for key, count_col, statistic in product(keys, count_cols, _STATISTICS):
        schema.add(
            f"{key}_{count_col}_{statistic}",
            "double" if statistic in ("mean", "std") else "long",
        )

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if buffered := list(batches):
            yield from _summarise_clients(
                pa.Table.from_batches(buffered), keys, count_cols
            ).select(schema.names).to_batches()

    return lines_df.select("client_id", "product_id", *keys, *count_cols).mapInArrow(
        summarise_partition, schema
    )


def _summarise_clients(
    lines: pa.Table, keys: Sequence[str], count_cols: Sequence[str]
) -> pa.Table:
    encoded_clients = lines["client_id"].combine_chunks().dictionary_encode()
    client_codes = encoded_clients.indices.to_numpy().astype(np.int64)
    n_clients = len(encoded_clients.dictionary)
    product_codes = _factorise_ids(lines["product_id"])
    pair_ids, pair_clients = _assign_group_ids(client_codes, product_codes)
    groupings = {
        key: _assign_group_ids(client_codes, _factorise_ids(lines[key])) for key in keys
    }

    columns = {"client_id": encoded_clients.dictionary}
    for count_col in count_cols:
        counts = lines[count_col].to_numpy().astype(np.int64)
        columns[count_col] = _reduce_by_group(np.add, client_codes, counts, n_clients)
        pair_totals = _reduce_by_group(
            np.add,
            pair_ids[product_codes >= 0],
            counts[product_codes >= 0],
            len(pair_clients),
        )
        columns[f"top_{count_col}"] = _reduce_by_group(
            np.maximum, pair_clients, pair_totals, n_clients
        )
        for key, (group_ids, group_clients) in groupings.items():
            is_counted = (counts > 0) & (group_ids >= 0)
            nonempty_groups, distinct_counts = _count_distinct_products(
                group_ids[is_counted], product_codes[is_counted]
            )
            statistics = _compute_client_statistics(
                group_clients[nonempty_groups], distinct_counts, n_clients
            )
            columns |= {
                f"{key}_{count_col}_{name}": values
                for name, values in statistics.items()
            }
    return pa.table(columns)


def _factorise_ids(ids: pa.ChunkedArray) -> np.ndarray:
    """Encode ids as zero-based integer codes, with -1 for null."""
    return (
        ids.combine_chunks()
        .dictionary_encode()
        .indices.fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )


def _assign_group_ids(
    client_codes: np.ndarray, key_codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each line's (client, key) group id, or -1 for a null key, and each group's client code."""
    n_keys = key_codes.max(initial=0) + 1
    groups = pa.array(
        client_codes * n_keys + key_codes, mask=key_codes < 0
    ).dictionary_encode()
    return (
        groups.indices.fill_null(-1).to_numpy().astype(np.int64),
        groups.dictionary.to_numpy() // n_keys,
    )


def _count_distinct_products(
    group_ids: np.ndarray, product_codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids of the non-empty groups and the number of distinct products in each."""
    stride = product_codes.max(initial=0) + 1
    group_sizes = np.bincount(group_ids)
    pairs = np.sort((group_ids * stride + product_codes)[product_codes >= 0])
    distinct_counts = np.bincount(
        pairs[np.diff(pairs, prepend=-1) > 0] // stride, minlength=len(group_sizes)
    )
    return np.flatnonzero(group_sizes), distinct_counts[group_sizes > 0]


def _compute_client_statistics(
    client_codes: np.ndarray, values: np.ndarray, n_clients: int
) -> dict[str, pa.Array]:
    """Compute summary statistics per client, with null where a client has too few values."""
    count = np.bincount(client_codes, minlength=n_clients)
    mean = _reduce_by_group(np.add, client_codes, values, n_clients) / np.maximum(
        count, 1
    )
    variance = np.bincount(
        client_codes, (values - mean[client_codes]) ** 2, n_clients
    ) / np.maximum(count - 1, 1)
    return {
        "count": pa.array(count),
        "mean": pa.array(mean, mask=count == 0),
        "max": pa.array(
            _reduce_by_group(np.maximum, client_codes, values, n_clients),
            mask=count == 0,
        ),
        "min": pa.array(
            _reduce_by_group(
                np.minimum, client_codes, values, n_clients, start=values.max(initial=0)
            ),
            mask=count == 0,
        ),
        "std": pa.array(np.sqrt(variance), mask=count < 2),
    }


def _reduce_by_group(
    ufunc: np.ufunc,
    group_ids: np.ndarray,
    values: np.ndarray,
    n_groups: int,
    start: int = 0,
) -> np.ndarray:
    results = np.full(n_groups, start, np.int64)
    ufunc.at(results, group_ids, values)
    return results
