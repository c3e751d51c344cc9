"""Exact top-k search by inner product with vector-approximation files (Weber, Schek and Blott, 1998).

Vectors are hash-partitioned into blocks. Each block quantises every dimension into equal-frequency cells and
stores the cell of each component. A search uses the cells to bound the distance, here the negated inner
product. It then reads exact vectors in order of lower bound, until no remaining candidate can displace the
k-th best. Each task searches one index block for one query block; Spark merges the partial top-k results.
"""

import math
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from liftwright.llm.arrays import serialize_arrays, deserialize_arrays
from liftwright.llm.checkpoints import checkpoint

# Below this squared norm, the inner product of any two vectors fits in a 64-bit integer.
_MAX_SQUARED_NORM = 9.2e18
# Bounds are widened by this fraction of their maximum magnitude to allow for floating-point error.
_ROUNDING_TOLERANCE = 1e-12
# Compute bounds for this many queries at a time to limit memory use, however many queries a task handles.
_BOUNDED_QUERIES = 256


class ApproximationFile(NamedTuple):
    """One block of vectors. In dimension ``d``, cell ``c`` covers values from ``lows[c, d]`` to ``highs[c, d]``."""

    ids: np.ndarray
    vectors: np.ndarray
    cells: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, vectors: np.ndarray, bits: int
    ) -> "ApproximationFile":
        """Quantise integer vectors to ``bits`` bits per component."""
        sorted_values = np.sort(vectors, axis=0)
        lows = sorted_values[np.arange(2**bits) * len(vectors) >> bits]
        cells = np.empty(vectors.shape, np.uint8)
        for dimension in range(vectors.shape[1]):
            cells[:, dimension] = (
                np.searchsorted(lows[:, dimension], vectors[:, dimension], "right") - 1
            )
        return cls(
            ids,
            _downcast_matrix(vectors),
            cells,
            lows,
            np.vstack([lows[1:] - 1, sorted_values[-1:]]),
        )

    def distance_bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on each query-vector distance, using only the cells."""
        lows, highs = (
            np.take_along_axis(edges, self.cells, 0).astype(float)
            for edges in (self.lows, self.highs)
        )
        centres = (lows + highs) / 2
        radii = (highs - lows) / 2 + _ROUNDING_TOLERANCE * (
            np.abs(lows) + np.abs(highs)
        )
        estimate = -queries.astype(float) @ centres.T
        max_error = np.abs(queries).astype(float) @ radii.T
        return estimate - max_error, estimate + max_error

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """Yield each query's top ``k`` ids and scores, excluding its own id, and the number of exact vectors read."""
        query_batches = np.split(
            queries, range(_BOUNDED_QUERIES, len(queries), _BOUNDED_QUERIES)
        )
        bounds = chain.from_iterable(
            zip(*self.distance_bounds(batch)) for batch in query_batches
        )
        for query_id, query, (lower_bounds, upper_bounds) in zip(
            query_ids, queries, bounds
        ):
            candidates = np.flatnonzero(self.ids != query_id)
            if len(candidates) > k:
                candidates = candidates[
                    lower_bounds[candidates]
                    <= np.partition(upper_bounds[candidates], k - 1)[k - 1]
                ]
            candidates = candidates[np.argsort(lower_bounds[candidates])]
            ids, scores, n_read = self.ids[:0], query[:0], 0
            while n_read < len(candidates) and (
                len(ids) < k or lower_bounds[candidates[n_read]] <= -scores[-1]
            ):
                rows = candidates[n_read : 2 * n_read + k]
                ids = np.append(ids, self.ids[rows])
                scores = np.append(scores, self.vectors[rows] @ query)
                top_k = np.lexsort((ids, -scores))[:k]
                ids = ids[top_k]
                scores = scores[top_k]
                n_read = n_read + len(rows)
            yield ids, scores, n_read


def quantise_embeddings(embeddings: DataFrame, scale: int) -> DataFrame:
    """Return ``vec_id`` and ``vector``, quantising each ``embedding`` component ``x`` to ``floor(scale * x)``.

    Rows are dropped if the id or the vector is null, if a component is null or not finite, or if the
    norm is so large that a score could overflow 64 bits. Other input columns are ignored.
    """
    scaled = transform(col("embedding").cast("array<double>"), lambda x: x * scale)
    squared_norm = aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x)
    valid_embeddings = embeddings.filter(
        col("vec_id").isNotNull() & (squared_norm < _MAX_SQUARED_NORM)
    )
    return valid_embeddings.select(
        col("vec_id").cast("long"),
        transform(scaled, lambda x: floor(x)).alias("vector"),
    )


def build_index(vectors: DataFrame, bits: int = 5, block_rows: int = 8192) -> DataFrame:
    """Build one serialized approximation ``file`` per ``block`` of about ``block_rows`` integer vectors."""
    if not 1 <= bits <= 8:
        raise ValueError(f"A cell number has 1 to 8 bits, not {bits}.")

    def build_block(table: pa.Table) -> pa.Table:
        va_file = ApproximationFile.build(
            table["vec_id"].to_numpy(), _to_matrix(table["vector"]), bits
        )
        return pa.table(
            {
                "block": table["block"][:1],
                "file": pa.array([serialize_arrays(*va_file)], pa.binary()),
            }
        )

    bucketed = vectors.select(
        "vec_id", "vector", _block_id(_block_count(vectors, block_rows)).alias("block")
    )
    return checkpoint(
        bucketed.groupBy("block").applyInArrow(build_block, "block long, file binary")
    )


def search_top_k(
    index: DataFrame, queries: DataFrame, k: int, block_rows: int = 8192
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    ``queries`` has ``vec_id`` and ``vector``. Indexed rows with the query's own id are excluded, ties go to
    the smaller id, and a query with fewer than ``k`` candidates returns them all. Shorter vectors are
    zero-padded. Duplicate indexed rows are separate candidates, whereas queries are deduplicated.
    Different queries that share an id are ranked separately.

    The index is shuffled once per ``block_rows`` queries, so matching its block size minimises shuffle volume.
    """
    if k < 1:
        raise ValueError(f"A search asks for at least one row, not {k}.")

    def serialize_query_block(table: pa.Table) -> pa.Table:
        serialized = serialize_arrays(
            table["vec_id"].to_numpy(),
            table["variant"].to_numpy(),
            _downcast_matrix(_to_matrix(table["vector"])),
        )
        return pa.table(
            {
                "query_block": table["query_block"][:1],
                "queries": pa.array([serialized], pa.binary()),
            }
        )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index_blob, query_blob in zip(batch["file"], batch["queries"]):
                yield _search_tile(
                    ApproximationFile(*deserialize_arrays(index_blob.as_py())),
                    *deserialize_arrays(query_blob.as_py()),
                    k,
                )

    queries = checkpoint(
        queries.select(
            "vec_id", "vector", xxhash64("vector").alias("variant")
        ).distinct()
    )
    n_query_blocks = _block_count(queries, block_rows)
    max_block_id = index.agg(F.max("block")).first()[0] or 0
    query_blocks = queries.withColumn("query_block", _block_id(n_query_blocks)).groupBy(
        "query_block"
    )
    query_blocks = query_blocks.applyInArrow(
        serialize_query_block, "query_block long, queries binary"
    ).withColumn("block", _explode_range(max_block_id + 1))
    tiles = index.withColumn("query_block", _explode_range(n_query_blocks)).join(
        query_blocks.hint("merge"), ["block", "query_block"]
    )
    candidates = tiles.mapInArrow(
        search_partition, "query_id long, variant long, vec_id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query_id", "variant").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _search_tile(
    va_file: ApproximationFile,
    query_ids: np.ndarray,
    variants: np.ndarray,
    queries: np.ndarray,
    k: int,
) -> pa.RecordBatch:
    n_dims = va_file.vectors.shape[1]
    queries = np.pad(
        queries[:, :n_dims].astype(np.int64),
        ((0, 0), (0, max(n_dims - queries.shape[1], 0))),
    )
    ids, scores, _ = zip(*va_file.search(query_ids, queries, k))
    counts = [len(top_ids) for top_ids in ids]
    columns = (
        np.repeat(query_ids, counts),
        np.repeat(variants, counts),
        np.concatenate(ids),
        np.concatenate(scores),
    )
    return pa.record_batch(list(columns), ["query_id", "variant", "vec_id", "score"])


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _downcast_matrix(matrix: np.ndarray) -> np.ndarray:
    return matrix.astype(np.min_scalar_type(-1 - np.abs(matrix).max(initial=0)))


def _block_count(vectors: DataFrame, block_rows: int) -> int:
    return max(math.ceil(vectors.count() / block_rows), 1)


def _block_id(n_blocks: int) -> Column:
    return pmod(xxhash64("vec_id", "vector"), lit(n_blocks))


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(count - 1)))
