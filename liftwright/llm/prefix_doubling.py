"""Distributed suffix sorting by prefix doubling with discarding (Manber and Myers, 1993; Dementiev et al., 2008).

Suffixes are first sorted by a short seed prefix. Each round pairs the rank of a position with the rank at a fixed
offset from it, then sorts and reranks the pairs to order prefixes up to twice as long. Suffixes with a unique rank
are discarded, since no longer prefix of theirs can repeat. The sorts are range-partitioned with the position as the
last sort key, which avoids skew even when a third of all suffixes share a prefix.
"""

from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, monotonically_increasing_id

from liftwright.llm.arrays import (
    gathered,
    serialize_arrays,
    concat_ranges,
    run_start_mask,
    split_batches,
    flatten_text_bytes,
    deserialize_arrays,
)
from liftwright.llm.checkpoints import checkpoint
from liftwright.llm.joins import skew_aware_join
from liftwright.operators.ranking import with_rank

# A region is a byte range of document ``id`` starting at ``origin``; ``variant`` distinguishes texts that share an id.
REGION_KEYS = ["id", "variant", "origin"]
POSITION_KEYS = [*REGION_KEYS, "offset"]
REGION_SCHEMA = "id long, variant long, origin long"
POSITION_SCHEMA = f"{REGION_SCHEMA}, offset long"

# During the suffix sort, a position is packed into one integer: the region number followed by this many offset bits.
OFFSET_BITS = 20

# Bytes of text per seeding batch, bytes of text per pairing bucket, and bytes of ranks per packing batch.
_SEEDING_BYTES = 1 << 17
_PAIRING_BYTES = 1 << 17
_PACKING_BYTES = 16 << 20


def find_repeated_positions(
    regions: DataFrame, length: int, seed_bytes: int
) -> DataFrame:
    """Return the position of every ``length``-byte substring of the regions' ``text`` that also occurs earlier."""
    regions = with_rank(regions, REGION_KEYS).withColumnRenamed("rank", "region")
    lengths = prefix_lengths(length, seed_bytes)
    offsets = [longer - shorter for shorter, longer in pairwise(lengths)]
    num_buckets = (
        1 + (regions.agg(F.sum(F.length("text"))).first()[0] or 0) // _PAIRING_BYTES
    )

    ranked = _rerank_suffixes(
        _extract_seed_prefixes(regions, length, lengths[0], offsets), ["prefix"]
    )
    for offset in offsets:
        if ranked.isEmpty():
            break
        ranked = _rerank_suffixes(
            _build_rank_pairs(ranked, offset, num_buckets), ["own_rank", "next_rank"]
        )

    repeated = ranked.mapInArrow(
        _extract_duplicate_positions, "region long, offset long"
    )
    return repeated.join(regions.drop("text").hint("merge"), "region").select(
        *POSITION_KEYS
    )


def prefix_lengths(length: int, seed_bytes: int) -> list[int]:
    """Return each round's prefix length, from at most ``seed_bytes`` up to ``length``, at most doubling each time."""
    return (
        [length]
        if length <= seed_bytes
        else [*prefix_lengths((length + 1) // 2, seed_bytes), length]
    )


def _extract_seed_prefixes(
    regions: DataFrame, length: int, prefix_bytes: int, offsets: list[int]
) -> DataFrame:
    """Extract the first ``prefix_bytes`` bytes at every position needed to rank the ``length``-byte substrings."""

    def extract_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _SEEDING_BYTES):
            data, bounds = flatten_text_bytes(batch["text"])
            is_needed = np.zeros(len(data), bool)
            is_needed[
                concat_ranges(bounds[:-1], np.maximum(np.diff(bounds) - length + 1, 0))
            ] = True
            for offset in offsets:
                is_needed[offset:] |= is_needed[:-offset].copy()
            starts = np.flatnonzero(is_needed)
            row_indices = np.searchsorted(bounds, starts, "right") - 1
            prefixes = np.ndarray(
                max(len(data) - prefix_bytes + 1, 0),
                f"V{prefix_bytes}",
                data,
                strides=(1,),
            )[starts]
            prefixes = pa.Array.from_buffers(
                pa.binary(prefix_bytes),
                len(starts),
                [None, pa.py_buffer(prefixes.tobytes())],
            )
            positions = (
                (batch["region"].to_numpy()[row_indices] << OFFSET_BITS)
                + starts
                - bounds[row_indices]
            )
            yield pa.record_batch(
                {"position": positions, "prefix": prefixes.cast(pa.binary())}
            )

    return regions.select("region", "text").mapInArrow(
        extract_prefixes, "position long, prefix binary"
    )


def _rerank_suffixes(suffixes: DataFrame, keys: list[str]) -> DataFrame:
    """Sort suffixes by ``keys``, rank ties by the sort index of their first row, and drop unique suffixes.

    Each sorted batch is ranked independently and serialized as one row. Only its first and last runs of equal keys
    can cross a batch boundary. Their keys are stored in ``edges`` and used to look up the ``first_rank`` of a run
    that continues from an earlier batch.
    """

    def rank_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_run_start = np.zeros(len(batch), bool)
            is_run_start[0] = True
            for key in keys:
                is_run_start[1:] |= pc.not_equal(
                    batch[key][1:], batch[key][:-1]
                ).to_numpy(zero_copy_only=False)
            run_ids = np.cumsum(is_run_start) - 1
            ranks = batch["place"].to_numpy()[is_run_start][run_ids]
            is_edge = (run_ids == 0) | (run_ids == run_ids[-1])
            edges = (
                batch.select(keys)
                .append_column("rank", ranks)
                .filter(is_run_start & is_edge)
                .to_struct_array()
            )
            keep_mask = is_edge | (np.bincount(run_ids) > 1)[run_ids]
            yield pa.record_batch(
                {
                    "rank": ranks[:1],
                    "edges": pa.ListArray.from_arrays([0, len(edges)], edges),
                    "suffixes": [
                        serialize_arrays(
                            batch["position"].to_numpy()[keep_mask], ranks[keep_mask]
                        )
                    ],
                }
            )

    edge_schema = suffixes.select(*keys).schema.add("rank", "long").simpleString()
    sorted_suffixes = suffixes.orderBy(*keys, "position").withColumn(
        "place", monotonically_increasing_id()
    )
    batches = checkpoint(
        sorted_suffixes.mapInArrow(
            rank_batches, f"rank long, edges array<{edge_schema}>, suffixes binary"
        )
    )

    first_rank = F.min("rank").over(Window.partitionBy(*keys)).alias("first_rank")
    edge_ranks = batches.select(inline("edges")).select("rank", first_rank)
    continued_runs = checkpoint(edge_ranks.filter(col("first_rank") < col("rank")))
    return skew_aware_join(
        batches.drop("edges"), continued_runs, "rank", spread="rank", how="left"
    )


def _unpack_ranks(ranked: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deserialize each suffix's ``position`` and ``rank``, and flag those that duplicate an earlier suffix."""
    for row in chain.from_iterable(batch.to_pylist() for batch in ranked):
        positions, ranks = deserialize_arrays(row["suffixes"])
        is_duplicate = ~run_start_mask(ranks)
        if row["first_rank"] is not None:
            ranks[ranks == ranks[0]], is_duplicate[0] = row["first_rank"], True
        yield pa.record_batch(
            {"position": positions, "rank": ranks, "is_later": is_duplicate}
        )


def _build_rank_pairs(ranked: DataFrame, offset: int, num_buckets: int) -> DataFrame:
    """Pair each position's rank with the rank ``offset`` bytes later, unless that suffix was dropped as unique.

    Ranks are bucketed by region into ``num_buckets`` buckets and shuffled as one binary payload per bucket and batch.
    """

    def pack_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in gathered(_unpack_ranks(batches), _PACKING_BYTES):
            suffixes = np.column_stack([batch["position"], batch["rank"]])
            bucket_ids = (suffixes[:, 0] >> OFFSET_BITS) % num_buckets
            order = np.argsort(bucket_ids, kind="stable")
            bucket_starts = np.flatnonzero(run_start_mask(bucket_ids[order]))
            payloads = [
                chunk.tobytes()
                for chunk in np.split(suffixes.take(order, axis=0), bucket_starts[1:])
            ]
            yield pa.record_batch(
                {"group": bucket_ids[order[bucket_starts]], "suffixes": payloads}
            )

    def pair_ranks(bucket: pa.Table) -> pa.Table:
        suffixes = np.frombuffer(
            b"".join(bucket["suffixes"].to_pylist()), np.int64
        ).reshape(-1, 2)
        positions, ranks = suffixes.take(np.argsort(suffixes[:, 0]), axis=0).T.copy()
        candidate_indices = np.searchsorted(positions, positions - offset)
        has_match = positions[candidate_indices] == positions - offset
        left_indices = candidate_indices[has_match]
        return pa.table(
            {
                "position": positions[left_indices],
                "own_rank": ranks[left_indices],
                "next_rank": ranks[has_match],
            }
        )

    packed_ranks = ranked.mapInArrow(pack_by_bucket, "group long, suffixes binary")
    return packed_ranks.groupBy("group").applyInArrow(
        pair_ranks, "position long, own_rank long, next_rank long"
    )


def _extract_duplicate_positions(
    ranked: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in _unpack_ranks(ranked):
        region, offset = np.divmod(
            batch["position"].filter(batch["is_later"]).to_numpy(), 1 << OFFSET_BITS
        )
        yield pa.record_batch({"region": region, "offset": offset})
