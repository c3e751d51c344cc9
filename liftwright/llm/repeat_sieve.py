"""A lossless prefilter that lets the suffix sort skip positions whose outcome is already known.

Every substring of the minimum length has an anchor, or minimizer: its fixed-size substring with the smallest hash
(Roberts et al., 2004). Consecutive substrings with the same anchor form a piece. Equal substrings have equal
anchors, so:

* every substring in a duplicate of an earlier piece is a repeat, and only the first copy has to be sorted;
* a piece that shares its anchor with no different piece can only share substrings with its own duplicates.

The remaining positions are unresolved (``is_open``). The first occurrence of an unresolved substring is also
unresolved, so sorting only the unresolved substrings is enough to find which of them repeat.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lag,
    sort_array,
    struct,
    when,
)

from liftwright.llm.arrays import (
    gathered,
    mix64,
    concat_ranges,
    run_start_mask,
    split_batches,
    flatten_text_bytes,
)
from liftwright.llm.prefix_doubling import (
    POSITION_KEYS,
    POSITION_SCHEMA,
    REGION_KEYS,
    REGION_SCHEMA,
)
from liftwright.llm.words import hash_ranges

_HASH_BATCH_BYTES = 1 << 17
_COMBINE_BATCH_BYTES = 16 << 20
# Sentinel content hash for an anchor shared by several distinct pieces.
_MULTIPLE_SENTINEL = 0


def prefilter_repeats(regions: DataFrame, length: int, anchor_bytes: int) -> DataFrame:
    """Return runs of ``count`` positions whose substrings are all repeats (``is_open`` false) or still unresolved.

    Each task first does a map-side combine, so an anchor is shuffled once per batch of about ten megabytes,
    however many documents share it. Regions are sorted within each partition so that a task retried after
    executor loss sends the same rows to the same shuffle partitions.
    """

    def extract_and_combine(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        piece_batches = (
            _extract_pieces(batch, length, anchor_bytes)
            for batch in split_batches(batches, _HASH_BATCH_BYTES)
        )
        for batch in gathered(piece_batches, _COMBINE_BATCH_BYTES):
            yield from _combine_by_anchor(batch)

    schema = (
        f"{POSITION_SCHEMA}, count long, anchor long, content long, is_open boolean"
    )
    pieces = regions.sortWithinPartitions(*REGION_KEYS).mapInArrow(
        extract_and_combine, schema
    )
    anchor_window = Window.partitionBy("anchor").orderBy("content", *POSITION_KEYS)
    full_window = anchor_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_duplicate = lag("content").over(anchor_window) == col("content")
    has_conflict = F.min("content").over(full_window) != F.max("content").over(
        full_window
    )
    classified = pieces.withColumn(
        "is_open",
        coalesce("is_open", when(is_duplicate, False).when(has_conflict, True)),
    )
    return classified.filter(col("is_open").isNotNull() & (col("count") > 0)).select(
        *POSITION_KEYS, "count", "is_open"
    )


def trim_to_unresolved_regions(
    regions: DataFrame, runs: DataFrame, length: int
) -> DataFrame:
    """Trim regions to the byte ranges covered by their unresolved substrings."""

    def trim_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            data, bounds = flatten_text_bytes(batch["text"])
            runs_per_row = pc.list_value_length(batch["runs"]).to_numpy()
            offsets, run_lengths = (
                column.to_numpy() for column in batch["runs"].flatten().flatten()
            )
            row_indices = np.repeat(np.arange(len(batch)), runs_per_row)
            starts = bounds[row_indices] + offsets
            is_region_start = np.append(True, starts[1:] != (starts + run_lengths)[:-1])
            ends = (starts + run_lengths)[np.roll(is_region_start, -1)] + length - 1
            keys = batch.select(REGION_KEYS).take(row_indices[is_region_start])
            texts = pa.array(
                [
                    data[start:end].tobytes()
                    for start, end in zip(starts[is_region_start], ends)
                ],
                pa.binary(),
            )
            origin = pc.add(keys["origin"], offsets[is_region_start])
            yield pa.record_batch(
                {
                    "id": keys["id"],
                    "variant": keys["variant"],
                    "origin": origin,
                    "text": texts,
                }
            )

    sorted_runs = sort_array(collect_list(struct("offset", "count")))
    unresolved_runs = (
        runs.filter("is_open").groupBy(*REGION_KEYS).agg(sorted_runs.alias("runs"))
    )
    return regions.join(unresolved_runs.hint("merge"), REGION_KEYS).mapInArrow(
        trim_batches, f"{REGION_SCHEMA}, text binary"
    )


def _extract_pieces(
    regions: pa.RecordBatch, length: int, anchor_bytes: int
) -> pa.RecordBatch:
    """Split regions into pieces by anchor. Each region must be at least ``length`` bytes long."""
    data, bounds = flatten_text_bytes(regions["text"])
    hashes = _sliding_reduce(
        data.astype(np.uint32), anchor_bytes, _combine_hashes
    ) * np.uint32(0x85EBCA6B)
    indexed_hashes = hashes.astype(np.uint64) << 32 | np.arange(
        len(hashes), dtype=np.uint64
    )
    anchors = _sliding_reduce(
        indexed_hashes, length - anchor_bytes + 1, np.minimum
    ).astype(np.int32)
    anchors[
        concat_ranges(bounds[1:-1] - length + 1, np.full(len(bounds) - 2, length - 1))
    ] = -1

    starts = np.flatnonzero(run_start_mask(anchors))
    in_bounds = anchors[starts] >= 0
    starts, counts = starts[in_bounds], np.diff(starts, append=len(anchors))[in_bounds]
    row_indices = np.searchsorted(bounds, starts, "right") - 1
    columns = {
        "offset": starts - bounds[row_indices],
        "count": counts,
        "anchor": hash_ranges(
            data, anchors[starts], np.full(len(starts), anchor_bytes)
        ).view(np.int64),
        "content": hash_ranges(data, starts, counts + length - 1).view(np.int64),
    }
    return pa.record_batch(
        {name: regions[name].take(row_indices) for name in REGION_KEYS} | columns
    )


def _combine_by_anchor(pieces: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Classify duplicate and conflicting pieces within a batch, leaving one row per anchor for the shuffle.

    Pieces conflict when they share an anchor but differ in content.
    """
    pieces = pieces.sort_by(
        [(name, "ascending") for name in ("anchor", "content", *POSITION_KEYS)]
    )
    columns = {name: pieces[name].to_numpy() for name in pieces.schema.names}
    is_group_start = run_start_mask(columns["anchor"])
    is_first = is_group_start | run_start_mask(columns["content"])
    group_ids = np.cumsum(is_group_start) - 1
    has_conflict = (np.bincount(group_ids, is_first) > 1)[group_ids]
    is_classified = has_conflict | ~is_first

    # Classified pieces no longer need to be co-located, so salt their anchors to distribute them evenly.
    salted_anchors = mix64(
        columns["anchor"].view(np.uint64) + np.arange(len(pieces), dtype=np.uint64)
    ).view(np.int64)
    anchors = np.where(is_classified, salted_anchors, columns["anchor"])
    yield pa.record_batch(
        columns
        | {"anchor": anchors, "is_open": pa.array(is_first, mask=~is_classified)}
    )

    conflicts = {
        name: values[is_group_start & has_conflict] for name, values in columns.items()
    }
    zeros = np.zeros_like(conflicts["count"])
    yield pa.record_batch(
        conflicts
        | {"count": zeros, "content": zeros + _MULTIPLE_SENTINEL, "is_open": zeros == 0}
    )


def _sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values with ``combine``, in O(log width) passes."""
    covered = 1
    while step := min(covered, width - covered):
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * np.uint32(0x9E3779B1)
    mixed ^= mixed >> 15
    mixed += right
    return mixed
