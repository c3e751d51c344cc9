"""Benchmark decontamination using spaced seeds (Ma, Tromp and Li, 2002; Burkhardt and Kärkkäinen, 2003).

A single substituted word breaks every n-gram that contains it. A spaced seed hashes only the words at the 1
positions of a mask, so it still matches when words at the 0 positions differ. Document seeds are joined to
benchmark seeds, and each candidate match is verified against its surrounding words.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_remove,
    bit_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    explode,
    expr,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)

from liftwright.llm.arrays import sizes_to_bounds, concat_ranges, split_batches
from liftwright.llm.checkpoints import checkpoint
from liftwright.llm.joins import (
    join_on_row_key,
    select_keyed_texts,
    skew_aware_join,
    unique_column_name,
)
from liftwright.llm.words import hash_pattern, extract_normalised_words

# Maximum size in 64-bit words (32 MB) of the Bloom filter that drops most seeds before the shuffle.
_MAX_FILTER_WORDS = 1 << 22


@dataclass(frozen=True)
class SpacedSeeds:
    """Overlap criteria and the seed masks used to detect overlaps.

    An overlap is a span of ``window`` words that matches part of a benchmark item with at most ``substitutions``
    mismatches. Shorter items must match exactly and in full; those under ``min_words`` words are ignored as too
    common. The masks are validated: for any placement of substitutions, some shifted mask must avoid them all.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1100110011", "10101010101")
    min_words: int = 6

    def __post_init__(self) -> None:
        shifted_masks = [
            {shift + offset for offset in offsets}
            for offsets in self.offsets
            for shift in range(self.window - offsets[-1])
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(positions.isdisjoint(mismatches) for positions in shifted_masks):
                raise ValueError(
                    f"The masks miss an overlap with substitutions at {mismatches}."
                )

    @property
    def offsets(self) -> list[list[int]]:
        """The word offsets hashed by each mask."""
        return [
            [offset for offset, bit in enumerate(mask.strip("0")) if bit == "1"]
            for mask in self.masks
        ]

    @property
    def reach(self) -> int:
        """The maximum number of words by which an overlap can start before its seed."""
        return self.window - 1 - min(offsets[-1] for offsets in self.offsets)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Add ``contaminated`` and ``overlaps`` columns by matching against a benchmark of ``item_id`` and ``text``.

    Words are lowercased alphanumeric sequences. For each matched item, ``overlaps`` holds its ``item_id``, the
    document's ``first_word`` and ``end_word`` (zero-based, end exclusive) and the ``n_words`` covered. A passage
    shared by several items is attributed to the smallest id. Items with null text never match, duplicate
    items count once, and a null ``item_id`` is reported as null.
    """
    flagged = join_on_row_key(docs, _find_overlaps(docs, benchmark, seeds))
    overlaps = col("overlaps")
    empty_array = array().cast(flagged.schema["overlaps"].dataType)
    return flagged.withColumns(
        {
            "contaminated": overlaps.isNotNull(),
            "overlaps": coalesce(overlaps, empty_array),
        }
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop documents that overlap the benchmark, preserving the input schema."""
    flag_col = unique_column_name(docs, "contaminated")
    flags = _find_overlaps(docs, benchmark, seeds).select(
        "row_key", lit(True).alias(flag_col)
    )
    return join_on_row_key(docs, flags).filter(col(flag_col).isNull()).drop(flag_col)


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    """Return one row per contaminated ``row_key``, with its ``overlaps``."""
    benchmark_seeds = checkpoint(_build_benchmark_seeds(benchmark, seeds))
    candidates = checkpoint(
        _extract_seeds(
            select_keyed_texts(docs), seeds, _build_bloom_filter(benchmark_seeds)
        ).drop("is_spaced", "n_words")
    )
    shifts = F.filter(
        sequence(lit(0), lit(seeds.reach)), lambda shift: _has_overlap_at(shift, seeds)
    )
    verified = skew_aware_join(
        candidates, benchmark_seeds, "seed", spread="row_key"
    ).select("*", explode(shifts).alias("shift"))
    start = col("position") - seeds.reach + col("shift")
    covered_words = verified.withColumn(
        "word", explode(sequence(start, start + col("width") - 1))
    )
    item_overlaps = covered_words.groupBy("row_key", "item_id").agg(
        F.min("word").alias("first_word"),
        (F.max("word") + 1).alias("end_word"),
        count_distinct("word").alias("n_words"),
    )
    overlap = struct("item_id", "first_word", "end_word", "n_words")
    return item_overlaps.groupBy("row_key").agg(
        sort_array(collect_list(overlap)).alias("overlaps")
    )


def _build_benchmark_seeds(benchmark: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Return each distinct ``seed`` and its context, ``wanted``. Items shorter than a window add contiguous seeds."""
    items = benchmark.select("item_id", col("text").cast("string").alias("text"))
    n_words = col("n_words")
    eligible = _extract_seeds(items, seeds).filter(
        (n_words >= seeds.min_words) & (col("is_spaced") | (n_words < seeds.window))
    )
    width = least(n_words, lit(seeds.window)).cast("int").alias("width")
    return eligible.groupBy("seed", col("around").alias("wanted"), width).agg(
        F.min("item_id").alias("item_id")
    )


def _has_overlap_at(shift: Column, seeds: SpacedSeeds) -> Column:
    """Check whether the document and benchmark contexts of a candidate overlap at word offset ``shift``."""
    doc_words, item_words = (
        F.slice(column, shift + 1, col("width")) for column in ("around", "wanted")
    )
    n_mismatches = size(
        array_remove(
            zip_with(doc_words, item_words, lambda left, right: left == right), True
        )
    )
    max_mismatches = when(col("width") == seeds.window, seeds.substitutions).otherwise(
        0
    )
    return ~array_contains(concat(doc_words, item_words), 0) & (
        n_mismatches <= max_mismatches
    )


def _extract_seeds(
    texts: DataFrame, seeds: SpacedSeeds, bloom_filter: np.ndarray | None = None
) -> DataFrame:
    """Extract seeds from (key, ``text``) rows. ``around`` holds context word hashes, zero-padded outside the text."""
    key_col = texts.columns[0]
    bloom_broadcast = texts.sparkSession.sparkContext.broadcast(bloom_filter)
    contiguous_offsets = list(range(seeds.min_words))
    context_offsets = np.arange(-seeds.reach, seeds.window)

    def generate_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = extract_normalised_words(batch["text"])
            word_counts = np.diff(words.bounds)
            text_starts = sizes_to_bounds(word_counts + seeds.window) + seeds.window
            padded = np.zeros(text_starts[-1], np.uint64)
            padded[concat_ranges(text_starts[:-1], word_counts)] = words.hashes()
            for mask_index, offsets in enumerate([contiguous_offsets, *seeds.offsets]):
                hashes = hash_pattern(padded, offsets) ^ np.uint64(mask_index)
                positions = (
                    np.arange(len(hashes))
                    if bloom_broadcast.value is None
                    else _probe_bloom_filter(hashes, bloom_broadcast.value)
                )
                positions = positions[
                    (padded[positions] != 0) & (padded[positions + offsets[-1]] != 0)
                ]
                row_indices = np.searchsorted(text_starts, positions, "right") - 1
                context = (
                    padded[positions[:, None] + context_offsets].view(np.int64).ravel()
                )
                yield pa.record_batch(
                    {
                        key_col: batch[key_col].take(row_indices),
                        "seed": hashes[positions].view(np.int64),
                        "is_spaced": np.full(len(positions), mask_index > 0),
                        "position": positions - text_starts[row_indices],
                        "n_words": word_counts[row_indices],
                        "around": pa.FixedSizeListArray.from_arrays(
                            context, len(context_offsets)
                        ).cast(pa.list_(pa.int64())),
                    }
                )

    seed_schema = (
        "seed long, is_spaced boolean, position long, n_words long, around array<long>"
    )
    return texts.mapInArrow(
        generate_seeds,
        f"{key_col} {texts.schema[key_col].dataType.simpleString()}, {seed_schema}",
    )


def _build_bloom_filter(benchmark_seeds: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter of the seeds. Undersizing it adds false positives but never false negatives."""
    blocks = np.zeros(
        min(4 << benchmark_seeds.count().bit_length(), _MAX_FILTER_WORDS), np.uint64
    )
    bits = expr(
        "shiftleft(1L, int(seed >>> 58)) | shiftleft(1L, int(seed >>> 52 & 63))"
    )
    block_bits = (
        benchmark_seeds.groupBy(col("seed").bitwiseAND(len(blocks) - 1))
        .agg(bit_or(bits))
        .toArrow()
    )
    blocks[block_bits[0].to_numpy()] = block_bits[1].to_numpy().view(np.uint64)
    return blocks


def _probe_bloom_filter(hashes: np.ndarray, bloom_filter: np.ndarray) -> np.ndarray:
    blocks = bloom_filter[hashes.view(np.int64) & (len(bloom_filter) - 1)]
    return np.flatnonzero(
        (blocks >> (hashes >> 58)) & (blocks >> (hashes >> 52 & 63)) & 1
    )
