"""Sampling of labelled training examples for classifiers."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, struct, xxhash64

from liftwright.llm.arrays import (
    sizes_to_bounds,
    apply_text_udf,
    concat_ranges,
    segment_sums,
)
from liftwright.llm.checkpoints import checkpoint
from liftwright.llm.words import build_shingle_sets

_SHINGLE_WORDS = 5
_FAMILY_SHINGLES = 2


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, limit: int
) -> DataFrame:
    """Return a checkpointed, deterministic sample of up to ``limit`` documents as ``draw``, ``label`` and ``text``.

    An id is eligible if it is non-null and its labels agree, ignoring values other than 0 and 1. Texts are
    deduplicated by id and then, per label, by their smallest shingle hashes, so that the classifier does not
    overfit to incidental words in a large cluster of near-duplicates.
    """
    binary_labels = labels.filter(col(label_col).isin(0, 1)).select(
        "doc_id", col(label_col).cast("int").alias("label")
    )
    label_ranges = binary_labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    eligible = label_ranges.filter(col("label") == col("highest")).join(
        docs.select("doc_id").distinct(), "doc_id"
    )
    eligible = checkpoint(
        eligible.select("doc_id", "label", xxhash64("doc_id").alias("draw"))
    )
    # Downsample first so that each partition does not send ``limit`` rows to the task that applies the global limit.
    downsampled = eligible.filter(
        col("draw") / 2.0**64 + 0.5 < 2 * limit / max(eligible.count(), 1)
    )
    sampled = broadcast(downsampled.orderBy("draw").limit(limit))

    texts = docs.select("doc_id", col("text").cast("string").alias("text")).join(
        sampled, "doc_id"
    )
    deduped_by_id = texts.groupBy("draw", "label").agg(F.min("text").alias("text"))
    clusters = deduped_by_id.withColumn(
        "family", apply_text_udf(_compute_family_hash, "long")
    ).groupBy("family", "label")
    deduped_by_cluster = clusters.agg(F.min(struct("draw", "text")).alias("first"))
    return checkpoint(deduped_by_cluster.select("first.draw", "label", "first.text"))


def _compute_family_hash(texts: pa.Array) -> pa.Array:
    shingles, bounds = build_shingle_sets(texts, _SHINGLE_WORDS)
    sketch_sizes = np.minimum(np.diff(bounds), _FAMILY_SHINGLES)
    return pa.array(
        segment_sums(
            shingles[concat_ranges(bounds[:-1], sketch_sizes)],
            sizes_to_bounds(sketch_sizes),
        ).view(np.int64)
    )
