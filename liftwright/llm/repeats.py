"""Exact substring deduplication with a suffix array (Lee et al., 2022), keeping each first occurrence."""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    octet_length,
    sequence,
    struct,
    substring,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from liftwright.llm.checkpoints import checkpoint
from liftwright.llm.joins import join_on_row_key, skew_aware_join, row_key
from liftwright.llm.prefix_doubling import (
    OFFSET_BITS,
    POSITION_KEYS,
    find_repeated_positions,
)
from liftwright.llm.repeat_sieve import trim_to_unresolved_regions, prefilter_repeats

# Long texts are split into overlapping regions of this many positions, so no single task has to process a whole text.
REGION_POSITIONS = 1 << 16

_MAX_ID = 2**63 - 1
_REMOVAL_RESULT_TYPE = pa.struct(
    {
        "removed": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "kept": pa.binary(),
    }
)


def remove_repeats(
    docs: DataFrame,
    length: int = 100,
    seed_bytes: int = 32,
    anchor_shares: Sequence[float] = (0.32, 0.88),
) -> DataFrame:
    """Add the ``removed`` byte spans of each text and the ``kept`` bytes that remain.

    A byte of the UTF-8 text is removed if it lies in a ``length``-byte substring that also occurs earlier: in a
    document with a smaller ``doc_id``, or at a lower offset in the same one. Substrings may overlap, never cross
    documents, and are matched against the original input. Spans are maximal, with a zero-based ``start`` and an
    exclusive ``end``, and may split a multi-byte character.

    Suffixes are sorted by prefix doubling, starting from at most ``seed_bytes`` bytes. Before the sort, a lossless
    prefilter runs for each of ``anchor_shares``, with anchors of that fraction of ``length``. Prefilters only
    affect performance; with none, every suffix is sorted.

    Null ids sort last, and distinct texts that share an id are ordered by hash. Identical rows are treated as one
    document, and each receives the same result.
    """
    if (
        length < 1
        or seed_bytes < 1
        or not all(0 < share <= 1 for share in anchor_shares)
    ):
        raise ValueError(
            "Lengths must be positive, and an anchor's share lies above 0 and up to 1."
        )
    if REGION_POSITIONS + 2 * length > 1 << OFFSET_BITS:
        raise ValueError(f"Strings of {length} bytes do not fit a region.")
    texts = _deduplicate_documents(docs.where(octet_length("text") >= length))
    origin = explode(sequence(lit(0), F.length("text") - length, lit(REGION_POSITIONS)))
    regions = texts.withColumn("origin", origin).select(
        "id",
        "variant",
        col("origin").cast("long"),
        substring("text", col("origin") + 1, REGION_POSITIONS + length - 1).alias(
            "text"
        ),
    )

    repeats = []
    for share in anchor_shares:
        runs = checkpoint(
            prefilter_repeats(regions, length, max(round(share * length), 1))
        )
        repeats.append(runs.where(~col("is_open")).select(*POSITION_KEYS, "count"))
        regions = checkpoint(trim_to_unresolved_regions(regions, runs, length))
    repeats.append(
        find_repeated_positions(regions, length, seed_bytes).withColumn("count", lit(1))
    )

    start = col("origin") + col("offset")
    span = struct(
        start.alias("start"), (start + col("count") + length - 1).alias("end")
    )
    spans = (
        reduce(DataFrame.union, repeats)
        .groupBy("id", "variant")
        .agg(collect_list(span).alias("removed"))
    )
    docs_with_spans = join_on_row_key(
        docs,
        spans.join(texts.drop("text"), ["id", "variant"]).select("row_key", "removed"),
    )

    text_bytes = coalesce(col("text").cast("string"), lit("")).cast("binary")
    result = arrow_udf(_remove_spans, from_arrow_type(_REMOVAL_RESULT_TYPE))(
        when(col("removed").isNotNull(), text_bytes), "removed"
    )
    return docs_with_spans.withColumns(
        {"removed": result["removed"], "kept": coalesce(result["kept"], text_bytes)}
    )


def _deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Return one row per distinct document, with binary text and a unique (``id``, ``variant``) key.

    The variant is 0 unless the id is duplicated, so it adds almost no overhead when positions are shuffled.
    """
    non_null_id = coalesce(col("doc_id").cast("long"), lit(_MAX_ID))
    texts = docs.select(
        non_null_id.alias("id"),
        row_key().alias("row_key"),
        col("text").cast("binary").alias("text"),
    )
    duplicate_ids = checkpoint(
        texts.groupBy("id").count().where(col("count") > 1).select("id")
    )
    unique_id_docs = skew_aware_join(
        texts, duplicate_ids, "id", spread="row_key", how="left_anti"
    )
    duplicate_id_docs = skew_aware_join(
        texts, duplicate_ids, "id", spread="row_key"
    ).distinct()
    return unique_id_docs.withColumn("variant", lit(0)).unionByName(
        duplicate_id_docs.withColumn("variant", col("row_key.text_hash"))
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Merge each text's overlapping spans and remove the bytes they cover."""
    results = []
    for text, text_spans in zip(texts, spans):
        if not text_spans.is_valid:
            results.append({"removed": [], "kept": None})
            continue
        starts, ends = (
            np.sort(column.to_numpy()) for column in text_spans.values.flatten()
        )
        is_span_start = np.append(True, starts[1:] > ends[:-1])
        starts, ends, data = (
            starts[is_span_start].tolist(),
            ends[np.roll(is_span_start, -1)].tolist(),
            text.as_py(),
        )
        kept_bytes = b"".join(
            data[start:end] for start, end in zip([0, *ends], [*starts, len(data)])
        )
        results.append(
            {
                "removed": [
                    {"start": start, "end": end} for start, end in zip(starts, ends)
                ],
                "kept": kept_bytes,
            }
        )
    return pa.array(results, _REMOVAL_RESULT_TYPE)
