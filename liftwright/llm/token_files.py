"""Read and write a tokenized corpus as grammar-compressed shards with random access.

A corpus folder holds two Parquet tables, so that Spark's commit protocol handles executor loss on any file
system. ``shards`` has one row per sequence of whole documents: their ``doc_ids`` and ``doc_tokens``, the serialized
``grammar`` of their token ids, and the shard's ``offset`` and ``n_tokens`` within its ``part``. ``parts`` has one
row per write task, where ``part_start`` is that partition's token offset in the corpus.
"""

from collections.abc import Iterator
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
    xxhash64,
)

from liftwright.llm.arrays import SLICE_BYTES, sizes_to_bounds, gathered, split_batches
from liftwright.llm.checkpoints import SMALL_ARROW_BATCH_CONF
from liftwright.llm.grammar import Grammar
from liftwright.llm.tokenizing import CachingEncoder
from liftwright.session import default_settings
from liftwright.sources.storage import create_small_dataframe

_SHARDS_SCHEMA = "part int, offset long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, grammar binary"
_PARTS_SCHEMA = "part int, part_start long"

# Each shard row is megabytes in size, so the Parquet writer has to check its buffer size after every row.
_LARGE_ROW_WRITE_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    shard_bytes: int = 4 << 20,
) -> None:
    """Encode each text, append ``end_id``, and write the token ids to a new folder in ascending ``doc_id`` order.

    A shard holds about ``shard_bytes`` of text, or one longer text. An empty text encodes to just ``end_id``. Null
    document ids sort last, rows that share an id are ordered by text hash, and duplicate rows are all written.
    Other columns are ignored. ``tokenizer_file`` only needs to be readable on the driver.
    """
    spark = docs.sparkSession
    # Workers reuse their copy of a broadcast across tasks, so the encoder stored in it keeps its cache.
    broadcast_state = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text(encoding="utf-8")}
    )

    def encode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = CachingEncoder(
                broadcast_state.value["definition"]
            )
        offset = 0
        for shard in gathered(
            split_batches(batches, min(shard_bytes, SLICE_BYTES)), shard_bytes
        ):
            ids, bounds = broadcast_state.value["encoder"].encode(shard["text"])
            ids = np.insert(ids, bounds[1:], end_id)
            yield pa.record_batch(
                {
                    "part": shard["part"][:1],
                    "offset": [offset],
                    "n_tokens": [len(ids)],
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(shard)], shard["doc_id"]
                    ),
                    "doc_tokens": [np.diff(bounds) + 1],
                    "grammar": [Grammar.compress(ids).to_bytes()],
                }
            )
            offset += len(ids)

    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        col("text").cast("string").alias("text"),
    )
    # Identical rows give the same tokens in any order, so the input partition id can spread them over range partitions.
    tiebreakers = {"text_hash": xxhash64("text"), "origin": spark_partition_id()}
    sorted_texts = texts.withColumns(tiebreakers).orderBy(
        asc_nulls_last("doc_id"), *tiebreakers
    )
    shards = sorted_texts.withColumn("part", spark_partition_id()).mapInArrow(
        encode_shards, _SHARDS_SCHEMA
    )
    with default_settings(spark, SMALL_ARROW_BATCH_CONF):
        shards.write.options(**_LARGE_ROW_WRITE_OPTIONS).parquet(f"{folder}/shards")

    part_sizes = sorted(
        spark.read.schema(_SHARDS_SCHEMA)
        .parquet(f"{folder}/shards")
        .groupBy("part")
        .sum("n_tokens")
        .collect()
    )
    part_starts = accumulate((n_tokens for _, n_tokens in part_sizes), initial=0)
    part_index = create_small_dataframe(
        spark,
        [(part, start) for (part, _), start in zip(part_sizes, part_starts)],
        _PARTS_SCHEMA,
    )
    part_index.coalesce(1).write.parquet(f"{folder}/parts")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the corpus, ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers, including the end id.
    """

    def decode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_rows(batches):
            ids = Grammar.from_bytes(shard["grammar"]).decode().astype("<u4")
            bounds = sizes_to_bounds(shard["doc_tokens"])
            buffers = [None, pa.py_buffer(ids.itemsize * bounds), pa.py_buffer(ids)]
            yield pa.record_batch(
                {
                    "doc_id": pa.array(shard["doc_ids"], pa.int64()),
                    "start": shard["start"] + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": pa.Array.from_buffers(
                        pa.large_binary(), len(bounds) - 1, buffers
                    ).cast(pa.binary()),
                }
            )

    return _read_shards_with_offsets(spark, folder).mapInArrow(
        decode_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_token_range(
    spark: SparkSession, folder: str, start: int, stop: int
) -> DataFrame:
    """Read the token ids at offsets ``[start, stop)``, as one row of ``start`` and ``ids`` per overlapping shard."""

    def decode_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_rows(batches):
            ids = Grammar.from_bytes(shard["grammar"]).decode(
                start - shard["start"], stop - shard["start"]
            )
            yield pa.record_batch(
                {
                    "start": [max(start, shard["start"])],
                    "ids": [ids.astype("<u4").tobytes()],
                }
            )

    overlap_start = greatest("start", lit(start))
    overlap_end = least(col("start") + col("n_tokens"), lit(stop))
    overlapping_shards = _read_shards_with_offsets(spark, folder).filter(
        overlap_start < overlap_end
    )
    # Find the part range from the small columns first, so predicate pushdown can skip the files of all other parts.
    part_range = overlapping_shards.agg(F.min("part"), F.max("part")).first()
    return overlapping_shards.filter(col("part").between(*part_range)).mapInArrow(
        decode_range, "start long, ids binary"
    )


def _read_shards_with_offsets(spark: SparkSession, folder: str) -> DataFrame:
    parts = broadcast(spark.read.schema(_PARTS_SCHEMA).parquet(f"{folder}/parts"))
    shards = spark.read.schema(_SHARDS_SCHEMA).parquet(f"{folder}/shards")
    return shards.join(parts, "part").withColumn(
        "start", col("part_start") + col("offset")
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch[row : row + 1].to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    )
