"""Corpus pipeline from raw documents to token files: quality filter, deduplicate, decontaminate, mix and tokenise.

Each stage takes the Spark session, the previous stage's output and the input table directory. All stages
except the last preserve the input schema. Null, empty and duplicate rows are handled as documented by
the stage's operator in ``liftwright.llm``, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from liftwright.llm.decontamination import drop_contaminated
from liftwright.llm.jobs import (
    QUALITY_THRESHOLD,
    SOURCE_MIX,
    export_tokens,
    train_quality_model,
)
from liftwright.llm.mixing import apply_mix
from liftwright.llm.near_duplicates import drop_near_duplicates
from liftwright.llm.quality import drop_low_quality
from liftwright.sources.storage import resolve_output_dir, read_table, store


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on labelled documents and drop low-quality documents. No-op without labels."""
    return drop_low_quality(docs, train_quality_model(docs, sf_dir), QUALITY_THRESHOLD)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, linked by five-word shingle similarity of at least 80%."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap a benchmark item, including matches with a few words changed."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target proportion. Duplicated rows keep their ``doc_id``."""
    return apply_mix(docs, SOURCE_MIX)


def write_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write documents as compressed token ids and return each document's location in the output files."""
    return export_tokens(docs)


STAGES = [
    ("quality", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("token_files", write_token_files),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to the shared directory for the next stage to read."""
    output_dir = resolve_output_dir(spark, None, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs
