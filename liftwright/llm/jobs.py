"""Jobs that run the corpus operators with production settings on a directory of Parquet tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    col,
    concat_ws,
    crc32,
    length,
    octet_length,
    sha2,
    size,
    transform,
    zeroifnull,
)

from liftwright.llm.decontamination import find_contamination
from liftwright.llm.examples import in_fold
from liftwright.llm.mixing import MixConfig, plan_mix
from liftwright.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from liftwright.llm.personal_data import find_personal_data
from liftwright.llm.personal_data_kinds import PERSONAL_DATA_KINDS
from liftwright.llm.quality import QualityModel, fit_quality, score_quality
from liftwright.llm.repeats import remove_repeats
from liftwright.llm.token_files import read_tokens, write_tokens
from liftwright.llm.toxicity import fit_toxicity, score_toxicity
from liftwright.llm.url_filter import UrlRule, classify_pages
from liftwright.llm.vector_search import build_index, quantise_embeddings, search_top_k
from liftwright.sources.storage import resolve_output_dir, read_table

URL_RULES = (
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)
SOURCE_MIX = MixConfig(weights=(5, 2, 1), budget=1.5, max_epochs=2)
QUALITY_THRESHOLD, TOXICITY_THRESHOLD = 0.3, 0.7
TOKENIZER_FILE, END_ID = "byte_bpe_50k.json", 0

# The number of folds and the fold held out from training, for each classifier.
_QUALITY_HOLDOUT = (5, 0)
_TOXICITY_HOLDOUT = (3, 1)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its matching URL rule, falling back to the rules that match its aliases."""
    return classify_pages(read_table(spark, data_dir, "pages"), URL_RULES)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents connected by a shingle similarity of at least 85%."""
    grouped = group_near_duplicates(
        _read_texts(spark, data_dir), SimilarityConfig(percent=85)
    )
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and list its toxic passages. A third of the labels is held out."""
    docs = _read_texts(spark, data_dir)
    held_out = in_fold(*_TOXICITY_HOLDOUT)
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    return score_toxicity(docs, model).select(
        *_prediction_columns(held_out, TOXICITY_THRESHOLD), "passages"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the production mix samples from each document."""
    mix_plan = plan_mix(read_table(spark, data_dir, "documents"), SOURCE_MIX)
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", "taken", "repeats", "source"
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the counts and digest of each document's base PII spans, plus all its spans as ``kind:start:end``."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return find_personal_data(_read_texts(spark, data_dir)).select(
        "doc_id",
        *[count_spans(kind.name) for kind in PERSONAL_DATA_KINDS if kind.base],
        sha2(format_spans(F.filter("spans", lambda span: span.base)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding by fixed-point inner product, excluding itself."""
    vectors = quantise_embeddings(read_table(spark, data_dir, "embeddings"), scale=256)
    return search_top_k(
        build_index(vectors), vectors.filter(col("vec_id") % 50 == 0), k=5
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality. A fifth of the labels is held out."""
    docs = _read_texts(spark, data_dir)
    scored = score_quality(docs, train_quality_model(docs, data_dir))
    return scored.select(
        *_prediction_columns(in_fold(*_QUALITY_HOLDOUT), QUALITY_THRESHOLD)
    )


def repeat_removal_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much 100-byte substring deduplication removes per document, with a digest of the remaining text."""
    n_bytes = zeroifnull(octet_length("text")).cast("long")
    return remove_repeats(_read_texts(spark, data_dir), length=100).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag, number of matched benchmark items and largest overlap in words."""
    flagged = find_contamination(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return flagged.select(
        "doc_id",
        "contaminated",
        size("overlaps").cast("long").alias("n_items"),
        zeroifnull(array_max("overlaps.n_words")).alias("overlap_words"),
    )


def token_file_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as compressed token ids, then read them back and summarise each document."""
    return export_tokens(_read_texts(spark, data_dir), output_dir)


def train_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labelled documents outside the holdout fold."""
    return fit_quality(
        docs,
        read_table(docs.sparkSession, data_dir, "labels").filter(
            ~in_fold(*_QUALITY_HOLDOUT)
        ),
    )


def export_tokens(
    docs: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files, and read back each document's ``start``, ``n_tokens`` and the CRC-32 of its ids.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokens_dir = resolve_output_dir(docs.sparkSession, output_dir, "tokens")
    write_tokens(
        docs,
        tokens_dir,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
        END_ID,
    )
    tokens = read_tokens(docs.sparkSession, tokens_dir)
    return tokens.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _prediction_columns(held_out: Column, threshold: float) -> list[Column | str]:
    return [
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= threshold).cast("int").alias("predicted"),
    ]
