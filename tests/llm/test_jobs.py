"""Tests for the corpus jobs and pipeline, using the sample tables and a small synthetic corpus."""

import hashlib
import os
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

import corpus_pipeline
from liftwright.llm import jobs, jobs_sql
from liftwright.sources.storage import read_table, store
from tests.llm.corpus import (
    collect_row_counts,
    replace_words,
    generate_text,
    make_dataframe,
)
from tests.llm.test_repeats import brute_force_remove_repeats
from tests.support import assert_same_table, collect_by_key, run_sql

CORPUS_SCHEMA = "doc_id long, text string, lang string, source string, kept string"


@pytest.fixture(scope="module")
def sample_texts(spark, sample_dir) -> dict:
    return dict(
        read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .orderBy("doc_id")
        .collect()
    )


def write_corpus(spark, data_dir, docs=(), labels=(), benchmark=()) -> str:
    store(make_dataframe(spark, docs, CORPUS_SCHEMA), f"{data_dir}/documents.parquet")
    store(
        make_dataframe(spark, labels, "doc_id long, quality int"),
        f"{data_dir}/labels.parquet",
    )
    store(
        make_dataframe(spark, benchmark, "item_id long, text string"),
        f"{data_dir}/benchmark.parquet",
    )
    return str(data_dir)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.near_duplicate_groups, jobs_sql.NEAR_DUPLICATE_GROUPS_SQL),
        (jobs.nearest_embeddings, jobs_sql.NEAREST_EMBEDDINGS_SQL),
    ],
    ids=["near duplicates", "nearest embeddings"],
)
def test_jobs_match_reference_sql(spark, medium_dir, job, sql):
    assert_same_table(job(spark, medium_dir), run_sql(sql, medium_dir))


@pytest.mark.parametrize(
    ("job", "label", "folds", "fold"),
    [(jobs.toxicity_scores, "toxic", 3, 1), (jobs.quality_scores, "quality", 5, 0)],
)
def test_per_class_recall_on_held_out_labels(
    spark, medium_dir, job, label, folds, fold
):
    rows = (
        job(spark, medium_dir)
        .join(read_table(spark, medium_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == fold)
        for row in rows
    )
    # Low-quality documents inherit the toxic label of their source text, even when no toxic words remain.
    eval_rows = [
        row
        for row in rows
        if row.held_out and not (label == "toxic" and row.toxic and not row.quality)
    ]
    for true_class in (0, 1):
        predictions = [row.predicted for row in eval_rows if row[label] == true_class]
        assert predictions.count(true_class) >= 0.98 * len(predictions) > 0


def test_toxicity_recall_on_held_out_labels_including_low_quality(spark):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    held_out_df = (
        jobs.toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
    )
    confusion_matrix = collect_row_counts(held_out_df, "toxic", "predicted")
    for true_class in (0, 1):
        assert (
            confusion_matrix[true_class, true_class]
            >= 0.9 * (confusion_matrix[true_class, 0] + confusion_matrix[true_class, 1])
            > 0
        )


def test_repeat_removal_report_matches_brute_force(spark, sample_dir, sample_texts):
    report = collect_by_key(jobs.repeat_removal_report(spark, sample_dir), "doc_id")
    for (doc_id, text), (spans, kept_bytes) in zip(
        sample_texts.items(),
        brute_force_remove_repeats(list(sample_texts.values()), 100),
    ):
        num_bytes = len(text.encode())
        assert report[doc_id][1:] == (
            num_bytes,
            num_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    item_text = generate_text(30, 5000)
    clean = {doc_id: generate_text(100, doc_id) for doc_id in range(100)}
    low_quality = {
        doc_id: generate_text(100, doc_id).upper().replace(" ", "!! ")
        for doc_id in range(100, 140)
    }
    duplicates = {200: clean[0], 201: replace_words(clean[1], [50])}
    contaminated = {
        300: f"{generate_text(80, 300)} {replace_words(item_text, [7, 14, 21])}"
    }
    rows = [
        (doc_id, text, None, "abc"[doc_id % 3], "own")
        for doc_id, text in (clean | low_quality | duplicates | contaminated).items()
    ]
    labels = [(doc_id, int(doc_id in clean)) for doc_id in range(0, 140, 2)]
    rows += [rows[5], (None, generate_text(100, 999), None, None, None)]
    data_dir = write_corpus(spark, tmp_path, rows, labels, [(1, item_text)])

    docs_df, removed_ids = read_table(spark, data_dir, "documents"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, store(
            stage(spark, docs_df, data_dir), f"{data_dir}/{name}"
        )
        assert docs_df.dtypes == input_df.dtypes
        removed_ids.append(
            {
                doc_id
                for (doc_id,) in collect_row_counts(input_df, "doc_id")
                - collect_row_counts(docs_df, "doc_id")
            }
        )
    assert removed_ids[:3] == [set(low_quality), {*duplicates, 5}, set(contaminated)]
    assert abs(docs_df.count() - 1.5 * 101) <= 2

    output_df = corpus_pipeline.run_pipeline(spark, data_dir)
    assert collect_row_counts(output_df, "doc_id") == collect_row_counts(
        docs_df, "doc_id"
    )
    assert (
        len(
            set(
                output_df.agg(
                    F.max(col("start") + col("n_tokens")), F.sum("n_tokens")
                ).first()
            )
        )
        == 1
    )


@pytest.mark.parametrize(
    "texts",
    [[], [None, "", generate_text(100_000, 1)]],
    ids=["no documents", "empty and very long"],
)
def test_pipeline_runs_without_labels_or_benchmark(spark, tmp_path, texts):
    data_dir = write_corpus(
        spark,
        tmp_path,
        [(doc_id, text, None, None, None) for doc_id, text in enumerate(texts)],
    )
    doc_counts = Counter(
        row.doc_id for row in corpus_pipeline.run_pipeline(spark, data_dir).collect()
    )
    assert set(doc_counts) == set(range(len(texts))) and set(doc_counts.values()) <= {
        1,
        2,
    }
