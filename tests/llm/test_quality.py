"""Tests for the subword quality classifier, using clean and deliberately corrupted synthetic text."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from liftwright.llm.examples import sample_labelled_texts
from liftwright.llm.quality import (
    QualityTrainingConfig,
    Subwords,
    drop_low_quality,
    fit_quality,
    score_quality,
)
from tests.llm.corpus import (
    collect_row_counts,
    generate_text,
    make_dataframe,
    generate_words,
)

LABELS_SCHEMA = "doc_id long, quality int"
TRAINING = QualityTrainingConfig(shard_examples=100, buckets=1 << 16, min_steps=2000)


def document(doc_id: int) -> tuple[int, str]:
    words = generate_words(40 + doc_id % 50, doc_id)
    corrupted_variants = {
        0: [f"{word.upper()}!!" for word in words],
        3: [word for word in words[:8] for _ in range(9)],
    }
    return doc_id, " ".join(corrupted_variants.get(doc_id % 6, words))


def fit(spark, partitions: int):
    labels_df = make_dataframe(
        spark, [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(300)], LABELS_SCHEMA
    )
    docs_df = make_dataframe(
        spark, [(1, None), *map(document, range(2, 300))], partitions=partitions
    )
    return fit_quality(docs_df, labels_df, training=TRAINING)


@pytest.fixture(scope="module")
def model(spark):
    return fit(spark, partitions=3)


def test_classifies_held_out_documents(spark, model):
    docs_df = make_dataframe(spark, map(document, range(300, 600))).withColumn(
        "score", lit("own")
    )
    is_correct = [
        (row.score >= 0.5) == (row.doc_id % 3 > 0)
        for row in score_quality(docs_df, model).collect()
    ]
    assert np.mean(is_correct) >= 0.99
    assert collect_row_counts(drop_low_quality(docs_df, model, 0.3), "score") == {
        ("own",): 200
    }


def test_training_does_not_depend_on_partitioning(spark, model, many_ranges):
    for actual, expected in zip(fit(spark, partitions=1), model):
        np.testing.assert_array_equal(actual, expected)


def test_scoring_averages_the_same_buckets_as_training():
    subwords = Subwords.of(
        pa.array(["a bé a 😀😀😀😀 longerword", None, "a", " "]), 1000
    )
    bucket_values = np.random.default_rng(0).normal(size=1000)
    features = [subwords.weights(index) for index in range(4)]
    assert [weights.sum() for _, weights in features] == pytest.approx([1, 0, 1, 0])
    assert subwords.means(bucket_values) == pytest.approx(
        [bucket_values[buckets] @ weights for buckets, weights in features], abs=1e-6
    )


def test_handles_edge_case_rows(spark, model):
    rows = [
        (1, None),
        (1, None),
        (2, ""),
        (None, " \n"),
        (3, generate_text(300_000, 5)),
        (4, "x" * 500_000),
    ]
    scores = [
        row.score for row in score_quality(make_dataframe(spark, rows), model).collect()
    ]
    assert (
        len(set(scores[:4])) == 1
        and scores[4] > 0.9
        and all(0 <= score <= 1 for score in scores)
    )


def test_sample_respects_size_limit_and_skips_invalid_labels(spark):
    docs_df = make_dataframe(
        spark, [*map(document, range(100)), document(7), (None, "no id")]
    )
    invalid_labels = [(None, 1), (1, None), (2, 5), (3, 0), (3, 1), (999, 1)]
    sample_df = sample_labelled_texts(
        docs_df,
        make_dataframe(spark, [*invalid_labels, (7, 1), (7, 1)], LABELS_SCHEMA),
        "quality",
        10,
    )
    assert collect_row_counts(sample_df, "label", "text") == {(1, document(7)[1]): 1}
    assert (
        sample_labelled_texts(
            docs_df, docs_df.withColumn("quality", lit(1)), "quality", 10
        ).count()
        == 10
    )


def test_handles_empty_training_and_scoring_input(spark):
    untrained_model = fit_quality(
        make_dataframe(spark, []), make_dataframe(spark, [], LABELS_SCHEMA)
    )
    assert score_quality(
        make_dataframe(spark, [(1, "text")]), untrained_model
    ).first().score == pytest.approx(0.5)
    assert score_quality(make_dataframe(spark, []), untrained_model).collect() == []
