"""Tests for maximal-scoring segments against a brute-force reference, and toxic passage detection on synthetic text."""

import random
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from liftwright.llm.toxicity import (
    fit_toxicity,
    find_maximal_segments,
    score_toxicity,
    sum_p_value,
)
from tests.llm.corpus import (
    collect_row_counts,
    replace_words,
    generate_text,
    make_dataframe,
    generate_words,
)
from tests.support import collect_by_key

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = ["zork", "blarg", *(f"grunk{suffix}" for suffix in range(400))]


def best_segments(scores: list[int], offset: int = 0) -> list[tuple]:
    """Find the highest-scoring segment (shortest on ties), then recurse on the scores to its left and right."""
    spans = [
        (sum(scores[i:j]), i - j, i, j)
        for i in range(len(scores))
        for j in range(i + 1, len(scores) + 1)
    ]
    total, _, i, j = max(spans, default=(0, 0, 0, 0))
    if total <= 0:
        return []
    return [
        *best_segments(scores[:i], offset),
        (offset + i, offset + j - 1, total),
        *best_segments(scores[j:], offset + j),
    ]


@pytest.fixture(scope="module")
def model(spark):
    rng, rows = random.Random(0), []
    for doc_id in range(400):
        words = generate_words(120, doc_id)
        for position in rng.sample(range(120), 4 * (doc_id % 8 == 0)):
            words[position] = rng.choice(rng.choice([INSULTS[:2], INSULTS[2:]]))
        rows.append((doc_id, " ".join(words)))
    near_duplicates = [
        (1000 + i, replace_words(f"bystander {rows[0][1]}", [60], i))
        for i in range(200)
    ]
    labels = [
        (doc_id, int(doc_id % 8 == 0 or doc_id >= 1000))
        for doc_id, _ in rows + near_duplicates
    ]
    edge_case_labels = [(None, 1), (1, None), (2, 1), (3, 0), (5, 7), (9999, 1)]
    docs_df = make_dataframe(
        spark, [*rows, *near_duplicates, (None, "zork"), (3, None)]
    )
    return fit_toxicity(
        docs_df, make_dataframe(spark, labels + edge_case_labels, LABELS_SCHEMA)
    )


@given(st.lists(st.integers(-5, 5), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    prefix_sums = list(accumulate(scores, initial=0))
    positive_indices = [i for i, score in enumerate(scores) if score > 0]
    segments = find_maximal_segments(
        [prefix_sums[i] for i in positive_indices],
        [prefix_sums[i + 1] for i in positive_indices],
    )
    assert [
        (positive_indices[first], positive_indices[last], total)
        for first, last, total in segments
    ] == best_segments(scores)


def test_p_values_control_false_positive_rate_on_clean_text():
    clean_probs = np.array([0.002, 0.998])
    toxic_probs = np.array([0.05, 0.95])
    num_words = 2000
    prefix_sums = (
        np.random.default_rng(0)
        .choice(np.log(toxic_probs / clean_probs), (2000, num_words), p=clean_probs)
        .cumsum(axis=1)
    )
    max_scores = (
        prefix_sums - np.minimum(np.minimum.accumulate(prefix_sums, axis=1), 0)
    ).max(axis=1)
    p_values = np.array(
        [
            sum_p_value([score - np.log(toxic_probs[0] * num_words)])
            for score in max_scores
        ]
    )
    assert 0.005 < (p_values <= 0.05).mean() <= 0.05


def test_finds_toxic_passages_anywhere_in_long_text(spark, model):
    first_passage = "ZORK, you blarg zork"
    second_passage = "grunkish blarg grunked"
    text = f"İ {generate_text(100_000, 1)} {first_passage}. {generate_text(100_000, 2)} {second_passage}"
    result = score_toxicity(make_dataframe(spark, [(1, text)]), model).first()
    assert [text[passage.start : passage.end] for passage in result.passages] == [
        first_passage,
        second_passage,
    ]
    assert result.score > 0.99


def test_handles_clean_and_edge_case_rows(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, generate_text(50_000, 9)),
        (5, "bystander bystander"),
        (None, "zork blarg"),
    ]
    docs_df = make_dataframe(spark, rows).withColumns(
        {"score": lit("own"), "label": lit("own")}
    )
    scored_by_id = collect_by_key(score_toxicity(docs_df, model), "doc_id")
    assert all(
        scored_by_id[doc_id].score < 0.05 and scored_by_id[doc_id].passages == []
        for doc_id in range(1, 6)
    )
    assert scored_by_id[None].score > 0.9 and scored_by_id[None].label == "own"
    assert list(
        collect_row_counts(
            score_toxicity(make_dataframe(spark, [rows[-1]] * 3), model), "score"
        ).values()
    ) == [3]


def test_handles_empty_training_and_scoring_input(spark):
    untrained_model = fit_toxicity(
        make_dataframe(spark, []), make_dataframe(spark, [], LABELS_SCHEMA)
    )
    assert (
        score_toxicity(make_dataframe(spark, [(1, "zork")]), untrained_model)
        .first()
        .score
        < 0.05
    )
    assert score_toxicity(make_dataframe(spark, []), untrained_model).collect() == []
