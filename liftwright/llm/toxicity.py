"""Toxic passage detection using maximal-scoring segments of token log-odds.

Averaging over a document dilutes a short toxic passage in a long text. Instead, each word is scored by its
log-odds of coming from toxic rather than clean text, a linear scan finds all maximal segments (Ruzzo and
Tompa, 1999), and extreme-value statistics give their significance relative to a clean text of the same
length (Karlin and Altschul, 1990 and 1993).
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log, zeroifnull
from pyspark.sql.pandas.types import from_arrow_type

from liftwright.llm.arrays import (
    mix64,
    bounds_to_segment_ids,
    apply_text_udf,
    split_batches,
    flatten_text_bytes,
)
from liftwright.llm.checkpoints import checkpoint
from liftwright.llm.examples import sample_labelled_texts
from liftwright.llm.words import Words, distinct_per_segment, extract_normalised_words

# Match the whole word first, then back off to prefixes of 8 to 4 bytes to generalise to unseen word forms.
_PREFIX_LENGTHS = (None, 8, 7, 6, 5, 4)
_COUNT_BATCH_BYTES = 8 << 20

_PASSAGE_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "log_odds": pa.float64(),
        "p_value": pa.float64(),
    }
)
_TOXICITY_RESULT_TYPE = pa.struct(
    {"score": pa.float64(), "passages": pa.list_(_PASSAGE_TYPE)}
)


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Settings for learning cues, the words and prefixes that indicate toxic text.

    Training reads at most ``max_examples`` labelled documents, and ``max_cues`` caps the model size.
    A cue needs log-odds of at least ``min_log_odds`` and a log-likelihood ratio against chance of at least
    ``min_evidence``. The Dirichlet prior adds ``prior`` pseudo-counts to each cue, split between the classes
    in proportion to their sizes.
    """

    max_examples: int = 100_000
    max_cues: int = 100_000
    min_log_odds: float = 2.5
    min_evidence: float = 9.0
    prior: float = 1.0


class ToxicityModel(NamedTuple):
    """Cue hashes and their log-odds. The last entry of ``log_odds`` applies to all other words.

    ``rate`` is the constant K of the extreme-value distribution: a clean text of n words is expected to have
    at most ``K * n * exp(-S)`` segments that reach score S. The other constant, lambda, is 1 for true log-odds.
    """

    cues: np.ndarray
    log_odds: np.ndarray
    rate: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Learn token log-odds from labelled documents. If either class is missing, the model detects nothing."""
    examples = sample_labelled_texts(docs, labels, label_col, config.max_examples)
    cues = _find_cues(examples, config)
    if not len(cues):
        return ToxicityModel(cues, np.zeros(1), 0.0)

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _COUNT_BATCH_BYTES):
            words = extract_normalised_words(batch["text"])
            is_toxic = batch["label"].to_numpy()[bounds_to_segment_ids(words.bounds)]
            yield from _aggregate_local_counts(
                _lookup_cue_indices(words, cues), is_toxic, 1 - is_toxic
            ).to_batches()

    cue_counts = _sum_class_counts(
        examples.mapInArrow(count_tokens, "key long, toxic long, clean long"), "key"
    ).toArrow()
    counts = np.zeros((2, len(cues) + 1))
    counts[:, cue_counts["key"].to_numpy()] = (
        cue_counts["toxic"].to_numpy(),
        cue_counts["clean"].to_numpy(),
    )
    counts += config.prior * counts.sum(axis=1, keepdims=True) / counts.sum()
    toxic_probs, clean_probs = counts / counts.sum(axis=1, keepdims=True)
    return ToxicityModel(
        cues,
        np.log(toxic_probs / clean_probs),
        float(toxic_probs[toxic_probs > clean_probs].sum()),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, significance: float = 0.01
) -> DataFrame:
    """Add each document's significant toxic ``passages`` and a toxicity ``score`` from 0 to 1.

    Each passage has ``start`` and ``end`` offsets in code points, ``log_odds`` and a ``p_value`` of at most
    ``significance``. The document's p-value comes from their sum statistic, or from the best segment if none
    is significant. The score is ``significance / (significance + p)``: 0.5 at the significance threshold,
    and near 0 for a text without cues, such as an empty one.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def score_batch(texts: pa.Array) -> pa.Array:
        return _score_texts(texts, ToxicityModel(*broadcast_model.value), significance)

    result = apply_text_udf(score_batch, from_arrow_type(_TOXICITY_RESULT_TYPE))
    return docs.withColumns({"score": result["score"], "passages": result["passages"]})


def find_maximal_segments(
    sums_before: Sequence[float], sums_after: Sequence[float]
) -> list[tuple[int, int, float]]:
    """Return all maximal-scoring segments as ``(first, last, score)``, in linear time.

    Takes the cumulative sums before and after each positive score, since segments start and end on those.
    Each candidate segment links to the nearest earlier one with a lower starting sum to avoid repeated searches.
    """
    segments: list[tuple[int, int, int]] = []
    for last, end_sum in enumerate(sums_after):
        first, predecessor = last, len(segments) - 1
        while True:
            while (
                predecessor >= 0
                and sums_before[segments[predecessor][0]] >= sums_before[first]
            ):
                predecessor = segments[predecessor][2]
            if predecessor < 0 or sums_after[segments[predecessor][1]] >= end_sum:
                break
            first, _, back_pointer = segments[predecessor]
            del segments[predecessor:]
            predecessor = back_pointer
        segments.append((first, last, predecessor))
    return [
        (first, last, sums_after[last] - sums_before[first])
        for first, last, _ in segments
    ]


def sum_p_value(normalised_scores: Sequence[float]) -> float:
    """Return the probability that a clean text's top segments reach at least this sum of normalised scores."""
    count = len(normalised_scores)
    total = sum(normalised_scores)
    if count == 1:
        return -math.expm1(-math.exp(-total))
    if total <= max(count - 1, 0):
        return 1.0
    return min(
        math.exp(
            -total
            + (count - 1) * math.log(total)
            - math.lgamma(count + 1)
            - math.lgamma(count)
        ),
        1.0,
    )


def _score_texts(
    texts: pa.Array, model: ToxicityModel, significance: float
) -> pa.Array:
    words = extract_normalised_words(texts)
    scores = model.log_odds[_lookup_cue_indices(words, model.cues)]
    results = [{"score": significance / (significance + 1), "passages": []}] * len(
        texts
    )
    for row in np.unique(bounds_to_segment_ids(words.bounds)[scores > 0]):
        word_slice = slice(*words.bounds[row : row + 2])
        positive_indices = np.flatnonzero(scores[word_slice] > 0)
        prefix_sums = np.concatenate([[0], np.cumsum(scores[word_slice])])
        segments = find_maximal_segments(
            prefix_sums[positive_indices].tolist(),
            prefix_sums[positive_indices + 1].tolist(),
        )
        length_correction = math.log(model.rate * (word_slice.stop - word_slice.start))
        candidates = [
            (first, last, score, sum_p_value([score - length_correction]))
            for first, last, score in segments
        ]
        significant = [segment for segment in candidates if segment[-1] <= significance]
        top_scores = [score for _, _, score, _ in significant] or [
            max(score for _, _, score in segments)
        ]

        starts, ends = (
            _code_point_spans(texts[row : row + 1], positive_indices)
            if significant
            else ((), ())
        )
        results[row] = {
            "score": significance
            / (
                significance
                + sum_p_value([score - length_correction for score in top_scores])
            ),
            "passages": [
                {
                    "start": starts[first],
                    "end": ends[last],
                    "log_odds": score,
                    "p_value": p_value,
                }
                for first, last, score, p_value in significant
            ],
        }
    return pa.array(results, _TOXICITY_RESULT_TYPE)


def _code_point_spans(
    text: pa.Array, word_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end code point offsets of the selected words in a single text.

    Lower-casing may change byte offsets but preserves code point offsets.
    """
    words, (data, _) = extract_normalised_words(text), flatten_text_bytes(
        pc.utf8_lower(text)
    )
    code_point_starts = np.flatnonzero(data & 0xC0 != 0x80)
    starts = words.starts[word_indices]
    return np.searchsorted(code_point_starts, starts), np.searchsorted(
        code_point_starts, starts + words.sizes[word_indices]
    )


def _hash_cue_candidates(words: Words) -> list[np.ndarray]:
    """Hash each word and its prefixes, from the most to the least specific."""
    return [
        mix64(words.hashes(length) + np.uint64(length or 0)).view(np.int64)
        for length in _PREFIX_LENGTHS
    ]


def _lookup_cue_indices(words: Words, cues: np.ndarray) -> np.ndarray:
    """Return the index in ``cues`` of each word's most specific cue, or ``len(cues)`` if none matches."""
    vocabulary, vocab_indices = words.vocabulary()
    matches = pc.index_in(
        np.concatenate(_hash_cue_candidates(vocabulary)), pa.array(cues)
    )
    vocab_size = len(vocabulary.starts)
    matches_by_prefix = [
        matches[i * vocab_size : (i + 1) * vocab_size]
        for i in range(len(_PREFIX_LENGTHS))
    ]
    return (
        pc.coalesce(*matches_by_prefix, len(cues))
        .to_numpy()
        .astype(np.int64)[vocab_indices]
    )


def _find_cues(examples: DataFrame, config: ToxicityTrainingConfig) -> np.ndarray:
    """Return hashes of words and prefixes that are far more common in toxic texts. A word counts once per text."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _COUNT_BATCH_BYTES):
            words = extract_normalised_words(batch["text"])
            vocabulary, vocab_indices = words.vocabulary()
            vocab_indices, bounds = distinct_per_segment(
                vocab_indices.copy(), words.bounds
            )
            is_toxic, vocab_size = batch["label"].to_numpy()[
                bounds_to_segment_ids(bounds)
            ] == 1, len(vocabulary.starts)
            toxic, clean = (
                np.bincount(vocab_indices[mask], minlength=vocab_size)
                for mask in (is_toxic, ~is_toxic)
            )
            for keys in _hash_cue_candidates(vocabulary):
                yield from _aggregate_local_counts(keys, toxic, clean).to_batches()

    counts = checkpoint(
        _sum_class_counts(
            examples.mapInArrow(count_words, "key long, toxic long, clean long"), "key"
        )
    )
    total_toxic, total_clean = _sum_class_counts(counts).first()
    if not total_toxic or not total_clean:
        return np.zeros(0, np.int64)
    toxic_fraction = total_toxic / (total_toxic + total_clean)
    toxic = col("toxic")
    clean = col("clean")
    log_odds = log(
        (toxic / toxic_fraction + config.prior)
        / (clean / (1 - toxic_fraction) + config.prior)
    )
    log_likelihood_ratio = sum(
        zeroifnull(count * log(count / (toxic + clean) / expected_fraction))
        for count, expected_fraction in (
            (toxic, toxic_fraction),
            (clean, 1 - toxic_fraction),
        )
    )
    cues = counts.where(
        (log_odds >= config.min_log_odds)
        & (log_likelihood_ratio >= config.min_evidence)
    )
    return (
        cues.orderBy(log_likelihood_ratio.desc(), "key")
        .limit(config.max_cues)
        .toArrow()["key"]
        .to_numpy()
    )


def _aggregate_local_counts(
    keys: np.ndarray, toxic_counts: np.ndarray, clean_counts: np.ndarray
) -> pa.Table:
    grouped = pa.table(
        {"key": keys, "toxic": toxic_counts, "clean": clean_counts}
    ).group_by("key", use_threads=False)
    return grouped.aggregate([("toxic", "sum"), ("clean", "sum")]).rename_columns(
        ["key", "toxic", "clean"]
    )


def _sum_class_counts(counts: DataFrame, *keys: str) -> DataFrame:
    return counts.groupBy(*keys).agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
