"""A quality classifier based on supervised subword embeddings (Joulin et al., 2017; Bojanowski et al., 2017).

A word's vector is the mean of three components: its unigram embedding, the embedding of its bigram with the next
word, and the mean of its character n-gram embeddings. All features are hashed into one embedding table. A document
vector is the mean of its word vectors, and a softmax layer converts it to class probabilities. Training runs
stochastic gradient descent on shards of the examples in parallel and averages their parameters after every round.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod

from liftwright.llm.arrays import (
    sizes_to_bounds,
    mix64,
    apply_text_udf,
    concat_ranges,
    segment_sums,
    split_batches,
)
from liftwright.llm.checkpoints import checkpoint
from liftwright.llm.examples import sample_labelled_texts
from liftwright.llm.words import Words, hash_ranges, split_on_whitespace

_GRAM_SIZES = (3, 4)
_PARTS = 3
_AVERAGING_BLOCKS = 16


@dataclass(frozen=True)
class QualityTrainingConfig:
    """Model size and training hyperparameters.

    At most ``max_examples`` labelled documents are read, in shards of about ``shard_examples``. In each of the
    ``rounds``, a shard makes full passes over its examples until it has taken at least ``min_steps`` steps. The
    learning rate decays linearly to zero. The model has ``buckets * dimensions`` embedding parameters regardless
    of corpus size.
    """

    max_examples: int = 20_000
    shard_examples: int = 2_000
    buckets: int = 1 << 18
    dimensions: int = 8
    rounds: int = 3
    min_steps: int = 6_000
    learning_rate: float = 0.2
    seed: int = 0


class QualityModel(NamedTuple):
    """One embedding per hash bucket, and the weights and biases of the softmax over the labels 0 and 1."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray


class Subwords(NamedTuple):
    """Hashed features for a batch of texts.

    ``pairs`` holds each word's bigram bucket and ``entry`` its vocabulary index. ``own`` and ``grams`` hold the
    unigram and character n-gram buckets of each vocabulary entry.
    """

    bounds: np.ndarray
    pairs: np.ndarray
    entry: np.ndarray
    own: np.ndarray
    grams: np.ndarray
    gram_bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, num_buckets: int) -> "Subwords":
        """Extract hashed features without normalizing the texts, since case and punctuation are quality signals."""
        words = split_on_whitespace(texts)
        vocabulary, word_ids = words.vocabulary()
        unigrams = vocabulary.hashes()
        next_hashes = np.roll(unigrams[word_ids], -1)
        next_hashes[words.bounds[words.bounds > 0] - 1] = 0
        # Hashing the difference maps all repeated-word bigrams to one bucket, so the feature generalizes to any word.
        bigrams = mix64(next_hashes - unigrams[word_ids])
        ngrams, ngram_bounds = _hash_char_ngrams(vocabulary)
        bigrams, unigrams, ngrams = (
            ((hashes >> 32) * num_buckets >> 32).astype(np.int32)
            for hashes in (bigrams, unigrams, ngrams)
        )
        return cls(words.bounds, bigrams, word_ids, unigrams, ngrams, ngram_bounds)

    def means(self, bucket_values: np.ndarray) -> np.ndarray:
        """Average the per-bucket values over each text's features, returning 0 for a text with no words."""
        ngram_means = segment_sums(
            bucket_values[self.grams], self.gram_bounds
        ) / np.diff(self.gram_bounds)
        word_sums = (bucket_values[self.own] + ngram_means)[self.entry] + bucket_values[
            self.pairs
        ]
        return segment_sums(word_sums, self.bounds) / (
            _PARTS * np.maximum(np.diff(self.bounds), 1)
        )

    def weights(self, row: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct buckets of one text and their weights in its average."""
        word_slice = slice(*self.bounds[row : row + 2])
        word_ids, counts = np.unique(self.entry[word_slice], return_counts=True)
        ngram_counts = self.gram_bounds[word_ids + 1] - self.gram_bounds[word_ids]
        bigrams = self.pairs[word_slice]
        buckets = np.concatenate(
            [
                bigrams,
                self.own[word_ids],
                self.grams[concat_ranges(self.gram_bounds[word_ids], ngram_counts)],
            ]
        )
        weights = np.concatenate(
            [
                np.ones(len(bigrams)),
                counts,
                np.repeat(counts / ngram_counts, ngram_counts),
            ]
        )
        unique_buckets, inverse = np.unique(buckets, return_inverse=True)
        return unique_buckets, (
            np.bincount(inverse, weights) / (_PARTS * max(len(bigrams), 1))
        ).astype(np.float32)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    training: QualityTrainingConfig = QualityTrainingConfig(),
) -> QualityModel:
    """Train on labelled documents, deterministically for any partitioning. With no examples, every text scores 0.5."""
    examples = sample_labelled_texts(docs, labels, label, training.max_examples)
    num_shards = math.ceil(examples.count() / training.shard_examples)
    output = np.random.default_rng(training.seed).normal(
        0, training.dimensions**-0.5, (training.dimensions, 2)
    )
    embeddings = np.zeros((training.buckets, training.dimensions), np.float32)
    model = QualityModel(embeddings, output.astype(np.float32), np.zeros(2, np.float32))
    for round_index in range(training.rounds if num_shards else 0):
        model = _train_averaged_round(
            examples.withColumn("shard", pmod("draw", lit(num_shards))),
            model,
            round_index,
            training,
        )
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability of label 1. A text without words is scored by the biases alone."""
    return docs.withColumn("score", _quality_score(docs, model))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Keep the rows that score at least ``threshold``, leaving the schema unchanged."""
    return docs.filter(_quality_score(docs, model) >= threshold)


def _quality_score(docs: DataFrame, model: QualityModel) -> Column:
    """Build the quality score column.

    The output layer is linear, so it is applied to the embeddings up front and only one value per bucket is broadcast.
    """
    contrast = np.array([-1.0, 1.0])
    broadcast_margins = docs.sparkSession.sparkContext.broadcast(
        model.embeddings @ (model.output @ contrast)
    )
    bias = model.bias @ contrast

    def score_texts(texts: pa.Array) -> pa.Array:
        margins = (
            Subwords.of(texts, len(broadcast_margins.value)).means(
                broadcast_margins.value
            )
            + bias
        )
        return pa.array(np.exp(-np.logaddexp(0, -margins)))

    return apply_text_udf(score_texts, "double")


def _train_averaged_round(
    examples: DataFrame,
    model: QualityModel,
    round_index: int,
    training: QualityTrainingConfig,
) -> QualityModel:
    """Train every shard from the same initial model and average the resulting parameters.

    Averaging runs in blocks on the executors, so the driver collects only one model.
    """
    broadcast_model = examples.sparkSession.sparkContext.broadcast(tuple(model))

    def train_shard(shard: pa.Table) -> pa.Table:
        shard_model = _run_sgd_round(
            QualityModel(*map(np.copy, broadcast_model.value)),
            shard.sort_by("draw"),
            round_index,
            training,
        )
        blocks = np.array_split(
            np.concatenate([values.ravel() for values in shard_model]),
            _AVERAGING_BLOCKS,
        )
        shard_ids = pa.repeat(shard["shard"][0], len(blocks))
        return pa.table(
            {"shard": shard_ids, "block": np.arange(len(blocks)), "values": blocks}
        )

    def average_block(replicas: pa.Table) -> pa.Table:
        values = np.stack(replicas.sort_by("shard")["values"].to_numpy())
        return pa.table(
            {"block": replicas["block"][:1], "values": [values.mean(axis=0)]}
        )

    trained = examples.groupBy("shard").applyInArrow(
        train_shard, "shard long, block long, values array<float>"
    )
    averaged = checkpoint(
        trained.groupBy("block").applyInArrow(
            average_block, "block long, values array<float>"
        )
    ).toArrow()
    broadcast_model.unpersist()
    flat_parameters = np.concatenate(averaged.sort_by("block")["values"].to_numpy())
    parameters = np.split(flat_parameters, np.cumsum([values.size for values in model]))
    return QualityModel(
        *(values.reshape(previous.shape) for values, previous in zip(parameters, model))
    )


def _run_sgd_round(
    model: QualityModel,
    shard: pa.Table,
    round_index: int,
    training: QualityTrainingConfig,
) -> QualityModel:
    """Run one round of stochastic gradient descent on the cross-entropy loss, updating ``model`` in place."""
    examples = []
    for batch in split_batches(shard.to_batches()):
        subwords = Subwords.of(batch["text"], training.buckets)
        examples += [
            (*subwords.weights(row), label)
            for row, label in enumerate(batch["label"].to_pylist())
        ]
    rng = np.random.default_rng([training.seed, round_index])
    num_epochs = max(math.ceil(training.min_steps / len(examples)), 1)
    order = np.concatenate([rng.permutation(len(examples)) for _ in range(num_epochs)])

    embeddings, output, bias = model
    for step, example_index in enumerate(order):
        buckets, weights, label = examples[example_index]
        learning_rate = training.learning_rate * (
            1 - (round_index + step / len(order)) / training.rounds
        )
        vectors = embeddings.take(buckets, axis=0)
        hidden = weights @ vectors
        logits = hidden @ output + bias
        error = np.exp(logits - np.logaddexp(*logits))
        error[label] -= 1
        # L2-normalize the weights so that long texts, whose weights are tiny, contribute as much as short ones.
        embeddings[buckets] = vectors - np.outer(
            weights / np.linalg.norm(weights), learning_rate * (output @ error)
        )
        output -= learning_rate * np.outer(hidden, error)
        bias -= learning_rate * error
    return model


def _hash_char_ngrams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each space-padded word's code point n-grams, and their per-word bounds."""
    padded_bounds = sizes_to_bounds(words.sizes + 2)
    padded = np.full(padded_bounds[-1], ord(" "), np.uint8)
    padded[concat_ranges(padded_bounds[:-1] + 1, words.sizes)] = words.data[
        concat_ranges(words.starts, words.sizes)
    ]
    char_offsets = np.append(np.flatnonzero(padded & 0xC0 != 0x80), len(padded))
    word_bounds = np.searchsorted(char_offsets, padded_bounds)

    counts = np.maximum(np.diff(word_bounds)[:, None] - np.array(_GRAM_SIZES) + 1, 0)
    starts = concat_ranges(
        np.repeat(word_bounds[:-1], len(_GRAM_SIZES)), counts.ravel()
    )
    sizes = np.repeat(np.tile(_GRAM_SIZES, len(counts)), counts.ravel())
    return hash_ranges(
        padded,
        char_offsets[starts],
        char_offsets[starts + sizes] - char_offsets[starts],
    ), sizes_to_bounds(counts.sum(axis=1))
