"""Synthetic data generators and brute-force reference helpers for testing the corpus operators."""

import random
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from liftwright.sources.storage import create_small_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string"

_SYLLABLES = [
    "ba",
    "de",
    "fi",
    "go",
    "ku",
    "lä",
    "mo",
    "ñe",
    "pi",
    "ra",
    "su",
    "to",
    "ve",
    "wa",
]


def generate_words(num_words: int, seed: int) -> list[str]:
    """Generate random synthetic words, some with non-ASCII characters."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]


def generate_text(num_words: int, seed: int) -> str:
    return " ".join(generate_words(num_words, seed))


def replace_words(text: str, positions: Iterable[int], tag: object = "") -> str:
    """Replace the word at each of the given positions with a placeholder word."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"edit{tag}x{position}"
    return " ".join(words)


def make_dataframe(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = DOCUMENTS_SCHEMA,
    partitions: int = 3,
) -> DataFrame:
    return create_small_dataframe(spark, rows, schema).coalesce(partitions)


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns (all by default) into a Counter of row tuples."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))


def brute_force_components(edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, computed by merging sets."""
    components: dict = {}
    for left, right in edges:
        merged = components.get(left, {left}) | components.get(right, {right})
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
