"""Tests for suffix-array deduplication, checked against a brute-force scan of all fixed-length substrings."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from liftwright.llm.prefix_doubling import prefix_lengths
from liftwright.llm.repeats import REGION_POSITIONS, remove_repeats
from liftwright.sources.storage import read_table
from tests.llm.corpus import replace_words, generate_text, make_dataframe
from tests.support import session_settings


def brute_force_remove_repeats(texts: list[str | None], min_length: int) -> list[tuple]:
    """Remove previously seen substrings, returning each text's removed spans and remaining bytes in input order."""
    seen, results = set(), []
    for data in ((text or "").encode() for text in texts):
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if (substring := data[start : start + min_length]) in seen:
                removal_mask[start : start + min_length] = b"x" * min_length
            seen.add(substring)
        spans = tuple(match.span() for match in re.finditer(b"x+", removal_mask))
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(data, removal_mask)
                    if not is_removed
                ),
            )
        )
    return results


def collect_results(df: DataFrame) -> Counter:
    return Counter(
        (row.doc_id, tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in df.collect()
    )


def test_prefix_lengths_at_most_double_up_to_threshold():
    assert prefix_lengths(100, 32) == [25, 50, 100]
    assert prefix_lengths(13, 1) == [1, 2, 4, 7, 13]


@pytest.mark.parametrize("anchor_shares", [(), (0.3, 0.8)])
def test_removes_dense_repeats_with_and_without_prefiltering(
    spark, many_ranges, anchor_shares
):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("abé", [8, 4, 1], k=rng.randrange(90))) for _ in range(120)
    ]
    texts += ["a" * 700, "ab" * 50, *texts[:10]]
    rows = rng.sample(list(enumerate(texts)), len(texts))
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        actual = collect_results(
            remove_repeats(
                make_dataframe(spark, rows),
                13,
                seed_bytes=2,
                anchor_shares=anchor_shares,
            )
        )
    assert actual == Counter(
        (doc_id, *result)
        for doc_id, result in enumerate(brute_force_remove_repeats(texts, 13))
    )


def test_handles_edge_case_rows_and_texts_longer_than_a_region(spark):
    long_text = generate_text(REGION_POSITIONS // 2, 1)
    passage = "".join(map(chr, range(20, 120)))
    rows = [
        *[
            (-5, passage[:60]),
            (-4, passage[60:]),
            (1, f"<{passage}>"),
            (2, passage[:99] + "!"),
            (3, f"é{passage}é"),
        ],
        *[
            (4, None),
            (5, ""),
            (6, long_text),
            (7, replace_words(long_text, range(0, 30_000, 700))),
            (8, "ab" * REGION_POSITIONS),
        ],
        *[
            (9, generate_text(50, 2)),
            (9, generate_text(50, 3)),
            (None, generate_text(50, 3) + " the end"),
        ],
    ]
    expected = [
        (row[0], *result)
        for row, result in zip(
            rows, brute_force_remove_repeats([text for _, text in rows], 100)
        )
    ]
    docs_df = make_dataframe(spark, [*rows, rows[2]]).withColumns(
        {name: lit("own") for name in ("removed", "kept", "id")}
    )
    assert collect_results(remove_repeats(docs_df)) == Counter([*expected, expected[2]])


def test_prefiltering_matches_full_suffix_sort_on_sample_data(spark, sample_dir):
    docs_df = read_table(spark, sample_dir, "documents")
    assert collect_results(
        remove_repeats(docs_df, anchor_shares=())
    ) == collect_results(remove_repeats(docs_df))


def test_handles_empty_corpus_and_rejects_zero_length(spark):
    assert remove_repeats(make_dataframe(spark, [])).collect() == []
    with pytest.raises(ValueError, match="positive"):
        remove_repeats(make_dataframe(spark, []), 0)
