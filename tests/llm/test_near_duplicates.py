"""Tests for SuperMinHash signatures, and for near-duplicate groups against exact all-pairs Jaccard similarity."""

import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from liftwright.llm import near_duplicates
from liftwright.llm.arrays import sizes_to_bounds, mix64
from liftwright.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
    super_minhash,
)
from tests.llm.corpus import (
    collect_row_counts,
    replace_words,
    generate_text,
    brute_force_components,
    make_dataframe,
)

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def brute_force_near_duplicates(rows: list[tuple], threshold_percent: int) -> Counter:
    shingle_sets = []
    for _, text in rows:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        shingle_sets.append(
            {
                tuple(words[start : start + 5])
                for start in range(max(len(words) - 4, bool(words)))
            }
        )
    edges = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if left
        and 100 * len(left & right)
        >= threshold_percent * (len(left) + len(right) - len(left & right))
    ]
    components = {index: index for index in range(len(rows))} | brute_force_components(
        edges
    )
    expected = Counter()
    for index, (doc_id, _) in enumerate(rows):
        member_ids = [
            rows[other][0]
            for other in components
            if components[other] == components[index] and rows[other][0] is not None
        ]
        expected[
            doc_id,
            len(shingle_sets[index]),
            min(member_ids, default=None),
            doc_id == min(member_ids, default=None),
        ] += 1
    return expected


def test_early_stopping_signature_matches_full_permutations():
    sizes, num_slots = [1, 0, 3, 200], 16
    elements = mix64(np.arange(sum(sizes), dtype=np.uint64))
    for signature, set_elements in zip(
        super_minhash(elements, sizes_to_bounds(sizes), num_slots),
        np.split(elements, np.cumsum(sizes)),
    ):
        expected = [math.inf] * num_slots
        for state in set_elements[:, None]:
            permutation = list(range(num_slots))
            for rank in range(num_slots):
                state = mix64(state)
                high, low = divmod(int(state[0]), 2**32)
                swap_index = rank + low * (num_slots - rank) // 2**32
                permutation[rank], permutation[swap_index] = (
                    permutation[swap_index],
                    permutation[rank],
                )
                expected[permutation[rank]] = min(
                    expected[permutation[rank]], rank + high / 2**32
                )
        assert signature.tolist() == expected


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    unions = mix64(np.arange(1000 * 60, dtype=np.uint64)).reshape(1000, 60)
    num_slots = 128
    bounds = 45 * np.arange(1001)
    left, right = (
        super_minhash(subsets.ravel(), bounds, num_slots)
        for subsets in (unions[:, :45], unions[:, 15:])
    )
    estimates = (left == right).mean(axis=1)
    assert abs(estimates.mean() - 0.5) < 0.005
    assert estimates.var() < 0.7 * 0.25 / num_slots


@pytest.mark.parametrize("crowd_blocks", [100, 1], ids=["tiled", "thinned and tiled"])
def test_large_cluster_near_threshold_matches_brute_force(
    spark, many_ranges, crowd_blocks
):
    rng = random.Random(0)
    base_text = generate_text(100, 1)
    texts = [
        replace_words(base_text, rng.sample(range(5, 95, 6), rng.choice([2, 3, 3, 4])))
        for _ in range(200)
    ]
    texts += [
        replace_words(generate_text(90, 2), range(8, 8 * num_edits + 1, 8))
        for num_edits in range(8)
    ] + [texts[0]] * 100
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    expected = brute_force_near_duplicates(rows, 85)
    assert 10 < len({row[2] for row in expected}) < 150
    config = SimilarityConfig(
        percent=85, block_weight=12_000, crowd_blocks=crowd_blocks
    )
    assert (
        collect_row_counts(
            group_near_duplicates(make_dataframe(spark, rows), config), *RESULT_COLUMNS
        )
        == expected
    )


def test_pages_sharing_a_template_are_grouped_without_tiling(spark, monkeypatch):
    def make_page(page_id: int, num_unique_words: int) -> str:
        return " ".join(
            [
                generate_text(104, 1),
                *(f"own{page_id}x{position}" for position in range(num_unique_words)),
            ]
        )

    # The template has 100 shingles, so two pages match with up to 25 unique words in total: 5 + 20 is the boundary case.
    texts = [
        make_page(0, 5),
        *(make_page(page_id, 15 + page_id % 12) for page_id in range(1, 240)),
    ]
    rows = list(enumerate([*texts, f"{texts[10]} twin"]))
    tile_inputs = []
    original_tiles = near_duplicates._tiles
    monkeypatch.setattr(
        near_duplicates,
        "_tiles",
        lambda members_df: tile_inputs.append(members_df) or original_tiles(members_df),
    )
    grouped_df = group_near_duplicates(
        make_dataframe(spark, rows), SimilarityConfig(crowd_blocks=0)
    )
    assert collect_row_counts(
        grouped_df, *RESULT_COLUMNS
    ) == brute_force_near_duplicates(rows, 80)
    assert (
        collect_row_counts(grouped_df, "component_id")[(0,)] == 120
        and tile_inputs[0].isEmpty()
    )


def test_handles_edge_case_rows(spark):
    base_text = " ".join(f"w{i}" for i in range(24))
    long_text = generate_text(200_000, 3)
    rows = [
        *[
            (1, None),
            (2, ""),
            (3, " \t\n"),
            (4, "One two"),
            (5, "one\nTWO "),
            (6, "one two three"),
            (7, "É"),
            (8, "é"),
        ],
        *[
            (9, base_text),
            (10, base_text.rsplit(" ", 4)[0]),
            (11, base_text.split(" ", 5)[5]),
            (9, base_text),
            (None, base_text),
        ],
        *[
            (None, "no id"),
            (None, None),
            (12, long_text),
            (13, replace_words(long_text, [5, 150_000])),
            (12, "same id, other text"),
        ],
        (4, "ONE TWO"),
    ]
    docs_df = make_dataframe(spark, rows).withColumns(
        {name: lit("own") for name in ("kept", "row_key", "node", "row_hash")}
    )
    grouped_df = group_near_duplicates(docs_df)
    assert collect_row_counts(
        grouped_df, *RESULT_COLUMNS
    ) == brute_force_near_duplicates(rows, 80)
    assert collect_row_counts(grouped_df, "row_key", "node") == {
        ("own", "own"): len(rows)
    }

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected_ids = [1, 2, 3, 4, 6, 7, 8, 9, 11, None, None, 12, 12]
    assert collect_row_counts(deduplicated_df, "doc_id", "kept") == Counter(
        (doc_id, "own") for doc_id in expected_ids
    )


def test_handles_empty_corpus(spark):
    assert (
        collect_row_counts(
            group_near_duplicates(make_dataframe(spark, [])), *RESULT_COLUMNS
        )
        == {}
    )
