"""Tests for word hashing, skew-aware joins and connected components."""

import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, count, spark_partition_id, when

from liftwright.llm.arrays import iter_text_slices
from liftwright.llm.components import connected_components
from liftwright.llm.joins import fits_broadcast, skew_aware_join, with_group_aggregates
from liftwright.llm.words import extract_normalised_words, split_on_whitespace
from tests.llm.corpus import collect_row_counts, brute_force_components, make_dataframe
from tests.support import session_settings


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aB é\0\n\x0b\xa0.", max_size=40), max_size=6))
def test_word_hashes_match_iff_words_are_equal(texts):
    words = split_on_whitespace(pa.array(["before", *texts], pa.string())[1:])
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]
    assert list(words.bounds[1:] - words.bounds[:-1]) == list(map(len, expected))
    expected_words = sum(expected, [])
    hashes = words.hashes().tolist()
    assert (
        len(set(expected_words))
        == len(set(hashes))
        == len(set(zip(expected_words, hashes)))
    )


def test_normalised_words_ignore_case_and_punctuation():
    words = extract_normalised_words(pa.array(["«ÉTÉ», it’s 42—Ok!", "été it s 42 ok"]))
    assert words.hashes()[:5].tolist() == words.hashes()[5:].tolist()


def test_slices_cover_all_texts_without_splitting_any():
    texts = pa.array(["x" * 30, None, "", "y" * 4, "z" * 7, "w"])
    assert [
        (row_slice.start, row_slice.stop) for row_slice in iter_text_slices(texts, 10)
    ] == [(0, 1), (1, 5), (5, 6)]


def test_skewed_join_key_is_spread_across_partitions(spark, many_ranges):
    skewed_df = spark.range(3000).withColumn(
        "key", when(col("id") % 2 == 0, 0).otherwise(col("id"))
    )
    joined_df = skew_aware_join(
        skewed_df,
        make_dataframe(spark, [(0, "hot"), (1, "cold")], "key long, name string"),
        "key",
        "id",
        "left",
    )
    aggregated_df = with_group_aggregates(
        skewed_df, "key", "id", count("*").alias("size")
    )
    assert collect_row_counts(joined_df, "name") == {
        ("hot",): 1500,
        ("cold",): 1,
        (None,): 1499,
    }
    assert collect_row_counts(aggregated_df, "size") == {(1500,): 1500, (1,): 1500}
    for result_df in (joined_df, aggregated_df):
        assert (
            max(collect_row_counts(result_df.select(spark_partition_id())).values())
            < 600
        )


def test_broadcast_check_uses_byte_size_not_row_count(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert fits_broadcast(
            make_dataframe(spark, [(["a"],), (None,)], "parts array<string>")
        )
        assert not fits_broadcast(
            make_dataframe(spark, [(["a" * 2000],)], "parts array<string>")
        )


@pytest.mark.parametrize("shape", ["chain", "tangle"])
def test_connected_components_match_brute_force(spark, shape):
    rng = random.Random(1)
    if shape == "chain":
        edges = [(node, node + 1) for node in range(200)]
    else:
        edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(250)]
        edges += [(999, node) for node in range(500, 700)] + [(7, 7), (5, 3), (3, 5)]
    rng.shuffle(edges)
    components_df = connected_components(
        make_dataframe(spark, [*edges, (None, 1)], "a long, b long", partitions=6)
    )
    assert collect_row_counts(components_df) == {
        pair: 1 for pair in brute_force_components(edges).items() if pair[0] != pair[1]
    }
