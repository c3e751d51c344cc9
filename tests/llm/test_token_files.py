"""Tests that token IDs match the reference tokenizer and round-trip through grammar compression and token files."""

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from liftwright.llm.grammar import Grammar
from liftwright.llm.jobs import TOKENIZER_FILE
from liftwright.llm.token_files import read_token_range, read_tokens, write_tokens
from liftwright.llm.tokenizing import CachingEncoder
from tests.llm.corpus import generate_text, make_dataframe

FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    "\xa0",
    "\x85",
    "\u2003",
    "\u3000",
    "\x1c",
    "\0",
    "a",
    "the",
    "É",
    "я",
    "中",
]
FRAGMENTS += ["😀", "7", ".", ",", "!", "'", "'s", "'ll", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture(
    scope="module",
    params=[None, {"type": "Strip", "strip_left": True, "strip_right": True}],
)
def encoders(request, tokenizer_file):
    tokenizer_json = json.dumps(
        json.loads(tokenizer_file.read_text(encoding="utf-8"))
        | {"normalizer": request.param}
    )
    return CachingEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_caching_encoder_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    token_ids, bounds = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [
        doc_tokens.tolist() for doc_tokens in np.split(token_ids, bounds[1:-1])
    ] == expected


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 70_000]), max_size=300),
    st.integers(0, 310),
    st.integers(0, 310),
)
def test_serialised_grammar_round_trips_any_range(token_ids, start, stop):
    grammar = Grammar.from_bytes(
        Grammar.compress(
            np.array(token_ids, np.uint32), min_count=2, min_gain=0
        ).to_bytes()
    )
    assert grammar.decode().tolist() == token_ids
    assert grammar.decode(start, stop).tolist() == token_ids[start:stop]


def test_compression_replaces_most_frequent_pair_first_and_nests_rules():
    grammar = Grammar.compress(np.array([1, 2, 3, 4, 1, 2, 3, 5, 2, 3]), min_count=2)
    assert (grammar.rules.tolist(), grammar.lengths.tolist()) == (
        [[2, 3], [1, 6]],
        [2, 3],
    )
    assert grammar.sequence.tolist() == [7, 4, 7, 5, 6]
    assert len(Grammar.compress(np.tile(np.arange(50), 2000)).to_bytes()) < 1000
    with pytest.raises(ValueError, match="whole packed grammar"):
        Grammar.from_bytes(grammar.to_bytes()[:-1])


def test_token_files_store_edge_case_rows_in_doc_id_order(
    spark, many_ranges, tokenizer_file, tmp_path
):
    rows = [
        (-3, None),
        (-2, ""),
        (-1, generate_text(100_000, 1)),
        (0, "twice"),
        (0, "twice"),
    ]
    rows += [
        *((doc_id, generate_text(doc_id, doc_id)) for doc_id in range(1, 150)),
        (None, "no id"),
    ]
    docs_df = make_dataframe(spark, rows[::-1]).withColumns(
        {"part": lit("own"), "tie": lit("own")}
    )
    write_tokens(
        docs_df, str(tmp_path), str(tokenizer_file), end_id=9, shard_bytes=3000
    )

    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 9]
        for _, text in rows
    ]
    token_stream = np.concatenate(expected).astype("<u4")
    actual = read_tokens(spark, str(tmp_path)).orderBy("start").collect()
    assert [(row.doc_id, row.n_tokens) for row in actual] == [
        (row[0], len(token_ids)) for row, token_ids in zip(rows, expected)
    ]
    assert all(
        row.ids == token_stream[row.start : row.start + row.n_tokens].tobytes()
        for row in actual
    )
    for start, stop in [
        (len(token_stream) - 9000, len(token_stream) - 17),
        (len(token_stream), len(token_stream) + 5),
    ]:
        chunks = sorted(read_token_range(spark, str(tmp_path), start, stop).collect())
        assert b"".join(row.ids for row in chunks) == token_stream[start:stop].tobytes()


def test_duplicate_rows_are_written_by_multiple_tasks(
    spark, many_ranges, tokenizer_file, tmp_path
):
    write_tokens(
        make_dataframe(spark, [(None, "the")] * 600, partitions=8),
        str(tmp_path),
        str(tokenizer_file),
        end_id=0,
    )
    assert spark.read.parquet(str(tmp_path / "parts")).count() > 3
    assert sorted(
        row.start for row in read_tokens(spark, str(tmp_path)).collect()
    ) == list(range(0, 1200, 2))


def test_handles_empty_corpus(spark, tokenizer_file, tmp_path):
    write_tokens(
        make_dataframe(spark, []), str(tmp_path), str(tokenizer_file), end_id=0
    )
    assert read_tokens(spark, str(tmp_path)).collect() == []
