"""Tests for source mixing: water-filling targets and seeded resampling."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit, xxhash64

from liftwright.llm.joins import NUM_SALT_BUCKETS
from liftwright.llm.mixing import MixConfig, apply_mix, plan_mix, compute_source_targets
from tests.llm.corpus import collect_row_counts, generate_text, make_dataframe

SOURCE_DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
MIX = MixConfig(weights=(5, 2, 1), budget=1.5, max_epochs=2)


def collect_source_targets(spark, source_sizes: dict, config: MixConfig) -> dict:
    targets_df = compute_source_targets(
        make_dataframe(spark, source_sizes.items(), "source string, source_size long"),
        config,
    )
    return {row.source: row.target for row in targets_df.collect()}


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    # Of the 1,500-word budget, "Z" is capped first, "a" only after redistribution, and the remainder is split 1:5.
    targets = collect_source_targets(
        spark, {"a": 130, "Z": 20, None: 550, "é": 300}, MIX
    )
    assert targets == pytest.approx({"Z": 40, "a": 260, "é": 200, None: 1000})


def test_named_weights_with_budget_exceeding_all_caps(spark):
    config = MixConfig(weights={"a": 1, None: 3}, budget=10, max_epochs=1.5)
    assert collect_source_targets(
        spark, {"a": 10, "unlisted": 10, None: 20}, config
    ) == {"a": 15, "unlisted": 0, None: 30}


def test_source_totals_are_within_half_a_document_of_targets(spark, many_ranges):
    sources = ["hot", "hot", "hot", "b", "c", None]
    rows = [
        (doc_id, generate_text(10 + doc_id % 31, doc_id), sources[doc_id % 6])
        for doc_id in range(900)
    ]
    plan_rows = plan_mix(
        make_dataframe(spark, rows, SOURCE_DOCUMENTS_SCHEMA), MIX
    ).collect()
    for source in set(sources):
        source_rows = [row for row in plan_rows if row.source == source]
        assert source_rows[0].source_size == sum(
            len(row.text.split()) for row in source_rows
        )
        assert abs(sum(row.taken for row in source_rows) - source_rows[0].target) <= 20
        assert max(row.repeats for row in source_rows) <= min(
            min(row.repeats for row in source_rows) + 1, 2
        )

    mixed_df = apply_mix(
        make_dataframe(spark, rows[::-1], SOURCE_DOCUMENTS_SCHEMA, partitions=5), MIX
    )
    assert collect_row_counts(mixed_df) == +Counter(
        {(row.doc_id, row.text, row.source): row.repeats for row in plan_rows}
    )


def test_cutoffs_match_per_source_running_totals_in_seeded_order(spark):
    rows = [
        (doc_id, generate_text(doc_id % 9, doc_id), "aabc"[doc_id % 4])
        for doc_id in range(6000)
    ]
    plan_df = plan_mix(
        make_dataframe(spark, rows, SOURCE_DOCUMENTS_SCHEMA), MIX
    ).withColumn("draw", xxhash64(lit(0), "doc_id", "text"))
    running_totals = Counter()
    for row in sorted(
        plan_df.collect(), key=lambda row: (row.draw % NUM_SALT_BUCKETS, row.draw)
    ):
        epochs, remainder = divmod(row.target, row.source_size)
        assert row.repeats == epochs + (
            running_totals[row.source] + row.size / 2 < remainder
        )
        running_totals[row.source] += row.size


def test_cutoff_splits_duplicate_rows_spanning_partitions(spark, many_ranges):
    passthrough_columns = dict.fromkeys(
        ("origin", "place", "copy", "run", "offset", "count", "_salt"), lit("own")
    )
    docs_df = make_dataframe(
        spark,
        [(None, "two words", "a"), (7, "one", None)] * 500,
        SOURCE_DOCUMENTS_SCHEMA,
        partitions=5,
    ).withColumns(passthrough_columns)
    plan_df = plan_mix(docs_df, MixConfig(weights={"a": 5, None: 1}))
    assert collect_row_counts(plan_df, "source", "repeats") == {
        ("a", 2): 125,
        ("a", 1): 375,
        (None, 1): 250,
        (None, 0): 250,
    }
    assert collect_row_counts(plan_df, *passthrough_columns) == {
        ("own",) * len(passthrough_columns): 1000
    }


def test_mixing_does_not_shuffle_documents(spark, capsys):
    rows = [
        (doc_id, generate_text(9, doc_id), "ab"[doc_id % 2]) for doc_id in range(50)
    ]
    apply_mix(make_dataframe(spark, rows, SOURCE_DOCUMENTS_SCHEMA), MIX).explain()
    assert "partitioning(" not in capsys.readouterr().out


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "empty"),
        (None, " \n", "empty"),
        *[(2, "a\xa0b c", "same")] * 4,
        (None, "w " * 500_000, None),
    ]
    docs_df = make_dataframe(spark, rows, SOURCE_DOCUMENTS_SCHEMA).withColumns(
        {name: lit("own") for name in ("Size", "cell", "work", "plan")}
    )
    assert collect_row_counts(
        plan_mix(docs_df, MIX), "size", "source_size", "target", "taken", "cell"
    ) == {
        (0, 0, 0.0, 0, "own"): 2,
        (2, 8, 16.0, 4, "own"): 4,
        (500_000, 500_000, 749_996.0, 500_000, "own"): 1,
    }
    mixed_df = apply_mix(docs_df, MIX)
    assert mixed_df.columns == docs_df.columns
    assert collect_row_counts(mixed_df, "source", "Size") == {
        ("same", "own"): 8,
        (None, "own"): 1,
    }


def test_handles_empty_corpus_and_rejects_negative_weights(spark):
    assert (
        plan_mix(make_dataframe(spark, [], SOURCE_DOCUMENTS_SCHEMA), MIX).collect()
        == []
    )
    with pytest.raises(ValueError, match="negative"):
        MixConfig(weights=(1, -1))
