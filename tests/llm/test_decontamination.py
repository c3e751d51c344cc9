"""Tests for spaced-seed decontamination, checked against a brute-force comparison of all windows."""

import random

import pytest
from pyspark.sql.functions import explode, lit

from liftwright.llm.decontamination import (
    SpacedSeeds,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpus import (
    collect_row_counts,
    replace_words,
    generate_text,
    make_dataframe,
)

ITEMS_SCHEMA = "item_id long, text string"


def brute_force_overlaps(text: str, items: list[tuple]) -> list[tuple]:
    doc_words, overlaps = text.split(), []
    for item_id, item_text in items:
        item_words = item_text.split()
        covered = {
            doc_start + offset
            for doc_start in range(len(doc_words) - 12)
            for item_start in range(len(item_words) - 12)
            if sum(
                a != b
                for a, b in zip(
                    doc_words[doc_start : doc_start + 13], item_words[item_start:]
                )
            )
            <= 2
            for offset in range(13)
        }
        overlaps += (
            [(item_id, min(covered), max(covered) + 1, len(covered))] if covered else []
        )
    return overlaps


def test_finds_all_overlaps_with_substitutions(spark, many_ranges):
    rng = random.Random(0)
    items = [
        (item_id, generate_text(13 + 4 * item_id, -item_id - 500))
        for item_id in range(4)
    ]
    rows = []
    for doc_id in range(200):
        item_text = rng.choice(items)[1]
        leaked_text = replace_words(
            item_text, rng.sample(range(len(item_text.split())), rng.randrange(8))
        )
        rows.append(
            (
                doc_id,
                f"{generate_text(doc_id % 4, doc_id)} {leaked_text} {generate_text(doc_id % 3, doc_id)}".strip(),
            )
        )
    actual = find_contamination(
        make_dataframe(spark, rows), make_dataframe(spark, items, ITEMS_SCHEMA)
    ).collect()
    assert 50 < sum(row.contaminated for row in actual) < 180
    for row in actual:
        assert list(map(tuple, row.overlaps)) == brute_force_overlaps(row.text, items)


def test_handles_edge_case_rows(spark):
    item_text = generate_text(20, 1)
    short_text = "one two three four five six seven"
    null_id_text = generate_text(15, 2)
    items = [
        (7, item_text),
        (7, item_text),
        (8, item_text),
        (2, short_text),
        (3, "too short"),
        (4, None),
        (5, ""),
        (None, null_id_text),
    ]
    leaked_texts = {
        1: item_text.upper().replace(" ", ",\n"),
        2: f"{generate_text(300_000, 3)} {item_text}",
        3: short_text,
        4: null_id_text,
        None: item_text,
    }
    item_halves = " ".join(item_text.split()[:10]), " ".join(item_text.split()[10:])
    clean_rows = [
        (5, None),
        (6, ""),
        (7, "too short"),
        (8, replace_words(short_text, [6])),
        *enumerate(item_halves, 9),
        (1, "fine"),
    ]
    docs_df = make_dataframe(
        spark, [*leaked_texts.items(), (3, short_text), *clean_rows]
    ).withColumn("contaminated", lit("own"))

    contaminated_df = find_contamination(
        docs_df, make_dataframe(spark, items, ITEMS_SCHEMA)
    ).filter("contaminated")
    match_counts = collect_row_counts(
        contaminated_df.select("doc_id", explode("overlaps.item_id"))
    )
    assert match_counts == {(1, 7): 1, (2, 7): 1, (3, 2): 2, (4, None): 1, (None, 7): 1}
    assert collect_row_counts(
        drop_contaminated(docs_df, make_dataframe(spark, items, ITEMS_SCHEMA))
    ) == {(*row, "own"): 1 for row in clean_rows}


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        find_contamination(
            make_dataframe(spark, []),
            make_dataframe(spark, [(1, generate_text(20, 1))], ITEMS_SCHEMA),
        ).collect()
        == []
    )
    assert (
        not find_contamination(
            make_dataframe(spark, [(1, generate_text(20, 1))]),
            make_dataframe(spark, [], ITEMS_SCHEMA),
        )
        .first()
        .contaminated
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss an overlap"):
        SpacedSeeds(masks=("111111",))
