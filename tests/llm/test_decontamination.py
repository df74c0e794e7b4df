"""Tests for detecting benchmark contamination and removing the affected spans or documents."""

import re

import pytest

from tests.builders import create_df
from tests.compare import assert_same_rows, records, to_sorted_tuples
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    assert_clashing_columns_kept,
    make_document,
    create_documents_df,
    prose,
    with_clashing_columns,
)
from ticklake.llm.corpus import SCHEMAS
from ticklake.llm.decontamination import Decontaminator

PASSAGE = prose(1, 14)
BENCHMARK_ITEMS = [
    (1, PASSAGE),
    (10, PASSAGE),
    (2, "Short item"),
    (2, "École"),
    (3, LONG_TEXT[-200:]),
    (4, prose(108)),
    (5, prose(110)),
    (None, prose(111)),
    (6, None),
    (7, " ... "),
]
ROWS = EDGE_CASE_DOCUMENTS + [
    make_document(
        0, f"{prose(2)} {PASSAGE.upper().replace(' ', '_-')} {prose(3)} {PASSAGE}"
    ),
    make_document(1, " ".join(PASSAGE.split()[:9])),
    make_document(2, " ".join(PASSAGE.split()[4:])),
    make_document(3, "A short, ITEM"),
    make_document(4, "école short"),
]


def words(text: str | None) -> tuple[bytes, ...]:
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force(row: dict) -> dict:
    doc_words = words(row["text"])
    hit_positions = set()
    item_ids = set()
    for item_id, text in BENCHMARK_ITEMS:
        item_words = words(text)
        n = min(len(item_words), 10)
        ngrams = {
            item_words[start : start + n]
            for start in range(len(item_words) - n + 1)
            if item_words
        }
        for start in range(len(doc_words)):
            if doc_words[start : start + n] in ngrams:
                hit_positions.update(range(start, start + n))
                item_ids.add(item_id)
    result = {
        "n_words": len(doc_words),
        "hit_words": sorted(hit_positions),
        "item_ids": sorted(item_ids - {None}),
    }
    return {"doc_id": row["doc_id"], **result}


def make_decontaminator(spark, items=BENCHMARK_ITEMS, **options) -> Decontaminator:
    return Decontaminator(create_df(spark, SCHEMAS["benchmark"], items), **options)


@pytest.mark.parametrize("max_broadcast_windows", [1_000, 0])
def test_hits_match_brute_force(spark, max_broadcast_windows):
    decontaminator = make_decontaminator(
        spark, max_broadcast_windows=max_broadcast_windows
    )
    marked_df = decontaminator.mark(
        with_clashing_columns(create_documents_df(spark, ROWS))
    )
    assert_same_rows(
        marked_df.select("doc_id", "n_words", "hit_words", "item_ids"),
        map(brute_force, ROWS),
    )


def test_only_contaminated_documents_are_dropped(spark):
    clean_df = make_decontaminator(spark).drop_documents(
        with_clashing_columns(create_documents_df(spark, ROWS))
    )
    actual = records(clean_df)
    expected = [row for row in ROWS if not brute_force(row)["hit_words"]]
    assert_clashing_columns_kept(actual)
    assert_same_rows(
        [{name: row[name] for name in ROWS[0]} for row in actual], expected
    )


def test_replaces_spans_with_marker_without_creating_new_hits(spark):
    texts = [
        "(Short item!) Rest",
        "short short item item",
        "End: short item, short item.",
        None,
    ]
    redacted_df = make_decontaminator(spark).cut_spans(
        create_documents_df(spark, texts)
    )
    assert to_sorted_tuples(redacted_df, "doc_id", "text", "n_chars") == [
        (0, "([removed] Rest", 15),
        (1, "short [removed] item", 20),
        (2, "End: [removed] ", 15),
        (3, None, None),
    ]


def test_empty_benchmark_drops_no_documents(spark):
    assert (
        make_decontaminator(spark, [])
        .drop_documents(create_documents_df(spark, [PASSAGE, None]))
        .count()
        == 2
    )
