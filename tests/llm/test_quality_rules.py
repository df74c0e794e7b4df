"""Tests for text quality metrics, line-level rules and document-level filtering."""

from collections import Counter

from tests.compare import records, to_sorted_tuples
from tests.llm.texts import (
    EDGE_CASE_DOCUMENTS,
    assert_clashing_columns_kept,
    make_document,
    create_documents_df,
    prose,
    with_clashing_columns,
)
from ticklake.llm.quality_rules import QualityRules

# The low-quality lines are synthetic test data.
LINE_FAILURE_REASONS = {
    "Home | About us | Contact.": "navigation",
    "News > World > Europe": "navigation",
    " Read more...": "navigation",
    "© 2024 Example. All Rights Reserved.": "boilerplate",
    "Buy### now$$$ and%%% win.": "symbols",
    "THIS IS VERY LOUD.": "shouting",
    "So!! very!! exciting!! is this.": "shouting",
    "a heading without an end, version 1.2": "punctuation",
    'She said: "It costs $5 & no more."': None,
    "A sentence. And a loose end": None,
    "这是一句话。": None,
    f"{prose(1)} It discusses the terms of use | at length.": None,
    " \t": None,
}


def reference_metrics(text: str | None) -> dict:
    text = text or ""
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map(text.count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50 or 2 * len(repeated_positions) > len(words),
    }


def test_metrics_match_reference_implementation(spark):
    repetitive_texts = [
        "a a a",
        "a a a a",
        "a b c x a b c y A b c",
        "x\n \nx\n \nx ",
        "spam " * 50_000,
    ]
    repetitive_texts += [
        prose(1, n_words) + f" {prose(2, 15)}" * 2 for n_words in (29, 30)
    ]
    rows = [
        *repetitive_texts,
        prose(1, 49),
        prose(1, 50),
        *LINE_FAILURE_REASONS,
        *EDGE_CASE_DOCUMENTS,
    ]
    verdicts = records(
        QualityRules().judge(with_clashing_columns(create_documents_df(spark, rows)))
    )
    assert len(verdicts) == len(rows)
    assert_clashing_columns_kept(verdicts)
    for row in verdicts:
        assert reference_metrics(row["text"]).items() <= row.items()
        assert not (row["kept"] and row["base_failed"])


def test_reports_expected_failure_reason_for_each_line(spark):
    verdicts = records(
        QualityRules().judge(create_documents_df(spark, LINE_FAILURE_REASONS))
    )
    assert {
        row["text"]: next(iter(row["line_faults"]), None) for row in verdicts
    } == LINE_FAILURE_REASONS


def test_removes_failed_lines_and_drops_documents_with_too_much_removed(spark):
    menu = " | ".join(prose(3, 60).split())
    texts = [
        f"Home | News\n{prose(1)}\n\n{prose(2)}\nBack to top",
        f"{prose(1)}\n{menu}",
        None,
    ]
    docs = with_clashing_columns(
        create_documents_df(spark, [*texts, *[make_document(7, prose(4))] * 2])
    )
    cleaned_df = QualityRules().apply(docs.withColumnRenamed("lang", "kept"))
    expected = [(0, f"{prose(1)}\n\n{prose(2)}"), *[(7, prose(4))] * 2]
    assert len(cleaned_df.columns) == len(docs.columns)
    assert to_sorted_tuples(cleaned_df, "doc_id", "text", "n_chars", "kept") == [
        (doc_id, text, len(text), "en") for doc_id, text in expected
    ]
