"""Tests for removing boilerplate lines that appear across many sites."""

from tests.compare import assert_same_rows, records, to_sorted_tuples
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    assert_clashing_columns_kept,
    make_document,
    create_documents_df,
    with_clashing_columns,
)
from ticklake.llm.line_dedup import LineDeduplicator


def test_threshold_counts_distinct_sites_not_occurrences(spark):
    cases = {
        0: ("a", "Notice\nOwn line\n\nNotice", "Own line\n"),
        1: ("a", "Own line\nPair", "Own line\nPair"),
        2: ("a", "Own line", "Own line"),
        3: ("b", " Notice\r\n\nPair", "\nPair"),
        4: ("", "Notice", ""),
        5: (None, "Pair\nNotice\n\nnotice", "Pair\n\nnotice"),
        None: ("a", LONG_TEXT.replace("\n", "\nNotice\n"), LONG_TEXT),
    }
    input_rows, expected = (
        [
            make_document(doc_id, case[text_index], case[0])
            for doc_id, case in cases.items()
        ]
        * 2
        + EDGE_CASE_DOCUMENTS
        for text_index in (1, 2)
    )
    actual = records(
        LineDeduplicator(min_sites=3).apply(
            with_clashing_columns(create_documents_df(spark, input_rows))
        )
    )
    assert_same_rows(
        [{name: row[name] for name in input_rows[0]} for row in actual], expected
    )
    assert {
        (row["n_lines"], row["n_lines_removed"]) for row in actual if row["doc_id"] == 0
    } == {(4, 2)}
    assert_clashing_columns_kept(actual)


def test_threshold_is_exact_despite_sketch_error(spark):
    site_counts = [20, *range(290, 311), 900]
    rows = [
        make_document(
            site,
            "\n".join(f"on {n} sites" for n in site_counts if site < n),
            f"site {site}",
        )
        for site in range(max(site_counts))
    ]
    deduplicated_df = LineDeduplicator(min_sites=300, sketch_bits=7).apply(
        create_documents_df(spark, rows).repartition(5)
    )
    ((text,),) = to_sorted_tuples(deduplicated_df.filter("doc_id = 0"), "text")
    assert text.splitlines() == [f"on {n} sites" for n in site_counts if n < 300]
