"""Tests for per-source mixing targets and the resampling that meets them."""

from collections import Counter
from itertools import cycle

import pytest

from tests.compare import rank, records, to_sorted_tuples
from tests.llm.texts import (
    EDGE_CASE_DOCUMENTS,
    assert_clashing_columns_kept,
    make_document,
    create_documents_df,
    with_clashing_columns,
)
from ticklake.llm.mixing import SourceMixer

# The last two source names sort in opposite orders by code point and by UTF-16 code unit.
N_DOCUMENTS = {"A": 30, "B": 3_000, "a": 2_000, "b": 400, "Ｚ": 1_500, "𝕆": 1_500}


def make_corpus(n_documents: dict[str, int]) -> list[dict]:
    sources = Counter(n_documents).elements()
    return [
        make_document(1_000 + i, "word " * (20 + i % 30), source)
        for i, source in enumerate(sources)
    ]


def redistribute_targets(sizes: dict) -> dict:
    """Cap targets at their limits and redistribute the excess until none exceeds its limit."""
    weights, capped = dict(zip(sorted(sizes, key=rank), cycle((5, 2, 1)))), {}
    while True:
        scale = (1.5 * sum(sizes.values()) - sum(capped.values())) / sum(
            weights.values()
        )
        over_limit = [
            source for source in weights if weights[source] * scale > 2 * sizes[source]
        ]
        if not over_limit:
            return capped | {
                source: weight * scale for source, weight in weights.items()
            }
        capped |= {source: 2 * sizes[source] for source in over_limit}
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }


def test_caps_targets_and_redistributes_excess(spark):
    rows = (
        make_corpus(N_DOCUMENTS)
        + EDGE_CASE_DOCUMENTS
        + [make_document(1, "", "wordless")]
    )
    plan_rows = records(
        SourceMixer().plan(with_clashing_columns(create_documents_df(spark, rows)))
    )
    sizes, sampled_sizes = Counter(), Counter()
    for row in plan_rows:
        assert (
            row["size"] == len((row["text"] or "").encode().split())
            and row["copies"] <= 2
        )
        sizes[row["source"]] += row["size"]
        sampled_sizes[row["source"]] += row["size"] * row["copies"]

    assert len(plan_rows) == len(rows)
    assert_clashing_columns_kept(plan_rows)
    assert {row["source"]: row["source_size"] for row in plan_rows} == sizes
    assert {row["source"]: row["target"] for row in plan_rows} == pytest.approx(
        redistribute_targets(sizes)
    )
    for source in N_DOCUMENTS:
        assert sampled_sizes[source] == pytest.approx(
            redistribute_targets(sizes)[source], abs=0.01 * sizes[source]
        )


def test_mix_matches_plan_regardless_of_partitioning(spark):
    docs = with_clashing_columns(
        create_documents_df(spark, make_corpus({"a": 50, "b": 200, "c": 300}))
    )
    plan_rows = to_sorted_tuples(SourceMixer().plan(docs), "doc_id", "copies")
    mixed_df = SourceMixer().apply(docs.repartition(7))
    assert mixed_df.columns == docs.columns
    assert Counter(
        doc_id for (doc_id,) in to_sorted_tuples(mixed_df, "doc_id")
    ) == Counter(dict(plan_rows))
    assert (
        to_sorted_tuples(SourceMixer(seed=100).plan(docs), "doc_id", "copies")
        != plan_rows
    )


def test_single_seed_uses_fractional_part_as_sampling_probability(spark):
    plan_df = SourceMixer(volume=1.3, n_seeds=1).plan(
        create_documents_df(spark, make_corpus({"a": 5_000}))
    )
    assert dict(to_sorted_tuples(plan_df.groupBy("copies").count())) == pytest.approx(
        {1: 3_500, 2: 1_500}, abs=100
    )


def test_explicit_weights_exclude_unlisted_sources_and_respect_max_repeats(spark):
    rows = [
        make_document(i, "two words", source)
        for i, source in enumerate(("a", "b", None))
    ]
    mixer = SourceMixer({"a": 1, None: 9}, volume=100, max_repeats=3)
    assert to_sorted_tuples(
        mixer.plan(create_documents_df(spark, rows)), "source", "target", "copies"
    ) == [
        ("a", 6.0, 3),
        ("b", 0.0, 0),
        (None, 6.0, 3),
    ]
