"""Tests for language identification on monolingual and mixed-language texts."""

import numpy as np
import pytest

from tests.compare import records
from tests.llm.texts import (
    EDGE_CASE_DOCUMENTS,
    SYLLABLES,
    assert_clashing_columns_kept,
    make_document,
    create_documents_df,
    prose,
    with_clashing_columns,
)
from ticklake.llm.language_id import LanguageMixture, count_ngrams, fit_mixture_weights

# Synthetic languages with some syllables in common.
LANGUAGES = {
    "aa": SYLLABLES,
    "bb": "sch ung ein ber ü keit an er in".split(),
    "cc": "eau oi é ment que aux an ne ti".split(),
    "dd": "ка ло ми не ру".split(),
}


@pytest.fixture(scope="module")
def model(spark) -> LanguageMixture:
    rows = [
        make_document(seed, prose(seed, 400, syllables), lang=lang)
        for lang, syllables in LANGUAGES.items()
        for seed in range(10)
    ]
    invalid_rows = [
        make_document(1, None, lang="no text"),
        make_document(2, "42", lang="no letter"),
    ]
    return LanguageMixture.learn(
        create_documents_df(
            spark, [*rows, *invalid_rows, make_document(3, "x", lang=None)]
        )
    )


def test_identifies_languages_and_shares_in_mixed_texts(spark, model):
    word_counts = [
        {"bb": 200},
        {"aa": 140, "cc": 60},
        {"dd": 150, "bb": 80, "aa": 30},
        {"cc": 3},
    ]
    doc_segments = [
        {lang: prose(99, n, LANGUAGES[lang]) for lang, n in counts.items()}
        for counts in word_counts
    ]
    texts = [" ".join(segments.values()) for segments in doc_segments]
    for row in records(model.identify(create_documents_df(spark, texts))):
        expected_shares = {
            lang: len(segment) / row["n_chars"]
            for lang, segment in doc_segments[row["doc_id"]].items()
        }
        actual_shares = {entry["lang"]: entry["share"] for entry in row["languages"]}
        assert actual_shares == pytest.approx(expected_shares, abs=0.03)
        assert row["lang_pred"] == max(expected_shares, key=expected_shares.get)
        assert row["score"] == pytest.approx(max(expected_shares.values()), abs=0.03)


def test_edge_case_texts_are_undetermined_only_without_letters(spark, model):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        make_document(0, "12 + ½ = 😀"),
        make_document(1, "漢字"),
    ]
    predictions = records(
        model.identify(with_clashing_columns(create_documents_df(spark, rows)))
    )
    assert len(predictions) == len(rows) and model.languages == tuple(LANGUAGES)
    assert_clashing_columns_kept(predictions)
    for row in predictions:
        if any(map(str.isalpha, row["text"] or "")):
            assert row["lang_pred"] in LANGUAGES and 0 < row["score"] <= 1
        else:
            assert (row["lang_pred"], row["score"], row["languages"]) == ("und", 0, [])


def test_breaks_ties_by_name_and_returns_undetermined_without_labels(spark):
    same_text_df = create_documents_df(
        spark, [make_document(0, prose(0), lang=lang) for lang in ("zz", "yy")]
    )
    row, _ = records(LanguageMixture.learn(same_text_df).identify(same_text_df))
    assert (row["lang_pred"], row["score"]) == ("yy", pytest.approx(0.5))
    assert (
        LanguageMixture.learn(same_text_df.limit(0))
        .identify(same_text_df)
        .first()
        .lang_pred
        == "und"
    )
    with pytest.raises(ValueError, match="more than 1 languages"):
        LanguageMixture.learn(same_text_df, max_languages=1)


def test_ngram_counts_are_independent_of_chunk_size(monkeypatch):
    expected = np.bincount(*count_ngrams(prose(1)))
    monkeypatch.setattr("ticklake.llm.language_id._CHARS_AT_ONCE", 7)
    assert np.array_equal(np.bincount(*count_ngrams(prose(1))), expected)


def test_expectation_maximisation_recovers_mixture_weights():
    likelihoods = np.random.default_rng(0).dirichlet(np.full(50, 0.2), 3).T
    weights, _ = fit_mixture_weights(likelihoods, 1_000 * likelihoods @ [0.7, 0.3, 0.0])
    assert weights == pytest.approx([0.7, 0.3, 0.0], abs=0.01)
