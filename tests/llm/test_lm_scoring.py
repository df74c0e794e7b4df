"""Tests for the log-bilinear language model and document scoring."""

import math
from collections import Counter
from random import Random

import numpy as np
import pytest

from tests.compare import records, to_sorted_tuples
from tests.llm.texts import (
    EDGE_CASE_DOCUMENTS,
    assert_clashing_columns_kept,
    create_documents_df,
    prose,
    with_clashing_columns,
)
from ticklake.llm.lm_scoring import LanguageModel, TrainingConfig
from ticklake.llm.log_bilinear import ModelConfig, LogBilinear

SMALL_TRAINING_CONFIG = TrainingConfig(
    ModelConfig(batch_size=128), own_words=40, ending_classes=8, broadcast_words=50
)


def counting(seed: int, n_words: int = 200) -> str:
    """Generate synthetic text whose word ids increase by one or two at each step, modulo 20."""
    steps = np.cumsum([seed, *Random(seed).choices((1, 2), k=n_words - 1)])
    return " ".join(f"W{step % 20}" for step in steps)


def tokenize(text: str | None) -> list[bytes | None]:
    return [*(text or "").encode().lower().split(), None]


TRAINING_TEXTS = [
    *map(counting, range(300)),
    prose(108),
    prose(1_000),
    "x" * 100_000,
    None,
    " ",
]


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    return LanguageModel.learn(
        create_documents_df(spark, TRAINING_TEXTS).repartition(3), SMALL_TRAINING_CONFIG
    )


def test_base_scores_match_exact_unigram_counts(spark, model):
    counts = Counter(token for text in TRAINING_TEXTS for token in tokenize(text))
    assert (model.n_tokens, model.n_distinct) == (counts.total(), len(counts))

    scored = records(
        model.score(
            with_clashing_columns(create_documents_df(spark, EDGE_CASE_DOCUMENTS))
        )
    )
    assert len(scored) == len(EDGE_CASE_DOCUMENTS)
    assert_clashing_columns_kept(scored)
    for row in scored:
        token_counts = [counts[token] for token in tokenize(row["text"])]
        expected_score = sum(
            math.log10((n + 1) / (counts.total() + len(counts) + 1))
            for n in token_counts
        )
        assert (row["n_tokens"], row["n_known"]) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert (
            row["base_score"] == pytest.approx(expected_score)
            and -math.inf < row["score"] < 0
        )


def test_unseen_text_score_is_near_true_log_probability_and_order_sensitive(
    spark, model
):
    text = counting(9_999, 1_000)
    reversed_text = " ".join(reversed(text.split()))
    scored = to_sorted_tuples(
        model.score(create_documents_df(spark, [text, reversed_text])),
        "doc_id",
        "base_score",
        "score",
    )
    (_, base_score, forward_score), (_, _, reversed_score) = scored
    assert 1_000 * math.log10(1 / 3) < forward_score < 1_000 * math.log10(1 / 2)
    assert reversed_score < base_score < forward_score


def test_unit_probabilities_sum_to_one():
    rng, n_units = np.random.default_rng(0), 23
    network = LogBilinear(ModelConfig(), rng.integers(1, 99, n_units), None)
    network.train(rng.integers(0, 5, (3, 999)), rng.integers(0, 5, 999), rng)
    for context in rng.integers(0, n_units, (5, 3, 1)):
        log_probs = network.log_probabilities(
            context.repeat(n_units, axis=1), np.arange(n_units)
        )
        assert np.exp(log_probs).sum() == pytest.approx(1, abs=1e-5)


def test_unit_masses_sum_to_smoothed_token_count(model):
    assert (
        model.network.masses.sum()
        == model.n_tokens + model.n_distinct + SMALL_TRAINING_CONFIG.ending_classes
    )


def test_model_trained_on_empty_corpus_can_score(spark):
    untrained = LanguageModel.learn(
        create_documents_df(spark, []), SMALL_TRAINING_CONFIG
    )
    (row,) = records(untrained.score(create_documents_df(spark, ["two words"])))
    assert (row["n_tokens"], row["n_known"], row["base_score"]) == (3, 0, 0)
    assert row["score"] == pytest.approx(3 * math.log10(1 / 9), abs=0.5)
