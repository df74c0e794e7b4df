"""Language identification for texts that may mix languages (Lui, Lau and Baldwin, TACL 2014).

Each language is modelled as a distribution over hashed character n-grams, estimated from all
labelled documents, and each text as a mixture of languages. Expectation-maximisation fits the
mixture weights. A language is added only if it improves the log-likelihood by more than a penalty.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.llm.columns import sanitize_text, with_struct_fields
from ticklake.llm.corpus import in_fold, read_table

UNDETERMINED = "und"

# All n-gram lengths up to this are extracted, so each character is counted this many times.
_MAX_NGRAM_LENGTH = 4
_BUCKET_BITS = 17
_CHARS_AT_ONCE = 1 << 20

# Probability mass spread uniformly over the buckets, so an unseen n-gram favours no language.
_SMOOTHING = 0.01
_SHARE_TOLERANCE = 1e-3

_PREDICTION_SCHEMA = (
    "lang_pred string, score double, languages array<struct<lang string, share double>>"
)
_ARROW_SHARES_TYPE = pa.list_(pa.struct({"lang": pa.string(), "share": pa.float64()}))
_ARROW_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "languages": _ARROW_SHARES_TYPE}
)


@dataclass(frozen=True)
class LanguageMixture:
    """A language mixture model that penalises each language in a text beyond the first.

    The penalty, in nats, is `fixed_penalty` plus `penalty_per_gram` for each n-gram in the text.
    """

    languages: tuple[str, ...]
    likelihoods: np.ndarray
    log_priors: np.ndarray
    fixed_penalty: float = 25.0
    penalty_per_gram: float = 0.01

    @classmethod
    def learn(cls, documents: DataFrame, max_languages: int = 256) -> Self:
        """Train on the n-gram counts of documents with a non-null `lang` and at least one letter.

        The model takes half a megabyte per language, regardless of corpus size. More than
        `max_languages` distinct labels is treated as invalid input and raises a ValueError.
        """
        labelled_df = documents.filter(F.isnotnull("lang")).select(
            "lang", sanitize_text().alias("text")
        )
        if labelled_df.select("lang").distinct().count() > max_languages:
            raise ValueError(f"the documents have more than {max_languages} languages")
        totals = (
            labelled_df.mapInArrow(
                _count_by_language, "lang string, bucket bigint, n bigint"
            )
            .groupBy("lang", "bucket")
            .agg(F.sum("n").alias("n"))
            .toArrow()
        )
        languages = totals["lang"].unique().sort()
        counts = np.zeros((1 << _BUCKET_BITS, len(languages)))
        lang_indices = pc.index_in(totals["lang"], languages).to_numpy()
        counts[totals["bucket"].to_numpy(), lang_indices] = totals["n"].to_numpy()
        lang_totals = counts.sum(axis=0)
        likelihoods = (1 - _SMOOTHING) * counts / lang_totals + _SMOOTHING / len(counts)
        return cls(
            tuple(languages.to_pylist()),
            likelihoods.astype(np.float32),
            np.log(lang_totals),
        )

    def identify(self, documents: DataFrame) -> DataFrame:
        """Add `languages` in descending order of share, the top one as `lang_pred`, and `score`.

        The score is the top language's share times its posterior probability against the
        unselected languages. Exact ties are broken by language name. Text without letters gets
        `und`, a score of 0 and no languages, as does every text if the model has no languages.
        Long text is processed in chunks, not truncated. All rows and other columns are preserved.
        """

        @F.arrow_udf(_PREDICTION_SCHEMA)
        def predict(texts: pa.Array) -> pa.Array:
            return pa.array(
                [self._predict(text.as_py()) for text in texts], _ARROW_PREDICTION_TYPE
            )

        return with_struct_fields(documents, predict(sanitize_text()))

    def _predict(self, text: str) -> tuple[str, float, list[tuple[str, float]]]:
        buckets, counts = count_ngrams(text)
        if not len(buckets) or not self.languages:
            return UNDETERMINED, 0.0, []
        likelihoods = self.likelihoods.take(buckets, axis=0)
        counts = counts.astype(np.float32)
        log_scores = (
            counts @ np.log(likelihoods)
        ) / _MAX_NGRAM_LENGTH + self.log_priors
        selected, weights = self._select(
            likelihoods, counts, first=int(log_scores.argmax())
        )
        ranked = sorted(
            zip(selected, weights.tolist()), key=lambda pair: (-pair[1], pair[0])
        )
        top_index, top_weight = ranked[0]
        log_normaliser = np.logaddexp.reduce(
            np.delete(log_scores, selected), initial=log_scores[top_index]
        )
        score = min(1.0, top_weight * np.exp(log_scores[top_index] - log_normaliser))
        return (
            self.languages[top_index],
            score,
            [(self.languages[i], weight) for i, weight in ranked],
        )

    def _select(
        self, likelihoods: np.ndarray, counts: np.ndarray, first: int
    ) -> tuple[list[int], np.ndarray]:
        """Greedily select languages in descending order of their weight in the full mixture."""
        penalty = self.fixed_penalty + self.penalty_per_gram * counts.sum()
        full_weights, max_loglik = fit_mixture_weights(likelihoods, counts)
        selected = [first]
        weights, loglik = fit_mixture_weights(likelihoods[:, selected], counts)
        for language in np.argsort(-full_weights, kind="stable").tolist():
            if max_loglik - loglik <= penalty:
                break
            if language != first:
                new_weights, new_loglik = fit_mixture_weights(
                    likelihoods[:, [*selected, language]], counts
                )
                if new_loglik - loglik > penalty:
                    selected = [*selected, language]
                    weights = new_weights
                    loglik = new_loglik
        return selected, weights


def fit_mixture_weights(
    likelihoods: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a weight per column of `likelihoods` using EM; return the weights and log-likelihood."""
    weights = np.full(likelihoods.shape[1], 1 / likelihoods.shape[1], likelihoods.dtype)
    while True:
        expected_counts = weights * ((counts / (likelihoods @ weights)) @ likelihoods)
        prev_weights = weights
        weights = expected_counts / expected_counts.sum()
        if np.abs(weights - prev_weights).sum() < _SHARE_TOLERANCE:
            return weights, float(counts @ np.log(likelihoods @ weights))


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the text's n-gram hash buckets and their counts. Buckets may repeat across chunks.

    The text is lowercased, and non-letters are treated as spaces, which mark word boundaries.
    """
    padded = " " * (_MAX_NGRAM_LENGTH - 1) + text.lower() + " "
    chunks = (
        padded[start : start + _CHARS_AT_ONCE + _MAX_NGRAM_LENGTH - 1]
        for start in range(0, len(padded) - _MAX_NGRAM_LENGTH + 1, _CHARS_AT_ONCE)
    )
    buckets, counts = zip(
        *(np.unique(_hash_ngrams(chunk), return_counts=True) for chunk in chunks)
    )
    return np.concatenate(buckets), np.concatenate(counts)


def _hash_ngrams(chunk: str) -> np.ndarray:
    """Return the hash bucket of each n-gram that contains a letter.

    N-grams that end within the first `_MAX_NGRAM_LENGTH - 1` characters are skipped.
    """
    code_points = np.frombuffer(chunk.encode("utf-32-le"), "<u4")
    letters = code_points * np.strings.isalpha(code_points.view("<U1"))
    hashes = np.zeros(
        (_MAX_NGRAM_LENGTH + 1, len(letters) - _MAX_NGRAM_LENGTH + 1), np.uint32
    )
    has_letter = np.zeros(hashes.shape, bool)
    for n in range(1, _MAX_NGRAM_LENGTH + 1):
        first_chars = letters[_MAX_NGRAM_LENGTH - n : len(letters) - n + 1]
        # Fibonacci hashing: the multiplier is 2 ** 32 divided by the golden ratio.
        hashes[n] = (
            (hashes[n - 1] ^ hashes[n - 1] >> 15) + first_chars + 1
        ) * np.uint32(0x9E3779B1)
        has_letter[n] = has_letter[n - 1] | (first_chars > 0)
    return hashes[has_letter] >> (32 - _BUCKET_BITS)


def _count_by_language(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(lambda: np.zeros(1 << _BUCKET_BITS, np.int64))
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            np.add.at(totals[lang], *count_ngrams(text.as_py()))
    for lang, counts in totals.items():
        (buckets,) = np.nonzero(counts)
        langs = pa.repeat(lang, len(buckets))
        yield pa.record_batch({"lang": langs, "bucket": buckets, "n": counts[buckets]})


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on three quarters of the documents, then predict languages for all of them."""
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(2, 4)
    )
    model = LanguageMixture.learn(documents.filter(~F.col("held_out")))
    predictions_df = model.identify(documents.select("doc_id", "held_out", "text"))
    return predictions_df.drop("text").withColumn("languages", F.to_json("languages"))
