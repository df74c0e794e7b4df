"""Score texts with a log-bilinear language model trained on the whole corpus.

Tokens are ASCII-lowercased words plus one end token per text, and Spark counts them exactly.
The most frequent words get dedicated vocabulary units. Other words are hashed into classes by
suffix and share their class's probability by add-one smoothed count, with one pseudocount reserved
for unseen words. Every text thus has a valid probability, and the vocabulary grows with the corpus.

Training is data parallel: each task trains a replica, and Spark averages the weights. Scoring
broadcasts the counts of frequent words, so only rare words need a join.
"""

import math
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.llm.columns import document_key, join_lookup, sanitize_text
from ticklake.llm.corpus import in_fold, read_table
from ticklake.llm.log_bilinear import ModelConfig, LogBilinear
from ticklake.llm.tasks import rebatch_by_text_size
from ticklake.sources.storage import materialise

_END_TOKEN = ""
_TEXT_BYTES_PER_BATCH = 4 << 20
_TOKENS_PER_BATCH = 1 << 17
_N_WEIGHT_SHARDS = 64

# Limits for broadcast words. The minimum relative frequency bounds the number of words to sort.
_MAX_WORD_BYTES = 64
_MIN_WORD_SHARE = 2**-24


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. The vocabulary has `own_words` words and `ending_classes` suffix classes.

    Each document is used once, in one of `n_portions` rounds, and replicas are averaged after each
    round. `broadcast_words` caps the broadcast size and does not affect results.
    """

    architecture: ModelConfig = ModelConfig()
    own_words: int = 7168
    ending_classes: int = 1024
    n_portions: int = 3
    broadcast_words: int = 1 << 18


@dataclass(frozen=True)
class TokenBatch:
    """Flattened tokens, dictionary-encoded as `codes` into `words`, with per-text `lengths`."""

    words: pa.Array
    codes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        # Trailing whitespace makes the split emit one empty string, which is the end token.
        padded = pc.binary_join_element_wise(
            pc.ascii_lower(texts.cast(pa.string())), _END_TOKEN, " "
        )
        token_lists = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(padded))
        encoded = token_lists.flatten().dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            token_lists.value_lengths().to_numpy(),
        )

    @property
    def starts(self) -> np.ndarray:
        return np.cumsum(self.lengths) - self.lengths

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            values, self.starts, dtype=np.result_type(values, np.int64)
        )


@dataclass(frozen=True)
class UnitVocabulary:
    """Maps words to unit ids: 0 for the end token, then frequent words, then suffix classes."""

    own_words: pa.Array
    n_classes: int

    def __len__(self) -> int:
        return len(self.own_words) + self.n_classes

    def of(self, words: pa.Array) -> np.ndarray:
        # Use a stop past the end of any word: Arrow's default stop overflows with a negative start.
        suffixes = pc.binary_slice(
            words.cast(pa.binary()), -3, 2**31 - 1
        ).dictionary_encode()
        hashes = np.fromiter(map(zlib.crc32, suffixes.dictionary.to_pylist()), np.int64)
        class_ids = (
            len(self.own_words) + (hashes % self.n_classes)[suffixes.indices.to_numpy()]
        )
        return (
            pc.index_in(words, self.own_words)
            .fill_null(pa.array(class_ids, "int32"))
            .to_numpy()
        )

    def examples(
        self, tokens: TokenBatch, context_length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return context and target unit ids per token, left-padding each text with end tokens."""
        unit_ids = self.of(tokens.words)[tokens.codes]
        positions = np.arange(len(unit_ids)) - np.repeat(tokens.starts, tokens.lengths)
        contexts = [
            np.roll(unit_ids, lag) * (positions >= lag)
            for lag in range(1, context_length + 1)
        ]
        return np.array(contexts), unit_ids


@dataclass(frozen=True)
class Network:
    """Model state sent to each task. `masses` holds the smoothed count of each unit."""

    architecture: ModelConfig
    units: UnitVocabulary
    masses: np.ndarray
    weights: np.ndarray | None = None

    def trained_on(self, texts: DataFrame, seed: int) -> Self:
        """Train one replica per partition and return their average, weighted by token count."""

        def train_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            model = LogBilinear(self.architecture, self.masses, self.weights)
            n_tokens = 0
            rng = np.random.default_rng([seed, TaskContext.get().partitionId()])
            for batch in rebatch_by_text_size(batches, _TEXT_BYTES_PER_BATCH):
                tokens = TokenBatch.of(batch["text"])
                model.train(
                    *self.units.examples(tokens, self.architecture.context_length), rng
                )
                n_tokens += len(tokens.codes)
            if n_tokens:
                for shard_id, shard in enumerate(
                    np.array_split(model.weights, _N_WEIGHT_SHARDS)
                ):
                    yield _weight_row(shard_id, n_tokens, shard)

        schema = "part bigint, n_tokens bigint, weights array<float>"
        replica_shards = texts.mapInArrow(train_partition, schema).repartition("part")
        averaged = (
            replica_shards.mapInArrow(_average_weight_shards, schema)
            .toArrow()
            .sort_by("part")
        )
        if not len(averaged):
            return self
        return replace(self, weights=pc.list_flatten(averaged["weights"]).to_numpy())

    def log10_shares(self, tokens: TokenBatch) -> np.ndarray:
        """Return log10(unit probability / smoothed unit count) for each token."""
        model = LogBilinear(self.architecture, self.masses, self.weights)
        contexts, targets = self.units.examples(
            tokens, self.architecture.context_length
        )
        slices = (
            slice(i, i + _TOKENS_PER_BATCH)
            for i in range(0, len(targets), _TOKENS_PER_BATCH)
        )
        log_probs = np.concatenate(
            [model.log_probabilities(contexts[:, s], targets[s]) for s in slices]
        )
        return (log_probs - np.log(self.masses)[targets]) / math.log(10)


@dataclass(frozen=True)
class LanguageModel:
    """A trained network with materialised word counts and an in-memory table of frequent words."""

    counts: DataFrame
    frequent: pa.Table
    n_tokens: int
    n_distinct: int
    network: Network

    @classmethod
    def learn(
        cls, documents: DataFrame, config: TrainingConfig = TrainingConfig()
    ) -> Self:
        """Train on all documents. Empty input gives a roughly uniform distribution over classes."""
        texts = documents.select("doc_id", sanitize_text().alias("text"))
        partial_counts = texts.select("text").mapInArrow(
            _count_words, "word string, n bigint"
        )
        counts = materialise(partial_counts.groupBy("word").agg(F.sum("n").alias("n")))
        n_tokens, n_distinct = counts.agg(
            F.coalesce(F.sum("n"), F.lit(0)), F.count("*")
        ).first()
        frequent_words = (
            counts.filter(F.col("n") >= math.floor(n_tokens * _MIN_WORD_SHARE))
            .filter(F.octet_length("word") <= _MAX_WORD_BYTES)
            .orderBy(F.desc("n"), "word")
            .limit(max(config.broadcast_words, config.own_words))
            .toArrow()
        )
        words = [
            word
            for word in frequent_words["word"][: config.own_words - 1].to_pylist()
            if word
        ]
        vocab = UnitVocabulary(pa.array([_END_TOKEN, *words]), config.ending_classes)
        network = Network(
            config.architecture, vocab, _smoothed_unit_counts(counts, vocab)
        )
        training_round = F.pmod(F.xxhash64("doc_id"), F.lit(config.n_portions))
        for seed in range(config.n_portions):
            network = network.trained_on(texts.filter(training_round == seed), seed)
        return cls(counts, frequent_words, n_tokens, n_distinct, network)

    def score(self, documents: DataFrame) -> DataFrame:
        """Add `n_tokens`, `n_known` (tokens seen in training) and two log10 text probabilities.

        `score` comes from the model, and `base_score` from an add-one smoothed unigram baseline.
        Null or empty texts are scored as a single end token, and texts are never truncated. All
        rows are preserved, including duplicates and rows without an id. Other columns pass through.
        """
        texts = documents.select(
            document_key().alias("key"), sanitize_text().alias("text")
        )
        partial_scores = materialise(
            _score_partitions(texts, self.network, self.frequent)
        )
        rare_word_scores = (
            partial_scores.select("key", F.explode("rare_words").alias("word"))
            .join(self.counts, "word")
            .select(
                "key",
                F.lit(1).alias("n_known"),
                F.log10(F.col("n") + 1).alias("log_counts"),
            )
        )
        # Duplicate rows share a key and contribute equally, so divide by the number of copies.
        metrics = ("n_tokens", "n_known", "log_counts", "log_shares")
        totals = (
            partial_scores.drop("rare_words")
            .unionByName(rare_word_scores, allowMissingColumns=True)
            .groupBy("key")
            .agg(*((F.sum(name) / F.count("n_tokens")).alias(name) for name in metrics))
        )
        log_total = math.log10(self.n_tokens + self.n_distinct + 1)
        return join_lookup(
            documents,
            document_key(),
            totals,
            lambda stats: {
                "n_tokens": stats["n_tokens"].cast("long"),
                "n_known": stats["n_known"].cast("long"),
                "base_score": stats["log_counts"] - stats["n_tokens"] * log_total,
                "score": stats["log_counts"] + stats["log_shares"],
            },
        )


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches, _TEXT_BYTES_PER_BATCH):
        tokens = TokenBatch.of(batch["text"])
        yield pa.record_batch({"word": tokens.words, "n": np.bincount(tokens.codes)})


def _smoothed_unit_counts(counts: DataFrame, vocab: UnitVocabulary) -> np.ndarray:
    """Sum add-one smoothed word counts per unit, plus one per suffix class for unseen words."""

    @F.arrow_udf("int")
    def to_unit_id(words: pa.Array) -> pa.Array:
        return pa.array(vocab.of(words.cast(pa.string())))

    totals_df = counts.groupBy(to_unit_id("word").alias("unit")).agg(
        F.sum(F.col("n") + 1).alias("mass")
    )
    totals = totals_df.toArrow()
    unit_counts = np.zeros(len(vocab))
    unit_counts[totals["unit"].to_numpy()] = totals["mass"].to_numpy()
    unit_counts[len(vocab.own_words) :] += 1
    return np.maximum(unit_counts, 1)


def _weight_row(shard_id: int, n_tokens: int, weights: np.ndarray) -> pa.RecordBatch:
    values = pa.array([weights.astype(np.float32)], pa.list_(pa.float32()))
    return pa.record_batch(
        {"part": [shard_id], "n_tokens": [n_tokens], "weights": values}
    )


def _average_weight_shards(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    sums = defaultdict(float)
    token_counts = defaultdict(int)
    for batch in batches:
        for shard_id, n_tokens, weights in zip(*batch.columns):
            sums[
                shard_id.as_py()
            ] += n_tokens.as_py() * weights.values.to_numpy().astype(float)
            token_counts[shard_id.as_py()] += n_tokens.as_py()
    for shard_id, n_tokens in token_counts.items():
        yield _weight_row(shard_id, n_tokens, sums[shard_id] / n_tokens)


def _score_partitions(
    texts: DataFrame, network: Network, frequent_words: pa.Table
) -> DataFrame:
    """Compute partial scores from frequent word counts, and list `rare_words` for a later join."""

    def score_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokens = TokenBatch.of(batch["text"])
        ranks = pc.index_in(tokens.words, frequent_words["word"].cast(pa.string()))
        counts = frequent_words["n"].take(ranks).fill_null(0).to_numpy()
        is_rare = (counts == 0)[tokens.codes]
        n_rare = tokens.sum_by_text(is_rare)
        rare_words = tokens.words.take(tokens.codes[is_rare])
        return pa.record_batch(
            {
                "key": batch["key"],
                "n_tokens": tokens.lengths.astype(np.int64),
                "n_known": tokens.lengths - n_rare,
                "log_counts": tokens.sum_by_text(np.log10(counts + 1)[tokens.codes]),
                "log_shares": tokens.sum_by_text(network.log10_shares(tokens)),
                "rare_words": pa.ListArray.from_arrays(
                    np.r_[0, np.cumsum(n_rare)], rare_words
                ),
            }
        )

    return texts.mapInArrow(
        lambda batches: map(
            score_batch, rebatch_by_text_size(batches, _TEXT_BYTES_PER_BATCH)
        ),
        f"key {texts.schema['key'].dataType.simpleString()}, n_tokens bigint, n_known bigint, "
        "log_counts double, log_shares double, rare_words array<string>",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language model with one of seven folds held out, then score all documents."""
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(2, 7)
    )
    model = LanguageModel.learn(documents.filter(~F.col("held_out")))
    train_tokens = F.lit(model.n_tokens).cast("long").alias("train_tokens")
    return model.score(documents).select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )
