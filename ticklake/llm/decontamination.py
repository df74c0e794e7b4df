"""Benchmark decontamination: find passages from benchmark items in training documents.

The hashes of all benchmark windows (word n-grams) are broadcast to filter document windows
map-side. Only matching windows are shuffled, and then verified by an exact phrase match.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.llm.columns import (
    ascii_lower,
    document_key,
    let,
    join_lookup,
    unique_column_name,
    split_words,
    sanitize_text,
)
from ticklake.llm.corpus import text_update_columns, read_table
from ticklake.sources.storage import materialise

# Words consist of ASCII letters, ASCII digits and any non-ASCII characters.
_IN_WORD = r"[\p{Alnum}\P{ASCII}]"
_SEPARATOR = r"[^\p{Alnum}\P{ASCII}]"


@dataclass(frozen=True)
class Decontaminator:
    """Matches documents against a `benchmark` with `item_id` and `text` columns.

    A window is `window_words` consecutive words of an item, or all words of a shorter item. Case
    (A to Z) and ASCII punctuation are ignored. An item without words matches nothing. Items that
    share an id count as one; an item with a null id still matches, but is omitted from `item_ids`.

    Null or empty text is never contaminated, and long text is not truncated. Duplicate rows and
    rows with a null id are each evaluated on their text. Empty input returns no rows, and an empty
    benchmark matches nothing. Other columns pass through unless an output column has the same name.

    The hashes are broadcast only if there are at most `max_broadcast_windows`. A larger benchmark
    falls back to shuffling all windows, with the same results.
    """

    benchmark: DataFrame
    window_words: int = 10
    max_broadcast_windows: int = 10_000_000

    def mark(self, documents: DataFrame) -> DataFrame:
        """Add `n_words`, `hit_words` (zero-based matched positions) and the matching `item_ids`."""
        n_words = F.size(split_words(sanitize_text(), _SEPARATOR)).cast("long")
        return join_lookup(
            documents.withColumn("n_words", n_words),
            document_key(),
            self._hits(documents),
            lambda match: {
                name: F.coalesce(match[name], F.array())
                for name in ("hit_words", "item_ids")
            },
        )

    def drop_documents(self, documents: DataFrame) -> DataFrame:
        """Drop documents that contain any benchmark window."""
        key_name = unique_column_name(documents, "_key")
        contaminated_df = self._hits(documents).select(F.col("key").alias(key_name))
        return documents.join(
            contaminated_df, document_key() == F.col(key_name), "left_anti"
        )

    def cut_spans(self, documents: DataFrame, marker: str = "[removed] ") -> DataFrame:
        """Replace each matched span with `marker`, so surrounding words do not become adjacent."""

        def build_redacted_columns(match: Column) -> dict[str, Column]:
            redacted = _redact_matches(sanitize_text(), match["hit_words"], marker)
            return text_update_columns(
                documents, F.when(match.isNull(), F.col("text")).otherwise(redacted)
            )

        return join_lookup(
            documents, document_key(), self._hits(documents), build_redacted_columns
        )

    def _hits(self, documents: DataFrame) -> DataFrame:
        """Return one row per contaminated document, with `key`, `hit_words` and `item_ids`."""
        index_df = materialise(self._item_windows())
        counts_by_length = dict(index_df.groupBy("length").count().collect()) or {
            self.window_words: 0
        }
        windows_df = _explode_windows(documents, sorted(counts_by_length))
        if sum(counts_by_length.values()) <= self.max_broadcast_windows:
            hashes_df = F.broadcast(index_df.select("hash"))
            windows_df = windows_df.join(
                hashes_df, F.xxhash64(_window()) == F.col("hash"), "left_semi"
            )
        verified_df = windows_df.select("key", "start", "length", _phrase()).join(
            index_df.select("phrase", "item_ids"), "phrase"
        )
        matches_df = verified_df.groupBy("key").agg(
            F.collect_set(F.struct("start", "length")).alias("spans"),
            F.collect_set("item_ids").alias("item_lists"),
        )
        positions = F.transform(
            "spans",
            lambda span: F.sequence(span["start"], span["start"] + span["length"] - 1),
        )
        return materialise(
            matches_df.select(
                "key",
                _sorted_union(positions).alias("hit_words"),
                _sorted_union(F.col("item_lists")).alias("item_ids"),
            )
        )

    def _item_windows(self) -> DataFrame:
        """Return deduplicated benchmark windows, so a passage shared by many items matches once."""
        return (
            self.benchmark.select("item_id", _words())
            .withColumn("length", F.least(F.size("words"), F.lit(self.window_words)))
            .withColumn(
                "start",
                F.explode(F.sequence(F.lit(0), F.size("words") - F.col("length"))),
            )
            .filter(F.col("length") > 0)
            .groupBy(_phrase(), F.xxhash64(_window()).alias("hash"), "length")
            .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
        )


def _words() -> Column:
    return split_words(ascii_lower(sanitize_text()), _SEPARATOR).alias("words")


def _window() -> Column:
    return F.slice("words", F.col("start") + 1, F.col("length"))


def _phrase() -> Column:
    return F.concat_ws(" ", _window()).alias("phrase")


def _sorted_union(arrays: Column) -> Column:
    return F.sort_array(F.array_distinct(F.flatten(arrays)))


def _explode_windows(documents: DataFrame, lengths: list[int]) -> DataFrame:
    """Return one row per window `start` and `length`, each sharing its document's `words` array."""
    return (
        documents.select(document_key().alias("key"), _words())
        # With an inner generator or a plain filter, Spark would infer a predicate that splits the
        # text a second time.
        .select("key", "words", F.posexplode_outer("words").alias("start", "word"))
        .select("key", "words", "start", F.explode(F.lit(lengths)).alias("length"))
        .filter((F.col("start") + F.col("length") <= F.size("words")).eqNullSafe(True))
    )


def _redact_matches(text: Column, matched_positions: Column, marker: str) -> Column:
    def redact_tokens(tokens: Column) -> Column:
        def render_token(unmatched: Column, position: Column, index: Column) -> Column:
            follows_gap = (
                position > F.coalesce(F.get(unmatched, index - 1), F.lit(-1)) + 1
            )
            return F.concat_ws("", F.when(follows_gap, marker), F.get(tokens, position))

        # Keep a sentinel position after the last word, so a trailing span also gets a marker.
        return let(
            F.array_except(F.sequence(F.lit(0), F.size(tokens)), matched_positions),
            lambda unmatched: F.transform(
                unmatched,
                lambda position, index: render_token(unmatched, position, index),
            ),
        )

    prefix = F.regexp_extract(text, f"^{_SEPARATOR}*", 0)
    words_with_separators = F.regexp_extract_all(
        text, F.lit(f"{_IN_WORD}+{_SEPARATOR}*"), 0
    )
    return F.concat_ws("", prefix, let(words_with_separators, redact_tokens))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that match a benchmark passage, and hash the matched item ids."""
    decontaminator = Decontaminator(read_table(spark, data_dir, "benchmark"))
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return decontaminator.mark(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )
