"""Rule-based quality filtering: remove non-prose lines, then drop documents that lost too much.

Every rule is a row-level expression, so no shuffle is needed.
"""

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.llm.columns import (
    count_matches,
    let,
    unique_column_name,
    split_words,
    sanitize_text,
    with_struct_fields,
)
from ticklake.llm.corpus import text_update_columns, read_table

SYMBOL = r"[#*$%&|<>]"

# Punctuation that ends a sentence or introduces a list. Latin marks match only at a word's end.
_SENTENCE_END = r"""[.!?…:]["'”’»)\]]*(?:\s|$)|[。！？：؟।]"""
_REPEATED_PUNCTUATION = r"[!?]{2,}"

# Separators between menu or breadcrumb entries.
_MENU_SEPARATOR = r"\||\s[>»›·•/]\s"

# Navigation text, matched against the whole line.
NAVIGATION_PHRASES = (
    "back to top",
    "click here",
    "continue reading",
    "log in",
    "next page",
    "previous page",
    "read more",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
)

# Phrases found in legal and technical notices.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "released under the",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)

_TRIGRAM_FIELDS = ("first", "second", "third")


@dataclass(frozen=True)
class QualityRules:
    """Line-level and document-level quality rules and their thresholds.

    Blank lines are always kept. Other lines fail on the first rule that matches:

    - `navigation`: the line is a navigation phrase, or a delimited menu whose entries average at
      most `max_menu_entry_words` words.
    - `boilerplate`: it contains a boilerplate phrase and has at most `max_notice_words` words.
    - `symbols`: its symbol-to-character ratio exceeds `max_symbol_share`.
    - `shouting`: its uppercase ratio exceeds `max_capital_share`, or its ratio of repeated
      punctuation (such as `!!`) to words exceeds `max_piled_mark_share`.
    - `punctuation`: it contains no sentence-ending punctuation.

    A document fails the base check if it has fewer than `min_words` words, or more than
    `max_repeat_percent` of them are in repeated trigrams. It is kept if it passes that check and
    failed lines make up at most `max_lost_share` of its characters. Null and empty texts are rejected.

    Rows are evaluated independently and without truncation, including duplicates. Empty input
    yields no rows. Other columns pass through unless an output column has the same name.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_share: float = 0.3
    max_menu_entry_words: int = 3
    max_notice_words: int = 30
    max_symbol_share: float = 0.1
    max_capital_share: float = 0.6
    max_piled_mark_share: float = 0.3
    navigation_phrases: tuple[str, ...] = NAVIGATION_PHRASES
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES

    def judge(self, documents: DataFrame) -> DataFrame:
        """Add metrics for the original text, the cleaning results and the filter decision.

        - `n_words`, `word_chars`, `n_symbols`, `n_dup_lines`, `n_repeat_words` and `base_failed`
        - `clean_text`, `n_failed_lines`, the distinct `line_faults` and the `lost_share`
        - `kept`
        """
        report_col = unique_column_name(documents, "_report")
        return with_struct_fields(
            self._with_report(documents, report_col), F.col(report_col)
        ).drop(report_col)

    def apply(self, documents: DataFrame) -> DataFrame:
        """Return the documents that pass the filter, with their failed lines removed."""
        report_col = unique_column_name(documents, "_report")
        accepted = self._with_report(documents, report_col).filter(
            F.col(report_col)["kept"]
        )
        return accepted.withColumns(
            text_update_columns(documents, F.col(report_col)["clean_text"])
        ).drop(report_col)

    def _with_report(self, documents: DataFrame, report_col: str) -> DataFrame:
        """Add all metrics and check results as a single struct column."""

        def check_line(line: Column) -> Column:
            failed_rule = let(
                F.size(split_words(line)), lambda n_words: self._fault(line, n_words)
            )
            return F.struct(line.alias("text"), failed_rule.alias("fault"))

        def add_filter_flags(report: Column) -> Column:
            n_words = report["n_words"]
            is_repetitive = (
                100 * report["n_repeat_words"] > self.max_repeat_percent * n_words
            )
            base_failed = (n_words < self.min_words) | is_repetitive
            is_kept = (
                ~base_failed
                & (n_words > 0)
                & (report["lost_share"] <= self.max_lost_share)
            )
            return report.withField("base_failed", base_failed).withField(
                "kept", is_kept
            )

        # Separate columns let these expressions use codegen, which they would not inside a lambda.
        temp_cols = [
            unique_column_name(documents, name)
            for name in ("_text", "_words", "_windows", "_lines")
        ]
        text, words, trigrams, lines = map(F.col, temp_cols)
        exprs = (
            sanitize_text(),
            split_words(text),
            _sorted_trigrams(words),
            F.transform(F.split(text, "\n"), check_line),
        )
        for name, expr in zip(temp_cols, exprs):
            documents = documents.withColumn(name, expr)
        metrics = F.struct(
            *_metric_columns(text, words, trigrams, lines),
            *_cleaning_columns(text, lines)
        )
        return with_struct_fields(
            documents, F.struct(let(metrics, add_filter_flags).alias(report_col))
        ).drop(*temp_cols)

    def _fault(self, line: Column, n_words: Column) -> Column:
        """Return the name of the first rule the line fails, or null if it passes."""
        is_menu = let(
            count_matches(line, _MENU_SEPARATOR),
            lambda n_seps: (n_seps > 0)
            & (n_words - n_seps <= self.max_menu_entry_words * (n_seps + 1)),
        )
        is_short = n_words <= self.max_notice_words
        is_nav_phrase = F.btrim(F.lower(line), F.lit(" \t\r.!…»>")).isin(
            *self.navigation_phrases
        )
        phrases = F.lit(list(self.boilerplate_phrases))
        is_notice = let(
            F.lower(line),
            lambda lowered: F.exists(phrases, lambda p: lowered.contains(p)),
        )
        has_excess_caps = count_matches(
            line, r"\p{Lu}"
        ) > self.max_capital_share * F.length(line)
        has_excess_punct = (
            count_matches(line, _REPEATED_PUNCTUATION)
            > self.max_piled_mark_share * n_words
        )
        return (
            F.when(n_words == 0, None)
            .when(is_menu | (is_short & is_nav_phrase), "navigation")
            .when(is_short & is_notice, "boilerplate")
            .when(
                count_matches(line, SYMBOL) > self.max_symbol_share * F.length(line),
                "symbols",
            )
            .when(has_excess_caps | has_excess_punct, "shouting")
            .when(~line.rlike(_SENTENCE_END), "punctuation")
        )


def _metric_columns(
    text: Column, words: Column, trigrams: Column, lines: Column
) -> list[Column]:
    non_blank_lines = F.filter(lines["text"], lambda line: line.rlike(r"\S"))
    metrics = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": count_matches(text, SYMBOL),
        "n_dup_lines": let(
            non_blank_lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
        ),
        "n_repeat_words": _count_repeated_words(trigrams),
    }
    return [metric.cast("long").alias(name) for name, metric in metrics.items()]


def _sorted_trigrams(words: Column) -> Column:
    """Return word trigrams with their `start` offsets, sorted so that duplicates are adjacent."""
    n_trigrams = F.greatest(F.size(words) - len(_TRIGRAM_FIELDS) + 1, F.lit(0))
    shifted = (
        F.slice(words, i, n_trigrams).alias(name)
        for i, name in enumerate(_TRIGRAM_FIELDS, 1)
    )
    starts = F.slice(F.sequence(F.lit(0), n_trigrams), 1, n_trigrams)
    return F.sort_array(F.arrays_zip(*shifted, starts.alias("start")))


def _count_repeated_words(trigrams: Column) -> Column:
    """Count the words covered by repeated trigrams. `trigrams` must be sorted."""

    def equals_next(i: Column) -> Column:
        current = F.get(trigrams, i)
        following = F.get(trigrams, i + 1)
        return reduce(
            and_,
            (current[name] == following[name] for name in reversed(_TRIGRAM_FIELDS)),
        )

    def word_positions(i: Column) -> Column:
        return F.sequence(
            trigrams[i]["start"], trigrams[i]["start"] + len(_TRIGRAM_FIELDS) - 1
        )

    dup_indices = F.filter(F.sequence(F.lit(0), F.size(trigrams)), equals_next)
    covered = F.transform(
        dup_indices, lambda i: F.concat(word_positions(i), word_positions(i + 1))
    )
    return F.size(F.array_distinct(F.flatten(covered)))


def _cleaning_columns(text: Column, lines: Column) -> list[Column]:
    passed = F.filter(lines, lambda line: line["fault"].isNull())
    failed = F.filter(lines, lambda line: line["fault"].isNotNull())
    n_removed_chars = F.length(F.concat_ws("", failed["text"]))
    return [
        F.concat_ws("\n", passed["text"]).alias("clean_text"),
        F.size(failed).cast("long").alias("n_failed_lines"),
        F.sort_array(F.array_distinct(failed["fault"])).alias("line_faults"),
        (n_removed_chars / F.greatest(F.length(text), F.lit(1))).alias("lost_share"),
    ]


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality metrics, line-level failures and the filter decision for each document."""
    report = QualityRules().judge(read_table(spark, data_dir, "documents"))
    return report.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_failed_lines",
        F.array_join("line_faults", ",").alias("line_faults"),
        "lost_share",
    )
