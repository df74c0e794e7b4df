"""Cross-site line deduplication: treat lines that appear on many distinct sites as boilerplate.

A line repeated on every page of one site may be content, so we count distinct sites rather than
occurrences. Each task builds a HyperLogLog sketch of sites per line, and the aggregation merges
them. Even the most common line costs only one small sketch per task.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.llm.columns import (
    WHITE_SPACE,
    document_key,
    let,
    join_lookup,
    sanitize_text,
)
from ticklake.llm.corpus import text_update_columns, read_table
from ticklake.sources.storage import WorkFolder, materialise, scratch


@dataclass(frozen=True)
class LineDeduplicator:
    """Removes every line that occurs on at least `min_sites` distinct sites.

    Lines are split on `\\n` and compared by a 64-bit hash, ignoring surrounding whitespace.
    Blank lines are kept. Documents with a null `site` are not counted, but are still cleaned.

    Each HyperLogLog sketch has `2 ** sketch_bits` registers. Lines whose estimate is within
    `margin_errors` standard errors of the threshold fall back to an exact count.
    """

    site: str = "source"
    min_sites: int = 5
    sketch_bits: int = 10
    margin_errors: float = 6.0

    def apply(self, documents: DataFrame) -> DataFrame:
        """Remove boilerplate lines from `text`, and add `n_lines` and `n_lines_removed`.

        Null texts and texts without boilerplate are unchanged. Texts with only boilerplate become
        empty. This includes documents duplicated across many sites, so deduplicate those first.

        Texts are never truncated. Duplicate rows do not inflate site counts and are preserved, as
        are rows without an id. Empty input yields no rows, and other columns pass through.
        """
        with scratch(documents.sparkSession) as scratch_dir:
            lines = materialise(self._lines(documents), scratch_dir)
            boilerplate = materialise(
                self._boilerplate(lines, scratch_dir), scratch_dir
            )
            removals = materialise(
                lines.join(boilerplate, "line", "left_semi")
                .groupBy("key")
                .agg(F.collect_set("position").alias("positions"))
            )

        def build_output_columns(removal: Column) -> dict[str, Column]:
            cleaned = let(
                _split_lines(), lambda lines: _remove_lines(lines, removal["positions"])
            )
            return {
                **text_update_columns(
                    documents,
                    F.when(removal.isNull(), F.col("text")).otherwise(cleaned),
                ),
                "n_lines": F.size(_split_lines()).cast("long"),
                "n_lines_removed": F.size(
                    F.coalesce(removal["positions"], F.array())
                ).cast("long"),
            }

        return join_lookup(documents, document_key(), removals, build_output_columns)

    def _lines(self, documents: DataFrame) -> DataFrame:
        """Explode non-blank lines into document `key`, `position`, and hashed `line` and `site`."""
        site_hash = F.when(F.isnotnull(self.site), F.xxhash64(self.site))
        trimmed = F.btrim("line", F.lit(WHITE_SPACE))
        return (
            documents.select(
                document_key().alias("key"), site_hash.alias("site"), "text"
            )
            .select(
                "key", "site", F.posexplode(_split_lines()).alias("position", "line")
            )
            .filter(trimmed != "")
            .withColumn("line", F.xxhash64(trimmed))
        )

    def _boilerplate(self, lines: DataFrame, scratch_dir: WorkFolder) -> DataFrame:
        """Return the `line` hashes that occur on at least `min_sites` distinct sites."""
        margin = self.margin_errors * 1.04 / math.sqrt(2**self.sketch_bits)
        lower = self.min_sites * (1 - margin)
        upper = self.min_sites * (1 + margin)
        estimate = F.hll_sketch_estimate(F.hll_sketch_agg("site", self.sketch_bits))
        estimates = lines.groupBy("line").agg(estimate.alias("n_sites"))
        candidates = materialise(
            estimates.filter(F.col("n_sites") >= math.floor(lower)), scratch_dir
        )
        is_borderline = F.col("n_sites") <= math.ceil(upper)
        # Deduplicate on a struct: grouping by the join key would disable skew join optimisation.
        confirmed = (
            lines.join(candidates.filter(is_borderline), "line", "left_semi")
            .select(F.struct("line", "site").alias("sighting"))
            .distinct()
            .groupBy("sighting.line")
            .agg(F.count("sighting.site").alias("n_sites"))
            .filter(F.col("n_sites") >= self.min_sites)
        )
        return candidates.filter(~is_borderline).unionByName(confirmed).select("line")


def _split_lines() -> Column:
    return F.split(sanitize_text(), "\n")


def _remove_lines(lines: Column, positions: Column) -> Column:
    kept_positions = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), positions)
    return F.array_join(
        F.transform(kept_positions, lambda position: lines[position]), "\n"
    )


def without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by many sources from every document."""
    cleaned = LineDeduplicator().apply(read_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id", "source", "n_lines", "n_lines_removed", "n_chars", "text"
    )
