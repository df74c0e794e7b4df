"""Mix sources to target weights by upsampling and downsampling their documents.

Targets are computed on one row per source. These rows are never collected into one partition,
since every host in a crawl may be a source. Documents are then sampled independently, so even a
very large source stays distributed across its input partitions.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.functions.numbers import magnitude_band
from ticklake.llm.columns import (
    join_lookup,
    unique_column_name,
    split_words,
    sanitize_text,
)
from ticklake.llm.corpus import read_table
from ticklake.operators.running import with_running_totals, running_count, running_sum
from ticklake.sources.storage import WorkFolder, materialise, scratch


@dataclass(frozen=True)
class SourceMixer:
    """Resamples documents by `source` to match target weights. Sizes are measured in words.

    A budget of `volume` times the corpus size is allocated by weight. Each source is capped at
    `max_repeats` times its own size, and any excess is redistributed to the other sources.

    If `weights` is a mapping, unlisted sources are excluded. A sequence is assigned round-robin to
    the sources in code point order. Documents with a null source form one source, ordered last.
    A source with no words gets a target of 0 and is not sampled.

    Each document's copy count is its source's sampling rate, stochastically rounded. This can miss
    the target badly for small sources, so each source tries `n_seeds` consecutive seeds starting
    at `seed` and uses the one that comes closest.

    Null or empty texts have size 0, and texts are never truncated. Sampling is keyed on id and
    text, so duplicate rows all count and get the same copy count. Empty input yields no rows.
    Other columns pass through unless an output column has the same name.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (5, 2, 1)
    volume: float = 1.5
    max_repeats: float = 2.0
    seed: int = 0
    n_seeds: int = 16

    def plan(self, documents: DataFrame) -> DataFrame:
        """Add each document's `size` and `copies`, and its source's `source_size` and `target`."""
        return join_lookup(
            documents.withColumn("size", _word_count()),
            F.struct("source"),
            self._sources(documents),
            lambda source: {
                "source_size": source["source_size"],
                "target": source["target"],
                "copies": _sample_copy_count(
                    source["rate"], source["seed"], _sampling_key()
                ),
            },
        )

    def apply(self, documents: DataFrame) -> DataFrame:
        """Return the resampled documents, with one identical row per sampled copy."""
        copies_col = unique_column_name(documents, "_copies")
        with_counts = join_lookup(
            documents,
            F.struct("source"),
            self._sources(documents),
            lambda source: {
                copies_col: _sample_copy_count(
                    source["rate"], source["seed"], _sampling_key()
                )
            },
        )
        exploded = with_counts.withColumn(
            copies_col, F.explode(F.array_repeat(F.lit(0), F.col(copies_col)))
        )
        return exploded.drop(copies_col)

    def _sources(self, documents: DataFrame) -> DataFrame:
        """Build a lookup of `source_size`, `target`, `rate` and `seed` by source `key`."""

        def sampling_error(seed: int) -> Column:
            seed_lit = F.lit(seed).cast("long")
            sampled_size = F.sum(
                F.col("size")
                * _sample_copy_count(F.col("rate"), seed_lit, F.col("lot"))
            )
            return F.struct(
                F.abs(sampled_size - F.col("target")).alias("miss"),
                seed_lit.alias("seed"),
            )

        best_trial = F.array_min(
            F.array(*map(sampling_error, range(self.seed, self.seed + self.n_seeds)))
        )
        sizes = documents.select(
            F.struct("source"), _word_count(), _sampling_key()
        ).toDF("key", "size", "lot")
        with scratch(documents.sparkSession) as scratch_dir:
            sizes = materialise(sizes, scratch_dir)
            targets = materialise(self._targets(sizes, scratch_dir), scratch_dir)
            # Group by the nested field: grouping by the join key would disable skew join optimisation.
            by_source = sizes.join(targets, "key").groupBy(
                "key.source", *targets.drop("key").columns
            )
            best_seeds = by_source.agg(best_trial["seed"].alias("seed"))
            return materialise(best_seeds.withColumn("key", F.struct("source")))

    def _targets(self, sizes: DataFrame, scratch_dir: WorkFolder) -> DataFrame:
        """Compute each source's weighted `target`, capped at its limit, and its sampling `rate`."""
        sources = sizes.groupBy("key.source").agg(F.sum("size").alias("source_size"))
        limit = F.col("source_size") * float(self.max_repeats)
        sources = materialise(
            self._weighted(sources, scratch_dir).withColumn("limit", limit), scratch_dir
        )
        (corpus_size,) = sources.agg(F.zeroifnull(F.sum("source_size"))).first()
        share_per_weight = _solve_share_per_weight(
            sources, budget=corpus_size * float(self.volume)
        )
        return sources.select(
            F.struct("source").alias("key"),
            "source_size",
            F.least("limit", F.col("weight") * share_per_weight).alias("target"),
        ).withColumn("rate", F.zeroifnull(F.try_divide("target", "source_size")))

    def _weighted(self, sources: DataFrame, scratch_dir: WorkFolder) -> DataFrame:
        """Add each source's `weight`."""
        if isinstance(self.weights, Mapping):
            weight_cases = (
                F.when(F.col("source").eqNullSafe(source), float(weight))
                for source, weight in self.weights.items()
            )
            return sources.withColumn("weight", F.coalesce(*weight_cases, F.lit(0.0)))
        order = F.col("source").asc_nulls_last()
        partitioned = sources.repartitionByRange(order).withColumn(
            "range", F.spark_partition_id()
        )
        ranked = with_running_totals(
            materialise(partitioned, scratch_dir),
            {"rank": running_count()},
            (),
            [order],
            F.col("range"),
        )
        weights = F.lit([float(weight) for weight in self.weights])
        weight = weights[(F.col("rank") - 1) % len(self.weights)]
        return ranked.select(*sources.columns, weight.alias("weight"))


def _solve_share_per_weight(sources: DataFrame, budget: float) -> float:
    """Find the share per unit of `weight` that fills the budget, capping each source at `limit`.

    Uses water-filling: sources saturate in order of limit / weight. Treating any prefix as
    saturated gives a lower bound, and the correct prefix gives the exact value, so take the max.
    """
    tiers = (
        sources.filter(F.col("weight") > 0)
        .groupBy((F.col("limit") / F.col("weight")).alias("full_at"))
        .agg(F.sum("limit").alias("limit"), F.sum("weight").alias("weight"))
    )
    totals = {
        "full_size": running_sum("limit").before(),
        "full_weight": running_sum("weight").before(),
        "all_weight": running_sum("weight").overall(),
    }
    tiers = with_running_totals(
        tiers, totals, (), ["full_at"], magnitude_band("full_at")
    ).fillna(0)
    share = F.try_divide(
        budget - F.col("full_size"), F.col("all_weight") - F.col("full_weight")
    )
    return tiers.agg(F.max(share)).first()[0] or 0.0


def _sample_copy_count(rate: Column, seed: Column, sampling_key: Column) -> Column:
    uniform = F.shiftrightunsigned(F.xxhash64(seed, sampling_key), 11) / 2.0**53
    return F.floor(rate).cast("int") + (uniform < rate - F.floor(rate)).cast("int")


def _sampling_key() -> Column:
    return F.xxhash64("doc_id", "text")


def _word_count() -> Column:
    return F.size(split_words(sanitize_text())).cast("long")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a weighted source mix."""
    mix_plan = SourceMixer().plan(read_table(spark, data_dir, "documents"))
    return mix_plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
        "source",
        "copies",
    )
