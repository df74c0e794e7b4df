"""Near-duplicate detection with SimHash (Charikar, STOC 2002) and covering LSH (Pagh, SODA 2016).

Fingerprints are deduplicated, then bucketed by their masked bits under every mask of a covering
family, so any two within the Hamming radius are guaranteed to share a bucket. Oversized buckets
are split recursively on the bits in which their members can still differ. No task holds more than
`max_bucket` members of a bucket, and each bucket emits a spanning forest instead of all its pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import batched, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.llm.columns import document_key, unique_column_name, sanitize_text
from ticklake.llm.corpus import read_table
from ticklake.operators.components import (
    find_connected_components,
    build_star_edges,
    union_components,
)
from ticklake.sources.storage import WorkFolder, materialise, scratch

_N_BITS = 64
_HASH_SEED = 42
_SHINGLES_PER_BATCH = (1 << 16) - 1


@dataclass(frozen=True)
class SimHash:
    """Groups documents whose fingerprints are within a Hamming distance of `max_distance`.

    A fingerprint is the bitwise majority of the hashes of all `shingle_words`-word shingles, after
    ASCII lowercasing; ties resolve to 0. A shorter text counts as one shingle. Null or blank text
    has fingerprint zero and is matched like any other. Long texts are never truncated.

    Identical rows are treated as ordinary duplicates, and rows with a null id are grouped by their
    text. Empty input gives empty output. Other columns are ignored, and `apply` preserves them.
    """

    shingle_words: int = 4
    max_distance: int = 4
    max_bucket: int = 2048

    def __post_init__(self) -> None:
        if self.max_bucket < 2**self.max_distance:
            raise ValueError("max_bucket must be at least 2 ** max_distance")

    def groups(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id`, the hex `fingerprint` and `component_id` for each row.

        `component_id` is the smallest id in the group, and is null only if all its ids are null.
        """
        return self._grouped(documents).select(
            "key.doc_id",
            F.lower(F.lpad(F.hex("fingerprint"), _N_BITS // 4, "0")).alias(
                "fingerprint"
            ),
            F.col("first.doc_id").alias("component_id"),
        )

    def apply(self, documents: DataFrame) -> DataFrame:
        """Deduplicate, keeping each group's row with the smallest id, then the smallest hash."""
        key_name = unique_column_name(documents, "_key")
        is_canonical = F.col("key") == F.col("first")
        key_counts = self._grouped(documents).groupBy("key", "first").count()
        duplicates = materialise(
            key_counts.filter(~is_canonical | (F.col("count") > 1))
        )
        key = F.col("key").alias(key_name)
        join_condition = document_key() == F.col(key_name)
        # Empty unless a canonical row has exact duplicates, so Spark can usually skip this branch.
        repeated_keys = materialise(duplicates.filter(is_canonical).select(key))
        deduplicated = (
            documents.join(repeated_keys, join_condition)
            .dropDuplicates([key_name])
            .drop(key_name)
        )
        return documents.join(
            duplicates.select(key), join_condition, "left_anti"
        ).union(deduplicated)

    def link(self, fingerprints: DataFrame) -> DataFrame:
        """Add a `root` column identifying the connected component of each `fingerprint`."""
        with scratch(fingerprints.sparkSession) as folder:
            buckets = reduce(DataFrame.union, self._buckets(fingerprints, folder))
            edges = buckets.mapInArrow(
                lambda batches: (self._span(batch["members"]) for batch in batches),
                "node bigint, root bigint",
            )
            roots = find_connected_components(edges, ("node", "root"))
        joined = fingerprints.join(roots, F.col("fingerprint") == F.col("node"), "left")
        return joined.withColumn("root", F.coalesce("root", "fingerprint")).drop("node")

    def _grouped(self, documents: DataFrame) -> DataFrame:
        """Return each row's `key` and `fingerprint`, with its group's canonical key as `first`."""

        @F.arrow_udf("bigint")
        def compute_fingerprints(texts: pa.Array) -> pa.Array:
            values = [
                text_fingerprint(text.as_py(), self.shingle_words) for text in texts
            ]
            return pa.array(values, pa.int64())

        fingerprints = documents.select(
            document_key().alias("key"),
            compute_fingerprints(sanitize_text().cast("binary")).alias("fingerprint"),
        )
        with scratch(documents.sparkSession) as folder:
            members = materialise(self.link(materialise(fingerprints, folder)))
        nulls_last = F.struct(F.isnull("key.doc_id"), "key")
        canonical_keys = members.groupBy("root").agg(
            F.min_by("key", nulls_last).alias("first")
        )
        return members.join(materialise(canonical_keys), "root")

    def _buckets(
        self, fingerprints: DataFrame, folder: WorkFolder
    ) -> Iterator[DataFrame]:
        """Yield DataFrames of LSH buckets; every pair within the radius shares a `members` list."""

        @F.arrow_udf("array<bigint>")
        def refine_masks(masks: pa.Array) -> pa.Array:
            encoded = masks.dictionary_encode()
            families = [
                covering_masks(self.max_distance, m)
                for m in encoded.dictionary.to_pylist()
            ]
            return pa.array(families, pa.list_(pa.int64())).take(encoded.indices)

        bucket_keys = ["mask", "bits"]
        is_oversized = F.col("count") > self.max_bucket
        pending = fingerprints.select(
            "fingerprint", F.lit(0).cast("long").alias("mask")
        )
        while True:
            bucketed = (
                pending.distinct()
                .withColumn("mask", F.explode(refine_masks("mask")))
                .withColumn("bits", F.col("fingerprint").bitwiseAND(F.col("mask")))
            )
            collisions = materialise(
                bucketed.groupBy(bucket_keys).count().filter(F.col("count") > 1), folder
            )
            members = materialise(bucketed.join(collisions, bucket_keys), folder)
            member_list = F.collect_list("fingerprint").alias("members")
            yield members.filter(~is_oversized).groupBy(bucket_keys).agg(
                member_list
            ).select("members")
            pending = members.filter(is_oversized).select("fingerprint", "mask")
            if pending.isEmpty():
                return

    def _span(self, buckets: pa.ListArray) -> pa.RecordBatch:
        """Return star edges with the same connectivity as these buckets' near-duplicate pairs."""
        members = buckets.flatten().to_numpy()
        sizes = buckets.value_lengths().to_numpy()
        nodes, node_indices = np.unique(members, return_inverse=True)
        bits = members.view(np.uint64)
        roots = np.arange(len(nodes))
        bucket_ends = np.repeat(np.cumsum(sizes), sizes)
        left = np.arange(len(members))
        for offset in range(1, sizes.max()):
            left = left[left + offset < bucket_ends[left]]
            matches = left[
                np.bitwise_count(bits[left] ^ bits[left + offset]) <= self.max_distance
            ]
            union_components(
                roots, node_indices[matches], node_indices[matches + offset]
            )
        return build_star_edges(pa.array(nodes), roots)


def text_fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash of a UTF-8 text as a signed 64-bit integer."""
    words = text.lower().split()
    shifted_words = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(_HASH_SEED)
    )
    bit_counts = np.zeros(_N_BITS, np.int64)
    n_shingles = 0
    for batch in batched(hashes, _SHINGLES_PER_BATCH):
        bits = np.unpackbits(np.array(batch, ">u8").view(np.uint8)).reshape(-1, _N_BITS)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Return masks extending `base_mask` such that any `radius` free bits all lie outside one mask.

    Each free bit is assigned a non-zero binary vector of length `radius + 1`, and each such vector
    defines the mask of the bits that are not orthogonal to it. Any `radius` vectors have a common
    orthogonal vector. Unit vectors and the other odd-weight vectors are assigned first, so that
    even a small number of bits is split about evenly.
    """
    vectors = sorted(
        range(1, 2 << radius), key=lambda v: (v.bit_count() % 2 == 0, v.bit_count())
    )
    free_bits = [
        bit
        for bit in (np.int64(1) << np.arange(_N_BITS)).tolist()
        if not bit & base_mask
    ]
    assignments = [(bit, vectors[i % len(vectors)]) for i, bit in enumerate(free_bits)]
    return sorted(
        {
            base_mask
            | sum(bit for bit, vector in assignments if (vector & v).bit_count() % 2)
            for v in vectors
        }
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SimHash fingerprint and near-duplicate group id of every document."""
    return SimHash().groups(read_table(spark, data_dir, "documents"))
