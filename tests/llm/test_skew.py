"""Tests that a hot source, host or row (half the data) is split across partitions without broadcast joins."""

from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.compare import to_sorted_tuples
from tests.llm.test_mixing import redistribute_targets
from tests.test_skew import max_partition_share
from ticklake.llm.mixing import SourceMixer
from ticklake.llm.token_shards import tokenize_documents
from ticklake.llm.url_filter import UrlFilter

# Make Spark plan a small table as it would a large one.
SCALED_DOWN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture(scope="module")
def lopsided(spark) -> DataFrame:
    session = spark.newSession()
    for name, value in SCALED_DOWN_CONF.items():
        session.conf.set(name, value)
    source = F.format_string(
        "site%d.example.com", F.col("id") % 2 * (F.col("id") % 200)
    )
    return session.range(20_000, numPartitions=8).select(
        F.col("id").alias("doc_id"),
        F.hex(F.xxhash64("id")).alias("text"),
        source.alias("source"),
        F.format_string("http://%s/%d", source, "id").alias("url"),
        (F.col("id") % 3 == 0).alias("bad"),
    )


def test_skewed_source_is_split_across_partitions(lopsided):
    assert max_partition_share(SourceMixer().apply(lopsided)) < 1 / 5


def test_targets_match_reference_when_sources_span_partitions(lopsided):
    n_words = (F.crc32("source") % 500).cast("int")
    plan_df = SourceMixer().plan(
        lopsided.withColumn("text", F.repeat(F.lit("a "), n_words))
    )
    sources = to_sorted_tuples(
        plan_df.select("source", "source_size", "target").distinct()
    )
    expected = redistribute_targets({source: size for source, size, _ in sources})
    assert {source: target for source, _, target in sources} == pytest.approx(expected)


def test_duplicates_of_one_row_span_multiple_shards(lopsided):
    doc_id = F.when(F.col("doc_id") % 2 == 0, 10_000).otherwise(F.col("doc_id"))
    tokenized_df = tokenize_documents(
        lopsided.select(doc_id.alias("doc_id"), F.hex(doc_id).alias("text"))
    )
    starts, lengths, ids, shards = zip(
        *to_sorted_tuples(tokenized_df, "start", "n_tokens", "doc_id", "shard")
    )
    assert list(ids) == sorted([*range(1, 20_000, 2), *[10_000] * 10_000])
    assert list(starts) == list(accumulate(lengths[:-1], initial=0))
    assert max(Counter(shards).values()) < len(ids) / 5


def test_skewed_host_is_split_across_partitions(lopsided):
    assert max_partition_share(UrlFilter().judge(lopsided, lopsided)) < 1 / 5
