"""Corpus pipeline from raw documents to token ids: clean, deduplicate, decontaminate, mix, encode.

Each stage consumes the full output of the previous one, and all but the last preserve the document
schema. Intermediate results are materialised as Parquet, so losing an executor only requires
rerunning its own tasks.

The first stage drops null and empty texts; later stages treat them as texts with no words. Long
texts are not truncated, repeated rows are dropped as duplicates, and a null id or source sorts
last. Empty input produces empty output, and extra columns are preserved in the token files.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from ticklake.llm.corpus import read_table
from ticklake.llm.decontamination import Decontaminator
from ticklake.llm.mixing import SourceMixer
from ticklake.llm.quality_rules import QualityRules
from ticklake.llm.simhash import SimHash
from ticklake.llm.token_shards import tokenize_documents
from ticklake.session import build_session
from ticklake.sources.storage import materialise, create_workspace


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove non-prose lines and drop documents that fail the quality rules."""
    return QualityRules().apply(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of near-duplicates."""
    return SimHash(shingle_words=4, max_distance=4).apply(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return Decontaminator(read_table(spark, sf_dir, "benchmark")).drop_documents(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share. Repeated documents keep their id."""
    return SourceMixer().apply(docs)


def encode(
    spark: SparkSession, docs: DataFrame, sf_dir: str, uri: str | None = None
) -> DataFrame:
    """Tokenize the documents, write the token files and return their rows."""
    return tokenize_documents(docs, uri)


STAGES = [
    ("quality_rules", clean),
    ("simhash_near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_output", encode),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, retaining only the latest stage's output.

    Without an `output` directory, the token files last only as long as the Spark application.
    """
    *filter_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    workspace = create_workspace(spark)
    for _, stage in filter_stages:
        previous_workspace = workspace
        workspace = create_workspace(spark)
        docs = materialise(stage(spark, docs, sf_dir), workspace)
        previous_workspace.discard()
    # The final stage writes its own Parquet files and reads its result back from them.
    tokens = final_stage(spark, docs, sf_dir, output)
    workspace.discard()
    return tokens


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the token files")
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.data_dir, options.output)
