"""Token ids stored as Parquet list columns, sorted by document id.

A store is a directory with two tables. `tokens` has one row per document and one file per shard;
`shards` has one row per shard with its offset in the global token stream. Token ids are dictionary
encoded and ascending columns are delta encoded. Row groups and pages are small and indexed, so a
reader can fetch a few documents, or all the metadata, without scanning the other token ids.
"""

import os
import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructType
from tokenizers import Tokenizer

from ticklake.llm.columns import unique_column_name, sanitize_text
from ticklake.llm.corpus import read_table
from ticklake.llm.tasks import broadcast_with_worker_cache, rebatch_by_text_size
from ticklake.sources.storage import create_workspace

_ENCODED_SCHEMA = (
    StructType()
    .add("shard", IntegerType())
    .add("start", LongType())
    .add("n_tokens", LongType())
    .add("token_ids", ArrayType(IntegerType()))
)
_TEXT_BYTES_PER_BATCH = 4 << 20

# Chosen because it is rare in text and encodes to a single token id.
_DELIMITER = "~"

# Splitting this punctuation into separate words leaves far fewer distinct words to encode.
_PUNCTUATION_AFTER_LETTER = re.compile(rb"[!#$%&*,.:;?](?<=[A-Za-z].)")


@dataclass(frozen=True)
class Vocabulary:
    """Path to a `tokenizers` JSON file on the submitting machine, and the end-of-document token id.

    Set `by_word` if the tokenizer drops whitespace and encodes words and punctuation separately.
    Each word is then encoded once and cached, which gives the same ids several times faster.
    """

    path: str
    end_id: int
    by_word: bool = False


@dataclass(frozen=True)
class ShardLayout:
    """Parquet row group and page size limits. A page is the smallest unit a reader must decode."""

    row_group_bytes: int = 32 << 20
    page_bytes: int = 512 << 10
    page_rows: int = 128

    def writer_options(self) -> dict[str, str | int]:
        return {
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            # Rows are large and vary in size, so the writer must check its buffer sizes often.
            "parquet.page.size.row.check.min": 8,
            "parquet.page.size.row.check.max": 64,
            # The v2 writer delta encodes integer columns that are not dictionary encoded.
            "parquet.writer.version": "PARQUET_2_0",
            "parquet.enable.dictionary": "true",
            "parquet.enable.dictionary#doc_id": "false",
            "parquet.enable.dictionary#start": "false",
        }


class TextEncoder:
    """Encodes each text with a single tokenizer call."""

    def __init__(self, tokenizer_json: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's end offset."""
        ids = [self._ids(text.as_py()) for text in texts]
        return np.concatenate(ids), np.cumsum([len(text_ids) for text_ids in ids])

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, np.int32)


class WordEncoder(TextEncoder):
    """Encodes each distinct word once, caching results until the cache reaches `max_bytes`."""

    def __init__(self, tokenizer_json: str, max_bytes: int = 64 << 20) -> None:
        super().__init__(tokenizer_json)
        self.max_bytes = max_bytes
        self.known = pa.schema(
            {"word": pa.string(), "ids": pa.list_(pa.int32())}
        ).empty_table()
        (self.divider_id,) = self._ids(_DELIMITER)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        spaced = [
            _PUNCTUATION_AFTER_LETTER.sub(rb" \g<0>", text.as_py())
            for text in texts.cast("binary")
        ]
        words = pc.ascii_split_whitespace(pa.array(spaced, pa.string()))
        dict_encoded = words.flatten().dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return (
            ids.flatten().to_numpy(),
            ids.offsets.to_numpy()[words.offsets.to_numpy()[1:]],
        )

    def _look_up(self, distinct_words: pa.Array) -> pa.ListArray:
        # Build the hash table from this batch's words and probe it with the much larger cache.
        positions = pc.index_in(self.known["word"], distinct_words)
        hits = positions.drop_null().to_numpy()
        misses = np.delete(np.arange(len(distinct_words)), hits)
        new_words = distinct_words.take(misses)
        chunks = [self._encode(batch) for batch in batched(new_words.to_pylist(), 512)]
        new_ids = pa.chunked_array(chunks, self.known["ids"].type).combine_chunks()
        all_ids = pa.concat_arrays(
            [*self.known["ids"].filter(positions.is_valid()).chunks, new_ids]
        )
        if len(misses) and self.known.nbytes < self.max_bytes:
            self.known = pa.concat_tables(
                [self.known, pa.table({"word": new_words, "ids": new_ids})]
            )
        return all_ids.take(np.argsort(np.concatenate([hits, misses])))

    def _encode(self, words: tuple[str, ...]) -> pa.ListArray:
        """Encode the words as one delimited string, or one by one if any contains the delimiter."""
        ids = self._ids(f" {_DELIMITER} ".join(("", *words, "")))
        (boundaries,) = np.nonzero(ids == self.divider_id)
        if len(boundaries) != len(words) + 1:
            return pa.array([self._ids(word) for word in words], pa.list_(pa.int32()))
        return pa.ListArray.from_arrays(
            boundaries - np.arange(len(boundaries)), np.delete(ids, boundaries)
        )


def write_tokens(
    documents: DataFrame,
    uri: str,
    vocabulary: Vocabulary,
    layout: ShardLayout = ShardLayout(),
) -> None:
    """Tokenize the documents into a new store, keeping columns other than `text` as metadata.

    Null or empty text encodes to just the end id. Rows with the same id are adjacent and sorted by
    text hash, and null ids sort last. Texts are never truncated. Empty input produces an empty
    store. Input columns whose names collide with the store's own columns are dropped.
    """
    spark = documents.sparkSession
    tokenizer_json = Path(vocabulary.path).read_text(encoding="utf-8")
    get_encoder = broadcast_with_worker_cache(
        spark, tokenizer_json, WordEncoder if vocabulary.by_word else TextEncoder
    )

    def encode_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_start = 0
        for batch in rebatch_by_text_size(batches, _TEXT_BYTES_PER_BATCH):
            ids, ends = get_encoder()(batch["text"])
            offsets = np.r_[0, ends + np.arange(1, len(batch) + 1)]
            columns = [
                batch["metadata"],
                np.full(len(batch), TaskContext.get().partitionId(), np.int32),
                batch_start + offsets[:-1],
                np.diff(offsets),
                pa.ListArray.from_arrays(
                    offsets, np.insert(ids, ends, vocabulary.end_id)
                ),
            ]
            yield pa.record_batch(columns, ["metadata", *_ENCODED_SCHEMA.names])
            batch_start += offsets[-1]

    # Shuffle before encoding, so that sampling for range partitioning does not run the tokenizer.
    rows = _sort_into_shards(documents.drop(*_ENCODED_SCHEMA.names))
    metadata = F.struct("*").dropFields("text").alias("metadata")
    rows = rows.select(metadata, sanitize_text().alias("text"))
    encoded = rows.mapInArrow(
        encode_shard, StructType([rows.schema["metadata"], *_ENCODED_SCHEMA])
    )
    tokens = encoded.select("metadata.*", *_ENCODED_SCHEMA.names)
    tokens.write.options(**layout.writer_options()).parquet(f"{uri}/tokens")
    stored = spark.read.schema(tokens.schema).parquet(f"{uri}/tokens")
    _build_shard_index(stored).write.parquet(f"{uri}/shards")


def _sort_into_shards(documents: DataFrame) -> DataFrame:
    """Range-partition and sort documents, salting by input partition id to split skewed keys."""
    sort_keys = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text")]
    salt = unique_column_name(documents, "_salt")
    salted = documents.withColumn(salt, F.spark_partition_id())
    return (
        salted.repartitionByRange(*sort_keys, salt)
        .drop(salt)
        .sortWithinPartitions(*sort_keys)
    )


def _build_shard_index(tokens: DataFrame) -> DataFrame:
    shards = tokens.groupBy("shard").agg(
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        F.count("*").alias("n_documents"),
        F.sum("n_tokens").alias("n_tokens"),
    )
    running_total = F.sum("n_tokens").over(Window.orderBy("shard"))
    return shards.withColumn("start", running_total - F.col("n_tokens"))


def read_tokens(spark: SparkSession, uri: str) -> DataFrame:
    """Read each document's metadata, `shard`, `n_tokens`, `token_ids` and `start` from a store.

    `start` is the document's global token offset. Predicate pushdown and column pruning apply.
    """
    tokens = spark.read.parquet(f"{uri}/tokens")
    shards = spark.read.parquet(f"{uri}/shards")
    # Small enough to broadcast: two numbers for each task that wrote a file.
    shard_offsets = F.broadcast(shards.select("shard", "start"))
    joined = tokens.join(shard_offsets, tokens["shard"] == shard_offsets["shard"])
    other_columns = [tokens[f"`{name}`"] for name in tokens.columns if name != "start"]
    return joined.select(
        *other_columns, (shard_offsets["start"] + tokens["start"]).alias("start")
    )


def tokenize_documents(
    documents: DataFrame, uri: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize with the word vocabulary, write to `uri` or a new workspace, and read it back."""
    folder = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    vocabulary = Vocabulary(str(folder / "word_bpe_49k.json"), end_id=1, by_word=True)
    uri = uri or create_workspace(documents.sparkSession).uri
    write_tokens(documents, uri, vocabulary)
    return read_tokens(documents.sparkSession, uri)


def token_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token ids and return each one's offset, token count and checksum."""

    @F.arrow_udf("bigint")
    def checksum(token_ids: pa.Array) -> pa.Array:
        little_endian = (ids.values.to_numpy().astype("<u4") for ids in token_ids)
        return pa.array(map(zlib.crc32, little_endian), pa.int64())

    stored = tokenize_documents(read_table(spark, data_dir, "documents"))
    return stored.select(
        "doc_id", "start", "n_tokens", checksum("token_ids").alias("ids_crc32")
    )
