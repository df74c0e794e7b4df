"""Tests for writing and reading token shards."""

import os
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.compare import rank, records
from tests.llm.texts import (
    EDGE_CASE_DOCUMENTS,
    assert_clashing_columns_kept,
    make_document,
    create_documents_df,
    prose,
    with_clashing_columns,
)
from ticklake.llm.token_shards import (
    ShardLayout,
    Vocabulary,
    WordEncoder,
    read_tokens,
    write_tokens,
)


def make_vocabulary(name: str, by_word: bool) -> Vocabulary:
    return Vocabulary(
        str(Path(os.environ["TOKENIZER_DIR"], name)), end_id=1, by_word=by_word
    )


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_token_ids_round_trip_in_order_and_match_tokenizer(
    spark, tmp_path, name, by_word
):
    session = spark.newSession()
    # AQE would otherwise coalesce these small shards into one partition.
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [*EDGE_CASE_DOCUMENTS, make_document(7, "It's 2026!<|endoftext|>A \u0301b")]
    rows += [make_document(n * 37 % 101, prose(n, n)) for n in range(60)]
    documents_df = with_clashing_columns(
        create_documents_df(session, rows)
    ).withColumns({"original": F.col("text"), "start": F.lit("gives way")})
    write_tokens(documents_df, str(tmp_path), make_vocabulary(name, by_word))

    stored = sorted(
        records(read_tokens(session, str(tmp_path))), key=lambda row: row["start"]
    )
    assert [row["doc_id"] for row in stored] == sorted(
        (row["doc_id"] for row in rows), key=rank
    )
    starts = accumulate((row["n_tokens"] for row in stored), initial=0)
    tokenizer = Tokenizer.from_file(make_vocabulary(name, by_word).path)
    for row, start in zip(stored, starts):
        ids = [
            *tokenizer.encode(row["original"] or "", add_special_tokens=False).ids,
            1,
        ]
        assert (row["token_ids"], row["n_tokens"], row["start"]) == (
            ids,
            len(ids),
            start,
        )
    assert len({row["shard"] for row in stored}) > 1
    assert_clashing_columns_kept(stored)


@pytest.mark.parametrize("max_bytes", [0, 1 << 20])
def test_word_lookup_matches_full_text_encoding(max_bytes):
    encoder = WordEncoder(
        Path(make_vocabulary("word_bpe_49k.json", True).path).read_text(), max_bytes
    )
    edge_cases = st.sampled_from(
        [*"aJ.,!'s~| \n\x1c\x85\u00a0\u030cΣ1", "'ll", "<|endoftext|>"]
    )
    texts = st.lists(edge_cases | st.characters(codec="utf-8"), max_size=30).map(
        "".join
    )

    @settings(max_examples=300, deadline=None, database=None, derandomize=True)
    @given(st.lists(texts, min_size=1, max_size=4))
    def assert_encodings_match(batch: list[str]) -> None:
        ids, ends = encoder(pa.array(batch))
        expected = [
            encoder.tokenizer.encode(text, add_special_tokens=False).ids
            for text in batch
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, ends[:-1])
        ] == expected

    assert_encodings_match()


def test_parquet_layout_supports_predicate_pushdown_and_column_pruning(spark, tmp_path):
    layout = ShardLayout(row_group_bytes=64 << 10, page_bytes=8 << 10)
    documents_df = create_documents_df(spark, map(prose, range(1_000)))
    write_tokens(
        documents_df, str(tmp_path), make_vocabulary("word_bpe_49k.json", True), layout
    )

    (footer,) = map(pq.read_metadata, tmp_path.glob("tokens/*.parquet"))
    doc_ids, *_, token_ids = map(footer.row_group(0).column, range(footer.num_columns))
    assert footer.num_row_groups > 2
    assert (
        "DELTA_BINARY_PACKED" in doc_ids.encodings
        and "RLE_DICTIONARY" in token_ids.encodings
    )
    assert doc_ids.has_column_index and token_ids.has_offset_index

    filtered_df = (
        read_tokens(spark, str(tmp_path))
        .filter("doc_id = 500")
        .select("start", "source")
    )
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(doc_id,500)" in plan and "token_ids" not in plan
