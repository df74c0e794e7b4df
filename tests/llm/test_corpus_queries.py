"""Tests for the named corpus queries and the pipeline, on stored and empty tables."""

import os
import re
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.builders import read_input_rows
from tests.compare import assert_same_rows, records, to_sorted_tuples
from tests.llm.texts import (
    EDGE_CASE_DOCUMENTS,
    make_document,
    prose,
    with_clashing_columns,
)
from ticklake.llm import sql
from ticklake.llm.corpus import SCHEMAS, read_table
from ticklake.llm.decontamination import benchmark_contamination
from ticklake.llm.language_id import document_languages
from ticklake.llm.line_dedup import without_boilerplate
from ticklake.llm.lm_scoring import language_model_scores
from ticklake.llm.mixing import source_mix
from ticklake.llm.quality_rules import quality_verdicts
from ticklake.llm.simhash import near_duplicate_groups
from ticklake.llm.token_shards import token_checksums
from ticklake.llm.url_filter import url_verdicts
from ticklake.sources.storage import materialise

JVM_ONLY_QUERIES = [benchmark_contamination, source_mix, url_verdicts, quality_verdicts]
OTHER_QUERIES = [
    document_languages,
    token_checksums,
    near_duplicate_groups,
    without_boilerplate,
]


@pytest.fixture(scope="module")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


def write_tables(target_dir: Path, schema_dir: str, **rows_by_table: list[dict]) -> str:
    for name in SCHEMAS:
        table = pa.Table.from_pylist(
            rows_by_table.get(name, []), pq.read_schema(f"{schema_dir}/{name}.parquet")
        )
        pq.write_table(table, target_dir / f"{name}.parquet")
    return str(target_dir)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (benchmark_contamination, sql.BENCHMARK_HITS),
        (without_boilerplate, sql.TEXTS_WITHOUT_BOILERPLATE),
    ],
    ids=["benchmark_contamination", "without_boilerplate"],
)
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        assert_same_rows(
            query(spark, data_dir), connection.sql(statement).to_arrow_table()
        )


@pytest.mark.parametrize(
    "query",
    [*JVM_ONLY_QUERIES, *OTHER_QUERIES, language_model_scores, corpus_pipeline.run],
)
def test_empty_input_returns_empty_result(spark, small_dir, tmp_path, query):
    assert query(spark, write_tables(tmp_path, small_dir)).toArrow().num_rows == 0


@pytest.mark.parametrize("query", JVM_ONLY_QUERIES)
def test_plans_have_no_python_udfs_or_non_equi_joins(
    spark, small_dir, query, monkeypatch
):
    df_class, plans = type(spark.range(0)), []
    original_write = df_class.write.fget

    def capture_plan(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_write(df)

    monkeypatch.setattr(df_class, "write", property(capture_plan))
    capture_plan(query(spark, small_dir))
    assert not re.search(
        "Python|InPandas|InArrow|CartesianProduct|NestedLoop", "".join(plans)
    )


def test_identifies_language_of_held_out_documents(spark, data_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_input_rows(data_dir, "documents")
    }
    predictions = [
        row for row in records(document_languages(spark, data_dir)) if row["held_out"]
    ]
    assert {row["doc_id"] for row in predictions} == {
        doc_id for doc_id in labels if zlib.crc32(b"%d" % doc_id) % 4 == 2
    }
    assert (
        np.mean([row["lang_pred"] == labels[row["doc_id"]] for row in predictions])
        > 0.98
    )


def test_model_beats_unigram_baseline_on_held_out_documents(spark, small_dir):
    scored = [
        row
        for row in records(language_model_scores(spark, small_dir))
        if row["held_out"]
    ]
    assert np.mean([row["score"] > row["base_score"] for row in scored]) > 0.85


def test_quality_verdicts_match_labels(spark, data_dir):
    verdicts_by_id = {
        row["doc_id"]: row for row in records(quality_verdicts(spark, data_dir))
    }
    joined = [
        verdicts_by_id[row["doc_id"]] | row
        for row in read_input_rows(data_dir, "labels")
    ]
    assert (
        np.mean(
            [row["kept"] == row["quality"] for row in joined if row["n_words"] >= 50]
        )
        > 0.99
    )


def test_checksums_match_unchunked_tokenization(spark, small_dir):
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    texts = sorted(
        (row["doc_id"], row["text"]) for row in read_input_rows(small_dir, "documents")
    )
    encoded = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for _, text in texts
    ]
    assert to_sorted_tuples(token_checksums(spark, small_dir)) == [
        (doc_id, offset, len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        for (doc_id, _), token_ids, offset in zip(
            texts, encoded, accumulate(map(len, encoded), initial=0)
        )
    ]


def test_pipeline_applies_every_stage(spark, small_dir, tmp_path):
    rows = [
        make_document(1, f"Home | News\n{prose(1, 900)}"),
        make_document(2, prose(1, 900) + " More."),
        make_document(3, "spam " * 99),
        make_document(4, f"{prose(4)} {prose(5, 20)}"),
    ]
    items = [{"item_id": 1, "text": prose(5, 20)}]
    input_dir = write_tables(
        tmp_path, small_dir, documents=rows + EDGE_CASE_DOCUMENTS, benchmark=items
    )

    docs, id_counts_by_stage = (
        with_clashing_columns(read_table(spark, input_dir, "documents")),
        [],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes, docs = docs.dtypes, materialise(stage(spark, docs, input_dir))
        assert docs.dtypes == input_dtypes
        id_counts_by_stage.append(
            Counter(doc_id for (doc_id,) in to_sorted_tuples(docs, "doc_id"))
        )
    cleaned, deduplicated, decontaminated, mixed = id_counts_by_stage
    assert cleaned == Counter(
        [1, 2, 4, 105, 106, 108, 108, 109, 109, None, None, -(2**63)]
    )
    assert cleaned - deduplicated == Counter(
        [2, 108]
    ) and deduplicated - decontaminated == Counter([4])
    assert (
        mixed.keys() <= decontaminated.keys() and mixed.total() > decontaminated.total()
    )
    assert set(to_sorted_tuples(docs.where("doc_id = 1"), "text")) == {(prose(1, 900),)}
    assert (
        Counter(row["doc_id"] for row in records(corpus_pipeline.run(spark, input_dir)))
        == mixed
    )
