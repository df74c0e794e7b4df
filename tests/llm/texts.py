"""Small corpora. All their texts are made up for the tests."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import create_df
from ticklake.llm.corpus import SCHEMAS

SYLLABLES = "ka lo mi ne ru sa ti vo an er in ul".split()

# Column names that the operators use internally but never add to their output.
CLASHING_NAMES = (
    *"key _key _KEY_ _found _record _report _words _text _copies".split(),
    *"words hash line position count root first weight n mask site a.b".split(),
)


def prose(seed: int, n_words: int = 80, syllables: list[str] = SYLLABLES) -> str:
    """Generate deterministic text with eight synthetic words per sentence."""
    rng = Random(seed)
    words = (
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )
    return " ".join(word + "." * (index % 8 == 7) for index, word in enumerate(words))


def make_document(doc_id, text, source="web", lang="en") -> dict:
    n_chars = None if text is None else len(text)
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": n_chars,
    }


def create_documents_df(
    spark: SparkSession, rows: Iterable[dict | str | None]
) -> DataFrame:
    """Create a documents DataFrame. String and None entries get their index as doc_id."""
    documents = (
        row if isinstance(row, dict) else make_document(n, row)
        for n, row in enumerate(rows)
    )
    return create_df(spark, SCHEMAS["documents"], documents)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CLASHING_NAMES, F.lit("extra")))


def assert_clashing_columns_kept(rows: list[dict]) -> None:
    assert rows and all(row[name] == "extra" for row in rows for name in CLASHING_NAMES)


LONG_TEXT = "\n".join(prose(seed, 40) for seed in range(1_000, 4_000))

EDGE_CASE_DOCUMENTS = [
    make_document(100, None, None, None),
    make_document(101, ""),
    make_document(102, " \t\n\r\x0b\x0c"),
    make_document(103, "One"),
    make_document(
        104, "ÉCOLE İİ ΣΑΣ e\u0301 no\u00a0break\x1cnor\u2003these 𝕆dd 😀 \x00 ~ a~b"
    ),
    make_document(105, "\n\n" + prose(105) + "\r\n\n", source=""),
    make_document(106, LONG_TEXT),
    make_document(107, "x" * 100_000),
    *[make_document(108, prose(108))] * 2,
    make_document(109, prose(109)),
    make_document(109, prose(110)),
    make_document(None, prose(111), None),
    make_document(None, prose(112)),
    make_document(-(2**63), prose(113)),
]
