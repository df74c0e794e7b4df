"""Extract article text with a linear-chain conditional random field over a page's leaf blocks.

The CRF has four states: article, and boilerplate before, inside and after it. This lets it learn
that an article continues after an advert, but rarely after the first reader comment. Executors
extract training features from a bounded sample of labelled pages, and then decode all pages
map-side, without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from difflib import SequenceMatcher
from itertools import compress
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.llm.columns import sanitize_text, with_struct_fields
from ticklake.llm.crf import ChainCrf, SequenceItem
from ticklake.llm.html_blocks import Page
from ticklake.llm.html_features import N_TRANSITION_TYPES, block_features
from ticklake.llm.tasks import rebatch_by_text_size

BLOCK_SEPARATOR = "\n\n"
_STATES = _ARTICLE, _BEFORE, _INSIDE, _AFTER = range(4)
_NON_ARTICLE_FEATURES = frozenset(("under comments", "under furniture", "links=4"))


@dataclass(frozen=True)
class ArticleExtractor:
    crf: ChainCrf

    @classmethod
    def learn(cls, labelled_df: DataFrame, max_pages: int = 2000) -> Self:
        """Train on at most `max_pages` distinct pages, each with `html` and its article `text`.

        `text` must hold the article's blocks in the format `extract` returns. Rows with a null in
        either column are ignored. With no training data, all visible text is treated as article.
        """

        @F.arrow_udf("array<struct<features array<string>, link int, state int>>")
        def build_examples(htmls: pa.Array, texts: pa.Array) -> pa.Array:
            block_fields = {
                "features": pa.list_(pa.string()),
                "link": pa.int32(),
                "state": pa.int32(),
            }
            examples = map(_label_blocks, htmls.to_pylist(), texts.to_pylist())
            return pa.array(examples, pa.list_(pa.struct(block_fields)))

        sample_df = sample_pages(labelled_df.select("html", "text").dropna(), max_pages)
        pages = (
            sample_df.select(build_examples(sanitize_text("html"), sanitize_text()))
            .toArrow()[0]
            .to_pylist()
        )
        sequences = [
            [SequenceItem(block["features"], block["link"]) for block in page]
            for page in pages
        ]
        states = [[block["state"] for block in page] for page in pages]
        return cls(ChainCrf.fit(sequences, states, len(_STATES), N_TRANSITION_TYPES))

    def extract(self, pages: DataFrame) -> DataFrame:
        """Extract the article from `html` into `text`, with blocks separated by a blank line.

        The text is empty if the page is null, empty or has no article. Long pages are not
        truncated. All rows and other columns are preserved; an existing `text` is overwritten.
        """

        @F.arrow_udf("string")
        def extract_articles(htmls: pa.Array) -> pa.Array:
            return pa.array(self._articles(htmls), pa.string())

        return with_struct_fields(
            pages, F.struct(extract_articles(sanitize_text("html")).alias("text"))
        )

    def _articles(self, htmls: pa.Array) -> Iterator[str]:
        for batch in rebatch_by_text_size(
            [pa.record_batch({"text": htmls})], n_bytes=1 << 18
        ):
            pages = [Page(html) for html in batch["text"].to_pylist()]
            for page, states in zip(
                pages, self.crf.decode([*map(block_features, pages)])
            ):
                blocks = compress(page.blocks, states == _ARTICLE)
                yield BLOCK_SEPARATOR.join(block.text for block in blocks)


def sample_pages(pages: DataFrame, n_pages: int) -> DataFrame:
    """Sample the `n_pages` distinct pages with the smallest hashes, sorting only the hashes."""
    digest = F.xxhash64("html")
    smallest_hashes_df = (
        pages.select(digest.alias("digest")).distinct().orderBy("digest").limit(n_pages)
    )
    (threshold,) = smallest_hashes_df.agg(F.max("digest")).first()
    return pages.filter(digest <= F.lit(threshold)).dropDuplicates(["html"])


def label_by_markup(pages: DataFrame) -> DataFrame:
    """Return weakly labelled pages: those whose single `article` element contains the headline.

    `text` is that element's content, excluding link-only blocks and parts marked as boilerplate.
    """

    def extract_from_markup(html: str) -> str:
        page = Page(html)
        article_features = {
            index: features
            for index, (features, _) in enumerate(block_features(page))
            if "in article" in features and _NON_ARTICLE_FEATURES.isdisjoint(features)
        }
        spans = (
            range(element.first, element.end)
            for element in page.elements
            if element.tag == "article"
        )
        has_headline = any(
            "from headline=0" in features for features in article_features.values()
        )
        if has_headline and any(
            min(article_features) in span and max(article_features) in span
            for span in spans
        ):
            return BLOCK_SEPARATOR.join(
                page.blocks[index].text for index in article_features
            )
        return ""

    @F.arrow_udf("string")
    def extract_articles(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [extract_from_markup(html.as_py()) for html in htmls], pa.string()
        )

    labelled_df = with_struct_fields(
        pages, F.struct(extract_articles(sanitize_text("html")).alias("text"))
    )
    return labelled_df.filter(F.col("text") != "")


def _label_blocks(html: str, text: str) -> list[tuple]:
    page = Page(html)
    return [
        (*item, state)
        for item, state in zip(block_features(page), _align_block_states(page, text))
    ]


def _align_block_states(page: Page, text: str) -> list[int]:
    """Assign a state to each block by aligning the page with its article text."""
    target_blocks = [" ".join(block.split()) for block in text.split(BLOCK_SEPARATOR)]
    matcher = SequenceMatcher(
        None, [block.text for block in page.blocks], target_blocks
    )
    article_indices = {
        i
        for match in matcher.get_matching_blocks()
        for i in range(match.a, match.a + match.size)
    }
    first = min(article_indices, default=len(page.blocks))
    last = max(article_indices, default=0)
    return [
        (
            _ARTICLE
            if i in article_indices
            else _BEFORE if i < first else _AFTER if i > last else _INSIDE
        )
        for i in range(len(page.blocks))
    ]
