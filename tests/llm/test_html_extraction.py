"""Tests for HTML block segmentation, the linear-chain CRF and article extraction."""

from itertools import pairwise, product
from random import Random

import numpy as np
import pytest

from tests.builders import create_df
from tests.compare import records, to_sorted_tuples
from tests.llm.texts import assert_clashing_columns_kept, prose, with_clashing_columns
from ticklake.llm.crf import ChainCrf, SequenceItem
from ticklake.llm.html_blocks import Page
from ticklake.llm.html_extraction import ArticleExtractor, label_by_markup, sample_pages

LABELLED_SCHEMA = "html string, text string"


def labelled_page(seed: int) -> tuple[str, str]:
    """Generate a synthetic HTML page without semantic tags, along with its article text."""
    rng = Random(seed)

    def generate_texts(max_count: int) -> list[str]:
        sizes = rng.choices(range(2, 60), k=rng.randint(1, max_count))
        return [prose(rng.getrandbits(30), size) for size in sizes]

    def generate_section(css_class: str, template: str, max_count: int) -> str:
        inner_html = "".join(map(template.format, generate_texts(max_count)))
        return rng.choice((f'<div class="{css_class}">{inner_html}</div>',) * 3 + ("",))

    title = prose(seed, 5)
    intro = generate_texts(4)
    body = generate_texts(4)
    paragraphs = ("".join(map("<p>{}".format, texts)) for texts in (intro, body))
    article = f"<div><h1>{title}</h1>{generate_section('ad-slot', '<p>{}</p>', 1).join(paragraphs)}</div>"
    footer = generate_section("userComments", "<p>{}</p>", 6) + generate_section(
        "x2", "<p>© {}</p>", 1
    )
    menu = generate_section("x1", "<li><a href=/>{}</a>", 4)
    return menu + article + footer, "\n\n".join([title, *intro, *body])


@pytest.fixture(scope="module")
def extractor(spark) -> ArticleExtractor:
    pages = [
        *map(labelled_page, range(120)),
        (None, "text"),
        ("<p>html</p>", None),
        ("", ""),
    ]
    return ArticleExtractor.learn(create_df(spark, LABELLED_SCHEMA, pages * 2))


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<P>A <b>bo</b>ld\n\t word<p>Next", ["A bold word", "Next"]),
        ("a&nbsp;&amp;amp;&#x1F600;&copy &bogus; 1 < 2", ["a &amp;😀© &bogus; 1 < 2"]),
        ("one<br>line<br> <BR/>two<hr>three", ["one line", "two", "three"]),
        ('<script>a="</p>"</script ><style>p{}</style><title>T</title>seen', ["seen"]),
        (
            '<!DOCTYPE html><!-- <p>no --><![junk]><div title="a > b">seen</div>',
            ["seen"],
        ),
        (
            "<svg/>a<select><option>b</select></span></div>c<!-- unclosed <p>d",
            ["a", "c"],
        ),
        ("<div>before<p>in</p>after</div><a href='cut", ["before", "in", "after"]),
        (f"&#{'9' * 5_000};", ["\ufffd"]),
    ],
    ids=lambda value: str(value)[:20],
)
def test_splits_malformed_html_into_blocks(html, blocks):
    assert [block.text for block in Page(html).blocks] == blocks


def test_viterbi_finds_highest_scoring_path():
    rng = np.random.default_rng(0)
    crf = ChainCrf(
        {"a": 0, "b": 1}, rng.normal(size=(2, 3)), rng.normal(size=(2, 3, 3))
    )
    features = [["a", "b", "ab", "", "b"], [], ["b"], ["ax", "a", "a"]]
    sequences = [
        [SequenceItem(item_features, i % 2) for i, item_features in enumerate(row)]
        for row in features
    ]

    def score_path(items: list[SequenceItem], path: tuple[int, ...]) -> float:
        feature_states = [
            (name, state) for item, state in zip(items, path) for name in item.features
        ]
        emission_score = sum(
            crf.weights[crf.numbers[name], state]
            for name, state in feature_states
            if name != "x"
        )
        transitions = zip(items[1:], pairwise(path))
        return emission_score + sum(
            crf.transitions[item.link][states] for item, states in transitions
        )

    for items, path in zip(sequences, crf.decode(sequences), strict=True):
        best_score = max(
            score_path(items, candidate)
            for candidate in product(range(3), repeat=len(items))
        )
        assert score_path(items, tuple(path)) == pytest.approx(best_score)


def test_crf_learns_state_transitions():
    sequences = [[*map(SequenceItem, "s" + "x" * n)] for n in (*range(1, 9), 19)]
    states = [[i % 2 for i in range(len(items))] for items in sequences]
    (path,) = ChainCrf.fit(sequences[:-1], states[:-1], n_states=2).decode(
        sequences[-1:]
    )
    assert path.tolist() == [0, 1] * 10


def test_extracts_articles_from_unseen_pages(spark, extractor):
    pages_df = create_df(
        spark, "html string, wanted string", map(labelled_page, range(1_000, 1_100))
    )
    extracted = records(extractor.extract(pages_df))
    assert sum(row["text"] == row["wanted"] for row in extracted) >= 97


def test_extracts_edge_case_pages_without_truncation(spark, extractor):
    lines = [prose(n, 12) for n in range(5_000)]
    long_html = (
        "<div><h1>" + "</h1><p>".join(lines[:2]) + "<p><b>" + "<p><b>".join(lines[2:])
    )
    rows = [
        (None, ""),
        ("", ""),
        ("<div>" * 20_000, ""),
        *[(long_html, "\n\n".join(lines))] * 2,
    ]
    pages_df = with_clashing_columns(
        create_df(spark, "html string, wanted string", rows)
    )
    extracted = records(extractor.extract(pages_df))
    assert [row["text"] == row["wanted"] for row in extracted] == [True] * len(rows)
    assert_clashing_columns_kept(extracted)


def test_untrained_extractor_keeps_all_text(spark):
    untrained = ArticleExtractor.learn(create_df(spark, LABELLED_SCHEMA, []))
    pages_df = create_df(spark, LABELLED_SCHEMA, [("<nav>a</nav><p>b", "gives way")])
    assert to_sorted_tuples(untrained.extract(pages_df), "text") == [("a\n\nb",)]


def test_derives_labels_from_semantic_markup(spark):
    semantic_html = (
        "<nav>a</nav><article><h1>T</h1><aside>b</aside><p>Long enough text</article>"
    )
    pages_df = create_df(
        spark,
        "html string",
        [(semantic_html,), (semantic_html,), ("<p>unmarked",), (None,)],
    )
    assert (
        to_sorted_tuples(label_by_markup(pages_df), "text")
        == [("T\n\nLong enough text",)] * 2
    )
    assert [sample_pages(pages_df, size).count() for size in (2, 9)] == [2, 3]
