"""URL rules and host reputation. All addresses are made up for the tests."""

import pytest

from tests.builders import create_df
from tests.compare import records, to_sorted_tuples
from tests.llm.texts import assert_clashing_columns_kept, with_clashing_columns
from ticklake.llm.corpus import SCHEMAS
from ticklake.llm.url_filter import CRAWL_RULES, UrlFilter, join_page_labels

OUTCOMES_SCHEMA = "url string, bad boolean"

# Host -> (bad pages, total pages), for five mostly good domains and one mostly bad domain.
DOMAINS = {f"h{n}.good{d}.co.uk": (n % 3, 20) for n in range(6) for d in range(5)}
DOMAINS |= {f"h{n}.spam.co.uk": (19 - n % 2, 20) for n in range(6)}


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "http://WWW.Example.ORG/es/1?a=/": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12#x": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "x://com/de/\n://b/": ("com", "/de/\n://b/", "com/de/", "block"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "http://É.example.com:80/de/": ("É.example.com:80", "/de/", None, "allow"),
        f"http://a.com/fr/{'x' * 99_999}": (
            "a.com",
            f"/fr/{'x' * 99_999}",
            "com/fr/",
            "allow",
        ),
        **dict.fromkeys(("example.org/es/", "", None), ("", "", None, "allow")),
    }
    pages_df = with_clashing_columns(
        create_df(spark, "url string", [(url,) for url in expected] * 2)
    )
    classified = records(
        UrlFilter(CRAWL_RULES).judge(pages_df, create_df(spark, OUTCOMES_SCHEMA, []))
    )
    assert len(classified) == 2 * len(expected)
    assert_clashing_columns_kept(classified)
    for row in classified:
        assert (row["host"], row["path"], row["rule"], row["verdict"]) == expected[
            row["url"]
        ]


def classify_hosts(
    spark, label_counts: dict[str, tuple[int, int]], hosts
) -> dict[str, dict]:
    """Classify hosts, given the (bad pages, total pages) counts of each labelled host."""
    outcomes = [
        (f"http://{host}/{n}", n < n_bad)
        for host, (n_bad, n_pages) in label_counts.items()
        for n in range(n_pages)
    ]
    outcomes += [(None, True), (f"http://{min(label_counts)}/", None)]
    pages_df = create_df(spark, "url string", [(f"https://{host}/",) for host in hosts])
    classified = records(
        UrlFilter().judge(pages_df, create_df(spark, OUTCOMES_SCHEMA, outcomes))
    )
    assert all(0 < row["bad_rate_floor"] < row["bad_rate"] < 1 for row in classified)
    return {row["host"]: row for row in classified}


def test_hosts_with_few_labels_fall_back_to_registered_domain(spark):
    expected = {
        "user@new.spam.co.uk:8080": "block",
        "unlucky.good0.co.uk": "allow",
        "new.unknown.co.uk": "allow",
    }
    label_counts = DOMAINS | {"lucky.spam.co.uk": (0, 1), "unlucky.good0.co.uk": (2, 2)}
    classified = classify_hosts(spark, label_counts, [*expected, "lucky.spam.co.uk"])
    assert {host: classified[host]["verdict"] for host in expected} == expected
    assert (
        classified["unlucky.good0.co.uk"]["bad_rate"]
        < 0.5
        < classified["lucky.spam.co.uk"]["bad_rate"]
    )


def test_host_with_many_labels_uses_own_rate_without_dominating_domain(spark):
    expected = {
        "hacked.good1.co.uk": "block",
        "new.good1.co.uk": "allow",
        "10.0.0.1": "block",
    }
    label_counts = DOMAINS | {
        "hacked.good1.co.uk": (4_500, 5_000),
        "10.0.0.1": (60, 60),
    }
    classified = classify_hosts(spark, label_counts, expected)
    assert {host: row["verdict"] for host, row in classified.items()} == expected
    assert classified["hacked.good1.co.uk"]["bad_rate"] == pytest.approx(0.9, abs=0.01)
    assert classified["new.good1.co.uk"]["bad_rate"] < 0.3


@pytest.mark.parametrize(
    ("n_bad", "least", "most"), [((4, 5, 6), 0.5, 0.55), ((0, 10), 0.8, 1)]
)
def test_prior_strength_decreases_with_variance_between_hosts(
    spark, n_bad, least, most
):
    label_counts = {
        f"h{n}.example.com": (bad_count, 10) for n, bad_count in enumerate(n_bad * 10)
    }
    (result,) = classify_hosts(
        spark, label_counts | {"a.example.com": (5, 5)}, ["a.example.com"]
    ).values()
    assert least < result["bad_rate"] < most


def test_labels_are_joined_on_doc_id_in_url_path(spark):
    urls = [
        f"http://a7.com/{path}"
        for path in ("en/1.html", "2/?page=3", "3#1", "9" * 30, "")
    ]
    labels_df = create_df(
        spark, SCHEMAS["labels"], [(1, 0, None), (2, 1, 0), (3, 1, 1), (7, 0, 1)]
    )
    outcomes_df = join_page_labels(
        create_df(spark, "url string", [(url,) for url in urls]), labels_df
    )
    assert dict(to_sorted_tuples(outcomes_df)) == dict(zip(urls, (True, False, True)))
