"""URL filtering by static rules and by host reputation estimated from labelled pages.

A host's bad-page rate has a beta prior centred on the rate of its registered domain, whose prior is
centred on the rate of its suffix. The prior strength at each level is estimated from the labels
(empirical Bayes). A few bad pages are therefore not enough to block a host, and an unlabelled host
inherits its domain's reputation. Page counts are aggregated per host before any shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from statistics import NormalDist
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.llm.columns import ascii_lower, join_lookup, sanitize_text
from ticklake.llm.corpus import read_table
from ticklake.sources.storage import WorkFolder, materialise, scratch


class UrlRule(NamedTuple):
    """Matches URLs on a host or its subdomains whose path starts with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


CRAWL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)

# Common second-level suffixes of country-code TLDs, such as `co.uk` and `com.br`.
_COUNTRY_SUFFIX = r"(?:ac|co|com|edu|gov|ne|net|or|org)\.[a-z]{2}"
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_IP_ADDRESS = r"^(?:[0-9.]+|\[.*\])$"

_LEVELS = ("host", "domain", "suffix", "web")


@dataclass(frozen=True)
class UrlFilter:
    """Allows or blocks each `url` by the longest matching rule, falling back to host reputation.

    A host is blocked if its bad-page rate exceeds `max_bad_rate` with posterior probability
    `confidence`. With no labels, no host is blocked. Between rules of equal length, block wins.

    Prior strength, in pages, is clamped between `min_strength` and `max_strength`, and is
    `default_strength` if it cannot be estimated from the labels. `suffixes` adds two-label public
    suffixes, such as `github.io`.
    """

    rules: Sequence[UrlRule] = ()
    max_bad_rate: float = 0.5
    confidence: float = 0.95
    min_strength: float = 2.0
    default_strength: float = 10.0
    max_strength: float = 200.0
    suffixes: Sequence[str] = ()

    def judge(self, pages: DataFrame, labels: DataFrame) -> DataFrame:
        """Add `host`, `path`, `rule`, `verdict`, and the host's `bad_rate` and `bad_rate_floor`.

        `labels` has one row per labelled page, with its `url` and a `bad` flag. Rows missing either
        are ignored. A URL that is null or has no `://` gets an empty host and path, and is treated
        as an unknown host. URLs are never truncated. Each input row produces one output row,
        including duplicates, and other columns pass through.
        """
        parsed_pages = pages.withColumns({"host": _host(), "path": _url_part(2)})
        rule = self._fitting_rule()

        def build_verdict_columns(reputation: Column) -> dict[str, Column]:
            is_bad = reputation["bad_rate_floor"] > self.max_bad_rate
            return {
                "rule": rule["name"],
                "verdict": F.coalesce(
                    rule["verdict"], F.when(is_bad, "block").otherwise("allow")
                ),
                "bad_rate": reputation["bad_rate"],
                "bad_rate_floor": reputation["bad_rate_floor"],
            }

        return join_lookup(
            parsed_pages,
            F.col("host"),
            self._reputations(parsed_pages, labels),
            build_verdict_columns,
        )

    def _fitting_rule(self) -> Column:
        def match_rule(rule: UrlRule) -> Column:
            host_matches = F.concat(F.lit("."), "host").endswith(f".{rule.host}")
            name = F.lit(rule.host + rule.path)
            verdict = F.lit(rule.verdict)
            rule_struct = F.struct(name.alias("name"), verdict.alias("verdict"))
            return F.when(
                host_matches & F.col("path").startswith(rule.path), rule_struct
            )

        ranked = sorted(
            self.rules, key=lambda r: (-len(r.host + r.path), r.verdict != "block", r)
        )
        no_match = F.lit(None).cast("struct<name: string, verdict: string>")
        return F.coalesce(*map(match_rule, ranked), no_match)

    def _reputations(self, pages: DataFrame, labels: DataFrame) -> DataFrame:
        """Return each host in `pages` as `key`, with its posterior mean and lower bound."""
        counts = (
            labels.select(_host().alias("host"), F.col("bad").cast("double"))
            .filter((F.col("host") != "") & F.isnotnull("bad"))
            .groupBy("host")
            .agg(F.count("*").cast("double").alias("n"), F.sum("bad").alias("n_bad"))
        )
        with scratch(pages.sparkSession) as folder:
            levels, global_rate = self._evidence(self._with_ancestors(counts), folder)
            hosts = self._with_ancestors(pages.select("host").distinct())
            hosts = hosts.withColumn("bad_rate", F.lit(global_rate))
            for level, level_counts, strength in reversed(levels):
                weight = F.coalesce("n", F.lit(0.0)) + strength
                n_bad = F.coalesce("n_bad", F.lit(0.0)) + strength * F.col("bad_rate")
                hosts = hosts.join(
                    level_counts.select(level, "n", "n_bad"), level, "left"
                ).select(
                    *_LEVELS, (n_bad / weight).alias("bad_rate"), weight.alias("weight")
                )
            lower_bound = _beta_lower_bound(
                F.col("bad_rate"), F.col("weight"), self.confidence
            )
            return materialise(
                hosts.select(
                    F.col("host").alias("key"),
                    "bad_rate",
                    lower_bound.alias("bad_rate_floor"),
                )
            )

    def _evidence(
        self, counts: DataFrame, folder: WorkFolder
    ) -> tuple[list[tuple[str, DataFrame, float]], float]:
        """Return (name, counts, prior strength) for each level from host up, and the global rate.

        A child's contribution to its parent is limited by the prior strength, however many pages it
        has. This stops one large host from dominating a domain, or one domain a suffix.
        """
        levels = []
        for depth, (level, parent) in enumerate(pairwise(_LEVELS), start=1):
            counts = materialise(counts, folder)
            strength = self._prior_strength(counts, parent)
            levels.append((level, counts, strength))
            counts = counts.groupBy(*_LEVELS[depth:]).agg(
                *(
                    F.sum(F.col(name) * _discount(strength)).alias(name)
                    for name in ("n", "n_bad")
                )
            )
        n, n_bad = counts.select("n", "n_bad").first() or (0.0, 0.0)
        return levels, (n_bad + 1) / (n + 2)

    def _prior_strength(self, counts: DataFrame, parent: str) -> float:
        """Estimate beta-binomial prior strength by the method of moments (Kleinman, JASA 1973).

        Greater overdispersion among siblings gives a weaker prior. Weights saturate with sample
        size, so that one large sibling does not dominate the estimate.
        """
        n, rate = F.col("n"), F.col("n_bad") / F.col("n")
        weight = n * _discount(self.default_strength)
        total_weight = F.sum(weight)
        mean = F.sum(weight * rate) / total_weight
        scatter = F.sum(weight * rate**2) - total_weight * mean**2
        variance = mean * (1 - mean)
        binomial_scatter = variance * (
            F.sum(weight / n) - F.sum(weight**2 / n) / total_weight
        )
        max_scatter = variance * (total_weight - F.sum(weight**2) / total_weight)
        parent_stats = counts.groupBy(parent).agg(
            (scatter - binomial_scatter).alias("excess"),
            (max_scatter - binomial_scatter).alias("most"),
        )
        excess, max_excess = parent_stats.agg(F.sum("excess"), F.sum("most")).first()
        if max_excess is None or max_excess < 1:
            return self.default_strength
        correlation = max(excess / max_excess, 1 / (self.max_strength + 1))
        return max(1 / correlation - 1, self.min_strength)

    def _with_ancestors(self, hosts: DataFrame) -> DataFrame:
        """Add the registered `domain` and the `suffix`. An IP address is its own domain."""
        hostname = F.regexp_replace("host", r"(?s)^.*@|\.?(?::[0-9]*)?\z", "")
        last_two = F.substring_index(hostname, ".", -2)
        is_suffix = last_two.rlike(f"^{_COUNTRY_SUFFIX}$") | last_two.isin(
            *self.suffixes
        )

        def last_labels(n: int) -> Column:
            longer, shorter = (
                F.substring_index(hostname, ".", -count) for count in (n + 1, n)
            )
            return F.when(is_suffix, longer).otherwise(shorter)

        is_ip_address = hostname.rlike(_IP_ADDRESS)
        return hosts.withColumns(
            {
                "domain": F.when(is_ip_address, hostname).otherwise(last_labels(2)),
                "suffix": F.when(is_ip_address, "0").otherwise(last_labels(1)),
                "web": F.lit(True),
            }
        )


def _discount(strength: float) -> Column:
    """Return the factor converting a child's `n` pages to its effective sample size."""
    return (strength + 1) / (strength + F.col("n"))


def _url_part(group: int) -> Column:
    return F.regexp_extract(sanitize_text("url"), _HOST_AND_PATH, group)


def _host() -> Column:
    return ascii_lower(_url_part(1))


def _beta_lower_bound(mean: Column, weight: Column, confidence: float) -> Column:
    """Return the Wilson approximation to a beta variable's one-sided `confidence` lower bound."""
    z2_over_n = NormalDist().inv_cdf(confidence) ** 2 / (weight + 1)
    margin = F.sqrt(z2_over_n * mean * (1 - mean) + z2_over_n**2 / 4)
    return (mean + z2_over_n / 2 - margin) / (1 + z2_over_n)


def join_page_labels(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each labelled page's `url` and a `bad` flag, set if it is low quality or toxic.

    The join key is the document id at the end of the URL path, as in `/en/25.html`.
    """
    doc_id = F.regexp_extract(_url_part(2), r"/([0-9]+)(?:\.html?|/)?$", 1).try_cast(
        "long"
    )
    labelled = pages.select("url", doc_id.alias("doc_id")).join(labels, "doc_id")
    return labelled.select(
        "url", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by the crawl rules, falling back to host reputation."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    page_labels = join_page_labels(pages, read_table(spark, data_dir, "labels"))
    return UrlFilter(CRAWL_RULES).judge(pages, page_labels).drop("url")
