"""URL-based page filtering: static rules first, then an empirical Bayes host reputation score.

A host's bad-page rate has a beta prior centered on its registered domain's rate. Domains likewise shrink
toward their public suffix, and suffixes toward the corpus. Each level's prior strength is estimated from
the variance of its labelled outcomes. Counts are first aggregated bottom-up, with each host's or domain's
contribution limited by that strength, and priors are then propagated top-down. Each prior excludes the
child's own contribution and is weaker when the parent has less data. Only built-in functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.stages import stored
from rollbook.plans import measured

ALLOW, BLOCK = "allow", "block"

# Common second-level labels under country-code TLDs, as in co.uk. Every TLD is also a public suffix.
REGISTRY_LABELS = (
    "ac",
    "co",
    "com",
    "edu",
    "go",
    "gob",
    "gov",
    "mil",
    "ne",
    "net",
    "or",
    "org",
)
# Hosting services whose subdomains belong to different owners.
HOSTING_SUFFIXES = (
    "blogspot.com",
    "github.io",
    "gitlab.io",
    "herokuapp.com",
    "netlify.app",
    "wordpress.com",
)

_LEVELS = ("host", "domain", "suffix", "corpus")


class ShrinkageConfig(NamedTuple):
    """Settings for estimating priors and confidence bounds.

    The estimated prior strength, in pages, is clamped between `weakest` and `strongest`, and falls back to
    `weakest` at levels where it cannot be estimated. `z` is the z-score of the bound. `suffixes` lists
    public suffixes in addition to TLDs and country-code second-level domains.
    """

    weakest: float = 2.0
    strongest: float = 200.0
    z: float = 1.645
    suffixes: Sequence[str] = HOSTING_SUFFIXES


class UrlRule(NamedTuple):
    """An allow or block rule for URLs on a host or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """Extract the host between the first `://` and `/`, `?` or `#`, lowercasing A-Z; empty if absent."""
    host = F.regexp_extract(url, r"://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, ascii_uppercase, ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """Extract the path between the host and `?` or `#`; empty if the URL is null or has no `://`."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def compute_host_reputation(
    hosts: DataFrame,
    outcomes: DataFrame,
    shrinkage: ShrinkageConfig = ShrinkageConfig(),
) -> DataFrame:
    """Compute the posterior mean `bad_rate` and its lower bound `bad_rate_low` for each distinct `host`.

    `outcomes` has a `url` and a boolean `bad` per labelled page; rows without a host or an outcome are
    ignored. A host without labels falls back to its prior. The bound is the Wilson score lower bound on
    the posterior pseudo-counts.
    """
    labelled = outcomes.select(url_host(F.col("url")).alias("host"), "bad").filter(
        "host != ''"
    )
    nodes = stored(
        labelled.unionByName(hosts.select("host"), allowMissingColumns=True)
        .groupBy("host")
        .agg(
            F.count("bad").cast("double").alias("n"),
            F.count_if("bad").cast("double").alias("n_bad"),
        )
        .withColumns(
            {
                **_extract_domain_and_suffix(F.col("host"), shrinkage.suffixes),
                "corpus": F.lit(0),
            }
        )
    )
    hierarchy = []
    for level, parent in enumerate(_LEVELS[1:], 1):
        strength = _estimate_prior_strength(nodes, parent, shrinkage)
        # Pages within a node are correlated, so discount them to an effective sample size.
        nodes = nodes.withColumn("worth", (strength + 1) / (F.col("n") + strength))
        hierarchy.append((nodes, parent, strength))
        weighted_sums = (
            F.sum(F.col(name) * F.col("worth")).alias(name) for name in ("n", "n_bad")
        )
        nodes = stored(nodes.groupBy(*_LEVELS[level:]).agg(*weighted_sums))

    posterior = nodes.selectExpr(
        "corpus", "n + 1 AS weight", "n_bad + 0.5 AS bad_weight"
    )
    for nodes, parent, strength in reversed(hierarchy):
        prior_n = F.expr("weight - n * worth")
        prior_bad = F.expr("bad_weight - n_bad * worth")
        scale = strength / (prior_n + strength + 1)
        updated = {
            "weight": F.col("n") + prior_n * scale,
            "bad_weight": F.col("n_bad") + prior_bad * scale,
        }
        posterior = stored(
            nodes.join(posterior.select(parent, *updated), parent).withColumns(updated)
        )
    rate = F.col("bad_weight") / F.col("weight")
    lower_bound = _wilson_lower_bound(rate, F.col("weight"), shrinkage.z)
    return posterior.select(
        "host", rate.alias("bad_rate"), lower_bound.alias("bad_rate_low")
    )


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = 0.5,
    shrinkage: ShrinkageConfig = ShrinkageConfig(),
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict`, `bad_rate` and `bad_rate_low` to every row with a `url`.

    The longest matching rule applies, with block rules taking precedence on ties. If no rule matches, a page
    is blocked only when the lower bound of its host's bad rate exceeds `max_bad_rate`, so blocking requires
    evidence. A null or malformed URL gets an empty host and path and the global prior. Duplicate rows are
    preserved, and existing columns with these names are overwritten.
    """
    parsed = pages.withColumns(
        {"host": url_host(F.col("url")), "path": url_path(F.col("url"))}
    )
    reputation = measured(compute_host_reputation(parsed, outcomes, shrinkage))
    rule = _match_rule(rules)
    reputation_verdict = F.when(F.col("bad_rate_low") > max_bad_rate, BLOCK).otherwise(
        ALLOW
    )
    return (
        parsed.drop("bad_rate", "bad_rate_low")
        .join(reputation, "host", "left")
        .withColumns(
            {
                "rule": rule["name"],
                "verdict": F.coalesce(rule["verdict"], reputation_verdict),
            }
        )
    )


def _match_rule(rules: Sequence[UrlRule]) -> Column:
    host = F.concat(F.lit("."), "host")
    path = F.col("path")
    matched = F.when(
        F.lit(False), F.lit(None).cast("struct<name string, verdict string>")
    )
    for rule in sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    ):
        rule_struct = F.struct(
            F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
        )
        matched = matched.when(
            host.endswith(f".{rule.host}") & path.startswith(rule.path), rule_struct
        )
    return matched


def _extract_domain_and_suffix(
    host: Column, suffixes: Sequence[str]
) -> dict[str, Column]:
    """Extract the registered domain and public suffix. An IP address is treated as its own domain."""
    hostname = F.regexp_replace(host, r"^.*@|\.?(:[0-9]*)?$", "")
    n_labels = F.when(
        hostname.rlike(rf"(^|\.)({'|'.join(REGISTRY_LABELS)})\.[a-z]{{2}}$"), 2
    ).otherwise(1)
    for count in sorted({suffix.count(".") + 1 for suffix in suffixes}):
        n_labels = F.when(
            F.substring_index(hostname, ".", -count).isin(*suffixes), count
        ).otherwise(n_labels)
    is_ip_address = hostname.rlike(r"^([0-9.]+|\[.*\])$")

    def get_last_labels(count: Column) -> Column:
        return F.call_function("substring_index", hostname, F.lit("."), -count)

    return {
        "domain": F.when(is_ip_address, hostname).otherwise(
            get_last_labels(n_labels + 1)
        ),
        "suffix": F.when(is_ip_address, "[address]").otherwise(
            get_last_labels(n_labels)
        ),
    }


def _estimate_prior_strength(
    nodes: DataFrame, parent: str, shrinkage: ShrinkageConfig
) -> float:
    """Estimate prior strength by the method of moments, from the overdispersion among sibling nodes."""
    parent_stats = (
        nodes.filter("n > 0")
        .groupBy(parent)
        .agg(
            F.expr("count(*) - 1 AS freedom"),
            F.expr("sum(n_bad * n_bad / n) - pow(sum(n_bad), 2) / sum(n) AS between"),
            F.expr(
                "try_divide(sum(n_bad) * (1 - sum(n_bad) / sum(n)), sum(n) - 1) AS variance"
            ),
            F.expr("sum(n) - sum(n * n) / sum(n) AS reach"),
        )
    )
    moments = (
        "sum(`between` - variance * freedom)",
        "sum(variance * (reach - freedom))",
    )
    excess_variance, max_excess = (
        parent_stats.filter("freedom > 0").selectExpr(*moments).first()
    )
    if max_excess is None or max_excess < 1e-9:
        return shrinkage.weakest
    strength = (
        max_excess / excess_variance - 1 if excess_variance > 0 else shrinkage.strongest
    )
    return min(max(strength, shrinkage.weakest), shrinkage.strongest)


def _wilson_lower_bound(rate: Column, weight: Column, z: float) -> Column:
    margin = z * F.sqrt(weight * rate * (1 - rate) + z * z / 4)
    return (weight * rate + z * z / 2 - margin) / (weight + z * z)
