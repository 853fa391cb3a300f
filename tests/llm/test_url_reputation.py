import random
import re

import numpy as np
from pyspark.sql import functions as F

from rollbook.llm.queries import URL_RULES, url_verdicts
from rollbook.llm.url_reputation import UrlRule, classify_urls
from tests.comparing import assert_rows_equal, read_table_rows

OUTCOMES_SCHEMA = "url string, bad boolean"


def reference_rule_verdict(url, rules):
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].encode().lower().decode(), match[2]) if match else ("", "")
    matching_rules = [
        rule
        for rule in rules
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    best_rule = max(
        matching_rules, key=lambda rule: (len(rule.name), rule.verdict), default=None
    )
    return (
        (host, path, best_rule.name, best_rule.verdict)
        if best_rule
        else (host, path, None, "allow")
    )


def test_longest_matching_rule_takes_precedence(table):
    # Synthetic test URLs.
    urls = [
        None,
        "",
        "example.org/es/",
        "x://",
        "http://example.org",
        "http://badexample.org/es/1",
        "a://.org/",
    ]
    urls += [
        "HTTP://WWW.Example.ORG/en/12?to=http://x.com/de/",
        "http://É.com/de/#/",
        "http://a.com:80/de/",
    ]
    urls += [
        "http://a.com/DE/",
        "http://a.com?/de/",
        "http://a.com/fr/\n",
        "ftp://" + "a." * 100_000 + "com/fr/",
    ]
    rules, urls = [*URL_RULES, UrlRule("block", "a.com", "/f")], urls * 2
    pages_df = table("url string", *((url,) for url in urls)).withColumns(
        {"host": F.lit(1), "bad_rate": F.lit(1)}
    )
    classified_df = classify_urls(pages_df, table(OUTCOMES_SCHEMA), rules).select(
        "url", "host", "path", "rule", "verdict"
    )
    assert_rows_equal(
        classified_df, [(url, *reference_rule_verdict(url, rules)) for url in urls]
    )
    assert classify_urls(table("url string"), table(OUTCOMES_SCHEMA)).count() == 0


def make_outcomes_df(table, host_counts):
    rows = [
        (f"http://{host}/{n}", n < n_bad)
        for host, (n_pages, n_bad) in host_counts.items()
        for n in range(n_pages)
    ]
    return table(
        OUTCOMES_SCHEMA, *rows, (None, True), ("http://www.site0.co.uk/", None)
    )


def make_pages_df(table, hosts):
    return table("url string", *((f"https://{host}/",) for host in hosts))


def reference_posteriors(counts):
    """Return each node's posterior (total, bad) pseudo-counts, keyed by its path from the root."""
    if () in counts:
        return {(): (counts[()][0] + 1, counts[()][1] + 0.5)}
    excess_dispersion = max_dispersion = 0
    for parent in {node[:-1] for node in counts}:
        siblings = [
            pair for node, pair in counts.items() if node[:-1] == parent and pair[0]
        ]
        if len(siblings) > 1:
            n_pages, n_bad = map(sum, zip(*siblings))
            variance = n_bad * (1 - n_bad / n_pages) / (n_pages - 1)
            dof = len(siblings) - 1
            excess_dispersion += (
                sum(n * (b / n - n_bad / n_pages) ** 2 for n, b in siblings)
                - variance * dof
            )
            max_dispersion += variance * (
                n_pages - sum(n * n for n, _ in siblings) / n_pages - dof
            )
    concentration = (
        min(max(max_dispersion / excess_dispersion - 1, 2), 200)
        if excess_dispersion > 0
        else 200
    )
    effective_counts = {
        node: np.array(pair) / (1 + (pair[0] - 1) / (concentration + 1))
        for node, pair in counts.items()
    }
    parent_posteriors = reference_posteriors(
        {
            node[:-1]: sum(
                effective_counts[s] for s in effective_counts if s[:-1] == node[:-1]
            )
            for node in effective_counts
        }
    )
    posteriors = {}
    for node, (n_pages, n_bad) in counts.items():
        weight, bad_weight = parent_posteriors[node[:-1]] - effective_counts[node]
        prior_weight = (
            1 / (1 / (weight + 1) + weight / (weight + 1) / (concentration + 1)) - 1
        )
        posteriors[node] = (
            prior_weight + n_pages,
            prior_weight * bad_weight / weight + n_bad,
        )
    return posteriors


def test_posteriors_and_lower_bounds_match_reference(table):
    rng, counts = random.Random(4), {}
    for suffix in ("com", "com.sg", "github.io", "junk"):
        suffix_rate = rng.uniform(0.1, 0.9)
        for domain in "abcdefgh":
            domain_rate = rng.betavariate(10 * suffix_rate, 10 * (1 - suffix_rate))
            for subdomain in "wxyz"[: rng.randint(1, 4)]:
                n_pages, host_rate = rng.choice([0, 1, 7, 60]), rng.betavariate(
                    9 * domain_rate, 9 * (1 - domain_rate)
                )
                counts[suffix, domain, subdomain] = n_pages, sum(
                    rng.random() < host_rate for _ in range(n_pages)
                )
    host_counts = {".".join(node[::-1]): pair for node, pair in counts.items()}
    expected = []
    for node, (weight, bad_weight) in reference_posteriors(counts).items():
        # The Wilson score interval bounds solve (rate - p)^2 = z^2 p (1 - p) / weight.
        bounds = np.roots(
            [
                weight + 1.645**2,
                -2 * bad_weight - 1.645**2,
                bad_weight * bad_weight / weight,
            ]
        )
        expected.append(
            (".".join(node[::-1]), float(bad_weight / weight), float(bounds.min()))
        )
    classified_df = classify_urls(
        make_pages_df(table, host_counts), make_outcomes_df(table, host_counts)
    )
    assert_rows_equal(
        classified_df.select("host", "bad_rate", "bad_rate_low"), expected
    )
    assert "Python" not in classified_df._jdf.queryExecution().executedPlan().toString()


def test_reputation_propagates_from_suffix_to_domain_to_host(table):
    # Synthetic (total pages, bad pages) counts per host.
    host_counts = {
        f"{subdomain}.site{n}.co.uk": (40, n % 3)
        for n in range(12)
        for subdomain in ("www", "blog")
    }
    host_counts |= {f"shop{n}.junk": (30, 29) for n in range(8)}
    host_counts |= {"a.spam.co.uk": (60, 58), "b.spam.co.uk:8080": (60, 59)}
    host_counts |= {
        "a.scam.co.uk": (90, 90),
        "once.site1.co.uk": (1, 1),
        "spam.github.io": (50, 50),
    }
    expected = {
        "a.spam.co.uk": "block",
        "new.scam.co.uk": "block",
        "once.site1.co.uk": "allow",
        "unknown.co.uk": "allow",
        "other.github.io": "allow",
        "10.0.0.1": "allow",
    }
    classified_rows = classify_urls(
        make_pages_df(table, [*expected, "unknown.junk"]),
        make_outcomes_df(table, host_counts),
    ).collect()
    assert expected.items() <= {(row.host, row.verdict) for row in classified_rows}
    rates = {row.host: row.bad_rate for row in classified_rows}
    assert (
        rates["unknown.co.uk"] < 0.3 < rates["10.0.0.1"] < 0.8 < rates["unknown.junk"]
    )


def test_single_bad_label_does_not_block_domain_and_good_labels_outweigh_domain_prior(
    table,
):
    host_counts = {f"www.site{n}.com": (20, 20 * (n % 5 < 2)) for n in range(50)} | {
        "www.once.com": (1, 1)
    }
    host_counts |= {
        "a.spam.com": (60, 58),
        "b.spam.com": (60, 59),
        "honest.spam.com": (30, 0),
    }
    expected = {
        "www.once.com": "allow",
        "new.once.com": "allow",
        "honest.spam.com": "allow",
        "a.spam.com": "block",
    }
    classified_df = classify_urls(
        make_pages_df(table, expected), make_outcomes_df(table, host_counts)
    )
    assert_rows_equal(classified_df.select("host", "verdict"), expected.items())


def test_url_verdicts_classifies_every_page(spark, medium):
    expected = [
        (row["page_id"], *reference_rule_verdict(row["url"], URL_RULES))
        for row in read_table_rows(medium, "pages")
    ]
    classified_rows = url_verdicts(spark, medium).collect()
    assert_rows_equal(
        [row[:4] for row in classified_rows], [row[:4] for row in expected]
    )
    assert_rows_equal(
        [row[:5] for row in classified_rows if row.rule],
        [row for row in expected if row[3]],
    )
    assert all(0 <= row.bad_rate_low < row.bad_rate < 1 for row in classified_rows)
