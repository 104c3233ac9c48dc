"""Tests for URL filtering rules and host reputation."""

import math

import numpy as np
import pytest

from credit_signals.llm import queries
from credit_signals.llm.url_filter import DEFAULT_PRIOR, filter_urls, host_reputation
from tests.llm.conftest import with_conflicting_columns
from tests.support.compare import assert_same_rows

PAGES = "page_id long, url string"
OUTCOMES = "page_id long, bad boolean"


def test_longest_matching_rule_applies_to_edge_case_urls(table):
    cases = [
        (
            "http://WWW.Example.ORG/es/1?q=/x",
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "https://example.org/en/17#top",
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        ("https://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("https://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("https://example.org?/es/", "example.org", "", None, "allow"),
        (
            "://com/de/http://example.org/",
            "com",
            "/de/http://example.org/",
            "com/de/",
            "block",
        ),
        ("x://É.telecom/de/\n", "É.telecom", "/de/\n", None, "allow"),
        ("http://example.com:80/de/", "example.com:80", "/de/", None, "allow"),
        (
            f"http://{'a.' * 50_000}com/fr/",
            f"{'a.' * 50_000}com",
            "/fr/",
            "com/fr/",
            "allow",
        ),
        ("example.org/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = with_conflicting_columns(
        table(
            PAGES, [(n if case[0] else None, case[0]) for n, case in enumerate(cases)]
        )
    )
    result_df = filter_urls(
        pages_df, table(OUTCOMES, [(None, True), (4, None)]), queries.URL_RULES
    )
    assert_same_rows(
        result_df.select("host", "path", "rule", "verdict"),
        [case[1:] for case in cases],
    )


def test_host_verdict_uses_own_labels_and_falls_back_to_parent_domain(
    table, nothing_fits
):
    host_counts = {
        f"{subdomain}.good{n}.com": (20, 1) for n in range(6) for subdomain in "ab"
    }
    host_counts |= {
        "a.spam.co.uk": (30, 29),
        "b.spam.co.uk": (30, 28),
        "new.spam.co.uk:8080": (0, 0),
    }
    host_counts |= {
        "shop.co.uk": (30, 1),
        "hacked.good0.com": (60, 58),
        "unlucky.good1.com": (1, 1),
        "unheard.net": (0, 0),
    }
    labels = [
        (host, n < n_bad if n < n_labelled else None)
        for host, (n_labelled, n_bad) in host_counts.items()
        for n in range(n_labelled + 1)
    ]
    pages_df = table(
        PAGES, [(n, f"https://{host}/{n}") for n, (host, _) in enumerate(labels)]
    )
    result_rows = filter_urls(
        pages_df, table(OUTCOMES, [(n, is_bad) for n, (_, is_bad) in enumerate(labels)])
    ).collect()
    blocked_hosts = {row["host"] for row in result_rows if row["verdict"] == "block"}
    assert len(result_rows) == len(labels)
    assert blocked_hosts == {
        "a.spam.co.uk",
        "b.spam.co.uk",
        "new.spam.co.uk:8080",
        "hacked.good0.com",
    }


def test_shrinkage_is_applied_once_per_domain_level(table):
    pages_df = table(
        "host string, bad boolean",
        [("me@a.b.co.uk.:80", n < 3) for n in range(4)] + [("10.0.0.1", None)],
    )
    rate = global_rate = 3.5 / 5
    for _ in range(3):
        rate = (3 + DEFAULT_PRIOR * rate) / (4 + DEFAULT_PRIOR)
    expected = [
        (
            "b.co.uk",
            "co.uk",
            4,
            3,
            rate,
            math.sqrt(rate * (1 - rate) / (DEFAULT_PRIOR + 5)),
        ),
        (
            "10.0.0.1",
            "",
            0,
            0,
            global_rate,
            math.sqrt(global_rate * (1 - global_rate) / (DEFAULT_PRIOR + 1)),
        ),
    ]
    assert_same_rows(host_reputation(pages_df).drop("host"), expected)


def test_recovers_prior_strength_and_has_lower_mse_than_raw_rates(table):
    rng = np.random.default_rng(6)
    true_rates = rng.beta(2, 4, 1_500)
    rows = [
        (f"{n:04d}.example.com", bool(is_bad))
        for n, rate in enumerate(true_rates)
        for is_bad in rng.random(6) < rate
    ]
    hosts_pdf = (
        host_reputation(table("host string, bad boolean", rows))
        .orderBy("host")
        .toPandas()
    )
    estimates = hosts_pdf["bad_share"]
    assert (
        estimates * (1 - estimates) / hosts_pdf["deviation"] ** 2 - 7
    ).mean() == pytest.approx(2 + 4, rel=0.2)
    assert ((estimates - true_rates) ** 2).mean() < 0.6 * (
        (hosts_pdf["n_bad"] / 6 - true_rates) ** 2
    ).mean()
