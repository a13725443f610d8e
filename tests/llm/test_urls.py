"""Tests for host reputation using synthetic crawl data."""

import numpy as np

from termwise.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    estimate_host_reputation,
    is_junk_page,
    classify_urls,
)
from termwise.sources.scratch import create_literal_table
from tests.support import assert_same_rows, settings


def make_labelled_urls_df(spark, counts):
    rows = [
        (f"http://{host}/", i < bad_pages)
        for host, (bad_pages, total_pages) in counts.items()
        for i in range(total_pages)
    ]
    return create_literal_table(
        spark,
        [*rows, (None, None), ("http://spam.co.uk/", None)],
        "url string, bad boolean",
    )


def test_shrinkage_reduces_error_and_lower_bound_covers_true_rate(spark):
    rng = np.random.default_rng(4)
    domain_rates = rng.beta(2, 4, 30)
    true_rates = {
        f"h{n}.d{d}.com": rng.beta(30 * p, 30 * (1 - p))
        for d, p in enumerate(domain_rates)
        for n in range(15)
    }
    counts = {
        host: (int(rng.binomial(5, rate)), 5) for host, rate in true_rates.items()
    }
    estimates = [
        row
        for row in estimate_host_reputation(
            make_labelled_urls_df(spark, counts)
        ).collect()
        if row.host in true_rates
    ]
    shrinkage_mse = np.mean(
        [(row.bad_rate - true_rates[row.host]) ** 2 for row in estimates]
    )
    assert (
        shrinkage_mse
        < np.mean(
            [
                (row.bad_pages / row.pages - true_rates[row.host]) ** 2
                for row in estimates
            ]
        )
        / 3
    )
    assert (
        np.mean([row.bad_rate_floor <= true_rates[row.host] for row in estimates])
        >= 0.9
    )


def test_hosts_inherit_registered_domain_reputation_and_rules_take_precedence(spark):
    counts = {
        **{f"h{i}.spam.co.uk": (19, 20) for i in range(8)},
        **{f"h{i}.news.co.uk": (1, 20) for i in range(8)},
        "unlucky.news.co.uk": (2, 2),
        "hacked.news.co.uk": (60, 60),
    }
    expected_verdicts = {
        "http://new.spam.co.uk:8080/": BLOCK,
        "http://new.news.co.uk/": ALLOW,
        "http://unlucky.news.co.uk/": ALLOW,
        "http://hacked.news.co.uk/": BLOCK,
        "http://hacked.news.co.uk/safe/1": ALLOW,
        "http://10.0.0.1/": ALLOW,
        None: ALLOW,
    }
    pages_df = create_literal_table(
        spark,
        [(url, 1, 2) for url in expected_verdicts] * 2,
        "url string, Verdict int, fit int",
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        classified_df = classify_urls(
            pages_df,
            make_labelled_urls_df(spark, counts),
            [UrlRule(ALLOW, "news.co.uk", "/safe/")],
        )
        assert_same_rows(
            classified_df.select("url", "verdict", "fit"),
            [(*url_verdict, 2) for url_verdict in expected_verdicts.items()] * 2,
        )


def test_junk_detection_uses_visible_text(spark):
    expected = {
        "<script>$$$ ###</script><p>Ordinary sentences</p>": False,
        "<p>a$$$ b###</p>": True,
        "": True,
        None: None,
    }
    pages_df = create_literal_table(
        spark, [(html,) for html in expected], "html string"
    )
    assert dict(pages_df.select("html", is_junk_page("html")).collect()) == expected
