"""Tests for URL rules and the beta-binomial reputation model. All hosts are fictional."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.support import make_df, collect_by_key
from tickloom.errors import InputError
from tickloom.llm.queries import URL_RULES
from tickloom.llm.reputation import beta_lower_bound, fit_reputation_model
from tickloom.llm.url_filter import classify_urls, label_junk_pages

OUTCOMES_SCHEMA = "host string, bad boolean"


def test_applies_longest_matching_rule_and_allows_unknown_hosts(spark):
    expected = {
        "https://M.Example.ORG/es/1?a=/b#c": (
            "m.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org?x=/es/": ("example.org", "", None, "allow"),
        "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
        "://com/de/x://org/\n": ("com", "/de/x://org/\n", "com/de/", "block"),
        f"a://É.com/fr/{'x' * 100_000}": (
            "É.com",
            f"/fr/{'x' * 100_000}",
            "com/fr/",
            "allow",
        ),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(url, "junk", "junk") for url in 2 * list(expected)]
    pages_df = make_df(spark, rows, "url string, HOST string, verdict string")
    empty_model = fit_reputation_model(make_df(spark, [], OUTCOMES_SCHEMA))
    classified = (
        classify_urls(pages_df, empty_model, URL_RULES)
        .select("url", "host", "path", "rule", "verdict")
        .collect()
    )
    assert (
        len(classified) == 2 * len(expected)
        and {row.url: row[1:] for row in classified} == expected
    )
    assert classify_urls(pages_df.limit(0), empty_model, {}).isEmpty()
    with pytest.raises(InputError, match="no-path.org"):
        classify_urls(pages_df, empty_model, {"no-path.org": "block"})


def test_only_hosts_with_few_labels_shrink_to_domain_prior(spark):
    label_counts = {
        f"h{host}.site{site}.co.uk": (30, 2) for site in range(30) for host in range(4)
    }
    label_counts |= {f"h{host}.spam.co.uk": (30, 28) for host in range(12)}
    label_counts |= {"once.site0.co.uk": (1, 1), "once.spam.co.uk": (1, 0)}
    label_counts |= {"rogue.site1.co.uk": (150, 140), "10.0.0.1": (3, 0)}
    outcomes = [
        (host, page < n_bad)
        for host, (n_pages, n_bad) in label_counts.items()
        for page in range(n_pages)
    ]
    reputation = fit_reputation_model(
        make_df(
            spark,
            [*outcomes, (None, True), ("", True), ("x.org", None)],
            OUTCOMES_SCHEMA,
        )
    )
    expected = {
        "once.site0.co.uk/": "allow",
        "rogue.site1.co.uk/": "block",
        "rogue.site1.co.uk/vetted": "allow",
        "h0.site1.co.uk/": "allow",
        "once.spam.co.uk/": "block",
        "user@unseen.spam.co.uk:8080/": "block",
        "unseen.elsewhere.co.uk/": "allow",
        "10.0.0.1/": "allow",
    }
    pages_df = make_df(spark, [(f"http://{url}",) for url in expected], "url string")
    classified = collect_by_key(
        classify_urls(pages_df, reputation, {"co.uk/vetted": "allow"}), "url"
    )
    assert {url: classified[f"http://{url}"]["verdict"] for url in expected} == expected


@pytest.mark.parametrize(
    ("usual", "own", "verdict"),
    [(10, 40, "block"), (35, 40, "allow"), (52, 95, "block")],
)
def test_host_verdict_is_relative_to_global_bad_rate(spark, usual, own, verdict):
    bad_counts = {f"h{host}.site.org": usual for host in range(30)} | {
        "suspect.site.org": own
    }
    outcomes = [
        (host, page < n_bad)
        for host, n_bad in bad_counts.items()
        for page in range(100)
    ]
    outcomes += 4 * outcomes[-100:]
    pages_df = make_df(
        spark, [("http://suspect.site.org/",), ("http://h0.site.org/",)], "url string"
    )
    classified_df = classify_urls(
        pages_df, fit_reputation_model(make_df(spark, outcomes, OUTCOMES_SCHEMA)), {}
    )
    assert dict(classified_df.select("host", "verdict").collect()) == {
        "suspect.site.org": verdict,
        "h0.site.org": "allow",
    }


def test_fit_recovers_prior_strength(spark):
    rng = np.random.default_rng(15)
    bad_counts = rng.binomial(20, rng.beta(3, 7, size=600))
    outcomes = [
        (f"h{host}.site.org", bool(page < n_bad))
        for host, n_bad in enumerate(bad_counts)
        for page in range(20)
    ]
    assert fit_reputation_model(make_df(spark, outcomes, OUTCOMES_SCHEMA)).strengths[
        "host"
    ] == pytest.approx(10, rel=0.2)


def test_beta_lower_bound_matches_posterior_quantile(spark):
    shapes = [
        (0.1, 5.0),
        (2.5, 2.5),
        (2.0, 9.0),
        (12.0, 3.0),
        (9.4, 0.6),
        (400.0, 350.0),
    ]
    bounds_df = make_df(spark, shapes, "a double, b double").select(
        beta_lower_bound(col("a"), col("b"), 0.95)
    )
    sample_quantiles = [
        np.quantile(np.random.default_rng(16).beta(*shape, size=200_000), 0.05)
        for shape in shapes
    ]
    assert [bound for (bound,) in bounds_df.collect()] == pytest.approx(
        sample_quantiles, abs=0.005
    )


def test_junk_labels_use_visible_text(spark):
    expected = {
        "<style>p{a:1}</style><script>x='</p>{}{}{}'</script><p>Plain words &amp; more.</p>": False,
        "<p>buy### now$$$</p>": True,
        "<br>": None,
        None: None,
    }
    pages_df = make_df(
        spark,
        [(f"a://{i}", html) for i, html in enumerate(expected)],
        "url string, html string",
    )
    assert [row.bad for row in sorted(label_junk_pages(pages_df).collect())] == list(
        expected.values()
    )
