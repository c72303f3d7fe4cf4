"""The sites in this file are made up for the tests."""

import re
from collections import Counter, defaultdict
from math import comb
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pytest

from strikemart.llm import queries
from strikemart.llm.beta import beta_quantile
from strikemart.llm.host_reputation import compute_host_reputation
from strikemart.llm.page_quality import fit_quality
from strikemart.llm.public_suffix import load_bundled_rules, with_domain
from strikemart.llm.recipe import URL_RULES, held_out, read_table
from strikemart.llm.url_filter import is_junk_page, classify_urls
from tests.llm.corpus import documents, still_mine, with_conflicting_columns


def label_table(spark, key_col: str, rows: list[tuple]):
    schema = pa.schema({key_col: pa.string(), "bad": pa.bool_()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table)


def test_longest_matching_rule_takes_precedence(spark):
    expected = [
        (
            "https://M.Example.ORG/es/a?x#y",
            "m.example.org",
            "/es/a",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/17",
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/en/27", "example.org", "/en/27", "org/", "allow"),
        ("http://example.org/en/27", "example.org", "/en/27", "org/", "allow"),
        ("http://myexample.org/es/", "myexample.org", "/es/", "org/", "allow"),
        ("http://example.org?to=/es/", "example.org", "", None, "allow"),
        ("http://a.com/de/\nb://c", "a.com", "/de/\nb://c", "com/de/", "block"),
        ("http://a.com/DE/", "a.com", "/DE/", None, "allow"),
        ("http://a.com:80/de/", "a.com:80", "/de/", None, "allow"),
        ("://ÉA.telecom/de/", "Éa.telecom", "/de/", None, "allow"),
        (
            "x://com/fr/" + "p" * 100_000,
            "com",
            "/fr/" + "p" * 100_000,
            "com/fr/",
            "allow",
        ),
        ("example.org/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = label_table(spark, "url", [(row[0], None) for row in expected])
    passthrough_cols = ("domain", "pages", "bad")
    result = classify_urls(
        with_conflicting_columns(pages_df, "host", "Rule", *passthrough_cols),
        pages_df,
        URL_RULES,
    ).collect()
    actual = [(row.url, row.host, row.path, row.rule, row.verdict) for row in result]
    assert Counter(actual) == Counter(expected)
    assert all(still_mine(row, *passthrough_cols) for row in result)


def test_host_reputation_uses_page_labels_and_falls_back_to_domain_prior(spark):
    page_labels = [
        *[(f"http://h{n % 8}.farm.co.uk/", n % 21 > 0) for n in range(160)],
        *[(f"http://h{n % 8}.press.co.uk/", n % 21 == 0) for n in range(160)],
        *[("http://hacked.press.co.uk/", True)] * 60,
        *[("http://honest.farm.co.uk/", False)] * 60,
        ("http://unlucky.press.co.uk/", True),
        ("http://caught.farm.co.uk/", True),
        ("http://caught.farm.co.uk/", True),
        *[("http://spam.org/", True)] * 60,
    ]
    expected = {
        "http://user@HACKED.press.co.uk.:8080/": "block",
        "http://honest.farm.co.uk/": "allow",
        "http://unlucky.press.co.uk/": "allow",
        "http://caught.farm.co.uk/": "block",
        "http://unseen.press.co.uk/": "allow",
        "http://unseen.farm.co.uk/": "allow",
        "http://10.0.0.1/": "allow",
        "http://spam.org/": "allow",
    }
    pages_df = label_table(spark, "url", [(url, None) for url in expected])
    result = classify_urls(
        pages_df, label_table(spark, "url", page_labels), URL_RULES
    ).collect()
    assert {row.url: row.verdict for row in result} == expected
    rates = {row.host: row.bad_rate for row in result}
    assert rates["unseen.press.co.uk"] < 0.3 and rates["unseen.farm.co.uk"] > 0.7


def test_shrinkage_error_is_close_to_oracle_prior_error(spark):
    rng = np.random.default_rng(3)
    true_rates, oracle_rates, rows = {}, {}, []
    for domain_id, prior_mean in enumerate(rng.beta(2, 4, 40)):
        for host_id, rate in enumerate(
            rng.beta(25 * prior_mean, 25 * (1 - prior_mean), 30)
        ):
            host, labels = (
                f"h{host_id}.d{domain_id}.net",
                rng.random(rng.integers(1, 12)) < rate,
            )
            true_rates[host], oracle_rates[host] = rate, (
                25 * prior_mean + labels.sum()
            ) / (25 + len(labels))
            rows += [(host, bool(is_bad)) for is_bad in labels]
    result = compute_host_reputation(label_table(spark, "host", rows)).collect()

    def compute_mse(estimator) -> float:
        return np.mean([(estimator(row) - true_rates[row.host]) ** 2 for row in result])

    shrinkage_mse = compute_mse(lambda row: row.bad_rate)
    assert shrinkage_mse < 0.25 * compute_mse(
        lambda row: row.bad_pages / row.labelled_pages
    )
    assert shrinkage_mse < 1.25 * compute_mse(lambda row: oracle_rates[row.host])
    in_interval = [
        row.bad_rate_low <= true_rates[row.host] <= row.bad_rate_high for row in result
    ]
    assert np.mean(in_interval) == pytest.approx(0.95, abs=0.04)


@pytest.mark.parametrize("level", [0.001, 0.025, 0.5])
def test_beta_quantiles_match_closed_forms(level):
    shapes = 10.0 ** np.arange(-9, 11)
    ones = np.ones(20)
    assert beta_quantile(shapes, ones, level) == pytest.approx(
        level ** (1 / shapes), abs=1e-4
    )
    expected_swapped = 1 - (1 - level) ** (1 / shapes)
    assert beta_quantile(ones, shapes, level) == pytest.approx(
        expected_swapped, abs=1e-4
    )

    alphas, betas = np.random.default_rng(0).integers(1, 60, (2, 600))
    for a, b, x in zip(alphas, betas, beta_quantile(alphas, betas, level)):
        n = a + b - 1
        cdf = sum(comb(n, k) * x**k * (1 - x) ** (n - k) for k in range(a, n + 1))
        assert cdf == pytest.approx(level, rel=0.01)

    (large_sample_quantile,) = beta_quantile(np.array([2e9]), np.array([8e9]), level)
    assert NormalDist(0.2, 4e-6).cdf(large_sample_quantile) == pytest.approx(
        level, rel=0.01
    )


def test_junk_detection_uses_only_visible_text(spark):
    article = "<p>" + "word " * 50 + "</p>"
    expected = {
        f"<script>var casino = '<p>';</script>{article}": False,
        f"{article}<b>Casino</b>": True,
        f"<style>{'rule ' * 99}</style><p>brief</p>": True,
        "<" * 200_000 + article: False,
        "": True,
        None: None,
    }
    pages_df = label_table(spark, "html", list(expected.items()))
    assert dict(pages_df.select("html", is_junk_page("html")).collect()) == expected


def test_domain_extraction_follows_public_suffix_rules(spark):
    expected = {
        ("a.com.sg", "a.com.sg", "com.sg"),
        ("x.y.b.com.sg", "b.com.sg", "com.sg"),
        ("x.shop.any.ck", "shop.any.ck", "any.ck"),
        ("x.www.ck", "www.ck", "ck"),
        ("x.a.xn--55qx5d.cn", "a.xn--55qx5d.cn", "xn--55qx5d.cn"),
        ("x.a.unlisted", "a.unlisted", "unlisted"),
        ("co.uk", "co.uk", "co.uk"),
        ("10.0.0.1", "10.0.0.1", "(address)"),
        ("", "", ""),
    }
    hosts_df = label_table(spark, "host", [(host, None) for host, *_ in expected]).drop(
        "bad"
    )
    assert set(with_domain(hosts_df, load_bundled_rules(spark)).collect()) == expected


def test_page_quality_model_learns_from_labels(spark, data_root):
    documents_df, labels_df = (
        read_table(spark, data_root / "sf0.1", name) for name in ("documents", "labels")
    )
    model = fit_quality(documents_df, labels_df.filter(~held_out()))
    holdout_df = documents_df.join(labels_df.filter(held_out()), "doc_id")
    predictions_df = holdout_df.select(
        "quality", model.is_bad_page("text").cast("int").alias("bad")
    )
    flagged_rates = dict(predictions_df.groupBy("quality").avg("bad").collect())
    assert flagged_rates[0] > 0.7 and flagged_rates[1] < 0.02, flagged_rates

    untrained_model = fit_quality(documents(spark, [(1, None)]), labels_df.limit(0))
    expected = {None: None, "<nav>no more</nav>": True, "<p>any text": False}
    pages_df = label_table(spark, "html", list(expected.items()))
    assert (
        dict(pages_df.select("html", untrained_model.is_bad_page("html")).collect())
        == expected
    )


def reference_priors(node_counts: dict[tuple, np.ndarray]) -> dict[tuple, np.ndarray]:
    """Return each node's prior pseudo-counts (pages, bad pages), keyed by its path from the root."""
    if set(node_counts) == {()}:
        return {(): np.array([2.0, 1.0])}
    sibling_groups = defaultdict(list)
    dispersion = 0.0
    max_dispersion = 0.0
    for path, counts in node_counts.items():
        sibling_groups[path[:-1]].append(counts)
    for n_pages, n_bad in (np.transpose(group) for group in sibling_groups.values()):
        rate = n_bad.sum() / n_pages.sum()
        dof = len(n_pages) - 1
        dispersion += (n_pages * (n_bad / n_pages - rate) ** 2).sum() - rate * (
            1 - rate
        ) * dof
        max_dispersion += (
            rate
            * (1 - rate)
            * (n_pages.sum() - (n_pages**2).sum() / n_pages.sum() - dof)
        )
    strength = (
        10
        if max_dispersion < 1e-9
        else (
            np.clip(max_dispersion / dispersion - 1, 1, 1000)
            if dispersion > 0
            else 1000
        )
    )
    effective_counts = {
        path: counts * (strength + 1) / (strength + counts[0])
        for path, counts in node_counts.items()
    }
    parent_counts = {
        parent: sum(
            counts for path, counts in effective_counts.items() if path[:-1] == parent
        )
        for parent in sibling_groups
    }
    parent_priors = reference_priors(parent_counts)
    leave_one_out = {
        path: parent_priors[path[:-1]]
        + parent_counts[path[:-1]]
        - effective_counts[path]
        for path in node_counts
    }
    return {
        path: counts * strength / (strength + counts[0] + 1)
        for path, counts in leave_one_out.items()
    }


def test_report_matches_reference_rules_and_hierarchical_priors(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    pages_df, *training_dfs = (
        read_table(spark, data_dir, name) for name in ("pages", "documents", "labels")
    )
    rows = pages_df.select(
        "page_id", "url", fit_quality(*training_dfs).is_bad_page("html")
    ).collect()
    parsed_urls = {}
    counts = defaultdict(lambda: np.zeros(2))
    for page_id, url, bad in rows:
        host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
        node = (*host.lower().split(".")[:-3:-1], host.lower())
        parsed_urls[page_id] = node, path
        counts[node] += (1, bad)
    priors = reference_priors(counts)
    totals, bad = np.transpose([priors[node] + counts[node] for node in counts])
    lower_bound = beta_quantile(bad, totals - bad, NormalDist().cdf(-2))
    rates = dict(zip(counts, zip(bad / totals, lower_bound)))

    report = queries.url_verdicts(spark, data_dir).collect()
    assert len(report) == len(rows)
    for page_id, *actual in report:
        node, path = parsed_urls[page_id]
        host, (rate, lower_bound) = node[-1], rates[node]
        host_rules = [
            rule for rule in URL_RULES if f".{host}".endswith(f".{rule.host}")
        ]
        matching_rules = [
            (rule.name, rule.verdict)
            for rule in host_rules
            if path.startswith(rule.path)
        ]
        reputation_fallback = None, "block" if lower_bound > 0.5 else "allow"
        expected = max(
            matching_rules, key=lambda match: len(match[0]), default=reputation_fallback
        )
        assert actual[:4] == [host, path, *expected]
        assert actual[4:] == pytest.approx([rate, lower_bound], rel=1e-4)


def test_empty_input_returns_no_rows(spark):
    empty_df = label_table(spark, "url", [])
    assert classify_urls(empty_df, empty_df).collect() == []
