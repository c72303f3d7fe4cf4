"""Estimate each host's bad-page rate with empirical Bayes over the domain hierarchy.

A host's rate has a beta prior centered on its registered domain's rate, which is centered on its
public suffix's rate, which is centered on the global rate. Counts are aggregated up the hierarchy
and priors are propagated down, so hosts with few labels shrink toward related hosts, while hosts
with many labels rely on their own data.
"""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, lit, regexp_replace

from strikemart.llm.beta import beta_interval
from strikemart.llm.frames import stage, with_struct_fields
from strikemart.llm.public_suffix import load_bundled_rules, with_domain

LEVELS = ("host", "domain", "suffix", "web")
# Prior strength in page pseudo-counts. The default applies when siblings provide no estimate.
MIN_STRENGTH = 1.0
DEFAULT_STRENGTH = 10.0
MAX_STRENGTH = 1000.0
# Keeps both posterior parameters positive when a tiny prior is lost to rounding.
_MIN_PAGES = 1e-9


def normalize_host(host: Column) -> Column:
    """Strip the user info, port and trailing dot from a host."""
    return regexp_replace(host, r"(?s)^.*@|\.?(:\d*)?\z", "")


def compute_host_reputation(
    outcomes: DataFrame, z_score: float = 2.0, suffix_rules: Sequence[str] | None = None
) -> DataFrame:
    """Return one row per `host` in `outcomes`, whose boolean `bad` is null for unlabelled pages.

    Outputs `domain`, `suffix`, `labelled_pages`, `bad_pages`, the posterior mean `bad_rate`, and
    the credible interval `bad_rate_low` to `bad_rate_high`. The bounds are quantiles of the beta
    posterior, which is skewed for hosts with few labels. Their tail probabilities match those of
    a normal distribution at `z_score` standard deviations.

    Hosts without labels get their domain's prior. A null host is treated as an empty string.
    `suffix_rules` uses the Public Suffix List format and defaults to the rules bundled with Spark.
    """
    rules = (
        load_bundled_rules(outcomes.sparkSession)
        if suffix_rules is None
        else suffix_rules
    )
    counts = outcomes.groupBy(coalesce("host", lit("")).alias("host")).agg(
        F.count("bad").alias("pages"), count_if("bad").alias("bad")
    )
    hierarchy = with_domain(stage(counts), rules).withColumn("web", lit(""))
    hosts = _with_priors(stage(hierarchy), LEVELS)
    pages, bad = (col(f"prior_{name}") + col(name) for name in ("pages", "bad"))
    alpha, beta = (greatest(count, lit(_MIN_PAGES)) for count in (bad, pages - bad))
    bounds = beta_interval(alpha, beta, NormalDist().cdf(-z_score))
    return with_struct_fields(hosts, bounds, ["low", "high"]).select(
        "host",
        "domain",
        "suffix",
        col("pages").alias("labelled_pages"),
        col("bad").alias("bad_pages"),
        (bad / pages).alias("bad_rate"),
        col("low").alias("bad_rate_low"),
        col("high").alias("bad_rate_high"),
    )


def _with_priors(nodes: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Add each node's leave-one-out beta prior as pseudo-counts `prior_bad` and `prior_pages`."""
    if len(levels) == 1:
        return nodes.withColumns({"prior_bad": lit(1.0), "prior_pages": lit(2.0)})
    parent_cols = list(levels[1:])
    strength = _estimate_prior_strength(nodes, parent_cols)

    # Pages within a node are correlated, so their effective sample size is at most strength + 1.
    weight = (strength + 1) / (strength + col("pages"))
    weighted = {c: col(c) * weight for c in ("pages", "bad")}
    parents = stage(
        nodes.groupBy(*parent_cols).agg(
            *[F.sum(weighted[c]).alias(c) for c in weighted]
        )
    )
    totals = [(col(f"prior_{c}") + col(c)).alias(f"parent_{c}") for c in weighted]
    parent_posteriors = stage(
        _with_priors(parents, parent_cols).select(*parent_cols, *totals)
    )

    # Subtract the node's own contribution, and weaken the prior when the parent is uncertain.
    pages, bad = (col(f"parent_{c}") - weighted[c] for c in ("pages", "bad"))
    scale = strength / (strength + pages + 1)
    return nodes.join(parent_posteriors, parent_cols).select(
        *nodes.columns,
        (bad * scale).alias("prior_bad"),
        (pages * scale).alias("prior_pages"),
    )


def _estimate_prior_strength(nodes: DataFrame, parent_cols: Sequence[str]) -> float:
    """Estimate prior strength from overdispersion among siblings, by the method of moments."""
    pages = col("pages").cast("double")
    bad = col("bad").cast("double")
    total = F.sum(pages)
    rate = F.sum(bad) / F.sum(pages)
    dof = F.count("*") - 1
    variance = rate * (1 - rate)
    sibling_stats = (
        nodes.filter(pages > 0)
        .groupBy(*parent_cols)
        .agg(
            (F.sum(bad * bad / pages) - total * rate * rate - variance * dof).alias(
                "excess"
            ),
            (variance * (total - F.sum(pages * pages) / total - dof)).alias("most"),
        )
    )
    excess, max_excess = sibling_stats.agg(F.sum("excess"), F.sum("most")).first()
    if max_excess is None or max_excess < 1e-9:
        return DEFAULT_STRENGTH
    return (
        min(max(max_excess / excess - 1, MIN_STRENGTH), MAX_STRENGTH)
        if excess > 0
        else MAX_STRENGTH
    )
