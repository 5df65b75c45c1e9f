"""Empirical Bayes host reputation model, using only built-in Spark functions.

A host's bad-page rate has a beta prior centred on the rate of its registered domain. A domain's prior is
centred on its suffix's rate, and a suffix's on the overall rate of labelled pages. Each level's prior
strength is estimated from all its groups by the method of moments. A host with many labels therefore stays
close to its observed rate, while one with few or none is shrunk toward its domain's rate.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count_if,
    greatest,
    isnotnull,
    lit,
    regexp_replace,
    sqrt,
    substring_index,
    try_divide,
    when,
)

from tickloom.llm.frames import broadcast_if_small
from tickloom.session import materialize

LEVELS = ("suffix", "domain", "host")

# Common multi-label public suffixes. For any other host, the suffix is its last DNS label.
PUBLIC_SUFFIXES = (
    "ac.jp",
    "ac.uk",
    "blogspot.com",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "edu.au",
    "github.io",
    "gov.uk",
    "net.au",
    "org.au",
    "org.uk",
)

# Bounds on prior strength, as a pseudo-count of pages. The maximum represents no variance between groups.
_MIN_STRENGTH, _MAX_STRENGTH = 2.0, 1000.0


@dataclass(frozen=True)
class ReputationModel:
    """The overall bad-page rate, plus the prior strength and per-group label counts for each level."""

    overall: float
    strengths: dict[str, float]
    counts: dict[str, DataFrame]
    suffixes: Sequence[str]

    def posterior(self, hosts: DataFrame, confidence: float) -> DataFrame:
        """Return `bad_rate` and its lower bound at `confidence`, `bad_rate_bound`, for each `host`, even if unseen."""
        scored = _with_domain_and_suffix(hosts, self.suffixes).withColumn(
            "rate", lit(self.overall)
        )
        for level in LEVELS:
            scored = (
                scored.drop("n", "bad")
                .join(broadcast_if_small(self.counts[level]), level, "left")
                .fillna(0, ["n", "bad"])
            )
            scored = scored.withColumn("rate", _posterior_mean(self.strengths[level]))
        rate = col("rate")
        concentration = col("n") + self.strengths["host"]
        lower_bound = beta_lower_bound(
            rate * concentration, (1 - rate) * concentration, confidence
        )
        return scored.select(
            "host", rate.alias("bad_rate"), lower_bound.alias("bad_rate_bound")
        )


def fit_reputation_model(
    page_labels: DataFrame, suffixes: Sequence[str] = PUBLIC_SUFFIXES
) -> ReputationModel:
    """Fit the model on each page's `host` and boolean `bad`. Rows missing either are skipped; duplicates are counted.

    If there are no labels, every host gets a rate of 0.5.
    """
    labelled = page_labels.filter((col("host") != "") & isnotnull("bad"))
    hosts = labelled.groupBy("host").agg(
        F.count("*").alias("n"), count_if("bad").alias("bad")
    )
    hosts = materialize(_with_domain_and_suffix(hosts, suffixes))
    sum_exprs = [F.sum(name).alias(name) for name in ("n", "bad")]
    totals = hosts.agg(*sum_exprs).fillna(0).first()
    overall_rate = (totals.bad + 1) / (totals.n + 2)

    strengths, counts, parent_rates = {}, {}, None
    for depth, level in enumerate(LEVELS):
        group_stats = hosts.groupBy(*LEVELS[: depth + 1]).agg(*sum_exprs)
        if parent_rates is None:
            group_stats = materialize(group_stats.withColumn("rate", lit(overall_rate)))
        else:
            group_stats = materialize(
                group_stats.join(broadcast_if_small(parent_rates), LEVELS[depth - 1])
            )
        strengths[level], counts[level] = _estimate_prior_strength(
            group_stats
        ), group_stats.select(level, "n", "bad")
        parent_rates = group_stats.select(
            level, _posterior_mean(strengths[level]).alias("rate")
        )
    return ReputationModel(overall_rate, strengths, counts, suffixes)


def beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Return a beta distribution's one-sided lower bound at `confidence`, using Paulson's cube-root approximation.

    Accurate to about 0.01 when alpha + beta is at least 5, and to about 0.05 when it is 2.
    """
    z = NormalDist().inv_cdf(confidence)
    # Clamp beta, as the approximation breaks down below 1/9. Increasing beta only lowers the bound.
    beta = greatest(beta, lit(1 / 9))
    a, b = 1 / (9 * alpha), 1 / (9 * beta)
    margin = z * sqrt(a * (1 - b) ** 2 + b * ((1 - a) ** 2 - z * z * a))
    root = ((1 - a) ** 2 - z * z * a) / ((1 - a) * (1 - b) + margin)
    return when(1 - a > z * sqrt(a), 1 / (1 + beta / (alpha * root**3))).otherwise(0.0)


def _posterior_mean(strength: float) -> Column:
    """Return the posterior mean rate given `bad` out of `n` pages and a prior with mean `rate`."""
    return (col("bad") + strength * col("rate")) / (col("n") + strength)


def _estimate_prior_strength(group_stats: DataFrame) -> float:
    """Estimate the beta prior strength that matches the dispersion of groups around their parent `rate`.

    The intraclass correlation of pages in a group is 1 / (1 + strength). Per-group estimates are combined
    with weights that saturate with group size, so one very large host cannot dominate.
    """
    n, rate = col("n").cast("double"), col("rate")
    sum_squares = col("bad") * (1 - rate) ** 2 + (n - col("bad")) * rate**2
    covariance = ((col("bad") - n * rate) ** 2 - sum_squares) / (n * (n - 1))
    weight = (n - 1) / (n + 10)
    estimate = try_divide(F.sum(weight * covariance), F.sum(weight * rate * (1 - rate)))
    correlation = group_stats.filter(n > 1).agg(estimate).first()[0]
    if correlation is None:
        return _MIN_STRENGTH
    return max(_MIN_STRENGTH, 1 / max(correlation, 1 / (1 + _MAX_STRENGTH)) - 1)


def _with_domain_and_suffix(hosts: DataFrame, suffixes: Sequence[str]) -> DataFrame:
    """Add each `host`'s `suffix` and registered `domain`, ignoring userinfo and port. An IP is its own domain."""
    hostname = regexp_replace("host", r"^.*@|\.?(:[0-9]*)?$", "")
    n_suffix_labels = lit(1)
    for count in sorted({suffix.count(".") + 1 for suffix in suffixes}):
        n_suffix_labels = when(
            substring_index(hostname, ".", -count).isin(*suffixes), count
        ).otherwise(n_suffix_labels)
    is_ip = hostname.rlike(r"^(\[.*\]|[0-9.]+)$")

    def get_last_labels(count: Column) -> Column:
        return call_function("substring_index", hostname, lit("."), -count)

    suffix = when(is_ip, "").otherwise(get_last_labels(n_suffix_labels))
    domain = when(is_ip, hostname).otherwise(get_last_labels(n_suffix_labels + 1))
    return hosts.withColumns({"suffix": suffix, "domain": domain})
