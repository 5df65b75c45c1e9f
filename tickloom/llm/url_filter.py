"""Allow or block pages by URL, using explicit rules and falling back to host reputation.

Uses only built-in Spark functions. Only counts are shuffled by host.
"""

import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnull,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    translate,
    try_divide,
    when,
)

from tickloom.errors import InputError
from tickloom.llm.frames import broadcast_if_small, with_lookup
from tickloom.llm.reputation import ReputationModel
from tickloom.session import materialize

ALLOW, BLOCK = "allow", "block"
MAX_BAD_RATE = 0.5
MAX_RATE_RATIO = 2.0
CONFIDENCE = 0.95
MAX_SYMBOL_SHARE = 0.05


def extract_host(url: Column) -> Column:
    """Extract the host (after the first `://`, up to `/`, `?` or `#`) with A-Z lowercased; empty if missing."""
    host = regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the path (after the host, up to `?` or `#`); empty if missing."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def label_junk_pages(
    pages: DataFrame, max_symbol_share: float = MAX_SYMBOL_SHARE
) -> DataFrame:
    """Return heuristic training labels for unrated pages: each page's `host`, and `bad` if its text is junk.

    Text is junk if its fraction of non-prose characters exceeds `max_symbol_share`. A page whose `html`
    is null or has no visible text gets a null label.
    """
    visible_text = regexp_replace(
        "html", r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<[^<>]*+>|&#?\w++;", ""
    )
    symbols = regexp_replace(visible_text, r"""[\p{L}\s.,\p{N}\p{M}:;?'"()-]++""", "")
    symbol_share = try_divide(length(symbols), length(visible_text))
    # Materialize so that filters on the label do not re-parse the HTML.
    return materialize(
        pages.select(
            extract_host(col("url")).alias("host"),
            (symbol_share > max_symbol_share).alias("bad"),
        )
    )


def classify_urls(
    pages: DataFrame,
    reputation: ReputationModel,
    rules: Mapping[str, str],
    max_bad_rate: float = MAX_BAD_RATE,
    confidence: float = CONFIDENCE,
    max_rate_ratio: float = MAX_RATE_RATIO,
) -> DataFrame:
    """Add the `host`, `path`, `rule`, `verdict`, `bad_rate` and `bad_rate_bound` of each row's `url`.

    `rules` maps a host and path prefix, like `example.org/es/`, to `allow` or `block`. A rule matches
    that prefix on its host and all subdomains. The longest match wins, with ties broken by the longer
    host. If no rule matches, a page is blocked when the lower bound on its host's bad-page rate, at the
    given `confidence`, exceeds `max_rate_ratio` times the rate across all labelled pages. This
    threshold is capped at `max_bad_rate`.

    A URL that is null or lacks `://` has an empty host and path, and is treated as an unknown host.
    Rows are classified independently. Result columns overwrite existing columns of the same name.
    """
    if invalid_rules := [
        rule
        for rule, verdict in rules.items()
        if "/" not in rule or verdict not in (ALLOW, BLOCK)
    ]:
        raise InputError(
            f"rules need a host, a path and the verdict allow or block: {', '.join(invalid_rules)}"
        )
    parsed = pages.withColumns(
        {"host": extract_host(col("url")), "path": extract_path(col("url"))}
    )
    pages_with_rule = parsed.withColumn("rule", _match_longest_rule(rules))
    host_posteriors = materialize(
        reputation.posterior(parsed.select("host").distinct(), confidence)
    )
    blocked_by_rule = col("rule").isin(
        [rule for rule, verdict in rules.items() if verdict == BLOCK]
    )
    threshold = min(max_rate_ratio * reputation.overall, max_bad_rate)

    def build_verdict_columns(posterior: Column) -> dict[str, Column]:
        is_blocked = when(
            isnull("rule"), posterior["bad_rate_bound"] > threshold
        ).otherwise(blocked_by_rule)
        verdict = when(is_blocked, BLOCK).otherwise(ALLOW)
        return {
            "verdict": verdict,
            "bad_rate": posterior["bad_rate"],
            "bad_rate_bound": posterior["bad_rate_bound"],
        }

    return with_lookup(
        pages_with_rule,
        broadcast_if_small(host_posteriors),
        {"host": col("host")},
        build_verdict_columns,
    )


def _match_longest_rule(rules: Mapping[str, str]) -> Column:
    def match_rule(rule: str) -> Column:
        host, _, path = rule.partition("/")
        in_domain = concat(lit("."), "host").endswith(f".{host.lower()}")
        return when(in_domain & col("path").startswith(f"/{path}"), rule)

    longest_first = sorted(
        rules, key=lambda rule: (len(rule), rule.index("/")), reverse=True
    )
    return coalesce(*map(match_rule, longest_first), lit(None).cast("string"))
