"""URL filtering with curated rules, falling back to host reputation when no rule matches.

Reputation is a hierarchical empirical Bayes estimate. A host's bad-page rate has a beta prior centred on its
registered domain's estimate, the domain's on its suffix's, and the suffix's on the global rate. The prior
strength at each level is estimated from that level's overdispersion. As a result, three bad pages do not
block a host on a clean domain, while a new host on a bad domain starts with a high estimated rate.

Edge cases: a null URL, or one without ``://``, gets an empty host and path, and that host is scored like any
other. Null labels are ignored, and rows are not deduplicated. Without labels, reputation blocks nothing.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    greatest,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    sqrt,
    struct,
    substring_index,
    translate,
    trim,
    when,
)

from termwise.llm.columns import let, text_or_empty, row_struct
from termwise.llm.tables import stored
from termwise.operators.skew import lookup_join

ALLOW, BLOCK = "allow", "block"
# Common multi-label public suffixes. Every top-level domain is also treated as a suffix.
MULTI_LABEL_SUFFIXES = (
    "ac.uk",
    "co.in",
    "co.jp",
    "co.nz",
    "co.uk",
    "com.au",
    "com.br",
    "com.cn",
    "gov.uk",
    "org.uk",
)
# Bounds on the prior strength, as a pseudo-count of pages.
WEAKEST_PRIOR, STRONGEST_PRIOR = 2.0, 1000.0


class UrlRule(NamedTuple):
    """An allow or block rule for URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The host and path, as they are written in a URL."""
        return self.host + self.path


def url_host(url: Column | str) -> Column:
    """Extract the host: the text after the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased."""
    host = regexp_extract(text_or_empty(url), r"://([^/?#]*)", 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column | str) -> Column:
    """Extract the path: the text after the host up to ``?`` or ``#``."""
    return regexp_extract(text_or_empty(url), r"://[^/?#]*([^?#]*)", 1)


def is_junk_page(html: Column | str, min_letter_ratio: float = 0.75) -> Column:
    """Flag pages whose visible text has a low letter ratio, as a heuristic for crawls without reviewed labels.

    A page without visible text is junk. Null HTML returns null.
    """
    markup_pattern = r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<[^<>]*+>"
    visible_text = trim(
        regexp_replace(regexp_replace(html, markup_pattern, " "), r"\s{2,}+", " ")
    )

    def is_junk(text: Column) -> Column:
        letter_count = length(regexp_replace(text, r"[^\p{L}\p{M}]++", ""))
        return letter_count <= min_letter_ratio * length(text)

    return let(visible_text, is_junk)


def estimate_host_reputation(
    labelled_urls_df: DataFrame,
    confidence: float = 0.9,
    suffixes: Sequence[str] = MULTI_LABEL_SUFFIXES,
) -> DataFrame:
    """Estimate each host's bad-page rate from rows with a ``url`` and a boolean ``bad`` label.

    Returns ``host``, its labelled ``pages`` and ``bad_pages`` counts, the posterior mean ``bad_rate``, and
    ``bad_rate_floor``, a lower bound that the true rate exceeds with a posterior probability of at least
    ``confidence`` (Cantelli's inequality).
    """
    counts_df = labelled_urls_df.groupBy(url_host("url").alias("host")).agg(
        count("bad").alias("pages"), count_if("bad").alias("bad_pages")
    )
    hosts_df = stored(
        counts_df.withColumns(_extract_domain_and_suffix(col("host"), suffixes))
    )
    sum_exprs = F.sum("pages").alias("pages"), F.sum("bad_pages").alias("bad_pages")
    total_pages, total_bad_pages = (
        total or 0 for total in hosts_df.agg(*sum_exprs).first()
    )
    global_rate = (total_bad_pages + 1) / (total_pages + 2)
    global_prior = {
        "prior_rate": lit(global_rate),
        "prior_variance": lit(global_rate * (1 - global_rate) / (total_pages + 3)),
    }

    def join_parent_priors(
        parent_df: DataFrame, join_key: str, child_df: DataFrame, child_key: str
    ) -> DataFrame:
        priors_df = parent_df.selectExpr(
            join_key, "bad_rate AS prior_rate", "variance AS prior_variance"
        )
        return lookup_join(child_df, priors_df, [join_key], [child_key])

    suffix_rates_df = _apply_shrinkage(
        hosts_df.groupBy("suffix").agg(*sum_exprs).withColumns(global_prior)
    )
    domain_rates_df = _apply_shrinkage(
        join_parent_priors(
            suffix_rates_df,
            "suffix",
            hosts_df.groupBy("suffix", "domain").agg(*sum_exprs),
            "domain",
        )
    )
    host_rates_df = _apply_shrinkage(
        join_parent_priors(domain_rates_df, "domain", hosts_df, "host")
    )
    lower_bound = greatest(
        col("bad_rate") - sqrt(col("variance") * (confidence / (1 - confidence))),
        lit(0.0),
    )
    return host_rates_df.select(
        "host", "pages", "bad_pages", "bad_rate", lower_bound.alias("bad_rate_floor")
    )


def classify_urls(
    pages_df: DataFrame,
    labelled_urls_df: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = 0.5,
    confidence: float = 0.9,
    suffixes: Sequence[str] = MULTI_LABEL_SUFFIXES,
) -> DataFrame:
    """Add or overwrite ``host, path, rule, verdict, bad_rate, bad_rate_floor`` based on each row's ``url``.

    The longest matching rule applies, with ties broken by rule order. If none matches, ``rule`` is null and
    the URL is blocked if its host's ``bad_rate_floor`` is above ``max_bad_rate``. A host missing from
    ``labelled_urls_df`` falls back to the reputation of its domain, then of its suffix.
    """
    unlabelled_df = pages_df.select("url", lit(None).cast("boolean").alias("bad"))
    reputation_df = estimate_host_reputation(
        labelled_urls_df.select("url", "bad").union(unlabelled_df), confidence, suffixes
    )
    parsed_df = pages_df.select(
        row_struct(pages_df).alias("row"),
        url_host("url").alias("host"),
        url_path("url").alias("path"),
    )
    scored_df = lookup_join(
        parsed_df,
        reputation_df.select("host", "bad_rate", "bad_rate_floor"),
        ["host"],
        ["row.url"],
    )
    scored_df = scored_df.withColumn(
        "fit", _match_longest_rule(col("host"), col("path"), rules)
    )
    reputation_verdict = when(col("bad_rate_floor") > max_bad_rate, BLOCK).otherwise(
        ALLOW
    )
    added_columns = {
        "host": col("host"),
        "path": col("path"),
        "rule": col("fit.name"),
        "verdict": coalesce("fit.verdict", reputation_verdict),
        "bad_rate": col("bad_rate"),
        "bad_rate_floor": col("bad_rate_floor"),
    }
    passthrough_columns = {
        name: col("row")[name]
        for name in pages_df.columns
        if name.lower() not in added_columns
    }
    return scored_df.select(
        *[
            column.alias(name)
            for name, column in (passthrough_columns | added_columns).items()
        ]
    )


def _match_longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    dotted_host = concat(lit("."), host)
    matches = [
        when(
            dotted_host.endswith(f".{rule.host}") & path.startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return coalesce(*matches, lit(None).cast("struct<name: string, verdict: string>"))


def _extract_domain_and_suffix(
    host: Column, suffixes: Sequence[str]
) -> dict[str, Column]:
    """Extract the registered ``domain`` and public ``suffix``. An IP address is a domain with an empty suffix."""
    hostname = regexp_replace(substring_index(host, "@", -1), r"\.?(:[0-9]*+)?\z", "")
    suffix = substring_index(hostname, ".", -1)
    domain = substring_index(hostname, ".", -2)
    for num_labels in sorted(
        {known_suffix.count(".") + 1 for known_suffix in suffixes}
    ):
        candidate_suffix = substring_index(hostname, ".", -num_labels)
        suffix = when(candidate_suffix.isin(*suffixes), candidate_suffix).otherwise(
            suffix
        )
        domain = when(
            candidate_suffix.isin(*suffixes),
            substring_index(hostname, ".", -num_labels - 1),
        ).otherwise(domain)
    is_ip_address = hostname.rlike(r"\A(\[|[0-9]++(\.[0-9]++){3}\z)")
    return {
        "suffix": when(is_ip_address, "").otherwise(suffix),
        "domain": when(is_ip_address, hostname).otherwise(domain),
    }


def _apply_shrinkage(level_df: DataFrame) -> DataFrame:
    """Add the posterior ``bad_rate`` and ``variance`` from one level's ``pages``, ``bad_pages`` and ``prior_rate``.

    A beta-binomial count over n pages has 1 + (n - 1) * r times the binomial variance, and the prior strength
    is 1 / r - 1. The level's intraclass correlation r is estimated by the method of moments. The prior mean is
    itself an estimate, so ``prior_variance`` is added to the variance, scaled by the squared shrinkage weight.
    """
    level_df = stored(level_df)
    pages = col("pages").cast("double")
    bad_pages = col("bad_pages")
    prior_rate = col("prior_rate")
    dispersion = (bad_pages - pages * prior_rate) ** 2 / (
        pages * prior_rate * (1 - prior_rate)
    )
    correlation_expr = F.sum((dispersion - 1) / pages) / F.sum(1 - 1 / pages)
    correlation = level_df.filter("pages > 1").agg(correlation_expr).first()[0]
    prior_strength = WEAKEST_PRIOR
    if correlation is not None:
        prior_strength = max(
            1 / max(correlation, 1 / (STRONGEST_PRIOR + 1)) - 1, WEAKEST_PRIOR
        )
    rate = (bad_pages + prior_strength * prior_rate) / (pages + prior_strength)
    propagated_variance = (
        col("prior_variance") * (prior_strength / (pages + prior_strength)) ** 2
    )
    return level_df.withColumns(
        {
            "bad_rate": rate,
            "variance": rate * (1 - rate) / (pages + prior_strength + 1)
            + propagated_variance,
        }
    )
