"""Document-level and host-level quality filters.

A host where most pages fail the rules is probably a spam farm, so its remaining pages are dropped
too. A raw failure rate would reject a host for a single bad page, so rates are shrunk toward a beta
prior fitted on all hosts (empirical Bayes). Small hosts therefore stay close to the prior mean.
"""

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    lit,
    log,
    lower,
    posexplode,
    regexp_replace,
    try_parse_url,
    when,
)

from ratewright.llm.frames import join_group_columns, let
from ratewright.llm.kernels import apply_text_udf
from ratewright.sources.workspace import materialize

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# The prior is at least as strong as a uniform prior, and is capped for when hosts do not differ.
MIN_PRIOR_DOCS = 2.0
MAX_PRIOR_DOCS = 1000.0
PRIOR_WEIGHTS = np.geomspace(MIN_PRIOR_DOCS, MAX_PRIOR_DOCS, 128).tolist()

# Priors within this tolerance of the best log-likelihood are tied; the largest weight is chosen.
LIKELIHOOD_TOLERANCE = 0.01

_ROUNDING_TOLERANCE = 1e-12
_STIRLING_SHIFT = 8
_SYMBOLS = b"#*$%&|<>"
_WINDOW_WORDS = 3
_SPACING_AND_CONTINUATION_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))

# (pattern, replacement) pairs, applied in order: comments, scripts and styles; line-breaking tags;
# all other tags; and HTML entities.
MARKUP_PATTERNS = (
    (
        r"(?is)<!--.*?(-->|\z)|<script\b.*?(</script\s*>|\z)|<style\b.*?(</style\s*>|\z)",
        "",
    ),
    (
        r"(?i)</?(article|br|div|footer|h[1-6]|header|li|nav|p|section|t[dhr]|title)\b[^<>]*>",
        "\n",
    ),
    (r"(?i)<[a-z/!?][^<>]*>", ""),
    ("&lt;", "<"),
    ("&gt;", ">"),
    ("&quot;", '"'),
    ("&nbsp;", " "),
    ("&amp;", "&"),
)


@dataclass(frozen=True)
class RuleThresholds:
    """Quality rule thresholds. Percentages are integers so that boundary comparisons are exact."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbol_percent: int = 10
    max_host_failure_rate: float = 0.5

    def decisive(self) -> dict[str, Column]:
        """Return the failure conditions that drop a document regardless of its host."""
        n_words = col("n_words")
        return {
            "short": n_words < self.min_words,
            "repetitive": 100 * col("n_repeat_words")
            > self.max_repeat_percent * n_words,
        }

    def failures(self) -> dict[str, Column]:
        """Return all conditions that count toward a host's failure rate.

        A high symbol ratio alone does not drop a document, as it may be a table or source code.
        """
        symbol_heavy = 100 * col("n_symbols") > self.max_symbol_percent * col(
            "word_chars"
        )
        return self.decisive() | {"symbol_heavy": symbol_heavy}


def extract_host(url: Column | str) -> Column:
    """Return a URL's lowercase host without a leading ``www.`` or ``m.``, or null if it has none."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^(www|m)\.|\.$", "")


def strip_markup(html: Column | str) -> Column:
    """Strip HTML using ``MARKUP_PATTERNS`` so that markup does not inflate the symbol count."""
    for pattern, replacement in MARKUP_PATTERNS:
        html = regexp_replace(html, pattern, replacement)
    return html


def text_counts(text: Column | str) -> Column:
    """Compute ``COUNT_COLUMNS`` over the full text as a struct; all zero for null or empty text.

    The fields count words, characters in words, markup symbols, non-blank lines that duplicate an
    earlier line, and words covered by a repeated trigram.
    """
    fields = ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    return apply_text_udf(_compute_text_counts, f"struct<{fields}>", text)


def evaluate_hosts(
    counts_df: DataFrame, thresholds: RuleThresholds = RuleThresholds()
) -> DataFrame:
    """Aggregate ``COUNT_COLUMNS`` by ``host`` into per-rule failure counts and a rejection flag.

    ``host_failure_rate`` is the posterior mean fraction of documents that fail any rule, and
    ``host_rejected`` is true when it exceeds the threshold. Documents with a null host are
    unrelated, so their group is excluded from the prior, has a null rate and is never rejected.
    """
    failures = thresholds.failures()
    rule_counts = [
        count_if(failed).alias(f"n_{name}") for name, failed in failures.items()
    ]
    n_failed = count_if(greatest(*failures.values())).alias("n_failed")
    hosts_df = counts_df.groupBy("host").agg(
        count("*").alias("n_docs"), n_failed, *rule_counts
    )
    hosts_df = materialize(hosts_df)

    prior_mean, prior_weight = _fit_beta_prior(hosts_df.filter(isnotnull("host")))
    posterior_mean = (col("n_failed") + prior_mean * prior_weight) / (
        col("n_docs") + prior_weight
    )
    rate = when(isnotnull("host"), posterior_mean)
    rejected = coalesce(rate > thresholds.max_host_failure_rate, lit(False))
    return hosts_df.withColumns({"host_failure_rate": rate, "host_rejected": rejected})


def apply_host_rules(
    docs: DataFrame,
    host: Column | str = "source",
    thresholds: RuleThresholds = RuleThresholds(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``COUNT_COLUMNS``, ``base_failed``, ``kept`` and host-level results.

    A document is kept if it fails no ``RuleThresholds.decisive`` rule and its host is not rejected.
    Null and empty texts fail as too short. Every row is counted and returned, including duplicates
    and null ids. Other columns are ignored, and empty input gives empty output. The text column is
    never shuffled.
    """
    host = col(host) if isinstance(host, str) else host
    nested_df = docs.select(
        col(id_col).alias("id"),
        host.alias("host"),
        text_counts(text_col).alias("counts"),
    )
    counts_df = materialize(nested_df.select("id", "host", "counts.*"))
    joined_df = join_group_columns(
        counts_df, evaluate_hosts(counts_df, thresholds), "host", "n_docs", spread="id"
    )
    base_failed = greatest(*thresholds.decisive().values())
    return joined_df.select(
        col("id").alias(id_col),
        *COUNT_COLUMNS,
        base_failed.alias("base_failed"),
        (~base_failed & ~col("host_rejected")).alias("kept"),
        "host",
        "host_failure_rate",
        "host_rejected",
    )


def _fit_beta_prior(hosts_df: DataFrame) -> tuple[float, float]:
    """Return the mean and weight (in documents) of the maximum-likelihood beta prior.

    Runs a grid search over ``PRIOR_WEIGHTS``. In each candidate's mean, a host counts for at most
    that many documents, so one huge host cannot dominate the prior. A single-page host is equally
    likely under any weight, so a crawl's long tail cannot mask the variance among larger hosts.
    """
    n_docs, n_failed, n_hosts, trial = map(
        col, ["n_docs", "n_failed", "count", "trial"]
    )
    histogram_df = hosts_df.groupBy("n_docs", "n_failed").count()
    trials_df = histogram_df.select(
        "*", posexplode(lit(PRIOR_WEIGHTS)).alias("trial", "weight")
    )

    def aggregate_by_trial(agg_expr: Column) -> list[float]:
        return [
            value
            for _, value in sorted(trials_df.groupBy(trial).agg(agg_expr).collect())
        ]

    weight = col("weight")
    host_weight = n_hosts / (n_docs + weight)
    means = aggregate_by_trial(
        F.sum(host_weight * n_failed) / F.sum(host_weight * n_docs)
    ) or [0.0]
    if min(means[-1], 1 - means[-1]) < _ROUNDING_TOLERANCE:
        return means[-1], MAX_PRIOR_DOCS

    alpha = lit(means)[trial] * weight
    log_numerator = _log_rising_factorial(alpha, n_failed) + _log_rising_factorial(
        weight - alpha, n_docs - n_failed
    )
    log_likelihoods = np.array(
        aggregate_by_trial(
            F.sum(n_hosts * (log_numerator - _log_rising_factorial(weight, n_docs)))
        )
    )
    best_index = np.flatnonzero(
        log_likelihoods >= log_likelihoods.max() - LIKELIHOOD_TOLERANCE
    )[-1]
    return means[best_index], PRIOR_WEIGHTS[best_index]


def _log_rising_factorial(start: Column, n: Column) -> Column:
    """Return ``log(start * (start + 1) * ... * (start + n - 1))`` for a positive ``start``."""
    return let(start + n, _log_gamma) - let(start, _log_gamma)


def _log_gamma(x: Column) -> Column:
    """Approximate log-gamma, up to a constant, within 1e-9 using a shifted Stirling series."""
    z = x + _STIRLING_SHIFT
    series = (
        (z - 0.5) * log(z) - z + 1 / (12 * z) - 1 / (360 * z**3) + 1 / (1260 * z**5)
    )
    return series - log(math.prod(x + step for step in range(_STIRLING_SHIFT)))


def _compute_text_counts(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.translate(None, _SPACING_AND_CONTINUATION_BYTES)),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_repeat_words(words),
    )


def _count_repeat_words(words: list[bytes]) -> int:
    ngrams = list(zip(*(words[shift:] for shift in range(_WINDOW_WORDS))))
    ngram_counts = Counter(ngrams)
    if len(ngram_counts) == len(ngrams):
        return 0
    is_repeated = np.fromiter(map(ngram_counts.__getitem__, ngrams), np.int64) > 1
    return int(
        np.count_nonzero(np.convolve(is_repeated, np.ones(_WINDOW_WORDS, dtype=bool)))
    )
