"""Filter pages by host reputation, estimated from labelled pages with hierarchical empirical Bayes.

Each host's bad-page rate has a beta prior centred on the rate of its registered domain. The domain rate is in turn
shrunk towards its public suffix, and the suffix rate towards the crawl-wide rate. Hosts with many labels therefore
rely on their own data, while hosts with few or none fall back on the parent level. Each level's prior strength is
estimated from the variance between siblings. The model uses per-host counts; only the page id and URL are read.
"""

from collections.abc import Collection, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    sqrt,
    try_divide,
    when,
)

from credit_signals.llm.joins import join_lookup_table
from credit_signals.llm.urls import (
    COMPOUND_SUFFIXES,
    UrlRule,
    domain_and_suffix,
    longest_matching_rule,
    normalize_host,
    url_host,
    url_path,
)
from credit_signals.sources.workspace import materialize

# Prior strength as a pseudo-count of labelled pages: minimum, fallback when it cannot be estimated, and maximum.
WEAKEST_PRIOR = 2.0
DEFAULT_PRIOR = 10.0
STRONGEST_PRIOR = 200.0

_LEVELS = ("host", "domain", "suffix", "crawl")


def filter_urls(
    pages: DataFrame,
    labels: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_share: float = 0.5,
    z_score: float = 1.645,
    id_col: str = "page_id",
    url_col: str = "url",
    compound_suffixes: Collection[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Assign each page an allow or block verdict. ``labels`` has the id and a boolean ``bad`` for labelled pages.

    The longest matching rule takes precedence. If no rule matches, a page is blocked when the lower bound of its
    host's bad-page rate, ``z_score`` posterior standard deviations below the mean, exceeds ``max_bad_share``.

    Returns one row per input row: the id, ``host``, ``path``, ``rule``, ``verdict``, ``bad_share`` and
    ``bad_share_floor``. URLs that are null or lack ``://`` are grouped under the empty host. Label rows with a null
    id or label are ignored; pages and labels are not deduplicated. If there are no labels, only rules can block.
    """
    parsed_df = pages.select(
        col(id_col).alias("id"),
        url_host(url_col).alias("host"),
        url_path(url_col).alias("path"),
    )
    labelled_df = parsed_df.join(
        labels.select(col(id_col).alias("id"), "bad"), "id", "left"
    )
    lower_bound = greatest(col("bad_share") - z_score * col("deviation"), lit(0.0))
    bounds_df = host_reputation(labelled_df, compound_suffixes).select(
        "host", "bad_share", lower_bound.alias("bad_share_floor")
    )
    scored_df = join_lookup_table(parsed_df, bounds_df, "host").withColumn(
        "fit", longest_matching_rule(col("host"), col("path"), rules)
    )
    reputation_verdict = when(
        col("bad_share_floor") > max_bad_share, "block"
    ).otherwise("allow")
    return scored_df.select(
        col("id").alias(id_col),
        "host",
        "path",
        "fit.rule",
        coalesce("fit.verdict", reputation_verdict).alias("verdict"),
        "bad_share",
        "bad_share_floor",
    )


def host_reputation(
    pages: DataFrame, compound_suffixes: Collection[str] = COMPOUND_SUFFIXES
) -> DataFrame:
    """Estimate each host's posterior bad-page rate from ``host`` and the boolean ``bad`` (null if unlabelled).

    Returns ``host``, ``domain``, ``suffix``, ``n_labelled``, ``n_bad``, and the posterior mean (``bad_share``) and
    standard deviation (``deviation``).
    """
    host_counts = pages.groupBy("host").agg(
        count("bad").alias("n_labelled"), count_if("bad").alias("n_bad")
    )
    domain, suffix = domain_and_suffix(col("name"), compound_suffixes)
    normalized_df = host_counts.withColumn("name", normalize_host(col("host")))
    level_counts = {
        "host": materialize(
            normalized_df.withColumns(
                {"domain": domain, "suffix": suffix, "crawl": lit("")}
            )
        )
    }
    for depth, (level, parent) in enumerate(pairwise(_LEVELS), 1):
        level_counts[parent] = materialize(
            _roll_up(level_counts[level], _LEVELS[depth:])
        )

    posterior = level_counts["crawl"].withColumn(
        "bad_share", (col("n_bad") + 0.5) / (col("n_labelled") + 1)
    )
    for parent, level in pairwise(reversed(_LEVELS)):
        prior_strength = _prior_strength(level_counts[parent])
        priors = posterior.select(parent, col("bad_share").alias("prior_share"))
        effective_n = col("n_labelled") + prior_strength
        mean = (col("n_bad") + prior_strength * col("prior_share")) / effective_n
        moments = {
            "bad_share": mean,
            "deviation": sqrt(mean * (1 - mean) / (effective_n + 1)),
        }
        posterior = join_lookup_table(level_counts[level], priors, parent).withColumns(
            moments
        )
    return posterior.select(
        "host", "domain", "suffix", "n_labelled", "n_bad", "bad_share", "deviation"
    )


def _roll_up(child_counts: DataFrame, parent_keys: Sequence[str]) -> DataFrame:
    """Aggregate counts to the parent level, including the sums of squares that ``_prior_strength`` needs."""
    n_labelled = col("n_labelled")
    n_bad = col("n_bad")
    return child_counts.groupBy(*parent_keys).agg(
        count_if(n_labelled > 0).alias("n_children"),
        F.sum(try_divide(n_bad**2, n_labelled)).alias("bad_squares"),
        F.sum(n_labelled**2).alias("size_squares"),
        F.sum(n_labelled).alias("n_labelled"),
        F.sum(n_bad).alias("n_bad"),
    )


def _prior_strength(parent_counts: DataFrame) -> float:
    """Estimate the beta prior's ``alpha + beta`` from the ANOVA intraclass correlation of labels within a child."""
    n_labelled = col("n_labelled")
    n_parents, n_children, n, n_bad, child_squares, parent_squares, size_squares = (
        parent_counts.filter(n_labelled > 0)
        .agg(
            count("*"),
            F.sum("n_children"),
            F.sum(n_labelled),
            F.sum("n_bad"),
            F.sum("bad_squares"),
            F.sum(col("n_bad") ** 2 / n_labelled),
            F.sum(col("size_squares") / n_labelled),
        )
        .first()
    )
    if not n_parents or not n_parents < n_children < n:
        return DEFAULT_PRIOR
    ms_between = (child_squares - parent_squares) / (n_children - n_parents)
    ms_within = (n_bad - child_squares) / (n - n_children)
    if ms_between <= ms_within:
        return STRONGEST_PRIOR
    effective_group_size = (n - size_squares) / (n_children - n_parents)
    return min(
        max(effective_group_size * ms_within / (ms_between - ms_within), WEAKEST_PRIOR),
        STRONGEST_PRIOR,
    )
