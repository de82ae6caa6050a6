"""Adjust document quality scores with site-level priors using hierarchical empirical Bayes.

Each host's rate of good documents is modeled as beta-distributed around the global rate, and each path's rate around
that of its host. The variances are estimated from the corpus by the method of moments. Sites with few documents
shrink toward the parent level, while estimates for large sites are dominated by their own data.

All statistics are per-path or per-host sums, partially aggregated before the shuffle, so skewed hosts are cheap.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    expr,
    greatest,
    isnotnull,
    lit,
    log,
    log1p,
    lower,
    regexp_extract,
    regexp_replace,
    try_parse_url,
    when,
)

from tallyhouse.functions.numbers import zero_if_null
from tallyhouse.llm.bounded import join_lookup
from tallyhouse.operators.joins import skew_join
from tallyhouse.sources.scratch import materialize, materialize_with_metric

# Bounds on prior strength, expressed as an equivalent number of documents.
MIN_STRENGTH, MAX_STRENGTH = 1.0, 1e6


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host without a leading `www.` or `m.`, or null for an invalid URL."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^(www|m)\.", "")


def extract_path_section(url: Column | str) -> Column:
    """Return the top-level directory of the URL path, or an empty string for a root-level page."""
    return regexp_extract(try_parse_url(url, lit("PATH")), "^/([^/]*)/", 1)


def apply_site_priors(
    predictions: DataFrame, train_positive_rate: float, id_col: str = "doc_id"
) -> DataFrame:
    """Combine each row's `log_odds` with priors estimated from the other documents on its `host` and `path`.

    `train_positive_rate` is the fraction of good examples the classifier was trained on. Returns one row per input row
    with `id_col`, `host`, `path`, the classifier's `text_score`, both priors, and the posterior probability `score`.
    To avoid double counting, `host_prior` uses only the host's other paths, and `path_prior` adds only the path's
    other documents.

    Rows with a null host use the global rate as their prior, and null paths form their own group. Null log-odds are
    treated as neutral. Duplicate rows all count, and other columns are dropped.
    """
    base_log_odds = math.log(train_positive_rate / (1 - train_positive_rate))
    docs = predictions.select(
        id_col,
        "host",
        "path",
        coalesce("log_odds", lit(base_log_odds)).alias("log_odds"),
    )
    docs = docs.withColumn("text_score", _sigmoid(col("log_odds")))
    smoothed_rate = (zero_if_null(F.sum("text_score")) + 1) / (count("*") + 2)
    docs, global_rate = materialize_with_metric(docs, "evidence", smoothed_rate)

    sum_cols = {
        "n": lit(1),
        "good": col("text_score"),
        "squares": col("text_score") ** 2,
    }
    by_path = docs.filter(isnotnull("host")).groupBy("host", "path")
    path_stats = materialize(
        by_path.agg(*(F.sum(value).alias(name) for name, value in sum_cols.items())),
        "paths",
    )
    host_stats = path_stats.groupBy("host").agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    host_strength, path_strength = _estimate_prior_strengths(
        host_stats, path_stats, global_rate
    )

    site_stats = skew_join(
        path_stats,
        host_stats.selectExpr("host", "n AS host_n", "good AS host_good"),
        "host",
    )
    host_prior = _shrink_toward_prior(
        expr("host_good - good"), expr("host_n - n"), lit(global_rate), host_strength
    )
    site_stats = materialize(
        site_stats.select("host", "path", "n", "good", host_prior.alias("host_prior")),
        "sites",
    )
    path_prior = _shrink_toward_prior(
        expr("good - text_score"), col("n") - 1, col("host_prior"), path_strength
    )
    prior_log_odds = log("path_prior") - log1p(-col("path_prior"))
    return (
        join_lookup(
            docs, site_stats, {"host": col("host"), "path": col("path")}, "left"
        )
        .withColumn("path_prior", path_prior)
        .fillna(global_rate, ["host_prior", "path_prior"])
        .withColumn("score", _sigmoid(col("log_odds") - base_log_odds + prior_log_odds))
        .select(
            id_col, "host", "path", "text_score", "host_prior", "path_prior", "score"
        )
    )


def _estimate_prior_strengths(
    host_stats: DataFrame, path_stats: DataFrame, global_rate: float
) -> tuple[float, float]:
    """Estimate the strength, in documents, of the global prior for a host and of the host prior for a path.

    Uses nested ANOVA to estimate the variance between paths and between hosts in excess of sampling noise.
    """
    size_ratios = path_stats.groupBy("host").agg(
        expr("sum(pow(n, 2)) / sum(n) AS ratio")
    )
    host_aggs = (
        "count(*)",
        "sum(n)",
        "sum(good)",
        "sum(good * good / n)",
        "sum(pow(n, 2))",
    )
    path_aggs = "count(*)", "sum(squares)", "sum(good * good / n)", "sum(pow(n, 2))"
    n_hosts, n, score_sum, host_sum_sq, host_size_sum_sq = host_stats.selectExpr(
        *host_aggs
    ).first()
    n_paths, total_sum_sq, path_sum_sq, path_size_sum_sq = path_stats.selectExpr(
        *path_aggs
    ).first()
    (size_ratio_sum,) = size_ratios.selectExpr("sum(ratio)").first()
    if not n_hosts or n == n_paths:
        return MAX_STRENGTH, MAX_STRENGTH

    residual_var = (total_sum_sq - path_sum_sq) / (n - n_paths)
    path_var = host_var = 0.0
    if n_paths > n_hosts:
        path_var = max(
            path_sum_sq - host_sum_sq - (n_paths - n_hosts) * residual_var, 0
        ) / (n - size_ratio_sum)
    if n_hosts > 1:
        explained_sum_sq = (n_hosts - 1) * residual_var + (
            size_ratio_sum - path_size_sum_sq / n
        ) * path_var
        host_var = max(host_sum_sq - score_sum**2 / n - explained_sum_sq, 0) / (
            n - host_size_sum_sq / n
        )
    max_variance = global_rate * (1 - global_rate)
    return _beta_prior_strength(max_variance, host_var), _beta_prior_strength(
        max_variance - host_var, path_var
    )


def _beta_prior_strength(max_variance: float, variance: float) -> float:
    """Solve `variance = max_variance / (s + 1)` for the beta prior strength s, clamped to the allowed range."""
    return (
        min(max(max_variance / variance - 1, MIN_STRENGTH), MAX_STRENGTH)
        if variance > 1e-12
        else MAX_STRENGTH
    )


def _shrink_toward_prior(
    score_sum: Column, n: Column, prior: Column, strength: float
) -> Column:
    posterior_mean = (greatest(score_sum, lit(0.0)) + strength * prior) / (n + strength)
    return when(posterior_mean > 1 - 1e-12, 1 - 1e-12).otherwise(posterior_mean)


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
