"""Hierarchical empirical Bayes priors for a document, estimated from the other documents on its site.

Rates follow a beta-binomial hierarchy of corpus, host and path. Each level's posterior shrinks toward its parent
level, with a strength determined by the between-group variance. A sparse site therefore stays close to its host
or corpus rate, a large site is dominated by its own data, and scores are unchanged if sites do not differ.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tripflow.operators.keyed import null_safe_join, stage_lookup_table
from tripflow.sources.scratch import release_staged, staged

_SITE_KEY = ["host", "path"]
# Prior strength is a pseudo-count of documents: at least 1, and this maximum if there is no between-group variance.
_MAX_PRIOR_STRENGTH = 1e9
_PROBABILITY_EPSILON = 1e-9


def with_posteriors(scored: DataFrame, traits: Sequence[str]) -> DataFrame:
    """For each trait, add ``TRAIT_prior`` and the posterior ``TRAIT`` from the probability ``TRAIT_evidence``.

    The prior is the leave-one-out posterior rate of the row's ``host`` and ``path``, which avoids counting the
    row's own evidence twice. Null is treated as an ordinary site key.
    """
    evidence_sums = [
        F.sum(f"{trait}_evidence").alias(f"path_{trait}") for trait in traits
    ]
    path_stats = staged(
        scored.groupBy(*_SITE_KEY).agg(
            F.count("*").cast("double").alias("path_rows"), *evidence_sums
        )
    )
    host_stats = path_stats.groupBy("host").agg(
        *(F.sum(f"path_{name}").alias(f"host_{name}") for name in ["rows", *traits])
    )
    row_bytes = 128 + 16 * len(traits) + 2 * F.octet_length(F.concat_ws("", "host"))
    site_stats = null_safe_join(
        path_stats, stage_lookup_table(host_stats, row_bytes), ["host"]
    )
    site_stats = stage_lookup_table(
        site_stats, row_bytes + 2 * F.octet_length(F.concat_ws("", "path"))
    )
    release_staged(path_stats)

    moments = site_stats.agg(
        *(_moments(trait).alias(trait) for trait in traits)
    ).first()
    columns = {}
    for trait in traits:
        corpus_rate, corpus_strength, host_strength = _estimate_hyperparameters(
            moments[trait]
        )
        evidence = F.col(f"{trait}_evidence")
        prior = F.lit(corpus_rate)
        for level, strength in (("host", corpus_strength), ("path", host_strength)):
            other_count = F.col(f"{level}_rows") - 1
            other_evidence = F.col(f"{level}_{trait}") - evidence
            prior = (other_evidence + strength * prior) / (other_count + strength)
        log_odds = _logit(evidence) - _logit(F.lit(corpus_rate)) + _logit(prior)
        columns |= {f"{trait}_prior": prior, trait: 1 / (1 + F.exp(-log_odds))}
    return (
        null_safe_join(scored, site_stats, _SITE_KEY)
        .withColumns(columns)
        .select(*scored.columns, *columns)
    )


def _moments(trait: str) -> Column:
    """Aggregate path statistics into ANOVA sums. Each path contributes its fraction of the host-level terms."""
    rows = F.col("path_rows")
    host_fraction = F.col("path_rows") / F.col("host_rows")
    path_rate = F.col(f"path_{trait}") / rows
    host_rate = F.col(f"host_{trait}") / F.col("host_rows")
    summands = {
        "rows": rows,
        "total": rows * path_rate,
        "hosts": host_fraction,
        "paths": F.lit(1),
        "host_squares": rows * host_rate**2,
        "path_squares": rows * path_rate**2,
        "host_crowding": rows * F.col("host_rows"),
        "path_crowding": rows * host_fraction,
    }
    return F.struct(*(F.sum(value).alias(name) for name, value in summands.items()))


def _estimate_hyperparameters(sums: Row) -> tuple[float, float, float]:
    """Estimate the corpus rate and the corpus and host prior strengths by the method of moments."""
    if not sums.rows:
        return 0.5, _MAX_PRIOR_STRENGTH, _MAX_PRIOR_STRENGTH

    def estimate_strength(
        variance: float, sum_of_squares: float, degrees_of_freedom: float, weight: float
    ) -> float:
        excess = sum_of_squares - degrees_of_freedom * variance
        if min(excess, degrees_of_freedom) < 1e-6:
            return _MAX_PRIOR_STRENGTH
        return min(max(variance * weight / excess - 1, 1), _MAX_PRIOR_STRENGTH)

    rate = sums.total / sums.rows
    ss_between_hosts = sums.host_squares - sums.total * rate
    ss_between_paths = sums.path_squares - sums.host_squares
    within_host_variance = (sums.total - sums.host_squares) / sums.rows
    return (
        rate,
        estimate_strength(
            rate * (1 - rate),
            ss_between_hosts,
            sums.hosts - 1,
            sums.rows - sums.host_crowding / sums.rows,
        ),
        estimate_strength(
            within_host_variance,
            ss_between_paths,
            sums.paths - sums.hosts,
            sums.rows - sums.path_crowding,
        ),
    )


def _logit(probability: Column) -> Column:
    clipped = F.least(
        F.greatest(probability, F.lit(_PROBABILITY_EPSILON)),
        F.lit(1 - _PROBABILITY_EPSILON),
    )
    return F.log(clipped) - F.log1p(-clipped)
