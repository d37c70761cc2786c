"""The effects of several factors on failure, each with the others held equal."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.spec import DEFAULT_SPEC, FunnelSpec

FACTORS = ("payer_bank_tier", "os", "network_type", "transaction_type")


def fit_log_odds(levels: np.ndarray, total: np.ndarray, failed: np.ndarray, size: int) -> np.ndarray:
    """One weight per level and the intercept last, minimising the log loss over all
    counted payments plus half the squared weights.

    ``levels`` has a row per combination with the numbers of its levels, ``total`` and
    ``failed`` its payments. Newton steps, halved while they do not lower the loss."""
    columns = np.column_stack([levels, np.full(len(levels), size)])
    penalty = np.r_[np.ones(size), 0.0]
    share = failed.sum() / total.sum()
    weights = np.r_[np.zeros(size), np.log(share / (1 - share))]

    def loss(w: np.ndarray) -> float:
        odds = w[columns].sum(axis=1)
        return float((total * np.logaddexp(0, odds) - failed * odds).sum() + (penalty * w * w).sum() / 2)

    for _ in range(100):
        chance = 1 / (1 + np.exp(-weights[columns].sum(axis=1)))
        slope, curve = penalty * weights, np.diag(penalty)
        for a in columns.T:
            np.add.at(slope, a, total * chance - failed)
            for b in columns.T:
                np.add.at(curve, (a, b), total * chance * (1 - chance))
        step = np.linalg.solve(curve, slope)
        now = loss(weights)
        while loss(weights - step) > now and np.abs(step).max() > 1e-12:
            step = step / 2
        weights = weights - step
        if np.abs(step).max() < 1e-10:
            break
    return weights


def failure_factor_odds(
    summary: DataFrame, factors: Sequence[str] = FACTORS, spec: FunnelSpec = DEFAULT_SPEC
) -> DataFrame:
    """Per factor and level (NULL is one): payments, failed ones and the odds of failing
    against the factor's most frequent level, the other factors held equal; NULL when
    all payments failed or none did.

    Spark counts payments by combination of levels; the model is fitted to these
    counts, whose number depends on the levels and not on the payments."""
    failed = F.coalesce(F.col(spec.status_col) == spec.failed_value, F.lit(False))
    counts = summary.groupBy(spec.id_col, *factors).agg(F.max(failed).alias("failed")).groupBy(*factors).agg(
        F.count(F.lit(1)).alias("total"), F.count_if("failed").alias("failed")).collect()
    rows: dict[tuple, list[int]] = defaultdict(lambda: [0, 0])
    for c in counts:
        for factor in factors:
            rows[factor, c[factor]][0] += c["total"]
            rows[factor, c[factor]][1] += c["failed"]
    number = {level: i for i, level in enumerate(rows)}
    total, failures = (np.array([c[k] for c in counts], dtype=float) for k in ("total", "failed"))
    weights = None
    if 0 < failures.sum() < total.sum():
        levels = np.array([[number[factor, c[factor]] for factor in factors] for c in counts])
        weights = fit_log_odds(levels, total, failures, len(rows))
    base = {
        factor: min((k for k in rows if k[0] == factor), key=lambda k: (-rows[k][0], k[1] is None, (k[1] or "").encode()))
        for factor in factors if rows}
    found = [
        (factor, level, n, bad, None if weights is None else float(
            np.exp(weights[number[factor, level]] - weights[number[base[factor]]])))
        for (factor, level), (n, bad) in rows.items()]
    return summary.sparkSession.createDataFrame(
        found, "factor string, level string, transactions long, failed long, odds_ratio double")
