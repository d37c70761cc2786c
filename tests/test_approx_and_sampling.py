"""Approximate reports against exact brute force; random samples."""

import math
from collections import Counter

from pyspark.sql import functions as F

from paylens.plans import jobs
from tests.conftest import data_dir


def test_approx_failure_rate_within_five_percent(spark):
    folder = data_dir("sf0.01")
    approx = {r.payer_bank_name: r for r in jobs.approx_failure_rate_by_payer_bank(spark, folder).collect()}
    summary = jobs.summary_of(spark, folder).where(F.col("payer_bank_name").isNotNull())
    exact = {
        r.payer_bank_name: r
        for r in summary.groupBy("payer_bank_name").agg(
            F.countDistinct("transaction_id").alias("total"),
            F.countDistinct(F.when(F.col("stage_status") == "FAILED", F.col("transaction_id")))
            .alias("failed"),
        ).collect()
    }
    assert set(approx) == set(exact)
    for bank, e in exact.items():
        a = approx[bank]
        assert abs(a.total - e.total) <= 0.05 * e.total
        assert abs(a.failed - e.failed) <= 0.05 * e.failed


def test_approx_quantiles_rank_error(spark):
    folder = data_dir("sf0.01")
    got = {r.txn_type: r for r in jobs.approx_amount_quantiles(spark, folder).collect()}
    amounts = {}
    for r in jobs.clean_transactions(spark, folder).select("txn_type", "amount").collect():
        if r.txn_type is not None:
            amounts.setdefault(r.txn_type, []).append(r.amount)
    assert set(got) == set(amounts)
    for t, values in amounts.items():
        values.sort()
        n = len(values)
        assert got[t].transactions == n
        for q, v in ((0.5, got[t].p50), (0.9, got[t].p90), (0.99, got[t].p99)):
            target = math.ceil(q * n)
            # Ranks (1-based) the value occupies among the sorted amounts.
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (t, q, v)


def test_sample_rows_are_summary_rows(spark):
    folder = data_dir("sf0.001")
    sample = jobs.sample_rows(spark, folder)
    summary = jobs.summary_of(spark, folder)
    assert sample.columns == summary.columns
    got = [tuple(r) for r in sample.collect()]
    assert len(got) == 10
    available = Counter(tuple(r) for r in summary.collect())
    for row, k in Counter(got).items():
        assert available[row] >= k
