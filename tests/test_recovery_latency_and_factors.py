"""Recovery, latency, dashboard, factor and bank-merge reports on made-up payments."""

from __future__ import annotations

import datetime
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from paylens.operators.clean import repoint_merged_banks
from paylens.operators.factors import FACTORS, failure_factor_odds
from paylens.operators.funnel import stage_conversion, stage_stop_counts
from paylens.operators.latency import bank_response_watch, stage_latencies
from paylens.operators.ranks import exact_percentiles
from paylens.operators.recovery import failed_payment_recovery
from paylens.plans import jobs
from tests.conftest import data_dir

NOON = datetime.datetime(2024, 3, 1, 12)


def payments(spark, rows):
    """Summary rows from (id, customer, hours after noon, stage, status)."""
    return spark.createDataFrame(
        [(i, c, NOON + datetime.timedelta(hours=h) if h is not None else None, stage, status) for i, c, h, stage, status in rows],
        "transaction_id string, customer_id string, timestamp timestamp_ntz, stage_id string, stage_status string"
    ).withColumn("amount", F.lit(10).cast("decimal(12,2)"))


def test_recovery_at_equal_times_and_at_the_end_of_the_day(spark):
    rows = [
        ("a1", "a", 0, "STG3", "FAILED"), ("a2", "a", 24, "STG7", "SUCCESS"),  # exactly a day later counts
        ("b1", "b", 0, "STG3", "FAILED"), ("b2", "b", 24 + 1 / 3600, "STG7", "SUCCESS"),  # a second more does not
        ("c1", "c", 0, "STG4", "FAILED"), ("c2", "c", 0, "STG7", "SUCCESS"),  # nor does the same moment
        ("d1", "d", 0, "STG4", "FAILED"), ("d2", "d", 1, "STG5", "FAILED"), ("d3", "d", 13, "STG7", "SUCCESS"),
        ("e1", "e", 0, "stg3", "FAILED"), ("f1", None, 0, "STG1", "FAILED"), ("g1", "g", None, "STG1", "FAILED"),
    ]
    found = {r.stage_id: tuple(r)[1:4] for r in failed_payment_recovery(payments(spark, rows)).collect()}
    none = (0, 0, 0)
    assert found == {"STG1": none, "STG2": none, "STG3": (2, 1, 1), "STG4": (2, 1, 1), "STG5": (1, 1, 1), "STG6": none, "STG7": none}


def test_recovery_of_a_busy_customer_equals_looking_at_all_pairs(spark):
    draw = random.Random(4)
    rows = [(f"t{i}", draw.choice("xxxxy"), draw.randrange(0, 400) / 2, f"STG{draw.randint(1, 7)}",
             draw.choice(["FAILED", "FAILED", "FAILED", "SUCCESS", None])) for i in range(600)]
    expected = Counter()
    for _, customer, hour, stage, status in rows:
        if status == "FAILED":
            later = [r for r in rows if r[1] == customer and 0 < r[2] - hour <= 24]
            expected.update([(stage, "failed")] + [(stage, "returned")] * bool(later)
                            + [(stage, "recovered")] * any(r[4] != "FAILED" for r in later))
    for r in failed_payment_recovery(payments(spark, rows)).collect():
        assert [r.failed, r.returned, r.recovered] == [expected[r.stage_id, k] for k in ("failed", "returned", "recovered")]
        assert r.lost_amount == 10 * (r.failed - r.recovered)


@pytest.mark.parametrize("spread", [10, 5_000, 10**9])
def test_percentiles_equal_those_of_the_sorted_values(spark, spread):
    draw = random.Random(spread)
    values = [(draw.choice("aab"), draw.randrange(spread), draw.randint(0, 5)) for _ in range(400)] + [("c", 1, 0)]
    found = exact_percentiles(spark.createDataFrame(values, "g string, v long, n int"), ["g"], "v", "n", {"p50": 50, "p99": 99, "p100": 100})
    rows = found.collect()
    assert {r.g for r in rows} == {"a", "b"}
    for r in rows:
        listed = sorted(v for g, v, n in values if g == r.g for _ in range(n))
        assert (r.p50, r.p99, r.p100) == tuple(listed[math.ceil(q * len(listed) / 100) - 1] for q in (50, 99, 100))


def test_latencies_take_the_earliest_time_and_skip_gaps(spark):
    at = lambda seconds: NOON + datetime.timedelta(seconds=seconds)
    clean = spark.createDataFrame([("a", NOON), ("b", None)], "transaction_id string, timestamp timestamp_ntz")
    times = spark.createDataFrame(
        [("a", "STG1", at(1.5)), ("a", "STG1", at(3)), ("a", "STG2", at(1)), ("a", "STG4", at(4)), ("a", "STG5", at(4.0009)),
         ("a", "stg6", at(5)), ("a", "STG6", None), ("b", "STG1", at(1)), ("b", "STG2", at(2)), ("z", "STG1", at(1))],
        "transaction_id string, stage_id string, happened_at timestamp_ntz")
    found = {r.transaction_id: r.latencies for r in stage_latencies(clean, times).collect()}
    assert found == {"a": [1500, None, None, None, 0, None, None], "b": [None, 1000] + [None] * 5}


def test_timeouts_are_summed_over_calendar_days(spark):
    reason = "Remitter bank host timed out"
    days = {0: 1, 5: 1, 12: 1, 13: 0, 14: 1}  # timeouts by day; on other days nobody paid
    rows = [(f"p{d}", d * 24, "STG5", "FAILED" if n else "SUCCESS") for d, n in days.items()]
    summary = payments(spark, [(i, "c", h, stage, status) for i, h, stage, status in rows]).withColumns(
        {"payer_bank_name": F.lit("B"), "error_description": F.lit(reason)})
    none = spark.createDataFrame([], "transaction_id string, latencies array<long>")
    found = bank_response_watch(summary.unionAll(summary), none).orderBy("payment_date").collect()
    assert [(r.payments, r.timeouts, r.timeouts_7d, r.alert, r.p95_ms) for r in found] == [
        (1, 1, 1, False, None), (1, 1, 2, True, None), (1, 1, 1, False, None), (1, 0, 1, False, None), (1, 1, 2, True, None)]


def odds_by_descent(rows: list[dict]) -> dict:
    """The same weights from single payments, by plain gradient descent."""
    levels = sorted({(f, r[f]) for r in rows for f in FACTORS}, key=str)
    on = np.array([[r[f] == level for f, level in levels] for r in rows], dtype=float)
    failed = np.array([r["stage_status"] == "FAILED" for r in rows], dtype=float)
    weights, base = np.zeros(len(levels)), 0.0
    for _ in range(30_000):
        error = 1 / (1 + np.exp(-(on @ weights + base))) - failed
        weights, base = weights - 2e-3 * (on.T @ error + weights), base - 2e-3 * error.sum()
    return dict(zip(levels, weights))


def test_odds_equal_a_fit_to_single_payments(spark):
    draw = random.Random(9)
    rows = []
    for i in range(500):
        r = {"payer_bank_tier": draw.choice(["Tier-1", "Tier-1", "Tier-2", None]), "os": draw.choice(["Android", "iOS"]),
             "network_type": draw.choice(["4G", "WiFi", "3G"]), "transaction_type": draw.choice(["P2P", "P2M"])}
        bad = draw.random() < 0.1 + 0.3 * (r["payer_bank_tier"] == "Tier-2") + 0.2 * (r["network_type"] == "3G")
        rows.append({"transaction_id": str(i), "stage_status": "FAILED" if bad else "SUCCESS", **r})
    kind = "transaction_id string, stage_status string, " + ", ".join(f"{f} string" for f in FACTORS)
    found = failure_factor_odds(spark.createDataFrame(rows, kind)).collect()
    weights = odds_by_descent(rows)
    assert len(found) == len(weights)
    for factor in FACTORS:
        own = [r for r in found if r.factor == factor]
        base = min(own, key=lambda r: (-r.transactions, r.level is None, r.level or ""))
        assert base.odds_ratio == 1 and sum(r.transactions for r in own) == 500
        for r in own:
            assert r.odds_ratio == pytest.approx(math.exp(weights[factor, r.level] - weights[factor, base.level]), rel=0.01)


def test_odds_without_failures_or_payments_are_unknown(spark):
    kind = "transaction_id string, stage_status string, " + ", ".join(f"{f} string" for f in FACTORS)
    rows = spark.createDataFrame([("a", "SUCCESS", "Tier-1", None, "4G", "P2P")], kind)
    assert {r.odds_ratio for r in failure_factor_odds(rows).collect()} == {None}
    assert failure_factor_odds(rows.where("false")).count() == 0


def test_merged_banks_are_repointed_once_and_for_all(spark):
    variants = spark.createDataFrame(
        [("B1", "B1"), ("B1_DUP", "B1"), ("B2_dup", "B2"), ("B2_Dup", "B0"), ("B2", "B2")], "bank_id string, canonical_bank_id string")
    ids = {"B1_DUP": "B1", "B1_dup": "B1", "B2_dup": "B2", "B2_DUP": "B0", "B2": "B2", "B3_DUP": "B3_DUP", "b1": "b1", None: None}
    given = spark.createDataFrame([(i, i, 1) for i in ids], "payer_bank_id string, payee_bank_id string, n int")
    once = repoint_merged_banks(given, variants)
    assert once.columns == given.columns
    assert sorted(map(str, once.collect())) == sorted(str(r) for r in spark.createDataFrame(
        [(i, i, 1) for i in ids.values()], given.schema).collect())
    assert sorted(map(str, repoint_merged_banks(once, variants).collect())) == sorted(map(str, once.collect()))


def test_dashboard_counts_add_up_to_the_funnel(spark):
    folder = data_dir("odd")
    total = {r.stage_id: (r.reached, r.stopped) for r in jobs.dashboard_extract(spark, folder).groupBy("stage_id").agg(
        F.sum("reached").alias("reached"), F.sum("stopped").alias("stopped")).collect()}
    rows = jobs.payments_with(spark, folder)
    reached = {r.stage_id: r.reached for r in stage_conversion(rows).collect()}
    stopped = {r.stage_id: r.transactions for r in stage_stop_counts(rows).collect()}
    assert total == {s: (reached[s], stopped[s]) for s in reached}


def test_alerts_are_stored_as_a_table_of_their_own(spark):
    watched = jobs.bank_response_watch(spark, data_dir("sf0.01"))
    databases = [d.name for d in spark.catalog.listDatabases() if d.name.startswith("paylens_bank_response_alerts_")]
    stored = [spark.table(f"`{d}`.bank_response_alerts").count() for d in databases]
    assert watched.where("alert").count() in stored
