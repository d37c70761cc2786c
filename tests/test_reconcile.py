"""Reconciliation statuses on hand-built daily counts."""

import datetime as dt

from pyspark.sql import functions as F

from paylens.operators.reconcile import (
    FEED_DAY_CLOSE_MINUTES,
    business_date,
    reconcile_daily_bank,
)

D1, D2, D3 = dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)


def test_statuses(spark):
    rows = []
    # 100 payments of BNK1 on D1, 3 failed.
    for i in range(100):
        rows.append((f"A{i}", dt.datetime(2024, 1, 1, 10), "BNK1", "FAILED" if i < 3 else "SUCCESS"))
    rows.append(("B0", dt.datetime(2024, 1, 2, 9), "BNK1", "SUCCESS"))
    rows.append(("C0", dt.datetime(2024, 1, 1, 9), "BNK2", "SUCCESS"))
    rows.append(("E0", dt.datetime(2024, 1, 1, 9), "BNK4", "SUCCESS"))
    summary = spark.createDataFrame(
        rows, "transaction_id string, timestamp timestamp_ntz, payer_bank_id string, stage_status string")
    report = spark.createDataFrame(
        [(D1, "BNK1", 60, 1, "f0"), (D1, "BNK1", 40, 1, "f1"),   # 100 and 2: within 1%
         (D2, "BNK1", 1, 0, "f0"),                                 # exact match
         (D1, "BNK2", 5, None, "f0"),                              # NULL failures: mismatch
         (D3, "BNK3", 4, 1, "f0")],                                # only reported
        "summary_date date, bank_id string, total_txns long, failed_txns long, source_system string")
    got = {(r.summary_date, r.bank_id): r for r in reconcile_daily_bank(summary, report).collect()}
    assert got[(D1, "BNK1")].status == "within_tolerance" and got[(D1, "BNK1")].delta_failed == 1
    assert got[(D2, "BNK1")].status == "match"
    assert got[(D1, "BNK2")].status == "mismatch" and got[(D1, "BNK2")].reported_failed is None
    assert got[(D3, "BNK3")].status == "only_reported" and got[(D3, "BNK3")].computed_total is None
    assert got[(D1, "BNK4")].status == "only_computed"


def test_tolerance_is_relative_to_the_reported_total(spark):
    rows = [(f"A{i}", dt.datetime(2024, 1, 1, 10), "BNK1", "SUCCESS") for i in range(100)]
    summary = spark.createDataFrame(
        rows, "transaction_id string, timestamp timestamp_ntz, payer_bank_id string, stage_status string")
    report = spark.createDataFrame(
        [(D1, "BNK1", 99, 0, "f0")],
        "summary_date date, bank_id string, total_txns long, failed_txns long, source_system string")
    # A delta of 1 exceeds 1% of 99.
    assert reconcile_daily_bank(summary, report).first().status == "mismatch"


def test_business_date_moves_payments_from_the_close_to_the_next_day(spark):
    times = [
        dt.datetime(2024, 3, 1, 23, 29, 59),
        dt.datetime(2024, 3, 1, 23, 30, 0),
        dt.datetime(2024, 12, 31, 23, 45, 0),
        dt.datetime(2024, 3, 2, 0, 0, 0),
        None,
    ]
    df = spark.createDataFrame([(t,) for t in times], "ts timestamp_ntz")
    got = [r[0] for r in df.select(business_date(F.col("ts"), FEED_DAY_CLOSE_MINUTES)).collect()]
    assert got == [dt.date(2024, 3, 1), dt.date(2024, 3, 2), dt.date(2025, 1, 1),
                   dt.date(2024, 3, 2), None]
    calendar = [r[0] for r in df.select(business_date(F.col("ts"))).collect()]
    assert calendar == [t.date() if t else None for t in times]
