"""Cleaning rules on hand-built payment records, odd values included."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from paylens.operators import clean
from paylens.spec import RAW_TRANSACTION_COLUMNS

LOADED = dt.datetime(2024, 1, 2, 0, 0, 0)


def raw_txns(spark, rows):
    """Rows of (id, timestamp, amount, payee, device) with fixed other fields."""
    full = [
        (tid, ts, "CUST1", amount, "P2P", "BNK001", payee, device, "SUCCESS", "STG7", LOADED)
        for tid, ts, amount, payee, device in rows
    ]
    schema = ", ".join(
        f"{c} {'timestamp_ntz' if c == 'loaded_at' else 'string'}" for c in RAW_TRANSACTION_COLUMNS
    )
    return spark.createDataFrame(full, schema)


AMOUNTS = [
    ("1950.32", Decimal("1950.32")),
    ("542", Decimal("542.00")),
    ("-3.5", Decimal("-3.50")),
    ("0", Decimal("0.00")),
    ("-0.00", Decimal("0.00")),
    ("12.345", Decimal("12.35")),
    ("0" * 37 + "12.50", Decimal("12.50")),
    ("1e3", None),
    ("+5", None),
    (".5", None),
    (" 250.00", None),
    ("1,250.00", None),
    ("₹500", None),
    ("5d", None),
    ("NaN", None),
    ("abc", None),
    ("", None),
    ("10000000000", None),
    ("12.\n", None),
]


def test_strict_amounts(spark):
    rows = [(f"T{i}", "2024-01-05 10:00:00", a, "BNK002", "DEV1") for i, (a, _) in enumerate(AMOUNTS)]
    out = {r.transaction_id: r.amount for r in clean.clean_transactions(raw_txns(spark, rows)).collect()}
    for i, (_, expected) in enumerate(AMOUNTS):
        assert out.get(f"T{i}") == expected, AMOUNTS[i]


TIMES = [
    ("2024-01-05 03:04:05", dt.datetime(2024, 1, 5, 3, 4, 5)),
    ("2024-1-5 3:04:05", dt.datetime(2024, 1, 5, 3, 4, 5)),
    ("2024-02-30 10:00:00", None),
    ("2024-01-05T03:04:05", None),
    ("2024-01-05 03:04:05.250", None),
    ("05/01/2024 03:04:05", None),
    ("", None),
    (None, None),
]


def test_strict_timestamps(spark):
    rows = [(f"T{i}", ts, "10.00", "BNK002", "DEV1") for i, (ts, _) in enumerate(TIMES)]
    out = {r.transaction_id: r.timestamp for r in clean.clean_transactions(raw_txns(spark, rows)).collect()}
    assert len(out) == len(TIMES)
    for i, (_, expected) in enumerate(TIMES):
        assert out[f"T{i}"] == expected, TIMES[i]


def test_lenient_timestamps_accept_iso_forms(spark):
    rows = [(f"T{i}", ts, "10.00", "BNK002", "DEV1") for i, (ts, _) in enumerate(TIMES)]
    out = {r.transaction_id: r.timestamp
           for r in clean.clean_transactions_lenient(raw_txns(spark, rows)).collect()}
    assert out["T3"] == dt.datetime(2024, 1, 5, 3, 4, 5)
    assert out["T4"] == dt.datetime(2024, 1, 5, 3, 4, 5, 250000)
    assert out["T1"] == dt.datetime(2024, 1, 5, 3, 4, 5)
    assert out["T2"] is None and out["T5"] is None


def test_payee_priority_and_valid_copy_survives(spark):
    rows = [
        # A named payee wins over NULL and 'unknown' in any case.
        ("A", "2024-01-05 10:00:00", "10.00", None, "DEV1"),
        ("A", "2024-01-05 10:00:00", "10.00", "UNKNOWN", "DEV1"),
        ("A", "2024-01-05 10:00:00", "10.00", "BNK009", "DEV1"),
        # The preferred copy is invalid, so the valid one survives the strict rule.
        ("B", "2024-01-05 10:00:00", "abc", "BNK003", "DEV1"),
        ("B", "2024-01-05 10:00:00", "20.00", None, "DEV1"),
        # Exact repeats collapse to one record.
        ("C", "2024-01-05 10:00:00", "30.00", "BNK004", "DEV1"),
        ("C", "2024-01-05 10:00:00", "30.00", "BNK004", "DEV1"),
        # Ties on the payee flag go to the smallest payee id.
        ("D", "2024-01-05 10:00:00", "40.00", "BNK020", "DEV1"),
        ("D", "2024-01-05 10:00:00", "40.00", "BNK010", "DEV1"),
        # No device: dropped by both cleaners.
        ("E", "2024-01-05 10:00:00", "50.00", "BNK001", None),
    ]
    df = raw_txns(spark, rows)
    strict = {r.transaction_id: r for r in clean.clean_transactions(df).collect()}
    assert set(strict) == {"A", "B", "C", "D"}
    assert strict["A"].payee_bank_id == "BNK009"
    assert strict["B"].payee_bank_id == "Unknown" and strict["B"].amount == Decimal("20.00")
    assert strict["D"].payee_bank_id == "BNK010"
    lenient = {r.transaction_id: r for r in clean.clean_transactions_lenient(df).collect()}
    # Lenient validates after choosing: B's preferred copy has a bad amount.
    assert set(lenient) == {"A", "C", "D"}
    # To the lenient rule 'UNKNOWN' is a named payee like 'BNK009'; the smaller id wins.
    assert lenient["A"].payee_bank_id == "BNK009"


def test_lenient_amounts(spark):
    values = {"1e3": 1000.0, "+5": 5.0, ".5": 0.5, " 250.00": 250.0, "-3.5": -3.5,
              "NaN": None, "5d": None, "1,250.00": None, "₹500": None, "inf": None}
    rows = [(f"T{i}", "2024-01-05 10:00:00", a, "BNK002", "DEV1") for i, a in enumerate(values)]
    out = {r.transaction_id: r.amount
           for r in clean.clean_transactions_lenient(raw_txns(spark, rows)).collect()}
    for i, expected in enumerate(values.values()):
        assert out.get(f"T{i}") == expected


def test_cleaners_accept_their_own_output(spark):
    rows = [("A", "2024-1-5 3:04:05", "10.5", None, "DEV1"), ("B", "bad", "7", "BNK1", "DEV2")]
    once = clean.clean_transactions(raw_txns(spark, rows))
    twice = clean.clean_transactions(once.withColumn("loaded_at", F.lit(LOADED)))
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_quarantine_splits_every_record_once(spark):
    rows = [
        ("A", "2024-01-05 10:00:00", "10.00", "BNK001", "DEV1"),
        ("A", "2024-01-05 10:00:00", "10.00", "BNK001", "DEV1"),
        ("A", "2024-01-05 10:00:00", None, "BNK001", "DEV1"),
        ("B", "2024-01-05 10:00:00", "99999999999.99", "BNK001", "DEV1"),
        ("B", "2024-01-05 10:00:00", "1e3", "BNK001", "DEV1"),
        ("C", "2024-01-05 10:00:00", "5.00", "BNK001", None),
    ]
    labelled = clean.label_transactions(raw_txns(spark, rows)).collect()
    reasons = sorted((r.transaction_id, r.reject_reason or "") for r in labelled)
    assert reasons == [
        ("A", ""), ("A", "duplicate"), ("A", "missing_amount"),
        ("B", "amount_overflow"), ("B", "bad_amount"), ("C", "missing_device"),
    ]


def test_banks_and_events(spark):
    banks = spark.createDataFrame(
        [("BNK1", "One", "Tier-1"), ("BNK1_DUP", "one", "Tier-1"), ("BNK2_dup", "Two", None),
         ("BNKXDUP", "X", "Tier-3"), (None, "Nobody", None)],
        "bank_id string, bank_name string, bank_tier string",
    )
    assert sorted(r.bank_id for r in clean.clean_banks(banks).collect()) == ["BNK1", "BNKXDUP"]
    events = spark.createDataFrame(
        [("A", "STG1", "SUCCESS", None), ("A", "STG2", "FAILED", ""), ("B", "STG1", "FAILED", "E1"),
         ("C", "STG1", "Failed", None), ("D", "STG1", "SUCCESS", "NA")],
        "transaction_id string, stage_id string, stage_status string, error_code string",
    )
    flagged = clean.clean_stage_events(clean.flag_unknown_errors(events))
    got = {(r.transaction_id, r.stage_id): r.error_code for r in flagged.collect()}
    assert got == {("A", "STG1"): "No Error", ("A", "STG2"): "UNKNOWN", ("B", "STG1"): "E1",
                   ("C", "STG1"): "No Error", ("D", "STG1"): "NA"}
