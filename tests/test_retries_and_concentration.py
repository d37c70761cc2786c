"""Retry-copy differences, failure concentration and the stage failure
matrix on hand-built rows, checked against plain Python over the same rows."""

import datetime as dt
from collections import defaultdict

from paylens.operators.failures import failure_concentration
from paylens.operators.quality import RETRY_FIELDS, retry_copy_differences
from paylens.operators.segments import stage_failure_matrix_by_tier
from paylens.spec import RAW_TRANSACTION_COLUMNS

LOADED = dt.datetime(2024, 1, 2, 0, 0, 0)


def _raw(spark, rows):
    schema = ", ".join(
        f"{c} {'timestamp_ntz' if c == 'loaded_at' else 'string'}" for c in RAW_TRANSACTION_COLUMNS
    )
    return spark.createDataFrame(rows, schema)


def _record(tid, **changes):
    base = {
        "transaction_id": tid, "timestamp": "2024-01-01 10:00:00", "customer_id": "C1",
        "amount": "10.00", "txn_type": "P2P", "payer_bank_id": "B1", "payee_bank_id": "B2",
        "device_id": "D1", "final_status": "SUCCESS", "final_stage_reached": "STG7",
        "loaded_at": LOADED,
    }
    base.update(changes)
    return tuple(base[c] for c in RAW_TRANSACTION_COLUMNS)


def _brute_differences(rows):
    copies = defaultdict(list)
    for r in rows:
        rec = dict(zip(RAW_TRANSACTION_COLUMNS, r))
        if rec["transaction_id"] is not None:
            copies[rec["transaction_id"]].append(rec)
    retried = [c for c in copies.values() if len(c) > 1]
    out = []
    for f in RETRY_FIELDS:
        differing = sum(1 for c in retried if len({rec[f] for rec in c}) > 1)
        share = round(100 * differing / len(retried) + 1e-9, 2) if retried else None
        out.append((f, len(retried), differing, share))
    return out


def test_retry_copy_differences_matches_brute_force(spark):
    rows = [
        _record("T1"), _record("T1"),                               # identical copies
        _record("T2"), _record("T2", payee_bank_id="B9"),           # payee changed
        _record("T3", amount=None), _record("T3"),                  # NULL against a value
        _record("T4", device_id=None), _record("T4", device_id=None),  # NULL in both: same
        _record("T5"), _record("T5"), _record("T5", timestamp="2024-01-01 10:00:01"),
        _record("T6", amount="10.0"), _record("T6"),                # same number, other text
        _record("T7"),                                              # exported once
        _record(None), _record(None, amount="99"),                  # no id: left out
    ]
    got = [tuple(r) for r in retry_copy_differences(_raw(spark, rows)).collect()]
    assert got == _brute_differences(rows)
    by_field = {r[0]: r[2] for r in got}
    assert by_field["amount"] == 2 and by_field["device_id"] == 0
    assert {r[1] for r in got} == {6}


def test_retry_copy_differences_without_retries(spark):
    got = retry_copy_differences(_raw(spark, [_record("T1"), _record("T2")])).collect()
    assert [(r.field, r.retried_ids, r.differing_ids, r.differing_pct) for r in got] == [
        (f, 0, 0, None) for f in RETRY_FIELDS
    ]


def _summary(spark, rows):
    return spark.createDataFrame(
        rows,
        "transaction_id string, stage_id string, stage_status string, "
        "customer_id string, device_id string",
    )


def test_failure_concentration_ranks_counts_and_shares(spark):
    rows = [
        # C1 fails twice on one device; the repeated failed row counts once.
        ("T1", "STG1", "SUCCESS", "C1", "D1"), ("T1", "STG2", "FAILED", "C1", "D1"),
        ("T1", "STG2", "FAILED", "C1", "D1"),
        ("T2", "STG1", "FAILED", "C1", "D1"),
        ("T3", "STG1", "SUCCESS", "C1", "D2"),
        # C2 and C3 tie on one failure each; the smaller id ranks first.
        ("T4", "STG1", "FAILED", "C3", "D3"),
        ("T5", "STG5", "FAILED", "C2", "D3"),
        # No customer id: counts for its device only.
        ("T6", "STG5", "FAILED", None, "D4"),
        # Never failed: not ranked, but counted in no share either.
        ("T7", "STG7", "SUCCESS", "C4", None),
    ]
    got = [tuple(r) for r in failure_concentration(_summary(spark, rows), k=2).collect()]
    assert got == [
        ("customer", 1, "C1", 3, 2, 66.67, 50.0, 50.0),
        ("customer", 2, "C2", 1, 1, 100.0, 25.0, 75.0),
        ("device", 1, "D1", 2, 2, 100.0, 40.0, 40.0),
        ("device", 2, "D3", 2, 2, 100.0, 40.0, 80.0),
    ]


def test_failure_concentration_with_no_failures(spark):
    rows = [("T1", "STG7", "SUCCESS", "C1", "D1")]
    assert failure_concentration(_summary(spark, rows)).collect() == []


def test_stage_failure_matrix_matches_brute_force(spark):
    rows = [
        ("T1", "STG1", "SUCCESS", "Tier 1"), ("T1", "STG2", "FAILED", "Tier 1"),
        ("T1", "STG2", "SUCCESS", "Tier 1"),          # repeated stage, one row failed
        ("T2", "STG1", None, "Tier 1"),               # no status
        ("T2", "STGX", "FAILED", "Tier 1"),           # stage outside the funnel
        ("T3", "STG7", "FAILED", "Tier 2"),
        ("T4", "STG1", "FAILED", None),               # no tier: left out
    ]
    df = spark.createDataFrame(
        rows, "transaction_id string, stage_id string, stage_status string, payer_bank_tier string"
    )
    got = {(r.stage_id, r.payer_bank_tier): (r.reached, r.failed)
           for r in stage_failure_matrix_by_tier(df).collect()}
    tiers = {t for *_, t in rows if t is not None}
    expected = {}
    for k in range(1, 8):
        sid = f"STG{k}"
        for tier in tiers:
            pairs = {(i, s) for i, s, _, t in rows if s == sid and t == tier}
            failed = {(i, s) for i, s, st, t in rows if s == sid and t == tier and st == "FAILED"}
            expected[(sid, tier)] = (len(pairs), len(failed))
    assert got == expected
