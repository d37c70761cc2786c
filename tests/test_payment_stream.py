"""Payments and events arriving in batches, in any order."""

from pathlib import Path

from paylens.spec import RAW_TRANSACTION_COLUMNS
from paylens.streaming.payments import EVENT_COLUMNS, Lookups, PaymentStreamJob, tagged_union


def _batch(spark, payments, events):
    # Payments and events made up for the test.
    txns = [(i, "2024-01-01 10:00:00", "C1", "5.00", "P2P", "BNK1", payee, "D1", "SUCCESS", "STG2", None)
            for i, payee in payments]
    return tagged_union(
        spark.createDataFrame(txns, ", ".join(f"{c} string" for c in RAW_TRANSACTION_COLUMNS)),
        spark.createDataFrame([(*e, None, None) for e in events], ", ".join(f"{c} string" for c in EVENT_COLUMNS)))


def test_a_batch_writes_only_its_own_rows_and_replaces_those_of_changed_records(spark, tmp_path):
    lookups = Lookups(
        spark.createDataFrame([("BNK1", "One", "T1")], "bank_id string, bank_name string, bank_tier string"),
        spark.createDataFrame([("D1", "Android", "4G")], "device_id string, os string, network_type string"),
        spark.createDataFrame([("STG1", "Login")], "stage_id string, stage_name string"),
        spark.createDataFrame([], "error_code string, error_description string, error_category string"))
    job = PaymentStreamJob(spark, str(tmp_path), lookups)

    def files():
        return {str(p) for p in Path(tmp_path).rglob("*.parquet") if "quarantine" not in str(p)}

    def rows():
        return sorted((r.transaction_id, r.payee_bank_id, r.stage_id) for r in job.summary().collect())

    # B's event comes before B, A's retry names a bank in the second batch.
    job.process_batch(_batch(spark, [("A", None), ("C", "BNK1")], [("A", "STG1", "SUCCESS"), ("B", "STG1", "SUCCESS"),
                                                                  ("C", "STG1", "SUCCESS")]), 0)
    assert rows() == [("A", "Unknown", "STG1"), ("C", "BNK1", "STG1")]
    first = files()
    second = _batch(spark, [("A", "BNK2"), ("B", "BNK1"), ("C", None)], [("A", "STG2", "FAILED"), ("C", "STG2", "SUCCESS")])
    for _ in range(2):  # the second time as after a stop
        job.process_batch(second, 1)
        assert first < files()
        assert rows() == [("A", "BNK2", "STG1"), ("A", "BNK2", "STG2"), ("B", "BNK1", "STG1"),
                          ("C", "BNK1", "STG1"), ("C", "BNK1", "STG2")]
    assert [(r.total, r.failed) for r in job.hourly_failures_by_bank().collect()] == [(3, 1)]
    assert [r.transactions for r in job.stage_stop_counts().collect()][:3] == [1, 2, 0]
