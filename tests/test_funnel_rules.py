"""Funnel, failure and segment operators on hand-built summary rows."""

import math

from pyspark.sql import functions as F

from paylens.functions import pct
from paylens.operators import failures, funnel, quality, segments

COLS = ("transaction_id string, stage_id string, stage_status string, error_code string, "
        "error_description string, error_category string, os string, payer_bank_name string")


def summary_rows(spark, rows):
    return spark.createDataFrame(rows, COLS)


def stages(tid, last, failed_at=None, **kw):
    out = []
    for k in range(1, last + 1):
        status = "FAILED" if failed_at == k else "SUCCESS"
        out.append((tid, f"STG{k}", status, kw.get("code") if status == "FAILED" else "No Error",
                    kw.get("desc") if status == "FAILED" else None,
                    kw.get("cat") if status == "FAILED" else None,
                    kw.get("os", "Android"), kw.get("bank", "Bank A")))
    return out


def test_pct_rounds_half_up_exactly(spark):
    df = spark.createDataFrame([(23, 4000), (1, 3), (2, 3), (1, 8), (0, 5), (5, 0)], "a long, b long")
    got = [r.p for r in df.select(pct(F.col("a"), F.col("b")).alias("p")).collect()]
    assert got == [0.58, 33.33, 66.67, 12.5, 0.0, None]


def test_last_stage_and_outcome(spark):
    rows = (
        stages("A", 7)
        + stages("B", 3, failed_at=3, code="E301", desc="Incorrect PIN entered", cat="BUSINESS_DECLINE")
        + stages("C", 7, failed_at=7, code="E601", desc="Debited", cat="DEEMED_APPROVED")
        + [("D", "STG1", "SUCCESS", "No Error", None, None, "iOS", "Bank B"),
           ("D", "stg3", "SUCCESS", "No Error", None, None, "iOS", "Bank B")]
    )
    df = summary_rows(spark, rows)
    stops = {r.stage_id: r.transactions for r in funnel.stage_stop_counts(df).collect()}
    # D ends on an unmapped stage: dropped, but in no stage row.
    assert stops == {"STG1": 0, "STG2": 0, "STG3": 1, "STG4": 0, "STG5": 0, "STG6": 0, "STG7": 2}
    outcome = {r.outcome: r.transactions for r in funnel.funnel_outcome(df).collect()}
    assert outcome == {"Completed (STG7)": 2, "Dropped Before STG7": 2}
    last = {r.transaction_id: r for r in funnel.last_stage(df).collect()}
    assert last["B"].stage_id == "STG3" and last["B"].stage_num == 3
    assert last["D"].stage_id == "stg3" and last["D"].stage_num is None
    # The failure category of C comes from STG7, of B from STG3; A has none.
    assert last["C"].error_category == "DEEMED_APPROVED" and last["A"].error_category is None


def test_last_non_null_value_comes_from_an_earlier_stage(spark):
    rows = [("A", "STG1", "FAILED", "E1", "Reason", "TECHNICAL_DECLINE", "Android", "Bank A"),
            ("A", "STG2", "SUCCESS", "No Error", None, None, None, "Bank A"),
            ("A", "STG2", "SUCCESS", "No Error", None, None, "iOS", "Bank Z")]
    last = funnel.last_stage(summary_rows(spark, rows)).first()
    assert last.error_category == "TECHNICAL_DECLINE"
    assert last.os == "iOS"  # the only non-null value at the last stage
    assert last.payer_bank_name == "Bank Z"  # tied rows give the greatest value


def test_conversion_and_dropoff(spark):
    rows = stages("A", 7) + stages("B", 5, failed_at=5) + stages("C", 2, failed_at=2)
    df = summary_rows(spark, rows)
    conv = {r.stage_id: (r.reached, r.step_pct, r.overall_pct)
            for r in funnel.stage_conversion(df).collect()}
    assert conv["STG1"] == (3, None, 100.0)
    assert conv["STG3"] == (2, 66.67, 66.67)
    assert conv["STG7"] == (1, 100.0, 33.33)
    drops = {r.stage_id: r for r in funnel.stage_dropoff_share(funnel.stage_stop_counts(df)).collect()}
    assert drops["STG2"].drop_rank == 1 and drops["STG5"].drop_rank == 2
    assert drops["STG5"].cumulative_pct == 100.0 and drops["STG7"].pct_of_drops is None


def test_failure_shares_and_sectors(spark):
    rows = (
        stages("A", 3, failed_at=3, code="E301", desc="Incorrect PIN entered", cat="BUSINESS_DECLINE")
        + stages("B", 3, failed_at=3, code="E301", desc="Incorrect PIN entered", cat="BUSINESS_DECLINE")
        + stages("C", 5, failed_at=5, code="E601", desc="Debited", cat="DEEMED_APPROVED")
        + stages("D", 2, failed_at=2, code="No Error")
    )
    df = summary_rows(spark, rows)
    share = {r.error_category: (r.failures, r.pct) for r in failures.failure_category_share(df).collect()}
    assert share == {"BUSINESS_DECLINE": (2, 50.0), "DEEMED_APPROVED": (1, 25.0), "Unknown": (1, 25.0)}
    sectors = {r.sector: r.failures for r in failures.improvement_sectors(df).collect()}
    assert len(sectors) == 8
    assert sectors["PIN Authentication Experience"] == 2
    assert sectors["Reversal and Confirmation Handling"] == 1
    assert sectors["Error Mapping and Data Quality"] == 1
    top = failures.top_failure_reasons(df, 4).collect()
    assert [(r.error_description, r.rank, r.pct) for r in top] == [
        ("Incorrect PIN entered", 1, 50.0), ("Debited", 2, 25.0)]
    # A bank whose only failures lack a reason reports none.
    banks = {r.payer_bank_name: r for r in failures.top_reason_by_bank(
        summary_rows(spark, stages("X", 2, failed_at=2, bank="Bank Q"))).collect()}
    assert banks["Bank Q"].error_description is None and banks["Bank Q"].pct == 0.0


def test_failure_rate_counts_transactions_not_rows(spark):
    rows = stages("A", 7) + stages("B", 4, failed_at=4) + stages("C", 3, os=None)
    rates = {r.os: (r.total, r.failed, r.failure_pct)
             for r in segments.failure_rate_by(summary_rows(spark, rows), "os").collect()}
    assert rates == {"Android": (2, 1, 50.0)}


def test_stage_failure_by_hour_matches_brute_force(spark):
    # A repeated failed row, a row without a stage and a payment without a
    # time sit beside ordinary ones.
    times = {"A": "2024-03-01 09:15:00", "B": "2024-03-01 09:59:59", "C": "2024-03-02 10:00:00",
             "D": None, "E": "2024-03-01 10:30:00", "F": "2024-03-01 09:00:00"}
    rows = (stages("A", 7) + stages("B", 4, failed_at=4) + stages("C", 2, failed_at=2)
            + stages("D", 1, failed_at=1) + stages("E", 2, failed_at=2) + stages("E", 2, failed_at=2)
            + [("F", None, "FAILED", None, None, None, "iOS", "Bank A")])
    when = spark.createDataFrame(list(times.items()), "transaction_id string, ts string")
    summary = summary_rows(spark, rows).join(when, "transaction_id").select(
        "*", F.col("ts").cast("timestamp_ntz").alias("timestamp"))
    got = {(r.stage_id, r.payment_hour): (r.total, r.failed, r.failure_pct)
           for r in segments.stage_failure_by_hour(summary).collect()}

    seen, failed = {}, {}
    for tid, stage, status, *_ in rows:
        if stage is None or times[tid] is None:
            continue
        key = (stage, int(times[tid][11:13]))
        seen.setdefault(key, set()).add(tid)
        if status == "FAILED":
            failed.setdefault(key, set()).add(tid)
    want = {}
    for key, tids in seen.items():
        f = len(failed.get(key, ()))
        want[key] = (len(tids), f, math.floor(10000 * f / len(tids) + 0.5) / 100)
    assert got == want
    assert got[("STG2", 10)] == (2, 2, 100.0) and got[("STG4", 9)] == (2, 1, 50.0)


def test_funnel_sequence_issues(spark):
    rows = [
        ("G", "STG1", "SUCCESS", None, None, None, None, None),
        ("G", "STG3", "FAILED", None, None, None, None, None),
        ("G", "STG4", "FAILED", None, None, None, None, None),
        ("G", "STG4", "SUCCESS", None, None, None, None, None),
        ("G", "STG9", "SUCCESS", None, None, None, None, None),
        ("OK", "STG1", "SUCCESS", None, None, None, None, None),
        ("OK", "STG2", "FAILED", None, None, None, None, None),
    ]
    issues = sorted((r.transaction_id, r.issue)
                    for r in quality.funnel_sequence_issues(summary_rows(spark, rows)).collect())
    assert issues == [("G", "after_failure"), ("G", "gap"), ("G", "multiple_failures"),
                      ("G", "repeated_stage"), ("G", "unmapped_stage")]


def test_segment_comparison_and_z_test(spark):
    rates = spark.createDataFrame(
        [("os", "Android", 1000, 50, True), ("os", "iOS", 400, 30, False),
         ("t", "P2M", 10, 1, False)],
        "dimension string, segment string, total long, failed long, is_baseline boolean",
    )
    compared = {r.segment: r for r in segments.compare_segments(rates).collect()}
    assert compared["iOS"].rate_ratio == 1.5 and compared["iOS"].gap_pp == 2.5
    assert compared["P2M"].rate_ratio is None  # no baseline in its dimension
    tested = {r.segment: r for r in segments.two_proportion_test(
        segments.compare_segments(rates)).collect()}
    p = 80 / 1400
    z = (30 / 400 - 50 / 1000) / math.sqrt(p * (1 - p) * (1 / 400 + 1 / 1000))
    assert math.isclose(tested["iOS"].z, z, rel_tol=1e-12)
    assert math.isclose(tested["iOS"].p_value, math.erfc(abs(z) / math.sqrt(2)), rel_tol=1e-12)
    assert "Android" not in tested and tested["P2M"].z is None


def test_segment_significance_matches_brute_force(spark):
    from paylens.plans import jobs
    from tests.conftest import data_dir

    folder = data_dir("sf0.01")
    got = {(r.dimension, r.segment): (r.z, r.p_value)
           for r in jobs.segment_significance(spark, folder).collect()}
    by_os = {r.os: (r.total, r.failed) for r in jobs.failure_by_os(spark, folder).collect()}
    n0, x0 = by_os["Android"]
    for os_name, (n1, x1) in by_os.items():
        if os_name == "Android":
            assert ("os", os_name) not in got
            continue
        p = (x0 + x1) / (n0 + n1)
        z = (x1 / n1 - x0 / n0) / math.sqrt(p * (1 - p) * (1 / n1 + 1 / n0))
        gz, gp = got[("os", os_name)]
        assert math.isclose(gz, z, rel_tol=1e-9)
        assert math.isclose(gp, math.erfc(abs(z) / math.sqrt(2)), rel_tol=1e-9)


def test_hourly_stage_failures_keep_one_row_per_payment(spark):
    from paylens.operators.segments import stage_failure_by_hour

    rows = spark.sql("""select * from values
        ('A', 'STG1', 'SUCCESS', timestamp_ntz'2024-01-01 10:05:00'), ('A', 'STG2', 'FAILED', timestamp_ntz'2024-01-01 10:05:00'),
        ('A', 'STG2', 'SUCCESS', timestamp_ntz'2024-01-01 10:05:00'), ('B', 'STG2', 'SUCCESS', timestamp_ntz'2024-01-02 10:59:00'),
        ('C', 'STG9', 'FAILED', timestamp_ntz'2024-01-01 11:00:00'), ('D', 'STG1', 'FAILED', null)
        as t(transaction_id, stage_id, stage_status, timestamp)""")
    out = stage_failure_by_hour(rows)
    assert [tuple(r) for r in out.collect()] == [("STG1", 10, 1, 0, 0.0), ("STG2", 10, 2, 1, 50.0)]
    # The only rows that are grouped by payment carry no stage.
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [stage_id" not in plan and "Aggregate [transaction_id" in plan
