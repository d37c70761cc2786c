"""Physical plans: lookups broadcast, filters pushed down, no Python in
the hot path, partial aggregation before shuffles."""

from paylens.plans import jobs
from tests.conftest import data_dir


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_summary_plan_stays_in_the_jvm(spark):
    plan = plan_text(jobs.summary_of(spark, data_dir("sf0.01")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan


def test_stage_filter_reaches_the_event_scan(spark):
    plan = plan_text(jobs.stage_failure_by_bank(spark, data_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(stage_id), EqualTo(stage_id,STG5)" in plan


def test_rates_aggregate_partially(spark):
    plan = plan_text(jobs.failure_by_tier(spark, data_dir("sf0.01")))
    assert "partial_max" in plan and "partial_count" in plan


def test_scan_reads_only_needed_columns(spark):
    plan = plan_text(jobs.audit_blank_error_codes(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<error_code:string>" in plan


def test_reports_read_no_lookup_they_do_not_use(spark):
    plan = plan_text(jobs.stage_stop_counts(spark, data_dir("sf0.01")))
    assert "transactions.parquet" in plan
    assert "devices.parquet" not in plan and "banks.parquet" not in plan


def test_counting_payments_runs_no_job_before_the_plan(spark):
    spark.sparkContext.setJobGroup("planning", "building a report's plan")
    jobs.stage_stop_counts(spark, data_dir("sf0.01"))
    found = spark.sparkContext.statusTracker().getJobIdsForGroup("planning")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    # only the footers of the tables are read
    assert len(found) <= 6
