"""Every job with a fixed answer against its DuckDB statement."""

import pytest

from paylens.plans import jobs
from paylens.plans.cleaning_job import ValidationError
from paylens.plans.sql import available
from tests.conftest import data_dir
from tests.oracle import assert_matches_sql

# Jobs whose input is a stored database or a replayed stream; their checks
# run where those inputs are prepared.
PREPARED_INPUT = {
    "ingest_csv_dir",
    "clean_source_tables",
    "resume_summary_publish",
    "stream_clean_transactions",
    "stream_transaction_summary",
    "stream_hourly_failures_by_bank",
    "stream_stage_stop_counts",
}
NAMES = [n for n in available() if n not in PREPARED_INPUT]
ORDERED = {
    "stage_stop_counts", "stage_stops_from_raw", "stage_conversion", "stage_dropoff_share",
    "error_reason_counts", "failure_category_share", "top_failure_reasons", "failure_by_os",
    "failure_by_network", "failure_by_tier", "failure_by_payee_tier", "daily_failure_trend",
    "stage_failure_by_bank", "worst_banks_at_stage", "unmapped_error_codes", "funnel_outcome",
    "retry_copy_differences", "customer_failure_concentration", "stage_failure_by_payee_bank",
    "stage_failure_by_hour", "stage_latency_report", "failed_payment_recovery", "failure_by_amount_band",
}


@pytest.mark.parametrize("name", NAMES)
def test_matches_expected_sql(spark, name):
    folder = data_dir("sf0.01")
    df = getattr(jobs, name)(spark, folder)
    assert_matches_sql(df, folder, name, ordered=name in ORDERED)


ODD_NAMES = [n for n in NAMES if n != "materialize_summary"]


@pytest.mark.parametrize("name", ODD_NAMES)
def test_matches_expected_sql_on_odd_rows(spark, name):
    folder = data_dir("odd")
    df = getattr(jobs, name)(spark, folder)
    assert_matches_sql(df, folder, name)


def test_materialize_refuses_duplicate_keys(spark):
    # The odd tables repeat (transaction, stage) events, which break the key.
    with pytest.raises(ValidationError):
        jobs.materialize_summary(spark, data_dir("odd")).collect()
