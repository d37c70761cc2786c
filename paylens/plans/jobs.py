"""Jobs over a folder of raw payment tables, one function per report.

Every job takes a SparkSession and the folder holding the raw tables
(``<folder>/<table>.parquet``) and returns a lazy DataFrame; nothing is
collected. Analyses read the transaction-by-stage summary, which each job
builds from the raw tables inside the same plan, so Catalyst prunes the
columns a report does not need down to the Parquet scans. A deployment
that runs many reports stores the summary once (see
:func:`funnel_analysis_report`) and runs them over the stored table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.operators import (
    clean, dashboard, factors, failures, funnel, latency, model, quality, reconcile, recovery, segments,
)
from paylens.operators.sampling import sample_rows as sample_rows_of
from paylens.plans import cleaning_job
from paylens.session import fresh_folder
from paylens.sources.catalog import create_database, write_table
from paylens.sources.tables import read_table, read_tables
from paylens.spec import BANK_PROCESSING_STAGE, BENEFICIARY_CREDIT_STAGE, SOURCE_TABLES

SUMMARY_TABLES = (
    "transactions", "stage_events", "banks", "devices", "funnel_stages", "error_codes",
)


def summary_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """``transaction_summary`` built from the raw tables of ``data_dir``."""
    return model.build_summary(read_tables(spark, data_dir, SUMMARY_TABLES))


def rows_with(spark: SparkSession, data_dir: str, *attributes: str) -> DataFrame:
    """Summary rows with only the named lookups attached, for reports that
    count rows."""
    return model.build_summary(
        read_tables(spark, data_dir, SUMMARY_TABLES), attributes=attributes)


def payments_with(spark: SparkSession, data_dir: str, *attributes: str) -> DataFrame:
    """The same with a payment's rows combined where the report cannot tell them
    apart, for reports that count payments."""
    return model.build_summary(
        read_tables(spark, data_dir, SUMMARY_TABLES), attributes=attributes, distinct_events=True)


# Cleaning and its audits ---------------------------------------------------

def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.clean_transactions(read_table(spark, data_dir, "transactions"))


def clean_transactions_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.clean_transactions_lenient(read_table(spark, data_dir, "transactions"))


def clean_banks(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.clean_banks(read_table(spark, data_dir, "banks"))


def repoint_merged_banks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean payments with the ids of merged banks replaced by the surviving ones."""
    return clean.repoint_merged_banks(clean_transactions(spark, data_dir), audit_bank_name_variants(spark, data_dir))


def clean_stage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.clean_stage_events(read_table(spark, data_dir, "stage_events"))


def flag_unknown_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.flag_unknown_errors(read_table(spark, data_dir, "stage_events"))


def audit_dirty_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.audit_dirty_transactions(read_table(spark, data_dir, "transactions"))


def audit_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.audit_duplicate_keys(
        read_table(spark, data_dir, "transactions"), read_table(spark, data_dir, "stage_events")
    )


def audit_duplicate_banks(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.audit_duplicate_banks(read_table(spark, data_dir, "banks"))


def audit_blank_error_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.audit_blank_error_codes(read_table(spark, data_dir, "stage_events"))


def audit_orphan_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.orphan_events(
        read_table(spark, data_dir, "stage_events"), read_table(spark, data_dir, "transactions")
    )


def audit_bank_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.bank_name_variants(read_table(spark, data_dir, "banks"))


def audit_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.audit_all_tables({n: read_table(spark, data_dir, n) for n in SOURCE_TABLES})


def audit_funnel_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.funnel_sequence_issues(rows_with(spark, data_dir))


def final_status_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.final_status_mismatch(
        clean_transactions(spark, data_dir), clean_stage_events(spark, data_dir)
    )


def retry_copies_by_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.retry_copies_by_bank(read_table(spark, data_dir, "transactions"))


def retry_copy_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.retry_copy_differences(read_table(spark, data_dir, "transactions"))


def event_landing_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.event_landing_lag(
        clean_transactions(spark, data_dir), read_table(spark, data_dir, "stage_events")
    )


def enforce_summary_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.summary_schema_violations(summary_of(spark, data_dir))


def quarantine_invalid_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split raw records into accepted and quarantined in one labelled pass,
    store both tables below the session's checkpoint folder, and return
    the quarantine table."""
    location = fresh_folder(spark, "quarantine")
    return clean.write_quarantine(read_table(spark, data_dir, "transactions"), location)


def materialize_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, validate and store ``transaction_summary`` in a database below
    the session's checkpoint folder; returns the rows written."""
    database = f"paylens_{uuid.uuid4().hex[:12]}"
    create_database(spark, database, fresh_folder(spark, "db"))
    return cleaning_job.materialize_summary(
        spark, read_tables(spark, data_dir, SUMMARY_TABLES), database
    )


# The summary and the funnel -------------------------------------------------

def transaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary_of(spark, data_dir)


def stage_stops_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """From raw tables: clean the transactions, attach their raw stage events
    and count transactions by the last stage reached (seven rows)."""
    tables = read_tables(spark, data_dir, ["transactions", "stage_events"])
    txn_ids = clean.clean_transactions(tables.transactions).select("transaction_id")
    # A payment's equal events are combined first, so none is large in the join.
    events = tables.stage_events.select("transaction_id", "stage_id").distinct().join(
        txn_ids, "transaction_id", "left_semi")
    return funnel.stage_stop_counts(events)


def stage_stop_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.stage_stop_counts(payments_with(spark, data_dir))


def funnel_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.funnel_outcome(payments_with(spark, data_dir))


def stage_dropoff_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.stage_dropoff_share(funnel.stage_stop_counts(payments_with(spark, data_dir)))


def stage_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.stage_conversion(payments_with(spark, data_dir))


def last_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.build_last_stage(read_tables(spark, data_dir, SUMMARY_TABLES))


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return sample_rows_of(summary_of(spark, data_dir), 10)


# Failure causes -----------------------------------------------------------------

def error_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return failures.error_category_counts(rows_with(spark, data_dir, "error"))


def error_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return failures.error_reason_counts(rows_with(spark, data_dir, "error"))


def failure_category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return failures.failure_category_share(rows_with(spark, data_dir, "error"))


def top_failure_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return failures.top_failure_reasons(rows_with(spark, data_dir, "error"), 4)


def improvement_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return failures.improvement_sectors(rows_with(spark, data_dir, "error"))


def failure_reasons_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    return failures.failure_reasons_by_stage(rows_with(spark, data_dir, "error"))


def top_reason_by_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    return failures.top_reason_by_bank(rows_with(spark, data_dir, "error", "payer_bank"))


def unmapped_error_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return failures.unmapped_error_codes(
        rows_with(spark, data_dir, "error"), read_table(spark, data_dir, "error_codes")
    )


def customer_failure_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return failures.failure_concentration(payments_with(spark, data_dir), 10)


def deemed_approved_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    return failures.deemed_approved_exposure(payments_with(spark, data_dir, "error", "payer_bank"))


# Failure rates by segment ---------------------------------------------------------

def failure_by_os(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.failure_rate_by(payments_with(spark, data_dir, "device"), "os", order="rate_desc")


def failure_by_network(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.failure_rate_by(payments_with(spark, data_dir, "device"), "network_type",
                                    order="rate_desc")


def failure_by_transaction_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.failure_rate_by(payments_with(spark, data_dir), "transaction_type", order="key")


def failure_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.failure_rate_by(payments_with(spark, data_dir, "payer_bank"), "payer_bank_tier", order="key")


def failure_by_payee_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.failure_rate_by(payments_with(spark, data_dir, "payee_bank"), "payee_bank_tier", order="key")


def failure_by_os_network(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.failure_by_os_network(payments_with(spark, data_dir, "device"))


def daily_failure_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.daily_failure_trend(payments_with(spark, data_dir))


def stage_failure_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.stage_failure_by_tier(payments_with(spark, data_dir, "payer_bank"), BANK_PROCESSING_STAGE)


def stage_failure_by_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.stage_failure_by_bank(rows_with(spark, data_dir, "payer_bank"), BANK_PROCESSING_STAGE)


def stage_failure_by_payee_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure rate per payee bank where the payee's bank credits the money,
    the receiving-side mirror of :func:`stage_failure_by_bank`."""
    return segments.stage_failure_by_bank(
        rows_with(spark, data_dir, "payee_bank"), BENEFICIARY_CREDIT_STAGE, bank_column="payee_bank_name"
    )


def stage_failure_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure rate per funnel stage by hour of day of the payment."""
    return segments.stage_failure_by_hour(payments_with(spark, data_dir))


def worst_banks_at_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.worst_banks_at_stage(rows_with(spark, data_dir, "payer_bank"), BANK_PROCESSING_STAGE, 5)


def stage_failure_matrix_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.stage_failure_matrix_by_tier(payments_with(spark, data_dir, "payer_bank"))


def category_rate_by_os(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.category_rate_by_os(payments_with(spark, data_dir, "device", "error"))


def category_mix_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.category_mix_by_type(rows_with(spark, data_dir, "error"))


def stage_mix_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.stage_mix_by_type(rows_with(spark, data_dir))


# The three published comparisons: dimension, the rates it compares, baseline.
COMPARED_DIMENSIONS = (
    ("payer_bank_tier_stg5", "payer_bank_tier", "Tier-1"),
    ("os", "os", "Android"),
    ("transaction_type", "transaction_type", "P2P"),
)


def _compared_rates(summary: DataFrame) -> DataFrame:
    """Rates of the compared dimensions as (dimension, segment, total,
    failed, is_baseline) rows, from one pass over the summary."""
    rates = segments.dimension_rates(
        summary,
        [("payer_bank_tier_stg5", "payer_bank_tier", BANK_PROCESSING_STAGE),
         ("os", "os", None),
         ("transaction_type", "transaction_type", None)],
    )
    baselines = F.create_map(*[F.lit(x) for dim, _, base in COMPARED_DIMENSIONS
                               for x in (dim, base)])
    return rates.withColumn(
        "is_baseline",
        F.coalesce(F.col("segment") == F.try_element_at(baselines, F.col("dimension")),
                   F.lit(False)),
    )


def segment_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    compared = segments.compare_segments(_compared_rates(payments_with(spark, data_dir, "device", "payer_bank")))
    return compared.select(
        "dimension", "segment", "failure_pct", "baseline_pct", "rate_ratio", "gap_pp"
    ).orderBy("dimension", "segment")


def segment_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    compared = segments.compare_segments(_compared_rates(payments_with(spark, data_dir, "device", "payer_bank")))
    return segments.two_proportion_test(compared).orderBy("dimension", "segment")


def approx_failure_rate_by_payer_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.approx_failure_rate(payments_with(spark, data_dir, "payer_bank"), "payer_bank_name")


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.approx_quantiles(clean_transactions(spark, data_dir), "txn_type", "amount")


def failure_by_amount_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.failure_by_amount_band(payments_with(spark, data_dir))


def failure_factor_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Odds of failure by bank tier, device system, network and payment type, each
    with the others held equal."""
    return factors.failure_factor_odds(payments_with(spark, data_dir, "device", "payer_bank"))


# What to fix, and for whom ------------------------------------------------------

def failed_payment_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per failing stage, the customers who came back within a day and the money lost."""
    return recovery.failed_payment_recovery(payments_with(spark, data_dir))


def _latencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return latency.stage_latencies(clean_transactions(spark, data_dir), read_table(spark, data_dir, "stage_times"))


def stage_latency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return latency.stage_latency_report(
        clean_transactions(spark, data_dir), read_table(spark, data_dir, "stage_events"),
        read_table(spark, data_dir, "stage_times"))


def _stored(spark: SparkSession, rows: DataFrame, table: str) -> DataFrame:
    """Write ``rows`` as a table of a database below the session's checkpoint folder
    and return the stored table."""
    database = f"paylens_{table}_{uuid.uuid4().hex[:12]}"
    create_database(spark, database, fresh_folder(spark, "db"))
    write_table(rows, database, table)
    return spark.table(f"`{database}`.`{table}`")


def bank_response_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily response time and timeouts per payer bank. The rows are stored as the table
    bank_response_watch, those with an alert also as bank_response_alerts."""
    watched = _stored(spark, latency.bank_response_watch(
        payments_with(spark, data_dir, "error", "payer_bank"), _latencies(spark, data_dir)), "bank_response_watch")
    _stored(spark, watched.where("alert"), "bank_response_alerts")
    return watched


def dashboard_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's counts, stored as the table dashboard_extract."""
    return _stored(
        spark, dashboard.dashboard_extract(payments_with(spark, data_dir, "device", "payer_bank")), "dashboard_extract")


# Reconciliation ------------------------------------------------------------------

def reconcile_daily_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.reconcile_daily_bank(
        payments_with(spark, data_dir), read_table(spark, data_dir, "daily_bank_summary")
    )


def reconcile_drift_by_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily reconciliation with payments counted on the operations
    feed's business day (closing at 23:30), so late-evening payments are
    compared on the day the report counts them."""
    return reconcile.reconcile_daily_bank(
        payments_with(spark, data_dir), read_table(spark, data_dir, "daily_bank_summary"),
        close_minutes=reconcile.FEED_DAY_CLOSE_MINUTES,
    )
