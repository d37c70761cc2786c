"""The whole analysis job: every funnel and failure report over one stored
summary.

The summary is built, validated and stored once; each report then reads
the stored table (a pruned Parquet scan) instead of re-running the
cleaning and the joins, and is written next to it. The job returns an
index of the sections written with their row counts.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.operators import failures, funnel, segments
from paylens.plans import cleaning_job
from paylens.plans.jobs import SUMMARY_TABLES
from paylens.session import fresh_folder
from paylens.sources.catalog import create_database, write_table
from paylens.sources.tables import read_tables
from paylens.spec import BANK_PROCESSING_STAGE

# The report's sections, in the order they are presented.
SECTIONS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "funnel_outcome": funnel.funnel_outcome,
    "stage_stop_counts": funnel.stage_stop_counts,
    "stage_dropoff_share": lambda s: funnel.stage_dropoff_share(funnel.stage_stop_counts(s)),
    "stage_conversion": funnel.stage_conversion,
    "failure_category_share": failures.failure_category_share,
    "error_category_counts": failures.error_category_counts,
    "error_reason_counts": failures.error_reason_counts,
    "top_failure_reasons": lambda s: failures.top_failure_reasons(s, 4),
    "improvement_sectors": failures.improvement_sectors,
    "stage_failure_by_bank": lambda s: segments.stage_failure_by_bank(s, BANK_PROCESSING_STAGE),
    "stage_failure_by_tier": lambda s: segments.stage_failure_by_tier(s, BANK_PROCESSING_STAGE),
    "worst_banks_at_stage": lambda s: segments.worst_banks_at_stage(s, BANK_PROCESSING_STAGE, 5),
    "failure_by_tier": lambda s: segments.failure_rate_by(s, "payer_bank_tier", order="key"),
    "failure_by_os": lambda s: segments.failure_rate_by(s, "os"),
    "category_rate_by_os": segments.category_rate_by_os,
    "failure_by_transaction_type": lambda s: segments.failure_rate_by(
        s, "transaction_type", order="key"),
    "category_mix_by_type": segments.category_mix_by_type,
    "stage_mix_by_type": segments.stage_mix_by_type,
}


def run_report(spark: SparkSession, summary: DataFrame, database: str) -> DataFrame:
    """Write every section over ``summary`` as ``database.report_<section>``;
    returns section and rows per section."""
    rows = [(name, write_table(build(summary), database, f"report_{name}"))
            for name, build in SECTIONS.items()]
    return spark.createDataFrame(rows, "section string, rows long").withColumn(
        "position", F.monotonically_increasing_id()
    ).orderBy("position").drop("position")


def funnel_analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the summary of ``data_dir``'s raw tables once (validated), then
    write every report section over the stored table, in a fresh database
    below the session's checkpoint folder."""
    database = f"paylens_report_{uuid.uuid4().hex[:12]}"
    create_database(spark, database, fresh_folder(spark, "report"))
    cleaning_job.materialize_summary(spark, read_tables(spark, data_dir, SUMMARY_TABLES), database)
    stored = spark.table(f"`{database}`.`{cleaning_job.SUMMARY_TABLE}`")
    return run_report(spark, stored, database)
