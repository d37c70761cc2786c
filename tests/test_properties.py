"""Properties that hold whatever the data's order or partitioning."""

import dataclasses

from pyspark.sql import functions as F

from paylens.operators import clean, funnel, model, segments
from paylens.plans import jobs
from paylens.sources.tables import read_tables
from tests.conftest import data_dir


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_results_ignore_row_order_and_partitioning(spark):
    folder = data_dir("sf0.001")
    tables = read_tables(spark, folder, jobs.SUMMARY_TABLES)
    shuffled = dataclasses.replace(tables, **{
        f.name: getattr(tables, f.name).repartition(5, F.rand(7))
        for f in dataclasses.fields(tables) if getattr(tables, f.name) is not None
    })
    a = model.build_summary(tables)
    b = model.build_summary(shuffled)
    assert rows(a) == rows(b)
    assert rows(funnel.last_stage(a)) == rows(funnel.last_stage(b))
    assert rows(clean.clean_transactions(tables.transactions)) == rows(
        clean.clean_transactions(shuffled.transactions))


def test_cleaning_is_idempotent_on_real_records(spark):
    raw = read_tables(spark, data_dir("odd"), ["transactions"]).transactions
    once = clean.clean_transactions(raw)
    again = clean.clean_transactions(once.withColumn("loaded_at", F.lit(None).cast("timestamp_ntz")))
    assert rows(once) == rows(again)


def test_stop_counts_sum_to_transactions_with_a_known_last_stage(spark):
    summary = jobs.summary_of(spark, data_dir("odd"))
    stops = sum(r.transactions for r in funnel.stage_stop_counts(summary).collect())
    known = funnel.last_stage_positions(summary).where(F.col("last_pos") <= 7).count()
    assert stops == known


def test_failed_never_exceeds_total(spark):
    summary = jobs.summary_of(spark, data_dir("odd"))
    for column in ("os", "network_type", "payer_bank_tier", "transaction_type"):
        rates = segments.failure_rate_by(summary, column)
        assert rates.where(F.col("failed") > F.col("total")).count() == 0


def test_left_lookups_keep_every_event_of_a_clean_payment(spark):
    folder = data_dir("sf0.01")
    tables = read_tables(spark, folder, jobs.SUMMARY_TABLES)
    ids = clean.clean_transactions(tables.transactions).select("transaction_id")
    events = tables.stage_events.join(ids, "transaction_id", "left_semi").count()
    assert jobs.summary_of(spark, folder).count() == events


def test_schema_checks_build_the_summary_once(spark):
    from paylens.operators.quality import summary_schema_violations

    rows = spark.createDataFrame([("A", "S", "long"), ("A", "S", "ok"), ("B", None, "long"), ("B", None, None)],
                                 "transaction_id string, stage_id string, os string")
    found = summary_schema_violations(rows, {"os": 3})
    assert {r.check_name + ":" + r.column_name: r.violations for r in found.collect()} == {
        "key_null:transaction_id": 0, "key_null:stage_id": 2, "too_long:os": 2, "key_duplicate:transaction_id,stage_id": 1}
    assert "Union" not in found._jdf.queryExecution().optimizedPlan().toString()
