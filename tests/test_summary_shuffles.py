"""What the summary and its checks send through shuffles."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from paylens.operators import model
from paylens.operators.quality import summary_schema_violations
from paylens.session import SMALL_SHUFFLE_PARTS, small_shuffle_parts
from paylens.sources.tables import read_tables
from paylens.streaming.payments import Lookups, PaymentStreamJob, tagged_union
from tests.conftest import data_dir


def _nodes(plan):
    """All operators of a physical plan, those inside finished stages included."""
    yield plan
    if plan.nodeName() == "AdaptiveSparkPlan":
        yield from _nodes(plan.executedPlan())
    elif plan.nodeName().endswith("QueryStage"):
        yield from _nodes(plan.plan())
    children = plan.children()
    for i in range(children.size()):
        yield from _nodes(children.apply(i))


def test_a_large_device_table_is_matched_with_ids_alone(spark):
    tables = read_tables(spark, data_dir("sf0.001"), ["transactions", "stage_events", "banks", "devices",
                                                      "funnel_stages", "error_codes"])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        large = model.build_summary(tables, max_broadcast_rows=0)
        joins = [n for n in _nodes(large._jdf.queryExecution().sparkPlan())
                 if n.nodeName() == "SortMergeJoin" and "device_id" in n.leftKeys().toString()]
        assert [n.left().output().size() for n in joins] == [2]
        # a device that is listed twice still repeats its payments' rows
        twice = tables.devices.unionByName(tables.devices.limit(50))
        rows = [model.build_summary(replace(tables, devices=twice), bound) for bound in (0, 200_000)]
        assert rows[0].exceptAll(rows[1]).count() == rows[1].exceptAll(rows[0]).count() == 0
        assert rows[0].count() > large.count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_the_schema_check_combines_a_payments_stages_before_they_move(spark):
    stages = spark.range(7).select(F.concat(F.lit("STG"), F.col("id") + 1).alias("stage_id"))
    ids = spark.range(100).select(F.concat(F.lit("T"), "id").alias("transaction_id"))
    rows = ids.crossJoin(F.broadcast(stages)).coalesce(2)
    found = summary_schema_violations(rows, {})
    assert {r.check_name: r.violations for r in found.collect()} == {"key_null": 0, "key_duplicate": 0}
    moved = [n.metrics().apply("shuffleRecordsWritten").value()
             for n in _nodes(found._jdf.queryExecution().executedPlan()) if n.nodeName() == "Exchange"]
    assert max(moved) == 100


def test_the_schema_check_counts_every_repeated_key_once(spark):
    rows = spark.createDataFrame(
        [("A", "STG1")] * 3 + [("A", "STG2")] * 2 + [("A", "STG3"), ("A", "new"), ("A", "other"), ("A", "other")]
        + [("B", None)] * 2 + [(None, "STG1")] * 2 + [(None, "new")] * 2, "transaction_id string, stage_id string")
    found = {(r.check_name, r.column_name): r.violations
             for r in summary_schema_violations(rows, {"stage_id": 4}).collect()}
    assert found == {("key_null", "transaction_id"): 4, ("key_null", "stage_id"): 2, ("too_long", "stage_id"): 2,
                     ("key_duplicate", "transaction_id,stage_id"): 3}


def test_small_shuffle_parts_leave_the_session_as_it_was(spark):
    size, number = SMALL_SHUFFLE_PARTS
    before = spark.conf.get(size)
    spark.conf.set(size, "32m")
    try:
        with pytest.raises(ValueError), small_shuffle_parts(spark):
            assert {key: spark.conf.get(key) for key in SMALL_SHUFFLE_PARTS} == SMALL_SHUFFLE_PARTS
            raise ValueError
        assert spark.conf.get(size) == "32m"
        assert spark.conf.get(number, None) is None
    finally:
        spark.conf.set(size, before)


def test_a_stream_batch_joins_its_summary_rows_in_small_parts(spark, tmp_path):
    folder = data_dir("sf0.001")
    tables = read_tables(spark, folder, ["transactions", "stage_events", "banks", "devices",
                                         "funnel_stages", "error_codes"])
    lookups = Lookups(tables.banks, tables.devices, tables.funnel_stages, tables.error_codes)
    job = PaymentStreamJob(spark, str(tmp_path), lookups)
    apply, seen = job.summary_store.apply, []

    def watched(rows, batch_id):
        seen.append({key: spark.conf.get(key) for key in SMALL_SHUFFLE_PARTS})
        return apply(rows, batch_id)

    job.summary_store.apply = watched
    job.process_batch(tagged_union(tables.transactions, tables.stage_events), 0)
    assert seen == [SMALL_SHUFFLE_PARTS]
    assert job.summary().count() == model.build_summary(tables).count()
