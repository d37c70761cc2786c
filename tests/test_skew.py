"""Joins that keep a hot key out of any single task give the same rows as
plain joins."""

from dataclasses import replace

from pyspark.sql import functions as F

from paylens.operators import model
from paylens.operators.joins import hot_keys, skew_split_join, table_sizes
from paylens.sources.tables import read_tables
from tests import expected_tables
from tests.conftest import data_dir
from tests.oracle import normalise


def test_split_join_equals_plain_join(spark):
    # One key holds most rows; one hot key has no partner; one row has a NULL key.
    big = spark.createDataFrame(
        [("H", i) for i in range(300)] + [("X", i) for i in range(50)]
        + [("a", 1), ("b", 2), ("b", 3), (None, 4)],
        "k string, v int",
    )
    other = spark.createDataFrame([("H", "h"), ("a", "x"), ("c", "z")], "k string, w string")
    assert sorted(r.k for r in hot_keys(big, "k", big.count(), hot_rows=10).collect()) == ["H", "X"]
    for how in ("inner", "left", "left_semi"):
        split = skew_split_join(big, other, "k", how, hot_rows=10)
        plain = big.join(other, "k", how)
        assert sorted(map(tuple, split.collect()), key=str) == sorted(map(tuple, plain.collect()), key=str)


def test_hot_key_bound_raises_the_threshold(spark):
    big = spark.range(1000).select((F.col("id") % 100).cast("string").alias("k"))
    # With room for at most 5 hot keys the threshold becomes 200 rows: none pass.
    assert hot_keys(big, "k", 1000, hot_rows=1, max_hot_keys=5).count() == 0


def test_summary_keeps_every_repeat_of_an_event(spark):
    folder = data_dir("sf0.01")
    tables = read_tables(spark, folder, ["transactions", "stage_events", "banks", "devices",
                                         "funnel_stages", "error_codes"])
    expected = [tuple(r.values()) for r in expected_tables.summary(folder).to_pylist()]
    busy = expected[0][0]
    repeats = tables.stage_events.where(F.col("transaction_id") == busy).crossJoin(spark.range(25_000)).drop("id")
    events = tables.stage_events.unionByName(repeats)
    # the repeats arrive as few rows and are counted out again
    assert model.weighted_events(repeats).count() < repeats.count() / 500
    summary = model.build_summary(replace(tables, stage_events=events))
    own = [r for r in expected if r[0] == busy]
    assert summary.where(F.col("transaction_id") == busy).count() == 25_001 * len(own)
    assert normalise(summary.where(F.col("transaction_id") != busy).collect()) == normalise(
        r for r in expected if r[0] != busy)


def test_without_hot_keys_the_join_is_a_single_plain_join(spark):
    big = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4)], "k string, v int")
    other = spark.createDataFrame([("a", "x"), ("b", "y")], "k string, w string")
    joined = skew_split_join(big, other, "k", "inner", hot_rows=10)
    plan = joined._jdf.queryExecution().optimizedPlan().toString()
    assert "Union" not in plan
    assert sorted(map(tuple, joined.collect())) == [("a", 1, "x"), ("a", 2, "x"), ("b", 3, "y")]


def test_table_sizes_profiles_keys(spark):
    big = spark.createDataFrame(
        [("a",)] * 3 + [("b",)] + [(None,)] * 5, "k string"
    )
    small = spark.range(10)
    sizes = table_sizes({"small": small}, 4, keyed={"big": (big, "k")})
    # The capped table reports cap + 1; NULL keys count as rows, never as the largest key.
    assert sizes == {"small": 5, "big": 9, "big.largest_key": 3}
    empty = big.where("k = 'zzz'")
    assert table_sizes({}, 0, keyed={"e": (empty, "k")}) == {"e": 0, "e.largest_key": 0}


def test_split_and_plain_paths_agree_on_random_keys(spark):
    import random

    rng = random.Random(11)
    for trial in range(4):
        # A few keys carry most rows; NULL keys and keys missing on one side occur.
        weights = {k: rng.choice([1, 2, 40, 120]) for k in "abcdefg"}
        big_rows = [(k, i) for k, w in weights.items() for i in range(rng.randint(0, w))]
        big_rows += [(None, -1), (None, -2)]
        other_keys = rng.sample("abcdefghz", 5) + [None]
        big = spark.createDataFrame(big_rows, "k string, v int")
        other = spark.createDataFrame([(k, f"w{k}") for k in other_keys], "k string, w string")
        hot_rows = rng.choice([5, 30, 10_000])
        for how in ("inner", "left", "left_semi"):
            got = skew_split_join(big, other, "k", how, hot_rows=hot_rows)
            want = big.join(other, "k", how)
            assert rows_sorted(got) == rows_sorted(want), (trial, hot_rows, how)


def rows_sorted(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_equal_events_are_combined_without_moving_them(spark):
    # Events made up for the test; a missing code equals a missing code.
    events = spark.createDataFrame([("A", "STG1", "FAILED", None)] * 3 + [("A", "STG2", "SUCCESS", "E1")],
                                   "transaction_id string, stage_id string, stage_status string, error_code string")
    combined = model.weighted_events(events.coalesce(1))
    assert "Exchange" not in combined._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, combined.collect())) == [("A", "STG1", "FAILED", None, 3), ("A", "STG2", "SUCCESS", "E1", 1)]
