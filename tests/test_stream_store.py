"""The bucketed store behind the streaming jobs: merges, replays, restarts."""

from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylens.operators.clean import keep_preferred
from paylens.streaming.store import BUCKET, BucketedStore, mark_complete

SCHEMA = T.StructType([T.StructField("transaction_id", T.StringType()),
                       T.StructField("payee_bank_id", T.StringType()),
                       T.StructField("amount", T.StringType())])
EVENTS = T.StructType([T.StructField("transaction_id", T.StringType()),
                       T.StructField("stage_id", T.StringType()),
                       T.StructField("__batch", T.LongType())])


def rows_of(store):
    return sorted(tuple(r) for r in store.read().drop(BUCKET).collect())


def test_preferred_record_merge_is_order_free_and_replay_safe(spark, tmp_path):
    batches = [
        [("A", None, "1"), ("B", "BNK2", "2")],
        [("A", "BNK9", "3"), ("C", "unknown", "4")],
        [("A", "BNK1", "5"), ("C", "BNK3", "6"), ("B", "BNK2", "2")],
    ]
    store = BucketedStore(spark, str(tmp_path / "t"), "transaction_id", SCHEMA,
                          merge=keep_preferred, buckets=4)
    for i, b in enumerate(batches):
        store.apply(spark.createDataFrame(b, SCHEMA), i)
    # Replaying the last batch (as after a stop before its commit) changes nothing.
    store.apply(spark.createDataFrame(batches[2], SCHEMA), 2)
    everything = spark.createDataFrame([r for b in batches for r in b], SCHEMA)
    window_best = sorted(tuple(r) for r in keep_preferred(everything).collect())
    assert rows_of(store) == window_best


def test_appends_are_replay_safe_with_a_batch_column(spark, tmp_path):
    store = BucketedStore(spark, str(tmp_path / "e"), "transaction_id", EVENTS, buckets=4)
    first = spark.createDataFrame([("A", "STG1", 0), ("A", "STG1", 0)], EVENTS)
    second = spark.createDataFrame([("A", "STG2", 1), ("B", "STG1", 1)], EVENTS)
    store.apply(first, 0, batch_column="__batch")
    store.apply(second, 1, batch_column="__batch")
    store.apply(second, 1, batch_column="__batch")
    # Repeated events stay repeated; the replayed batch is not added twice.
    assert rows_of(store) == [("A", "STG1", 0), ("A", "STG1", 0), ("A", "STG2", 1), ("B", "STG1", 1)]


def _files_of_batch(root, batch):
    return sorted(str(p.relative_to(root)) for p in root.glob(f"data/*/__batch={batch}/*.parquet"))


def test_append_only_store_writes_each_batch_once_and_never_rewrites(spark, tmp_path):
    root = tmp_path / "a"
    store = BucketedStore(spark, str(root), "transaction_id", EVENTS, buckets=4,
                          append_column="__batch")
    first = spark.createDataFrame([("A", "STG1", 0), ("A", "STG1", 0), ("C", "STG1", 0)], EVENTS)
    second = spark.createDataFrame([("A", "STG2", 1), ("B", "STG1", 1)], EVENTS)
    assert store.apply(first, 0)
    before = _files_of_batch(root, 0)
    store.apply(second, 1)
    store.apply(second, 1)
    # The first batch's files are the same files; the replay is not added twice.
    assert before and _files_of_batch(root, 0) == before
    assert rows_of(store) == [("A", "STG1", 0), ("A", "STG1", 0), ("A", "STG2", 1),
                              ("B", "STG1", 1), ("C", "STG1", 0)]
    empty = spark.createDataFrame([], EVENTS)
    assert store.apply(empty, 2) == []


def test_a_complete_staging_copy_is_published_on_replay(spark, tmp_path):
    store = BucketedStore(spark, str(tmp_path / "s"), "transaction_id", SCHEMA,
                          merge=keep_preferred, buckets=4)
    store.apply(spark.createDataFrame([("A", "BNK1", "1")], SCHEMA), 0)
    # A stop after staging batch 1 but before publishing it.
    staged = store.with_bucket(spark.createDataFrame([("A", "BNK0", "9")], SCHEMA))
    staged.write.mode("overwrite").partitionBy(BUCKET).parquet(store.staging_path(1))
    mark_complete(spark, store.staging_path(1))
    # The replayed batch publishes the staged copy rather than merging again.
    store.apply(spark.createDataFrame([("Z", "BNK5", "0")], SCHEMA), 1)
    assert rows_of(store) == [("A", "BNK0", "9")]
    assert store.read().where(F.col("transaction_id") == "Z").count() == 0


def test_a_store_of_one_bucket_writes_a_batch_in_the_order_it_has(spark, tmp_path):
    store = BucketedStore(spark, str(tmp_path / "o"), "transaction_id", EVENTS, buckets=1, append_column="__batch")
    rows = [("B", "STG1", 0), ("A", "STG2", 0), ("B", "STG1", 0)]
    store.apply(spark.createDataFrame([("C", "STG1", 1)], EVENTS), 1)
    for _ in range(2):  # the second time as after a stop
        assert store.apply(spark.createDataFrame(rows, EVENTS).coalesce(1), 0) == [0]
    assert rows_of(store) == sorted([*rows, ("C", "STG1", 1)])
    assert store.apply(spark.createDataFrame([], EVENTS), 2) == []
    # A batch's folder is the target of the write itself, so nothing is sorted into partitions.
    assert (tmp_path / "o/data/bucket=0/__batch=0/_SUCCESS").exists()
