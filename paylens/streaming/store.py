"""A table kept up to date from micro-batches, bucketed by a hash of its key.

Each micro-batch touches some buckets. For those buckets only, the stored
rows and the batch's rows are merged by a caller-given function (keep the
preferred record, recount a view) and the result replaces those buckets,
leaving all others untouched. Rows that are only ever appended (events)
skip the merge: each batch is written into partitions of its own. The replacement goes through
a staging copy named after the batch id:

1. unless the batch's staging copy is already complete (it carries a
   marker file written after its last row), compute the merge of the
   touched buckets and write it there;
2. copy the staging copy over the touched buckets (dynamic partition
   overwrite: only the buckets present in the copy are replaced).

A stop during step 1 leaves the table as it was, and the replayed batch
recomputes the merge; a stop during step 2 leaves a complete staging copy
that the replayed batch copies again. Either way a batch is applied
exactly once, which together with the stream's checkpoint gives
end-to-end exactly-once results.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKET = "bucket"
# Written into a staging copy once it is complete; its presence is what a
# replayed batch checks.
COMPLETE_MARKER = "_COMPLETE"


def bucket_of(key: Column, buckets: int) -> Column:
    """Stable bucket number of a key, 0 .. buckets - 1."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def _fs_path(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Leave an empty marker file saying ``folder`` was written in full."""
    fs, p = _fs_path(spark, f"{folder}/{COMPLETE_MARKER}")
    fs.create(p, True).close()


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a staging folder; callers pass only folders they wrote in
    this run."""
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


class BucketedStore:
    """Rows keyed by ``key`` stored at ``path`` in ``buckets`` partitions.

    ``schema`` is the row schema without the bucket column. ``merge`` takes
    the stored rows of the touched buckets unioned with the batch rows
    (both with the bucket column) and returns the new rows of those
    buckets; it must give the same result when the batch is applied twice.

    A store whose rows are only ever appended (stage events) names the
    column holding the batch id as ``append_column``. Each batch is then
    written into its own (bucket, batch) partitions: applying it writes only
    its own rows and never rewrites stored ones, and repeating it
    overwrites the same partitions with the same rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        schema: T.StructType,
        merge: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        buckets: int = 64,
        append_column: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = key
        self.schema = schema
        self.merge = merge
        self.buckets = buckets
        self.append_column = append_column
        self._own_staging: set[str] = set()

    @property
    def data_path(self) -> str:
        return f"{self.path}/data"

    def staging_path(self, batch_id: int) -> str:
        return f"{self.path}/_staging/batch={batch_id}"

    @property
    def full_schema(self) -> T.StructType:
        return T.StructType([*self.schema.fields, T.StructField(BUCKET, T.IntegerType())])

    def read(self) -> DataFrame:
        """The stored rows, bucket column included."""
        if not path_exists(self.spark, self.data_path):
            return self.spark.createDataFrame([], self.full_schema)
        return self.spark.read.schema(self.full_schema).parquet(self.data_path)

    def with_bucket(self, rows: DataFrame) -> DataFrame:
        return rows.select(*self.schema.fieldNames()).withColumn(
            BUCKET, bucket_of(F.col(self.key), self.buckets)
        )

    def touched(self, rows: DataFrame) -> list[int]:
        """Bucket numbers present in ``rows`` (at most ``buckets`` values)."""
        return sorted(r[0] for r in rows.select(BUCKET).distinct().collect())

    def apply(
        self,
        batch: DataFrame,
        batch_id: int,
        batch_column: str | None = None,
    ) -> list[int]:
        """Merge ``batch`` (rows of ``schema``) into the store; returns the
        buckets that were rewritten.

        With ``batch_column`` (a column holding the batch id), stored rows of
        this same batch are set aside before merging, so that appending is
        also safe to repeat. An append-only store (``append_column``) writes
        the batch into its own partitions instead (see the class notes).
        """
        if self.append_column is not None:
            return self._append(batch, batch_id)
        if self.staged_complete(batch_id):
            return self._publish(batch_id)
        rows = self.with_bucket(batch)
        touched = self.touched(rows)
        if not touched:
            return []
        current = self.read().where(F.col(BUCKET).isin(touched))
        if batch_column is not None:
            current = current.where(F.col(batch_column) != F.lit(batch_id))
        return self.replace(self.merge(current.unionByName(rows)), batch_id)

    def _append(self, batch: DataFrame, batch_id: int) -> list[int]:
        if self.buckets == 1:
            # One partition takes the whole batch: written there directly, its rows need no
            # sorting by partition, which would hold them in memory or spill them.
            folder = f"{self.data_path}/{BUCKET}=0/{self.append_column}={batch_id}"
            columns = [c for c in self.schema.fieldNames() if c != self.append_column]
            batch.select(*columns).write.mode("overwrite").parquet(folder)
            return self.touched(self.read().where(F.col(self.append_column) == batch_id))
        (
            self.with_bucket(batch).write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BUCKET, self.append_column)
            .parquet(self.data_path)
        )
        return self.touched(self.read().where(F.col(self.append_column) == batch_id))

    def replace(self, rows: DataFrame, batch_id: int) -> list[int]:
        """Replace the buckets present in ``rows`` (bucket column included)
        with exactly those rows, through the batch's staging copy."""
        staged = self.staging_path(batch_id)
        if not self.staged_complete(batch_id):
            rows.select(*self.schema.fieldNames(), BUCKET).write.mode("overwrite").partitionBy(
                BUCKET
            ).parquet(staged)
            mark_complete(self.spark, staged)
            self._own_staging.add(staged)
        return self._publish(batch_id)

    def staged_complete(self, batch_id: int) -> bool:
        return path_exists(self.spark, f"{self.staging_path(batch_id)}/{COMPLETE_MARKER}")

    def _publish(self, batch_id: int) -> list[int]:
        staged = self.staging_path(batch_id)
        copy = self.spark.read.schema(self.full_schema).parquet(staged)
        touched = self.touched(copy)
        (
            copy.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BUCKET)
            .parquet(self.data_path)
        )
        if staged in self._own_staging:
            remove_own_folder(self.spark, staged)
            self._own_staging.discard(staged)
        return touched
