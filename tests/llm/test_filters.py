"""What Python workers hold at a time: filters of hashes, and batches of rows."""

import tracemalloc

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from paylens.llm.filters import FILTER_BITS, fill_filter, filled_once_and_twice, may_contain, places
from paylens.llm.tables import BATCH_ROWS, keep


def test_a_task_holds_one_bit_for_each_place():
    frames = [pd.DataFrame({"hashes": [np.arange(k, k + 50) * 7919**3]}) for k in range(0, 200, 25)]
    tracemalloc.start()
    once, twice = filled_once_and_twice(iter(frames), FILTER_BITS)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 3 * FILTER_BITS // 8
    hits = np.bincount(places(np.concatenate([h for f in frames for h in f["hashes"]]), FILTER_BITS))
    assert (np.flatnonzero(np.unpackbits(once)) == np.flatnonzero(hits)).all()
    assert (np.flatnonzero(np.unpackbits(twice)) == np.flatnonzero(hits > 1)).all()


def test_filters_of_all_and_of_repeated_hashes(spark):
    rows = spark.range(0, 3000, 1, 4).select(F.array(F.xxhash64(F.col("id") % 2000)).alias("hashes"))
    hashes = np.array([r.h for r in spark.range(4000).select(F.xxhash64("id").alias("h")).collect()])
    every, repeated = (may_contain(fill_filter(rows, repeated=r, bits=1 << 20), hashes) for r in (False, True))
    assert every[:2000].all() and every[2000:].mean() < 0.01
    assert repeated[:1000].all() and repeated[1000:].mean() < 0.01


def test_kept_steps_hand_over_few_rows_at_a_time(spark):
    def sizes(frames):
        yield from (pd.DataFrame({"rows": [len(frame)]}) for frame in frames)

    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    found = [r.rows for r in keep(spark.range(0, 9000, 1, 1).mapInPandas(sizes, "rows long"), "sizes").collect()]
    assert sum(found) == 9000 and max(found) <= BATCH_ROWS
    assert spark.conf.get(setting) == before
