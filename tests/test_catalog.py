"""Staged table replacement, its recovery after a stop, and CSV ingest."""

import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from paylens.sources import catalog
from paylens.sources.catalog import (
    CHECKED_SUFFIX,
    PREVIOUS_SUFFIX,
    STAGING_SUFFIX,
    create_database,
    publish_table,
    recover_publishes,
    rename_table,
    table_exists,
    write_table,
)
from paylens.sources.csv_ingest import ingest_csv_dir, read_csv_text, rows_may_span_lines


def fresh_database(spark):
    name = f"t_{uuid.uuid4().hex[:10]}"
    create_database(spark, name, os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), name))
    return name


def rows(spark, db, table):
    return sorted(r.v for r in spark.table(f"{db}.{table}").collect())


def test_publish_replaces_and_failed_check_keeps_old(spark):
    db = fresh_database(spark)
    publish_table(spark, db, "t", spark.range(3).selectExpr("id AS v"))
    assert rows(spark, db, "t") == [0, 1, 2]
    # The new rows read the table they replace.
    publish_table(spark, db, "t", spark.table(f"{db}.t").selectExpr("v * 10 AS v"))
    assert rows(spark, db, "t") == [0, 10, 20]

    def refuse(df):
        raise ValueError("bad rows")

    with pytest.raises(ValueError):
        publish_table(spark, db, "t", spark.range(5).selectExpr("id AS v"), validate=refuse)
    assert rows(spark, db, "t") == [0, 10, 20]
    assert not table_exists(spark, db, "t" + STAGING_SUFFIX)


def test_recovery_finishes_or_undoes_a_stopped_swap(spark):
    db = fresh_database(spark)
    # Stop between the two renames: the staged copy is complete and checked.
    write_table(spark.range(2).selectExpr("id AS v"), db, "a" + PREVIOUS_SUFFIX)
    write_table(spark.range(5).selectExpr("id AS v"), db, "a" + CHECKED_SUFFIX)
    # Stop after staging, before any rename: the old table stays.
    write_table(spark.range(1).selectExpr("id AS v"), db, "b")
    write_table(spark.range(7).selectExpr("id AS v"), db, "b" + STAGING_SUFFIX)
    # Only the previous version is left.
    write_table(spark.range(3).selectExpr("id AS v"), db, "c")
    rename_table(spark, db, "c", "c" + PREVIOUS_SUFFIX)
    recover_publishes(spark, db, ["a", "b", "c"])
    assert rows(spark, db, "a") == [0, 1, 2, 3, 4]
    assert rows(spark, db, "b") == [0]
    assert rows(spark, db, "c") == [0, 1, 2]
    for t in ("a", "b", "c"):
        assert not table_exists(spark, db, t + STAGING_SUFFIX)
        assert not table_exists(spark, db, t + PREVIOUS_SUFFIX)


@pytest.mark.parametrize("refused", [False, True])
@pytest.mark.parametrize("step", range(4))
def test_last_good_version_survives_a_stop_at_any_step(spark, monkeypatch, step, refused):
    db = fresh_database(spark)
    publish_table(spark, db, "t", spark.range(3).selectExpr("id AS v"))
    steps = []

    def stopping(change):
        def run(*args):
            if len(steps) == step:
                raise KeyboardInterrupt
            steps.append(change)
            return change(*args)
        return run

    def refuse(df):
        raise ValueError("refused")

    with monkeypatch.context() as patch:
        patch.setattr(catalog, "rename_table", stopping(catalog.rename_table))
        patch.setattr(catalog, "drop_table", stopping(catalog.drop_table))
        with pytest.raises(KeyboardInterrupt):
            publish_table(spark, db, "t", spark.range(5).selectExpr("id AS v"))
    if refused:
        with pytest.raises(ValueError):
            publish_table(spark, db, "t", spark.range(9).selectExpr("id AS v"), validate=refuse)
        assert rows(spark, db, "t") in ([0, 1, 2], [0, 1, 2, 3, 4])
    else:
        publish_table(spark, db, "t", spark.range(2).selectExpr("id AS v"))
        assert rows(spark, db, "t") == [0, 1]


def test_unchecked_rows_are_never_published(spark):
    db = fresh_database(spark)
    write_table(spark.range(2).selectExpr("id AS v"), db, "t" + STAGING_SUFFIX)
    recover_publishes(spark, db, ["t"])
    assert not table_exists(spark, db, "t") and not table_exists(spark, db, "t" + STAGING_SUFFIX)


def test_failed_reload_keeps_the_table_and_quoted_breaks_survive(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    db = f"t_{uuid.uuid4().hex[:10]}"
    load = lambda: ingest_csv_dir(spark, str(landing), db, str(tmp_path / "db")).collect()
    (landing / "notes.csv").write_text('a,b\n" two\nlines ",1\n')
    assert [tuple(r) for r in load()] == [("notes", 1, "ok")]
    (landing / "notes.csv").write_text("a,b\n1,2,3\n")  # deliberately one field too many
    assert [tuple(r) for r in load()] == [("notes", 0, "failed")]
    assert [tuple(r) for r in spark.table(f"{db}.notes").collect()] == [(" two\nlines ", "1")]


def test_csv_ingest_reads_part_files_as_one_table(spark, tmp_path):
    landing = tmp_path / "landing"
    rows = spark.range(40).selectExpr("id", "concat('two\\nlines ', id) note")
    rows.repartition(4).write.option("header", True).option("quoteAll", True).csv(str(landing / "notes.csv"))
    (landing / "single.csv").write_text("a\n1\n")
    db = f"parts_{uuid.uuid4().hex[:8]}"
    report = {r.table_name: (r.rows, r.status) for r in ingest_csv_dir(
        spark, str(landing), db, str(tmp_path / "db")).collect()}
    assert report == {"notes": (40, "ok"), "single": (1, "ok")}
    got = {(r.id, r.note) for r in spark.table(f"{db}.notes").collect()}
    assert got == {(str(i), f"two\nlines {i}") for i in range(40)}


def test_csv_ingest_tokens_and_quotes(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    (landing / "people.csv").write_text(
        'name,note,code\n"Ann","said ""hi""",NA\n"Bob",,N/A\n"None","#N/A N/A",x\n'
    )
    (landing / "broken.csv").write_text('a,b\n"unclosed,1\n2,"x"y"\n')
    sub = landing / "nested"
    sub.mkdir()
    (sub / "skip.csv").write_text("a\n1\n")
    (landing / "notes.txt").write_text("not a table")
    db = f"t_{uuid.uuid4().hex[:10]}"
    report = {r.table_name: (r.rows, r.status) for r in ingest_csv_dir(
        spark, str(landing), db, str(tmp_path / "db")).collect()}
    assert report["people"] == (3, "ok")
    assert set(report) <= {"people", "broken"}
    people = {r.name: r for r in spark.table(f"{db}.people").collect()}
    assert people["Ann"].note == 'said "hi"' and people["Ann"].code is None
    assert people["Bob"].note is None and people["Bob"].code is None
    # 'None' is a missing-value token, so that name becomes NULL too.
    assert people[None].note is None and people[None].code == "x"


def test_csv_ingest_splits_a_file_whose_rows_end_in_their_line(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    lines = [f'"{i}","one, ""two"",""three""",x' for i in range(500)]
    (landing / "plain.csv").write_text("\n".join(["id,note,code", *lines]) + "\n")
    (landing / "broken.csv").write_text("\n".join(["id,note,code", *lines, '"500","two\nlines",x']) + "\n")
    db = f"split_{uuid.uuid4().hex[:8]}"
    settings = {"spark.sql.files.maxPartitionBytes": "4096", "spark.sql.files.openCostInBytes": "0"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        report = {r.table_name: (r.rows, r.status) for r in ingest_csv_dir(
            spark, str(landing), db, str(tmp_path / "db")).collect()}
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert report == {"plain": (500, "ok"), "broken": (501, "ok")}
    assert len(spark.table(f"{db}.plain").inputFiles()) > 1 == len(spark.table(f"{db}.broken").inputFiles())
    assert {tuple(r) for r in spark.table(f"{db}.plain").collect()} == {
        (str(i), 'one, "two","three"', "x") for i in range(500)}


def test_lines_are_rows_only_where_both_ways_of_reading_agree(spark, tmp_path):
    # Rows made up for the test, some deliberately malformed.
    ends = ['1,2', '"1","2"', '"",""""', '"a,""b",2', '1,a""b', ',', '"""1""","{""a"":1,""b"":2}"']
    unsure = ['"1,2', '1,"2', 'a"b,"x', '""a,"b', '1,"2\n3"', '1,2\r', '"a,",b"', ' ', '1, "2', '"a,""b,2', '"""",""b,"']
    for i, row in enumerate(ends + unsure):
        path = tmp_path / f"{i}.csv"
        path.write_bytes(f"a,b\n{row}\n3,4\n".encode())
        assert rows_may_span_lines(spark, str(path)) == (row in unsure), row
        if row in ends:
            assert read_csv_text(spark, str(path), False).collect() == read_csv_text(spark, str(path), True).collect()


def test_stored_tables_are_smaller_than_by_default(spark, tmp_path):
    database = f"small_{uuid.uuid4().hex[:8]}"
    create_database(spark, database, str(tmp_path / "db"))
    rows = spark.range(0, 50_000, numPartitions=1).select(F.sha2(F.col("id").cast("string"), 256).alias("payment"))
    assert write_table(rows, database, "payments") == 50_000
    rows.write.parquet(str(tmp_path / "default"))
    size = lambda folder: sum(f.stat().st_size for f in folder.rglob("*.parquet"))
    assert 0 < size(tmp_path / "db") < 0.8 * size(tmp_path / "default")
