"""The corpus pipeline's stages on made-up documents with odd rows."""

from __future__ import annotations

import pytest

import corpus_pipeline

KIND = "doc_id long, text string, dropped string, n_lines int, quality_score string, text_key int, n_chars long"
STORY = " ".join(f"word{i}" for i in range(60))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(900 + i, i % 2) for i in range(4)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, " ".join(f"test{i}" for i in range(12)))], "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet")
    return folder


def documents(spark, *rows):
    """Documents with columns named like those that the stages make."""
    return spark.createDataFrame([(i, text, "d", 7, "q", 5, len(text or "")) for i, text in rows], KIND)


def kept(stage, spark, docs, folder):
    found = stage(spark, docs, folder)
    assert found.columns == docs.columns and [f.dataType for f in found.schema] == [f.dataType for f in docs.schema]
    rows = found.collect()
    assert all((r.dropped, r.n_lines, r.quality_score, r.text_key) == ("d", 7, "q", 5) for r in rows)
    return sorted((r.doc_id, r.text) for r in rows if r.doc_id is not None and r.text is not None)


def test_a_repeated_id_loses_only_its_near_copy(spark, tables):
    other = " ".join(f"other{i}" for i in range(40))
    docs = documents(spark, (1, STORY), (5, STORY + " end"), (5, other), (6, None), (None, STORY), (7, ""))
    assert kept(corpus_pipeline.one_of_each_group, spark, docs, tables) == [(1, STORY), (5, other), (7, "")]


def test_shared_lines_leave_only_the_first_document(spark, tables):
    line = "a line that two documents hold"
    docs = documents(spark, (1, f"{line}\nfirst"), (2, f"{line}\nsecond"), (3, line), (4, None))
    assert kept(corpus_pipeline.without_shared_lines, spark, docs, tables) == [(1, f"{line}\nfirst"), (2, "second"), (4, "")]


def test_benchmark_items_go_and_other_documents_stay(spark, tables):
    item = " ".join(f"test{i}" for i in range(12))
    docs = documents(spark, (1, f"before {item} after"), (2, STORY), (3, None), (4, ""))
    assert kept(corpus_pipeline.without_benchmark_items, spark, docs, tables) == [(2, STORY), (4, "")]


def test_without_learnt_labels_or_rows_every_stage_still_answers(spark, tables):
    docs = documents(spark, (1, STORY), (2, None))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.where("false"), tables).count() == 0
    assert corpus_pipeline.good_documents(spark, docs, tables).columns == docs.columns
