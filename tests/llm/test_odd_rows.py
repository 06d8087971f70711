"""Every operator and every pipeline stage takes odd and empty tables."""

import pytest

import corpus_pipeline
from tidewater.llm import ( licenses, packing,
                           quality_rules, substring_dedup)


def test_licenses_and_packing(spark, folders):
    odd, empty = folders
    assert licenses.document_licenses(spark, odd).count() == 0
    assert packing.packed_documents(spark, odd).where("piece = 0").count() == 11
    assert licenses.document_licenses(spark, empty).count() == packing.packed_documents(spark, empty).count() == 0


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES, ids=lambda x: x if isinstance(x, str) else "")
def test_stages_take_odd_rows_and_keep_the_columns(spark, odd_docs, name, stage):
    out = stage(spark, odd_docs, "")
    assert out.count() > 0
    if name != corpus_pipeline.STAGES[-1][0]:
        assert out.columns == odd_docs.columns
    assert stage(spark, odd_docs.limit(0), "").count() == 0


def test_a_stage_leaves_the_tables_of_other_jobs(spark, odd_docs, folders):
    waiting = quality_rules.document_quality(spark, folders[0])
    for _, stage in corpus_pipeline.STAGES[:2]:
        stage(spark, odd_docs, "").count()
    assert waiting.count() == 11


def test_clashing_column_names_keep_their_values(spark):
    """Columns named like those that the stages work with, on texts that share a passage."""
    passage = " ".join(f"w{i}" for i in range(80))
    names = ["row", "cut_row", "cut_text", "windows", "hash", "judged_host", "whole", "owner"]
    docs = spark.createDataFrame(
        [(i, f"{passage} end {i} here", "en", "a", 1, *[f"{n}{i}" for n in names]) for i in range(4)],
        "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{n} string" for n in names))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        rows = stage(spark, docs, "").collect()
        assert rows and all([r[n] for n in names] == [f"{n}{r.doc_id}" for n in names] for r in rows), name
    cut = {r.doc_id: r.text.split() for r in substring_dedup.without_repeats(docs).collect()}
    assert len(cut[0]) == 83 and cut[3] == ["3", "here"]
