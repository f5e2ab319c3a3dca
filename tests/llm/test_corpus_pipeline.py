"""Every stage on odd rows and on an empty table."""

from __future__ import annotations

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, score string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, "one two three four five six seven eight nine ten eleven twelve")],
                          "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_stages_keep_one_clean_copy(spark, folder):
    clean = "it was a plain text about nothing at all and more words follow here"
    leak = "before it one two three four five six seven eight nine ten eleven twelve after it"
    rows = [(1, clean, "en", "a", 1, "s"), (1, clean, "en", "a", 1, "s"), (2, clean, None, "b", 1, None),
            (None, None, None, None, None, None), (3, "", "en", "a", 0, None), (4, leak, "en", "a", 1, "s"),
            (None, "another clean text that has no id but many words of its own", "en", None, 1, "s")]
    docs = spark.createDataFrame(rows, COLUMNS)
    kept = []
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, folder)
        assert docs.columns == [c.split()[0] for c in COLUMNS.split(", ")]
        kept.append(sorted((r.doc_id or 0) for r in docs.collect()))
    assert kept == [[0, 1, 1, 2, 4], [0, 1, 4], [0, 1]]
    mixed = corpus_pipeline.mix_sources(spark, docs, folder)
    assert mixed.count() > 0
    assert corpus_pipeline.pack_tokens(spark, mixed, folder).count() == 1


def test_stages_on_an_empty_table(spark, folder):
    docs = spark.createDataFrame([], COLUMNS)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        assert docs.count() == 0
