"""The corpus pipeline on tables with nulls and repeated rows, stage by stage."""

from __future__ import annotations

import pytest

import corpus_pipeline
from quill.llm import jobs


@pytest.mark.parametrize("empty", [False, True])
def test_stages_keep_columns_and_only_remove_rows(spark, odd, tmp_path, empty):
    docs = jobs.read(spark, odd, "documents")
    docs = docs.limit(0) if empty else docs.limit(300)
    for name, stage in corpus_pipeline.STAGES:
        out = str(tmp_path / name)
        stage(spark, docs, odd).write.parquet(out)
        kept = spark.read.parquet(out)
        if name != corpus_pipeline.STAGES[-1][0]:
            assert kept.columns == docs.columns
            assert kept.exceptAll(docs).isEmpty()
            assert empty or 0.6 * docs.count() < kept.count() < docs.count()
        docs = kept
    assert docs.where("not exact").isEmpty()
