"""The whole pipeline over a small table and over one with null and repeated rows."""

import os

import pytest

import corpus_pipeline
from postlens.sources.tables import Tables


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stages_keep_columns_and_pack_every_document_left(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    docs = Tables(spark, base).documents
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, base).checkpoint()
        assert left.columns == docs.columns
        assert 0.85 * docs.count() <= left.count() <= docs.count()
        docs = left
    packed = corpus_pipeline.run(spark, base)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_no_documents_give_no_sequences(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    docs = Tables(spark, base).documents.where("false")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, base).checkpoint()
    assert docs.count() == 0
